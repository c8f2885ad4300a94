"""Column helpers shared by the text operators: batched text functions, folds and bounded samples."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Texts handed over at a time, so that long results of many texts never pile up.
SLICE = 500


def text_function(function: Callable[[list[str]], pd.DataFrame], schema: str) -> Callable[[Column], Column]:
    """A struct column made by ``function`` from Arrow batches of texts; a null text arrives as "".

    Only the text column travels to Python; the other columns of the row stay
    in the JVM, so a filter on the result needs no join back to the documents.
    It is declared nondeterministic so that a filter on a field of the result
    cannot make the optimizer run it twice.
    """

    @F.pandas_udf(schema)
    def run(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        # A worker process serves many tasks; what the last one remembered must go before this one starts.
        gc.collect()
        for part in parts:
            for k in range(0, len(part), SLICE):
                yield function(["" if t is None else t for t in part.iloc[k : k + SLICE].tolist()])

    return run.asNondeterministic()


def fold(key: str, folds: int) -> Column:
    """Fold number of a row: CRC-32 of its key written as text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def bounded_sample(rows: DataFrame, key: str, max_rows: int, by: str | None = None) -> DataFrame:
    """About ``max_rows`` rows (per value of ``by``), the same ones on every run; all rows if there are fewer.

    A row is kept when a hash of its key falls below the share that the bound
    leaves, so no task ever ranks or holds a whole group.
    """
    share = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    if by is None:
        total = rows.agg(F.count(F.lit(1)).alias("n"))
        kept = rows.crossJoin(F.broadcast(total))  # one row on the right
    else:
        kept = rows.join(F.broadcast(rows.groupBy(by).agg(F.count(F.lit(1)).alias("n"))), by)
    return kept.where(share * F.col("n") < max_rows).drop("n")
