"""A table in ranges of ids, of which a change rewrites only those that it touches.

Each range is a folder of rows sorted by id. Every version of the table has a
manifest, a small table that names the folder of each range. A change reads
the folders of the ranges that it touches, writes new ones, and then the next
manifest, which keeps all other folders. Earlier versions stay readable.

The files also serve as an index. They carry Bloom filters on the id, and row
groups are small, so that a lookup opens the ranges of its keys and skips most
row groups in them.

    root/data/<change>/id_range=12/...
    root/manifest/version=3
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.plans.load import article_columns, current_records, stage
from citeweave.plans.updates import merge_rows, stored_current
from citeweave.session import list_subdirs, new_output_dir, path_exists

ID_RANGE = 1_000_000
ROW_GROUP_BYTES = 8 << 20
# Up to so many keys are pushed down to the files; more are joined.
PUSHED_KEYS = 10_000


class RangeTable:
    """The newest version of the table at ``root``, or the one given."""

    def __init__(self, spark: SparkSession, root: str, version: int | None = None) -> None:
        self.spark, self.root = spark, root
        if version is None:
            names = [n for n in list_subdirs(spark, f"{root}/manifest") if path_exists(spark, f"{root}/manifest/{n}/_SUCCESS")]
            version = max(int(n.removeprefix("version=")) for n in names)
        self.version = version
        manifest = spark.read.parquet(f"{root}/manifest/version={version}").collect()  # one row per range
        self.width, self.schema = manifest[0].width, manifest[0].schema
        self.folders = {r.id_range: r.folder for r in manifest if r.folder is not None}

    def rows(self, ranges: set[int] | None = None) -> DataFrame:
        """All rows, or those of some ranges."""
        paths = [f"{self.root}/{folder}" for k, folder in sorted(self.folders.items()) if ranges is None or k in ranges]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def _ranges(self, ids: DataFrame) -> set[int]:
        return {r.k for r in ids.select(range_of(F.col("id"), self.width).alias("k")).distinct().collect()}  # one row per range

    def lookup(self, keys: DataFrame) -> DataFrame:
        """The rows whose id is among ``keys`` (a column ``id``)."""
        keys = keys.select("id").where("id IS NOT NULL").distinct()
        few = [r.id for r in keys.limit(PUSHED_KEYS + 1).collect()]
        if len(few) > PUSHED_KEYS:
            return self.rows(self._ranges(keys)).join(keys, "id", "left_semi")
        return self.rows({k // self.width for k in few}).where(F.col("id").isin(few))

    def change(self, gone: DataFrame, rows: DataFrame | None = None) -> RangeTable:
        """Remove the rows of the ids in ``gone`` and add ``rows``; returns the next version.

        Two changes of the same version cannot both succeed, since both would write the same manifest.
        """
        gone = gone.select("id").distinct()
        touched = self._ranges(gone if rows is None else gone.union(rows.select("id"))) - {None}
        left = self.rows(touched).join(gone, "id", "left_anti")
        written = _write(left if rows is None else left.unionByName(rows.select(left.columns)), self.root, self.width)
        kept = {k: folder for k, folder in self.folders.items() if k not in touched}
        return _publish(self.spark, self.root, self.version + 1, self.width, self.schema, kept | written)


def range_of(key: Column, width: int) -> Column:
    return F.floor(key / F.lit(width)).cast("long")


def _write(rows: DataFrame, root: str, width: int) -> dict[int, str]:
    """Write rows by range, sorted by id; returns the folder of each range."""
    folder = f"data/{uuid.uuid4().hex}"
    placed = rows.withColumn("id_range", range_of(F.col("id"), width)).repartitionByRange("id").sortWithinPartitions("id")
    writer = placed.write.partitionBy("id_range").option("parquet.bloom.filter.enabled#id", "true").option("parquet.block.size", str(ROW_GROUP_BYTES))
    writer.parquet(f"{root}/{folder}")
    return {int(n.removeprefix("id_range=")): f"{folder}/{n}" for n in list_subdirs(rows.sparkSession, f"{root}/{folder}") if n.startswith("id_range=")}


def _publish(spark: SparkSession, root: str, version: int, width: int, schema: str, folders: dict[int, str]) -> RangeTable:
    entries = [(k, folder, width, schema) for k, folder in folders.items()] or [(None, None, width, schema)]
    spark.createDataFrame(entries, "id_range bigint, folder string, width bigint, schema string").coalesce(1).write.parquet(f"{root}/manifest/version={version}")
    return RangeTable(spark, root, version)


def create(rows: DataFrame, root: str, width: int = ID_RANGE) -> RangeTable:
    """Write ``rows`` (with a column ``id``, not null) as the first version of a new table."""
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    return _publish(rows.sparkSession, root, 0, width, schema, _write(rows, root, width))


def delete_keys(table: RangeTable, keys: DataFrame) -> tuple[RangeTable, DataFrame]:
    """Remove the rows of all ``keys``: the next version, and the keys that had no row."""
    missing = keys.select("id").distinct().join(table.lookup(keys).select("id"), "id", "left_anti")
    return table.change(keys), missing


def upsert_articles(table: RangeTable, records: DataFrame) -> RangeTable:
    """Bring the newest version of each article in ``records`` into a table of articles, where it is absent or lower."""
    out = new_output_dir(records.sparkSession, "upsert_articles")
    chosen = current_records(stage(records, f"{out}/staged"), f"{out}/versions").select("id", "version", "file_name", *article_columns())
    merged = merge_rows(stored_current(table.lookup(chosen)), chosen).where("action != 'keep'").drop("action")
    merged.write.parquet(f"{out}/rows")
    rows = records.sparkSession.read.parquet(f"{out}/rows")
    return table.change(rows.select("id"), rows)


def range_sizes(tables: list[RangeTable]) -> DataFrame:
    """Per version and range of ids: the rows in it, and whether that version rewrote it."""
    parts, before = [], {}
    for t in tables:
        fresh = [k for k, folder in t.folders.items() if before.get(k) != folder]
        counts = t.rows().groupBy(range_of(F.col("id"), t.width).alias("id_range")).agg(F.count(F.lit(1)).alias("rows"))
        parts.append(counts.select(F.lit(t.version).alias("version"), "id_range", "rows", F.col("id_range").isin(fresh).alias("rewritten")))
        before = t.folders
    return reduce(DataFrame.unionByName, parts)
