"""What was current when: the history of every article over the feed, and a fresh baseline made from its end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citeweave.functions.numbers import unsigned
from citeweave.operators.ordering import rank_in_order
from citeweave.operators.versions import choose_current
from citeweave.session import cut_lineage, list_subdirs, move_file
from citeweave.sources.feed import parse_citations, parse_deletions, valid_citations
from citeweave.sources.files import SET_CLOSE, read_feed_folder

PROLOGUE = '<?xml version="1.0" encoding="utf-8"?>\n<PubmedArticleSet>'


def article_history(records: DataFrame) -> DataFrame:
    """Every record that was current after some step: id, version, source_file, record_no, until_file and ended_by.

    The whole baseline is the first step, and each update file is one more.
    Within a step, a record takes effect if its article is absent or has a
    lower version, and deletion notices of an update file act last.

    A PMID has one event per step, however often a file names it. Deletions
    cut its events into runs. In a run, a record becomes current if its version
    beats all before it, and stays so until the next one does or the run ends.
    """
    step = F.when(F.col("file_name").contains("u"), F.col("file_name")).otherwise("")
    valid = cut_lineage(valid_citations(parse_citations(records, need=())).select("id", "version", "file_name", "record_no"))
    by_step = valid.withColumns({"step": step, "key": F.struct("id", step.alias("step"))})
    best = choose_current(by_step.withColumnRenamed("id", "pmid").withColumnRenamed("key", "id")).select("id.id", "id.step", "version", "file_name", "record_no")
    notices = parse_deletions(records).where(F.col("file_name").contains("u"))
    removed = notices.select(unsigned("pmid_text").alias("id"), F.col("file_name").alias("step"), F.lit(True).alias("removed")).where("id IS NOT NULL").distinct()
    events = best.join(removed, ["id", "step"], "full_outer").withColumn("removed", F.coalesce("removed", F.lit(False)))

    before = Window.partitionBy("id").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    runs = events.withColumn("run", F.coalesce(F.sum(F.col("removed").cast("int")).over(before), F.lit(0)))
    in_run = Window.partitionBy("id", "run").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    beats = F.col("version").isNotNull() & (F.col("version") > F.coalesce(F.max("version").over(in_run), F.lit(-1)))
    turns = runs.withColumn("starts", ~F.col("removed") & beats).where("starts OR removed")
    after = Window.partitionBy("id").orderBy("step")
    ended = turns.withColumns({"until_file": F.lead("step").over(after), "gone": F.lead("removed").over(after)}).where("starts")
    ended_by = F.when(F.col("gone"), "deleted").when(~F.col("gone"), "replaced")
    return ended.select("id", "version", F.col("file_name").alias("source_file"), "record_no", "until_file", ended_by.alias("ended_by"))


def dated_history(records: DataFrame, files: DataFrame) -> DataFrame:
    """The history with ``valid_from`` and ``valid_to``: when the files were published, null for files that are not listed."""
    out = article_history(records)
    published = files.select("file_name", "published_at")
    for column, name in (("source_file", "valid_from"), ("until_file", "valid_to")):
        out = out.join(published.select(F.col("file_name").alias(column), F.col("published_at").alias(name)), column, "left")
    return out.select("id", "version", "source_file", "record_no", "until_file", "ended_by", "valid_from", "valid_to")


def rebase_feed(records: DataFrame, folder: str, per_file: int = 1_000, prefix: str = "rebased-n") -> DataFrame:
    """Write the articles left at the end of the feed as a new baseline of gzip files in ``folder``, by PMID.

    Each file has ``per_file`` articles, the last one what remains. Returns the
    feed records read back from the new files.
    """
    spark = records.sparkSession
    current = article_history(records).where("until_file IS NULL").select("id", F.col("source_file").alias("file_name"), "record_no")
    ranked = cut_lineage(rank_in_order(current, [], [], "id").withColumn("file_no", F.floor((F.col("rank") - 1) / per_file).cast("int")))
    texts = records.dropDuplicates(["file_name", "record_no"]).join(ranked, ["file_name", "record_no"]).select("file_no", "rank", F.col("record_xml").alias("line"))
    ends = ranked.select("file_no").distinct().select(
        "file_no", F.explode(F.array(F.struct(F.lit(0).cast("long").alias("rank"), F.lit(PROLOGUE).alias("line")), F.struct(F.lit(2**62).alias("rank"), F.lit(SET_CLOSE).alias("line")))).alias("end")
    )
    lines = texts.unionByName(ends.select("file_no", "end.*")).repartition("file_no").sortWithinPartitions("file_no", "rank")
    parts = f"{folder.rstrip('/')}-parts"
    lines.select("file_no", "line").write.partitionBy("file_no").option("compression", "gzip").text(parts)
    _name_files(spark, parts, folder, prefix)
    return read_feed_folder(spark, folder)


def _name_files(spark: SparkSession, parts: str, folder: str, prefix: str) -> None:
    """Give the one file of each part its name in the feed."""
    for name in list_subdirs(spark, parts):
        number = int(name.removeprefix("file_no=")) + 1
        move_file(spark, f"{parts}/{name}", f"{folder}/{prefix}{number:08d}.xml.gz")
