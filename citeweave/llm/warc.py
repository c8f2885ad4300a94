"""Web archives in WARC format: deduplicated writing with revisit records, and reading back.

Only small headers (id, digest, length) are shuffled by payload digest to find
captures with equal payloads. One of each such group is written as a response,
the others as revisit records that name it and carry no payload.

Spark's text writer and reader do the file work, so archives can lie in any
store that Spark reaches. Archives are gzip files, which the reader streams
from start to end: no file is held whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.session import new_output_dir, table_path

VERSION = "WARC/1."
_EOL = "\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = "urn:capture:"


def find_revisits(captures: DataFrame, least_bytes: int = 1_000) -> DataFrame:
    """page_id, payload_digest and ``original`` of every capture whose payload equals that of one with a larger page_id.

    ``captures``: page_id, payload_digest, payload_bytes. Payloads below
    ``least_bytes`` are never revisits. A page_id may occur with several
    payloads, so only both columns together name a capture.
    """
    headers = captures.select("page_id", "payload_digest", "payload_bytes").where(F.col("payload_bytes") >= least_bytes).drop("payload_bytes")
    originals = headers.groupBy("payload_digest").agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return headers.join(originals, "payload_digest").where("page_id < original").select("page_id", "payload_digest", "original").distinct()


def _field(name: str, value: Column) -> Column:
    """A header line; nothing for a null value. Line breaks in a value would end the line, so they are percent-encoded."""
    safe = F.replace(F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), safe, F.lit(_EOL)), F.lit(""))


def _identity(column: str) -> Column:
    return F.concat(F.lit(f"<{_RECORD}"), F.col(column).cast("string"), F.lit(">"))


def write_archives(pages: DataFrame, path: str, least_bytes: int = 1_000) -> None:
    """Write a record for every row of ``pages`` (page_id, url, html) to gzip archives in the new folder ``path``.

    The payload is the html in UTF-8; null counts as empty. A null url or
    page_id leaves out the header that would name it.
    """
    captures = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")).withColumns(
        {"payload_digest": F.sha1("payload"), "payload_bytes": F.octet_length("payload")}
    )
    revisits = find_revisits(captures, least_bytes)
    known = F.col("original").isNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_EOL}Content-Type: text/html; charset=utf-8{_EOL}"), _field("Content-Length", F.col("payload_bytes")), F.lit(_EOL))
    record = F.concat(
        F.lit(f"{VERSION}1{_EOL}"),
        _field("WARC-Type", F.when(known, "response").otherwise("revisit")),
        _field("WARC-Record-ID", _identity("page_id")),
        _field("WARC-Date", F.lit(datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"))),
        _field("WARC-Target-URI", F.col("url")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        _field("WARC-Refers-To", _identity("original")),
        _field("WARC-Profile", F.when(~known, _PROFILE)),
        F.lit(f"Content-Type: application/http; msgtype=response{_EOL}"),
        _field("Content-Length", F.octet_length(http) + F.when(known, F.col("payload_bytes")).otherwise(0)),
        F.lit(_EOL),
        http,
        F.when(known, F.col("payload").cast("string")).otherwise(""),
        F.lit(_EOL),
    )
    captures.join(revisits, ["page_id", "payload_digest"], "left").select(record.alias("record")).write.option("lineSep", _EOL).text(path, compression="gzip")


def _size(record: bytes) -> int:
    """Bytes that the whole record has by its header, or one more than there are if the header isn't complete."""
    head, gap, _ = record.partition(b"\r\n\r\n")
    declared = re.search(rb"(?im)^content-length:\s*(\d+)", head) if gap else None
    return len(head) + len(gap) + int(declared[1]) if declared else len(record) + 1


def _parse(record: bytes) -> tuple | None:
    """Fields of a record without its version sign, or None if more of it is to come."""
    head, gap, content = record.partition(b"\r\n\r\n")
    if not gap:
        return None
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode("utf-8", "replace").split(_EOL)[1:])}
    length = int(fields["content-length"])
    if len(content) < length:
        return None
    content = content[:length]
    size = None
    if fields.get("content-type", "").startswith("application/http"):
        http, _, content = content.partition(b"\r\n\r\n")
        sizes = [line.partition(b":")[2] for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
        size = int(sizes[0]) if sizes else None
    kind = fields.get("warc-type")
    record_id, refers_to = (fields[k].strip("<>") if k in fields else None for k in ("warc-record-id", "warc-refers-to"))
    digest = fields.get("warc-payload-digest", "").rpartition(":")[2].lower() or None
    return record_id, kind, fields.get("warc-target-uri"), digest, refers_to, len(content) if kind != "revisit" else size, content


RECORDS = "record_id string, record_type string, target_uri string, payload_digest string, refers_to string, payload_bytes long, payload binary"


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of the gzip archives in ``path``: ids, type, address, digest as written, length of the full payload, and payload.

    Records are told apart by their declared length, so a payload may hold
    anything, other records included. An archive that breaks off inside a
    record is an error.
    """
    between = (_EOL + VERSION).encode()
    chunks = spark.read.option("lineSep", _EOL + VERSION).text(path).select(F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("chunk"))

    def parse(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        file, waiting, held, size = None, [], 0, 0  # the pieces of a record, their bytes, and how many it has
        for part in parts:
            found = []
            for name, chunk in zip(part["file"], part["chunk"]):
                if name != file:
                    if waiting:
                        raise ValueError(f"{file} ends inside a record")
                    file, chunk = name, chunk.removeprefix(VERSION.encode())
                waiting += [between, chunk] if waiting else [chunk]
                held += len(chunk) + len(between) * (len(waiting) > 1)
                if held < size:
                    continue
                record = b"".join(waiting)
                fields = _parse(record)
                if fields is None:
                    waiting, size = [record], _size(record)
                else:
                    found.append(fields)
                    waiting, held, size = [], 0, 0
            yield pd.DataFrame(found, columns=[c.split()[0] for c in RECORDS.split(", ")])
        if waiting:
            raise ValueError(f"{file} ends inside a record")

    return chunks.mapInPandas(parse, RECORDS)


def _page(column: str) -> Column:
    return F.replace(F.col(column), F.lit(_RECORD), F.lit("")).cast("long")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, then list the records found in the archives.

    Length and digest of a response come from the payload that was read back,
    those of a revisit from its headers.
    """
    path = new_output_dir(spark, "archives")
    write_archives(spark.read.parquet(table_path(folder, "pages")), path)
    return read_archives(spark, path).select(
        _page("record_id").alias("page_id"),
        "payload_bytes",
        F.when(F.col("record_type") == "response", F.sha1("payload")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        _page("refers_to").alias("refers_to"),
    )
