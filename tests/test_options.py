"""Options of the version choice and of quarantine."""

import pytest
from pyspark.errors import PySparkException

from citeweave.operators.citations import quarantine_invalid
from citeweave.operators.versions import choose_current
from citeweave.sources.feed import read_feed


def test_ties_first_and_last(spark):
    rows = [(1, 2, "f1", 5), (1, 2, "f2", 1), (1, 1, "f3", 1), (2, 0, "f1", 9), (2, 0, "f1", 3)]
    df = spark.createDataFrame(rows, "id long, version int, file_name string, record_no int")
    first = {r.id: (r.version, r.file_name, r.record_no, r.arrivals) for r in choose_current(df).collect()}
    last = {r.id: (r.version, r.file_name, r.record_no, r.arrivals) for r in choose_current(df, ties="last").collect()}
    assert first == {1: (2, "f1", 5, 3), 2: (0, "f1", 3, 2)}
    assert last == {1: (2, "f2", 1, 3), 2: (0, "f1", 9, 2)}
    with pytest.raises(ValueError):
        choose_current(df, ties="middle")


def test_strict_quarantine_fails_on_unusable_records(spark, odd):
    feed = read_feed(spark, odd)
    assert quarantine_invalid(feed).count() > 0
    with pytest.raises(PySparkException, match="unusable citation"):
        quarantine_invalid(feed, strict=True).collect()


def test_journal_variants_lists_conflicting_keys(spark):
    from citeweave.operators.entities import journal_variants

    # Journal rows made up for the test: key J1 appears with two countries.
    rows = [
        ("J1", "T", "J1", None, "US", "J", "1"),
        ("J1", "T", "J1", None, "UK", "J", "1"),
        ("J1", "T", "J1", None, "US", "J", "1"),
        ("J2", "U", "J2", "0000", "US", "K", "2"),
    ]
    schema = "journal_key string, title string, iso_abbreviation string, issn string, country string, medline_ta string, nlm_unique_id string"
    got = [tuple(r) for r in journal_variants(spark.createDataFrame(rows, schema)).collect()]
    assert got == [("J1", 2, 3)]
