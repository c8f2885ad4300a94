"""Physical plans: the content of every record is parsed by a single from_xml call, and no Python runs per row."""

import pytest

from citeweave import jobs

# Deletion notices have their own small parse, so counting them adds one call. So does reading texts as written:
# records with inline markup are also read as they stand, to see whether they are well-formed.
PARSES = {
    "latest_version": 1,
    "top_keywords_per_year": 2,
    "unnest_authors": 1,
    "scan_articles": 1,
    "most_cited_articles": 1,
    "journal_year_output": 1,
    "load_statistics": 2,
}


@pytest.mark.parametrize("name", sorted(PARSES))
def test_one_parse_per_record_and_no_python(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_xml(") == PARSES[name]
    assert "EvalPython" not in plan and "PythonUDF" not in plan
