"""Tables of the model: evolution on reading, rules for rows, links with registered ids, and exports that can be resumed."""

import pytest
from pyspark.sql import functions as F

from citeweave import jobs
from citeweave.plans import links
from tests import brute

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_loaded_tables_keep_their_rules(spark, odd):
    got = {(r.table_name, r.rule): r.rows for r in jobs.check_tables(spark, odd).collect()}
    assert got["articles", "rows"] == jobs.latest_version(spark, odd).count()
    assert not {t for t, rule in got if rule == "repeated"}


@pytest.mark.parametrize("name", ["sf001", "odd"])
def test_link_tables(spark, request, name):
    folder = request.getfixturevalue(name)
    want = {}
    for table, source, left, keys, extra in (
        ("jt_articles_issues", "article_store", "id", ("journal_key", "volume", "issue"), "pagination"), ("jt_requests_articles", "key_requests", "request_id", ("pmid",), "action"),
    ):
        for r in brute.table(folder, source):
            if not any(r[k] is None or r[k] != r[k] for k in keys):
                entity = "|".join(f"{i}:{int(r[k]) if k == 'pmid' else r[k]}" for i, k in enumerate(keys))
                want.setdefault((table, r[left], entity), set()).add(r[extra])
    rows = jobs.link_tables(spark, folder).collect()
    assert {(r.link_table, r.left_id, r.entity): r.extra for r in rows} == {k: min((x for x in v if x is not None), key=str.encode, default=None) for k, v in want.items()}
    assert len(rows) == len(want) and len({(r.link_table, r.entity_id) for r in rows}) == len({(r.link_table, r.entity) for r in rows})


def test_registered_ids_never_clash_or_change(spark, tmp_path):
    """With a hash of four values, most entities clash. All get ids of their own, and later loads keep them."""
    few = lambda entity, attempt: F.pmod(F.xxhash64(entity), F.lit(4)) + 4 * attempt
    register = links.Register(spark, str(tmp_path / "register"), few)
    load = lambda names: {r.entity: r.entity_id for r in register.add(spark.createDataFrame([(n,) for n in names], "entity string")).collect()}
    first = load("abcdefghij")
    second = load("ijklmnop")
    assert len(set(first.values())) == 10 and len(set(second.values())) == 16 and first.items() <= second.items()
    assert load("a") == second
