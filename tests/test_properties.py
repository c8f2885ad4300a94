"""Properties: results do not depend on partitioning, and bridges only point at current articles."""

import pytest

from citeweave.operators import analytics, children
from citeweave.operators.citations import current_articles
from citeweave.operators.entities import KEYWORD_KEY, article_links
from citeweave.sources.feed import read_feed


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("parts", [1, 3, 16])
def test_version_choice_ignores_partitioning(spark, odd, parts):
    feed = read_feed(spark, odd)
    base = rows(current_articles(feed).select("id", "version", "file_name", "record_no", "arrivals"))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    try:
        shuffled = feed.repartition(parts)
        assert rows(current_articles(shuffled).select("id", "version", "file_name", "record_no", "arrivals")) == base
        assert rows(analytics.top_keywords_per_year(shuffled)) == rows(analytics.top_keywords_per_year(feed))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_bridges_point_at_current_articles(spark, odd):
    feed = read_feed(spark, odd)
    ids = {r.id for r in current_articles(feed).select("id").collect()}
    cur = children.current_with(feed, "keywords", "headings", "publication_types")
    for df in (
        article_links(children.unnest_keywords(cur), KEYWORD_KEY),
        children.unnest_mesh_descriptors(cur),
        children.unnest_publication_types(cur),
    ):
        linked = {r.article_id for r in df.select("article_id").distinct().collect()}
        assert linked and linked <= ids
