"""Runnable jobs: each takes a session and the folder holding the input tables.

Every job reads its tables from ``folder`` (``feed_records``, ``feed_files``,
``mesh_vocab``, ``article_store``, ``key_requests`` as Parquet), builds one
DataFrame plan and returns it without collecting. Jobs that must also write
tables (loads, deletes, appends) write below the session's shared
``spark.checkpoint.dir`` in a fresh folder per run and return the result read
back from what they wrote.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citeweave.functions.keys import id_collisions
from citeweave.operators import analytics, children, citations, discovery, entities, graph, history, people, search, store
from citeweave.operators.citations import current_articles
from citeweave.operators.children import current_with
from citeweave.plans import changes, export, links, load, ranges, tables, updates
from citeweave.session import cut_lineage, new_output_dir, table_path
from citeweave.sources.feed import parse_citations, read_feed, read_table, valid_citations


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed(spark, folder)


# ---------------------------------------------------------------- scans and per-record jobs


def scan_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Every PubmedArticle element as one typed row, keeping feed position."""
    return citations.scan_articles(_feed(spark, folder))


def scan_deletions(spark: SparkSession, folder: str) -> DataFrame:
    """PMIDs listed in deletion notices, with the notice that lists them."""
    return citations.scan_deletions(_feed(spark, folder))


def source_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Source files with a file id and their citation counts."""
    return citations.source_lineage(_feed(spark, folder))


def union_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Baseline and update citations as one stream with a global arrival rank."""
    return citations.union_inputs(_feed(spark, folder), read_table(spark, folder, "feed_files"))


def first_n_per_file(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """The first ``n`` citations of each file, counted before validation."""
    return citations.first_n_per_file(_feed(spark, folder), n)


def filter_has_article(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed citations that have an Article element."""
    return citations.filter_has_article(_feed(spark, folder))


def quarantine_invalid(spark: SparkSession, folder: str) -> DataFrame:
    """Split the feed in one parse: unloadable citations (reason and raw XML) go to
    their own ``quarantine`` table, loadable ones to ``valid``, from where a load
    continues. Returns the quarantine table read back."""
    out = new_output_dir(spark, "quarantine_invalid")
    quarantined, valid = load.split_quarantine(_feed(spark, folder), f"{out}/staged")
    load.write_table(valid, f"{out}/valid")
    return load.write_table(quarantined, f"{out}/quarantine")


def load_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Per-file counts of articles, book articles, deletion PMIDs and quarantined records, plus a total."""
    return citations.load_statistics(_feed(spark, folder))


def parse_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    """PMID, version, year and day parsed as range-checked unsigned numbers."""
    return citations.parse_identifiers(_feed(spark, folder))


def publication_date(spark: SparkSession, folder: str) -> DataFrame:
    """Publication year, month and day of each citation."""
    return citations.publication_date(_feed(spark, folder))


def medline_years(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct free-text MedlineDate with its year."""
    return citations.medline_years(_feed(spark, folder))


def retracted_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each citation is a retracted paper or a retraction notice."""
    return citations.retracted_flag(_feed(spark, folder))


def assemble_abstracts(spark: SparkSession, folder: str) -> DataFrame:
    """Abstract sections joined into one text, each after one space."""
    return citations.assemble_abstracts(_feed(spark, folder))


def strip_markup(spark: SparkSession, folder: str) -> DataFrame:
    """Assembled abstracts with inline markup tags removed."""
    return citations.strip_abstract_markup(_feed(spark, folder))


def revision_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Revision date of each citation as a YYYYMMDD number and as a date."""
    return citations.revision_dates(_feed(spark, folder))


def project_articles(spark: SparkSession, folder: str) -> DataFrame:
    """One flat article row per valid record, before version choice."""
    return citations.project_articles(_feed(spark, folder))


def bibliographic_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Volume, issue, pages, languages, conflict and copyright texts, and journal info."""
    return citations.bibliographic_fields(_feed(spark, folder))


def major_topic_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Major-topic flag counts for headings, qualifiers and keywords."""
    return citations.major_topic_flags(_feed(spark, folder))


def composite_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Journal natural keys as position:value strings.

    A journal occurrence with a missing key part is an error for this job; the
    number of such occurrences is written to ``rejected`` beside the keys.
    """
    out = new_output_dir(spark, "composite_keys")
    keys, rejected = citations.composite_keys(_feed(spark, folder), materialize=True)
    load.write_table(rejected, f"{out}/rejected")
    return load.write_table(keys, f"{out}/keys")


# ---------------------------------------------------------------- versions


def latest_version(spark: SparkSession, folder: str) -> DataFrame:
    """The kept record of every PMID: highest version, earliest arrival on ties."""
    cur = current_articles(_feed(spark, folder))
    return cur.select("id", "version", "file_name", "record_no", "arrivals")


# ---------------------------------------------------------------- children of current articles


def _child(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return children.UNNEST[name](current_with(_feed(spark, folder), name))


def unnest_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Keyword occurrences of current articles."""
    return _child(spark, folder, "keywords")


def unnest_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Authors of current articles, in order."""
    return _child(spark, folder, "authors")


def citation_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Edges from current articles to the PMIDs they cite."""
    return _child(spark, folder, "comments")


def unnest_publication_types(spark: SparkSession, folder: str) -> DataFrame:
    """Publication types of current articles."""
    return _child(spark, folder, "publication_types")


def unnest_mesh_descriptors(spark: SparkSession, folder: str) -> DataFrame:
    """Subject headings of current articles."""
    return _child(spark, folder, "headings")


def unnest_mesh_qualifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Qualifiers under each subject heading of current articles."""
    return children.unnest_mesh_qualifiers(current_with(_feed(spark, folder), "headings"))


def unnest_chemicals(spark: SparkSession, folder: str) -> DataFrame:
    """Chemical substances of current articles."""
    return _child(spark, folder, "chemicals")


def unnest_article_ids(spark: SparkSession, folder: str) -> DataFrame:
    """External identifiers of current articles."""
    return _child(spark, folder, "article_ids")


def unnest_other_ids(spark: SparkSession, folder: str) -> DataFrame:
    """OtherID entries of current articles."""
    return _child(spark, folder, "other_ids")


def unnest_data_banks(spark: SparkSession, folder: str) -> DataFrame:
    """Data banks and accession numbers of current articles."""
    return _child(spark, folder, "data_banks")


def unnest_abstract_sections(spark: SparkSession, folder: str) -> DataFrame:
    """Abstract sections of current articles with a truncation flag."""
    return _child(spark, folder, "sections")


def unnest_elocations(spark: SparkSession, folder: str) -> DataFrame:
    """Electronic locators of current articles."""
    return _child(spark, folder, "elocations")


def unnest_suppl_mesh(spark: SparkSession, folder: str) -> DataFrame:
    """Supplementary concepts of current articles."""
    return _child(spark, folder, "suppl_mesh")


def unnest_genes(spark: SparkSession, folder: str) -> DataFrame:
    """Gene symbols of current articles."""
    return _child(spark, folder, "genes")


# ---------------------------------------------------------------- entities and links


def article_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """One link per current article and keyword entity."""
    return entities.article_links(unnest_keywords(spark, folder), entities.KEYWORD_KEY)


def keyword_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Keyword entities by (owner, major_topic, name) with their use counts."""
    return entities.keyword_dimension(unnest_keywords(spark, folder))


def surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """A stable 64-bit id for every keyword entity."""
    return entities.keyword_ids(keyword_dimension(spark, folder))


def normalize_many_to_many(spark: SparkSession, folder: str) -> DataFrame:
    """Authors stored once by natural key and linked to current articles.

    Writes the author dimension (one ``author_id`` per natural key), the
    bridge of (article_id, author_id, pos) and a report of ids shared by
    several keys; returns the bridge with the natural key columns and each
    key's article count.
    """
    out = new_output_dir(spark, "normalize_many_to_many")
    dimension, bridge, with_keys = entities.author_tables(cut_lineage(unnest_authors(spark, folder)))
    dimension = load.write_table(dimension, f"{out}/author_dimension")
    load.write_table(bridge, f"{out}/article_authors")
    # Two natural keys sharing one 64-bit id would make the bridge ambiguous; list any.
    load.write_table(id_collisions(dimension, "author_id", entities.AUTHOR_KEY), f"{out}/author_id_collisions")
    return with_keys


def bridge_table(spark: SparkSession, folder: str) -> DataFrame:
    """Links between current articles and publication types, keyed by both."""
    return entities.type_bridge(unnest_publication_types(spark, folder))


def dedupe_links(spark: SparkSession, folder: str) -> DataFrame:
    """Article to descriptor links with repeats collapsed and counted."""
    return entities.dedupe_links(unnest_mesh_descriptors(spark, folder))


def journal_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Journals by natural key with the attributes of their first appearance."""
    need = [("MedlineCitation", "Article", "Journal"), ("MedlineCitation", "MedlineJournalInfo")]
    return entities.journal_dimension(valid_citations(parse_citations(_feed(spark, folder), need=need)))


def journal_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Journal keys whose attributes differ between citations."""
    need = [("MedlineCitation", "Article", "Journal"), ("MedlineCitation", "MedlineJournalInfo")]
    valid = valid_citations(parse_citations(_feed(spark, folder), need=need))
    return entities.journal_variants(valid.select(*entities.journal_columns()))


def article_journal(spark: SparkSession, folder: str) -> DataFrame:
    """Each current article's journal key."""
    cur = current_articles(_feed(spark, folder), {"journal_key": entities.journal_columns()[0]})
    return cur.select(F.col("id").alias("article_id"), "journal_key")


def chemical_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Chemicals by registry number and name with their article counts."""
    cur = current_with(_feed(spark, folder), "chemicals")
    return entities.chemical_dimension(children.unnest_chemicals(cur, carry=("file_name", "record_no")))


# ---------------------------------------------------------------- reports


def top_keywords_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """The three keywords used by the most current, non-retracted articles in each year."""
    return analytics.top_keywords_per_year(_feed(spark, folder))


def most_cited_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 PMIDs cited by the most current articles."""
    return analytics.most_cited(_feed(spark, folder))


def journal_year_output(spark: SparkSession, folder: str) -> DataFrame:
    """Articles per journal and year with the retracted share."""
    return analytics.journal_year_output(_feed(spark, folder))


def citation_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Outgoing citing references per current article."""
    return analytics.citation_counts(_feed(spark, folder))


def cites_retracted(spark: SparkSession, folder: str) -> DataFrame:
    """Current articles citing a retracted current article."""
    return analytics.cites_retracted(_feed(spark, folder))


def keyword_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct current articles per keyword name and publication year."""
    return analytics.keyword_trends(_feed(spark, folder))


def mesh_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Descriptor pairs that head the same current articles, with lift."""
    return analytics.mesh_cooccurrence(_feed(spark, folder))


def author_collaboration(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct articles and co-authors per author natural key."""
    return analytics.author_collaboration(_feed(spark, folder))


def approx_distinct_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct authors per journal."""
    return analytics.approx_distinct_authors(_feed(spark, folder))


def heavy_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Keyword names used by at least 0.1 percent of keyword occurrences."""
    return analytics.heavy_keywords(_feed(spark, folder))


def citation_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of current articles over the in-feed citation graph."""
    nodes, edges = graph.citation_graph(_feed(spark, folder))
    return graph.pagerank(nodes, edges)


def citation_components(spark: SparkSession, folder: str) -> DataFrame:
    """Weakly connected components of the in-feed citation graph."""
    nodes, edges = graph.citation_graph(_feed(spark, folder))
    return graph.components(nodes, edges)


def load_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """One descriptor UI per vocabulary name."""
    return analytics.load_vocabulary(read_table(spark, folder, "mesh_vocab"))


def match_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Heading names matched against the vocabulary."""
    return analytics.match_vocabulary(_feed(spark, folder), read_table(spark, folder, "mesh_vocab"))


def journal_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Two-year impact factor per journal and year."""
    return discovery.journal_impact(_feed(spark, folder))


def hidden_links(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 pairs of subjects with the most bridges between them and no article of their own."""
    return discovery.hidden_links(_feed(spark, folder))


def suggest_headings(spark: SparkSession, folder: str) -> DataFrame:
    """Ten subject headings for each article without any, and for the test articles."""
    return discovery.suggest_headings(_feed(spark, folder))


def identify_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Author mentions that are the same person, across articles and spellings of the first name."""
    return people.identify_authors(_feed(spark, folder))


def search_index(spark: SparkSession, folder: str) -> DataFrame:
    """Full-text index over titles and abstracts, written in order of its terms."""
    return search.write_index(search.search_index(_feed(spark, folder)), f"{new_output_dir(spark, 'search_index')}/index")


def descriptor_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Vocabulary descriptors that titles and abstracts mention, by name or synonym."""
    return search.descriptor_mentions(_feed(spark, folder), read_table(spark, folder, "mesh_vocab"))


# ---------------------------------------------------------------- the stored article table


def _store(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "article_store")


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "key_requests")


def hot_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 most requested PMIDs and whether they are stored."""
    return analytics.hot_requests(_requests(spark, folder), _store(spark, folder))


def loaded_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Stored ids with their best version and copy count."""
    return store.loaded_ids(_store(spark, folder))


def key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Stored ids that occur more than once."""
    return store.key_violations(_store(spark, folder))


def validate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows breaking the declared column rules."""
    return store.validate_rows(_store(spark, folder))


def lookup_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Answers to get requests."""
    return store.lookup_by_key(_requests(spark, folder), _store(spark, folder))


def exists_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Answers to exists requests."""
    return store.exists_by_key(_requests(spark, folder), _store(spark, folder))


def delete_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Apply delete requests: write the remaining rows as a new table version and
    the deleted keys that matched nothing beside it; returns the new version."""
    remaining, missing = store.delete_by_key(_requests(spark, folder), _store(spark, folder))
    out = new_output_dir(spark, "delete_by_key")
    missing.write.parquet(f"{out}/missing_keys")
    remaining.write.parquet(f"{out}/article_store")
    return spark.read.parquet(f"{out}/article_store").select("id", "version", "title", "source_file", "loaded_at")


# ---------------------------------------------------------------- loads and versioned changes


def load_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Whole batch load: every table written under a fresh folder; returns the article rows."""
    written = load.load_feed(_feed(spark, folder), new_output_dir(spark, "load_feed"))
    return load.load_result(written["articles"])


def dry_run(spark: SparkSession, folder: str) -> DataFrame:
    """What a load would store, per file, without storing article rows."""
    return load.dry_run(_feed(spark, folder))


def title_abstract(spark: SparkSession, folder: str) -> DataFrame:
    """Id, title and abstract of every current article."""
    return load.title_abstract(_feed(spark, folder))


def plain_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Id, title and abstract of every current article with inline markup removed."""
    return load.plain_corpus(_feed(spark, folder))


def write_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Current articles written as a table partitioned by id range; returns the bibliographic columns."""
    table = load.write_articles(_feed(spark, folder), f"{new_output_dir(spark, 'write_articles')}/articles")
    return table.select("id", *load.WRITE_COLUMNS)


def append_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Append the loaded current versions whose id is not stored yet, as a new table version."""
    out = new_output_dir(spark, "append_rows")
    candidates = load.write_table(load.current_rows(_feed(spark, folder)), f"{out}/candidates")
    decided, appended = store.append_rows(candidates, _store(spark, folder))
    decided = decided.select("id", "version", "title", "appended")
    decided.write.parquet(f"{out}/decisions")
    stored = _store(spark, folder)
    new_rows = appended.select(
        *[F.col(c) if c in appended.columns else F.lit(None).cast(stored.schema[c].dataType).alias(c) for c in stored.columns]
    ).withColumn("loaded_at", F.current_timestamp())
    stored.unionByName(new_rows).write.parquet(f"{out}/article_store")
    return spark.read.parquet(f"{out}/decisions")


def upsert_versioned(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the feed's current versions into the stored table as a new table version."""
    merged = updates.upsert_versioned(_store(spark, folder), _feed(spark, folder))
    out = new_output_dir(spark, "upsert_versioned")
    merged.write.parquet(f"{out}/merged")
    return spark.read.parquet(f"{out}/merged").select("id", "action", "version", "source_file")


def replace_children(spark: SparkSession, folder: str) -> DataFrame:
    """Keyword links after replacing the links of updated articles."""
    return updates.replace_children(_feed(spark, folder))


def apply_deletions(spark: SparkSession, folder: str) -> DataFrame:
    """Current versions after applying deletion notices.

    Writes the surviving current articles, every child, dimension and bridge
    table derived from them alone (so removed articles leave no child rows),
    and the listed PMIDs that matched no arrival. Returns id, version, file.
    """
    out = new_output_dir(spark, "apply_deletions")
    current, unmatched = updates.apply_deletions(_feed(spark, folder), out)
    load.write_tables(load.child_tables(current), out)
    load.write_table(unmatched, f"{out}/unmatched_deletions")
    return current.select("id", "version", "file_name")


def load_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Apply update files to the stored table; the new version is written under a fresh folder.

    Beside the new article table it writes the child changes: ``child_removed``
    lists the ids whose stored child and bridge rows are dropped (replaced or
    deleted articles) and ``children/<table>`` the rows that take their place,
    derived from the winning update records only. Deleted ids that were not
    stored are listed in ``missing_deleted_ids``.
    """
    out = new_output_dir(spark, "load_updates")
    store = _store(spark, folder)
    chosen, marks = updates.update_batch(_feed(spark, folder), out)
    rows, missing = updates.merge_updates(store, chosen.select("id", "version", "file_name", *load.article_columns()), marks)
    load.write_table(missing, f"{out}/missing_deleted_ids")
    table = load.write_table(rows, f"{out}/article_store")
    removed, winners = updates.child_changes(store, chosen, table)
    load.write_table(removed, f"{out}/child_removed")
    winners = load.write_table(winners, f"{out}/child_winners")
    load.write_tables(load.child_tables(winners), f"{out}/children")
    return table.select("id", "version", "title", "source_file", "changed")


def refresh_ranges(spark: SparkSession, folder: str, width: int = 1_000) -> DataFrame:
    """Keep the stored articles in ranges of ``width`` ids, apply the delete requests, then the feed.

    Returns the rows of each range after every step, and whether the step rewrote it.
    """
    table = ranges.create(updates.stored_current(_store(spark, folder)), f"{new_output_dir(spark, 'refresh_ranges')}/articles", width)
    left, _ = ranges.delete_keys(table, store.deleted_keys(_requests(spark, folder)))
    return ranges.range_sizes([table, left, ranges.upsert_articles(left, _feed(spark, folder))])


def article_history(spark: SparkSession, folder: str) -> DataFrame:
    """Which record of each article was current from which feed file to which, with their dates."""
    return history.dated_history(_feed(spark, folder), read_table(spark, folder, "feed_files"))


def rebase_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Write the feed's remaining articles as a fresh baseline of gzip files; returns their records, read back."""
    records = history.rebase_feed(read_table(spark, folder, "feed_records"), f"{new_output_dir(spark, 'rebase_feed')}/feed")
    files = records.select("file_name").distinct().withColumn("file_no", F.row_number().over(Window.orderBy("file_name")))  # one row per file
    parsed = valid_citations(parse_citations(records, keep_raw=True, need=()))
    return parsed.join(files, "file_name").select("id", "file_no", "record_no", "record_xml")


def maintain_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Load the baseline files, apply the update files to every table, and count each article's link and child rows."""
    out = new_output_dir(spark, "maintain_tables")
    feed = _feed(spark, folder)
    loaded = load.load_feed(feed.where(~F.col("file_name").contains("u")), f"{out}/baseline")
    return updates.count_children(changes.maintain_tables(loaded, feed, f"{out}/updated"))


def load_folder(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Load a folder of feed files into ``target``; returns the row count of every table of the model."""
    written = load.load_folder(spark, source, target)
    counts = [written[name].agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows")) for name in tables.TARGET_TABLES]
    return reduce(DataFrame.unionByName, counts)


def update_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    """What each update file does to the stored articles: inserts, replacements, deletions and the rest."""
    return updates.update_file_summary(_store(spark, folder), _feed(spark, folder))


# ---------------------------------------------------------------- table model and export


def create_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create every target table empty; returns the declared model."""
    return tables.create_tables(spark, new_output_dir(spark, "create_tables"))


def evolve_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The stored article table as the current model has it, read from its files as they are."""
    return tables.read_evolved(spark, table_path(folder, "article_store"), "articles")


def check_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Load the feed and check every table against its declaration: table_name, rows, and how many break which rule (column or repeated key)."""
    written = load.load_feed(_feed(spark, folder), new_output_dir(spark, "check_tables"))
    parts = []
    for name in tables.TARGET_TABLES:
        checked = tables.check_rows(written[name], name)
        counts = checked.select(F.explode(F.concat(F.array(F.lit("rows")), "errors")).alias("rule")).groupBy("rule").count()
        parts.append(counts.select(F.lit(name).alias("table_name"), "rule", F.col("count").alias("rows")))
    return reduce(DataFrame.unionByName, parts)


def link_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Link stored articles to the journal issues they appeared in, and requests to the PMIDs they ask for.

    Issues and PMIDs are stored once each, with ids from a register. Returns
    the rows of both link tables with the entity they point to.
    """
    out = new_output_dir(spark, "link_tables")
    wanted = {
        "jt_articles_issues": (_store(spark, folder), "id", ["journal_key", "volume", "issue"], "pagination"),
        "jt_requests_articles": (_requests(spark, folder), "request_id", ["pmid"], "action"),
    }
    parts = []
    for name, (source, left_id, keys, extra) in wanted.items():
        register = links.Register(spark, f"{out}/register/{name}")
        made = links.link_tables(source, left_id, keys, register, f"{out}/{name}", {"extra": F.col(extra)})
        named = made["links"].join(made["entities"].select("entity_id", "entity"), "entity_id")
        parts.append(named.select(F.lit(name).alias("link_table"), "left_id", "entity", "entity_id", "extra"))
    return reduce(DataFrame.unionByName, parts)


def export_jdbc(spark: SparkSession, folder: str, url: str | None = None, properties: dict | None = None) -> DataFrame:
    """Load the feed and write the article and child tables to a database over JDBC.

    Without ``url`` the tables go to an embedded Derby database in a fresh
    folder under the checkpoint root, which only this process can open.
    """
    written = load.load_feed(_feed(spark, folder), new_output_dir(spark, "export_jdbc"))
    if url is None:
        url = f"jdbc:derby:{new_output_dir(spark, 'export_jdbc_db')}/db;create=true"
        properties = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    chosen = {name: df.drop("id_range") for name, df in written.items() if name != "current"}
    return export.export_tables(chosen, url, properties)


# ---------------------------------------------------------------- feed files on storage


def scan_compressed(spark: SparkSession, path: str) -> DataFrame:
    """Citations read straight from a folder of plain, gzip or bzip2 feed files."""
    from citeweave.sources.files import read_feed_folder

    parsed = parse_citations(read_feed_folder(spark, path), need=())
    return parsed.select("file_name", "record_no", "pmid_text")
