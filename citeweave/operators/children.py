"""Child rows of current articles: one row per list element, with its position.

Each job takes the current articles (one row per ``id``, see
:func:`citeweave.operators.citations.current_articles`) carrying just the
nested list it needs, and explodes it in place: no shuffle beyond the one that
chose the current version. Positions are 0-based; an absent list gives no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.functions.flags import is_yes
from citeweave.functions.numbers import is_digits, unsigned
from citeweave.operators.citations import current_articles

# The nested list each child job needs from a citation.
CHILD_LISTS: dict[str, str] = {
    "keywords": "mc.KeywordList",
    "authors": "mc.Article.AuthorList.Author",
    "comments": "mc.CommentsCorrectionsList.CommentsCorrections",
    "publication_types": "mc.Article.PublicationTypeList.PublicationType",
    "headings": "mc.MeshHeadingList.MeshHeading",
    "chemicals": "mc.ChemicalList.Chemical",
    "article_ids": "pd.ArticleIdList.ArticleId",
    "other_ids": "mc.OtherID",
    "data_banks": "mc.Article.DataBankList.DataBank",
    "sections": "mc.Article.Abstract.AbstractText",
    "elocations": "mc.Article.ELocationID",
    "suppl_mesh": "mc.SupplMeshList.SupplMeshName",
    "genes": "mc.GeneSymbolList.GeneSymbol",
}

TRUNCATION_MARK = "(ABSTRACT TRUNCATED AT 250 WORDS)"


def current_with(records: DataFrame, *lists: str, extra: dict | None = None) -> DataFrame:
    """Current articles carrying the named child lists (and any extra payload)."""
    payload = {name: F.col(CHILD_LISTS[name]) for name in lists}
    payload.update(extra or {})
    return current_articles(records, payload)


def _explode(cur: DataFrame, list_col: str, carry: tuple = ()) -> DataFrame:
    return cur.select(F.col("id").alias("article_id"), *carry, F.posexplode(list_col).alias("pos", "e")).withColumn(
        "pos", F.col("pos").cast("int")
    )


def unnest_keywords(cur: DataFrame, carry: tuple = ()) -> DataFrame:
    """Keyword occurrences over all keyword lists, in document order, with the list's owner."""
    flat = F.flatten(
        F.transform(
            F.col("keywords"),
            lambda l: F.transform(
                F.coalesce(l["Keyword"], F.array()),
                lambda k: F.struct(l["_Owner"].alias("owner"), k["_MajorTopicYN"].alias("flag"), k["_VALUE"].alias("name")),
            ),
        )
    )
    e = cur.select("id", *carry, flat.alias("kw"))
    return _explode(e, "kw", carry).select(
        "article_id",
        *carry,
        "pos",
        F.col("e.owner").alias("owner"),
        is_yes("e.flag").alias("major_topic"),
        F.coalesce(F.col("e.name"), F.lit("")).alias("name"),
    )


def unnest_authors(cur: DataFrame, carry: tuple = ()) -> DataFrame:
    e = _explode(cur, "authors", carry)
    return e.select(
        "article_id",
        *carry,
        "pos",
        F.col("e.LastName").alias("last_name"),
        F.col("e.ForeName").alias("first_name"),
        F.col("e.CollectiveName").alias("collective_name"),
        F.element_at(F.col("e.Identifier"), 1)["_VALUE"].alias("identifier"),
        F.element_at(F.col("e.Identifier"), 1)["_Source"].alias("identifier_source"),
        F.coalesce(F.col("e.Affiliation"), F.element_at(F.col("e.AffiliationInfo"), 1)["Affiliation"]).alias("affiliation"),
    )


def citation_edges(cur: DataFrame) -> DataFrame:
    """References whose type is exactly ``Cites`` and whose PMID is all digits."""
    e = _explode(cur, "comments")
    cites = e.where((F.col("e._RefType") == F.lit("Cites")) & F.coalesce(is_digits("e.PMID._VALUE"), F.lit(False)))
    return cites.select("article_id", "pos", unsigned("e.PMID._VALUE").alias("cited_pmid")).where(
        F.col("cited_pmid").isNotNull()
    )


def unnest_publication_types(cur: DataFrame) -> DataFrame:
    e = _explode(cur, "publication_types")
    return e.select("article_id", "pos", F.col("e._UI").alias("ui"), F.col("e._VALUE").alias("name"))


def unnest_mesh_descriptors(cur: DataFrame, carry: tuple = ()) -> DataFrame:
    e = _explode(cur, "headings", carry)
    d = F.col("e.DescriptorName")
    return e.select(
        "article_id",
        *carry,
        "pos",
        d["_VALUE"].alias("name"),
        d["_UI"].alias("ui"),
        d["_Type"].alias("type"),
        is_yes(d["_MajorTopicYN"]).alias("major_topic"),
    )


def unnest_mesh_qualifiers(cur: DataFrame) -> DataFrame:
    h = _explode(cur, "headings").select(
        "article_id", F.col("pos").alias("heading_pos"), F.col("e.DescriptorName._UI").alias("descriptor_ui"), F.col("e.QualifierName").alias("q")
    )
    q = h.select("article_id", "heading_pos", "descriptor_ui", F.posexplode("q").alias("pos", "e"))
    return q.select(
        "article_id",
        "heading_pos",
        F.col("pos").cast("int").alias("pos"),
        "descriptor_ui",
        F.col("e._VALUE").alias("name"),
        F.col("e._UI").alias("ui"),
        is_yes("e._MajorTopicYN").alias("major_topic"),
    )


def unnest_chemicals(cur: DataFrame, carry: tuple = ()) -> DataFrame:
    e = _explode(cur, "chemicals", carry)
    return e.select(
        "article_id",
        *carry,
        "pos",
        F.col("e.RegistryNumber").alias("registry"),
        F.col("e.NameOfSubstance._VALUE").alias("name"),
        F.col("e.NameOfSubstance._UI").alias("ui"),
    )


def unnest_article_ids(cur: DataFrame) -> DataFrame:
    e = _explode(cur, "article_ids")
    return e.select("article_id", "pos", F.col("e._IdType").alias("type"), F.col("e._VALUE").alias("other_article_id"))


def unnest_other_ids(cur: DataFrame) -> DataFrame:
    e = _explode(cur, "other_ids")
    return e.select("article_id", "pos", F.col("e._Source").alias("source"), F.col("e._VALUE").alias("other_id"))


def unnest_data_banks(cur: DataFrame) -> DataFrame:
    """One row per accession number; a bank without numbers still gives one row (pos and number NULL)."""
    b = _explode(cur, "data_banks").select(
        "article_id",
        F.col("pos").alias("bank_pos"),
        F.col("e.DataBankName").alias("bank_name"),
        F.col("e.AccessionNumberList.AccessionNumber").alias("numbers"),
    )
    return b.select("article_id", "bank_pos", "bank_name", F.posexplode_outer("numbers").alias("pos", "number")).select(
        "article_id", "bank_pos", "bank_name", F.col("pos").cast("int").alias("pos"), "number"
    )


def unnest_abstract_sections(cur: DataFrame) -> DataFrame:
    e = _explode(cur, "sections")
    text = F.coalesce(F.col("e._VALUE"), F.lit(""))
    return e.select(
        "article_id",
        F.col("pos").alias("ord"),
        F.col("e._Label").alias("label"),
        F.col("e._NlmCategory").alias("nlm_category"),
        text.alias("text"),
        text.contains(TRUNCATION_MARK).alias("truncated_at_250"),
    )


def unnest_elocations(cur: DataFrame) -> DataFrame:
    e = _explode(cur, "elocations")
    return e.select(
        "article_id", "pos", F.col("e._EIdType").alias("eid_type"), is_yes("e._ValidYN").alias("valid"), F.col("e._VALUE").alias("text")
    )


def unnest_suppl_mesh(cur: DataFrame) -> DataFrame:
    e = _explode(cur, "suppl_mesh")
    return e.select("article_id", "pos", F.col("e._Type").alias("type"), F.col("e._UI").alias("ui"), F.col("e._VALUE").alias("name"))


def unnest_genes(cur: DataFrame) -> DataFrame:
    e = _explode(cur, "genes")
    return e.select("article_id", "pos", F.col("e").alias("name"))


UNNEST = {
    "keywords": unnest_keywords,
    "authors": unnest_authors,
    "comments": citation_edges,
    "publication_types": unnest_publication_types,
    "headings": unnest_mesh_descriptors,
    "chemicals": unnest_chemicals,
    "article_ids": unnest_article_ids,
    "other_ids": unnest_other_ids,
    "data_banks": unnest_data_banks,
    "sections": unnest_abstract_sections,
    "elocations": unnest_elocations,
    "suppl_mesh": unnest_suppl_mesh,
    "genes": unnest_genes,
}
