"""Fixed parse schemas for MEDLINE citation XML.

Every leaf is read as a string so that text keeps its written form (month
``02`` stays ``02``, PMID `` 12`` keeps its space); typing happens later in
explicit, null-on-failure column expressions. Attributes carry a ``_`` prefix
and element text under an attribute-bearing element is ``_VALUE``.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import lru_cache

from pyspark.sql.types import ArrayType, DataType, StructField, StructType

_DATE = "struct<Year: string, Month: string, Day: string>"

CITATION_SCHEMA = f"""
MedlineCitation struct<
  PMID: struct<_VALUE: string, _Version: string>,
  DateCreated: {_DATE},
  DateCompleted: {_DATE},
  DateRevised: {_DATE},
  Article: struct<
    Journal: struct<
      ISSN: string, Title: string, ISOAbbreviation: string,
      JournalIssue: struct<Volume: string, Issue: string,
        PubDate: struct<Year: string, Month: string, Day: string, MedlineDate: string>>>,
    ArticleTitle: string,
    Pagination: struct<MedlinePgn: string>,
    ELocationID: array<struct<_VALUE: string, _EIdType: string, _ValidYN: string>>,
    Abstract: struct<CopyrightInformation: string,
      AbstractText: array<struct<_VALUE: string, _Label: string, _NlmCategory: string>>>,
    AuthorList: struct<Author: array<struct<
      LastName: string, ForeName: string, Initials: string, CollectiveName: string, Affiliation: string,
      AffiliationInfo: array<struct<Affiliation: string>>,
      Identifier: array<struct<_VALUE: string, _Source: string>>>>>,
    Language: array<string>,
    DataBankList: struct<DataBank: array<struct<DataBankName: string,
      AccessionNumberList: struct<AccessionNumber: array<string>>>>>,
    PublicationTypeList: struct<PublicationType: array<struct<_VALUE: string, _UI: string>>>>,
  MedlineJournalInfo: struct<Country: string, MedlineTA: string, NlmUniqueID: string>,
  ChemicalList: struct<Chemical: array<struct<RegistryNumber: string,
    NameOfSubstance: struct<_VALUE: string, _UI: string>>>>,
  SupplMeshList: struct<SupplMeshName: array<struct<_VALUE: string, _Type: string, _UI: string>>>,
  CommentsCorrectionsList: struct<CommentsCorrections: array<struct<_RefType: string,
    PMID: struct<_VALUE: string, _Version: string>>>>,
  GeneSymbolList: struct<GeneSymbol: array<string>>,
  MeshHeadingList: struct<MeshHeading: array<struct<
    DescriptorName: struct<_VALUE: string, _UI: string, _MajorTopicYN: string, _Type: string>,
    QualifierName: array<struct<_VALUE: string, _UI: string, _MajorTopicYN: string>>>>>,
  OtherID: array<struct<_VALUE: string, _Source: string>>,
  KeywordList: array<struct<_Owner: string,
    Keyword: array<struct<_VALUE: string, _MajorTopicYN: string>>>>,
  CoiStatement: string>,
PubmedData struct<ArticleIdList: struct<ArticleId: array<struct<_VALUE: string, _IdType: string>>>>,
_corrupt_record string
"""

DELETION_SCHEMA = "PMID array<struct<_VALUE: string, _Version: string>>, _corrupt_record string"

# Keeps no content: tells only whether an element is well-formed.
WELL_FORMED_SCHEMA = "_corrupt_record string, _none string"

PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "ignoreSurroundingSpaces": "false",
    "attributePrefix": "_",
    "valueTag": "_VALUE",
}

# Elements whose content is kept exactly as written, inner markup and entity
# escapes included; they are wrapped in CDATA before parsing.
VERBATIM_ELEMENTS = ("ArticleTitle", "AbstractText", "Keyword")

# Where each verbatim element sits in the citation schema.
VERBATIM_PATHS = {
    "ArticleTitle": ("MedlineCitation", "Article", "ArticleTitle"),
    "AbstractText": ("MedlineCitation", "Article", "Abstract", "AbstractText"),
    "Keyword": ("MedlineCitation", "KeywordList", "Keyword"),
}

# Parts every parse keeps: the PMID, and Article and Journal, whose presence
# decides whether a citation can be loaded.
BASE_PATHS = (("MedlineCitation", "PMID"), ("MedlineCitation", "Article", "Journal", "ISSN"))

# Column names a parsed citation is exposed under, and the element each stands for.
ROOTS = {"mc": "MedlineCitation", "pd": "PubmedData"}
_REFERENCE = re.compile(r"(?<![\w.])(mc|pd)((?:\.[A-Za-z_]\w*)*)((?:\['[A-Za-z_]\w*'\])*)")


@lru_cache(maxsize=1)
def citation_struct() -> StructType:
    return StructType.fromDDL(CITATION_SCHEMA)


def referenced_paths(columns: Iterable) -> set[tuple[str, ...]]:
    """Element paths of the parsed citation that the given column expressions read.

    A column such as ``mc.Article['Journal']['ISSN']`` reads
    ``MedlineCitation/Article/Journal/ISSN``; everything below a referenced
    element is kept, so nested access inside higher-order functions is covered.
    """
    out: set[tuple[str, ...]] = set()
    for c in columns:
        for m in _REFERENCE.finditer(str(c)):
            dotted = [p for p in m.group(2).split(".") if p]
            bracketed = re.findall(r"\['(\w+)'\]", m.group(3))
            out.add((ROOTS[m.group(1)], *dotted, *bracketed))
    return out


def _keep(dt: DataType, tree) -> DataType:
    if tree is True:
        return dt
    if isinstance(dt, ArrayType):
        return ArrayType(_keep(dt.elementType, tree), dt.containsNull)
    if isinstance(dt, StructType):
        return StructType([StructField(f.name, _keep(f.dataType, tree[f.name]), f.nullable) for f in dt.fields if f.name in tree])
    return dt


def pruned_schema(paths: Iterable[tuple[str, ...]] | None) -> StructType:
    """The citation schema cut down to ``paths`` (plus the parts every parse needs).

    ``None`` keeps the full schema. Parsing a narrow schema is several times
    cheaper than the full one; presence of a kept element is unaffected.
    """
    full = citation_struct()
    if paths is None:
        return full
    tree: dict = {"_corrupt_record": True}
    for path in [*BASE_PATHS, *paths]:
        node = tree
        for i, part in enumerate(path):
            if node is True:
                break
            if i == len(path) - 1:
                node[part] = True
            else:
                if node.get(part) is True:
                    break
                node = node.setdefault(part, {})
    return _keep(full, tree)


def has_path(schema: DataType, path: tuple[str, ...]) -> bool:
    dt = schema
    for part in path:
        while isinstance(dt, ArrayType):
            dt = dt.elementType
        if not isinstance(dt, StructType) or part not in dt.fieldNames():
            return False
        dt = dt[part].dataType
    return True
