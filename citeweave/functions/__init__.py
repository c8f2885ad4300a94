"""Column expressions used by the jobs: all built-in Spark functions, no UDFs."""

from citeweave.functions.dates import medline_year, publication_year, revision_date_number, revision_date
from citeweave.functions.numbers import is_digits, unsigned
from citeweave.functions.text import assemble_sections, strip_markup, wrap_verbatim
from citeweave.functions.flags import is_yes, is_retracted
from citeweave.functions.keys import composite_key, journal_key, surrogate_id

__all__ = [
    "medline_year",
    "publication_year",
    "revision_date_number",
    "revision_date",
    "is_digits",
    "unsigned",
    "assemble_sections",
    "strip_markup",
    "wrap_verbatim",
    "is_yes",
    "is_retracted",
    "composite_key",
    "journal_key",
    "surrogate_id",
]
