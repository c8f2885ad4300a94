"""Publication and revision dates.

MEDLINE gives a publication year either as a ``Year`` element or inside a
free-text ``MedlineDate`` (``2000-2001``, ``1999-00``, ``Fall 2017``, ``n.d.``).
The year rules below are the feed's fixed rules, applied in order, first
match wins:

1. Starts with ``Summer``, ``Winter``, ``Spring`` or ``Fall``: the second
   space-separated token, as a number.
2. Exactly five bytes long: the whole text as a number.
3. Fifth byte is ``-``: split on ``-``; the second piece if it is four bytes
   long, else the first; as a number.
4. Otherwise the first four bytes of the first space-separated token.

A piece that is not all digits gives NULL rather than an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from citeweave.functions.numbers import unsigned

# Season words that open a seasonal MedlineDate.
SEASON_PREFIXES = ("Summer", "Winter", "Spring", "Fall")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def medline_year(c) -> Column:
    """Year of a free-text MedlineDate by the feed's rules; NULL when no rule yields digits."""
    md = _col(c)
    tokens = F.split(md, " ", -1)
    dash_pieces = F.split(md, "-", -1)
    seasonal = F.lit(False)
    for prefix in SEASON_PREFIXES:
        seasonal = seasonal | md.startswith(prefix)
    second_token = F.when(F.size(tokens) >= 2, F.element_at(tokens, 2))
    second_piece = F.when(F.size(dash_pieces) >= 2, F.element_at(dash_pieces, 2))
    range_pick = F.when(F.octet_length(second_piece) == 4, second_piece).otherwise(F.element_at(dash_pieces, 1))
    first_token = F.element_at(tokens, 1)
    # Bytes and characters agree on the first four positions whenever those
    # are ASCII digits, so a character prefix check is exact here.
    lead = F.when(F.octet_length(first_token) >= 4, F.substring(first_token, 1, 4))
    fifth_byte = F.substring(F.encode(md, "UTF-8"), 5, 1)
    year = (
        F.when(md.isNull(), F.lit(None))
        .when(seasonal, unsigned(second_token, as_type="int"))
        .when(F.octet_length(md) == 5, unsigned(md, as_type="int"))
        .when(fifth_byte == F.lit(b"-"), unsigned(range_pick, as_type="int"))
        .otherwise(unsigned(lead, as_type="int"))
    )
    return year.cast("int")


def publication_year(year_text, medline_date) -> Column:
    """``PubDate/Year`` when present and all digits; the MedlineDate year only when Year is absent."""
    y = _col(year_text)
    return (
        F.when(y.isNotNull(), unsigned(y, as_type="int"))
        .otherwise(medline_year(medline_date))
        .cast("int")
    )


def _first_present(*dates) -> Column:
    return F.coalesce(*[_col(d) for d in dates])


def revision_date_number(revised, completed, created) -> Column:
    """Year, Month and Day texts of the first present date, concatenated as written, as a number."""
    d = _first_present(revised, completed, created)
    text = F.concat(
        F.coalesce(d["Year"], F.lit("")),
        F.coalesce(d["Month"], F.lit("")),
        F.coalesce(d["Day"], F.lit("")),
    )
    return F.when(d.isNotNull(), unsigned(text))


def revision_date(revision_number) -> Column:
    """The ``YYYYMMDD`` revision number as a calendar date; NULL when it is not a valid date."""
    n = _col(revision_number).cast("string")
    return F.when(F.length(n) == 8, F.try_to_date(n, "yyyyMMdd"))
