"""Strict unsigned decimal parsing.

A value parses only when it is one or more ASCII digits and nothing else: no
sign, no spaces, no other digit scripts. ``try_cast`` alone accepts ``" 12"``
and ``"+12"``, so the digit guard comes first. Failures become NULL instead of
failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_digits(c) -> Column:
    """True when the text is one or more ASCII digits; NULL for NULL input."""
    c = _col(c)
    return (F.length(c) > 0) & (F.length(F.translate(c, "0123456789", "")) == 0)


def unsigned(c, limit: int | None = None, as_type: str = "bigint") -> Column:
    """Parse ``c`` as an unsigned decimal below ``limit``; NULL when it does not parse or fit."""
    c = _col(c)
    # Leading zeros do not change the value; drop them so long zero-padded
    # texts still fit the decimal used for the range check.
    trimmed = F.regexp_replace(c, r"^0+(?=[0-9])", "")
    value = F.when(is_digits(c) & (F.length(trimmed) <= 30), trimmed.try_cast("decimal(38,0)"))
    if limit is not None:
        value = F.when(value < F.lit(limit), value)
    return value.try_cast(as_type)
