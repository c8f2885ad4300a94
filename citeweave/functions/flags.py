"""Boolean flags read from attributes and type lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Publication type UIs that mark an article as retracted: "Retraction of
# Publication" (a retraction notice) and "Retracted Publication".
RETRACTION_TYPE_UIS = ("D016440", "D016441")


def is_yes(c) -> Column:
    """Only the exact text ``Y`` is true; anything else, or absent, is false."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c == F.lit("Y"), F.lit(False))


def is_retracted(publication_types) -> Column:
    """True if any publication type UI is a retraction UI; false also when there are no types."""
    types = F.col(publication_types) if isinstance(publication_types, str) else publication_types
    return F.coalesce(
        F.exists(types, lambda t: t["_UI"].isin(*RETRACTION_TYPE_UIS)),
        F.lit(False),
    )
