"""Text handling for titles, abstracts and keywords."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from citeweave.sources.schema import VERBATIM_ELEMENTS


# Start tag of a named element that has content.
_OPEN = r"<({names})(?:\s[^>]*)?(?<!/)>"
CDATA = "<![CDATA["

# A markup tag: '<' directly followed by a name (or '/' and a name), optional
# attributes, then '>'. A quoted value may hold a '>' itself. Entity escapes
# such as '&lt;' are not tags.
TAG_PATTERN = r"""</?[A-Za-z_][-A-Za-z0-9_.:]*(?:\s(?:[^<>"']|"[^"<]*"|'[^'<]*')*+)?/?>"""


def wrap_verbatim(xml, names=VERBATIM_ELEMENTS) -> Column:
    """Wrap the content of each named element in CDATA so the XML parser hands
    back inner markup and entity escapes untouched.

    CDATA sections that an element already holds, anywhere in its content,
    give way to the text inside them.
    """
    c = F.col(xml) if isinstance(xml, str) else xml
    if not names:
        return c
    either = "|".join(names)
    start = _OPEN.format(names=either)

    def unmark(piece: Column) -> Column:
        return F.when(piece.rlike(f"^{start}"), F.regexp_replace(piece, r"<!\[CDATA\[|\]\]>", "")).otherwise(piece)

    # Each named element becomes a piece of its own.
    pieces = F.split(c, rf"(?=<(?:{either})[\s>])|(?<=</(?:{either})>)")
    plain = F.when(F.contains(c, F.lit(CDATA)), F.array_join(F.transform(pieces, unmark), "")).otherwise(c)
    # Possessive, so that long texts are passed over in one go and not letter by letter.
    content = r"[^<]*+(?:<(?!/\1>)[^<]*+)*+"
    return F.regexp_replace(plain, rf"<({either})((?:\s[^>]*)?(?<!/)>)({content})</\1>", "<$1$2<![CDATA[$3]]></$1>")


def holds_markup(wrapped: Column) -> Column:
    """Whether :func:`wrap_verbatim` has hidden a tag or an escape from the parser in this text."""
    return wrapped.rlike(r"<!\[CDATA\[[^\]<&]*+(?:\](?!\]>)[^\]<&]*+)*+[<&]")


def assemble_sections(sections) -> Column:
    """One space before each section's text, in order, all concatenated.

    Empty sections still add their space; NULL when there are no sections.
    """
    s = F.col(sections) if isinstance(sections, str) else sections
    joined = F.array_join(F.transform(s, lambda x: F.concat(F.lit(" "), F.coalesce(x["_VALUE"], F.lit("")))), "")
    return F.when(F.size(s) > 0, joined)


def strip_markup(text) -> Column:
    """Remove every markup tag, keeping the text between tags and all entity escapes.

    Removing one tag can join two fragments into a new tag (``<<i>b>``), so the
    replacement is repeated; each productive pass removes at least one ``<``,
    which bounds the number of passes by the count of ``<`` characters.
    """
    t = F.col(text) if isinstance(text, str) else text
    first = F.regexp_replace(t, TAG_PATTERN, "")
    remaining = F.length(first) - F.length(F.replace(first, F.lit("<"), F.lit("")))
    again = F.aggregate(
        F.sequence(F.lit(1), F.greatest(remaining, F.lit(1))),
        first,
        lambda acc, _: F.when(acc.rlike(TAG_PATTERN), F.regexp_replace(acc, TAG_PATTERN, "")).otherwise(acc),
    )
    return F.when(t.isNull(), F.lit(None).cast("string")).when(remaining > 0, again).otherwise(first)
