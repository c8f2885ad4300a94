"""Main text of web pages: flat text blocks, sorted out by a small decision tree.

A page is cut into blocks wherever a block element begins or ends. A block is
described by its number of words, the share of them inside links, the same of
the blocks before and after it, and what the markup says about the region
around it. A decision tree, trained on the labelled blocks in ``LABELLED``,
decides which belong to the article. Pages that mark no article are thus
sorted out by their words and links.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.llm.columns import text_function
from citeweave.session import table_path

# Blocks of invented pages in page order: region, heading (h) or not (-), words, words in links, and whether
# they are main text (1). A blank line ends a page.
LABELLED = """
chrome - 1 1 0
chrome - 2 2 0
chrome - 9 0 0
article h 8 0 1
article - 85 0 1
article - 2 0 1
article - 40 6 1
article - 1 0 1
chrome - 12 1 0

chrome - 4 4 0
article h 3 0 1
article - 3 3 1
article - 120 2 1
article - 1 1 1
chrome - 60 0 0
article - 24 24 1
chrome - 35 2 0

plain - 1 1 0
plain - 2 2 0
plain - 6 6 0
plain h 7 0 1
plain - 64 3 1
plain - 18 0 1
plain - 110 0 1
plain - 5 0 1
plain - 33 4 1
plain - 3 3 0
plain - 8 7 0
plain - 6 0 0

plain - 3 2 0
plain - 4 4 0
plain h 5 0 1
plain - 28 0 1
plain - 41 1 1
plain h 3 0 1
plain - 75 5 1
plain h 2 0 0
plain - 6 6 0
plain - 7 7 0
plain - 12 10 0
plain - 4 0 0

plain - 1 1 0
plain - 1 1 0
plain - 1 1 0
chrome - 11 0 0
plain h 10 0 1
plain - 44 0 1
plain - 17 0 1
plain - 2 0 1
plain - 1 0 1
plain - 71 0 1
plain - 3 0 1
plain - 9 0 1
chrome - 12 0 0

plain - 2 2 0
plain - 1 1 0
plain h 6 0 1
plain - 1 0 1
plain - 4 0 1
plain - 130 0 1
plain h 2 0 1
plain - 12 0 1
plain - 1 0 1
chrome - 30 0 0

plain - 150 0 1

plain h 8 0 1
plain - 60 0 1
plain - 40 0 1

plain - 2 2 0
plain h 4 0 1
plain - 55 0 1
plain - 20 0 1
plain - 7 0 1

article - 3 0 1

chrome - 1 1 0
plain h 6 0 1
plain - 95 0 1

chrome - 1 1 0
plain h 11 0 1
plain - 5 0 1
plain - 1 0 1
plain - 2 0 1
plain - 7 0 1
chrome - 9 0 0

chrome h 2 0 0
chrome - 90 0 0
plain h 9 0 1
plain - 52 0 1
plain - 16 2 1
plain - 39 0 1
chrome - 45 3 0
chrome - 1 0 0
plain - 5 5 0
plain - 9 3 0
"""
REGIONS = {"chrome": 0, "plain": 1, "article": 2}

# Elements whose content is never shown as text.
UNSEEN = "script|style|template|noscript|iframe|svg|object|canvas|title|textarea|select|datalist|annotation|annotation-xml"
# Elements that end a block of text. A line break is white space inside its block.
BLOCKS = set(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol optgroup option p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
CHROME = set("nav aside footer form menu button dialog".split())
# What the class, id or role of a box calls menus, notices, adverts and comments.
HINTS = set(
    "ad ads advert advertisement advertisements adsense banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright disqus "
    "footer gdpr login masthead menu modal nav navbar navigation newsletter notice notification pager pagination popup promo promotion recommended "
    "related replies reply search share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split()
)
# Words that may stand beside those in a name: "related-posts" is a hint, "related-work" isn't.
FILLERS = set(
    "area articles bar block bottom box buttons container content form group inner item items left links list main outer panel post posts right "
    "section side site slot stories top unit wrap wrapper".split()
)
BOXES = set("div section aside ul ol dl table td header details figure iframe span p".split())
# The id of a section or paragraph is often made from its text, so it tells of readers' comments at most.
TITLED = set("section p".split())
REMARKS = set("comment comments disqus replies".split())

_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|(/?)([a-zA-Z][^\s/>]*+)([^>]*+)(?:>|\Z)|[!?/][^>]*+(?:>|\Z))", re.S
)
_NAMED = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_UNSEEN_END = {name: re.compile(rf"</{name}\b[^>]*(?:>|\Z)", re.I) for name in UNSEEN.split("|")}
_PART = re.compile(r"[a-z]+")


@dataclass
class Block:
    text: str
    words: int
    linked: int
    region: int
    heading: bool


def _hinted(name: str, attributes: str) -> bool:
    """Whether a box is named for something other than an article. Only whole names count, but for numbers."""
    if not attributes or name not in BOXES:
        return False
    for m in _NAMED.finditer(attributes):
        hints = REMARKS if name in TITLED and m[1].lower() == "id" else HINTS
        for word in (m[2] or m[3] or m[4] or "").lower().split():
            parts = set(_PART.findall(word))
            if parts & hints and parts <= HINTS | FILLERS:
                return True
    return False


def blocks_of(page: str) -> list[Block]:
    """Text blocks of a page in order, without empty ones. Broken markup ends where the page does.

    Some sites put the whole page into one form. A form is therefore chrome
    only if it holds neither an article or main element nor most of the words
    outside chrome, which shows at the end of the page. Until then, its blocks
    have a negative region that tells the form.
    """
    found: list[Block] = []
    open_: list[tuple[str, int]] = []  # containers, each with the region inside it
    text: list[str] = []
    linked: list[str] = []
    inside_of: Counter = Counter()  # how many containers of each name are open
    forms: list[bool] = []  # whether each holds an article or main element
    in_link = heading = False
    at, end = 0, len(page)

    def close() -> None:
        words = html.unescape("".join(text)).split()
        if words:
            links = len(html.unescape(" ".join(linked)).split())
            found.append(Block(" ".join(words), len(words), min(links, len(words)), open_[-1][1] if open_ else REGIONS["plain"], heading))
        text.clear()
        linked.clear()

    while at < end:
        m = _MARKUP.search(page, at)
        run = page[at : m.start() if m else end]
        if run:
            text.append(run)
            if in_link:
                linked.append(run)
        if not m:
            break
        at = m.end()
        name = (m[2] or m[5] or "").lower()
        ends, attributes = m[1] or m[4], m[3] or m[6] or ""
        if not name:
            continue
        if name in _UNSEEN_END and not ends:
            if not attributes.endswith("/"):
                stop = _UNSEEN_END[name].search(page, at)
                at = stop.end() if stop else end
            continue
        if name == "br":
            text.append(" ")
        elif name == "a":
            in_link = not ends
        if name in BLOCKS:
            close()
            in_link = in_link and name not in ("nav", "article", "footer")
            heading = not ends and name in ("h1", "h2", "h3", "h4", "h5", "h6")
            if open_ and open_[-1][0] == "p" or open_ and not ends and open_[-1][0] == name == "li":
                inside_of[open_.pop()[0]] -= 1
        if name in VOID:
            continue
        if ends:
            if inside_of[name]:
                close()
                closed = ""
                while closed != name:
                    closed = open_.pop()[0]
                    inside_of[closed] -= 1
            continue
        region = open_[-1][1] if open_ else REGIONS["plain"]
        inside = region
        if name == "form" and region != REGIONS["chrome"] and not _hinted(name, attributes):
            forms.append(False)
            inside = -len(forms)
        elif name in CHROME or name == "header" and region != REGIONS["article"] or _hinted(name, attributes):
            inside = REGIONS["chrome"]
        elif name in ("article", "main") and region != REGIONS["chrome"]:
            inside = REGIONS["article"]
            if region < 0:
                forms[-region - 1] = True
        if inside != region or name in BLOCKS and name not in ("p", "li") and not name.startswith("h"):
            if inside != region:
                close()
            open_.append((name, inside))
            inside_of[name] += 1
    close()
    if forms:
        words = Counter()
        for b in found:
            words[b.region] += b.words
        most = (words.total() - words[REGIONS["chrome"]]) / 2
        for b in found:
            if b.region < 0:
                b.region = REGIONS["plain" if forms[-b.region - 1] or words[b.region] > most else "chrome"]
    return found


def describe(blocks: list[Block]) -> np.ndarray:
    """A row of numbers per block: region, heading, then words and link share of the block, the one before and the one after."""
    own = np.array([(b.words, b.linked / b.words) for b in blocks], dtype=float).reshape(-1, 2)
    edge = np.zeros((1, 2))
    around = np.concatenate([edge, own, edge])
    kind = np.array([(b.region, b.heading) for b in blocks], dtype=float).reshape(-1, 2)
    return np.concatenate([kind, own, around[:-2], around[2:]], axis=1)


@dataclass
class Node:
    """A yes-no question on one number, or an answer where ``column`` is negative."""

    answer: bool
    column: int = -1
    limit: float = 0.0
    low: Node | None = None
    high: Node | None = None


def grow(x: np.ndarray, y: np.ndarray, depth: int = 6, fewest: int = 2) -> Node:
    """A decision tree by the largest drop in Gini impurity; ties go to the first column and the lowest limit."""
    node = Node(bool(2 * y.sum() >= len(y)))
    if depth == 0 or y.min() == y.max():
        return node
    best = 1e-12
    for column in range(x.shape[1]):
        values = np.unique(x[:, column])
        for limit in (values[1:] + values[:-1]) / 2:
            low = x[:, column] < limit
            n, m = low.sum(), (~low).sum()
            if min(n, m) < fewest:
                continue
            drop = y.mean() * (1 - y.mean()) * len(y) - sum(y[s].mean() * (1 - y[s].mean()) * s.sum() for s in (low, ~low))
            if drop > best + 1e-12:
                best, node.column, node.limit = drop, column, float(limit)
    if node.column >= 0:
        low = x[:, node.column] < node.limit
        node.low, node.high = grow(x[low], y[low], depth - 1, fewest), grow(x[~low], y[~low], depth - 1, fewest)
    return node


def decide(node: Node, x: np.ndarray) -> np.ndarray:
    if node.column < 0:
        return np.full(len(x), node.answer)
    low = x[:, node.column] < node.limit
    out = np.empty(len(x), dtype=bool)
    out[low], out[~low] = decide(node.low, x[low]), decide(node.high, x[~low])
    return out


def train(table: str = LABELLED) -> Node:
    """The tree for a table written like ``LABELLED``."""
    rows, labels = [], []
    for page in table.strip().split("\n\n"):
        fields = [line.split() for line in page.splitlines()]
        rows.append(describe([Block("", int(w), int(a), REGIONS[r], h == "h") for r, h, w, a, _ in fields]))
        labels += [keep == "1" for *_, keep in fields]
    return grow(np.concatenate(rows), np.array(labels, dtype=float))


def main_text(page: str, tree: Node) -> str:
    """Text of the page's main blocks, one per line; "" if there is none."""
    blocks = blocks_of(page)
    if not blocks:
        return ""
    return "\n".join(b.text for b, keep in zip(blocks, decide(tree, describe(blocks))) if keep)


def extract(pages: DataFrame, tree: Node | None = None) -> DataFrame:
    """``pages`` with ``text``, the main text of ``html`` ("" for null, empty or textless pages)."""
    tree = tree or train()
    return pages.withColumn("text", text_function(lambda pages: pd.DataFrame({"text": [main_text(p, tree) for p in pages]}), "text string")("html")["text"])


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text and its length in characters for every page."""
    pages = spark.read.parquet(table_path(folder, "pages")).select("page_id", "url", "html")
    return extract(pages).select("page_id", "url", "text").withColumn("n_chars", F.length("text").cast("long"))
