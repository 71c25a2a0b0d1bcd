"""Main text of web pages by tree scoring.

Every block of text earns points for its length and its commas and passes them
to its ancestors: in full to its parent, half to the next one and less further
up.  Each element's points are discounted by the share of its text that lies
inside links.  The element with the most points is the article, or the
``<article>`` or ``<main>`` around it.  Without these marks its siblings belong to it,
but for those that are mostly links; beside a marked article, only those that score nearly as well do.

Menus, forms, comments and the like are left out.  Names can mislead, so a form
or an element named like one is kept if it holds most of the page's paragraphs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|svg|iframe)\b(?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)(?:>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr img".split()
)
# Elements that never belong to the article's text.
APART = frozenset("nav header footer aside form button select menu dialog head object audio video canvas".split())
# Words in a class, id or role that mark such elements.
APART_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments complementary "
    "contentinfo cookie cookies consent disqus footer gdpr header hidden masthead menu modal nav navbar navigation "
    "newsletter notice notices pager pagination popup promo promotion related replies search share sharing sidebar "
    "social sponsor sponsored subscribe toolbar widget".split()
)
# Those of them that can hold more text than the article.
READER_WORDS = frozenset("comment comments disqus replies".split())
NEVER_APART = frozenset("html body main article".split())
# How surely an element is apart from the article.
FORM, MAYBE, LIKELY, SURELY = 1, 2, 3, 4
# A new element of the first kind ends an open element of the second kind.
ENDS_OPEN = {name: {name} for name in ("li", "tr", "option")} | {name: {"dt", "dd"} for name in ("dt", "dd")}
ENDS_OPEN |= {name: {"td", "th"} for name in ("td", "th")}


def _apartness(tag: str, attributes: str) -> int:
    if tag in APART:
        return FORM if tag == "form" else SURELY
    if tag in NEVER_APART or "=" not in attributes:
        return 0
    names = " ".join(a or b or c for a, b, c in NAMES.findall(attributes)).lower()
    words = APART_WORDS.intersection(re.split(r"[^a-z]+", names))
    # "has-comments" names what an element holds, not what it is.
    held = set(re.findall(r"\b(?:has|with|no)[-_]([a-z]+)", names))
    return LIKELY if words & READER_WORDS - held else MAYBE if words else 0


def _left_out(parents: list[int], tags: list[str], apart: list[int], blocks: list[tuple[int, str, int]]) -> list[bool]:
    """Whether each element is left out, with all that it holds.

    Text outside paragraphs counts only on pages without any, and only for
    forms: an advertisement is often longer than a short article.
    """
    surest = list(apart)
    for node in range(1, len(parents)):
        surest[node] = max(apart[node], surest[parents[node]])
    plain, limit = [0] * len(parents), SURELY
    for limit, holders in ((LIKELY, {"p"}), (SURELY, {"p"}), (MAYBE, set(tags))):
        for node, text, in_links in blocks:
            if surest[node] < limit and tags[node] in holders:
                plain[node] += max(0, len(text) - in_links)
        if any(plain):
            break
    for node in range(len(parents) - 1, 0, -1):
        plain[parents[node]] += plain[node]
    out = [False] * len(parents)
    for node in range(1, len(parents)):
        out[node] = out[parents[node]] or apart[node] > 0 and (apart[node] >= limit or 2 * plain[node] <= plain[0])
    return out


def main_text(html: str) -> str:
    """The article's text: blocks in page order joined by one space; empty if there is none."""
    parents, tags, apart = [0], ["html"], [0]
    blocks: list[tuple[int, str, int]] = []
    open_nodes, hidden_from, links = [0], 0, 0
    pieces: list[str] = []
    in_links, at = 0, 0

    def end_block() -> None:
        nonlocal in_links
        text = " ".join(unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            node = next(n for n in reversed(open_nodes) if tags[n] not in INLINE)
            blocks.append((node, text, in_links))
        in_links = 0

    def close_down_to(depth: int) -> None:
        nonlocal hidden_from, links
        links -= sum(tags[n] == "a" for n in open_nodes[depth:])
        del open_nodes[depth:]
        if hidden_from >= len(open_nodes):
            hidden_from = 0

    for token in TOKEN.finditer(html):
        if at < token.start() and not hidden_from:
            pieces.append(html[at : token.start()])
            in_links += (token.start() - at) * (links > 0)
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            end_block()
        if token["close"]:
            depth = next((i for i in range(len(open_nodes) - 1, 0, -1) if tags[open_nodes[i]] == tag), 0)
            # A stray end of an inline element does not end the block around it.
            if depth and not (tag in INLINE and any(tags[n] not in INLINE for n in open_nodes[depth:])):
                close_down_to(depth)
            continue
        if tag in VOID:
            continue
        if tag not in INLINE:
            ended = ENDS_OPEN.get(tag, ()) or {"p"}
            for i in range(len(open_nodes) - 1, 0, -1):
                name = tags[open_nodes[i]]
                if name in ended:
                    close_down_to(i)
                    break
                if name not in INLINE and name != "p":
                    break
        parents.append(open_nodes[-1])
        tags.append(tag)
        apart.append(_apartness(tag, token["attributes"]))
        open_nodes.append(len(tags) - 1)
        links += tag == "a"
        # Inside a line of text there is no block to judge later.
        if not hidden_from and tag in INLINE and apart[-1]:
            hidden_from = len(open_nodes) - 1
    if at < len(html) and not hidden_from:
        pieces.append(html[at:])
    end_block()
    out = _left_out(parents, tags, apart, blocks)
    blocks = [block for block in blocks if not out[block[0]]]
    if not blocks:
        return ""

    characters, linked, points = [0] * len(tags), [0] * len(tags), [0.0] * len(tags)
    for node, text, in_links in blocks:
        earned = 1 + text.count(",") + min(len(text) / 100, 3)
        holder, share = (parents[node] if tags[node] in ("p", "pre", "h1", "h2", "h3", "li") else node), 1.0
        level = node
        while True:
            characters[level] += len(text)
            linked[level] += min(in_links, len(text))
            if level == 0:
                break
            level = parents[level]
        for depth in range(1, 6):
            points[holder] += earned * share
            if holder == 0:
                break
            holder, share = parents[holder], 1 / (2 * depth)
    value = [p * (1 - part / max(1, whole)) for p, part, whole in zip(points, linked, characters, strict=True)]
    best = max(range(len(value)), key=value.__getitem__)
    keep = [False] * len(tags)
    keep[best] = True
    around, marked = [best], False
    while around[-1]:
        around.append(parents[around[-1]])
    for name in ("article", "main"):
        if whole := [node for node in around if tags[node] == name]:
            keep[whole[-1]] = marked = True
            break
    for node in range(1, len(tags)):
        if keep[parents[node]] and parents[node] != node:
            keep[node] = True
        elif best and node != best and parents[node] == parents[best]:
            if marked:  # what lies beside a marked article must be nearly as good
                keep[node] = linked[node] < characters[node] / 4 and value[node] >= max(10, value[best] / 5)
            else:
                keep[node] = tags[node] == "p" or linked[node] <= characters[node] / 2
    return " ".join(text for node, text, _ in blocks if keep[node])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text of each page's whole ``html``; empty for a null or empty page."""

    @F.arrow_udf("string")
    def extract(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for html in columns:
            yield pa.array([main_text(page.as_py() or "") for page in html], pa.string())

    return pages.withColumn("text", extract(F.col("html").cast("string")))
