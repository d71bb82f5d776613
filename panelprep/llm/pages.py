"""Main text of web pages by the maximum-scoring run of blocks.

A page becomes blocks of text, each with what stands around it. Words score positive and tags negative;
how much depends on weights learned from pages that mark their article themselves. One linear scan
finds the contiguous run of blocks with the largest sum, and inside it the blocks that belong to
menus, notices, forms or comments are left out.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelprep.llm.spans import text_function
from panelprep.llm.tables import bounded_sample

# Attributes up to the end of a tag. A tag that is never closed takes the rest of the page, as in browsers, so every part of a
# page is read once.
ATTRIBUTES = r"(?:[^>=]|=\s*(?:\"[^\"]*\"|'[^']*')?)*+(?:>|\Z)"
TOKEN = re.compile(rf"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)|</?([a-zA-Z][a-zA-Z0-9:-]*)({ATTRIBUTES})", re.S)
RAW = re.compile(rf"(?i)<(script|style|noscript|template|svg|textarea|title|iframe|object)\b{ATTRIBUTES}.*?(?:</\1\s*>|\Z)", re.S)
NAMES = re.compile(r"(?i)(?<![\w-])(class|id|role|itemprop|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))")
SPACE = re.compile(r"\s+")
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark math meter nobr q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CONTENT = frozenset("article main".split())
#: What a block that is left out anyway costs a run, whatever its length.
ASIDE_COST = 1.0
#: Elements that hold no article text.
ASIDE = frozenset("nav footer aside form button select dialog menu head script style noscript template iframe".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Names in class, id and role values that mark page furniture. The first group counts as part of a name too; the
#: second holds ordinary words, which ids made from headings contain as well, and counts only as a whole name.
FURNITURE = re.compile(
    r"(?i)(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|cookies?|gdpr|popup|newsletter|disqus|sidebar|widget|breadcrumbs?|pagination|pager|"
    r"footer|masthead|toolbar|navbar|contentinfo)(?:$|[\s_-])|"
    r"(?:^|\s)(?:(?:site|main|page|post|top|user)[_-])?(?:promo\w*|banner|consent|notice|alert|modal|subscribe|comments?|replies|reply|respond|"
    r"side|related|recommend\w*|share|sharing|social|nav|navigation|menu|header|login|signup|search|complementary)"
    r"(?:[_-](?:area|articles?|bar|box|buttons?|container|content|form|icons?|items?|links?|list|menu|news|posts?|section|stories|wrapper))*(?:[_-]?\d+)?(?:$|\s)"
)
#: An element marked by its name or as a form is no furniture if it holds at least this share of the page's words.
WHOLE_PAGE = 0.8
#: Elements nested deeper than this are taken as standing side by side, as browsers do.
DEEPEST = 200


def _furniture(name: str, attributes: str) -> bool:
    """Whether names mark an element as furniture; a label of several words is one name."""
    if name in ("html", "body", *CONTENT, *HEADINGS):
        return False
    values = ((kind.lower(), "".join(value)) for kind, *value in NAMES.findall(attributes))
    return bool(FURNITURE.search(" ".join("-".join(value.split()) if kind == "aria-label" else value for kind, value in values)))


def blocks(html: str) -> list[tuple[str, tuple[str, ...], bool, int, bool]]:
    """Blocks of a page in order: text, features, part of page furniture, tags before it, in a marked article."""
    html = RAW.sub(" ", html)
    # Open elements with what they and those around them say: name, furniture mark, inside a marked article, a header,
    # another element without article text, or an inline advert.
    open_tags: list[tuple[str, int, bool, bool, bool, bool]] = []
    found, parts, at, tags = [], [], 0, 0
    linked, number = 0, 0
    # Words in each element that only its name or a form tag marks, and in the page without its other furniture.
    inside, total = Counter(), 0
    nothing = ("", 0, False, False, False, False)

    def close() -> None:
        nonlocal linked, tags, total
        text = SPACE.sub(" ", unescape("".join(parts))).strip()
        if text:
            _, _, article, header, other, _ = open_tags[-1] if open_tags else nothing
            aside = other or header and not article
            named = [] if aside else [tag[1] for tag in open_tags if tag[1] and tag[0] not in INLINE]
            if not aside:
                words = len(text.split())
                total += words
                inside.update(dict.fromkeys(named, words))
            near = tuple(dict.fromkeys(tag[0] for tag in open_tags[-3:])) + (("linked",) if 2 * linked > len(text) else ())
            found.append((text, near, aside, named, tags, article))
            tags = 0
        parts.clear()
        linked = 0

    def leave(name: str) -> None:
        """Close the innermost open element of this name and all inside it."""
        depth = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == name), None)
        if depth is not None:
            del open_tags[depth:]

    for token in TOKEN.finditer(html):
        if not (open_tags and open_tags[-1][5]):
            parts.append(html[at : token.start()])
        if any(tag[0] == "a" for tag in open_tags[-2:]):
            linked += token.start() - at
        at = token.end()
        if not token[1]:
            continue
        name, closing = token[1].lower(), html[token.start() + 1] == "/"
        tags += 1
        if name == "br":
            parts.append(" ")
        elif name not in INLINE:
            close()
        if closing:
            leave(name)
        elif name not in VOID and not token[2].rstrip(">").endswith("/"):
            if name in ("p", "li", "tr", "td", "option"):
                outer = next((tag[0] for tag in reversed(open_tags) if tag[0] not in INLINE), None)
                if outer == name:
                    leave(name)
            number += 1
            _, _, article, header, other, advert = open_tags[-1] if open_tags else nothing
            marked = name == "form" or _furniture(name, token[2])
            if len(open_tags) < DEEPEST:
                open_tags.append((
                    name, number if marked else 0, article or name in CONTENT, header or name == "header",
                    other or name in ASIDE and name != "form", name in INLINE and (advert or marked),
                ))
    if not (open_tags and open_tags[-1][5]):
        parts.append(html[at:])
    close()
    return [
        (text, near, aside or any(inside[mark] < WHOLE_PAGE * total for mark in named), tags, article)
        for text, near, aside, named, tags, article in found
    ]


def learn_weights(pages: DataFrame, key: str, html_col: str = "html", rows: int = 2000) -> dict[str, float]:
    """Log-odds that a word stands in an article, by the tags around it, from at most ``rows`` pages that mark theirs.

    Tags around fewer than 20 words are left out: they say nothing yet.
    """
    marked = pages.where(F.lower(html_col).rlike("<(article|main)[ >]")).select(F.col(key).alias("key"))
    chosen = F.broadcast(bounded_sample(marked, "key", rows))

    def count(texts: pa.Array) -> pa.Array:
        result = []
        for html in texts.to_pylist():
            seen = Counter()
            for text, near, aside, _, article in blocks(html or ""):
                for feature in near:
                    seen[feature, article and not aside] += len(text.split())
            result.append([{"feature": f, "inside": inside, "words": n} for (f, inside), n in seen.items()])
        return pa.array(result, pa.list_(pa.struct([("feature", pa.string()), ("inside", pa.bool_()), ("words", pa.int64())])))

    counted = pages.join(chosen, pages[key] == chosen.key, "left_semi").select(
        F.explode(text_function(count, "array<struct<feature:string,inside:boolean,words:long>>")(html_col)).alias("c")
    )
    found = counted.groupBy("c.feature").agg(
        F.sum(F.when(F.col("c.inside"), F.col("c.words")).otherwise(0)).alias("good"),
        F.sum(F.when(~F.col("c.inside"), F.col("c.words")).otherwise(0)).alias("bad"),
    ).where(F.col("good") + F.col("bad") >= 20)
    return {row.feature: math.log((row.good + 20) / (row.bad + 20)) for row in found.collect()}


def best_run(scores: list[float]) -> tuple[int, int]:
    """Start and end of the contiguous run with the largest sum (the earliest such run), (0, 0) if none is positive."""
    best, total, start, run = 0.0, 0.0, 0, (0, 0)
    for at, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, at
        total += score
        if total > best:
            best, run = total, (start, at + 1)
    return run


def main_text(html: str | None, weights: dict[str, float]) -> str:
    """The article of one page, its blocks joined by line feeds; empty for a null page or one without text.

    Where marked articles hold a third of the page's plain words or more, words outside them cost as much as
    they would add elsewhere. On other pages the learned weights decide which words add and which cost.
    """
    found = blocks(html or "")
    plain = [(len(text.split()), article) for text, _, aside, _, article in found if not aside]
    marked = 3 * sum(words for words, article in plain if article) >= max(1, sum(words for words, _ in plain))
    scores = []
    for text, near, aside, tags, article in found:
        words = len(text.split())
        lean = sum(weights.get(feature, 0.0) for feature in near) / max(1, len(near))
        value = 1 + max(-2.0, min(2.0, lean))
        if marked:
            value = max(0.2, value) * (4 if article else -1)
        scores.append(-ASIDE_COST if aside else words * value - 0.5 * min(tags, 6))
    start, end = best_run(scores)
    return "\n".join(text for text, _, aside, _, _ in found[start:end] if not aside)


def extractor(weights: dict[str, float]):
    """Column function: html to main text."""
    return text_function(lambda texts: pa.array([main_text(html, weights) for html in texts.to_pylist()], pa.string()), "string")
