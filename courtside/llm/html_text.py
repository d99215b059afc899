"""Extracts the article of a web page by the distribution of its text lines.

Markup is stripped and each block of a page becomes a line. A line weighs as
much as it has text, and far more in an element that the page marks as an
article; menus, adverts and the like weigh nothing, and one such element is
one line however much it holds. Sums over a sliding window of lines surge
where the article starts and dive where it ends; the lines between are kept.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import DataFrame, types as T

from courtside.llm.rows import map_text

#: Lines in a window: fewer weightless lines in a row don't end an article.
WINDOW = 3
#: A stretch of text this small against the largest one is not part of the article, unless an article element holds it.
LEAST_SHARE = 0.25
#: A character in an article element weighs as much as so many elsewhere.
ARTICLE_WEIGHT = 1000

#: A tag that the next one cuts short is text, so that a page of unclosed tags is read only once.
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<![^<>]*+>|<\?[^<>]*+>
    |<(?P<raw>script|style|noscript|template|textarea|title|iframe|svg|select|object|annotation)\b[^<>]*+>
        .*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<close>/?)(?P<name>[a-z][a-z0-9:-]*+)(?P<attributes>(?:[^<>"']|"[^"]*"|'[^']*')*+)>
    |<(?P<close2>/?)(?P<name2>[a-z][a-z0-9:-]*+)[^<>]*+>""", re.I | re.S | re.X)
#: Elements that stand inside a line of text; any other one starts a line.
_INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark
    nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr
    math mfrac mi mn mo mover mroot mrow ms mspace msqrt mstyle msub msubsup msup mtext munder munderover semantics
    """.split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end with the next line when their end tag is left out.
_OPEN_ENDED = frozenset("p li dt dd td th tr option".split())
_ARTICLE = frozenset(["article", "main"])
#: Blocks whose id is often made from their own words and tells nothing of their role.
_TEXT_BLOCKS = frozenset("h1 h2 h3 h4 h5 h6 p blockquote pre li dt dd".split())
_ASIDE = frozenset("nav footer aside form button dialog menu header".split())
_ATTRIBUTE = re.compile(r"""\b(?P<kind>class|id|role|aria-label|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
#: Words in the class, id or role of what is not the article.
_NOISE = re.compile(r"""(?:^|[\s_-])(?:ads?|adverts?|advertisement|advertising|banner|breadcrumbs?|comments?|comment-?list
    |consent|contentinfo|cookies?|disqus|disclaimer|footer|gdpr|login|masthead|menu|modal|nav|navbar|navigation|newsletter
    |notices?|notification|overlay|pagination|pager|paywall|popup|promos?|promoted|related|replies|respond|search|share
    |sharing|sidebar|signup|site-?header|social|sponsor|sponsored|subscribe|toolbar|topbar|widget)(?:$|[\s_-])""", re.I | re.X)

FOUND = T.StructType([T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())])


def _is_noise(name: str, attributes: str, in_article: bool) -> bool:
    if name in _ASIDE and not (name == "header" and in_article):
        return True
    if name in _ARTICLE or name in ("body", "html") or "=" not in attributes and "hidden" not in attributes:
        return name == "article" and bool(re.search(r"comment|reply", attributes, re.I))
    return bool(_HIDDEN.search(attributes)) or any(
        _NOISE.search(next(filter(None, m.groups()[1:]), "")) for m in _ATTRIBUTE.finditer(attributes)
        if not (name in _TEXT_BLOCKS and m["kind"].lower() == "id"))


def lines_of(page: str) -> list[tuple[str, int]]:
    """(text, weight) of each line of a page.

    Weightless lines part an article element from what stands around it, and
    none stand inside, so that adverts don't break up an article.
    """
    lines: list[tuple[str, int]] = []
    gap = [("", 0)] * WINDOW
    held: list[str] = []
    articles = linked = at = 0
    noise, depth, in_link = "", 0, False

    def end_line() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(held)).split())
        if text:
            # A line that is all links is a menu, unless an article holds it.
            menu = not articles and linked >= 0.8 * len(text)
            lines.append((text, 0 if menu else len(text) * (ARTICLE_WEIGHT if articles else 1)))
        held.clear()
        linked = 0

    for token in _TOKEN.finditer(page):
        if not noise:
            held.append(page[at:token.start()])
            linked += in_link * len(held[-1])
        at = token.end()
        name = (token["name"] or token["name2"] or "").lower()
        if not name:
            continue
        closes, starts_line = bool(token["close"] or token["close2"]), name not in _INLINE
        if noise:
            opens_main = name in _ARTICLE and not closes and not articles
            if name == noise and not (closes is False and noise in _OPEN_ENDED):
                depth += -1 if closes else 1
            elif opens_main or noise in _OPEN_ENDED and starts_line:
                depth = 0
            else:
                continue
            if depth > 0 or closes and name == noise:
                noise = noise if depth > 0 else ""
                continue
            noise = ""
        if name == "br":
            held.append(" ")
        elif name == "a":
            in_link = not closes
        if starts_line:
            end_line()
        if closes:
            if name in _ARTICLE and articles:
                articles -= 1
                lines.extend([] if articles else gap)
        elif name not in _VOID and _is_noise(name, token["attributes"] or "", articles > 0):
            end_line()
            # Adverts in a row are one weightless line: what follows them can still be the article's end.
            lines.extend([] if articles or lines[-1:] == gap[:1] else gap[:1])
            noise, depth = name, 1
        elif name in _ARTICLE:
            lines.extend([] if articles else gap)
            articles += 1
    if not noise:
        held.append(page[at:])
    end_line()
    return lines


def article_text(page: str | None) -> str:
    """The text between surge and dive, a line per block.

    Where article elements hold the largest text of a page, all of them count.
    """
    lines = lines_of(page or "")
    weights = [weight for _, weight in lines]
    stretches: list[list[int]] = []
    for i in range(len(lines)):
        surge = sum(weights[i:i + WINDOW])
        if surge and not (stretches and stretches[-1][1] == i):
            stretches.append([i, i])
        if surge:
            stretches[-1][1] = i + 1
    size = [sum(weights[a:b]) for a, b in stretches]
    large = [n >= LEAST_SHARE * max(size) for n in size]
    marked = [any(weights[i] > len(lines[i][0]) for i in range(a, b)) for a, b in stretches]
    all_marked = any(m and n for m, n in zip(marked, large))
    kept = [s for s, m, n in zip(stretches, marked, large) if n or m and all_marked]
    return "\n".join(lines[i][0] for a, b in kept for i in range(a, b) if weights[i])


def extract_articles(pages: DataFrame, *, page: str = "html") -> DataFrame:
    """`pages` with text, the article, and n_chars, its code points.

    Columns with these names are replaced. Character references are decoded
    and white space within a block is one space. Pages that are null, empty
    or without article text give an empty text. Each row is read by itself:
    repeated rows give equal texts, and an empty table an empty one.
    """
    at = pages.columns.index(page)

    def run(part: pa.RecordBatch) -> list:
        texts = [article_text(p) for p in part.column(at).to_pylist()]
        return [texts, [len(t) for t in texts]]

    return map_text(pages, page, FOUND, run)
