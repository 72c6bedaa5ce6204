"""Main text of web pages: what they mark as article, else by the distribution of text over their line blocks.

Markup is stripped into lines, one for each block of the page.  Where article or
main elements mark the text, all their lines are kept but for menus, adverts and
other furniture.  On other pages furniture and links count as lines without text,
so the sum of text lengths over a sliding window of lines surges where the article
starts and dives to nothing where it ends.  What lies between is kept as it is.
"""

from __future__ import annotations

import html
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW_LINES = 3
#: A stretch of text counts as part of the article from this share of the longest one.
LEAST_SHARE = 0.1

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)                                                        # comments
    |<(script|style|noscript|template|textarea|svg|iframe|title)\b[^>]*+>.*?(?:</\1\s*+>|\Z)  # raw contents
    |<(/?)([a-z][a-z0-9:-]*+)((?:"[^"]*+"|'[^']*+'|[^>"'])*+)>                    # tags
    |<(/?)([a-z][a-z0-9:-]*+)[^>]*+>                                              # tags with a stray quote
    |<[!?][^>]*+>""", re.S | re.I | re.X)
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup "
    "time tt u var wbr".split())
_FURNITURE = frozenset("nav footer aside form dialog menu button select head".split())
_MAIN = frozenset(("article", "main"))
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_ATTRIBUTE = re.compile(r"""(?<![^\s/"'])([^\s=/"'>]++)\s*+=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
_NAME = r"""(?:nav|navbar|navigation|menu|header|masthead|footer|sidebar|comments?|disqus|cookies?|consent|banner|notices?|ads?|advert[a-z]*
    |sponsor[a-z]*|promo[a-z]*|share|sharing|social|related|breadcrumbs?|newsletter|subscribe|popup|modal|widgets?|contentinfo|complementary|search)"""
#: Words that only say which or what kind of furniture it is; has-sidebar or no-comments say something about the text beside it.
_KIND = r"(?:site|main|top|bottom|global|primary|secondary|area|bar|box|buttons?|form|icons|items?|links?|list|posts|section|slot|unit)"
_FURNITURE_NAME = re.compile(rf"(?:{_KIND}[-_]+)*{_NAME}(?:[-_]+(?:{_NAME}|{_KIND}))*", re.X)


def _named_furniture(attributes: str | None, inside: bool) -> bool:
    """Whether a whole word of a tag's class, id or role names furniture; ``inside`` an article, headers are none."""
    return any(
        _FURNITURE_NAME.fullmatch(word) and not (inside and word.endswith("header"))
        for name, *values in _ATTRIBUTE.findall(attributes or "") if name.lower() in ("class", "id", "role")
        for word in "".join(values).lower().split())


def page_lines(page: str) -> list[tuple[str, bool, int]]:
    """(text, inside article or main, weight) of the page's blocks in order; furniture and links have no weight."""
    lines: list[tuple[str, bool, int]] = []
    parts: list[str] = []
    linked = at = main = 0
    in_link = False
    skipped, depth = "", 0

    def end_line() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            lines.append((text, main > 0, max(0, len(text) - linked) if linked * 2 < len(text) else 0))
        parts.clear()
        linked = 0

    for tag in _TAG.finditer(page):
        if not depth and tag.start() > at:
            text = page[at:tag.start()]
            parts.append(text)
            linked += len(text) if in_link else 0
        at = tag.end()
        name = (tag[3] or tag[6] or "").lower()
        closing = bool(tag[2] or tag[5])
        if depth and name == "main" and not closing:
            depth = 0  # what holds the main text is no furniture, whatever its name
        if depth:
            if name == skipped:
                depth += -1 if closing else 1
            continue
        if not name:
            continue
        if name == "a":
            in_link = not closing
        named = name not in _MAIN and _named_furniture(tag[4], main > 0)
        if name in _INLINE and not named:
            continue
        end_line()
        if closing:
            main -= name in _MAIN and main > 0
        elif name not in _VOID and name not in ("html", "body"):
            if name in _FURNITURE or (name == "header" and not main) or named:
                skipped, depth, in_link = name, 1, in_link and name != "a"
                if not main:
                    lines.append(("", False, 0))
            else:
                main += name in _MAIN
    if not depth:
        parts.append(page[at:])
    end_line()
    return lines


def main_text(page: str | None, window: int = WINDOW_LINES) -> str:
    """Text of a page's article or main elements, or else between its surge and dive points; blocks are joined by one space."""
    lines = page_lines(page or "")
    marked = [text for text, inside, _ in lines if inside]
    if marked:
        return " ".join(marked)
    weights = [weight for _, _, weight in lines]
    stretches: list[tuple[int, int, int]] = []
    start = None
    for i in range(len(lines) + 1):
        ahead = sum(weights[i:i + window])
        if start is None and i < len(lines) and weights[i]:
            start = i
        elif start is not None and not ahead:
            stretches.append((sum(weights[start:i]), start, i))
            start = None
    least = LEAST_SHARE * max((s[0] for s in stretches), default=0)
    return " ".join(text for total, a, b in stretches if total >= least for text, _, _ in lines[a:b] if text)


def extract_main_text(column: str) -> Column:
    """The article of an HTML page, without menus, headers, footers, sidebars, notices, adverts,
    forms, scripts and comments; the empty text if there is none or the page is NULL."""

    @F.pandas_udf("string")
    def extract(page: pd.Series) -> pd.Series:
        return page.map(main_text)

    return extract(F.coalesce(column, F.lit("")))
