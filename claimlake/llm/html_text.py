"""The main text of web pages by tag-path ratios.

A page is read into blocks of text, each with the path of tags that leads to it.  Article
text shares few paths that hold much text and punctuation; menus and lists of links have
many short pieces.  The text and the punctuation per piece are averaged over each path,
smoothed along the page and multiplied; blocks above the page's threshold are content.  The
element that holds most of them is the article, and all of its text is returned, with the
elements beside it that hold the others, but for parts that say what else they are, such as
menus, adverts, forms and reader comments.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Levels of nesting that tell blocks apart; deeper elements count as parts of the last one.
DEEPEST = 128
#: Elements whose content is no text of the page, and those that hold no part of an article.
_HIDDEN = frozenset("head script style noscript template iframe object svg math audio video canvas title".split())
_BESIDE = frozenset("nav aside footer form button select textarea dialog menu".split())
#: Words in an element's class, id or role that say that it is no part of the article.
BESIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "contentinfo consent cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice "
    "notices notification popup promo promotion recommended related replies search share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar widget".split()
)
#: Those of elements that hold texts of their own, also long ones and articles.
_OTHERS_WORDS = frozenset("comment comments disqus recommended related replies".split())
#: Other words of names like "share-buttons", which say no more than that it is a part.
_PART_WORDS = frozenset(
    "area bar block bottom box button buttons container content footer form group header inner item items left "
    "link links list main menu panel post posts right section slot stories title top unit wrap wrapper".split()
)
#: Comments and tags as browsers read them: quotes count only at the start of a value, and a tag
#: that doesn't end takes the rest of the page.  Nothing is read twice, whatever is left open.
_PARTS = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))|<!\[CDATA\[.*?(?:\]\]>|\Z)|<(?:[!?]|/(?![a-zA-Z]))[^>]*+>?"
    r"|<(?P<close>/)?(?P<tag>[a-zA-Z][^\s/>]*+)"
    r"(?P<attributes>(?:=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s>]*+)|[^>=]++)*+)(?:>|\Z)",
    re.S,
)
_NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_RAW = frozenset("script style textarea title noscript iframe".split())
#: An opening tag ends these open elements, up to the nearest of the second group.
_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
_HEADING = re.compile(r"/h[1-6]\b[^/]*$")
_PUNCTUATION = re.compile(r"[.,;:!?…。、，]")


def _beside_words(tag: str, attributes: str, inside: bool) -> set[str]:
    """The words in an element's names that say that it is no part of the article.

    ``inside`` an article, only names made up of such words count: a paragraph may be named for
    what it tells of, as in "search-engine-history".
    """
    said: set[str] = set()
    if tag in ("html", "body", "main"):
        return said
    for found in _NAMES.findall(attributes):
        for name in "".join(found).lower().split():
            words = re.split(r"[-_:]+", re.sub(r"([a-z])([A-Z])", r"\1-\2", name))
            if words[0] in ("has", "with", "no", "without"):
                continue
            if not inside or all(w in BESIDE_WORDS or w in _PART_WORDS or not w or w.isdigit() for w in words):
                said |= BESIDE_WORDS.intersection(words)
    return said


@dataclass
class _Named:
    """An element whose names say that it is no part of the article."""

    around: int  # the nearest such element around it, 0 for none
    words: set[str]
    own: int = 0  # characters in it and in no such element within it
    size: int = 0  # characters in it
    marks: set[str] = field(default_factory=set)  # article, main and h1 elements, counted like own
    holds: set[str] = field(default_factory=set)  # and like size


def _left_out(named: dict[int, _Named]) -> set[int]:
    """The named elements that are beside the article; the others are around it.

    Layouts are often named for what stands beside the article, as in "right-sidebar".
    """
    for element in named.values():
        element.size, element.holds = element.own, set(element.marks)
    for number in sorted(named, reverse=True):
        if number:
            around = named[named[number].around]
            around.size += named[number].size
            around.holds |= named[number].holds
    out: set[int] = set()
    above = {0: (0, False)}  # characters and marks in the elements around each
    for number in sorted(named)[1:]:
        element = named[number]
        outside, marked = above[element.around]
        outside += named[element.around].own
        marked |= bool(named[element.around].marks)
        above[number] = outside, marked
        most = 2 * element.size > named[0].size
        if element.words & _OTHERS_WORDS:
            wraps = most and ("h1" in element.holds or not outside)
        else:
            # An advert may be longer than the article, but has no such marks.
            wraps = (most and (element.holds or not marked)) or ("article" in element.holds and element.size >= outside)
        if element.around in out or not (wraps or "main" in element.holds):
            out.add(number)
    return out


def blocks(page: str) -> list[tuple[tuple[int, ...], str, str]]:
    """The text blocks of a page in order: the numbers and the tags of the elements around
    each, and its text; parts set apart from articles are left out."""
    # Tag, number, whether its tag sets it apart, and the nearest element that is named so.
    stack: list[tuple[str, int, bool, int]] = [("", 0, False, 0)]
    places = defaultdict(list)  # where in the stack the elements with each tag are
    named = {0: _Named(0, set())}
    found: list = []
    pieces: list[tuple[int, str]] = []
    number = 0

    def end_block() -> None:
        if any(text and not text.isspace() for _, text in pieces):
            above = stack[:DEEPEST]
            found.append((tuple(e[1] for e in above if e[0] in BLOCKS), "/".join(e[0] for e in above), pieces.copy()))
        pieces.clear()

    def read(text: str) -> None:
        pieces.append((stack[-1][3], text))
        named[stack[-1][3]].own += len(text.strip())

    def close(depth: int) -> None:
        if any(e[0] in BLOCKS for e in stack[depth:]):
            end_block()
        for e in stack[depth:]:
            places[e[0]].pop()
        del stack[depth:]

    def nearest(tags: Iterable[str]) -> int:
        return max((places[t][-1] for t in tags if places[t]), default=0)

    at = 0
    while True:
        part = _PARTS.search(page, at)
        if not stack[-1][2]:
            read(page[at : part.start() if part else len(page)])
        if not part:
            break
        at = part.end()
        if not part["tag"]:
            continue
        tag = part["tag"].lower()
        if part["close"]:
            if depth := nearest([tag]):
                close(depth)
            continue
        if tag in BLOCKS:
            if paragraph := nearest(["p"]):
                close(paragraph)
            end_block()
        if tag in _ENDS:
            ended, within = _ENDS[tag]
            while (depth := nearest(ended)) > nearest(within):
                close(depth)
        if tag in _EMPTY:
            pieces.append((0, " "))
            continue
        number += 1
        apart = stack[-1][2] or tag in _HIDDEN or tag in _BESIDE
        inside = bool(nearest(("article", "main")))
        apart = apart or (tag == "header" and not inside)
        name = stack[-1][3]
        if not apart:
            words = _beside_words(tag, part["attributes"], inside)
            if tag in ("article", "main", "h1"):
                named[name].marks.add(tag)
            if words:
                named[number] = _Named(name, words)
                name = number
        places[tag].append(len(stack))
        stack.append((tag, number, apart, name))
        if tag in _RAW:
            end = re.compile(rf"</{tag}\b", re.I).search(page, at)
            if not stack[-1][2]:
                read(page[at : end.start() if end else len(page)])
            at = end.start() if end else len(page)
    end_block()
    out = _left_out(named)
    texts = (" ".join(html.unescape("".join(t for n, t in own if n not in out)).split()) for _, _, own in found)
    return [(elements, path, text) for (elements, path, _), text in zip(found, texts) if text]


def _smooth(values: np.ndarray) -> np.ndarray:
    """Each value averaged with its neighbours, nearer ones more."""
    kernel = np.array([1.0, 4.0, 6.0, 4.0, 1.0])
    return np.convolve(values, kernel, "same") / np.convolve(np.ones(len(values)), kernel, "same") if len(values) > 5 else values


def _with_sections(found: list, article: tuple[int, ...], content: np.ndarray) -> list[int]:
    """The blocks of the article and of the elements beside it that hold content, with the
    headings before them."""
    kept = {article[-1]}
    alone = set()
    for i in content:
        elements = found[i][0]
        if not kept.intersection(elements):
            shared = next((n for n, (a, b) in enumerate(zip(elements, article)) if a != b), len(elements))
            if shared < len(elements):
                kept.add(elements[shared])
            else:
                alone.add(i)
    blocks: list[int] = []
    for i in range(len(found) - 1, -1, -1):
        elements, path, _ = found[i]
        leads = blocks and blocks[-1] == i + 1 and _HEADING.search(path)
        if i in alone or kept.intersection(elements) or leads:
            blocks.append(i)
    return blocks[::-1]


def main_text(page: str | None) -> str:
    """The article of a page, its blocks in order and joined by line breaks; empty if none."""
    found = blocks(page or "")
    if not found:
        return ""
    by_path = defaultdict(list)
    for i, (_, path, _) in enumerate(found):
        by_path[path].append(i)
    length = np.array([len(text) for _, _, text in found], float)
    marks = np.array([len(_PUNCTUATION.findall(text)) for _, _, text in found], float)
    text_ratio, mark_ratio = np.zeros(len(found)), np.zeros(len(found))
    for own in by_path.values():
        text_ratio[own], mark_ratio[own] = length[own].mean(), marks[own].mean()
    fused = _smooth(text_ratio) * (1 + _smooth(mark_ratio))
    content = np.flatnonzero(fused >= min(fused.std(), fused.max()))
    # The innermost element that holds nearly all of the content's text.
    held: dict[int, float] = defaultdict(float)
    depth = {}
    for i in content:
        for level, element in enumerate(found[i][0]):
            held[element] += length[i]
            depth[element] = level
    enough = [e for e, size in held.items() if size >= 0.9 * length[content].sum()]
    if not enough:
        return "\n".join(text for _, _, text in found)
    article = max(enough, key=depth.get)
    around = next(f for f in (found[i] for i in content) if article in f[0])
    tags = [t for t in around[1].split("/") if t in BLOCKS]
    level = depth[article]
    named = [i for i, t in enumerate(tags[: level + 1]) if t in ("article", "main")]
    if named:
        level = named[-1]
    else:  # a lone paragraph is a part of what is around it
        while level and tags[level] not in ("div", "section", "body", "td", "html"):
            level -= 1
        # Headings are often kept beside the element with the text.
        inside = lambda elements, n: elements[n : n + 1] == around[0][n : n + 1]
        while level and all(
            _HEADING.search(path)
            for elements, path, _ in found
            if inside(elements, level - 1) and not inside(elements, level)
        ):
            level -= 1
        return "\n".join(found[i][2] for i in _with_sections(found, around[0][: level + 1], content))
    return "\n".join(text for elements, _, text in found if elements[level : level + 1] == around[0][level : level + 1])


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text of the string column ``html``.

    NULL and empty pages, and pages without text, have an empty text.  Character references
    are decoded and white space within a block becomes one space.  Columns of ``pages`` named
    ``text`` are replaced; repeated rows give equal texts.
    """

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(main_text).astype(object)

    return pages.withColumn("text", F.pandas_udf(run, "string")(F.col("html")))
