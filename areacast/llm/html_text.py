"""Main text of web pages by tag-path ratios.

All text nodes of a page are put together by their path from the root. Each
path gets the average length of its texts and their density of punctuation.
Both are smoothed over a section's neighbouring paths and multiplied, since
articles have long texts with punctuation, and menus neither. The sections
whose paths score above the threshold hold the main text. So do those whose
texts are sentences, however long the paragraphs of other paths are. Elements
that say themselves that they are something else (menus, forms, comments) never
hold main text. All other text inside an article or main element is main text
whatever its score, since the page itself says so.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areacast.llm.shared import read_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style noscript template textarea title iframe svg".split())
INLINE = frozenset("""a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small
span strike strong sub sup time tt u var wbr""".split())
#: Elements that can hold an article; a text belongs to the innermost, or to the article around it.
SECTIONS = frozenset("article main section div td body html".split())
NOT_CONTENT = frozenset("""nav header footer aside form button select menu dialog head script style noscript template
textarea title iframe svg""".split())
#: Words in an element's class, id or role that say it isn't content.
NOT_CONTENT_NAME = re.compile(
    r"(?i)(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|newsletter|"
    r"nav\w*|menu|breadcrumbs?|sidebar|aside|footer|header|masthead|comments?|replies|disqus|share|social|related|"
    r"login|search|complementary|contentinfo)(?:$|[\s_-])")
#: Tags that end an open element of the same kind when they start.
ENDS_ITSELF = {"p": "p", "li": "li", "dt": "dt", "dd": "dt", "td": "td", "th": "td", "tr": "tr", "option": "option"}
#: Share of the best section's score at which a section is content.
LEAST_SCORE = 0.2
#: Score at which a section is content in any case: that of texts of 60 characters with one mark.
SENTENCES = 60

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+>|[^>]*>?)""", re.S)
_NAMES = re.compile(r"""(?i)\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""")
_PUNCTUATION = re.compile(r"[.,;:!?。，、！？]")


class _Element:
    """An open element: its tag, path, section, and whether it can be content."""

    __slots__ = ("tag", "path", "section", "article", "content")

    def __init__(self, tag: str, parent: _Element | None, names: str, number: int):
        self.tag = tag
        self.path = f"{parent.path if parent else ''}/{tag}"
        self.article = bool(parent and parent.article) or tag in ("article", "main")
        own = tag in SECTIONS and not (parent and parent.article)
        self.section = number if own or not parent else parent.section
        self.content = (not parent or parent.content) and tag not in NOT_CONTENT and not (
            names and tag not in ("html", "body", "article", "main") and NOT_CONTENT_NAME.search(names))


def text_nodes(page: str) -> Iterator[tuple[int, _Element, str]]:
    """Yield (block, element, text) for each text of the page that can be content."""
    stack = [_Element("html", None, "", 0)]
    at = block = number = 0
    for tag in _TAG.finditer(page):
        if tag.start() < at:
            continue
        if tag.start() > at and stack[-1].content:
            yield block, stack[-1], html.unescape(page[at:tag.start()])
        at = tag.end()
        closing, name, rest = tag.groups()
        if not name:
            continue
        name = name.lower()
        if name not in INLINE:
            block += 1
        if name == "br" and stack[-1].content:
            yield block, stack[-1], " "
        if closing:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == name:
                    del stack[depth:]
                    break
        elif name not in VOID:
            if name in RAW:
                end = re.compile(rf"(?i)</{re.escape(name)}\s*>").search(page, at)
                at = end.end() if end else len(page)
                continue
            same = ENDS_ITSELF.get(name) or ("p" if name not in INLINE else None)
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == same:
                    del stack[depth:]
                    break
                if stack[depth].tag not in INLINE:
                    break
            number += 1
            names = " ".join(x.strip("\"'") for x in _NAMES.findall(rest or "")) if rest and "=" in rest else ""
            stack.append(_Element(name, stack[-1], names, number))
    if at < len(page) and stack[-1].content:
        yield block, stack[-1], html.unescape(page[at:])


def smoothed(values: Sequence[float]) -> list[float]:
    """Each value averaged with half the weight of its neighbours."""
    return [(2 * x + (values[i - 1] if i else x) + (values[i + 1] if i + 1 < len(values) else x)) / 4
            for i, x in enumerate(values)]


def main_text(page: str | None) -> str:
    """The blocks of the main text in page order, one a line; empty if there are none."""
    nodes = [node for node in text_nodes(page or "")]
    paths: dict[str, list[int]] = {}
    paths_of: dict[int, dict[str, None]] = {}
    for _, element, text in nodes:
        size = len(text.strip())
        if size:
            counts = paths.setdefault(element.path, [0, 0, 0])
            counts[0] += 1
            counts[1] += size
            counts[2] += len(_PUNCTUATION.findall(text))
            paths_of.setdefault(element.section, {})[element.path] = None
    ratios = {path: (size / n, (1 + marks) / n) for path, (n, size, marks) in paths.items()}
    sections = {section: max(length * mark for length, mark in zip(*map(smoothed, zip(*map(ratios.get, own)))))
                for section, own in paths_of.items()}
    least = min(SENTENCES, LEAST_SCORE * max(sections.values(), default=0))
    blocks: dict[int, list[str]] = {}
    for block, element, text in nodes:
        if element.article or sections.get(element.section, 0) >= least:
            blocks.setdefault(block, []).append(text)
    lines = (" ".join("".join(texts).split()) for texts in blocks.values())
    return "\n".join(line for line in lines if line)


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add ``text`` and ``n_chars``, its code points, to every page; columns of these names are replaced.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by one line feed. A null or empty page, or
    one without main text, has an empty text. Unclosed and stray tags are read
    as browsers read them. Repeated rows are each extracted.
    """
    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([main_text(page.as_py()) for page in batch], pa.string())

    return pages.withColumn("text", extract(html_col)).withColumn("n_chars", F.char_length("text").cast("long"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, tables, "pages")).select("page_id", "url", "text", "n_chars")
