"""The main text of web pages, by rules on text blocks in two passes.

The first pass decides blocks by themselves: blocks of navigation, adverts and
other page furniture, and blocks that are mostly links, are dropped; long
blocks with the share of stop words that running text has are kept. Short and
other undecided blocks then take the label of the nearest decided block of the
same section. An article element with no decided block is kept whole.

Names such as "sidebar" also stand on wrappers of whole pages, and some pages lie
in one form. A name, or being a form, therefore doesn't count against an element that holds an article, nor against any element
if those of that name together hold most of the page's running text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import partial
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Frequent short words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    """a and are as at be but by for from has have he her his i in is it its not of on or she that the their they
    this to was we were which will with you als am an auch auf aus bei das dem den der des die ein eine einer es für
    hat im ist mit nach nicht noch oder sich sie sind so um und von war wie wird zu zum zur au aux avec ce cette dans
    de du elle en est et il la le les leur mais ne nous ou où par pas plus pour qui que sa se ses son sont sur un une
    vous al como con del el él entre era este esta ha hay la las lo los más me mi muy no para pero por se ser si sin
    su sus también un una y ya""".split()
)
#: Elements whose text is never part of an article.
FURNITURE = frozenset("nav footer aside button select option textarea dialog menu template noscript iframe object svg canvas audio video head".split())
RAW = frozenset(("script", "style"))
#: Elements that hold a page's main text.
SECTIONS = frozenset(("article", "main"))
#: Elements that run within a block.
INLINE = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small
    span strike strong sub sup time tt u var wbr br""".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words in an element's class, id or role that hint at page furniture.
FURNITURE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|contentinfo|cookies?|disqus|footer|masthead|menu|"
    r"nav\w*|newsletter|notice|popup|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: Characters of a long block; share of stop words in running text; share of link text in a list of links.
LONG, STOP_SHARE, LINK_SHARE = 70, 0.2, 0.5
_SPACE = re.compile(r"\s+")
#: How a sentence ends in many scripts, closing quotes and brackets included.
SENTENCE_END = re.compile("[.!?…。！？؟।][\"'”’»)\\]」』]*$")
_TAG_START = re.compile("<[a-zA-Z/!?]")


class Block(NamedTuple):
    """A run of text between block elements, its section (0: none), and what its place tells."""

    text: str
    link_chars: int
    section: int
    furniture: bool
    #: The innermost element around it whose name hints at furniture (-1: none).
    hint: int


class Hint(NamedTuple):
    """An element's names that hint at furniture, and the next such element around it."""

    names: list[str]
    outer: int


class _Blocks(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, bool, int, int]] = []
        self.hints: list[Hint] = []
        #: Hints around an article, and articles within a hint.
        self.refuted: set[int] = set()
        self.doubtful: set[int] = set()
        self.parts: list[str] = []
        self.link_chars = self.sections = 0

    def _place(self) -> tuple[bool, int, int]:
        return self.open[-1][1:] if self.open else (False, 0, -1)

    def _end_block(self) -> None:
        text = _SPACE.sub(" ", "".join(self.parts)).strip()
        if text:
            furniture, section, hint = self._place()
            self.blocks.append(Block(text, self.link_chars, section, furniture, hint))
        self.parts, self.link_chars = [], 0

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self._end_block()
        if tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        furniture, section, hint = self._place()
        names = " ".join(value or "" for name, value in attributes if name in ("class", "id", "role"))
        names = [name for name in names.lower().split() if FURNITURE_NAMES.search(name)]
        if tag == "form":
            names.append(tag)
        hidden = any(name == "hidden" for name, _ in attributes)
        # Comments are often article elements too, and named so.
        article = tag in SECTIONS and not furniture and not (tag == "article" and names and hint >= 0)
        outer = hint
        while article and outer >= 0 and outer not in self.refuted:
            self.refuted.add(outer)
            outer = self.hints[outer].outer
        if article and not section:
            self.sections += 1
            section = self.sections
            if hint >= 0:
                self.doubtful.add(section)
        elif tag not in ("html", "body"):
            furniture = furniture or tag in FURNITURE or hidden or (tag == "header" and not section)
            if names:
                self.hints.append(Hint(names, hint))
                hint = len(self.hints) - 1
        self.open.append((tag, furniture, section, hint))

    def handle_startendtag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_block()
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] == tag:
                del self.open[depth:]
                break
            # An inline end tag closes nothing beyond its block.
            if tag in INLINE and self.open[depth][0] not in INLINE:
                break

    def handle_data(self, data: str) -> None:
        if any(name in RAW for name, *_ in self.open[-1:]):
            return
        self.parts.append(data)
        if any(name == "a" for name, *_ in self.open[-4:]):
            self.link_chars += len(data.strip())


def _decided(block: Block) -> bool | None:
    """First pass: keep, drop, or None if the block alone doesn't tell."""
    if block.furniture:
        return False
    if block.link_chars > LINK_SHARE * len(block.text):
        # A sentence of an article may be one long link; a list of links has no sentences.
        return None if block.section and SENTENCE_END.search(block.text) else False
    if len(block.text) < LONG:
        return None
    words = block.text.lower().split()
    share = sum(word.strip(".,;:!?\"'()") in STOP_WORDS for word in words) / len(words)
    return True if share >= STOP_SHARE else None


def _judged(parser: _Blocks) -> list[Block]:
    """Blocks that may be main text or furniture, after the hints of names are weighed against the whole page."""
    blocks = parser.blocks
    if parser.hints:
        sizes = [len(block.text) if _decided(block) else 0 for block in blocks]
        if not any(sizes):
            sizes = [0 if block.furniture else len(block.text) for block in blocks]
        held: Counter[int] = Counter()
        for block, size in zip(blocks, sizes):
            held[block.hint] += size
        by_name: Counter[str] = Counter()
        for hint, size in held.items():
            names = set()
            while hint >= 0:
                names.update(parser.hints[hint].names)
                hint = parser.hints[hint].outer
            by_name.update(dict.fromkeys(names, size))
        half = sum(sizes) / 2
        furniture: list[bool] = []
        for i, (names, outer) in enumerate(parser.hints):
            told = i not in parser.refuted and all(by_name[name] <= half for name in names)
            furniture.append(told or (outer >= 0 and furniture[outer]))
        blocks = [block._replace(furniture=block.furniture or (block.hint >= 0 and furniture[block.hint])) for block in blocks]
        in_articles = sum(size for block, size in zip(blocks, sizes) if block.section)
        if in_articles <= half and all(block.section in parser.doubtful for block in blocks if block.section):
            # Teasers in a sidebar don't mark the page's article.
            return [block._replace(section=0) for block in blocks]
    if any(block.section for block in blocks):
        # A page that marks its article has its main text there.
        blocks = [block for block in blocks if block.section]
    return blocks


def _whole_tags(html: str) -> str:
    """The page up to a tag that never ends, as browsers read it; the parser would try such tags again and again."""
    unfinished = _TAG_START.search(html, html.rfind(">") + 1)
    return html[: unfinished.start()] if unfinished else html


def main_text(html: str | None) -> str:
    """Kept blocks of a page in order, one a line."""
    parser = _Blocks()
    parser.feed(_whole_tags(html or ""))
    parser.close()
    parser._end_block()
    blocks = _judged(parser)
    first = [_decided(block) for block in blocks]
    if True not in first:
        # No running text in a language whose stop words are known: sentences tell it then.
        first = [True if label is None and SENTENCE_END.search(block.text) else label for block, label in zip(blocks, first)]
    # Distance to the nearest decided block of the same section before and after each block.
    near: list[list[tuple[int, bool]]] = [[] for _ in blocks]
    for order in (range(len(blocks)), range(len(blocks) - 1, -1, -1)):
        last: dict[int, tuple[int, bool]] = {}
        for i in order:
            section = blocks[i].section
            if first[i] is not None and not (section and first[i] is False):
                last[section] = (i, first[i])
            elif section in last:
                near[i].append((abs(i - last[section][0]), not last[section][1]))
    kept = []
    for block, label, neighbours in zip(blocks, first, near):
        if label is None:
            label = not min(neighbours)[1] if neighbours else bool(block.section)
        if label:
            kept.append(block.text)
    return "\n".join(kept)


def _extracted(batches: Iterator[pa.RecordBatch], html: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = {name: batch.column(name) for name in batch.schema.names if name != html}
        texts = [main_text(page) for page in batch.column(html).to_pylist()]
        yield pa.RecordBatch.from_pydict(columns | {"text": pa.array(texts, pa.string())})


def extract_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Replace the HTML of each page by ``text``, its main text.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by line feeds. A null or empty page, or one
    without main text, gives an empty text. A column ``text`` is replaced.
    """
    kept = pages.select([c for c in pages.columns if c == html_column or c != "text"])
    schema = kept.drop(html_column).select("*", F.lit("").alias("text")).schema
    return kept.mapInArrow(partial(_extracted, html=html_column), schema)
