"""The main text of web pages by two passes of block rules.

A page is cut into blocks at block-level tags. The first pass decides blocks by the element
they stand in, their share of link text, their length and their share of function words.
The second gives short or doubtful blocks the label of the nearest decided block. Where
function words tell nothing, as in languages that are not listed, length decides.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lakewright.llm.udfs import column, with_fields
from lakewright.tables import read_table

LONG_CHARS = 80
MIN_STOP_SHARE = 0.2
MAX_LINK_SHARE = 0.5

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    """
    a an and are as at be but by for from had has have he her his in is it its not of on or she that the their they
    this to was we were which with you
    aber als am auf aus bei das dem den der des die ein eine einen er es für ich im ist mit nicht sich sie sind und
    von war wie zu zum zur
    au aux avec ce dans de du elle en est et il la le les leur mais ne nous ou par pas pour que qui sa se ses son sur
    un une vous
    al como con del el ella esta este las lo los más no para pero por su sus una y ya
    """.split()
)

BLOCK_TAGS = frozenset(
    """
    address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption
    figure footer form frameset h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol optgroup option
    p pre search section select summary table tbody td tfoot th thead title tr ul
    """.split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW_TAGS = frozenset("script style textarea title noscript noembed noframes iframe xmp template svg canvas object audio video math".split())
BOILERPLATE_TAGS = frozenset("nav footer aside header form head button select dialog menu search".split())

# Words in class, id or role that mark a part of a page as something other than its article.
BOILERPLATE_NAMES = frozenset(
    """
    ad ads adsense advert advertisement advertising adverts alert alerts banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies disqus footer form gdpr header login masthead menu modal nav navbar
    navigation newsletter notice notices notification pager pagination popup promo promoted promotion reply replies
    respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget widgets
    """.split()
)
_COMMENT_NAMES = frozenset("comment comments reply replies ad ads advert sponsored promo".split())
# Words beside them that only say where or how such a part stands. With any other word, as in
# share-price, a name inside an article means something else.
_PLACE_WORDS = frozenset(
    """
    area article bar block bottom box button buttons container content entry icons in inline inner item items left links
    list main mid page post right section site slot thread top unit wrap wrapper
    """.split()
)
_DENIED = re.compile(r"(?:has|no|not|with|without|is|hide|show)[-_]")  # has-sidebar says nothing about the element itself

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>""",
    re.DOTALL,
)
_UNFINISHED = re.compile(r"<[a-zA-Z/!?]")
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none""", re.IGNORECASE)


# Characters of Chinese, Japanese and Korean, which say about as much as three letters.
_WIDE = re.compile("[\u2e80-\ud7ff\uf900-\ufaff\U00020000-\U0003ffff]")


@dataclass
class Block:
    text: str
    link_chars: int
    heading: bool
    paragraph: bool
    outside: bool  # stands in an element that isn't part of an article
    mark: int  # number of the innermost such element, 0 for none
    article: int  # number of the article or main element around it, 0 for none


@dataclass
class Mark:
    """An element that its tag, or only its names, set apart from the main text."""

    tag: str
    certain: bool  # not by its names alone
    parent: int
    within_certain: bool  # it or an element around it is certain


def _boilerplate(tag: str, attributes: str, in_article: bool) -> str:
    """How an element is set apart from the main text: ``tag``, ``comment``, ``name`` or not at all."""
    if tag in BOILERPLATE_TAGS and not (tag == "header" and in_article):
        return "tag"
    if not attributes or tag in ("html", "body", "main"):
        return ""
    if _HIDDEN.search(attributes):
        return "tag"
    names = {w for m in _NAMES.findall(attributes) for w in "".join(m).lower().split()}
    if tag == "article" or names & _COMMENT_NAMES:  # an article's own names often list what the page around it has
        return "comment" if names & _COMMENT_NAMES else ""
    known = BOILERPLATE_NAMES - {"header"} if in_article else BOILERPLATE_NAMES
    for name in names:
        words = set(re.split(r"[^a-z0-9]+", name)) - {""}
        if words & known and not _DENIED.match(name) and (not in_article or all(w in known or w in _PLACE_WORDS or w[0].isdigit() for w in words)):
            return "name"
    return ""


def blocks_of(page: str) -> list[Block]:
    """The text blocks of a page in order, each with what the rules need to know."""
    found: list[Block] = []
    parts: list[str] = []
    open_tags: list[tuple[str, int, int]] = []  # tag, mark, article
    open_counts: Counter[str] = Counter()
    marks = [Mark("", False, 0, False)]
    links = link_chars = articles = 0

    def add(text: str) -> None:
        nonlocal link_chars
        parts.append(text)
        if links:
            link_chars += len(text.strip())

    def close() -> None:
        nonlocal link_chars
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            _, mark, article = open_tags[-1] if open_tags else ("", 0, 0)
            heading = any(t in HEADINGS for t, *_ in open_tags[-3:])
            paragraph = bool(open_tags) and open_tags[-1][0] == "p"
            found.append(Block(text, link_chars, heading, paragraph, mark > 0, mark, article))
        parts.clear()
        link_chars = 0

    at, end_of_tags = 0, page.rfind(">") + 1  # no tag ends after the last ">"
    while match := _MARKUP.search(page, at, end_of_tags):
        add(page[at : match.start()])
        at = match.end()
        end, tag, attributes = match.group(1, 2, 3) if match.group(2) else match.group(4, 5, 6)
        if not tag:
            continue
        tag = tag.lower()
        if tag in RAW_TAGS:
            if not end and not attributes.endswith("/"):
                closing = re.compile(rf"</{tag}\b[^>]*>", re.IGNORECASE).search(page, at)
                at = closing.end() if closing else len(page)
            continue
        if tag == "br":
            add(" ")
        if tag == "a":
            links = 0 if end else 1
        if tag not in BLOCK_TAGS:
            continue
        close()
        links = 0
        if tag in VOID_TAGS:
            continue
        if end:
            while open_counts[tag]:  # a stray end tag closes nothing
                closed = open_tags.pop()[0]
                open_counts[closed] -= 1
                if closed == tag:
                    break
            continue
        if open_tags and open_tags[-1][0] == tag and tag in ("p", "li", "td", "th", "tr", "dt", "dd", "option"):
            open_tags.pop()  # these end where the next one starts
            open_counts[tag] -= 1
        _, mark, article = open_tags[-1] if open_tags else ("", 0, 0)
        if marks[mark].tag == "form" and tag in ("article", "main"):  # some sites put the whole page in a form
            mark = 0
        if how := _boilerplate(tag, attributes, article > 0):
            marks.append(Mark(tag, how != "name", mark, how != "name" or marks[mark].within_certain))
            mark = len(marks) - 1
        if tag in ("article", "main") and not marks[mark].within_certain:
            articles += 1
            article = articles
        open_tags.append((tag, mark, article))
        open_counts[tag] += 1
    add(_UNFINISHED.split(page[at:], maxsplit=1)[0])
    close()
    return _without_false_marks(found, marks)


def _without_false_marks(blocks: list[Block], marks: list[Mark]) -> list[Block]:
    """``blocks`` without the marks that only a name gave and that cover most of the page.

    Such an element, say one of class header-fixed around everything, holds more than half of
    the blocks and of the text that would count if no name were looked at.
    """
    sizes = [[0, 0] for _ in marks]
    for block in blocks:
        sizes[block.mark][0] += 1
        if not marks[block.mark].within_certain and block.link_chars <= MAX_LINK_SHARE * len(block.text):
            sizes[block.mark][1] += len(block.text)
    for i in range(len(marks) - 1, 0, -1):
        for j in (0, 1):
            sizes[marks[i].parent][j] += sizes[i][j]
    outside = [False] * len(marks)
    for i, mark in enumerate(marks[1:], 1):
        false = not mark.certain and all(2 * part > whole for part, whole in zip(sizes[i], sizes[0], strict=True))
        outside[i] = outside[mark.parent] or not false
    return [replace(b, outside=outside[b.mark]) for b in blocks]


def _length(text: str) -> int:
    return len(text) if text.isascii() else len(text) + 2 * len(_WIDE.findall(text))


def decide(block: Block, by_words: bool = True) -> bool | None:
    """Whether a block belongs to the main text, or None if that is in doubt.

    Without ``by_words`` a long block needs no function words.
    """
    if block.outside:
        return False
    if block.link_chars > MAX_LINK_SHARE * len(block.text):
        return None if block.article else False
    if _length(block.text) < LONG_CHARS or block.heading:
        return None
    if not by_words:
        return True
    words = [w.strip(".,;:!?\"'()[]%$#&*").lower() for w in block.text.split()]
    return True if sum(w in STOP_WORDS for w in words) >= MIN_STOP_SHARE * len(words) else None


def first_pass(blocks: list[Block]) -> list[bool | None]:
    """The decision on each block; by length alone if most long text lacks function words."""
    labels, by_length = [decide(b) for b in blocks], [decide(b, by_words=False) for b in blocks]
    return labels if 2 * _chars(blocks, labels) >= _chars(blocks, by_length) else by_length


def _chars(blocks: list[Block], labels: list[bool | None]) -> int:
    return sum(len(b.text) for b, label in zip(blocks, labels, strict=True) if label)


def main_text(page: str) -> str:
    """The main text of a page, one line per block."""
    blocks = blocks_of(page)
    labels = first_pass(blocks)
    if any(b.article for b in blocks):
        inside = [bool(label and b.article) for b, label in zip(blocks, labels, strict=True)]
        if 2 * _chars(blocks, inside) >= _chars(blocks, labels):  # the page marks its main text
            blocks = [b for b in blocks if b.article]
        else:  # it marks something else, such as teasers of other pages
            blocks = [replace(b, article=0) for b in blocks]
        labels = first_pass(blocks)
    if not any(labels):  # a page of little text: its paragraphs are all it has
        labels = [label is None and (b.paragraph or b.article > 0) or label for b, label in zip(blocks, labels, strict=True)]
    before, after = _nearest(blocks, labels, 1), _nearest(blocks, labels, -1)[::-1]
    kept = []
    for block, label, (back, last), (ahead, following) in zip(blocks, labels, before, after, strict=True):
        if label is None:
            if back == ahead:  # between two kinds of text: part of the article that holds it, or a title
                label = (last and following) or ((last or following) and (block.heading or bool(block.article)))
                label = label or (bool(block.article) and last is following is None)
            else:
                label = last if back < ahead else following
        if label:
            kept.append(block.text)
    return "\n".join(kept)


def _nearest(blocks: list[Block], labels: list[bool | None], step: int) -> list[tuple[float, bool | None]]:
    """Distance and label of the last decided block before each; ``step`` -1 runs from the end.

    Within an article, parts that don't belong to it (adverts, notices) tell nothing about
    their neighbours. Elsewhere the edge of the page counts as decided against.
    """
    out: list[tuple[float, bool | None]] = []
    distance, label, article = 0.0, None, -1
    for block, own in zip(blocks[::step], labels[::step], strict=True):
        if block.article != article:
            distance, label, article = (float("inf"), None, block.article) if block.article else (0.0, False, 0)
        distance += 1
        out.append((distance, label))
        if own is not None and not (block.article and block.outside):
            distance, label = 0.0, own
    return out


def extract_text(pages: DataFrame, source: str = "html") -> DataFrame:
    """``pages`` plus text (empty if there is none) and n_chars, its number of characters.

    A null page counts as empty. Markup may be broken or cut off. Repeated rows are each
    extracted. Columns of ``pages`` named like a result are replaced.
    """

    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(p) for p in batch]
            yield pd.DataFrame({"text": texts, "n_chars": pd.Series(map(len, texts), dtype="int64")})

    return with_fields(pages, [F.coalesce(column(source).cast(StringType()), F.lit(""))], "text string, n_chars long", extract)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every fetched page."""
    return extract_text(read_table(spark, folder, "pages").select("page_id", "url", "html")).drop("html")
