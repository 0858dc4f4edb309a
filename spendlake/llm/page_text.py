"""Main text of web pages by two-pass block rules.

A page is cut into blocks of text at its block-level tags. The first pass
judges each block by itself: by the element it stands in, the share of its
text inside links, its length, and the share of stop words, which running text
has many of and menus few. Blocks that are too short or too odd to tell stay
undecided. In the second pass they take the label of the nearest decided
blocks around them.

A name such as "comments" or "sidebar-links" says what a part is. One that only
mentions such a word, as "has-sidebar" does, is a hint: it counts for parts
that hold little text. Inside an article names say less, as "share-price" isn't a place
to share: there all words of a name must fit, hints count for parts of mere links,
and names of paragraphs and headings don't count.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_LINK_SHARE = 0.5
SHORT_CHARS = 70
STOP_WORD_SHARE = 0.2

#: Common function words of English, French, German, Spanish, Portuguese and Italian.
STOP_WORDS = frozenset(
    """a an and are as at be but by for from had has have he her his i in is it its of on or she so that the their they this to
    was we were will with you au aux avec ce ces dans de des du elle en est et il ils je la le les leur mais ne nous on ou par
    pas pour qu que qui sa se ses son sur un une vous aber als am auf aus bei das dass dem den der die ein eine einer er es für
    hat ich im ist mit nach nicht noch oder sich sie sind über und von war wie wir zu zum zur al como con del el ella ellos era
    las lo los más no o para pero por sin su sus una y ya ao as com da das do dos ele em foi mais na não nas nos os se seu sua
    um uma che chi ci di gli ha ho il io ma mi nel non per più si sono uno""".split()
)
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body button center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2
    h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section select summary table tbody td tfoot th thead tr
    ul""".split()
)
_VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no text of the page.
_SILENT_TAGS = frozenset("script style template noscript title textarea iframe object svg math canvas audio video".split())
_SIDE_TAGS = frozenset("nav footer aside menu dialog button select fieldset".split())
#: Words in class, id or role that name parts beside the article.
_SIDE_NAMES = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie
    cookies copyright disclaimer dialog disqus footer form masthead menu menubar modal nav navbar navigation newsletter notice
    notification pagination popup promo promoted recommended related replies reply search share sharing sidebar signup skip social
    sponsor sponsored subscribe toc toolbar widget""".split()
)
#: Words that follow such a name and add nothing to it.
_PART_WORDS = frozenset(
    """area articles bar block body box button buttons container content count field group header heading icon icons inline inner
    input item items label link links list main message meta outer panel posts row section slot text thread title unit widget
    wrap wrapper""".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*(?:>|\Z)
    | <(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attrs>(?:[^>"']|"[^"]*"|'[^']*')*+)>
    | <(?P<end2>/?)(?P<tag2>[a-zA-Z][^\s/>]*)(?P<attrs2>[^>]*)(?:>|\Z)""",
    re.S | re.X,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_NAME_PARTS = re.compile(r"[A-Za-z][a-z]*|[A-Z]+")


@dataclass
class Block:
    """A run of text between block-level tags."""

    text: str
    link_chars: int
    beside: bool  # by an element around it
    named: bool  # beside the text by the name of a part around it
    hints: tuple[int, ...]  # numbers of the parts around it that may be beside the text
    article: int  # number of the article element it stands in, 0 for none
    of_links: tuple[int, ...] = ()  # numbers of the parts around it, inside the article, that are beside the text if they hold mere links

    @property
    def plain_chars(self) -> int:
        """Length of its text, 0 if most of that is links."""
        link_share = self.link_chars / max(1, len(self.text) - self.text.count(" "))
        return 0 if link_share > MAX_LINK_SHARE else len(self.text)


@dataclass
class _Open:
    tag: str
    beside: bool = False
    named: bool = False
    hints: tuple[int, ...] = ()
    article: int = 0
    of_links: tuple[int, ...] = ()


@dataclass
class _Page:
    blocks: list[Block] = field(default_factory=list)
    stack: list[_Open] = field(default_factory=lambda: [_Open("")])
    parts: list[str] = field(default_factory=list)
    link_chars: int = 0
    in_link: bool = False
    articles: int = 0
    hints: int = 0

    def close_block(self) -> None:
        """End the current block; blocks without text leave no trace."""
        text = " ".join(html.unescape("".join(self.parts)).split())
        if text:
            at = self.stack[-1]
            self.blocks.append(Block(text, self.link_chars, at.beside, at.named, at.hints, at.article, at.of_links))
        self.parts, self.link_chars = [], 0

    def add(self, text: str) -> None:
        self.parts.append(text)
        if self.in_link:
            self.link_chars += len("".join(html.unescape(text).split()))

    def start(self, tag: str, attrs: str) -> None:
        if tag == "a":
            self.in_link = True
        if tag == "br":
            self.parts.append(" ")
        values = [m[1] or m[2] or m[3] or "" for m in _NAMES.finditer(attrs)]
        names = [[p.lower() for p in _NAME_PARTS.findall(name)] for value in values for name in value.split()]
        in_article = self.stack[-1].article > 0
        of_text = tag in ("html", "body", "article", "main") or in_article and (tag == "p" or tag in _HEADINGS)
        named = not of_text and any(name[0] in _SIDE_NAMES for name in names if name)
        hinted = tag == "form" or not of_text and any(not _SIDE_NAMES.isdisjoint(name) for name in names)
        if in_article and named:
            named = any(name[0] in _SIDE_NAMES and _SIDE_NAMES.union(_PART_WORDS).issuperset(name) for name in names if name)
        if tag not in _BLOCK_TAGS and not hinted or tag in _VOID_TAGS:
            if tag == "hr":
                self.close_block()
            return
        self.close_block()
        if tag in _BLOCK_TAGS and self.stack[-1].tag == "p":
            self.stack.pop()  # a paragraph ends where the next block starts
        above = self.stack[-1]
        article, around, hints = above.article, above.named, above.hints
        is_main = tag == "main" or ["main"] in names and "role" in attrs.lower()
        if (tag == "article" or is_main) and not article:
            self.articles += 1
            article = self.articles
            # The main element is the text, whatever the parts around it are called.
            around, hints = around and not is_main, ()
        of_links = above.of_links
        is_list = tag == "menu" and in_article
        if (hinted or is_list) and not named:
            self.hints += 1
            if in_article and tag != "form":
                of_links += (self.hints,)
            else:
                hints += (self.hints,)
        # A header of the page is no part of the text; one inside the article holds its title.
        beside = above.beside or tag in _SIDE_TAGS and not is_list or tag == "header" and not above.article
        self.stack.append(_Open(tag, beside, around or named, hints, article, of_links))

    def end(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        depth = next((i for i in range(len(self.stack) - 1, 0, -1) if self.stack[i].tag == tag), 0)
        if depth or tag in _BLOCK_TAGS:
            self.close_block()
        if depth:
            del self.stack[depth:]


def blocks_of(page: str) -> list[Block]:
    """The text blocks of a page in order; any markup is accepted, however broken."""
    found, at = _Page(), 0
    while at < len(page):
        token = _TOKEN.search(page, at)
        if not token:
            found.add(page[at:])
            break
        if token.start() > at:
            found.add(page[at : token.start()])
        at = token.end()
        tag = (token["tag"] or token["tag2"] or "").lower()
        if not tag:
            continue
        if token["end"] or token["end2"]:
            found.end(tag)
        elif tag in _SILENT_TAGS and not (tag in ("svg", "math") and (token["attrs"] or token["attrs2"] or "").endswith("/")):
            close = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(page, at)
            at = close.end() if close else len(page) if tag in ("script", "style") else at
        else:
            found.start(tag, token["attrs"] or token["attrs2"] or "")
    found.close_block()
    return found.blocks


def _first_pass(block: Block) -> bool | None:
    """Whether the block is main text, by its text alone; None if that can't be told."""
    if not block.plain_chars:
        # In an article, a line that is one link can be a heading or a reference.
        return None if block.article else False
    if len(block.text) < SHORT_CHARS:
        return None
    words = block.text.lower().split()
    stop_words = sum(w.strip(".,;:!?()\"'") in STOP_WORDS for w in words) / len(words)
    return True if stop_words >= STOP_WORD_SHARE else None


def _beside_text(blocks: list[Block]) -> list[bool]:
    """Whether each block stands in a part beside the text. A hint is dropped
    for a part that holds a long block or most of the page's text."""
    if all(b.beside or b.named or not b.plain_chars for b in blocks):
        # Names that leave no text are hints too: the first part so named is judged by what it holds.
        blocks = [replace(b, named=False, hints=(*b.hints, 0)) if b.named else b for b in blocks]
    held, longest = Counter(), Counter()
    for block in blocks:
        if not (block.beside or block.named):
            for part in (*block.hints, *block.of_links):
                held[part] += block.plain_chars
                longest[part] = max(longest[part], block.plain_chars)
    half = sum(b.plain_chars for b in blocks if not (b.beside or b.named)) / 2
    return [
        b.beside or b.named or any(longest[p] < SHORT_CHARS and held[p] <= half for p in b.hints) or any(not held[p] for p in b.of_links)
        for b in blocks
    ]


def main_blocks(blocks: list[Block]) -> list[Block]:
    """The blocks of main text. An undecided block follows the nearest decided
    ones before and after it in its article (or outside any); main text wins
    if they differ and are as near. Without a decided neighbour it is kept.
    Parts beside the text are left out before, so they are no neighbours."""
    blocks = [b for b, beside in zip(blocks, _beside_text(blocks)) if not beside]
    labels = [_first_pass(b) for b in blocks]
    if True not in labels:
        # No language whose stop words are known: long blocks are the text.
        labels = [True if b.plain_chars >= SHORT_CHARS else label for b, label in zip(blocks, labels)]
    if True not in labels:
        return [b for b, label in zip(blocks, labels) if label is None]
    before: list[tuple[int, bool] | None] = []
    last: dict[int, tuple[int, bool]] = {}
    for i, (block, label) in enumerate(zip(blocks, labels)):
        before.append(last.get(block.article))
        if label is not None:
            last[block.article] = (i, label)
    kept, following = [], {}
    for i in range(len(blocks) - 1, -1, -1):
        block, label = blocks[i], labels[i]
        if label is None:
            near = [(abs(i - at), not good) for at, good in filter(None, (before[i], following.get(block.article)))]
            if not near or not min(near)[1]:
                kept.append(block)
        else:
            following[block.article] = (i, label)
            if label:
                kept.append(block)
    return kept[::-1]


def main_text(page: str | None) -> str:
    """Main text of a page: its blocks in order, one a line, with character
    references decoded and white space inside a block turned into one space."""
    return "\n".join(b.text for b in main_blocks(blocks_of(page or "")))


def _text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(p.as_py()) for p in batch.column("html")]
        sizes = pa.array([len(t) for t in texts], pa.int64())
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string()), sizes], ["page_id", "url", "text", "n_chars"])


def extract_pages(pages: DataFrame, page_id: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """(page_id, url, text, n_chars) for each row of ``pages``. A page that is
    NULL, empty or has no main text gets an empty text; NULL ids and addresses
    stay. Other columns are not read."""
    own = pages.select(F.col(f"`{page_id}`").alias("page_id"), F.col(f"`{url}`").alias("url"), F.col(f"`{page}`").alias("html"))
    schema = own.select("page_id", "url", F.lit("").alias("text"), F.lit(0).cast("bigint").alias("n_chars")).schema
    return own.mapInArrow(_text_batches, schema)
