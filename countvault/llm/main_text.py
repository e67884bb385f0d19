"""The main text of web pages, by two passes of rules over their blocks."""

from __future__ import annotations

import html
import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, functions as F

# Frequent function words: English, German, French, Spanish, Italian, Portuguese, Dutch.
STOP_WORDS = frozenset("""
a an and are as at be but by for from has he in is it not of on or that the this to was were which will with you
aber als auch auf aus bei das dem den der des die ein eine für im in ist mit nicht sich sie und von war wie zu
au aux avec ce dans de des du elle en est et il la le les mais ne nous par pas plus pour que qui se sur un une
al como con de del el ella en es esta la las lo los más no o para pero por que se su un una y
che di e gli i il in la le nel non per più sono un una
com da do dos e em mais na não no nos o os para por que se um uma
de een en het in is met niet op te van voor zijn
""".split())

# Elements whose content is never text of the page: some between blocks, some read up to their end
# whatever is in them, and some in the middle of a sentence.
UNSEEN = frozenset("head noscript template".split())
RAW = frozenset("script style textarea title".split())
EMBEDDED = frozenset("annotation annotation-xml audio button canvas iframe object select svg video".split())
# Elements that hold the frame of a page.
FRAME = frozenset("nav footer aside dialog menu header".split())
# Words in a class, an id or a role that name such parts.
FRAME_NAMES = frozenset("""
ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary contentinfo
consent cookie cookies copyright disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter notice
notices notification pager pagination popup promo promoted promotion related reply replies respond search share sharing
sidebar signup skip social sponsor sponsored subscribe subscription toolbar widget widgets
""".split())
# Words that make such a name tell of the state of what is around the part: has-sidebar, comments-open.
STATES = frozenset("has no with without open opened closed enabled disabled".split())
# Whole names of parts after the text that can hold articles of their own.
APPENDED = frozenset("""
comment comments comment-list comment-section comments-area comments-list comments-section commentlist disqus_thread replies
related related-articles related-content related-posts related-stories
""".split())
# Words that say where or what kind of box a part is. In an article, a name tells of a frame only if it
# consists of these and the words above: share-buttons does, share-price does not.
BOX_WORDS = frozenset("""
area article articles bar block bottom box button buttons container content entry footer form icons inline inner item items left
link links list main module outer page post posts right section site stories text top unit wrap wrapper
""".split())
BODY = frozenset(["article", "main"])
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements within a sentence, formulas included; the first ones are kept track of while they are open.
TRACKED = frozenset("code label span".split())
INLINE = TRACKED | frozenset("""
a abbr acronym b bdi bdo big cite data del dfn em font i ins kbd mark q rp rt ruby s samp small strike strong sub sup time tt u var wbr
maction math menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt mstyle msub
msubsup msup mtable mtd mtext mtr munder munderover semantics
""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that a sibling closes, with the elements that end their scope.
SIBLINGS = {"li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr", "table"), "th": ("tr", "table"), "option": ("select",)}

_MARKUP = re.compile(
    r"<!--(?:.*?-->|.*+)|<(?P<close>/)?+(?P<tag>[a-zA-Z][^\s/>]*+)(?P<rest>(?:[^>=]++|=\s*+(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)",
    re.DOTALL)
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_SELF_CLOSED = re.compile(r"(?:^|[\s\"'])/$|^[^=]*/$")  # a slash that is not the end of an unquoted value
_NOT_SHOWN = re.compile(r"display\s*:\s*none", re.IGNORECASE)
_WIDE = re.compile(r"[\u3040-\u30ff\u3400-\u9fff\uac00-\ud7af]")
_WORD = re.compile(r"\w+")


@dataclass
class Part:
    """An element that its names call a frame, or a form; one that holds an article is none."""

    around: Part | None
    form: bool = False
    framed: bool = True
    size: int = 0


@dataclass
class Block:
    body: int
    heading: bool
    part: Part | None = None
    article: int = 0
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    def text(self) -> str:
        return " ".join("".join(self.parts).split())


class Context(NamedTuple):
    """What holds inside an open element. `body` and `article` number those elements, 0 for none."""

    framed: bool = False
    body: int = 0
    part: Part | None = None
    article: int = 0
    form: bool = False
    listing: bool = False


class OpenElements:
    """The open elements; the last one of a tag is found without a search."""

    def __init__(self):
        self.stack: list[tuple[str, Context]] = []
        self.places: dict[str, list[int]] = defaultdict(list)

    def context(self) -> Context:
        return self.stack[-1][1] if self.stack else Context()

    def open(self, tag: str, context: Context) -> None:
        self.places[tag].append(len(self.stack))
        self.stack.append((tag, context))

    def close_from(self, depth: int) -> None:
        for tag, _ in self.stack[depth:]:
            self.places[tag].pop()
        del self.stack[depth:]

    def close(self, tag: str) -> None:
        if self.places[tag]:
            self.close_from(self.places[tag][-1])

    def make_way(self, tag: str) -> None:
        """Closes what a new block ends: paragraphs, headings, and its own last sibling."""
        while self.stack and (self.stack[-1][0] in TRACKED or self.stack[-1][0] == "p" or self.stack[-1][0] in HEADINGS):
            self.close_from(len(self.stack) - 1)
        if tag in SIBLINGS:
            scope = max((self.places[t][-1] for t in SIBLINGS[tag] if self.places[t]), default=-1)
            first = bisect_right(self.places[tag], scope)
            if first < len(self.places[tag]):
                self.close_from(self.places[tag][first])


def page_blocks(page: str) -> list[Block]:
    """The blocks of text outside all frames; a form with over half of their text is the page itself."""
    blocks = list(_blocks(page))
    total = 0
    for b in blocks:
        if not b.part or b.part.form or not b.part.framed:
            size = sum(map(len, b.parts))
            total += size
            if b.part:
                b.part.size += size
    is_frame = lambda p: p.framed and not (p.form and 2 * p.size > total and not (p.around and p.around.framed))
    return [b for b in blocks if not (b.part and is_frame(b.part))]


def _blocks(page: str) -> Iterator[Block]:
    """The blocks of text; whether a block's `part` is a frame is known at the end."""
    elements, unclosed = OpenElements(), set()
    bodies, articles, linked, begun, at = 0, 0, False, False, 0
    block = Block(0, False)

    for m in iter(lambda: _MARKUP.search(page, at), None):
        context = elements.context()
        if m.start() > at and not context.framed:
            _add(block, page[at:m.start()], linked)
        at = m.end()
        tag, attributes = (m["tag"] or "").lower(), m["rest"] or ""
        if not tag:
            continue
        if tag in RAW or tag in EMBEDDED:
            if not m["close"] and tag not in unclosed and not _SELF_CLOSED.search(attributes):
                end = re.compile(f"</{tag}(?=[\\s/>])", re.IGNORECASE).search(page, at)
                if end:
                    at = end.start()
                elif tag in RAW:
                    at = len(page)
                else:
                    unclosed.add(tag)
            continue
        if tag in INLINE:
            if tag == "a":
                linked = not m["close"]
            elif tag in TRACKED and m["close"]:
                elements.close(tag)
            elif tag in TRACKED:
                framed = context.framed or tag == "label" and context.form or _is_hidden(attributes)
                framed = framed or tag == "span" and not context.listing and not _whole_names(attributes).isdisjoint(FRAME_NAMES)
                elements.open(tag, context._replace(framed=framed, listing=context.listing or tag == "code"))
            continue
        if tag == "br":
            block.parts.append(" ")
            continue
        if block.parts:
            begun = begun or block.body > 0 and not (block.part and block.part.framed) and any(map(str.strip, block.parts))
            yield block
        linked = False
        if m["close"]:
            elements.close(tag)
        elif tag not in VOID and not _SELF_CLOSED.search(attributes):
            if tag == "body":
                elements.close_from(0)
            elements.make_way(tag)
            context = elements.context()
            framed, part = context.framed or _is_frame(tag, attributes, context), context.part
            if not framed and tag in BODY:
                holder = part
                while holder and holder.framed:
                    holder.framed, holder = False, holder.around
            elif not framed and tag == "form":
                part = Part(part, form=True)
            elif not framed and not (names := _names(tag, attributes, context)).isdisjoint(FRAME_NAMES | APPENDED):
                if begun and not names.isdisjoint(APPENDED):
                    framed = True
                else:
                    part = Part(part)
            bodies += tag in BODY and not context.body
            articles += tag == "article"
            elements.open(tag, Context(
                framed, bodies if tag in BODY and not context.body else context.body, part, articles if tag == "article" else context.article,
                context.form or tag == "form", context.listing or tag == "pre"))
        context = elements.context()
        block = Block(context.body, tag in HEADINGS and not m["close"], context.part, context.article)
    if not elements.context().framed:
        _add(block, page[at:], linked)
    if block.parts:
        yield block


def _add(block: Block, text: str, linked: bool) -> None:
    text = html.unescape(text) if "&" in text else text
    block.parts.append(text)
    if linked:
        block.linked += len(text)


def _attribute_values(attributes: str) -> Iterator[tuple[str, str]]:
    return ((m[1].lower(), m[2] or m[3] or m[4] or "") for m in _ATTRIBUTE.finditer(attributes))


def _is_hidden(attributes: str) -> bool:
    plain = attributes.lower()
    return ("hidden" in plain or "none" in plain) and any(
        name == "hidden" or name == "aria-hidden" and value.lower() == "true" or name == "style" and _NOT_SHOWN.search(value)
        for name, value in _attribute_values(attributes))


def _is_frame(tag: str, attributes: str, context: Context) -> bool:
    """Whether an element is never text, a frame by its kind, or hidden."""
    if tag in UNSEEN or tag in FRAME and not (tag == "header" and context.body):
        return True
    return tag not in ("html", "body", "main") and _is_hidden(attributes)


def _whole_names(attributes: str) -> set[str]:
    if "=" not in attributes:
        return set()
    return {n for name, value in _attribute_values(attributes) if name in ("class", "id", "role") for n in value.lower().split()}


def _names(tag: str, attributes: str, context: Context) -> set[str]:
    """The class, id and role of an element, whole and by words.

    None for those that hold the text whatever their names, nor in code listings
    and headings of articles, whose names are those of their content.
    """
    if tag in ("html", "body", "article", "main") or context.listing or context.body and (tag == "header" or tag in HEADINGS):
        return set()
    found = _whole_names(attributes)
    for name in list(found):
        words = set(re.split(r"[^a-z]+", name)) - {""}
        if not STATES.isdisjoint(words):
            found.discard(name)
        elif not context.body or words <= FRAME_NAMES | BOX_WORDS:
            found |= words
    return found


def classify(text: str, linked: int, short: int = 70, density: float = 0.15) -> bool | None:
    """First pass: true for text, false for links, none where the block alone does not tell.

    A block with many stop words is text from the length `short` on. Languages
    differ in their stop words, so any block of twice that length with few links is
    text as well. Chinese, Japanese and Korean characters count three times.
    """
    if linked > 0.5 * len(text):
        return False
    length = len(text) if text.isascii() else len(text) + 2 * len(_WIDE.findall(text))
    if length < short:
        return None
    if length >= 2 * short and linked <= 0.2 * len(text):
        return True
    words = _WORD.findall(text.lower())
    stops = sum(map(STOP_WORDS.__contains__, words))
    return True if stops >= density * len(words) else None


def main_text(page: str | None) -> str:
    """The page's article: its blocks in order, one a line.

    Menus, page headers and footers, side bars, notices, adverts, forms and
    readers' comments go where the page's own markup names them; a name alone
    never removes an article or what is around it, nor does a form around the page. Of what is left, the first pass
    decides by link density, length and share of stop words, and keeps links that
    go with the text of a marked article; the second gives an undecided block the
    label of the nearest decided block of the same article. If the page marks an
    article, only text in it counts, and what stays undecided there is text. A null
    or empty page has an empty text.
    """
    blocks = [(b, t) for b in page_blocks(page or "") if (t := b.text())]
    if any(b.body for b, _ in blocks):
        blocks = [(b, t) for b, t in blocks if b.body]
    labels = _first_labels(blocks)
    before, after = _nearest(blocks, labels, 1), _nearest(blocks, labels, -1)[::-1]
    kept = []
    for i, (b, text) in enumerate(blocks):
        label = labels[i]
        if label is None:
            (left, far_left), (right, far_right) = before[i], after[i]
            if left is None and right is None:
                label = bool(b.body) or not any(labels)
            elif left == right or right is None:
                label = left
            elif left is None or far_right < far_left or far_right == far_left and b.heading:
                label = right
            else:
                label = left or far_right == far_left and right
        if label:
            kept.append(text)
    return "\n".join(kept)


def _first_labels(blocks: list[tuple[Block, str]]) -> list[bool | None]:
    """`classify` for each block, but in a marked article links do not stand alone.

    A heading that is a link is undecided there. Blocks of links are text if text
    of the same article stands anywhere before them, such as a list of references,
    or, in an article element, right after them; others, such as a menu above the
    title, stay links.
    """
    labels = [classify(t, b.linked) for b, t in blocks]
    links = [label is False for label in labels]
    in_main = not any(b.article for b, _ in blocks)
    begun, after = set(), None
    for i, (b, _) in enumerate(blocks):
        if not links[i] and not b.heading:
            begun.add((b.body, b.article))
        elif links[i] and b.body and b.heading:
            labels[i] = None
        elif links[i] and (b.article or b.body and in_main):
            labels[i] = (b.body, b.article) in begun
    for i in range(len(blocks) - 1, -1, -1):
        b = blocks[i][0]
        if not links[i] or b.heading:
            after = None if b.heading else (b.body, b.article)
        elif labels[i] is False and b.article:
            labels[i] = after == (b.body, b.article)
    return labels


def _nearest(blocks: list[tuple[Block, str]], labels: list[bool | None], step: int) -> list[tuple[bool | None, int]]:
    """For each block, the last decided label on one side in its article, and how many blocks away it is."""
    found, label, far, body = [], None, 0, None
    for (block, _), own in list(zip(blocks, labels))[::step]:
        if block.body != body:
            label, far, body = None, 0, block.body
        far += 1
        found.append((label, far))
        if own is not None:
            label, far = own, 0
    return found


def extract_main_text(page: Column | str) -> Column:
    """`main_text` of each page; never null."""

    @F.arrow_udf("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([main_text(p.as_py()) for p in batch], pa.string())

    return texts.asNondeterministic()(page)
