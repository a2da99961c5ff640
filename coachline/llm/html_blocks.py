"""Parse web pages into text blocks, and extract tag-path, layout and word features for each block."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from coachline.llm.arrays import mix64, get_row_indices
from coachline.llm.texts import Words

# Inline elements do not start a new block; void elements have no content.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr input link meta param source track".split()
)
# Maps a start tag to the open elements it implicitly closes. Any non-void block start tag also closes a paragraph.
_IMPLIED_END_TAGS = {
    "body": ("head",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "li": ("li",),
    "option": ("option",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tag-path features: semantic tags, generic tags, and keywords in the class, id or role attributes.
SEMANTIC_TAGS = "article main nav header footer aside form dialog".split()
GENERIC_TAGS = "body div section p h1 h2 h3 h4 ul ol li dl table td pre blockquote figure button label select".split()
NAME_HINTS = {
    "content": "article body content entry main post story text",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination topbar",
    "masthead": "head header logo masthead",
    "colophon": "contentinfo copyright foot footer legal",
    "side": "aside complementary popular rail recommended related side sidebar trending widget",
    "notice": "alert banner consent cookie cookies gdpr modal notice popup",
    "advert": "ad ads advert advertisement promo sponsor sponsored",
    "signup": "login newsletter search share sharing signup social subscribe",
    "comments": "comment comments discussion disqus replies reply responses",
    "hidden": "hidden",
}
FEATURE_BITS = {
    name: 1 << position
    for position, name in enumerate([*SEMANTIC_TAGS, *NAME_HINTS, *GENERIC_TAGS])
}
SEMANTIC_MASK = sum(FEATURE_BITS[name] for name in [*SEMANTIC_TAGS, *NAME_HINTS])

_NUM_WORD_BUCKETS = 64
_NUM_METRICS = 12
NUM_FEATURES = 3 * len(FEATURE_BITS) + _NUM_METRICS + _NUM_WORD_BUCKETS

_HINT_BIT_BY_WORD = {
    word: FEATURE_BITS[hint]
    for hint, words in NAME_HINTS.items()
    for word in words.split()
}
_MARKUP_RE = re.compile(
    r"<(script|style|title|textarea|template|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"|<!--.*?(?:-->|\Z)|<[!?][^>]*+>?"
    r"""|<(/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?""",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_NAME_ATTRIBUTE_RE = re.compile(
    r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_NAME_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_RE = re.compile(
    r"""\shidden(?:[\s=/]|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""",
    re.IGNORECASE,
)


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element with `FEATURE_BITS` masks for itself, its tag path and its nearest semantic element."""

    parent: Element | None = field(default=None, repr=False)
    tag: str = ""
    own: int = 0
    path: int = 0
    nearest: int = 0
    depth: int = 0
    # Non-link character counts: `below` covers the whole subtree, `held` the blocks whose container is this element.
    below: int = 0
    held: int = 0
    in_fullest: bool = False
    under_title: bool = False

    def child(self, tag: str, attributes: str) -> Element:
        """Create a child element. Attributes of html and body describe the whole page, so they are ignored."""
        own_bits = FEATURE_BITS.get(tag, 0) | (
            _parse_hint_bits(attributes)
            if attributes and tag not in ("html", "body")
            else 0
        )
        return Element(
            self,
            tag,
            own_bits,
            self.path | own_bits,
            own_bits & SEMANTIC_MASK or self.nearest,
            self.depth + 1,
        )


@dataclass(slots=True)
class Block:
    """Text between two block boundaries. ``dip`` is the minimum DOM depth reached since the previous block."""

    text: str
    element: Element
    linked: int
    dip: int


def parse_blocks(page: str) -> list[Block]:
    """Parse HTML into text blocks, decoding entities and collapsing whitespace. Tolerates malformed markup."""
    element = Element()
    blocks = []
    open_tags = Counter()
    text_buffer = []
    link_chars = 0
    in_link = False
    min_depth = 0
    # Append a <br> token to flush the last block.
    tokens = iter([*_MARKUP_RE.split(page), None, "", "br", ""])
    for text, _, closing, tag, attributes in zip(*[tokens] * 5):
        if text:
            text_buffer.append(_unescape(text))
            link_chars += in_link * len(text_buffer[-1])
        if tag is None or (tag := tag.lower()) in _INLINE_TAGS:
            in_link = not closing if tag == "a" else in_link
            continue
        if text_buffer:
            if block_text := " ".join("".join(text_buffer).split()):
                blocks.append(
                    Block(
                        block_text, element, min(link_chars, len(block_text)), min_depth
                    )
                )
                min_depth = element.depth
            text_buffer, link_chars = [], 0
        if closing:
            remaining, in_link = open_tags[tag] - 1, False
            while 0 <= remaining < open_tags[tag]:
                open_tags[element.tag] -= 1
                element = element.parent
        elif tag not in _VOID_TAGS:
            while element.tag == "p" or element.tag in _IMPLIED_END_TAGS.get(tag, ()):
                open_tags[element.tag] -= 1
                element = element.parent
            open_tags[tag] += 1
            element = element.child(tag, attributes)
            min_depth = min(min_depth, element.depth - 1)
        min_depth = min(min_depth, element.depth)
    return blocks


def extract_block_features(pages: Sequence[list[Block]]) -> np.ndarray:
    """Build a feature matrix with one row per block and `NUM_FEATURES` columns."""
    blocks = [block for page in pages for block in page]
    masks = np.array(
        [
            (block.element.own, block.element.path, block.element.nearest)
            for block in blocks
        ],
        "<u8",
    )
    bits = np.unpackbits(
        masks.reshape(-1, 3, 1).view(np.uint8),
        axis=2,
        count=len(FEATURE_BITS),
        bitorder="little",
    )
    metrics = np.array(
        [row for page in pages for row in _compute_block_metrics(page)], np.float32
    ).reshape(-1, _NUM_METRICS)
    metrics[:, :4] = np.log1p(metrics[:, :4].clip(0, [2000, 8, 8, 8])) / [4, 1, 1, 1]
    words = Words(
        pc.ascii_lower(pa.array([block.text for block in blocks], pa.large_string()))
    )
    bucket_indices = get_row_indices(words.counts) * _NUM_WORD_BUCKETS + (
        mix64(words.hashes()) % _NUM_WORD_BUCKETS
    ).view(np.int64)
    bucket_counts = (
        np.bincount(bucket_indices, minlength=len(blocks) * _NUM_WORD_BUCKETS)
        .reshape(-1, _NUM_WORD_BUCKETS)
        .astype(np.float32)
    )
    return np.hstack(
        [
            bits.reshape(-1, 3 * len(FEATURE_BITS)),
            metrics,
            bucket_counts / (words.counts[:, None] + 3),
        ],
        dtype=np.float32,
    )


def _compute_block_metrics(blocks: list[Block]) -> list[tuple[float, ...]]:
    """Compute each block's length, link density, depth changes and enclosing elements' share of the page text."""
    containers = _find_containers(blocks)
    visited: dict[Element, None] = {}
    for block in blocks:
        element = block.element
        while element is not None and element not in visited:
            element.below = element.held = 0
            visited[element], element = None, element.parent
    for block, container in zip(blocks, containers):
        block.element.below += len(block.text) - block.linked
        container.held += len(block.text) - block.linked
    elements_by_depth = sorted(visited, key=lambda element: element.depth)
    for element in reversed(elements_by_depth[1:]):
        element.parent.below += element.below
    largest_container = max(
        elements_by_depth, key=lambda element: element.held, default=None
    )
    title_containers = {
        container
        for block, container in zip(blocks, containers)
        if block.element.tag == "h1"
    }
    for element in elements_by_depth:
        element.in_fullest = element is largest_container or (
            element.depth > 0 and element.parent.in_fullest
        )
        element.under_title = element in title_containers or (
            element.depth > 0 and element.parent.under_title
        )
    total_chars = 1 + sum(root.below for root in elements_by_depth[:1])
    return [
        (
            len(block.text),
            block.element.depth - block.dip,
            previous_block.element.depth - block.dip,
            container.depth - largest_container.depth,
            block.linked / len(block.text),
            block.text[-1] in ".!?",
            block.element.below / total_chars,
            container.held / total_chars,
            container.below / total_chars,
            container.in_fullest,
            container.under_title,
            container in title_containers,
        )
        for previous_block, block, container in zip(
            [*blocks[:1], *blocks], blocks, containers
        )
    ]


def _find_containers(blocks: list[Block]) -> list[Element]:
    """Return each block's container: its element if that is a non-paragraph with several blocks, else the parent."""
    block_counts = Counter(
        element for block in blocks for element in (block.element, block.element.parent)
    )
    elements = (block.element for block in blocks)
    return [
        (
            element
            if block_counts[element] > 1 and element.tag != "p"
            else element.parent or element
        )
        for element in elements
    ]


def _parse_hint_bits(attributes: str) -> int:
    hint_bits = FEATURE_BITS["hidden"] if _HIDDEN_RE.search(attributes) else 0
    for word in _NAME_WORD_RE.findall(" ".join(_NAME_ATTRIBUTE_RE.findall(attributes))):
        hint_bits |= _HINT_BIT_BY_WORD.get(word.lower(), 0)
    return hint_bits


def _unescape(text: str) -> str:
    try:
        return html.unescape(text)
    except ValueError:
        # Numeric references with thousands of digits exceed Python's int conversion limit and are invalid anyway.
        return html.unescape(re.sub(r"&#[0-9]{100,};?", "\ufffd", text))
