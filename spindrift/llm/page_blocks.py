"""Parse web pages into sequences of leaf text blocks and compute their feature vectors."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np

from spindrift.llm.arrays import parent_indices

WORD_BUCKETS = 32

# HTML tags that delimit blocks, are never rendered as text, or implicitly close an open sibling.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote button caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup label legend li main menu nav "
    "ol p pre section summary table td th tr ul".split()
)
_NON_RENDERED_TAGS = frozenset(
    "audio canvas iframe noscript object script select style svg "
    "template textarea title video".split()
)
_IMPLIED_END_TAGS = {
    "li": "li",
    "dd": "dd dt",
    "dt": "dd dt",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

_NAME_PART = re.compile(r"[A-Z]?[a-z]{2,}|[A-Z]{2,}")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(eq=False)
class Element:
    """A block-level element. `prose` is the number of non-link characters in its subtree."""

    tag: str
    names: str
    parent: Element | None
    depth: int
    prose: int = 0

    def tokens(self) -> set[str]:
        """Return the element's tag and the stems of its class, id and role names."""
        return {f"<{self.tag}>", *map(stem, _NAME_PART.findall(self.names))}

    def lineage(self) -> list[Element]:
        """Return this element and its ancestors, innermost first."""
        path = [self]
        while path[-1].parent:
            path.append(path[-1].parent)
        return path


@dataclass
class Block:
    """A contiguous run of text.

    `shared_depth` is the depth of the lowest common ancestor of this block and the previous one.
    """

    text: str
    element: Element
    link_share: float
    shared_depth: int


def stem(name: str) -> str:
    """Reduce a word to a prefix, so that `comment`, `comments` and `commentlist` all match."""
    return name.lower().removesuffix("s")[:5]


class Page(HTMLParser):
    """Parses HTML, even if malformed, into ordered `blocks` and `elements` (parents first)."""

    def __init__(self, html: str) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self.elements = [Element("body", "", None, 0)]
        self._open = self.elements[0]
        self._open_tags = Counter()
        self._parts: list[str] = []
        self._link_chars = self._shared_depth = 0
        self._in_link = False
        self._unshown: list[str] = []
        self.feed(html)
        self.close()
        self._end_block()
        for element in reversed(self.elements[1:]):
            element.parent.prose += element.prose

    def handle_starttag(
        self, tag: str, attributes: list[tuple[str, str | None]]
    ) -> None:
        if tag in _NON_RENDERED_TAGS:
            self._unshown.append(tag)
        elif self._unshown:
            return
        elif tag in _BLOCK_TAGS:
            self._enter(tag, dict(attributes))
        elif tag in ("br", "hr"):
            self._parts.append(" ")
        elif tag == "a":
            self._in_link = "href" in dict(attributes)

    def handle_endtag(self, tag: str) -> None:
        if self._unshown:
            while tag in self._unshown and self._unshown.pop() != tag:
                continue
        elif self._open_tags[tag]:
            while self._leave() != tag:
                continue
        elif tag == "a":
            self._in_link = False
        elif tag in ("p", "br"):
            self._parts.append(" ")

    def handle_data(self, data: str) -> None:
        if not self._unshown:
            self._parts.append(data)
            self._link_chars += len(data.strip()) if self._in_link else 0

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do; `HTMLParser` rejects unknown sections."""
        return self.parse_bogus_comment(start, report)

    def _enter(self, tag: str, attributes: Mapping[str, str | None]) -> None:
        self._end_block()
        tags_to_close = (
            []
            if tag in ("button", "label")
            else ["p", *_IMPLIED_END_TAGS.get(tag, "").split()]
        )
        while self._open.tag in tags_to_close:
            self._leave()
        names = [
            attributes.get(name) or "" for name in ("class", "id", "role", "itemprop")
        ]
        if "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style") or ""
        ):
            names.append("hidden")
        self._open = Element(tag, "\n".join(names), self._open, self._open.depth + 1)
        self._open_tags[tag] += 1
        self.elements.append(self._open)

    def _leave(self) -> str:
        self._end_block()
        closed, self._open = self._open, self._open.parent
        self._open_tags[closed.tag] -= 1
        self._shared_depth = min(self._shared_depth, self._open.depth)
        self._in_link &= closed.tag not in ("li", "nav", "td")
        return closed.tag

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            link_chars = min(self._link_chars, len(text))
            self.blocks.append(
                Block(text, self._open, link_chars / len(text), self._shared_depth)
            )
            self._open.prose += len(text) - link_chars
            self._shared_depth = self._open.depth
        self._parts, self._link_chars = [], 0


@dataclass(frozen=True)
class BlockFeatures:
    """Per-block features: tag path tokens (`paths`), hashed `words` and numeric `measures`."""

    paths: Sequence[frozenset[str]]
    words: np.ndarray
    measures: np.ndarray

    @classmethod
    def of(cls, page: Page) -> BlockFeatures:
        """Extract features from a page, which must have at least one block."""
        titles = [block.element for block in page.blocks if block.element.tag == "h1"]
        title = max(titles, key=lambda element: element.prose, default=page.elements[0])
        prose_chars = Counter()
        for block in page.blocks:
            prose_chars[block.element.parent or block.element] += len(block.text) * (
                1 - block.link_share
            )
        title_lineage = set(title.lineage())
        content_lineage = set(max(prose_chars, key=prose_chars.get).lineage())
        signature_counts = Counter(map(_element_signature, page.elements))

        # Per element: path tokens, the depths of its lowest common ancestors with the title and the
        # largest text container, and the maximum count of similar siblings for it or any ancestor.
        inherited = {None: (frozenset(), 0, 0, 1)}
        for element in page.elements:
            path, title_depth, content_depth, max_repeats = inherited[element.parent]
            # Prefix the title's ancestors so a `has-sidebar` wrapper is not mistaken for a sidebar.
            prefix = "^" if element in title_lineage else ""
            tokens = {prefix + token for token in element.tokens()}
            is_repeatable = element.tag in ("div", "li", "article")
            inherited[element] = (
                path if tokens <= path else path | tokens,
                element.depth if element in title_lineage else title_depth,
                element.depth if element in content_lineage else content_depth,
                max(
                    max_repeats,
                    (
                        signature_counts[_element_signature(element)]
                        if is_repeatable
                        else 1
                    ),
                ),
            )

        paths = []
        counts = []
        ratios = []
        previous_depth = 0
        for block in page.blocks:
            element, parent = block.element, block.element.parent or block.element
            path, title_depth, content_depth, max_repeats = inherited[element]
            paths.append(path)
            levels_up = (
                title.depth - title_depth,
                len(content_lineage) - 1 - content_depth,
            )
            levels_down = (
                element.depth - depth
                for depth in (title_depth, content_depth, block.shared_depth)
            )
            n_closed = previous_depth - block.shared_depth
            counts.append(
                (
                    len(block.text) / 40,
                    max_repeats - 1,
                    n_closed,
                    *levels_up,
                    *levels_down,
                )
            )
            ancestor_prose = (parent.prose, (parent.parent or parent).prose)
            prose_ratios = (
                prose / (page.elements[0].prose + 1) for prose in ancestor_prose
            )
            ratios.append(
                (
                    1,
                    bool(titles),
                    block.link_share,
                    block.text[-1] in ".!?。",
                    *prose_ratios,
                )
            )
            previous_depth = element.depth
        return cls(
            paths,
            _compute_hashed_word_features(page.blocks),
            np.hstack([np.log1p(counts), ratios]),
        )

    def vectors(self, path_tokens: Mapping[str, int]) -> np.ndarray:
        """Return one feature vector per block, ignoring tokens missing from `path_tokens`."""
        paths = np.zeros((len(self.paths), len(path_tokens)), np.float32)
        for row, path in zip(paths, self.paths):
            row[[path_tokens[token] for token in path if token in path_tokens]] = 1
        return np.hstack([paths, self.words, self.measures], dtype=np.float32)


def _element_signature(element: Element) -> tuple:
    return element.parent, element.tag, element.names.partition("\n")[0]


def _compute_hashed_word_features(blocks: Sequence[Block]) -> np.ndarray:
    """Return the fraction of each block's words per hash bucket, damped for very short blocks."""
    words = [block.text.encode().lower().split() for block in blocks]
    counts = np.array(list(map(len, words)))
    hashes = np.concatenate(
        [np.fromiter(map(zlib.crc32, block_words), np.int64) for block_words in words]
    )
    cells = (
        parent_indices(counts).astype(np.int64) * WORD_BUCKETS + hashes % WORD_BUCKETS
    )
    bucket_counts = np.bincount(cells, minlength=len(blocks) * WORD_BUCKETS).reshape(
        len(blocks), -1
    )
    return (bucket_counts / (counts[:, None] + 2)).astype(np.float32)
