"""Split HTML pages into leaf blocks: runs of visible text uninterrupted by block-level tags."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Standard HTML tags, grouped by how they affect text extraction.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q ruby s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio canvas iframe noscript object script select style svg template textarea title video".split()
)
_CELLS, _DEFINITIONS = ("td", "th"), ("dd", "dt")
_IMPLICITLY_CLOSED_TAGS = {
    tag: group for group in (("li",), ("tr",), _CELLS, _DEFINITIONS) for tag in group
}

_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes describe a state or topic rather than the element's role.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:category|has|is|no|tag|with)[-_]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element and its position in the DOM.

    ``path`` holds the tags of the element and its ancestors, plus dot-prefixed tokens from their class, id, role
    and itemprop attributes. ``box`` is the nearest block-level ancestor, and ``depth`` counts such ancestors.
    """

    tag: str
    path: frozenset[str]
    box: "Element | None"
    depth: int
    visible: bool


@dataclass(slots=True)
class Block:
    """A text block with its containing element and link character count.

    ``shallowest`` is the minimum DOM depth reached between the previous block and this one.
    """

    text: str
    element: Element
    path: frozenset[str]
    link_chars: int
    shallowest: int


def leaf_blocks(html: str) -> list[Block]:
    """Return blocks in document order, with entities decoded and whitespace collapsed. Accepts any string."""
    parser = _BlockParser()
    parser.feed(html.replace("<![", "<!"))
    parser.close()
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [Element("", frozenset(), None, 0, True)]
        self._open_tags = Counter()
        self._pieces: list[tuple[str, Element]] = []
        self._shallowest = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _INLINE_TAGS and tag not in _INVISIBLE_TAGS:
            self._end_block()
            self._end_implied(tag)
        # The html and body tags are optional, so a page must parse the same with or without them.
        if tag in _VOID_TAGS or tag in ("html", "body"):
            return
        parent, container = self._open[-1], self._box()
        path = parent.path | {tag}
        visible = parent.visible and tag not in _INVISIBLE_TAGS
        for name, value in attrs:
            if name in ("class", "id", "role", "itemprop"):
                path |= {
                    "." + token.lower()
                    for token in _NAME_TOKEN_PATTERN.findall(
                        _MODIFIER_CLASS_PATTERN.sub("", value or "")
                    )
                }
            elif (
                name == "hidden"
                or name == "style"
                and _HIDDEN_STYLE_PATTERN.search(value or "")
            ):
                visible = False
        self._open.append(Element(tag, path, container, container.depth + 1, visible))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE_TAGS and tag not in _INVISIBLE_TAGS:
            self._end_block()
        # An inline end tag cannot close block-level elements nested inside the inline element.
        while self._open_tags[tag] and (
            tag not in _INLINE_TAGS or self._open[-1].tag in _INLINE_TAGS
        ):
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break
        self._shallowest = min(self._shallowest, self._box().depth)

    def handle_data(self, data: str) -> None:
        if self._open[-1].visible:
            self._pieces.append((data, self._open[-1]))

    def close(self) -> None:
        super().close()
        self._end_block()

    def _box(self) -> Element:
        innermost = self._open[-1]
        return innermost.box if innermost.tag in _INLINE_TAGS else innermost

    def _end_implied(self, tag: str) -> None:
        """Close elements whose optional end tags are implied by this start tag."""
        if tag not in _VOID_TAGS and self._box().tag == "p":
            self.handle_endtag("p")
        if tag == "tr" and self._box().tag in _CELLS:
            self.handle_endtag(self._box().tag)
        if self._box().tag in _IMPLICITLY_CLOSED_TAGS.get(tag, ()):
            self.handle_endtag(self._box().tag)

    def _end_block(self) -> None:
        if not self._pieces:
            return
        fragments, self._pieces = self._pieces, []
        if text := " ".join("".join(data for data, _ in fragments).split()):
            _, dominant_element = max(
                fragments, key=lambda fragment: len(fragment[0].strip())
            )
            link_chars = sum(
                len(data) for data, element in fragments if "a" in element.path
            )
            container = self._box()
            self.blocks.append(
                Block(
                    text,
                    container,
                    dominant_element.path,
                    link_chars,
                    min(self._shallowest, container.depth),
                )
            )
            self._shallowest = container.depth
