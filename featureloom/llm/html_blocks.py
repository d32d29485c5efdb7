"""Parse HTML into a well-nested tree of block elements and text nodes.

Inline markup is flattened into the text. Unclosed tags are closed where a browser would close them,
so pages that share a template produce trees that can be aligned.
"""

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from typing import NamedTuple

TEXT = "#text"

_TOKEN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe)(?=[\s/>]) .*? (?:</\1\s*>|\Z)
           | (/?[a-z] (?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) (?:>|\Z)
           | [!?/][^>]*+(?:>|\Z) )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_TAG_NAME = re.compile(r"/?([^\s/]+)")
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Eight digits already exceed the Unicode range, and Python's int() rejects thousands of digits.
_LONG_CHAR_REFERENCE = re.compile(r"&#0*([0-9]{8})[0-9]*")
_MAX_DEPTH = 64
_LONGEST_LABEL = 80
_LONGEST_CACHED_TAG = 200


def _word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Elements grouped by their role in a page, based on the HTML standard.
PROSE_TAGS = _word_set(
    "address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre summary ul"
)
_LAYOUT_TAGS = _word_set(
    "article center details div form header hgroup main section table td th tr"
)
_BOILERPLATE_TAGS = _word_set(
    "aside audio button canvas dialog footer label menu nav object select svg template video"
)
_VOID_TAGS = _word_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_FRAME_TAGS = _word_set("body head html")
_CLOSED_BY = {"li": {"li"}, "tr": {"tr", "td", "th"}}
_CLOSED_BY |= dict.fromkeys(("dd", "dt"), {"dd", "dt"}) | dict.fromkeys(
    ("td", "th"), {"td", "th"}
)

# Tokens in class names, ids and ARIA roles that indicate boilerplate.
_BOILERPLATE_NAMES = _word_set(
    """ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog disclaimer discussion foot footer gdpr
    masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related
    replies reply share sharing side sidebar signup social sponsor sponsored subscribe toolbar
    topbar widget"""
)


@dataclass(slots=True)
class Block:
    """An element with `children`, or a text node with a count of its link text characters.

    `label` is the key used for alignment: the tag plus its class or id. `is_furniture` is true when
    the markup itself identifies the element as boilerplate.
    """

    tag: str
    label: str
    is_furniture: bool = False
    children: list["Block"] = field(default_factory=list)
    text: str = ""
    link_chars: int = 0

    @property
    def is_container(self) -> bool:
        return self.tag in _LAYOUT_TAGS

    def texts(self) -> Iterator[str]:
        """Yield the text of this block and its descendants in document order."""
        if self.text:
            yield self.text
        for child in self.children:
            yield from child.texts()


class _Tag(NamedTuple):
    name: str
    label: str
    closes: bool
    is_furniture: bool
    is_block: bool
    is_header: bool = False


def parse_blocks(markup: str) -> Block:
    """Parse any string into a block tree in linear time, dropping boilerplate. Return the root."""
    builder, offset = _TreeBuilder(), 0
    for token in _TOKEN.finditer(markup):
        if token.start() > offset:
            builder.add_text(markup[offset : token.start()])
        offset = token.end()
        if source := token[2]:
            builder.add_tag(
                (
                    _parse_tag
                    if len(source) > _LONGEST_CACHED_TAG
                    else _parse_tag_cached
                )(source)
            )
    builder.add_text(markup[offset:])
    builder.end_text()
    _finalize_tree(builder.root)
    return builder.root


class _TreeBuilder:
    def __init__(self) -> None:
        self.root = Block("body", "body")
        self._open = [self.root]
        self._n_open: dict[str, int] = defaultdict(int)
        self._pieces: list[str] = []
        self._link_chars = 0
        self._in_link = False

    def add_text(self, raw_text: str) -> None:
        self._pieces.append(html.unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", raw_text)))
        if self._in_link:
            self._link_chars += len(self._pieces[-1])

    def add_tag(self, tag: _Tag) -> None:
        if tag.name == "a":
            self._in_link = not tag.closes
        if tag.name in ("br", "hr"):
            self._pieces.append(" ")
        elif tag.closes:
            if tag.is_block or self._open[-1].tag == tag.name:
                self._close(tag.name)
        elif tag.is_block:
            self._start(tag)

    def end_text(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            block = Block(
                TEXT, TEXT, text=text, link_chars=min(self._link_chars, len(text))
            )
            self._open[-1].children.append(block)
        self._pieces, self._link_chars = [], 0

    def _start(self, tag: _Tag) -> None:
        self.end_text()
        if tag.name in PROSE_TAGS or tag.name in _LAYOUT_TAGS:
            while self._open[-1].tag == "p" or self._open[-1].tag in _CLOSED_BY.get(
                tag.name, ()
            ):
                self._pop()
        is_page_header = tag.is_header and not self._n_open["article"]
        block = Block(tag.name, tag.label, tag.is_furniture or is_page_header)
        self._open[-1].children.append(block)
        self._open.append(block)
        self._n_open[tag.name] += 1

    def _close(self, name: str) -> None:
        self.end_text()
        if self._n_open[name]:
            while self._open[-1].tag != name:
                self._pop()
            self._pop()

    def _pop(self) -> None:
        self._n_open[self._open.pop().tag] -= 1


def _parse_tag(source: str) -> _Tag:
    name_match = _TAG_NAME.match(source)
    name = name_match[1].lower()
    is_block = name in PROSE_TAGS or name in _LAYOUT_TAGS or name in _BOILERPLATE_TAGS
    if source.startswith("/") or name in _VOID_TAGS or name in _FRAME_TAGS:
        return _Tag(name, name, source.startswith("/"), False, is_block)
    attribute_matches = _ATTRIBUTE.findall(source, name_match.end())
    attributes = {key.lower(): "".join(value) for key, *value in attribute_matches}
    class_tokens, id_tokens, role_tokens = (
        [token.lower() for token in _NAME_PART.findall(attributes.get(key, ""))]
        for key in ("class", "id", "role")
    )
    is_hidden = "hidden" in attributes or _INVISIBLE_STYLE.search(
        attributes.get("style", "")
    )
    # Ignore heading and paragraph ids: they are anchors derived from the text, not layout names.
    tokens = class_tokens + role_tokens + ([] if name in PROSE_TAGS else id_tokens)
    has_boilerplate_marker = (
        name in _BOILERPLATE_TAGS or not _BOILERPLATE_NAMES.isdisjoint(tokens)
    )
    is_boilerplate = has_boilerplate_marker or name == "form" or bool(is_hidden)
    label = ".".join([name, *(class_tokens or id_tokens)])[:_LONGEST_LABEL]
    opens_block = (is_block or is_boilerplate) and not (
        name == "svg" and source.endswith("/")
    )
    is_header = name == "header" or tokens in (["header"], ["site", "header"])
    return _Tag(name, label, False, is_boilerplate, opens_block, is_header)


_parse_tag_cached = lru_cache(maxsize=1 << 14)(_parse_tag)


def _finalize_tree(root: Block) -> None:
    """Finalize elements bottom-up, avoiding recursion because nesting depth is unbounded.

    Alignment is recursive, so subtrees at `_MAX_DEPTH` are flattened to their remaining text nodes.
    """
    elements = [(root, 1)]
    for block, depth in elements:
        for child in block.children:
            if child.children and child.tag not in _BOILERPLATE_TAGS:
                elements.append((child, depth + 1))
    descendant_tags_by_id: dict[int, set[str]] = {}
    for block, depth in reversed(elements):
        descendant_tags_by_id[id(block)] = _finalize_block(block, descendant_tags_by_id)
        if depth == _MAX_DEPTH:
            block.children = list(_iter_text_blocks(block))


def _iter_text_blocks(block: Block) -> Iterator[Block]:
    stack = [block]
    while stack:
        node = stack.pop()
        if node.text:
            yield node
        stack.extend(reversed(node.children))


def _finalize_block(
    block: Block, descendant_tags_by_id: dict[int, set[str]]
) -> set[str]:
    """Drop boilerplate children, finalize the label, and return the remaining descendant tags.

    Containers without a class or id are distinguished by their first child. A container holding the
    whole article is not boilerplate, even if it is a form or has a name like `with-sidebar`.
    """
    descendant_tags: set[str] = set()
    for child in block.children:
        nested_tags = descendant_tags_by_id.pop(id(child), ())
        if not child.is_furniture:
            descendant_tags.update(nested_tags, [child.tag])
    block.children = [child for child in block.children if not child.is_furniture]
    if block.label in ("div", "td", "tr", "table") and block.children:
        first = block.children[0]
        block.label += (
            ">a" if 2 * first.link_chars > len(first.text) else f">{first.tag}"
        )
    contains_article = (
        "main" in descendant_tags
        or block.tag == "main"
        or {"h1", "p"} <= descendant_tags
    )
    if (
        contains_article
        and block.is_container
        and "header" not in block.label.split(".")
    ):
        block.is_furniture = False
    return descendant_tags
