"""Parse an HTML page into text blocks, each with the hash of its DOM subtree."""

import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum
from html.parser import HTMLParser
from typing import NamedTuple

import xxhash

# HTML tags, grouped by how they affect text extraction.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header iframe menu nav noscript object script select style svg "
    "template textarea title video".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}
# ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer header "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies share "
    "sidebar social sponsored subscribe teaser widget".split()
)
# Class names such as has-sidebar or tag-social describe a layout or a topic, not the element.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")


class Block(NamedTuple):
    text: str
    subtree: int
    in_article: bool


def extract_content_blocks(html: str) -> list[Block]:
    """Return the page's text blocks in document order, excluding those whose markup indicates boilerplate.

    Only blocks inside ``article`` elements are returned, falling back to ``main``. If the page has
    neither, blocks that are mostly link text are dropped as navigation. Malformed HTML is tolerated.
    """
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    return [block for zone, block in parser.blocks if zone == parser.best_zone]


class _Zone(IntEnum):
    FURNITURE = 0
    BODY = 1
    MAIN = 2
    ARTICLE = 3


@dataclass(slots=True)
class _Element:
    tag: str
    zone: _Zone
    block: str
    path: int


class _BlockParser(HTMLParser):
    """Split HTML into innermost block-level subtrees, hashing each one's root path, inline tags and text.

    Any larger repeated subtree consists of repeated blocks, so it does not need its own hash.
    """

    def __init__(self):
        super().__init__()
        self.blocks: list[tuple[_Zone, Block]] = []
        self.best_zone = _Zone.BODY
        self._stack = [_Element("", _Zone.BODY, "", 0)]
        self._open: Counter[str] = Counter()
        self._texts: list[str] = []
        self._inline_tags: list[str] = []
        self._link_chars = 0
        self._text_zone = _Zone.BODY

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while self._stack[-1].block == "p" or self._stack[
                -1
            ].block in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(self._stack[-1].block)
        elif tag == "br":
            self.handle_data(" ")
        else:
            self._inline_tags.append(tag)
        if tag in _VOID_TAGS:
            return
        parent = self._stack[-1]
        zone = self._zone_of(tag, {name: value or "" for name, value in attrs})
        if tag in _BLOCK_TAGS:
            self._stack.append(
                _Element(
                    tag, zone, tag, xxhash.xxh3_64_intdigest(tag.encode(), parent.path)
                )
            )
        else:
            self._stack.append(_Element(tag, zone, parent.block, parent.path))
        self._open[tag] += 1
        self.best_zone = max(self.best_zone, zone)

    def handle_endtag(self, tag: str) -> None:
        # An inline end tag never closes a block element opened inside it.
        while self._open[tag] and (
            tag in _BLOCK_TAGS
            or tag in _BOILERPLATE_TAGS
            or self._stack[-1].tag not in _BLOCK_TAGS
        ):
            if self._stack[-1].tag in _BLOCK_TAGS:
                self._end_block()
            closed_tag = self._stack.pop().tag
            self._open[closed_tag] -= 1
            if closed_tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if self._stack[-1].zone:
            self._texts.append(data)
            self._text_zone = self._stack[-1].zone
            self._link_chars += len(data.strip()) if self._open["a"] else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_block()

    def _end_block(self) -> None:
        text = " ".join("".join(self._texts).split())
        if text and (self._text_zone > _Zone.BODY or 2 * self._link_chars <= len(text)):
            markup = f"{' '.join(self._inline_tags)}>{text}".encode()
            subtree_hash = xxhash.xxh3_64_intdigest(markup, self._stack[-1].path) >> 1
            self.blocks.append(
                (
                    self._text_zone,
                    Block(text, subtree_hash, self._text_zone == _Zone.ARTICLE),
                )
            )
        self._texts, self._inline_tags, self._link_chars = [], [], 0

    def _zone_of(self, tag: str, attributes: dict[str, str]) -> _Zone:
        parent_zone = self._stack[-1].zone
        if tag == "main" or attributes.get("role") == "main":
            return max(parent_zone, _Zone.MAIN)
        if not parent_zone or _is_boilerplate(
            tag, attributes, in_content=parent_zone > _Zone.BODY
        ):
            return _Zone.FURNITURE
        return _Zone.ARTICLE if tag == "article" else parent_zone


def _is_boilerplate(tag: str, attributes: dict[str, str], in_content: bool) -> bool:
    """Return whether an element's markup indicates boilerplate. Headers inside content hold the title and are kept."""
    indicators = {tag} & _BOILERPLATE_TAGS
    if attributes and tag not in ("html", "body"):
        is_hidden = "hidden" in attributes or "display:none" in attributes.get(
            "style", ""
        ).replace(" ", "")
        if is_hidden or attributes.get("role") in _BOILERPLATE_ROLES:
            return True
        if (
            names := f"{attributes.get('class', '')} {attributes.get('id', '')}".strip().lower()
        ):
            indicators |= _BOILERPLATE_KEYWORDS.intersection(
                re.findall("[a-z]+", _MODIFIER_CLASS_PATTERN.sub("", names))
            )
    return bool(indicators - {"header"} if in_content else indicators)
