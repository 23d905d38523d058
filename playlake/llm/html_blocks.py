"""Parse the visible text of an HTML page into blocks annotated with structural metadata."""

import re
from collections import defaultdict
from html import unescape
from typing import NamedTuple

# Page zones, ordered from least to most likely to contain the main text. FURNITURE is boilerplate such as navigation.
FURNITURE, BODY, MAIN, ARTICLE = range(4)

# Standard HTML tags, grouped by behavior.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}
# Keywords in a role, class or id that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog footer header masthead menu nav navbar navigation newsletter notice pagination "
    "popup promo related replies share sidebar social sponsor sponsored subscribe".split()
)

_MARKUP = re.compile(
    r"""<(?:
        (script|style|title|textarea|noscript|iframe)(?![^\s/>]).*?(?:</\1[^>]*+>|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | !--.*?(?:-->|\Z)
      | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# Class names such as "has-sidebar" or "tag-cookies" describe an element's context or topic, not the element itself.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?:^|[-_])(?:has|with|no|tag|category)[-_]")
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#(?:0*+([0-9]{0,8}+)[0-9]*+)(?<=[0-9]{9})")


class Block(NamedTuple):
    """A block of visible text. `container` identifies its article or, outside an article, its parent element.

    `shared_depth` is the number of ancestors shared with the previous block, excluding `<section>` elements.
    """

    text: str
    zone: int
    container: int
    shared_depth: int
    is_title: bool


class _Element(NamedTuple):
    tag: str
    zone: int
    container: int
    number: int
    is_seen: bool = True
    heads_article: bool = False


def extract_visible_blocks(html: str) -> list[Block]:
    """Return the non-empty blocks in document order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    parts = _MARKUP.split(html)
    parser.add_text(parts[0])
    for closing_slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if closing_slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        if text:
            parser.add_text(text)
    parser.end_block()
    return parser.blocks


class _BlockParser:
    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self.stack = [_Element("", BODY, 0, 0)]
        self.open_tags = defaultdict(int)
        self.elements = 0
        self.texts: list[str] = []
        self.linked = self.shared_depth = 0

    def add_text(self, text: str) -> None:
        if self.stack[-1].is_seen:
            self.texts.append(
                unescape(_OVERSIZED_CHAR_REFERENCE.sub(r"&#0\1", text))
                if "&" in text
                else text
            )
            if self.open_tags["a"]:
                self.linked += len(text.strip())

    def end_block(self) -> None:
        if self.texts and (text := " ".join("".join(self.texts).split())):
            _, zone, container, *_ = self.stack[-1]
            is_title = self.open_tags["h1"] > 0
            is_menu = (
                zone != ARTICLE and 3 * self.linked > 2 * len(text) and not is_title
            )
            self.blocks.append(
                Block(
                    text,
                    FURNITURE if is_menu else zone,
                    container,
                    self.shared_depth,
                    is_title,
                )
            )
            self.shared_depth = len(self.stack) - self.open_tags["section"]
        self.texts, self.linked = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            if self.open_tags["p"]:
                self.close("p")
            while (
                tag in _IMPLIED_END_TAGS
                and self.stack[-1].tag in _IMPLIED_END_TAGS[tag]
            ):
                self.close(self.stack[-1].tag)
        if tag == "br":
            self.add_text(" ")
        if tag not in _VOID_TAGS and not (
            tag in _NON_TEXT_TAGS and attributes.endswith("/")
        ):
            self.elements += 1
            self.stack.append(
                _make_child_element(self.stack[-1], tag, attributes, self.elements)
            )
            self.open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        target_open_count = self.open_tags[tag] - 1
        while self.open_tags[tag] > target_open_count >= 0:
            if self.texts and self.stack[-1].tag in _BLOCK_TAGS:
                self.end_block()
            self.open_tags[self.stack.pop().tag] -= 1
        self.shared_depth = min(
            self.shared_depth, len(self.stack) - self.open_tags["section"]
        )


def _make_child_element(
    parent: _Element, tag: str, attributes: str, element_id: int
) -> _Element:
    role, has_boilerplate_keyword, is_hidden = (
        _parse_attributes(attributes) if attributes else ("", False, False)
    )
    is_visible = parent.is_seen and not is_hidden and tag not in _NON_TEXT_TAGS
    if tag not in _BLOCK_TAGS:
        return _Element(
            tag,
            parent.zone,
            parent.container,
            parent.number,
            is_visible,
            parent.heads_article,
        )
    zone = parent.zone
    in_article_header = parent.heads_article
    if tag == "main" or role == "main":
        zone = max(zone, MAIN)
    elif tag in _BOILERPLATE_TAGS or (
        has_boilerplate_keyword and tag not in ("html", "body")
    ):
        zone, in_article_header = FURNITURE, zone == ARTICLE and (
            tag == "header" or "header" in attributes
        )
    elif tag in _HEADING_TAGS and in_article_header:
        zone = ARTICLE
    elif tag == "article" or role == "article":
        # Following the HTML standard, treat a nested article as a comment on the outer one.
        zone = FURNITURE if zone in (FURNITURE, ARTICLE) else ARTICLE
        return _Element(tag, zone, element_id, element_id, is_visible)
    container = (
        parent.container if zone == ARTICLE or in_article_header else parent.number
    )
    return _Element(tag, zone, container, element_id, is_visible, in_article_header)


def _parse_attributes(attributes: str) -> tuple[str, bool, bool]:
    """Return an element's role, whether its role, class or id has a boilerplate keyword, and whether it is hidden."""
    values = {
        name.lower(): "".join(value).lower()
        for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(values.get(name, "") for name in ("role", "class", "id")).split()
    words = (
        word
        for name in names
        if not _MODIFIER_CLASS_PATTERN.search(name)
        for word in re.findall("[a-z]+", name)
    )
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    return (
        values.get("role", ""),
        not _BOILERPLATE_KEYWORDS.isdisjoint(words),
        is_hidden,
    )
