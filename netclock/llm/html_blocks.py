"""Parse a web page into a flat list of text blocks, each with the context of its enclosing elements."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# HTML elements, grouped by their effect on text. Containers are generic elements with no semantic meaning.
HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
CONTAINER_TAGS = frozenset("body center div html".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav search".split())
_BLOCK_LEVEL_TAGS = frozenset(
    "address article blockquote br caption dd details dl dt fieldset figcaption figure form hgroup hr legend li main "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split()
).union(HEADING_TAGS, CONTAINER_TAGS, _BOILERPLATE_TAGS)
_GROUPING_TAGS = CONTAINER_TAGS | {"article", "main", "td"}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li td th tr".split())
# A block-level element with one of these ARIA roles is treated as the equivalent tag.
_ARIA_ROLE_TO_TAG = {
    "alert": "dialog",
    "alertdialog": "dialog",
    "article": "article",
    "banner": "header",
    "complementary": "aside",
    "contentinfo": "footer",
    "dialog": "dialog",
    "main": "main",
    "navigation": "nav",
    "search": "search",
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class ElementContext(NamedTuple):
    """The context that text inherits from its enclosing elements."""

    # The innermost block-level element.
    tag: str = "body"
    unread: bool = False
    in_link: bool = False
    # Inside boilerplate: a menu, header, footer, sidebar, dialog or user comment.
    in_furniture: bool = False
    in_form: bool = False
    in_main: bool = False
    in_article: bool = False


class TextBlock(NamedTuple):
    """Text between two block-level tags, with its word count and link density (fraction of characters in links)."""

    text: str
    words: int
    link_density: float
    place: ElementContext


class ParsedPage(NamedTuple):
    """A page's text blocks in document order. Blocks with the same id in ``groups`` are siblings: they share the same
    innermost container with multiple blocks. ``is_furniture`` flags blocks in elements that are always boilerplate.
    """

    blocks: list[TextBlock]
    groups: list[int]
    is_furniture: list[bool]


def parse_page(html: str) -> ParsedPage:
    """Parse a page's visible text into blocks, decoding character references and collapsing whitespace."""
    parser = _BlockParser()
    # HTMLParser rejects unknown marked sections, whereas browsers treat them as comments.
    parser.feed(html.replace("<![", "<! ["))
    parser.close()
    contexts = [block.place for block in parser.blocks]
    is_boilerplate = [
        ctx.in_furniture or (ctx.in_form and not parser.form_wraps_page)
        for ctx in contexts
    ]
    return ParsedPage(parser.blocks, parser.groups, is_boilerplate)


class _OpenElement(NamedTuple):
    tag: str
    place: ElementContext
    first_block: int


class _BlockParser(HTMLParser):
    """Lenient HTML parser that, like a browser, tolerates unclosed tags, unmatched tags and truncated pages."""

    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[TextBlock] = []
        self.groups: list[int] = []
        self.form_wraps_page = False
        self._open = [_OpenElement("", ElementContext(), 0)]
        self._open_counts = Counter([""])
        self._ungrouped: list[int] = []
        self._pieces: list[str] = []
        self._link_chars = 0
        self._block_place = ElementContext()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_LEVEL_TAGS:
            self._end_block()
            if tag != "br":
                self._close("p")
        if tag in _VOID_TAGS:
            return
        if tag in _IMPLICITLY_CLOSED_TAGS and self._open[-1].tag == tag:
            self._close(tag)
        ctx = _get_child_context(
            self._open[-1].place, tag, {name: value or "" for name, value in attrs}
        )
        self.form_wraps_page |= ctx.in_form and ctx.tag in ("article", "main", "h1")
        self._open.append(_OpenElement(tag, ctx, len(self.blocks)))
        self._open_counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_LEVEL_TAGS:
            self._end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        ctx = self._open[-1].place
        if ctx.unread:
            return
        if not data.isspace():
            self._block_place = ctx
        self._pieces.append(data)
        if ctx.in_link:
            self._link_chars += sum(map(len, data.split()))

    def close(self) -> None:
        # Discard an incomplete tag or comment at the end of a truncated page so that it is not emitted as text.
        if re.match("<[A-Za-z/!?]", self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_block()
        self._close("")

    def _close(self, tag: str) -> None:
        while self._open_counts[tag]:
            element = self._open.pop()
            self._open_counts[element.tag] -= 1
            if not self._open or (
                element.tag in _GROUPING_TAGS
                and len(self.blocks) > element.first_block + 1
            ):
                self._group_from(element.first_block)
            if element.tag == tag:
                break

    def _group_from(self, first_block: int) -> None:
        members = []
        while self._ungrouped and self._ungrouped[-1] >= first_block:
            members.append(self._ungrouped.pop())
        for member in members:
            self.groups[member] = members[-1]

    def _end_block(self) -> None:
        if words := "".join(self._pieces).split():
            text = " ".join(words)
            self._ungrouped.append(len(self.blocks))
            self.groups.append(len(self.blocks))
            link_density = self._link_chars / (len(text) - len(words) + 1)
            self.blocks.append(
                TextBlock(text, len(words), link_density, self._block_place)
            )
        self._pieces, self._link_chars = [], 0


def _get_child_context(
    parent: ElementContext, tag: str, attributes: dict[str, str]
) -> ElementContext:
    """Return the context inside a new element. Inline elements can only mark their text as hidden or linked."""
    is_hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    is_ignored = (
        parent.unread
        or tag in _IGNORED_TAGS
        or is_hidden
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
    )
    in_link = parent.in_link or (tag == "a" and "href" in attributes)
    if tag not in _BLOCK_LEVEL_TAGS:
        return parent._replace(unread=is_ignored, in_link=in_link)
    tag = _ARIA_ROLE_TO_TAG.get(attributes.get("role"), tag)
    # HTML has no element for user comments, so detect them as nested articles or by their attribute values.
    attr_tokens = (
        " ".join(
            attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
        )
        .lower()
        .split()
    )
    is_comment = (parent.in_article and tag == "article") or (
        tag != "body" and bool({"comment", "comments"} & {*attr_tokens})
    )
    is_article_header = parent.in_article and tag == "header"
    return ElementContext(
        tag,
        is_ignored,
        in_link,
        in_furniture=tag != "main"
        and (
            parent.in_furniture
            or is_comment
            or (tag in _BOILERPLATE_TAGS and not is_article_header)
        ),
        in_form=parent.in_form or tag == "form",
        in_main=parent.in_main or tag == "main",
        in_article=parent.in_article or tag == "article",
    )
