"""Strip HTML markup while preserving the page's block layout as lines.

Each text block becomes one line. A container boundary emits one blank line, or two if the container has nested
blocks. Source line breaks are ignored, so minified and indented pages produce the same lines.
Elements identified as boilerplate are removed with the markup and also leave blank lines.
"""

import re
from collections import Counter
from collections.abc import Collection, Iterator
from html import unescape
from itertools import takewhile
from typing import NamedTuple

# Elements whose content is neither parsed as markup nor treated as page text.
RAW_TAGS = frozenset(
    "script style title textarea noscript iframe noembed noframes".split()
)
# Elements that have no content.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements that start a new line, and containers, which also surround their content with blank lines.
LINE_TAGS = frozenset(
    "address blockquote br caption dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre summary "
    "td th tr ul".split()
)
CONTAINER_TAGS = frozenset(
    "article aside body center dialog div fieldset footer form header main menu nav section table".split()
)
# Tags and class, id or role keywords that identify menus, notices, adverts, forms and comments.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form label menu nav object select svg template video".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog footer masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply share sharing sidebar social sponsor "
    "sponsored subscribe toolbar".split()
)
# Elements that may wrap the page's title and article even when they look like boilerplate.
WRAPPER_TAGS = frozenset("article center div form section table tbody td tr".split())
# Maps a start tag to the open elements it implicitly closes. Any block also closes a paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}

# Matches a comment, declaration or tag. An unterminated one consumes the rest of the input to avoid rescanning.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Class names such as "has-sidebar" or "tag-social" describe a page or its topic, not the element.
_MODIFIER_WORDS = frozenset(["has", "with", "no", "tag", "category"])
_LABEL_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Line(NamedTuple):
    """A block's ``text``, its non-link character count (``weight``), and whether it is ``declared`` as main content."""

    text: str
    weight: int
    declared: bool


class _Element(NamedTuple):
    name: str = ""
    place: int = -1  # source offset of the start tag
    block: int = 0  # stack depth of the nearest block element (self or ancestor)
    furniture: bool = False
    declared: bool = False
    link: bool = False
    heading: bool = False
    holds_blocks: bool = False


def iter_candidate_parses(html: str) -> Iterator[list[Line]]:
    """Yield a page's candidate parses, tolerating malformed HTML. Entities are decoded and whitespace is collapsed.

    The first parse strips all apparent boilerplate, which also drops an article wrapped in, for example, a form
    or a "content-sidebar" container. The second therefore keeps wrappers around an ``h1``, and the third also
    keeps every article element.
    """
    strict_page = _parse_html(html, _Page(content_tags=["main"]))
    yield strict_page.lines
    for content_tags in (["main"], ["main", "article"]):
        yield _parse_html(
            html, _Page(content_tags, wrappers=strict_page.around_titles)
        ).lines


def _parse_html(html: str, page: "_Page") -> "_Page":
    position = 0
    while markup := _MARKUP.search(html, position):
        page.add_text(html[position : markup.start()])
        position = markup.end()
        closing_slash, tag, attributes = markup.groups("")
        tag = tag.lower()
        if closing_slash:
            page.close(tag)
        elif tag in RAW_TAGS and not attributes.endswith("/"):
            end_tag = re.compile(rf"</{tag}\b", re.IGNORECASE).search(html, position)
            position = end_tag.start() if end_tag else len(html)
        elif tag:
            page.open(tag, attributes, markup.start())
    page.add_text(html[position:])
    page.end_line()
    return page


class _Page:
    """Parser state: the lines emitted so far and the stack of open elements.

    Elements in ``content_tags`` count as content even inside boilerplate. Elements at the source offsets in
    ``wrappers`` skip the tag and keyword checks. ``around_titles`` collects the offsets of ``h1`` ancestors.
    """

    def __init__(
        self, content_tags: Collection[str], wrappers: Collection[int] = ()
    ) -> None:
        self.lines: list[Line] = []
        self.around_titles: set[int] = set()
        self._content_tags = content_tags
        self._wrappers = wrappers
        self._open, self._n_open = [_Element()], Counter()
        self._parts: list[str] = []
        self._weight = 0

    def add_text(self, raw_text: str) -> None:
        element = self._open[-1]
        if raw_text and not element.furniture:
            # Oversized numeric character references are invalid and can exceed Python's integer parsing limit.
            text = unescape(re.sub(r"&#\d{100,};?", "�", raw_text))
            self._parts.append(text)
            if element.heading or not element.link:
                self._weight += sum(map(len, text.split()))

    def end_line(self, blank_line: bool = False) -> None:
        is_declared = self._open[-1].declared
        if text := " ".join("".join(self._parts).split()):
            self.lines.append(Line(text, self._weight, is_declared))
        if blank_line:
            self.lines.append(Line("", 0, is_declared))
        self._parts, self._weight = [], 0

    def open(self, tag: str, attributes: str, offset: int) -> None:
        is_block = tag in LINE_TAGS or tag in CONTAINER_TAGS
        if is_block:
            self.end_line(tag in CONTAINER_TAGS)
            while tag != "br" and self._open[self._open[-1].block].name in {
                "p",
                *IMPLIED_END_TAGS.get(tag, ()),
            }:
                self._close_from(self._open[-1].block)
            parent = self._open[self._open[-1].block]
            if (
                tag != "br"
                and parent.name in CONTAINER_TAGS
                and not parent.holds_blocks
            ):
                self._open[parent.block] = parent._replace(holds_blocks=True)
                self.end_line(blank_line=True)
        elif tag == "a" and self._open[-1].name == "a":
            self.close(tag)
        if tag == "h1":
            ancestor_offsets = (element.place for element in reversed(self._open))
            self.around_titles.update(
                takewhile(
                    lambda ancestor_offset: ancestor_offset not in self.around_titles,
                    ancestor_offsets,
                )
            )
        if tag not in VOID_TAGS and (
            is_block or tag == "a" or not attributes.endswith("/")
        ):
            element = self._element(tag, attributes, offset)
            self._open.append(
                element._replace(block=len(self._open)) if is_block else element
            )
            self._n_open[tag] += 1

    def close(self, tag: str) -> None:
        if tag in LINE_TAGS or tag in CONTAINER_TAGS:
            self.end_line(tag in CONTAINER_TAGS)
        if self._n_open[tag]:
            self._close_from(
                next(
                    i
                    for i in reversed(range(len(self._open)))
                    if self._open[i].name == tag
                )
            )

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            if self._open[-1].holds_blocks:
                self.end_line(blank_line=True)
            self._n_open[self._open.pop().name] -= 1

    def _element(self, tag: str, attributes: str, offset: int) -> _Element:
        """Classify an element based on its tag, attributes and ancestors."""
        parent = self._open[-1]
        attribute_values = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE.findall(attributes)
        }
        is_heading = tag in ("h1", "h2", "h3", "h4", "h5", "h6")
        # Ignore heading ids, which are usually generated from the heading text.
        labels = " ".join(
            attribute_values.get(key, "")
            for key in ("class", "role", *(() if is_heading else ("id",)))
        ).split()
        label_tokens = {token for label in labels for token in _tokenize_label(label)}
        role, itemprop = (
            attribute_values.get(key, "").lower() for key in ("role", "itemprop")
        )
        is_main = (
            tag in self._content_tags or role == "main" or itemprop == "articlebody"
        )
        is_wrapper = tag in WRAPPER_TAGS and offset in self._wrappers
        has_boilerplate_marker = (
            tag in BOILERPLATE_TAGS
            or not label_tokens.isdisjoint(BOILERPLATE_KEYWORDS)
            or ((tag == "header" or "header" in label_tokens) and not parent.declared)
        )
        is_hidden = "hidden" in attribute_values or bool(
            _HIDDEN_STYLE.search(attribute_values.get("style", ""))
        )
        is_boilerplate = (
            parent.furniture or is_hidden or (has_boilerplate_marker and not is_wrapper)
        )
        return _Element(
            tag,
            offset,
            parent.block,
            furniture=is_boilerplate and not is_main and tag not in ("html", "body"),
            declared=parent.declared or is_main or tag == "article",
            link=parent.link or (tag == "a" and "href" in attribute_values),
            heading=parent.heading or is_heading,
        )


def _tokenize_label(label: str) -> list[str]:
    """Split a class or id into lowercase tokens, including "banner" for "cookieBanner" and "sidebar" for "sideBar"."""
    tokens = [token.lower() for token in _LABEL_WORD.findall(label)]
    return (
        [*tokens, *re.findall("[a-z]+", label.lower())]
        if _MODIFIER_WORDS.isdisjoint(tokens[:1])
        else []
    )
