"""Extract the visible text of an HTML page as lines, one per block, with structural metadata from the markup.

Pages are rarely well formed. The scanner makes a single pass, applies implied end tags as a browser would, and ignores
unmatched end tags, so its time and memory are linear in the length of any input.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# Tags grouped by how they are rendered: paragraphs and lists, blocks, void elements, and non-visible content.
PARAGRAPH_TAGS = set(
    "p h1 h2 h3 h4 h5 h6 pre blockquote ul ol li dl dt dd figure figcaption caption address".split()
)
BLOCK_TAGS = PARAGRAPH_TAGS | set(
    """main article section div header footer nav aside menu form fieldset legend dialog details summary hgroup center
    table thead tbody tfoot tr td th""".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = "script style title textarea noscript noembed noframes iframe".split()
HIDDEN_TAGS = set(
    "template svg canvas object audio video button select datalist label".split()
)

# Tags, ARIA roles and class or id keywords that mark an element as boilerplate.
BOILERPLATE_TAGS = set("nav menu header footer aside form dialog".split())
BOILERPLATE_WORDS = set(
    """nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar topbar search header masthead
    banner footer contentinfo copyright sidebar aside complementary widget related recommended share sharing social
    ad ads advert adverts advertisement advertising sponsor sponsored promo cookie cookies consent gdpr notice alert
    alertdialog dialog modal popup newsletter subscribe signup login comment comments reply replies respond""".split()
)
# Keywords that mark an element as the article, or as the main content area that contains it.
ARTICLE_WORDS = {"article", "post", "entry", "story"}
MAIN_WORDS = {"main", "content"}

# The open elements that each start tag implicitly closes, in addition to a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

_ATTRIBUTES_PATTERN = r"""[^>=]*(?:=\s*(?:"[^"]*"|'[^']*')?[^>=]*)*"""
_MARKUP_PATTERN = re.compile(
    rf"<(?:({'|'.join(RAW_TEXT_TAGS)})(?=[\s/>])(?:[^>]*/>|.*?(?:</\1(?=[\s/>])[^>]*>?|\Z))"
    rf"|(/?)([a-z][^\s/>]*)({_ATTRIBUTES_PATTERN})>?|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Class names such as "has-sidebar" and "tag-social" do not describe the element itself.
_IGNORED_CLASS_PATTERN = re.compile(
    r"(?<![a-z])(?:has|with|without|no|tag|category)[-_]\S*"
)
_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Character references with thousands of digits exceed Python's integer parsing limit, and no code point is that large.
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#(\d{8,})")


class Container(NamedTuple):
    """An element spanning lines ``first`` to ``end`` (exclusive). Its ``role`` is "article", "main" or empty."""

    first: int
    end: int
    name: str
    role: str


class Outline(NamedTuple):
    """A page's text ``lines`` and their structure. ``furniture`` holds the indices of the boilerplate lines.

    ``prose`` is each line's non-link character count, ``headlines`` holds the indices of the ``h1`` lines, and
    ``containers`` are listed in closing order, with the whole page last.
    """

    lines: list[str]
    prose: list[int]
    furniture: set[int]
    headlines: list[int]
    containers: list[Container]


@dataclass(slots=True)
class _Element:
    tag: str
    name: str = ""
    role: str = ""
    is_furniture: bool = False
    is_unseen: bool = False
    is_link: bool = False
    is_in_article: bool = False
    first: int = 0
    prose_before: int = 0
    landmarks: set[str] = field(default_factory=set)


def outline(html: str) -> Outline:
    """Split a page into lines at block boundaries and line breaks, decoding entities and collapsing whitespace."""
    scanner, position = _Scanner(), 0
    for match in _MARKUP_PATTERN.finditer(html):
        if match.start() > position:
            scanner.text(html[position : match.start()])
        position = match.end()
        _, slash, tag, attributes = match.groups()
        if slash:
            scanner.end(tag.lower())
        elif tag:
            scanner.start(tag.lower(), attributes)
    scanner.text(html[position:])
    return scanner.finish()


def _decode_entities(text: str) -> str:
    if "&" not in text:
        return text
    return unescape(
        _OVERSIZED_CHARREF_PATTERN.sub(
            lambda match: f"&#0{match[1].lstrip('0')[:8]}", text
        )
    )


def _parse_element(tag: str, attributes: str) -> _Element:
    element = _Element(
        tag,
        tag,
        tag if tag in ("article", "main") else "",
        tag in BOILERPLATE_TAGS,
        tag in HIDDEN_TAGS,
    )
    if not attributes:
        return element
    attrs = {
        name.lower(): "".join(values)
        for name, *values in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    element.is_link = tag == "a" and "href" in attrs
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )
    element.is_unseen |= bool(is_hidden)
    if names := " ".join(
        filter(None, map(attrs.get, ("class", "id", "role", "itemprop")))
    ):
        words = {
            word.lower()
            for word in _WORD_PATTERN.findall(_IGNORED_CLASS_PATTERN.sub("", names))
        }
        # Headings are exempt because their id usually repeats their text.
        element.is_furniture |= bool(words & BOILERPLATE_WORDS) and not re.fullmatch(
            "h[1-6]|main", tag
        )
        element.name = f"{tag}.{attrs['class']}" if attrs.get("class") else tag
        if not element.role and not element.is_furniture:
            element.role = (
                "article"
                if words & ARTICLE_WORDS
                else "main" if words & MAIN_WORDS else ""
            )
    return element


class _Scanner:
    """Parser state: the stack of open elements and the lines extracted so far."""

    def __init__(self):
        self.page = Outline([], [], set(), [], [])
        self.open = [_Element("")]
        self.n_open = Counter()
        self.n_furniture = 0
        self.blocks = self.open[:]
        self.pieces = []
        self.in_links = 0
        self.total_prose = 0
        self.set_apart, self.titles = [], []

    def text(self, raw_text: str) -> None:
        if not self.open[-1].is_unseen:
            self.pieces.append(_decode_entities(raw_text))
            self.in_links += self.open[-1].is_link and len(self.pieces[-1].strip())

    def start(self, tag: str, attributes: str) -> None:
        if tag in ("br", "hr"):
            self._end_line()
        is_block = tag in BLOCK_TAGS
        if (
            tag in VOID_TAGS
            or tag in ("html", "head", "body")
            or (attributes.endswith("/") and tag in HIDDEN_TAGS)
        ):
            return
        element = _parse_element(tag, attributes)
        if is_block:
            self._end_line()
            while self.blocks[-1].tag == "p" or self.blocks[
                -1
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close()
            element.first, element.prose_before = len(self.page.lines), self.total_prose
            if not element.is_furniture or "header" in element.name:
                element.is_in_article = self.blocks[-1].is_in_article or bool(
                    element.role and not self.n_furniture
                )
            self.n_furniture += element.is_furniture
            self.blocks.append(element)
        element.is_unseen |= self.open[-1].is_unseen or (
            element.is_furniture and not is_block
        )
        element.is_link |= self.open[-1].is_link
        self.open.append(element)
        self.n_open[tag] += 1

    def end(self, tag: str) -> None:
        if tag in BLOCK_TAGS or tag == "br":
            self._end_line()
        if not (n_open := self.n_open[tag]):
            return
        # An inline end tag never closes a visible block.
        may_close_blocks = tag in BLOCK_TAGS or tag in HIDDEN_TAGS
        while self.n_open[tag] == n_open and (
            may_close_blocks or self.open[-1] is not self.blocks[-1]
        ):
            self._close()

    def finish(self) -> Outline:
        while self.open:
            self._close()
        covered_from = len(self.page.lines)
        for element, end, text_len in reversed(self.set_apart):
            # Skip page wrappers: some sites wrap the whole page in a form, or name the wrapper after its sidebar.
            if not (
                element.landmarks - {element.tag}
                and 2 * text_len > self.total_prose
                and element.tag != "header"
            ):
                self.page.furniture.update(range(element.first, min(end, covered_from)))
                covered_from = min(covered_from, element.first)
        # An article's own header is also boilerplate, except for its headline.
        self.page.furniture.difference_update(self.titles)
        return self.page

    def _end_line(self) -> None:
        if self.pieces and (line := " ".join("".join(self.pieces).split())):
            if self.n_open["h1"]:
                self.page.headlines.append(len(self.page.lines))
                if self.blocks[-1].is_in_article:
                    self.titles.append(len(self.page.lines))
            self.page.lines.append(line)
            self.page.prose.append(max(len(line) - self.in_links, 0))
            self.total_prose += self.page.prose[-1]
        self.pieces, self.in_links = [], 0

    def _close(self) -> None:
        element = self.open.pop()
        if element is self.blocks[-1]:
            self._end_line()
            self.blocks.pop()
            end = len(self.page.lines)
            if element.is_furniture:
                self.n_furniture -= 1
                self.set_apart.append(
                    (element, end, self.total_prose - element.prose_before)
                )
            if element.tag not in PARAGRAPH_TAGS and (
                end > element.first or not self.open
            ):
                self.page.containers.append(
                    Container(element.first, end, element.name, element.role)
                )
            if self.blocks:
                self.blocks[-1].landmarks |= element.landmarks | {element.tag} & {
                    "h1",
                    "main",
                }
        self.n_open[element.tag] -= 1
