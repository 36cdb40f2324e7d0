"""Strip HTML markup, producing one line per text block and empty lines at container boundaries."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags grouped by their role in a page.
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_TEXT_BLOCKS = frozenset(
    "address blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre summary td th".split()
)
_CONTAINERS = frozenset(
    "article aside body center details dialog div dl fieldset figure footer form header hgroup hr main menu nav ol "
    "section table tr ul".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())

# Optional end tags: each start tag implicitly closes these open elements, but only within the nearest list or table.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("tr",),
}
_LISTS = frozenset("dl menu ol table ul".split())

# ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "copyright disqus foot footer gdpr login masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo related replies reply share sidebar signup social sponsor sponsored subscribe toolbar "
    "topbar widget".split()
)
# Class names such as `has-sidebar` describe a layout or topic rather than the element itself.
_MODIFIER_WORDS = frozenset("category has no tag with without".split())
_NAME_WORDS = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class Line(NamedTuple):
    """A text block and its link character count. Links inside an `h1` count as self-links and are excluded."""

    text: str
    link_chars: int
    in_article: bool


class _Element(NamedTuple):
    """An open element and the state inherited from its ancestors."""

    tag: str
    skipped_by: str | None = None
    in_link: bool = False
    in_main: bool = False


class StrippedPage(HTMLParser):
    """Parse a page into `lines` and `declared_language`, tolerating malformed or truncated HTML."""

    def __init__(self, html: str):
        super().__init__()
        self.lines: list[Line] = []
        self.declared_language: str | None = None
        self._open = [_Element("")]
        self._n_open = Counter()
        self._parts: list[str] = []
        self._link_chars, self._after_break = 0, False
        # Marked sections are comments outside XML, but some HTMLParser versions reject unknown ones.
        self.feed(html.removeprefix("\N{BYTE ORDER MARK}").replace("<![", "<! ["))
        self.close()
        self._end_line()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = {name: value or "" for name, value in attrs}
        self._note_language(tag, attributes)
        self._end_implied(tag)
        self._mark_boundary(tag)
        if tag in _VOID:
            return
        parent = self._open[-1]
        is_main = tag == "main" or attributes.get("role") == "main"
        skipped_by = parent.skipped_by
        # Treat wrappers around the main content as layout, even if they are marked as boilerplate.
        if (is_main and skipped_by not in _NON_TEXT_TAGS) or (
            tag == "article" and skipped_by == "form"
        ):
            skipped_by = None
        if (
            skipped_by in (None, "form")
            and not is_main
            and _is_boilerplate(tag, attributes, parent.in_main)
        ):
            skipped_by = tag
        in_link = parent.in_link or (
            tag == "a" and "href" in attributes and not self._n_open["h1"]
        )
        self._open.append(
            _Element(
                tag, skipped_by, in_link, parent.in_main or is_main or tag == "article"
            )
        )
        self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._n_open[tag]:
            innermost = self._open[-1].tag
            self._mark_boundary(innermost)
            self._open.pop()
            self._n_open[innermost] -= 1
            if innermost == tag:
                break

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.skipped_by is None:
            self._parts.append(data)
            self._link_chars += len(data.strip()) if element.in_link else 0
            self._after_break = self._after_break and data.isspace()

    def _note_language(self, tag: str, attributes: dict[str, str]) -> None:
        if tag == "html":
            self.declared_language = (
                self.declared_language
                or attributes.get("lang")
                or attributes.get("xml:lang")
            )
        elif (
            tag == "meta"
            and attributes.get("http-equiv", "").lower() == "content-language"
        ):
            self.declared_language = self.declared_language or attributes.get("content")

    def _end_implied(self, tag: str) -> None:
        if tag in _TEXT_BLOCKS or tag in _CONTAINERS:
            self.handle_endtag("p")
        elif tag == "a":
            self.handle_endtag("a")
        siblings = _IMPLIED_END_TAGS.get(tag, ())
        if any(self._n_open[sibling] for sibling in siblings):
            nearest = next(
                elem.tag
                for elem in reversed(self._open)
                if elem.tag in siblings or elem.tag in _LISTS
            )
            if nearest in siblings:
                self.handle_endtag(nearest)

    def _mark_boundary(self, tag: str) -> None:
        """End the line at a block boundary or a second consecutive `<br>`. A single `<br>` becomes a space."""
        if self._open[-1].skipped_by is not None:
            return
        if tag == "br" and not self._after_break:
            self._parts.append(" ")
            self._after_break = True
        elif tag == "br" or tag in _TEXT_BLOCKS or tag in _CONTAINERS:
            self._end_line(even_if_empty=tag in _CONTAINERS)

    def _end_line(self, even_if_empty: bool = False) -> None:
        text = " ".join("".join(self._parts).split())
        if text or even_if_empty:
            self.lines.append(Line(text, self._link_chars, self._n_open["article"] > 0))
        self._parts, self._link_chars, self._after_break = [], 0, False


def _is_boilerplate(tag: str, attributes: dict[str, str], in_main: bool) -> bool:
    """Whether an element says of itself that it is not content. A header within the content holds its title."""
    if (
        tag in _NON_TEXT_TAGS
        or tag in _BOILERPLATE_TAGS
        or (tag == "header" and not in_main)
    ):
        return True
    if not attributes or tag in ("html", "body"):
        return False
    if "hidden" in attributes or "display:none" in attributes.get("style", "").replace(
        " ", ""
    ):
        return True
    for name in f"{attributes.get('class', '')} {attributes.get('id', '')}".split():
        words = {word.lower() for word in _NAME_WORDS.findall(name)}
        if (
            words & _BOILERPLATE_WORDS or ("header" in words and not in_main)
        ) and not words & _MODIFIER_WORDS:
            return True
    return attributes.get("role") in _BOILERPLATE_ROLES
