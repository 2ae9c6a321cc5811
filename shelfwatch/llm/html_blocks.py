"""Parse an HTML page into text blocks, each with the tag path from the root to its containing element."""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

from shelfwatch.llm import html_names
from shelfwatch.llm.html_names import (
    doubt_about,
    tokenize_names,
    label_to_boilerplate_name,
)

# Block-level elements, headings, void elements, and elements excluded from text extraction.
BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SKIPPED_TAGS = frozenset(
    "audio button canvas datalist iframe noframes noscript object script select style svg template textarea title "
    "video".split()
)
# Inside these elements, a trailing slash makes a tag self-closing. In regular HTML the slash is ignored.
FOREIGN_TAGS = ("math", "svg")

# Elements and ARIA roles that explicitly mark boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
# Maps a container's ARIA role or microdata property to the equivalent semantic tag.
ARTICLE_ROLES = {"article": "article", "articlebody": "main", "main": "main"}
# Attributes that describe an element to screen readers and search engines.
LABEL_ATTRIBUTES = ("aria-label", "itemprop")
# Keywords that distinguish an article header from the page header.
ARTICLE_WORDS = frozenset("article entry post story".split())

# Maps a start tag to the open elements it implicitly closes, and the scope boundaries that stop the search for them.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, set()),
}
# Matches a comment, declaration or tag. As in browsers, unterminated markup consumes the rest of the input, which
# keeps parsing linear. The standard library's parser takes quadratic time on such pages.
_MARKUP = re.compile(
    r"<(?:!--(?:-?>|.*?(?:--!?>|\Z))|[!?][^>]*+>?"
    r"""|(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"?|=\s*+'[^']*+'?|[^>])*+)>?)""",
    re.S,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]++)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?""")
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}\b|\Z", re.I)
    for tag in ("script", "style", "textarea", "title")
}
# Eight digits already exceed the Unicode range, so truncating is safe. Python rejects ints with thousands of digits.
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE = re.compile(r"display\s*+:\s*+none|visibility\s*+:\s*+hidden", re.I)
# Digits are stripped from ids so that numbered elements, such as user comments, share a path.
_NUMBERS = re.compile(r"\d+")
_DOCUMENT_TAGS = frozenset({"html", "head", "body"})
_GENERIC_TAGS = frozenset({"article", "div", "form", "td"})
# On headings and table elements, "header" and "footer" describe the content rather than the page layout.
_TEXT_PART_TAGS = HEADING_TAGS | {"caption", "tfoot", "th", "thead"}
_HEADER_FOOTER_PATTERN = re.compile("header|footer", re.I)
# Elements that contain blocks rather than inline text.
_CONTAINER_TAGS = frozenset({"", "article", "div", "main", "section"})


@dataclass(eq=False)
class TagPath:
    """A path of block elements from the root, with statistics for the text directly inside its last segment.

    A segment is a tag and its class. A container without a class gives no hint of its role, so its segment
    also includes its sibling index. Inline elements add no segment. The last segment may be explicitly marked
    as boilerplate by its tag or role, and its class or id may also suggest boilerplate.
    """

    tag: str = ""
    parent: "TagPath | None" = None
    is_declared: bool = False
    class_doubt: int = 0
    telling_id: str = ""
    is_article_header: bool = False
    first_text: str = ""
    elements: int = 0
    blocks: int = 0
    chars: int = 0
    link_chars: int = 0
    marks: int = 0
    children: dict[tuple, "TagPath"] = field(default_factory=dict, repr=False)

    def way_up(self) -> Iterator["TagPath"]:
        """Yield this path and then its ancestors up to the root."""
        path = self
        while path:
            yield path
            path = path.parent


@dataclass
class _Element:
    tag: str
    path: TagPath
    is_unread: bool = False
    is_link: bool = False
    in_article: bool = False
    is_titled: bool = False
    n_children: int = 0


class PageReader:
    """HTML parser that collects text ``blocks`` in document order and ``paths`` with parents before children."""

    def __init__(self, punctuation: re.Pattern) -> None:
        self.paths = [TagPath(elements=1)]
        self.blocks: list[tuple[TagPath, str]] = []
        self._punctuation = punctuation
        self._open = [_Element("", self.paths[0])]
        self._depths: dict[str, list[int]] = {}
        self._pieces: list[str] = []
        self._link_chars = 0

    def read(self, html: str) -> "PageReader":
        """Parse a full page, tolerating malformed HTML."""
        position = 0
        while markup := _MARKUP.search(html, position):
            self._add_text(html[position : markup.start()])
            position, (slash, name, attributes) = markup.end(), markup.groups("")
            tag = name.lower()
            if tag and not slash:
                self._start(tag, attributes)
            if slash or (
                attributes.endswith("/") and any(map(self._depth, FOREIGN_TAGS))
            ):
                self._end(tag)
            elif tag in _RAW_TEXT_ENDS:
                position = _RAW_TEXT_ENDS[tag].search(html, position).start()
        self._add_text(html[position:])
        self._end_block()
        return self

    def _start(self, tag: str, attributes: str) -> None:
        if tag in ("br", "hr") and not self._open[-1].is_unread:
            self._end_block()
        if tag in VOID_TAGS or tag in _DOCUMENT_TAGS:
            return
        if tag in _IMPLIED_END_TAGS:
            close_depth, scope_depth = (
                max(map(self._depth, tags), default=0)
                for tags in _IMPLIED_END_TAGS[tag]
            )
            self._close_from(close_depth if close_depth > scope_depth else 0)
        if (
            tag in BLOCK_TAGS
            and self._open[-1].path.tag == "p"
            and self._open[-1].tag not in SKIPPED_TAGS
        ):
            self._close_from(self._depth("p"))
        self._push(
            tag,
            {
                name.lower(): value.strip("\"'")
                for name, value in _ATTRIBUTE.findall(attributes)
            },
        )

    def _end(self, tag: str) -> None:
        depth = self._depth(tag)
        # A misnested inline end tag must not close the blocks opened after its start tag.
        is_segment = depth and self._open[depth].path is not self._open[depth - 1].path
        if (
            is_segment
            or _is_block(tag)
            or tag in SKIPPED_TAGS
            or self._open[depth].path is self._open[-1].path
        ):
            self._close_from(depth)
        elif tag == "a":
            self._open[-1].is_link = False

    def _add_text(self, raw_text: str) -> None:
        if (
            raw_text
            and not self._open[-1].is_unread
            and (self._pieces or not raw_text.isspace())
        ):
            self._pieces.append(unescape(_DECIMAL_REFERENCE.sub(r"&#\1", raw_text)))
            self._link_chars += (
                len(" ".join(self._pieces[-1].split())) if self._open[-1].is_link else 0
            )

    def _push(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._open[-1]
        element = _Element(
            tag, parent.path, parent.is_unread or _should_skip_element(tag, attributes)
        )
        element.is_link = parent.is_link or (tag == "a" and "href" in attributes)
        if not element.is_unread and (
            _is_block(tag) or self._is_inline_box(tag, attributes)
        ):
            self._end_block()
            parent.n_children += 1
            element.path = self._step(parent, tag, attributes)
            element.is_titled = tag == "section" or _has_article_class(
                attributes.get("class", "")
            )
        element.in_article = parent.in_article or element.path.tag in (
            "article",
            "main",
        )
        self._depths.setdefault(tag, []).append(len(self._open))
        self._open.append(element)

    def _is_inline_box(self, tag: str, attributes: dict[str, str]) -> bool:
        """Return whether this is a ``span`` with a clear boilerplate class between blocks, outside text or code."""
        if (
            tag != "span"
            or doubt_about(_HEADER_FOOTER_PATTERN.sub("", attributes.get("class", "")))
            < html_names.PLAIN
        ):
            return False
        return (
            self._open[-1].path.tag in _CONTAINER_TAGS
            and not self._pieces
            and not self._depth("code")
        )

    def _step(self, parent: _Element, tag: str, attributes: dict[str, str]) -> TagPath:
        roles = f"{attributes.get('role', '')} {attributes.get('itemprop', '')}".lower().split()
        if tag in _CONTAINER_TAGS and not parent.in_article:
            tag = next(filter(None, map(ARTICLE_ROLES.get, roles)), tag)
        elif tag == "footer" and parent.tag in ("blockquote", "figure"):
            tag = "figcaption"
        is_explicit_boilerplate = (
            tag in BOILERPLATE_TAGS or not BOILERPLATE_ROLES.isdisjoint(roles)
        )
        labels = [
            label_to_boilerplate_name(attributes[name])
            for name in LABEL_ATTRIBUTES
            if name in attributes and tag not in HEADING_TAGS
        ]
        names = " ".join(
            [attributes.get("class", ""), tag if "-" in tag else "", *labels]
        ), attributes.get("id", "")
        if tag in _TEXT_PART_TAGS or (tag in ("td", "tr") and parent.in_article):
            names = [_HEADER_FOOTER_PATTERN.sub("", name) for name in names]
        signals = (
            is_explicit_boilerplate,
            *_boilerplate_evidence(tag, *names),
            _is_article_header(parent, tag, *names),
        )
        key = (
            tag,
            attributes.get("class") or (tag in _GENERIC_TAGS and parent.n_children),
            *signals,
        )
        if key not in parent.path.children:
            parent.path.children[key] = TagPath(tag, parent.path, *signals)
            self.paths.append(parent.path.children[key])
        parent.path.children[key].elements += 1
        return parent.path.children[key]

    def _depth(self, tag: str) -> int:
        """Return the stack depth of the innermost open element with this tag, or 0 if there is none."""
        return depths[-1] if (depths := self._depths.get(tag)) else 0

    def _close_from(self, depth: int) -> None:
        while 0 < depth < len(self._open):
            if self._open[-1].path is not self._open[-2].path:
                self._end_block()
            self._depths[self._open.pop().tag].pop()

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            path = self._open[-1].path
            path.first_text = path.first_text or text
            path.blocks += 1
            path.chars += len(text)
            path.link_chars += self._link_chars
            path.marks += len(self._punctuation.findall(text))
            self.blocks.append((path, text))
        self._pieces, self._link_chars = [], 0


def _is_block(tag: str) -> bool:
    """Return whether a tag is block-level. Custom elements count only with a boilerplate name like ``cookie-banner``."""
    return tag in BLOCK_TAGS or ("-" in tag and doubt_about(tag) > html_names.MILD)


def _has_article_class(classes: str) -> bool:
    """Return whether any class exactly matches a keyword like "post". Names like "post-page" describe whole pages."""
    return not ARTICLE_WORDS.isdisjoint(classes.lower().split())


def _is_article_header(
    parent: _Element, tag: str, classes: str, element_id: str
) -> bool:
    """Return whether an element is an article or section header rather than the page header."""
    boilerplate_id = element_id if doubt_about(element_id) == html_names.PLAIN else ""
    tokens = {tag, *tokenize_names(f"{classes} {boilerplate_id}")}
    is_content_header = "header" in tokens and (
        parent.in_article or parent.is_titled or tokens & ARTICLE_WORDS
    )
    return (
        bool(is_content_header)
        and tag != "article"
        and not doubt_about(" ".join(tokens - {"header"}))
    )


def _boilerplate_evidence(tag: str, classes: str, element_id: str) -> tuple[int, str]:
    """Return the boilerplate score from an element's class or ``form`` tag, and its id if that suggests boilerplate."""
    if tag in ("article", "main"):
        # These semantic tags already identify content, and their classes and ids usually describe a topic.
        tokens = (
            tokenize_names(f"{classes} {element_id}") if tag == "article" else set()
        )
        return html_names.PLAIN * bool(tokens & html_names.COMMENT_WORDS), ""
    boilerplate_id = element_id if doubt_about(element_id) else ""
    return max(doubt_about(classes), html_names.STRONG * (tag == "form")), _NUMBERS.sub(
        "", boilerplate_id
    )


def _should_skip_element(tag: str, attributes: dict[str, str]) -> bool:
    """Return whether an element is non-text, hidden (not merely collapsed), or an inline advert."""
    is_hidden = attributes.get("hidden", "until-found").lower() != "until-found"
    if (
        tag in SKIPPED_TAGS
        or is_hidden
        or _HIDDEN_STYLE.search(attributes.get("style", ""))
    ):
        return True
    classes = "" if tag in BLOCK_TAGS else attributes.get("class", "")
    return doubt_about(classes) > 0 and bool(
        tokenize_names(classes) & html_names.ADVERT_WORDS
    )
