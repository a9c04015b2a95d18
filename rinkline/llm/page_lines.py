"""Parsing of HTML into lines of text, each with a reference to its block element."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

# Container tags can group several blocks; the remaining line-break tags only end a line.
CONTAINER_TAGS = frozenset(
    "article aside body center dialog div footer form header main menu nav section td".split()
)
LINE_BREAK_TAGS = CONTAINER_TAGS | frozenset(
    "address blockquote br caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre "
    "summary table th tr ul".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INVISIBLE_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Maps a start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "a": {"a"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
}
IMPLIED_END_TAGS |= {"th": {"td", "th"}, "tr": {"td", "th", "tr"}}

# Boilerplate is identified by tag, by ARIA role, or by a word in the class, id or label.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments "
    "consent cookie cookies copyright disclaimer disqus foot footer gdpr header login masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo recommended related replies reply share sharing side "
    "sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
COMMENT_WORDS = frozenset("comment comments disqus replies reply".split())
# Neutral words that only describe an element's position or shape in the layout.
LAYOUT_WORDS = frozenset(
    "area articles bar block bottom box container content left links list main page posts reader right section site "
    "slot stories top user wrapper".split()
)

# Words that suggest a content wrapper, whose name often also mentions adjacent boilerplate.
MODIFIER_WORDS = frozenset("has with".split())
WRAPPER_WORDS = MODIFIER_WORDS | frozenset("content layout main".split())
# Penalties: how many times longer than other text a boilerplate container must be to count as the article. Slight is for
# forms and wrapper words, strong for a boilerplate name alone, and grave for a boilerplate tag or role, or user comments.
SLIGHT_DOUBT = 2
STRONG_DOUBT = 50
GRAVE_DOUBT = 500

_MODIFIER_CLASS = re.compile(r"\s(has|no|with|without|category|tag|topic)[-_]\S+")
_COMMENTS_HEADING = re.compile(
    r"(\d+ |reader |user |leave a )?(comments?|reply|replies)[\W\d]*", re.IGNORECASE
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element starting at `first_line`. `lines`, `length` and `has_headline` aggregate over its whole subtree.

    `surround` is the nearest ancestor container with additional lines, or None if the element spans the whole page.
    `furniture` marks boilerplate; boilerplate that may still contain the article has a `doubt` penalty above 1.
    """

    tag: str
    parent: "Element | None" = None
    classes: str = ""
    furniture: bool = False
    invisible: bool = False
    linked: bool = False
    in_code: bool = False
    in_article: bool = False
    doubt: int = 1
    block: "Element | None" = None
    surround: "Element | None" = None
    first_line: int = 0
    lines: int = 0
    length: int = 0
    has_headline: bool = False


@dataclass(slots=True)
class Line:
    """The text of one block; `length` counts its characters outside links."""

    text: str
    length: int
    block: Element


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__()
        root = Element("body")
        root.block = root
        self.elements, self.lines = [root], []
        self._open = [root]
        self._open_tags = {}
        self._parts = []
        self._length = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in LINE_BREAK_TAGS:
            self.end_line()
            if tag != "br" and self._open[-1].block.tag == "p":
                self._close("p")
        while (
            innermost := self._open[-1] if tag == "a" else self._open[-1].block
        ).tag in IMPLIED_END_TAGS.get(tag, ()):
            self._close(innermost.tag)
        if tag not in VOID_TAGS and tag not in ("html", "head", "body"):
            self.elements.append(
                _build_element(
                    tag, {name: value or "" for name, value in attrs}, self._open[-1]
                )
            )
            self.elements[-1].first_line = len(self.lines)
            self._open.append(self.elements[-1])
            self._open_tags[tag] = self._open_tags.get(tag, 0) + 1

    def handle_endtag(self, tag: str) -> None:
        if tag in LINE_BREAK_TAGS:
            self.end_line()
        if self._open_tags.get(tag):
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].invisible:
            self._parts.append(data)
            self._length += 0 if self._open[-1].linked else len(data.strip())

    def end_line(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            self.lines.append(
                Line(text, min(self._length, len(text)), self._open[-1].block)
            )
        self._parts, self._length = [], 0

    def _close(self, tag: str) -> None:
        """Close the innermost `tag` and its open descendants. Unmatched formatting tags don't close blocks."""
        while (
            tag in LINE_BREAK_TAGS
            or tag in INVISIBLE_TAGS
            or self._open[-1].tag not in LINE_BREAK_TAGS
        ):
            closed = self._open.pop()
            self._open_tags[closed.tag] -= 1
            if closed.tag == tag:
                return


def parse_page(html: str) -> tuple[list[Line], list[Element]]:
    """Return the visible lines and all elements, parents first. Unclosed and unmatched tags are tolerated."""
    parser = _LineParser()
    # Treat marked sections as comments, as browsers do; some versions of the parser reject unknown ones.
    parser.feed(html.replace("<![", "<! ["))
    parser.close()
    parser.end_line()
    for line in parser.lines:
        line.block.lines += 1
        line.block.length += line.length
        line.block.has_headline = line.block.tag == "h1"
    for element in reversed(parser.elements[1:]):
        element.parent.lines += element.lines
        element.parent.length += element.length
        element.parent.has_headline |= element.has_headline
        element.furniture |= _starts_with_comments_heading(element, parser.lines)
    for element in parser.elements[1:]:
        parent = element.parent
        element.surround = (
            parent
            if parent.tag in CONTAINER_TAGS and parent.lines > element.lines
            else parent.surround
        )
    return list(_drop_comment_sections(parser.lines)), parser.elements


def _drop_comment_sections(lines: list[Line]) -> Iterator[Line]:
    """Skip from a heading such as 'Comments' to the end of its container or the next heading of equal or higher level."""
    skip_until, heading_tag = 0, ""
    for i, line in enumerate(lines):
        tag, container = line.block.tag, line.block.parent
        if tag in HEADING_TAGS and (i >= skip_until or tag <= heading_tag):
            is_comments = tag != "h1" and _COMMENTS_HEADING.fullmatch(line.text)
            skip_until = container.first_line + container.lines if is_comments else 0
            heading_tag = tag
        if i >= skip_until:
            yield line


def _starts_with_comments_heading(element: Element, lines: list[Line]) -> bool:
    """Check whether `element` is a container that starts with a direct child heading such as '3 comments'."""
    if (
        element.tag not in ("div", "section")
        or element.has_headline
        or not element.lines
    ):
        return False
    first_line = lines[element.first_line]
    is_child_heading = (
        first_line.block.tag in HEADING_TAGS and first_line.block.parent is element
    )
    return is_child_heading and bool(_COMMENTS_HEADING.fullmatch(first_line.text))


def _build_element(tag: str, attributes: dict[str, str], parent: Element) -> Element:
    # An article's own header contains its title and lead, so it is not boilerplate.
    exempt = {"header"} if parent.in_article or tag in HEADING_TAGS - {"h1"} else set()
    has_boilerplate_role = (
        tag in BOILERPLATE_TAGS - exempt or attributes.get("role") in BOILERPLATE_ROLES
    )
    # Inside a code block, a class such as 'comment' is only for syntax highlighting.
    in_code = tag in ("pre", "code") or (parent.in_code and tag not in LINE_BREAK_TAGS)
    hint_words = (
        _extract_hint_words(tag, attributes) - exempt
        if attributes and not in_code
        else set()
    )
    is_boilerplate = has_boilerplate_role or not BOILERPLATE_WORDS.isdisjoint(
        hint_words
    )
    hidden = "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style", ""))
    )
    invisible = (
        parent.invisible
        or hidden
        or tag in INVISIBLE_TAGS
        or (is_boilerplate and tag not in LINE_BREAK_TAGS)
    )
    linked = parent.linked or (tag == "a" and "href" in attributes)
    in_article = parent.in_article or tag == "article"
    element = Element(
        tag,
        parent,
        attributes.get("class", ""),
        is_boilerplate,
        invisible,
        linked,
        in_code,
        in_article,
    )
    element.block = element if tag in LINE_BREAK_TAGS else parent.block
    if is_boilerplate and tag in CONTAINER_TAGS:
        element.doubt = _boilerplate_penalty(tag, has_boilerplate_role, hint_words)
    return element


def _boilerplate_penalty(
    tag: str, has_boilerplate_role: bool, hint_words: set[str]
) -> int:
    """Return a container's penalty. 'comment-content' counts as a comment, but 'post-with-comments' does not."""
    if (has_boilerplate_role and tag != "form") or (
        COMMENT_WORDS & hint_words and not MODIFIER_WORDS & hint_words
    ):
        return GRAVE_DOUBT
    return SLIGHT_DOUBT if tag == "form" or WRAPPER_WORDS & hint_words else STRONG_DOUBT


def _extract_hint_words(tag: str, attributes: dict[str, str]) -> set[str]:
    """Return the class, id and label words used to detect boilerplate.

    Every word in a block's class or id counts, except in secondary modifier classes such as 'no-sidebar'. Labels and
    the ids of sections and headings are often prose ('side-effects'), and inline elements are named for their content
    ('share-price'), so these count only if all their words are boilerplate or layout words.
    """
    class_words = _split_name_words(
        _MODIFIER_CLASS.sub("", attributes.get("class", "").strip())
    )
    id_words = _split_name_words(attributes.get("id", ""))
    label_words = _split_name_words(attributes.get("aria-label", ""))
    hint_sets = [
        words
        for words in (class_words, id_words, label_words)
        if words - LAYOUT_WORDS <= BOILERPLATE_WORDS
    ]
    if tag in LINE_BREAK_TAGS:
        hint_sets += (
            [class_words]
            if tag == "section" or tag in HEADING_TAGS
            else [class_words, id_words]
        )
    return set().union(*hint_sets)


def _split_name_words(name: str) -> set[str]:
    return set(map(str.lower, _NAME_WORD.findall(name)))
