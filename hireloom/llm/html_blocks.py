"""Linear-time parsing of possibly malformed HTML into text blocks grouped by root-to-leaf tag path."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

from hireloom.functions.text import BYTE_ORDER_MARK

# Elements whose content is not page text and is skipped up to the end tag.
_RAW_TEXT_TAGS = (
    "script|style|title|textarea|noscript|noframes|noembed|template|iframe|svg"
)
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
           |({_RAW_TEXT_TAGS})(?=[\s>]){_ATTRIBUTES}(?<!/)>.*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)
           |(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?
           |[!?/][^>]*+>?)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_LONG_NUMERIC_ENTITY = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that start a new text block.
_BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr
    ul""".split()
)
# Elements that have no content or end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Inline elements whose text is a UI control label or fallback content.
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist label object select video".split()
)
# Class/id/role keywords that mark an advert.
ADVERT_NAMES = frozenset(
    "ad ads adsbygoogle adsense advert adverts advertisement advertising sponsor sponsored".split()
)
_IGNORED_NAMES = ADVERT_NAMES | {"hidden"}
# Comment section headings in English, German, French and Spanish.
_COMMENTS_HEADING = re.compile(
    r"""[\W\d]*+(?:(?:reader|user)s?'?\ )?
        (?:comments?|replies|responses|leave\ a\ (?:comment|reply)|kommentare?|commentaires?|comentarios?)[\W\d]*+""",
    re.IGNORECASE | re.VERBOSE,
)
# Minimum ratio of a story's text length to its headline's length.
STORY_LENGTH_RATIO = 4
# Maps a start tag to the open elements it implicitly closes, in addition to paragraphs and headings.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
}


@dataclass(eq=False, slots=True)
class _Element:
    """A block element. ``characters`` and ``headline`` (the length of an <h1>) include closed descendants."""

    parent: "_Element | None"
    tag: str
    names: tuple[str, ...] = ()
    characters: int = 0
    headline: int = 0
    linked_characters: int = 0

    def holds_story(self) -> bool:
        """Return whether this is a layout container with a headline and its body text."""
        return (
            self.tag in ("div", "td")
            and 0 < STORY_LENGTH_RATIO * self.headline <= self.characters
        )


@dataclass(eq=False, slots=True)
class TagPath:
    """A path of block elements from the root, each identified by its tag and class/id/role keywords."""

    parent: "TagPath | None"
    tag: str
    names: tuple[str, ...] = ()
    holds_story: bool = False
    blocks: list[str] = field(default_factory=list)
    linked_characters: int = 0


def _unescape_entities(text: str) -> str:
    # Truncate numeric references to eight digits so int() can parse them. Oversized values remain out of range.
    return (
        html.unescape(_LONG_NUMERIC_ENTITY.sub(r"&#\1", text)) if "&" in text else text
    )


def _names(attributes: str) -> tuple[str, ...]:
    """Return the lowercased words in an element's class, id and role, or only 'hidden' if it is not displayed."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    if (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(values.get("style", ""))
    ):
        return ("hidden",)
    identifiers = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    return tuple(word.lower() for word in _NAME_WORD.findall(identifiers))


class _BlockParser:
    """Parse a page into ``blocks``, (element, text) pairs in document order, and ``elements``, parents first."""

    def __init__(self, markup: str):
        self.elements = [_Element(None, "body")]
        self.blocks: list[tuple[_Element, str]] = []
        self._element = self.elements[0]
        self._open = Counter()
        self._pieces: list[str] = []
        self._in_link = self._after_break = False
        self._muted_tag, self._muted_depth, self._muted_in = "", 0, self._element
        parts = _MARKUP.split(markup)
        self._text(parts[0].removeprefix(BYTE_ORDER_MARK))
        for closing, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if closing:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._text(text)
        self._end_block()
        while self._element.parent:
            self._leave()

    def _text(self, text: str) -> None:
        if not self._muted_depth:
            text = _unescape_entities(text)
            self._pieces.append(text)
            self._after_break &= text.isspace()
            if self._in_link:
                self._element.linked_characters += len(text.strip())

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self._element.characters += len(text)
                self.blocks.append((self._element, text))
                if self._heads_box() and _COMMENTS_HEADING.fullmatch(text):
                    self._element.parent.names = ("comments",)
            self._pieces.clear()

    def _heads_box(self) -> bool:
        """Return whether the current element is a subheading with no preceding text in its <div> or <section>."""
        tag = self._element.tag
        parent = self._element.parent
        return (
            tag in HEADINGS
            and tag != "h1"
            and parent.tag in ("div", "section")
            and not parent.characters
        )

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while (
                (open_tag := self._element.tag) == "p"
                or open_tag in HEADINGS
                or open_tag in _IMPLICITLY_CLOSED_BY.get(tag, ())
            ):
                self._leave()
            self._enter(tag, _names(attributes) if attributes else ())
        elif tag == "hr" or (tag == "br" and self._after_break):
            self._end_block()
        elif tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        elif self._muted_depth:
            self._muted_depth += tag == self._muted_tag
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        elif (
            tag not in _VOID_TAGS
            and tag not in ("html", "body")
            and not attributes.endswith("/")
        ):
            if tag in _IGNORED_TAGS or (
                attributes and not _IGNORED_NAMES.isdisjoint(_names(attributes))
            ):
                self._muted_tag, self._muted_depth, self._muted_in = (
                    tag,
                    1,
                    self._element,
                )

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            target_depth = self._open[tag] - 1
            while 0 <= target_depth < self._open[tag]:
                self._leave()
        elif self._muted_depth and tag == self._muted_tag:
            self._muted_depth -= 1
        elif tag == "a":
            self._in_link = False

    def _enter(self, tag: str, names: tuple[str, ...]) -> None:
        self._element = _Element(self._element, tag, names)
        self.elements.append(self._element)
        self._open[tag] += 1

    def _leave(self) -> None:
        """Close the innermost block element and any unclosed inline elements inside it."""
        closed = self._element
        parent = self._element.parent
        if self._muted_in is closed:
            self._muted_depth = 0
        self._open[closed.tag] -= 1
        parent.characters += closed.characters
        parent.headline = parent.headline or (
            closed.characters if closed.tag == "h1" else closed.headline
        )
        self._element, self._in_link = parent, False


class Page:
    """A parsed page with ``blocks``, (path, text) pairs in document order, and ``paths``, parents first.

    Elements with the same tags and names from the root down share a path. A story container gets a separate path
    from similar containers; otherwise a page without class/id/role attributes would have a single path for its
    article, sidebar and footer.
    """

    def __init__(self, markup: str):
        parser = _BlockParser(markup)
        path_by_key = {}
        path_by_element = {None: None}
        for element in parser.elements:
            key = (
                path_by_element[element.parent],
                element.tag,
                element.names,
                element.holds_story(),
            )
            if key not in path_by_key:
                path_by_key[key] = TagPath(*key)
            path_by_element[element] = path_by_key[key]
            path_by_element[element].linked_characters += element.linked_characters
        self.paths: list[TagPath] = list(path_by_key.values())
        self.blocks = [
            (path_by_element[element], text) for element, text in parser.blocks
        ]
        for path, text in self.blocks:
            path.blocks.append(text)
