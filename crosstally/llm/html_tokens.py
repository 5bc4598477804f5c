"""Tokenize HTML into a balanced stream of block tags and text, stripping inline markup and non-visible content."""

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# HTML elements by category: block-level, inline, and those whose content is not page text.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup li main menu nav ol p pre section summary table td th tr ul".split()
)
_INLINE_TAGS = frozenset("a b em font i ins small span strong".split())
_RAW_TEXT_TAGS = frozenset("script style textarea title".split())
_NON_CONTENT_TAGS = _RAW_TEXT_TAGS | frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)

# Words in an element's class or id that identify it as an ad.
ADVERT_WORDS = frozenset(
    "ad ads advert advertisement advertising promo sponsor sponsored".split()
)

# Maps a start tag to the open elements it implicitly closes and the scope elements at which that search stops.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}

_MARKUP_PATTERN = re.compile(
    r"""<(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?|<!--(?:-?>|.*?(?:-->|\Z))|<[!?/][^>]*+>?""",
    re.DOTALL,
)
_TAG_PATTERNS = {
    tag: re.compile(rf"<(/?){tag}\b[^>]*>?", re.IGNORECASE)
    for tag in _NON_CONTENT_TAGS | _INLINE_TAGS
}
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_TITLE_PATTERN = re.compile(r"<title\b[^<>]*>([^<]*)", re.IGNORECASE)
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NUMERIC_ENTITY_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")


class StartTag(NamedTuple):
    """An element's start tag and its attributes."""

    tag: str
    attributes: dict[str, str]

    @property
    def is_hidden(self) -> bool:
        """Whether the element is hidden by its ``hidden`` attribute or inline style."""
        return "hidden" in self.attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(self.attributes.get("style", ""))
        )


class TextToken(NamedTuple):
    """The text between two block tags, with the approximate number of characters inside links."""

    text: str
    linked: int


def split_name_words(names: str) -> list[str]:
    """Split class names or IDs such as ``main-nav`` or ``shareBox2`` into lowercase words, dropping digits."""
    return [word.lower() for word in _NAME_WORD_PATTERN.findall(names)]


def extract_title(page: str) -> str:
    """Return the text of the page's title element, or an empty string if there is none."""
    title_match = _TITLE_PATTERN.search(page)
    return " ".join(_decode_entities(title_match[1]).split()) if title_match else ""


def tokens(page: str) -> Iterator[StartTag | TextToken | None]:
    """Yield the page's tokens. Each ``StartTag`` is closed by a ``None``, even if its end tag is missing."""
    open_tags: list[str] = []
    depths: dict[str, list[int]] = defaultdict(list)
    for token in _iter_raw_tokens(page):
        depth = len(open_tags)
        if isinstance(token, StartTag):
            depth = _depth_after_implied_ends(token.tag, open_tags, depths)
        elif token in HEADING_TAGS and open_tags and open_tags[-1] in HEADING_TAGS:
            depth -= 1
        elif isinstance(token, str) and depths[token]:
            depth = depths[token][-1]
        while len(open_tags) > depth:
            depths[open_tags.pop()].pop()
            yield None
        if isinstance(token, TextToken):
            yield token
        elif isinstance(token, StartTag):
            depths[token.tag].append(depth)
            open_tags.append(token.tag)
            yield token
    yield from [None] * len(open_tags)


def _depth_after_implied_ends(
    tag: str, open_tags: list[str], depths: dict[str, list[int]]
) -> int:
    """Return how many elements remain open when ``tag`` starts. ``depths`` maps each tag to its stack positions."""
    if tag in _IMPLIED_END_TAGS:
        close_depth, scope_depth = (
            max((depth for name in tags for depth in depths[name][-1:]), default=-1)
            for tags in _IMPLIED_END_TAGS[tag]
        )
        if close_depth > scope_depth:
            return close_depth
    last_tag = open_tags[-1] if open_tags else None
    return len(open_tags) - (
        last_tag == "p"
        or (last_tag in HEADING_TAGS and (tag == "p" or tag in HEADING_TAGS))
    )


def _iter_raw_tokens(page: str) -> Iterator[StartTag | TextToken | str]:
    """Yield block start tags, text and end tag names in source order, without balancing them."""
    chunks = []
    link_chars = 0
    in_link = False
    pos = 0
    unclosed_tags = set()
    while True:
        markup = _MARKUP_PATTERN.search(page, pos)
        if chunk := page[pos : markup.start() if markup else None]:
            chunks.append(_decode_entities(chunk))
            link_chars += in_link * len(chunks[-1])
        is_end_tag, tag, attributes = markup.groups("") if markup else ("/", "html", "")
        tag, pos = tag.lower(), markup and markup.end()
        if tag in _BLOCK_TAGS or tag == "html":
            if text := " ".join("".join(chunks).split()):
                yield TextToken(text, min(link_chars, len(text)))
            chunks, link_chars = [], 0
            if not markup:
                return
            if is_end_tag:
                in_link = False
                yield tag
            elif tag != "html":
                yield _parse_start_tag(tag, attributes)
        elif (
            not is_end_tag
            and tag not in unclosed_tags
            and _should_skip_element(tag, attributes)
        ):
            if end := _find_element_end(tag, page, pos):
                pos = end
            else:
                unclosed_tags.add(tag)
        elif tag == "a":
            in_link = not is_end_tag and "href" in attributes.lower()
        elif tag in ("br", "hr"):
            chunks.append(" ")


def _decode_entities(text: str) -> str:
    return (
        html.unescape(_NUMERIC_ENTITY_PATTERN.sub(r"&#\1", text))
        if "&" in text
        else text
    )


def _parse_start_tag(tag: str, attributes: str) -> StartTag:
    return StartTag(
        tag,
        {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
        },
    )


def _should_skip_element(tag: str, attributes: str) -> bool:
    """Return whether the tag opens a non-content element, or an inline element that is hidden or an ad."""
    if tag in _INLINE_TAGS and attributes:
        element = _parse_start_tag(tag, attributes)
        return element.is_hidden or not ADVERT_WORDS.isdisjoint(
            split_name_words(element.attributes.get("class", ""))
        )
    return tag in _NON_CONTENT_TAGS and not attributes.endswith("/")


def _find_element_end(tag: str, page: str, pos: int) -> int | None:
    """Return the end offset of the element whose content starts at ``pos``, or ``None`` if it never ends."""
    if tag in _RAW_TEXT_TAGS:
        return _RAW_TEXT_END_PATTERNS[tag].search(page, pos).end()
    depth = 1
    for tag_match in _TAG_PATTERNS[tag].finditer(page, pos):
        depth += -1 if tag_match[1] else 1
        if not depth:
            return tag_match.end()
    return None
