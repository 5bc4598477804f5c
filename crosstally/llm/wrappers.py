"""Wrapper induction: infer union-free regular expressions over page tokens by aligning pages one at a time.

Based on Crescenzi, Mecca and Merialdo, "RoadRunner" (2001). The initial wrapper matches only the first page. A text
mismatch with a later page turns the constant into a text slot. On a tag mismatch, adjacent similar terms are collapsed
into a repeated group, and any terms still unmatched become optional. Adjacent optional terms also match out of order,
so a wrapper grows with the number of block types in its pages rather than with their permutations.
"""

import json
import zlib
from collections import defaultdict, deque
from collections.abc import Callable, Iterator, Sequence
from difflib import SequenceMatcher
from functools import reduce
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

from crosstally.llm.html_tokens import (
    ADVERT_WORDS,
    HEADING_TAGS,
    StartTag,
    split_name_words,
    extract_title,
    tokens,
)

TEXT, LINKS, GROUP = "#text", "#links", "#group"

# Label suffix for boilerplate, which is detected by its tag, its ARIA role, or a word in its class or id.
BOILERPLATE_MARKER = "!"
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = ADVERT_WORDS | frozenset(
    "alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog "
    "footer header masthead menu modal nav navbar navigation newsletter notice pagination popup related replies reply "
    "search share sidebar social subscribe widget".split()
)

# Constant text is treated as part of the template if it appears in at least this many distinct pages.
MIN_TEMPLATE_PAGES = 3

# Wrappers are traversed recursively, so very deep pages keep only their outer and inner levels and flatten the rest.
_OUTER_LEVELS = 60
_INNER_LEVELS = 15

_MAX_GROUP_LENGTH = 4
_LEAD_LENGTH = 60


class Term(NamedTuple):
    """A wrapper node: a block with its ``body``, a group of terms, or a text node.

    ``lead`` is a signature of the term's first tokens. ``pages`` holds the lowest numbers of the pages it occurs in,
    and ``seen`` is its occurrence count. For a text node, ``constant`` is the checksum (None once two occurrences
    differ), ``chars`` and ``linked`` count total and link characters, and ``texts`` holds (position, text) pairs. In an
    ``unordered`` body, adjacent optional terms may appear in any order.
    """

    label: str
    lead: str
    pages: tuple[int, ...]
    body: tuple["Term", ...] = ()
    optional: bool = False
    repeated: bool = False
    seen: int = 1
    constant: int | None = None
    chars: int = 0
    linked: int = 0
    unordered: bool = False
    texts: tuple[tuple[int, str], ...] = ()

    @property
    def tag(self) -> str:
        """The label without the class or id name and the boilerplate marker."""
        return self.label.removesuffix(BOILERPLATE_MARKER).partition(".")[0]

    def __str__(self) -> str:
        inner = ""
        for optional, run in groupby(self.body, attrgetter("optional")):
            terms = list(map(str, run))
            inner += (
                f"({''.join(terms)})+"
                if self.unordered and optional and len(terms) > 1
                else "".join(terms)
            )
        if self.label in (TEXT, LINKS):
            inner = self.label if self.constant is None else "#constant"
        elif self.label != GROUP:
            inner = f"<{self.label}>{inner}</>"
        quantifier = ["", "?", "+", "*"][self.optional + 2 * self.repeated]
        return f"({inner}){quantifier}" if quantifier else inner


_TermPair = tuple[Term | None, Term | None]


def page_expression(page: str, number: int) -> Term:
    """Build a wrapper that matches only this page. A heading that makes up most of the title is treated as ``h1``."""
    labels = []
    starts = []
    heights = [0]
    terms = []
    pages = (number,)
    title = extract_title(page)
    for position, token in enumerate(tokens(page)):
        if token is None:
            label = labels.pop()
            start = starts.pop()
            height = heights.pop()
            if _should_keep_block(label, len(labels), height):
                body, height = tuple(terms[start:]), height + 1
                terms[start:] = [
                    Term(
                        label,
                        f"{label}>{body[0].lead[:_LEAD_LENGTH]}" if body else label,
                        pages,
                        body,
                    )
                ]
            elif label.endswith(BOILERPLATE_MARKER):
                terms[start:] = map(_mark_as_boilerplate, terms[start:])
            heights[-1] = max(heights[-1], height)
        elif isinstance(token, StartTag):
            labels.append(_block_label(token))
            starts.append(len(terms))
            heights.append(0)
        else:
            text, link_chars = token
            if (
                2 * len(text) > len(title)
                and text in title
                and labels
                and labels[-1].partition(".")[0] in HEADING_TAGS
            ):
                labels[-1] = "h1"
            label = LINKS if link_chars >= 0.8 * len(text) else TEXT
            checksum = zlib.crc32(text.encode())
            text_fields = {
                "constant": checksum,
                "chars": len(text),
                "linked": link_chars,
                "texts": ((position, text),),
            }
            terms.append(Term(label, label, pages, **text_fields))
    return Term(GROUP, GROUP, pages, tuple(terms))


def generalise(wrapper: Term, other: Term) -> Term:
    """Merge two aligned terms into a wrapper that matches everything either of them matches."""
    body, reordered = (
        _align_bodies(wrapper.body, other.body)
        if wrapper.body or other.body
        else ((), False)
    )
    unordered = wrapper.unordered or other.unordered or reordered
    return Term(
        wrapper.label,
        wrapper.lead,
        _merge_page_numbers(wrapper.pages, other.pages),
        tuple(_merge_repeated_terms(body)) if unordered else body,
        wrapper.optional or other.optional,
        wrapper.repeated or other.repeated,
        wrapper.seen + other.seen,
        wrapper.constant if wrapper.constant == other.constant else None,
        wrapper.chars + other.chars,
        wrapper.linked + other.linked,
        unordered,
        wrapper.texts + other.texts,
    )


def to_json(wrapper: Term) -> str:
    """Serialize a wrapper to JSON, omitting the page texts."""

    def serialize(term: Term) -> list:
        label, lead, pages, body, *other_fields, _ = term
        return [label, lead, pages, list(map(serialize, body)), *other_fields]

    return json.dumps(serialize(wrapper), separators=(",", ":"))


def from_json(text: str) -> Term:
    """Deserialize a wrapper written by ``to_json``."""

    def deserialize(values: list) -> Term:
        label, lead, pages, body, *other_fields = values
        return Term(
            label, lead, tuple(pages), tuple(map(deserialize, body)), *other_fields
        )

    return deserialize(json.loads(text))


def _merge_page_numbers(
    ours: tuple[int, ...], theirs: tuple[int, ...]
) -> tuple[int, ...]:
    """Return the union's lowest page numbers, enough to check for ``MIN_TEMPLATE_PAGES`` with any one page excluded.

    A simple counter would count repeats within one page as additional pages.
    """
    return (
        ours
        if ours == theirs
        else tuple(sorted({*ours, *theirs})[: MIN_TEMPLATE_PAGES + 1])
    )


def _should_keep_block(label: str, depth: int, height: int) -> bool:
    """Return whether to keep a block or flatten it into its parent. Semantic blocks get a higher height limit."""
    if depth < _OUTER_LEVELS or height < _INNER_LEVELS:
        return True
    return height < 2 * _INNER_LEVELS and (
        label.endswith(BOILERPLATE_MARKER)
        or label.partition(".")[0] in ("article", "main")
    )


def _mark_as_boilerplate(term: Term) -> Term:
    if term.label.endswith(BOILERPLATE_MARKER):
        return term
    return term._replace(
        label=term.label + BOILERPLATE_MARKER, lead=BOILERPLATE_MARKER + term.lead
    )


def _block_label(block: StartTag) -> str:
    """Build a label from the tag and its first class or id, dropping digits because they often vary between pages."""
    tag, attributes = block
    if not attributes:
        return tag + BOILERPLATE_MARKER * (tag in _BOILERPLATE_TAGS)
    role = attributes.get("role", "").lower()
    tag = role if role in ("main", "article") else tag
    names = f"{attributes.get('class', '')} {attributes.get('id', '') if tag in ('div', 'section', 'ul', 'td') else ''}"
    has_boilerplate_word = tag not in (
        "main",
        "article",
        "h1",
    ) and _BOILERPLATE_WORDS & {role, *split_name_words(names)}
    first_name = "-".join(split_name_words("".join(names.split()[:1])))
    return f"{tag}.{first_name}".rstrip(".") + BOILERPLATE_MARKER * bool(
        tag in _BOILERPLATE_TAGS or block.is_hidden or has_boilerplate_word
    )


def _align_bodies(
    ours: Sequence[Term], theirs: Sequence[Term]
) -> tuple[tuple[Term, ...], bool]:
    """Return the merged body and whether any terms matched out of order. Unmatched terms become optional."""
    if _get_leads(ours) == _get_leads(theirs):
        return tuple(map(generalise, ours, theirs)), False
    theirs = _collapse_tandem_repeats(theirs, set(_get_leads(ours)))
    ours = _collapse_tandem_repeats(ours, set(_get_leads(theirs)))
    theirs = _collapse_tandem_repeats(theirs, set(_get_leads(ours)))
    keys = attrgetter("lead"), attrgetter("label")
    ordered_pairs = list(_match_terms(ours, theirs, *keys))
    body = []
    for _, run in groupby(
        ordered_pairs, lambda pair: all(term and not term.optional for term in pair)
    ):
        for left, right in reduce(_match_moved_terms, keys, list(run)):
            body.append(
                generalise(left, right)
                if left and right
                else (left or right)._replace(optional=True)
            )
    return tuple(body), len(body) < len(ordered_pairs)


def _match_terms(
    ours: Sequence[Term], theirs: Sequence[Term], *keys: Callable[[Term], str]
) -> Iterator[_TermPair]:
    """Align terms in order by the first key, then the gaps by the next key. Unmatched terms are paired with None."""
    if not (keys and ours and theirs):
        yield from ((term, None) for term in ours)
        yield from ((None, term) for term in theirs)
        return
    our_keys = list(map(keys[0], ours))
    their_keys = list(map(keys[0], theirs))
    if our_keys == their_keys:
        yield from zip(ours, theirs)
        return
    for opcode, our_start, our_end, their_start, their_end in SequenceMatcher(
        None, our_keys, their_keys
    ).get_opcodes():
        sides = ours[our_start:our_end], theirs[their_start:their_end]
        yield from zip(*sides) if opcode == "equal" else _match_terms(*sides, *keys[1:])


def _match_moved_terms(
    pairs: list[_TermPair], key: Callable[[Term], str]
) -> list[_TermPair]:
    """Pair each unmatched left term with the first unmatched right term with the same key, regardless of position."""
    unmatched_by_key = defaultdict(deque)
    pairs_by_index = dict(enumerate(pairs))
    for index, (left, right) in enumerate(pairs):
        if not left:
            unmatched_by_key[key(right)].append(index)
    for index, (left, right) in enumerate(pairs):
        if not right and (candidates := unmatched_by_key.get(key(left))):
            pairs_by_index[index] = left, pairs_by_index.pop(candidates.popleft())[1]
    return list(pairs_by_index.values())


def _merge_repeated_terms(body: Sequence[Term]) -> Iterator[Term]:
    """Simplify an unordered body: flatten redundant optional groups and merge repeated optional terms by ``lead``."""
    for _, run in groupby(_flatten_optional_groups(body), attrgetter("optional")):
        merged = {}
        for index, term in enumerate(run):
            key = term.lead if term.optional and term.repeated else index
            merged[key] = generalise(merged[key], term) if key in merged else term
        yield from merged.values()


def _flatten_optional_groups(terms: Sequence[Term]) -> Iterator[Term]:
    for term in terms:
        if term.label == GROUP and term.optional:
            children = [
                child._replace(optional=True, repeated=child.repeated or term.repeated)
                for child in term.body
            ]
            yield from _flatten_optional_groups(children)
        else:
            yield term


def _collapse_tandem_repeats(
    terms: Sequence[Term], known_groups: set[str]
) -> Sequence[Term]:
    """Collapse tandem repeats into repeated groups, and wrap a single occurrence of a known group as that group."""
    for width in range(1, _MAX_GROUP_LENGTH + 1):
        if width > len(terms):
            break
        leads, collapsed, start = _get_leads(terms), [], 0
        while start < len(terms):
            pattern, end = leads[start : start + width], start + width
            while leads[end : end + width] == pattern:
                end += width
            if end > start + width:
                repeats = [
                    _make_group(terms[i : i + width]) for i in range(start, end, width)
                ]
                collapsed.append(_generalise_all(repeats)._replace(repeated=True))
            elif f"({' '.join(pattern)})" in known_groups:
                collapsed.append(_make_group(terms[start:end]))
            else:
                collapsed.append(terms[start])
                end = start + 1
            start = end
        terms = collapsed
    return terms


def _make_group(terms: Sequence[Term]) -> Term:
    if len(terms) == 1:
        return terms[0]
    pages = reduce(_merge_page_numbers, (term.pages for term in terms))
    return Term(GROUP, f"({' '.join(_get_leads(terms))})", pages, tuple(terms))


def _generalise_all(terms: Sequence[Term]) -> Term:
    mid = len(terms) // 2
    return (
        generalise(_generalise_all(terms[:mid]), _generalise_all(terms[mid:]))
        if mid
        else terms[0]
    )


def _get_leads(terms: Sequence[Term]) -> list[str]:
    return [term.lead for term in terms]
