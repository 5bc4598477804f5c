"""Main content extraction: select the text slots of a wrapper that contain a page's article.

The wrapper describes the structure shared by a host's pages. The main content block is the one whose own slots have
the most variable, non-link text. Constant text, link lists and repeated records with a byline are treated as
boilerplate or user comments.
"""

from collections import Counter
from collections.abc import Iterator

from crosstally.llm.html_tokens import HEADING_TAGS
from crosstally.llm.wrappers import (
    BOILERPLATE_MARKER,
    GROUP,
    LINKS,
    MIN_TEMPLATE_PAGES,
    TEXT,
    Term,
)

# Index of the page being extracted. The pages used to infer the wrapper have higher indices.
CURRENT_PAGE = 0

_TEMPLATE_WEIGHT = 0.05
_HEADLINE_WEIGHT = 4
_SIGNATURE_CHARS = 40
_MAX_LINK_SHARE = 0.6

_PARAGRAPH_LABELS = HEADING_TAGS | {
    TEXT,
    LINKS,
    GROUP,
    "p",
    "blockquote",
    "pre",
    "li",
    "dt",
    "dd",
    "tr",
    "td",
    "th",
}
_ARTICLE_PART_LABELS = _PARAGRAPH_LABELS | {"section", "figure", "ul", "ol", "dl"}


def extract_main_text(wrapper: Term) -> str:
    """Return the article text of ``CURRENT_PAGE`` from a wrapper that has been aligned with that page."""
    root = _Block(wrapper, None)
    root.drop_furniture(root.page_prose())
    articles = [block for block in root.walk() if block.tag == "article"]
    scopes = [
        article for article in articles if article.has_headline or len(articles) == 1
    ]
    scopes = scopes or [block for block in root.walk() if block.tag == "main"] or [root]
    candidates = (
        block
        for scope in scopes
        for block in scope.walk()
        if block.tag == "td" or block.tag not in _PARAGRAPH_LABELS
    )
    best_block = max([*scopes, *candidates], key=_Block.claim)
    container = next(
        (block for block in best_block.lineage() if block.tag == "article"), best_block
    )
    texts = sorted(
        text
        for part in container.with_sequels()
        for text in part.article_texts(set(best_block.lineage()))
    )
    if texts and container.tag != "article" and not container.has_headline:
        headlines = (
            text
            for block in root.walk()
            if block.is_headline
            for text in block.article_texts(set())
        )
        texts[:0] = sorted(text for text in headlines if text < texts[0])[-1:]
    return " ".join(text for _, text in texts)


class _Block:
    """A wrapper term with text statistics aggregated over its subtree."""

    def __init__(self, term: Term, parent: "_Block | None"):
        self.term = term
        self.parent = parent
        self.tag = term.tag
        self.on_page = CURRENT_PAGE in term.pages
        self.children = [_Block(child, self) for child in term.body]
        self._add_up()

    @property
    def is_headline(self) -> bool:
        """Whether this is an ``h1`` that varies between pages, unlike a site name."""
        return self.tag == "h1" and not self.is_template

    def walk(self) -> Iterator["_Block"]:
        """Yield this block and its descendants in pre-order, skipping any not on the current page."""
        if self.on_page:
            yield self
            for child in self.children:
                yield from child.walk()

    def lineage(self) -> list["_Block"]:
        """Return this block and its ancestors."""
        return [self, *self.parent.lineage()] if self.parent else [self]

    def with_sequels(self) -> list["_Block"]:
        """Return this block and, if it is a named section of an article, its siblings with the same name."""
        if not self.term.label.startswith(("div.", "section.")) or self.has_headline:
            return [self]
        return [
            block for block in self.parent.children if block.term.lead == self.term.lead
        ]

    def page_prose(self) -> float:
        """Return the amount of prose on the current page only, so the host's other layouts cannot outweigh it."""
        return sum(
            len(text) * slot.prose / slot.chars
            for slot in self.walk()
            for _, text in slot.term.texts
        )

    def drop_furniture(self, page_prose: float) -> None:
        """Remove comment threads and blocks marked as boilerplate. A marked block is kept if it holds the article."""
        signed_counts = Counter(
            child.term.lead for child in self.children if child._is_signed()
        )
        retained = []
        for child in self.children:
            if (
                signed_counts
                and child._is_signed()
                and (child.term.repeated or signed_counts[child.term.lead] > 1)
            ):
                continue
            if not child.term.label.endswith(BOILERPLATE_MARKER):
                retained.append(child)
            elif (
                child.tag in ("div", "form")
                and child.has_headline
                and child.page_prose() > page_prose / 2
            ):
                retained.append(child)
            elif any(block.tag in ("article", "main") for block in self.lineage()):
                retained += [
                    block
                    for block in child.walk()
                    if block.is_headline and "header" in child.term.label
                ]
        self.children = retained
        for child in retained:
            child.drop_furniture(page_prose)
        self._add_up()

    def claim(self) -> float:
        """Return the content score: prose in the block's own paragraphs per occurrence, boosted near a headline."""
        parts = (
            child
            for child in self.children
            if child.tag in _ARTICLE_PART_LABELS or child.height <= 1
        )
        occurrences = self.term.seen
        # A part on the current page counts at least once, even if it is rare across the host's pages.
        score = sum(
            part.prose
            / (min(part.term.seen, occurrences) if part.on_page else occurrences)
            for part in parts
        )
        nearby_blocks = (
            [self, self.parent] if self.parent and self.parent.parent else [self]
        )
        is_near_headline = any(
            child.is_headline for block in nearby_blocks for child in block.children
        )
        return (
            score
            * (_HEADLINE_WEIGHT if is_near_headline else 1)
            * (self.tag != "table")
        )

    def article_texts(self, protected: set["_Block"]) -> Iterator[tuple[int, str]]:
        """Yield the current page's texts in this block, skipping nested blocks that are constant or mostly links."""
        yield from self.term.texts
        for child in self.children:
            is_boilerplate = (
                child.is_template and not self.is_template
            ) or child.linked > _MAX_LINK_SHARE * child.chars
            if (
                not is_boilerplate
                or child in protected
                or child.term.label in _PARAGRAPH_LABELS
                or child.tag == "h1"
            ):
                yield from child.article_texts(protected)

    def _is_signed(self) -> bool:
        """Return whether this is a named multi-field record whose first field is short enough to be a byline."""
        if (
            not self.term.label.startswith(("div.", "li.", "article"))
            or len(self.children) < 2
            or self.has_headline
        ):
            return False
        first, second = self.children[:2]
        is_byline = (
            first.tag not in HEADING_TAGS
            and 0 < first.chars < _SIGNATURE_CHARS * first.term.seen
        )
        return (
            is_byline
            and first.term.lead != second.term.lead
            and second.tag not in ("ul", "ol")
        )

    def _add_up(self) -> None:
        term, children = self.term, self.children
        if term.chars:
            num_host_pages = len(term.pages) - self.on_page
            self.is_template = (
                term.constant is not None and num_host_pages >= MIN_TEMPLATE_PAGES
            )
        else:
            self.is_template = all(
                child.is_template for child in children if child.on_page == self.on_page
            )
        self.chars, self.linked, self.height = term.chars, term.linked, 0
        self.prose = (term.chars - term.linked) * (
            _TEMPLATE_WEIGHT if self.is_template else 1
        )
        self.has_headline = self.is_headline
        for child in children:
            self.chars += child.chars
            self.linked += child.linked
            self.prose += child.prose
            self.height = max(self.height, child.height + 1)
            self.has_headline |= child.has_headline
