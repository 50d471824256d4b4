"""Block classifier features, based on a text block's size, neighbours and position in the page."""

from collections import Counter
from collections.abc import Iterable
from typing import NamedTuple

from simrec.llm.html_blocks import Block, Element

# Tags, id/class/role tokens and captions that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_NAMES = frozenset(
    """ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies copyright dialog disclaimer
    discussion disqus foot footer gdpr header legal login masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo recommended related replies reply respond share
    sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
BOILERPLATE_CAPTIONS = frozenset(
    """advertisement anzeige comentarios commentaires comments kommentare publicidad publicité
    replies sponsored""".split()
)
CAPTION_WORDS = 3

# Tags and id/class/role tokens that indicate article content.
ARTICLE_TAGS = frozenset({"article", "main"})
ARTICLE_NAMES = frozenset("article content entry main post story".split())

# Text elements, elements that only group text elements, and page-level elements.
HEADING_LEVELS = {f"h{level}": level for level in range(1, 7)}
TEXT_TAGS = frozenset(
    [*HEADING_LEVELS, *"blockquote dd dt figcaption li p pre".split()]
)
GROUPING_TAGS = frozenset("dl figure hgroup ol table tbody td th thead tr ul".split())
PAGE_TAGS = frozenset({"", "html", "body"})


class BlockFeatures(NamedTuple):
    """Features of one block. ``in_furniture`` flags boilerplate, ``in_body`` the likely article.

    A page is flat if the detected body contains all its text, including menus, leaving only size
    and link features. ``group_link_density`` is the link density of the enclosing list or ``div``.
    """

    words: int
    link_density: float
    previous_words: int
    previous_link_density: float
    next_words: int
    next_link_density: float
    heading_level: int
    in_text_element: bool
    in_furniture: bool
    in_body: bool
    page_is_flat: bool
    group_link_density: float


def block_features(blocks: list[Block], elements: list[Element]) -> list[BlockFeatures]:
    """Compute the features of each block in a page."""
    layout = _PageLayout(blocks, elements)
    boilerplate = layout.furniture()
    body = layout.body([block for block in blocks if block.element not in boilerplate])
    in_body = layout.at_or_below(body)
    has_menu = any(
        b.link_density > 0.5 and b.element not in boilerplate for b in blocks
    )
    is_unstructured = all(b.element in in_body for b in blocks) and not any(
        map(_is_article, body)
    )
    sentinel = Block("", 0, 0.0, elements[0])
    return [
        BlockFeatures(
            block.words,
            block.link_density,
            previous.words,
            previous.link_density,
            following.words,
            following.link_density,
            heading_level=HEADING_LEVELS.get(block.element.tag, 0),
            in_text_element=block.element is not layout.boxes[block.element],
            in_furniture=block.element in boilerplate,
            in_body=block.element in in_body,
            page_is_flat=has_menu and is_unstructured,
            group_link_density=layout.link_density_around(block),
        )
        for previous, block, following in zip(
            [sentinel, *blocks], blocks, [*blocks[1:], sentinel]
        )
    ]


class _PageLayout:
    """Per-element word counts and containers of a page. ``prose`` counts words outside links.

    ``boxes`` maps each element to its container: the nearest ancestor-or-self that is not a text
    or grouping element. A table cell qualifies only if it holds paragraphs, as in table layouts.
    """

    def __init__(self, blocks: list[Block], elements: list[Element]) -> None:
        self.blocks, self.elements = blocks, elements
        self.words = self._totals((block.element, block.words) for block in blocks)
        self.prose = self._totals(
            (block.element, _non_link_word_count(block)) for block in blocks
        )
        self.boxes: dict[Element, Element] = {}
        self.articles: dict[Element | None, Element | None] = {None: None}
        layout_containers = {
            element.parent for element in elements if element.tag in ("p", "h1")
        }
        for element in elements:
            is_grouping = (
                element.tag in GROUPING_TAGS and element not in layout_containers
            )
            inherits_container = is_grouping or element.tag in TEXT_TAGS
            self.boxes[element] = (
                self.boxes[element.parent] if inherits_container else element
            )
            article = element if element.tag == "article" else None
            self.articles[element] = self.articles[element.parent] or article

    def link_density_around(self, block: Block) -> float:
        group = (
            block.element.parent if block.element.tag in TEXT_TAGS else block.element
        )
        return 1 - self.prose[group] / self.words[group]

    def at_or_below(self, roots: Iterable[Element]) -> set[Element]:
        subtree_elements = set(roots)
        for element in self.elements:
            if element.parent in subtree_elements:
                subtree_elements.add(element)
        return subtree_elements

    def furniture(self) -> set[Element]:
        """Return elements marked as boilerplate by tag, name or caption, and their descendants.

        An element containing a headline is exempt if it wraps most of the page, as a form or a
        ``sidebar-layout`` class may, or if it is the header of an article.
        """
        first_blocks = {
            self.boxes[block.element]: block for block in reversed(self.blocks)
        }
        h1_or_main_counts = self._totals(
            (e, 1) for e in self.elements if e.tag in ("h1", "main")
        )

        def is_boilerplate(element: Element) -> bool:
            has_marker = (
                element.tag in BOILERPLATE_TAGS
                or not BOILERPLATE_NAMES.isdisjoint(element.names)
            )
            if not h1_or_main_counts[element]:
                return has_marker or (
                    element in first_blocks
                    and _is_boilerplate_caption(first_blocks[element])
                )
            if element.tag == "header" or "header" in element.names:
                return not _is_article(element.parent)
            wraps_page = 2 * self.prose[element] > self.prose[self.elements[0]]
            return has_marker and not wraps_page and not _is_article(element)

        candidates = (
            element for element in self.elements if element.tag not in PAGE_TAGS
        )
        return self.at_or_below(filter(is_boilerplate, candidates))

    def body(self, blocks: list[Block]) -> set[Element]:
        """Return the elements most likely to be the article body, based on the given blocks.

        Comments can be longer than a short article, so text around the headline takes priority. It
        is treated as a byline only if a run of paragraphs elsewhere is over three times as long.
        """
        if article_blocks := [
            block for block in blocks if self.articles[block.element]
        ]:
            headlines = [block for block in article_blocks if block.element.tag == "h1"]
            return {
                _find_top_text_element(headlines[:1] or article_blocks, self.articles)[
                    0
                ]
            }
        headline = self._headline(blocks)
        if headline is None:
            return self._with_twins({_find_top_text_element(blocks, self.boxes)[0]})

        word_counts = self._totals(
            (b.element, _non_link_word_count(b)) for b in blocks if b is not headline
        )
        container = headline.element
        while container.parent and not word_counts[container]:
            container = container.parent
        paragraphs = [block for block in blocks if block.element.tag == "p"]
        run_sizes = Counter(self.boxes[block.element] for block in paragraphs)
        run_blocks = [
            block for block in paragraphs if run_sizes[self.boxes[block.element]] > 1
        ]
        longest_run, run_words = _find_top_text_element(run_blocks, self.boxes)
        return self._with_twins(
            {container, longest_run}
            if run_words > 3 * word_counts[container]
            else {container}
        )

    def _headline(self, blocks: list[Block]) -> Block | None:
        """Return the first ``h1``, skipping likely site names (links, or headings above a menu)."""
        headings = {
            b.element for b in blocks if b.element.tag == "h1" and b.link_density < 1
        }
        for index, block in enumerate(self.blocks):
            if block.element in headings:
                following = self.blocks[index + 1 : index + 3]
                if (
                    all(b.link_density < 0.5 for b in following)
                    or following[0].element.tag == "p"
                ):
                    return block
        return None

    def _with_twins(self, selected: set[Element | None]) -> set[Element]:
        """Add siblings with the same tag and class, since a long article may span several."""
        selected = selected - {None}
        keys = {
            (e.parent, e.tag, e.classes)
            for e in selected
            if e.classes or e.tag == "section"
        }
        return selected | {
            e for e in self.elements if (e.parent, e.tag, e.classes) in keys
        }

    def _totals(self, amounts: Iterable[tuple[Element, float]]) -> dict[Element, float]:
        """Sum the ``(element, amount)`` pairs over each element's subtree."""
        totals = dict.fromkeys(self.elements, 0.0)
        for element, amount in amounts:
            totals[element] += amount
        for element in reversed(self.elements[1:]):
            totals[element.parent] += totals[element]
        return totals


def _non_link_word_count(block: Block) -> float:
    return block.words * (1 - block.link_density)


def _find_top_text_element(
    blocks: list[Block], containers: dict
) -> tuple[Element | None, float]:
    """Return the container with the most non-link words in ``blocks``, and that word count."""
    word_counts: Counter = Counter()
    for block in blocks:
        word_counts[containers[block.element]] += _non_link_word_count(block)
    return max(word_counts.items(), key=lambda entry: entry[1], default=(None, 0.0))


def _is_article(element: Element) -> bool:
    has_article_name = element.tag not in PAGE_TAGS and not ARTICLE_NAMES.isdisjoint(
        element.names
    )
    return has_article_name or element.tag in ARTICLE_TAGS


def _is_boilerplate_caption(block: Block) -> bool:
    if block.words > CAPTION_WORDS:
        return False
    return not BOILERPLATE_CAPTIONS.isdisjoint(block.text.lower().rstrip(":").split())
