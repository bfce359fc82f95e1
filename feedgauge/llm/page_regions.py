"""Classify each block of a page as article content, boilerplate (such as menus and comments), or neither.

*Prose* is text outside links and boilerplate, measured in characters.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Collection, Iterable, Iterator
from enum import IntEnum
from itertools import dropwhile, takewhile

from feedgauge.llm.page_blocks import HEADINGS, Block, Element, ElementRole, Page

# Tags that count as boilerplate regardless of how much text they contain.
_NON_WRAPPER_TAGS = {"aside", "dialog", "footer", "header", "menu", "nav"}
_TEXT_TAGS = {*HEADINGS, "blockquote", "dd", "dl", "dt", "li", "ol", "p", "pre", "ul"}
_SUBHEADINGS = HEADINGS - {"h1"}
_LANDMARKS = {"article", "main"}
# Score multiplier applied for each article signal, such as containing the headline.
_PREFERENCE_WEIGHT = 10
# Similar sibling containers score lower than one container with as much prose, unless each is just a paragraph.
_SECTIONS_DISCOUNT = 0.6
_ROOT_TAGS = {"", "html", "body"}
# Minimum length for a paragraph under the headline to count as the lead rather than a byline or date.
_LEAD_CHARS = 100

# Class names of elements that are part of the body text.
_PROSE_NAME = re.compile(
    r"(?<![a-z])(?:(?:block|pull)?quote|caption|code|intro|lead|lede|para(?:graph)?|standfirst)\b"
)
# Headings that start comment or related-article sections, in English, German, French and Spanish.
_APPENDIX_HEADING = re.compile(
    r"[\W\d]*(?:(?:readers?'? |user )?(?:comments?|replies|responses)|leave a (?:comment|reply)"
    r"|(?:more|related)(?: articles| posts| stories)|related|read (?:also|more|next)|you (?:may|might) also like"
    r"|kommentare?|ähnliche artikel|commentaires?|à lire aussi|comentarios?|artículos relacionados)[\W\d]*",
    re.IGNORECASE,
)


class Region(IntEnum):
    FURNITURE = 0
    OUTSIDE = 1
    LIKELY_ARTICLE = 2
    MARKED_ARTICLE = 3


def classify_block_regions(page: Page) -> list[Region]:
    """Return each block's region. If no article is marked up, fall back to the densest prose in the main content."""
    boilerplate = _find_boilerplate(page)
    blocks = [
        block
        for block in page.blocks
        if block.element not in boilerplate and block.link_share < 1
    ]
    prose_lengths = _sum_by_key(
        (block.element, len(block.text) * (1 - block.link_share)) for block in blocks
    )
    headline = _select_headline(page.title, blocks)
    headline_counts = _sum_subtrees(page, Counter([headline] if headline else []))

    article_roots = _find_marked_article(
        page, _sum_subtrees(page, prose_lengths), headline_counts
    )
    article_region, opening_elements = Region.MARKED_ARTICLE, _find_opening_elements(
        blocks, headline
    )
    if not article_roots or article_roots[0].mark == ElementRole.MAIN:
        candidates = _descendants(page, article_roots or page.elements[:1])
        candidate_lengths = Counter(
            {
                element: length
                for element, length in prose_lengths.items()
                if element in candidates
            }
        )
        article_region, article_roots = Region.LIKELY_ARTICLE, _find_densest_containers(
            candidate_lengths, set(map(_find_container, opening_elements))
        )
    article_elements = _descendants(page, article_roots) - _find_inline_boilerplate(
        prose_lengths, article_roots
    )
    if article_roots and article_roots[0].tag in _ROOT_TAGS:
        article_elements = {
            element
            for element in article_elements
            if _find_container(element).tag != "div"
        }
    if not article_elements.isdisjoint(opening_elements):
        article_elements.update(
            [headline],
            (
                element
                for element in opening_elements
                if _is_lead(element, headline, prose_lengths[element])
            ),
        )
    return [
        (
            Region.FURNITURE
            if block.element in boilerplate
            else article_region if block.element in article_elements else Region.OUTSIDE
        )
        for block in page.blocks
    ]


def _find_boilerplate(page: Page) -> set[Element]:
    """Return the elements marked as boilerplate or appended to the article, and their descendants.

    An element containing a headline and most of the page's text is treated as a misleadingly named wrapper and
    excluded. Headings in an article header are also excluded, because they are article content.
    """
    text_lengths = _sum_subtrees(
        page, _sum_by_key((block.element, len(block.text)) for block in page.blocks)
    )
    headlines = [
        block.element for block in _find_headline_candidates(page.title, page.blocks)
    ]
    headline_or_main_counts = _sum_subtrees(
        page,
        Counter(
            [
                *headlines,
                *(element for element in page.elements if element.tag == "main"),
            ]
        ),
    )
    sections = _find_sections(page)

    boilerplate = {
        *_find_appendices(page),
        *_find_nested_articles(page),
        *_find_link_boxes(page),
    }.difference(headline_or_main_counts)
    article_elements = set()
    article_header_elements = set()
    for element in page.elements[1:]:
        parent = element.parent
        if element.mark > ElementRole.NONE or parent in article_elements:
            article_elements.add(element)
        if parent in boilerplate:
            boilerplate.add(element)
        elif (
            parent in article_header_elements
            or element.mark == ElementRole.ARTICLE_HEADER
        ):
            article_header_elements.add(element)
        elif element.mark == ElementRole.HEADER and (
            parent in article_elements or parent in sections
        ):
            article_header_elements.add(element)
        elif element.mark < ElementRole.NONE:
            is_wrapper = (
                headline_or_main_counts[element]
                and 2 * text_lengths[element] > text_lengths[page.elements[0]]
            )
            if element.tag in _NON_WRAPPER_TAGS or not is_wrapper:
                boilerplate.add(element)
    return boilerplate | {
        element for element in article_header_elements if element.tag not in HEADINGS
    }


def _find_sections(page: Page) -> set[Element]:
    """Return sections and parents of long paragraphs, whose headers are local rather than site-wide."""
    paragraphs = (
        block.element
        for block in page.blocks
        if block.element.tag == "p" and len(block.text) >= _LEAD_CHARS
    )
    parents = {
        paragraph.parent
        for paragraph in paragraphs
        if paragraph.parent.tag not in _ROOT_TAGS
    }
    return parents.union(
        element for element in page.elements if element.tag == "section"
    )


def _find_appendices(page: Page) -> Iterator[Element]:
    """Yield headings such as "3 comments" and their following siblings, up to a heading of equal or higher rank."""
    headings = (block for block in page.blocks if block.element.tag in _SUBHEADINGS)
    appendix_headings = {
        block.element for block in headings if _APPENDIX_HEADING.fullmatch(block.text)
    }
    heading_tag_by_parent: dict[Element, str] = {}
    for element in page.elements if appendix_headings else ():
        if element.tag in HEADINGS and element.tag <= heading_tag_by_parent.get(
            element.parent, ""
        ):
            del heading_tag_by_parent[element.parent]
        if element in appendix_headings:
            heading_tag_by_parent.setdefault(element.parent, element.tag)
        if element.parent in heading_tag_by_parent:
            yield element


def _find_nested_articles(page: Page) -> Iterator[Element]:
    """Yield nested articles that follow a paragraph of the outer article, which is how HTML marks up comments."""
    enclosing_articles = {}
    articles_with_paragraphs = set()
    for element in page.elements:
        outer_article = enclosing_articles.get(element.parent)
        enclosing_articles[element] = (
            element
            if element.tag == "article"
            else outer_article if element.mark >= ElementRole.NONE else None
        )
        if element.tag == "p" and outer_article:
            articles_with_paragraphs.add(outer_article)
        elif element.tag == "article" and outer_article in articles_with_paragraphs:
            yield element


def _find_link_boxes(page: Page) -> set[Element]:
    """Return the containers that consist only of a heading and links."""
    heading_containers = {
        block.element.outer
        for block in page.blocks
        if block.element.tag in _SUBHEADINGS
    }
    if not heading_containers:
        return heading_containers
    body_blocks = [block for block in page.blocks if block.element.tag not in HEADINGS]
    block_counts = _sum_subtrees(page, Counter(block.element for block in body_blocks))
    link_block_counts = _sum_subtrees(
        page, Counter(block.element for block in body_blocks if block.link_share == 1)
    )
    return {
        element
        for element in heading_containers
        if link_block_counts[element] == block_counts[element] > 1
    }


def _find_headline_candidates(title: str, blocks: list[Block]) -> list[Block]:
    """Return the ``h1`` blocks and any other headings whose text appears in the page title."""
    headings = (block for block in blocks if block.element.tag in HEADINGS)
    return [
        block for block in headings if block.element.tag == "h1" or block.text in title
    ]


def _select_headline(title: str, blocks: list[Block]) -> Element | None:
    """Return the longest heading from ``_find_headline_candidates``, since a site name is usually shorter."""
    candidates = _find_headline_candidates(title, blocks)
    return (
        max(candidates, key=lambda block: len(block.text)).element
        if candidates
        else None
    )


def _is_lead(element: Element, headline: Element, length: float) -> bool:
    """Return whether an opening element is the article's lead, even if it is outside the article body."""
    is_prose = (element.tag == "p" and length >= _LEAD_CHARS) or bool(
        _PROSE_NAME.search(element.classes)
    )
    return is_prose and element.outer is headline.outer


def _find_opening_elements(
    blocks: list[Block], headline: Element | None
) -> list[Element]:
    """Return the headline and the next two blocks' elements (the first may be a byline), stopping at another ``h1``."""
    elements = list(
        dropwhile(
            lambda element: element is not headline, (block.element for block in blocks)
        )
    )
    return elements[:1] + list(
        takewhile(lambda element: element.tag != "h1", elements[1:3])
    )


def _find_marked_article(
    page: Page, subtree_lengths: Counter[Element], headline_counts: Counter[Element]
) -> list[Element]:
    """Return the element marked as the article, plus same-role siblings if it is marked by attribute rather than tag.

    An article is more specific than the enclosing main content, so it is preferred unless it is only a teaser.
    Attribute-based roles are trusted only for elements with at least a fifth of the page's prose.
    """
    candidates = [
        element
        for element in page.elements
        if element.mark > ElementRole.NONE and subtree_lengths[element]
    ]
    min_length = subtree_lengths[page.elements[0]] / 5
    best = max(
        (
            element
            for element in reversed(candidates)
            if element.tag in _LANDMARKS or subtree_lengths[element] >= min_length
        ),
        key=lambda element: subtree_lengths[element]
        * _PREFERENCE_WEIGHT
        ** (element.mark + bool(headline_counts[element]) + (element.tag == "article")),
        default=None,
    )
    if best is None or best.tag in _LANDMARKS:
        return [best] if best else []
    return [
        element
        for element in candidates
        if element.outer is best.outer and element.mark == best.mark
    ]


def _find_densest_containers(
    prose_lengths: Counter[Element], preferred: Collection[Element]
) -> list[Element]:
    """Return the container with the most direct prose, or a group of similar containers and their sibling paragraphs."""
    container_lengths = _sum_by_key(
        (_find_container(element), length) for element, length in prose_lengths.items()
    )
    sibling_groups = defaultdict(list)
    for container in container_lengths:
        sibling_groups[container.outer, container.tag, container.classes].append(
            container
        )

    def score_group(group: list[Element]) -> float:
        discount = (
            1
            if len(group) == 1
            or all(
                prose_lengths[container] == container_lengths[container]
                for container in group
            )
            else _SECTIONS_DISCOUNT
        )
        return (
            discount
            * sum(map(container_lengths.get, group))
            * _PREFERENCE_WEIGHT ** any(container in preferred for container in group)
        )

    best = max(
        [*([container] for container in container_lengths), *sibling_groups.values()],
        key=score_group,
        default=[],
    )
    text_siblings = (
        element
        for element in prose_lengths
        if element.tag in _TEXT_TAGS and _find_container(element) is best[0].outer
    )
    return [*best, *text_siblings] if len(best) > 1 else best


def _find_inline_boilerplate(
    prose_lengths: Counter[Element], article_roots: Collection[Element]
) -> set[Element]:
    """Return likely labels and adverts: divs with direct text whose class accounts for under a fifth of the prose."""
    length_by_class = _sum_by_key(
        (element.classes, length)
        for element, length in prose_lengths.items()
        if element.tag == "div"
    )
    min_length = prose_lengths.total() / 5
    boilerplate_classes = {
        name
        for name, length in length_by_class.items()
        if name and length < min_length and not _PROSE_NAME.search(name)
    }
    return {
        element
        for element in prose_lengths
        if element.tag == "div" and element.classes in boilerplate_classes
    }.difference(article_roots)


def _find_container(element: Element) -> Element:
    """Return the container that encloses a paragraph, heading, list item or quotation."""
    for _ in range(4):
        if element.tag not in _TEXT_TAGS and not _PROSE_NAME.search(element.classes):
            break
        element = element.outer
    return element


def _descendants(page: Page, roots: Iterable[Element]) -> set[Element]:
    descendants = set(roots)
    for element in page.elements:
        if element.parent in descendants:
            descendants.add(element)
    return descendants


def _sum_by_key(pairs: Iterable[tuple[object, float]]) -> Counter:
    sums = Counter()
    for key, value in pairs:
        sums[key] += value
    return sums


def _sum_subtrees(page: Page, values: Counter[Element]) -> Counter[Element]:
    sums = values.copy()
    for element in page.elements[:0:-1]:
        if element in sums:
            sums[element.parent] += sums[element]
    return sums
