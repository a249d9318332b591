"""Locate the article and boilerplate regions of a web page from its HTML markup."""

import re
from collections import Counter
from collections.abc import Collection

from touchline.llm.html_blocks import ADVERT_WORDS, HEADINGS, Block, Element

# Tag names and class, id or role keywords that indicate article content or boilerplate.
_ARTICLE_TAGS = frozenset("article main".split())
_ARTICLE_WORDS = frozenset("article content entry main post story".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = ADVERT_WORDS.union(
    """alert alertdialog aside banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies copyright dialog disclaimer discussion foot footer gdpr header legal
    login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo
    recommended related replies reply respond search share sharing side sidebar signup social
    sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Headings that start an appendix, such as a comments or related articles section.
_APPENDIX_HEADING = re.compile(
    r"(?:\d+ |readers?'? )?(?:comments|replies)(?: \(\d+\))?:?|\d+ (?:comment|responses?)"
    r"|leave a (?:comment|reply)|related (?:articles|posts|stories)",
    re.I,
)


def find_boilerplate(elements: list[Element], blocks: list[Block]) -> list[bool]:
    """Flag boilerplate blocks (menus, adverts, comments, etc.) using markup and headings.

    Headings in an article's own header are not treated as boilerplate.
    """
    markers = {
        e: _match_markers(e, _BOILERPLATE_TAGS, _BOILERPLATE_WORDS) for e in elements
    }
    wrappers = _find_page_wrappers(elements, blocks, markers)
    boilerplate, in_article, in_header = set(), set(), set()
    for element in elements:
        parent = element.parent
        if parent not in boilerplate and (
            parent in in_article or _has_article_marker(element)
        ):
            in_article.add(element)
        if parent in in_header or (
            markers[element] == {"header"} and element in in_article
        ):
            in_header.add(element)
        if element.tag in HEADINGS and element in in_header:
            continue
        if parent in boilerplate or (markers[element] and element not in wrappers):
            boilerplate.add(element)
    boilerplate |= _find_appendices(elements, blocks)
    return [block.element in boilerplate for block in blocks]


def assign_block_regions(
    elements: list[Element], blocks: list[Block], in_body: list[bool]
) -> list[str]:
    """Label non-boilerplate blocks as `article`, `beside` (outside it) or `plain` (unknown).

    `in_body` flags the blocks in the container with the most text.
    """
    body_length = sum(
        block.prose_length for block, is_body in zip(blocks, in_body) if is_body
    )
    if article_elements := _find_article_elements(elements, blocks, body_length):
        regions = [
            "article" if block.element in article_elements else "beside"
            for block in blocks
        ]
        start = regions.index("article")
    else:
        regions = ["plain"] * len(blocks)
        start = in_body.index(True) if any(in_body) else 0

    # The title may precede the body container, in which case the article starts at the title.
    title_indices = [
        i for i, block in enumerate(blocks[: start + 1]) if _is_title(block)
    ]
    if title_indices and (title_indices[-1] == start or not blocks[start].is_heading):
        regions[: title_indices[0]] = ["beside"] * title_indices[0]
        regions[title_indices[-1]] = "article"
    return regions


def _match_markers(
    element: Element, tags: frozenset[str], keywords: frozenset[str]
) -> set[str]:
    """Return the tags and keywords that match the element."""
    return ({element.tag} & tags) | (element.words & keywords)


def _has_article_marker(element: Element) -> bool:
    return bool(_match_markers(element, _ARTICLE_TAGS, _ARTICLE_WORDS))


def _is_title(block: Block) -> bool:
    return block.element.box.tag == "h1" and block.link_share < 0.5


def _measure_subtree_prose(
    elements: list[Element], blocks: list[Block], isolated: Collection[Element] = ()
) -> Counter[Element]:
    """Sum prose length per subtree. `isolated` subtrees do not count towards their ancestors."""
    prose_lengths = Counter()
    for block in blocks:
        prose_lengths[block.element] += block.prose_length
    for element in reversed(elements):
        if element in prose_lengths and element not in isolated:
            prose_lengths[element.parent] += prose_lengths[element]
    return prose_lengths


def _find_tag_ancestors(elements: list[Element], tags: Collection[str]) -> set[Element]:
    """Return the elements that have a descendant with one of the given tags."""
    ancestors = set()
    for element in reversed(elements):
        if element.tag in tags or element in ancestors:
            ancestors.add(element.parent)
    return ancestors


def _find_page_wrappers(
    elements: list[Element], blocks: list[Block], markers: dict[Element, set[str]]
) -> set[Element]:
    """Return the elements wrapping the title and body, whose boilerplate markers are ignored."""
    marked = {element for element in elements if markers[element]}
    with_title = _find_tag_ancestors(elements, ("h1", "main"))
    prose_lengths = _measure_subtree_prose(elements, blocks, marked)
    with_article = set()
    for element in reversed(elements):
        if element.tag == "article" and element in with_title:
            with_article.add(element)
        if element in with_article and element not in marked:
            with_article.add(element.parent)

    marked_with_title = (e for e in elements if e in marked and e in with_title)
    candidates = [
        e for e in marked_with_title if e in with_article or "header" not in markers[e]
    ]
    wrapper = max(
        [elements[0], *candidates], key=lambda e: (e in with_article, prose_lengths[e])
    )
    wrappers = set()
    while wrapper:
        wrappers.add(wrapper)
        wrapper = wrapper.parent
    return wrappers


def _find_appendices(elements: list[Element], blocks: list[Block]) -> set[Element]:
    """Return subheadings such as "3 comments" and all later elements within the same parent."""
    headings = (block for block in blocks if block.is_heading and not _is_title(block))
    appendix_starts = {
        b.element.box for b in headings if _APPENDIX_HEADING.fullmatch(b.text)
    }
    appendix_elements, appendix_parents = set(), set()
    for element in elements if appendix_starts else ():
        if element in appendix_starts:
            appendix_parents.add(element.parent)
        if element.parent in appendix_parents or element.parent in appendix_elements:
            appendix_elements.add(element)
    return appendix_elements


def _find_article_elements(
    elements: list[Element], blocks: list[Block], body_length: int
) -> set[Element]:
    """Return the elements of the main article, or an empty set if the markup declares none.

    The preferred root is the longest `<article>` with a title. Fallbacks need at least
    `body_length` of prose and are tried in order: an `<article>`, the innermost element with an
    article marker and a title, then the outermost element with an article marker. Nested articles
    are excluded as comments or teasers, unless the root has no prose without them.
    """
    lengths = _measure_subtree_prose(elements, blocks)
    with_title = _find_tag_ancestors(elements, ("h1",))
    marked = [
        element
        for element in elements
        if lengths[element] and _has_article_marker(element)
    ]
    articles = sorted(
        (e for e in marked if e.tag == "article"), key=lengths.get, reverse=True
    )
    long_enough = [element for element in marked if lengths[element] >= body_length]
    candidates = [
        *(element for element in articles if element in with_title),
        *(element for element in articles if lengths[element] >= body_length),
        *(element for element in reversed(long_enough) if element in with_title),
        *long_enough,
    ]
    if not candidates:
        return set()

    root = candidates[0]
    article_elements = {candidates[0]}
    excluded = set(articles)
    if not _measure_subtree_prose(elements, blocks, excluded)[root]:
        excluded = set()
    for element in elements:
        if element.parent in article_elements and element not in excluded:
            article_elements.add(element)
    return article_elements
