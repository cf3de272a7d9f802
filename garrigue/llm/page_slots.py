"""Select a page's article from its slots, the text blocks that are not part of the host's template.

The template identifies static content, but comments, teasers and ads vary between pages just as
the article does. The article is distinguished from them by its markup, and by being the long run
of plain text that most closely follows the headline.
"""

from __future__ import annotations

from collections import Counter
from math import inf, sqrt

from garrigue.llm.page_tokens import BOILERPLATE_TAGS, Block, Element, Page

# Elements that contain paragraphs. The empty name is the document root.
_CONTAINER_TAGS = {"", "article", "body", "div", "main", "section", "td"}
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_PROSE_TAGS = {"p", *_HEADING_TAGS}

# A container's score is the square root of its text length, with these weights for text that recurs
# on other pages, for being an article element, for preceding the headline, and for each competing
# container between it and the headline.
_RECURRING = 0.1
_MARKED = 4.0
_BEFORE_HEADLINE = 0.1
_PER_RIVAL = 0.4
# Minimum text length for a competing container. This excludes short ones such as bylines.
_COMPETING_TEXT_CHARS = 60


def extract_article_blocks(
    page: Page, template: set[int], recurring: set[int]
) -> list[Block]:
    """Return the article's blocks, given the ``template`` tokens and the host's ``recurring`` tokens."""
    blocks = _non_boilerplate_blocks(page)
    slots = {i: block for i, block in blocks.items() if block.token not in template}
    headline_index = _find_headline(slots, page.title)
    containers = _find_article_containers(slots, recurring, headline_index)
    if not containers:
        return []
    span = range(containers[0].first, containers[-1].end)
    article = {
        i: block for i, block in blocks.items() if i in span or i == headline_index
    }
    if containers[0].name != "article":
        article = _drop_link_lists_and_trailing_blocks(
            article, containers, headline_index, template
        )
    return _drop_inline_boilerplate(article, headline_index, template, recurring)


def content_fingerprint(page: Page) -> int:
    """Hash the page's non-boilerplate content into one text token, shared by duplicate pages."""
    return (
        2 * sum(block.token for block in _non_boilerplate_blocks(page).values()) + 1
    ) % 2**63


def _non_boilerplate_blocks(page: Page) -> dict[int, Block]:
    """Return the blocks outside all boilerplate elements, keyed by block index."""
    indices, boilerplate_end = [], 0
    for element in page.furniture:
        if element.first >= boilerplate_end and not _is_wrapper(element, page):
            indices += range(boilerplate_end, element.first)
            boilerplate_end = element.end
    return {
        i: page.blocks[i] for i in (*indices, *range(boilerplate_end, len(page.blocks)))
    }


def _is_wrapper(element: Element, page: Page) -> bool:
    """Check whether apparent boilerplate, e.g. ``class="with-sidebar"``, actually wraps the article."""
    if element.name in BOILERPLATE_TAGS:
        return False
    inner_blocks = page.blocks[element.first : element.end]
    if element.name == "header":
        return len(inner_blocks) == 1 and _matches_title(inner_blocks[0], page.title)
    if not {"h1", "p"} <= {block.element.name for block in inner_blocks}:
        return False
    return 2 * sum(len(block.text) for block in inner_blocks) > sum(
        len(b.text) for b in page.blocks
    )


def _matches_title(block: Block, title: str) -> bool:
    return 2 * len(block.text) > len(title) and block.text in title


def _find_headline(slots: dict[int, Block], title: str) -> int | None:
    """Return the index of the first slot that scores best on heading tag and title match, or None."""

    def score_headline(index: int) -> int:
        tag = slots[index].element.name
        return (
            2 * _matches_title(slots[index], title)
            + (tag in _HEADING_TAGS)
            + (tag == "h1")
        )

    best = max(slots, key=score_headline, default=None)
    return best if best is not None and score_headline(best) >= 2 else None


def _find_article_containers(
    slots: dict[int, Block], recurring: set[int], headline_index: int | None
) -> list[Element]:
    """Return the highest-scoring container and its siblings with the same role, in document order."""
    lengths, article_cache = Counter(), {None: None}
    for index, block in slots.items():
        container = _find_enclosing_article(
            block.element, article_cache
        ) or _find_container(block.element)
        if container.name == "article" or not block.is_link:
            length = 1 if index == headline_index else len(block.text)
            lengths[container] += length * (
                _RECURRING if block.token in recurring else 1
            )
    scores, competing_roles = {}, set()
    for container, length in lengths.items():
        scores[container] = sqrt(length) * (
            _MARKED if container.name == "article" else 1
        )
        if headline_index is None:
            continue
        if (
            container.name == "article"
            and container.first <= headline_index < container.end
        ):
            scores[container] = inf
        elif container.end <= headline_index:
            scores[container] *= _BEFORE_HEADLINE
        else:
            scores[container] *= _PER_RIVAL ** len(competing_roles - {container.role})
            competing_roles |= (
                {container.role} if length >= _COMPETING_TEXT_CHARS else set()
            )
    best = max(scores, key=scores.get, default=None)
    return [
        container
        for container in scores
        if container.role == best.role and container.parent is best.parent
    ]


def _find_enclosing_article(element: Element, cache: dict) -> Element | None:
    """Return the outermost article element at or above ``element``, memoizing results in ``cache``."""
    path = []
    while element not in cache:
        path.append(element)
        element = element.parent
    article = cache[element]
    for element in reversed(path):
        article = cache[element] = article or (
            element if element.name == "article" else None
        )
    return article


def _find_container(element: Element) -> Element:
    """Return the nearest paragraph container. A single-block ``div`` counts as a paragraph."""
    if element.name == "div" and element.end - element.first == 1:
        element = element.parent
    while element.name not in _CONTAINER_TAGS:
        element = element.parent
    return element


def _drop_link_lists_and_trailing_blocks(
    article: dict[int, Block],
    containers: list[Element],
    headline_index: int | None,
    template: set[int],
) -> dict[int, Block]:
    """Drop link lists and truncate at the first template block after the article body."""
    container_set = set(containers)
    last = max(
        i
        for i, block in article.items()
        if _find_container(block.element) in container_set
    )
    end = min(
        (i for i in article if i > last and article[i].token in template), default=inf
    )
    return {
        i: block
        for i, block in article.items()
        if i == headline_index
        or i < end
        and (not block.is_link or block.element.name in _PROSE_TAGS)
    }


def _drop_inline_boilerplate(
    article: dict[int, Block],
    headline_index: int | None,
    template: set[int],
    recurring: set[int],
) -> list[Block]:
    """Drop template blocks, and recurring blocks in a dedicated ``div``, such as ads."""
    content_roles = {
        block.element.role for block in article.values() if block.token not in recurring
    }

    def is_boilerplate(block: Block) -> bool:
        is_recurring_div = (
            block.element.name == "div" and block.element.role not in content_roles
        )
        return block.token in template or is_recurring_div

    content_blocks = [
        block
        for i, block in article.items()
        if i == headline_index or not is_boilerplate(block)
    ]
    # If most blocks would be dropped, the article is one of many near-duplicates, so keep it intact.
    return (
        content_blocks
        if 2 * len(content_blocks) >= len(article)
        else list(article.values())
    )
