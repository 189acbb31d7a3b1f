"""Extract a page's main text by aligning the page with its site's wrapper (the inferred template)."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from siftline.llm.html_tree import Block, Element
from siftline.llm.wrappers import TEXT_LABEL, WrapperNode, align, expression_of

# Tags, roles and class name tokens that indicate boilerplate.
_HEADER_CUES = frozenset("header masthead banner".split())
_SECONDARY_CONTENT_CUES = frozenset(
    "comment comments reply replies discussion related recommended teaser aside".split()
)
_BOILERPLATE_CUES = (_HEADER_CUES | _SECONDARY_CONTENT_CUES).union(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar footer contentinfo copyright sidebar
    complementary widget ad ads advert adverts advertisement advertising sponsor sponsored promo cookie cookies consent
    notice alert dialog modal popup form search login newsletter subscribe signup share sharing social hidden""".split()
)
# Tokens that mark a header as part of the article, as in "post-header".
_ARTICLE_CUES = frozenset("article post entry story content".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_RECORD_TAGS = ("article", "div", "li", "section")
_TABLE_STRUCTURE_TAGS = frozenset("table tbody tr".split())
_CONTAINER_TAGS = _TABLE_STRUCTURE_TAGS.union(
    "article center div form main section td".split()
)

# Text counts as template if it has the same position on this many pages, or on a quarter of a smaller site's pages.
_MIN_TEMPLATE_PAGES = 20
_MENU_LINK_DENSITY = 0.7
_DOMINANT_WEIGHT_FRACTION = 2 / 3
# Down-weights text in repeated records, such as comments, when locating the article.
_RECORD_WEIGHT = 0.1

# A text block and the tag of its parent element.
TaggedBlock = tuple[Block, str]


class BlockAnnotation(NamedTuple):
    """A block's flags and content weight, derived from the wrapper."""

    constant: bool
    varies: bool
    menu: bool
    in_record: bool
    weight: float


def main_text(page: Element, wrapper: WrapperNode | None) -> str:
    """Return the article's text blocks in page order, separated by blank lines.

    The article is the element whose wrapper slots hold most of the site's non-template text, extended
    back to its title. Template constants and link-heavy slots inside it are dropped, as are repeated
    records after the last paragraph, which are assumed to be user comments.
    """
    expression = expression_of(page)
    wrapper = wrapper or expression
    constants = set(
        _iter_template_constants(
            wrapper, max(2, min(_MIN_TEMPLATE_PAGES, wrapper.pages // 4))
        )
    )
    block_annotations = dict(_read(expression, wrapper, constants, in_record=False))
    page = _remove_boilerplate(
        page,
        block_annotations,
        sum(len(block.text) for block in block_annotations),
        in_article=False,
    )
    weights = {
        block: block_annotations[block].weight for block, _ in _iter_blocks(page)
    }
    if not any(weights.values()):
        weights = {
            block: 0 if block_annotations[block].menu else len(block.text)
            for block in weights
        }
    article = _find_article_element(page, weights)
    blocks = list(_iter_blocks(article))
    if article.tag != "article":
        blocks = _extend_to_title(list(_iter_blocks(page)), blocks, weights)
    blocks = _trim_trailing_records(blocks, block_annotations)

    # Mostly constant text means the pages are duplicates of one article, so it must not be dropped as template.
    is_duplicate = 2 * sum(
        len(block.text) for block, _ in blocks if block_annotations[block].constant
    ) > _count_chars(blocks)

    def is_content(block: Block, tag: str) -> bool:
        if tag == "h1" or (
            article.tag == "article" and (tag == "p" or tag in _HEADING_TAGS)
        ):
            return True
        return not block_annotations[block].menu and (
            is_duplicate or not block_annotations[block].constant
        )

    return "\n\n".join(block.text for block, tag in blocks if is_content(block, tag))


def _iter_template_constants(node: WrapperNode, min_pages: int) -> Iterator[int]:
    if node.pages >= min_pages:
        yield from node.constants()
        for child in node.parts:
            yield from _iter_template_constants(child, min_pages)


def _read(
    node: WrapperNode, slot: WrapperNode, constants: set[int], in_record: bool
) -> Iterator[tuple[Block, BlockAnnotation]]:
    """Annotate a page node's blocks by aligning it with its wrapper slot. An unmatched node is used as its own slot."""
    if node.label == TEXT_LABEL:
        is_menu = slot.link_chars >= _MENU_LINK_DENSITY * slot.chars
        weight = (
            slot.chars
            / slot.pages
            / len(node.blocks)
            * (_RECORD_WEIGHT if in_record else 1)
        )
        for block in node.blocks:
            is_constant = block.checksum in constants
            varies = not slot.is_constant(block.checksum)
            yield block, BlockAnnotation(
                is_constant,
                varies,
                is_menu,
                in_record,
                0 if is_menu or is_constant else weight,
            )
        return
    if (
        len(node.parts) == len(slot.parts) == 1
        and node.parts[0].label == slot.parts[0].label == TEXT_LABEL
    ):
        yield from _read(node.parts[0], slot.parts[0], constants, in_record)
        return
    pairs = [
        (part, counterpart or part)
        for part, counterpart in align(node.parts, slot.parts)
        if part
    ]
    shapes = [(part.label, *(child.label for child in part.parts)) for _, part in pairs]
    shape_counts = Counter(shapes)
    for (part, counterpart), shape in zip(pairs, shapes, strict=True):
        is_record = (counterpart.repeated or shape_counts[shape] > 1) and _has_fields(
            *shape
        )
        yield from _read(part, counterpart, constants, in_record or is_record)


def _has_fields(label: str, *child_labels: str) -> bool:
    """Return whether a node looks like a record: mixed children, not starting with a section heading or plain paragraph."""
    return (
        len(set(child_labels)) > 1
        and label.startswith(_RECORD_TAGS)
        and not re.match(r"h[123]|p$|\(", child_labels[0])
    )


def _iter_blocks(element: Element) -> Iterator[TaggedBlock]:
    for child in element.children:
        if isinstance(child, Block):
            yield child, element.tag
        else:
            yield from _iter_blocks(child)


def _child_elements(element: Element) -> list[Element]:
    return [child for child in element.children if isinstance(child, Element)]


def _iter_elements(element: Element) -> Iterator[Element]:
    yield element
    for child in _child_elements(element):
        yield from _iter_elements(child)


def _count_chars(blocks: Iterable[TaggedBlock]) -> int:
    return sum(len(block.text) for block, _ in blocks)


def _remove_boilerplate(
    element: Element,
    block_annotations: dict[Block, BlockAnnotation],
    page_chars: int,
    in_article: bool,
) -> Element:
    in_article = in_article or element.tag in ("article", "main")
    children = [
        (
            child
            if isinstance(child, Block)
            else _remove_boilerplate(child, block_annotations, page_chars, in_article)
        )
        for child in element.children
        if isinstance(child, Block)
        or not _is_boilerplate(child, block_annotations, page_chars, in_article)
    ]
    return Element(element.tag, element.label, element.cues, children)


def _is_boilerplate(
    element: Element,
    block_annotations: dict[Block, BlockAnnotation],
    page_chars: int,
    in_article: bool,
) -> bool:
    """Return whether an element has boilerplate cues and is neither the article's header nor its container."""
    cues = element.cues & _BOILERPLATE_CUES
    if not cues:
        return False
    blocks = list(_iter_blocks(element))
    tags = {node.tag for node in _iter_elements(element)}
    has_page_title = any(
        tag == "h1" and block_annotations[block].varies for block, tag in blocks
    )
    if has_page_title or ("h1" in tags and element.tag in ("article", "main")):
        return False
    if (
        cues <= _HEADER_CUES
        and tags & _HEADING_TAGS
        and (in_article or element.cues & _ARTICLE_CUES)
    ):
        return False
    landmarks = (
        {"main", "h1"} if cues & _SECONDARY_CONTENT_CUES else {"main", "h1", "article"}
    )
    return 2 * _count_chars(blocks) <= page_chars or not tags & landmarks


def _find_article_element(page: Element, weights: dict[Block, float]) -> Element:
    """Return the best-scoring ``article`` element, falling back to the innermost container with most of the weight."""

    def total_weight(element: Element) -> float:
        return sum(weights[block] for block, _ in _iter_blocks(element))

    def has_title(element: Element) -> bool:
        return any(tag == "h1" for _, tag in _iter_blocks(element))

    def is_continuation(sibling: Element, best: Element) -> bool:
        return sibling.tag == "p" or (
            sibling.label == best.label and best.label not in ("div", "tr", "td")
        )

    region = max(
        (node for node in _iter_elements(page) if node.tag == "main"),
        key=total_weight,
        default=page,
    )
    if articles := [node for node in _iter_elements(region) if node.tag == "article"]:
        best = max(articles, key=lambda node: (has_title(node), total_weight(node)))
        if has_title(best) or 4 * total_weight(best) >= total_weight(region):
            return best
    selected = region
    while containers := [
        child for child in _child_elements(region) if child.tag in _CONTAINER_TAGS
    ]:
        best = max(containers, key=total_weight)
        has_continuation = any(
            child is not best and is_continuation(child, best) and total_weight(child)
            for child in _child_elements(region)
        )
        if total_weight(best) <= _DOMINANT_WEIGHT_FRACTION * total_weight(region) or (
            has_continuation and not has_title(best)
        ):
            break
        region = best
        # Narrow the selection into a table only if one of its cells turns out to be the article.
        selected = selected if best.tag in _TABLE_STRUCTURE_TAGS else best
    return selected


def _extend_to_title(
    page_blocks: list[TaggedBlock], body: list[TaggedBlock], weights: dict[Block, float]
) -> list[TaggedBlock]:
    """Extend the article body back to the nearest preceding non-template ``h1``."""
    if not body or any(tag == "h1" for _, tag in body):
        return body
    preceding = page_blocks[: page_blocks.index(body[0])]
    title_indices = [
        i for i, (block, tag) in enumerate(preceding) if tag == "h1" and weights[block]
    ]
    return preceding[title_indices[-1] :] + body if title_indices else body


def _trim_trailing_records(
    blocks: list[TaggedBlock], block_annotations: dict[Block, BlockAnnotation]
) -> list[TaggedBlock]:
    """Truncate the article after its last prose block if any records follow it."""
    prose_indices = [
        i
        for i, (block, tag) in enumerate(blocks)
        if block_annotations[block].weight
        and not block_annotations[block].in_record
        and tag not in _HEADING_TAGS
    ]
    end = prose_indices[-1] + 1 if prose_indices else len(blocks)
    return (
        blocks[:end]
        if any(block_annotations[block].in_record for block, _ in blocks[end:])
        else blocks
    )
