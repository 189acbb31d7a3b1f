"""Infer a union-free regular expression from pages that share a template (Crescenzi, Mecca and Merialdo, 2001).

Each page starts as an expression that matches only itself. Two expressions are generalised by aligning
them. A text mismatch produces a slot. On a tag mismatch, adjacent repetitions are collapsed into a
repeated group, and any remaining unmatched nodes become optional.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from itertools import chain
from operator import itemgetter
from typing import NamedTuple

from siftline.llm.html_tree import Block, Element

TEXT_LABEL = "#text"
_MAX_GROUP_LENGTH = 4
# Above this many siblings, only the most frequent are kept. Text in the rest is classified from its own page alone.
_MAX_WIDTH = 100
_MAX_TRACKED_TEXTS = 16


class WrapperNode(NamedTuple):
    """An element, sibling group or text node, with its observed statistics.

    ``texts`` maps the checksums of the most frequent texts to how many of the node's ``pages`` contained
    them. ``blocks`` holds the text blocks of the page being matched.
    """

    label: str
    parts: tuple[WrapperNode, ...] = ()
    optional: bool = False
    repeated: bool = False
    pages: int = 1
    chars: int = 0
    link_chars: int = 0
    texts: dict[int, int] = {}
    blocks: tuple[Block, ...] = ()

    def is_constant(self, text: int) -> bool:
        """Return whether most pages have this text checksum here, so a few outliers do not make it a slot."""
        return 2 * self.texts.get(text, 0) > self.pages

    def constants(self) -> list[int]:
        return [
            checksum for checksum, count in self.texts.items() if 2 * count > self.pages
        ]

    def __str__(self) -> str:
        inner = "".join(map(str, self.parts))
        if self.label == TEXT_LABEL:
            inner = "#constant" if self.constants() else "#slot"
        elif not self.label.startswith("("):
            inner = f"<{self.label}>{inner}</>"
        quantifier = ("", "?", "+", "*")[self.optional + 2 * self.repeated]
        return f"({inner}){quantifier}" if quantifier else inner


def expression_of(node: Element | Block) -> WrapperNode:
    """Build the expression that matches exactly this subtree of a page."""
    if isinstance(node, Element):
        return WrapperNode(node.label, tuple(map(expression_of, node.children)))
    return WrapperNode(
        TEXT_LABEL,
        (),
        False,
        False,
        1,
        len(node.text),
        node.link_chars,
        {node.checksum: 1},
        (node,),
    )


def generalise(first: WrapperNode, second: WrapperNode) -> WrapperNode:
    """Merge two expressions into one that matches the pages of both."""
    parts = [
        generalise(*pair) if all(pair) else _mark_optional(*pair)
        for pair in align(first.parts, second.parts)
    ]
    if len(parts) > _MAX_WIDTH:
        most_frequent = sorted(
            range(len(parts)), key=lambda index: -parts[index].pages
        )[:_MAX_WIDTH]
        parts = [parts[index] for index in sorted(most_frequent)]
    text_counts = second.texts | {
        checksum: count + second.texts.get(checksum, 0)
        for checksum, count in first.texts.items()
    }
    if len(text_counts) > _MAX_TRACKED_TEXTS:
        text_counts = dict(
            sorted(text_counts.items(), key=itemgetter(1), reverse=True)[
                :_MAX_TRACKED_TEXTS
            ]
        )
    totals = (
        first.pages + second.pages,
        first.chars + second.chars,
        first.link_chars + second.link_chars,
        text_counts,
    )
    optional = first.optional or second.optional
    repeated = first.repeated or second.repeated
    return WrapperNode(first.label, tuple(parts), optional, repeated, *totals)


def align(
    first: tuple[WrapperNode, ...], second: tuple[WrapperNode, ...]
) -> Iterator[tuple[WrapperNode | None, WrapperNode | None]]:
    """Align two node sequences, pairing unmatched nodes with None. Repetitions are collapsed on a mismatch."""
    if _labels(first) == _labels(second):
        return zip(first, second, strict=True)
    first = _collapse_repetitions(first, _labels(second))
    second = _collapse_repetitions(second, _labels(first))
    if _labels(first) == _labels(second):
        return zip(first, second, strict=True)
    return _align_with_gaps(_collapse_repetitions(first, _labels(second)), second)


def _align_with_gaps(
    first: tuple[WrapperNode, ...], second: tuple[WrapperNode, ...]
) -> Iterator[tuple[WrapperNode | None, WrapperNode | None]]:
    for opcode, *bounds in SequenceMatcher(
        None, _labels(first), _labels(second)
    ).get_opcodes():
        left_nodes, right_nodes = first[slice(*bounds[:2])], second[slice(*bounds[2:])]
        if opcode == "equal":
            yield from zip(left_nodes, right_nodes, strict=True)
        else:
            yield from ((left, None) for left in left_nodes)
            yield from ((None, right) for right in right_nodes)


def _labels(parts: tuple[WrapperNode, ...]) -> list[str]:
    return [part.label for part in parts]


def _collapse_repetitions(
    parts: tuple[WrapperNode, ...], known_labels: list[str]
) -> tuple[WrapperNode, ...]:
    """Collapse adjacent copies of a node or group into a repeated node. Groups in ``known_labels`` need only one copy."""
    known_groups = {label for label in known_labels if label.startswith("(")}
    for size in range(1, _MAX_GROUP_LENGTH + 1):
        if len(parts) < (size if known_groups else 2 * size):
            break
        labels, collapsed, start = _labels(parts), [], 0
        while start < len(parts):
            pattern, end = labels[start : start + size], start + size
            while labels[end : end + size] == pattern:
                end += size
            group_label = f"({' '.join(pattern)})"
            if end > start + size or (
                1 < size == len(pattern) and group_label in known_groups
            ):
                copies = [
                    parts[index : index + size] for index in range(start, end, size)
                ]
                copies = [
                    (
                        copy[0]
                        if size == 1
                        else WrapperNode(group_label, copy, pages=copy[0].pages)
                    )
                    for copy in copies
                ]
                collapsed.append(_merge_repetitions(copies)._replace(repeated=True))
                start = end
            else:
                collapsed.append(parts[start])
                start += 1
        parts = tuple(collapsed)
    return parts


def _merge_repetitions(copies: Sequence[WrapperNode]) -> WrapperNode:
    """Merge repetitions of a node within the same pages into one expression."""
    if len(copies) == 1:
        return copies[0]
    (
        labels,
        children,
        optional,
        repeated,
        pages,
        chars,
        link_chars,
        text_counts,
        blocks,
    ) = zip(*copies, strict=True)
    child_labels = list(map(_labels, children)) if any(children) else []
    if not child_labels or child_labels.count(child_labels[0]) == len(child_labels):
        parts = tuple(map(_merge_repetitions, zip(*children, strict=True)))
    elif len(copies) > 2:
        return _merge_repetitions(
            [
                _merge_repetitions(copies[: len(copies) // 2]),
                _merge_repetitions(copies[len(copies) // 2 :]),
            ]
        )
    else:
        parts = tuple(
            _merge_repetitions(pair) if all(pair) else _mark_optional(*pair)
            for pair in align(*children)
        )
    merged_counts = {}
    for _, counts in (
        sorted(zip(pages, text_counts, strict=True), key=itemgetter(0))
        if labels[0] == TEXT_LABEL
        else ()
    ):
        merged_counts |= counts
    totals = (
        max(pages),
        sum(chars),
        sum(link_chars),
        merged_counts,
        tuple(chain.from_iterable(blocks)),
    )
    return WrapperNode(labels[0], parts, any(optional), any(repeated), *totals)


def _mark_optional(left: WrapperNode | None, right: WrapperNode | None) -> WrapperNode:
    return (left or right)._replace(optional=True)


def to_json(wrapper: WrapperNode) -> str:
    def serialise(node: WrapperNode) -> list:
        return [
            node.label,
            [serialise(child) for child in node.parts],
            *node[2:-2],
            list(node.texts.items()),
        ]

    return json.dumps(serialise(wrapper), separators=(",", ":"))


def from_json(text: str) -> WrapperNode:
    def deserialise(label: str, parts: list, *fields) -> WrapperNode:
        return WrapperNode(
            label,
            tuple(deserialise(*child) for child in parts),
            *fields[:-1],
            dict(fields[-1]),
        )

    return deserialise(*json.loads(text))
