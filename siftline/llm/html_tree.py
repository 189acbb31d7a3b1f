"""Tokenise possibly malformed HTML and parse it into a tree of block-level elements."""

from __future__ import annotations

import html
import re
import zlib
from dataclasses import dataclass, field
from itertools import batched

# Block-level tags start a new text block. All other tags are treated as inline.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th
    thead tr ul""".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead"},
}
_MAX_DEPTH = 60

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (?P<raw>script|style|textarea|title)(?=[\s>]).*?(?:</(?P=raw)\s*>|\Z)
           | (?P<unseen>audio|button|canvas|iframe|noscript|object|select|svg|template|video)(?=[\s>])
             (?:(?!<(?P=unseen)[\s>]).)*?</(?P=unseen)\s*>
           | (?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
           | [!?][^>]*>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")


@dataclass(eq=False)
class Block:
    """The text between block-level tags, with entities decoded and whitespace collapsed."""

    text: str
    link_chars: int
    checksum: int


@dataclass(eq=False)
class Element:
    """A block-level element. ``label`` matches it across pages of a template; ``cues`` holds descriptive keywords."""

    tag: str
    label: str
    cues: frozenset[str]
    children: list[Element | Block] = field(default_factory=list)


def parse_page(page: str) -> Element:
    """Parse a page into block elements and text, dropping scripts, styles, comments and embedded objects.

    Unclosed elements are closed with their parent, and unmatched end tags only end the current text block.
    Text nested beyond ``_MAX_DEPTH`` is attached to the deepest retained element.
    """
    stack = [Element("body", "body", frozenset())]
    text_parts, link_chars, in_link, after_break = [], 0, False, False

    def flush_block() -> None:
        nonlocal link_chars
        if text := _collapse_whitespace("".join(text_parts)):
            stack[-1].children.append(
                Block(text, min(link_chars, len(text)), zlib.crc32(text.encode()))
            )
        text_parts.clear()
        link_chars = 0

    *tokens, trailing_text = _MARKUP.split(page)
    for text, _, _, is_end_tag, tag, attributes in batched(tokens, 1 + _MARKUP.groups):
        if text:
            text_parts.append(text := _decode_entities(text))
            link_chars += in_link * len(text)
            after_break = after_break and text.isspace()
        tag = tag and tag.lower()
        if tag in _BLOCK_TAGS:
            if text_parts:
                flush_block()
            if is_end_tag:
                in_link = False
                _close_element(stack, tag)
            else:
                _open_element(stack, tag, attributes)
        elif tag == "a":
            in_link = not is_end_tag and "href" in attributes.lower()
        elif tag == "br":
            text_parts.append(" ")
            if after_break:
                flush_block()
            after_break = True
    text_parts.append(_decode_entities(trailing_text))
    flush_block()
    return stack[0]


def _collapse_whitespace(text: str) -> str:
    """Trim and collapse whitespace, skipping the slower split in the common case of single spaces only."""
    return (
        text.strip()
        if text.isprintable() and "  " not in text
        else " ".join(text.split())
    )


def _decode_entities(text: str) -> str:
    # Replace huge numeric references first: they are not valid code points and can exceed Python's int digit limit.
    return (
        html.unescape(re.sub(r"&#\d{100,};?", "\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )


def _open_element(stack: list[Element], tag: str, attributes: str) -> None:
    while stack[-1].tag == "p" or stack[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
        stack.pop()
    if tag != "hr" and len(stack) < _MAX_DEPTH:
        element = Element(tag, *_label_and_cues(tag, attributes))
        stack[-1].children.append(element)
        stack.append(element)


def _close_element(stack: list[Element], tag: str) -> None:
    for depth in range(len(stack) - 1, 0, -1):
        if stack[depth].tag == tag:
            del stack[depth:]
            return


def _label_and_cues(tag: str, attributes: str) -> tuple[str, frozenset[str]]:
    if not attributes:
        return tag, frozenset((tag,))
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(attrs.get(name, "") for name in ("class", "id", "role")).split()
    # Skip names such as "has-sidebar" or "tag-social", which do not describe the element itself.
    cue_names = [
        name
        for name in names
        if not re.search(r"(?:^|[-_])(?:has|with|no|tag|category)[-_]", name)
    ]
    cues = {
        tag,
        *(
            word.lower()
            for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", " ".join(cue_names))
        ),
    }
    if "hidden" in attrs or re.search(r"display\s*:\s*none", attrs.get("style", "")):
        cues.add("hidden")
    return f"{tag}.{re.sub(r'[^A-Za-z]', '', names[0])}" if names else tag, frozenset(
        cues
    )
