"""Extract the text layer from PDFs with single-byte fonts, following ISO 32000-1.

This is the default per-file decoder for :func:`siftline.operators.documents.parse_documents`. It is
deliberately minimal: register a full PDF library as the decoder to handle unsupported files.
"""

from __future__ import annotations

import codecs
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain

import numpy as np

Objects = dict[int, tuple[bytes, bytes]]
Matrix = tuple[float, ...]
Instructions = Iterator[tuple[bytes, bytes]]

# Streams are decompressed in chunks. Instructions within the trailing margin are deferred to the next chunk.
_PIECE_BYTES, _MARGIN_BYTES = 16 << 20, 1 << 20
_MAX_FORM_DEPTH = 8

_IDENTITY = (1.0, 0.0, 0.0, 1.0, 0.0, 0.0)
# WinAnsiEncoding is code page 1252 with every unused code mapped to a bullet.
_WIN_ANSI = (
    bytes(range(256))
    .decode("cp1252", "replace")
    .replace("\ufffd", "•")
    .replace("\x7f", "•")
)
_ESCAPES = {
    b"n": b"\n",
    b"r": b"\r",
    b"t": b"\t",
    b"b": b"\b",
    b"f": b"\f",
    b"\n": b"",
    b"\r": b"",
    b"\r\n": b"",
}

_LITERAL_CHARS = rb"[^\\()]++|\\."
_LITERAL = rb"\((?:%b|\((?:%b|\((?:%b)*+\))*+\))*+\)" % (
    _LITERAL_CHARS,
    _LITERAL_CHARS,
    _LITERAL_CHARS,
)
_STRING = re.compile(_LITERAL + rb"|<[0-9A-Fa-f\s]*>", re.S)
# The frequent ET operator is a no-op here, so it is consumed along with the operands.
_OPERAND = rb"[^A-Za-z'\"(</%]++|ET|/[^\s/\[\]()<>]*+|<<|%[^\r\n]*+|" + _STRING.pattern
_INSTRUCTION = re.compile(
    rb"((?:%b)*+)(BI\s.*?(?:\sEI\b|\Z)|[A-Za-z]+\*?|.|\Z)" % _OPERAND, re.S
)
_OBJECT = re.compile(rb"\b(\d+)\s+\d+\s+obj\b(.*?)(?:(stream\r?\n)|endobj)", re.S)
_ESCAPE = re.compile(rb"\\(?:([0-7]{1,3})|(\r\n|.))", re.S)


def read_pdf(data: bytes) -> list[str]:
    """Return the text of each page in reading order, with one line per text line or table cell."""
    if not data.rstrip(b"\0\t\n\f\r ").endswith(b"%%EOF"):
        raise ValueError("the file is cut off")
    objects, trailers = _parse_objects(data)
    if b"/Encrypt" in trailers:
        raise ValueError("the file is encrypted")
    catalog, _ = objects[_get_references(trailers, b"Root")[-1]]
    return [
        _extract_page_text(instructions)
        for instructions in _iter_pages(objects, _get_references(catalog, b"Pages"))
    ]


def _parse_objects(data: bytes) -> tuple[Objects, bytes]:
    """Return (dictionary, raw stream) pairs keyed by object number, and the concatenated trailers."""
    objects, trailers, position = {}, [], 0
    objects_end = data.rfind(b"endobj") + len(b"endobj")
    while match := _OBJECT.search(data, position, objects_end):
        trailers.append(data[position : match.start()])
        header = match[2]
        stream = b""
        position = match.end()
        if match[3]:
            length_match = re.search(rb"/Length\s+(\d++)(?!\s+\d+\s+R)", header)
            end = data.index(
                b"endstream", position + (int(length_match[1]) if length_match else 0)
            )
            stream, position = data[position:end], end
        objects[int(match[1])] = (header, stream)
        if b"/XRef" in header:
            trailers.append(header)
    trailer = b" ".join([*trailers, data[position:]])
    if b"/Encrypt" not in trailer:
        for header, stream in [obj for obj in objects.values() if b"/ObjStm" in obj[0]]:
            objects.update(
                _parse_object_stream(header, b"".join(_decode_stream(header, stream)))
            )
    return objects, trailer


def _parse_object_stream(header: bytes, body: bytes) -> Objects:
    first_offset = int(re.search(rb"/First\s+(\d+)", header)[1])
    index = [int(number) for number in body[:first_offset].split()]
    starts = [first_offset + offset for offset in index[1::2]]
    return {
        obj_num: (body[start:end], b"")
        for obj_num, start, end in zip(index[::2], starts, [*starts[1:], None])
    }


def _get_references(header: bytes, key: bytes) -> list[int]:
    """Return the object numbers referenced by a dictionary key."""
    return _parse_object_numbers(
        b" ".join(re.findall(rb"/%b\s*(\[[^\]]*|\d+\s+\d+\s+R)" % key, header))
    )


def _parse_object_numbers(references: bytes) -> list[int]:
    return [int(obj_num) for obj_num in re.findall(rb"\b(\d+)\s+\d+\s+R", references)]


def _iter_pages(objects: Objects, roots: list[int]) -> Iterator[Instructions]:
    stack = [(root, b"") for root in reversed(roots)]
    visited = set()
    while stack:
        obj_num, inherited_resources = stack.pop()
        header, _ = objects[obj_num]
        resources = _resolve_resources(objects, header) + inherited_resources
        if b"/Kids" in header:
            if obj_num in visited:
                raise ValueError("the page tree has a loop")
            visited.add(obj_num)
            stack.extend(
                (child, resources)
                for child in reversed(_get_references(header, b"Kids"))
            )
            continue
        content_refs = _get_references(header, b"Contents")
        if len(content_refs) == 1 and objects[content_refs[0]][0].lstrip().startswith(
            b"["
        ):
            content_refs = _parse_object_numbers(objects[content_refs[0]][0])
        yield _expand_content_streams(objects, content_refs, resources)


def _resolve_resources(objects: Objects, header: bytes) -> bytes:
    """Append the referenced resource, font and XObject dictionaries to an object's dictionary."""
    for key in (b"Resources", b"(?:Font|XObject)"):
        header += b"".join(
            objects[obj_num][0] for obj_num in _get_references(header, key)
        )
    return header


def _expand_content_streams(
    objects: Objects, content_refs: list[int], resources: bytes, depth: int = 0
) -> Instructions:
    """Yield content stream instructions, recursively inlining form XObjects."""

    @cache
    def lookup_resource(name: bytes) -> tuple[int | None, bytes]:
        obj_num = next(iter(_get_references(resources, re.escape(name) + rb"\b")), None)
        return obj_num, objects.get(obj_num, (b"", b""))[0]

    chunks = (
        chunk
        for ref in content_refs
        for chunk in chain(_decode_stream(*objects[ref]), [b"\n"])
    )
    for operands, operator in _parse_instructions(chunks):
        yield operands, operator
        if operator not in (b"Tf", b"Do"):
            continue
        obj_num, header = lookup_resource(operands.rpartition(b"/")[2].split()[0])
        if operator == b"Tf" and b"/Type0" in header:
            raise ValueError("composite fonts are not supported")
        if operator == b"Do" and re.search(rb"/Subtype\s*/Form", header):
            if depth == _MAX_FORM_DEPTH:
                raise ValueError("the forms have a loop")
            yield from [
                (b"", b"q"),
                *(
                    (matrix, b"cm")
                    for matrix in re.findall(rb"/Matrix\s*\[([^]]*)", header)
                ),
            ]
            yield from _expand_content_streams(
                objects,
                [obj_num],
                _resolve_resources(objects, header) + resources,
                depth + 1,
            )
            yield b"", b"Q"


def _parse_instructions(chunks: Iterable[bytes]) -> Instructions:
    buffer = b""
    for chunk in chunks:
        buffer = buffer.lstrip() + chunk
        if len(buffer) >= _PIECE_BYTES:
            for match in _INSTRUCTION.finditer(buffer):
                if match.end() > len(buffer) - _MARGIN_BYTES:
                    break
                yield match.groups()
            buffer = buffer[match.start() :]
    yield from _INSTRUCTION.findall(buffer)


def _decode_stream(header: bytes, stream: bytes) -> Iterable[bytes]:
    chunks = [stream]
    for name in re.findall(rb"/(\w+)Decode\b", header):
        if name not in (b"ASCII85", b"Flate"):
            raise ValueError(f"the {name.decode()} filter is not supported")
        chunks = (
            _inflate(b"".join(chunks))
            if name == b"Flate"
            else [_decode_ascii85(b"".join(chunks))]
        )
    return chunks


def _inflate(stream: bytes) -> Iterator[bytes]:
    decompressor = zlib.decompressobj()
    while not decompressor.eof:
        chunk = decompressor.decompress(stream, _PIECE_BYTES)
        stream = decompressor.unconsumed_tail
        if not chunk and not decompressor.eof:
            raise ValueError("a compressed stream is incomplete")
        yield chunk


def _decode_ascii85(stream: bytes) -> bytes:
    """Decode ASCII85 with NumPy, because the standard library decoder would dominate parsing time."""
    digits = (
        b"".join(stream.split())
        .removeprefix(b"<~")
        .partition(b"~")[0]
        .replace(b"z", b"!!!!!")
    )
    padding = -len(digits) % 5
    groups = np.frombuffer(digits + b"u" * padding, np.uint8).reshape(-1, 5) - 33
    return (
        (groups @ 85 ** np.arange(4, -1, -1))
        .astype(">u4")
        .tobytes()[: -padding or None]
    )


def _extract_page_text(instructions: Instructions) -> str:
    """Compute each string's position and return the page text, ordered top to bottom and left to right."""
    lines: list[list] = []
    ctm = _IDENTITY
    ctm_stack = []
    line_matrix = _IDENTITY
    leading = 0.0
    font_size = 10.0
    span = None
    moved = False
    for operands, operator in instructions:
        if operator == b"BT":
            line_matrix, span = _IDENTITY, None
        elif operator in (b"Td", b"TD"):
            tx, ty = _numbers(operands, 2)
            line_matrix = _translate_matrix(line_matrix, tx, ty)
            moved = True
            leading = -ty if operator == b"TD" else leading
        elif operator in (b"Tj", b"TJ", b"T*", b"'", b'"'):
            if operator not in (b"Tj", b"TJ"):
                line_matrix = _translate_matrix(line_matrix, 0.0, -leading)
                moved = True
            text = "".join(map(_decode_string, _STRING.findall(operands)))
            scale, *_, x, y = (
                line_matrix
                if ctm is _IDENTITY
                else _multiply_matrices(line_matrix, ctm)
            )
            # Treat a string that starts well past the estimated end of the previous one as a new table cell.
            if (
                span
                and span[0] == -round(y)
                and x - span[1] <= _estimate_text_width(span[2], font_size * scale)
            ):
                span[2] += " " + text if moved and span[2] else text
            else:
                lines.append(span := [-round(y), x, text])
            moved = False
        elif operator == b"Tm":
            line_matrix, moved = _numbers(operands, 6), True
        elif operator == b"Tf":
            (font_size,) = _numbers(operands, 1)
        elif operator == b"TL":
            (leading,) = _numbers(operands, 1)
        elif operator == b"cm":
            ctm = _multiply_matrices(_numbers(operands, 6), ctm)
        elif operator == b"q":
            ctm_stack.append(ctm)
        elif operator == b"Q" and ctm_stack:
            ctm = ctm_stack.pop()
    lines.sort(key=lambda line: line[:2])
    return "\n".join(text for _, _, text in lines if text.strip())


def _estimate_text_width(text: str, font_size: float) -> float:
    """Estimate the width of a string plus trailing space, erring on the high side."""
    return (0.65 * len(text) + 1) * abs(font_size)


def _numbers(operands: bytes, count: int) -> Matrix:
    return tuple(map(float, operands.split()[-count:]))


def _translate_matrix(matrix: Matrix, tx: float, ty: float) -> Matrix:
    a, b, c, d, e, f = matrix
    return a, b, c, d, tx * a + ty * c + e, tx * b + ty * d + f


def _multiply_matrices(inner: Matrix, outer: Matrix) -> Matrix:
    a, b, c, d, e, f = _translate_matrix(outer, inner[4], inner[5])
    p, q, r, s = inner[:4]
    return p * a + q * c, p * b + q * d, r * a + s * c, r * b + s * d, e, f


def _decode_string(token: bytes) -> str:
    raw = token[1:-1]
    if token.startswith(b"<"):
        digits = b"".join(raw.split()).decode()
        raw = bytes.fromhex(digits + "0" * (len(digits) % 2))
    elif b"\\" in raw:
        raw = _ESCAPE.sub(
            lambda match: (
                bytes([int(match[1], 8) % 256]) if match[1] else _unescape(match[2])
            ),
            raw,
        )
    return codecs.charmap_decode(raw, "strict", _WIN_ANSI)[0]


def _unescape(character: bytes) -> bytes:
    return _ESCAPES.get(character, character)
