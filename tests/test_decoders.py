"""Test the default file decoders. All files are synthetic, and some are deliberately corrupted."""

from __future__ import annotations

import sys
import zlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from siftline.operators.documents import NO_TEXT_ERROR, decode_file
from siftline.sources.decoders import make_command_decoder, get_decoders
from siftline.sources.office import read_docx, read_pptx
from siftline.sources.pdf import read_pdf
from tests.support import make_form_pdf, make_zip, page, pdf

lines = st.text("abcXYZ 019()\\%<>[]/•–éß€", min_size=1).filter(str.strip)
encodings = st.sampled_from([(), ("Flate",), ("ASCII85",), ("ASCII85", "Flate")])


@given(st.lists(st.lists(lines, max_size=4), min_size=1, max_size=3), encodings)
def test_pdf_text_round_trips(pages, filters):
    assert read_pdf(
        pdf(*(page(*page_lines) for page_lines in pages), filters=filters)
    ) == ["\n".join(page_lines) for page_lines in pages]


@pytest.mark.parametrize(
    ("content", "text"),
    [
        (b"BT 72 700 Td [(Ke) -30 (rn) 15 <6564>] TJ ET", "Kerned"),
        (b"BT 72 700 Td (a \\(b\\) (c) \\225) Tj ET", "a (b) (c) •"),
        (
            b"BT 300 700 Td (right) Tj ET BT 72 600 Td (below) Tj ET BT 72 700 Td (left) Tj ET",
            "left\nright\nbelow",
        ),
        (
            b"BT 14 TL 1 0 0 1 72 700 Tm (one) Tj T* (two) Tj (three) ' ET",
            "one\ntwo\nthree",
        ),
        (
            b"BT 0 9 Td (second) Tj ET q 1 0 0 1 0 500 cm BT 0 0 Td (first) Tj ET Q",
            "first\nsecond",
        ),
        (
            b"BT /F1 10 Tf 72 700 Td (Severity) Tj 150 0 Td (Critical) Tj ET",
            "Severity\nCritical",
        ),
        (b"BT /F1 10 Tf 72 700 Td (Two) Tj 22 0 Td (words) Tj ET", "Two words"),
    ],
)
def test_pdf_text_matches_rendered_layout(content, text):
    assert read_pdf(pdf(content)) == [text]


def make_pdf_with_resources(content: bytes, resources: bytes, *objects: bytes) -> bytes:
    """Build a PDF whose page inherits resources that reference extra objects, numbered from 20."""
    extra_objects = b"".join(
        b"%d 0 obj\n%b\nendobj\n" % entry for entry in enumerate(objects, 20)
    )
    return (
        pdf(content)
        .replace(b"/Kids", b"/Resources << %b >> /Kids" % resources)
        .replace(b"trailer", extra_objects + b"trailer")
    )


def test_reads_form_xobject_text_at_rendered_position():
    form_template = (
        b"<< /Subtype /Form /Matrix [1 0 0 1 0 -100] >>\nstream\n%b\nendstream"
    )
    resources = b"/XObject << /Fm1 20 0 R /Fm10 21 0 R >>"
    pdf_bytes = make_pdf_with_resources(
        b"/Fm1 Do " + page("heading"),
        resources,
        form_template % page("inside"),
        form_template % b"/Fm10 Do",
    )
    assert read_pdf(pdf_bytes) == ["heading\ninside"]
    with pytest.raises(ValueError, match="loop"):
        read_pdf(pdf_bytes.replace(b"/Fm1 Do ", b"/Fm10 Do "))


def test_composite_font_raises_only_when_used():
    pdf_bytes = make_pdf_with_resources(
        page("plain"),
        b"/Font << /F1 20 0 R /F2 21 0 R >>",
        b"<< >>",
        b"<< /Subtype /Type0 >>",
    )
    assert read_pdf(pdf_bytes) == ["plain"]
    with pytest.raises(ValueError, match="composite"):
        read_pdf(pdf_bytes.replace(b"/F1 10 Tf", b"/F2 10 Tf"))


def test_decodes_very_large_files():
    padding = " " * (260 << 20)
    content = page("first") + padding.encode() + page("", "last")
    assert read_pdf(pdf(content, filters=("Flate",))) == ["first\nlast"]
    body = f"<document><p><t>first</t></p>{padding}<p><t>last</t></p></document>"
    assert read_docx(make_zip({"word/document.xml": body})) == ["first\nlast"]


def test_parses_pdf_instructions_split_across_chunks(monkeypatch):
    page_lines = [f"line (number) {i}" for i in range(200)]
    monkeypatch.setattr("siftline.sources.pdf._MARGIN_BYTES", 60)
    for chunk_size in range(100, 160):
        monkeypatch.setattr("siftline.sources.pdf._PIECE_BYTES", chunk_size)
        assert read_pdf(pdf(page(*page_lines), filters=("Flate",))) == [
            "\n".join(page_lines)
        ]


def test_decodes_ascii85_zero_byte_shorthand():
    assert read_pdf(
        pdf(b"%" + b"\0" * 12 + b"\n" + page("text"), filters=("ASCII85",))
    ) == ["text"]


def test_reads_pdf_object_streams():
    catalog = b"<< /Pages 2 0 R >>"
    page_tree = b"<< /Kids [3 0 R] >>"
    index = b"1 0 2 %d " % len(catalog)
    compressed = zlib.compress(index + catalog + page_tree)
    header = b"<< /Type /ObjStm /First %d /Length %d /Filter /FlateDecode >>" % (
        len(index),
        len(compressed),
    )
    remainder = make_form_pdf("packed").partition(b"3 0 obj")[2]
    pdf_bytes = (
        b"%PDF-1.5\n9 0 obj"
        + header
        + b"stream\n"
        + compressed
        + b"\nendstream endobj\n3 0 obj"
        + remainder
    )
    assert read_pdf(pdf_bytes) == ["packed"]


@pytest.mark.parametrize(
    ("data", "reason"),
    [
        (b"", "empty"),
        (make_form_pdf("text")[:-8], "cut off"),
        (pdf(page("text"), trailer=b"/Encrypt 9 0 R"), "encrypted"),
        (pdf(b"q /Im1 Do Q"), NO_TEXT_ERROR),
        (make_form_pdf("text").replace(b"[3 0 R]", b"[2 0 R]"), "loop"),
        (make_form_pdf("text").replace(b"/Root", b"/Rot"), "damaged"),
    ],
    ids=["empty", "cut off", "encrypted", "picture", "loop", "no root"],
)
def test_unreadable_pdf_returns_error(data, reason):
    text, page_count, error = decode_file(get_decoders(), "pdf", data)
    assert text is None and page_count is None and reason in error


@given(st.integers(0, 400), st.binary(max_size=20))
def test_corrupted_pdf_returns_either_text_or_error(offset, noise):
    pdf_bytes = pdf(page("some", ("table", "cells")), filters=("Flate",))
    parsed = decode_file(
        get_decoders(), "pdf", pdf_bytes[:offset] + noise + pdf_bytes[offset + 5 :]
    )
    assert (parsed.text is None) != (parsed.error is None)


def test_docx_concatenates_runs_and_separates_table_cells():
    cells = "".join(
        f"<tc><p><r><t>{text}</t></r></p></tc>" for text in ("A &amp; B", "C")
    )
    body = f'<document xmlns="urn:w"><p><r><t>Hel</t></r><r><t>lo</t></r></p><tbl><tr>{cells}</tr></tbl></document>'
    assert read_docx(make_zip({"word/document.xml": body})) == ["Hello\nA & B\nC"]


def test_reads_pptx_slides_in_presentation_order():
    relationships = "".join(
        f'<Relationship Id="r{number}" Target="slides/slide{number}.xml"/>'
        for number in (1, 2)
    )
    slide_order = (
        '<sldIdLst><sldId id="7" r:id="r2"/><sldId id="8" r:id="r1"/></sldIdLst>'
    )
    parts = {
        "ppt/presentation.xml": f'<presentation xmlns:r="urn:r">{slide_order}</presentation>',
        "ppt/_rels/presentation.xml.rels": f"<Relationships>{relationships}</Relationships>",
        "ppt/slides/slide1.xml": "<sld><p><t>closing</t></p></sld>",
        "ppt/slides/slide2.xml": "<sld><p><t>opening</t></p></sld>",
    }
    assert read_pptx(make_zip(parts)) == ["opening", "closing"]


def test_command_decoder_runs_external_program():
    program = "import sys; text = sys.stdin.read(); print(text.upper(), end='') if text else sys.exit('no input')"
    decode = make_command_decoder([sys.executable, "-c", program])
    assert decode(b"one\n\ftwo\n\f") == ["ONE", "TWO"]
    with pytest.raises(ValueError, match="no input"):
        decode(b"")
