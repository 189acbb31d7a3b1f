"""Default decoders for extracting text from Office Open XML files (DOCX and PPTX)."""

from __future__ import annotations

import io
import posixpath
import zipfile
from xml.etree import ElementTree
from xml.parsers import expat

DOCUMENT_PART = "word/document.xml"
PRESENTATION_PART = "ppt/presentation.xml"

# Text to emit at each element's closing tag.
_BREAKS = {"p": "\n", "br": "\n", "cr": "\n", "tab": " ", "noBreakHyphen": "-"}


def read_docx(data: bytes) -> list[str]:
    """Return the document text as a single page, with one line per paragraph or table cell."""
    with zipfile.ZipFile(io.BytesIO(data)) as package:
        return [_extract_part_text(package, DOCUMENT_PART)]


def read_pptx(data: bytes) -> list[str]:
    """Return one page of text per slide, in presentation order."""
    with zipfile.ZipFile(io.BytesIO(data)) as package:
        rels = ElementTree.parse(
            package.open("ppt/_rels/presentation.xml.rels")
        ).getroot()
        parts = {
            rel.get("Id"): posixpath.normpath(posixpath.join("/ppt", rel.get("Target")))
            for rel in rels
        }
        slides = ElementTree.parse(package.open(PRESENTATION_PART)).findall(
            "{*}sldIdLst/{*}sldId"
        )
        slide_rel_ids = [
            value
            for slide in slides
            for name, value in slide.items()
            if name.endswith("}id")
        ]
        return [
            _extract_part_text(package, parts[rel_id].lstrip("/"))
            for rel_id in slide_rel_ids
        ]


def _extract_part_text(package: zipfile.ZipFile, part: str) -> str:
    """Extract a part's text, decompressing and parsing in chunks to avoid loading the full XML into memory."""
    fragments = []
    parser = expat.ParserCreate(namespace_separator="}")

    def handle_start_element(name: str, _: dict) -> None:
        parser.CharacterDataHandler = (
            fragments.append if name.rpartition("}")[2] == "t" else None
        )

    def handle_end_element(name: str) -> None:
        parser.CharacterDataHandler = None
        fragments.extend(_BREAKS.get(name.rpartition("}")[2], ""))

    parser.StartElementHandler, parser.EndElementHandler = (
        handle_start_element,
        handle_end_element,
    )
    with package.open(part) as source:
        while chunk := source.read(1 << 20):
            parser.Parse(chunk)
    parser.Parse(b"", True)
    return "\n".join(
        line.strip() for line in "".join(fragments).split("\n") if line.strip()
    )
