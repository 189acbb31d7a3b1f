"""Registry of decoders that extract text from raw bytes, keyed by file format."""

from __future__ import annotations

import subprocess
from collections.abc import Callable, Iterable, Sequence

from siftline.sources.office import read_docx, read_pptx
from siftline.sources.pdf import read_pdf

# Takes a file's bytes and returns the text of each page. Raises if decoding fails.
Decoder = Callable[[bytes], list[str]]

FORMATS = ("pdf", "docx", "pptx", "image", "other")

_DECODERS: dict[str, Decoder] = {"pdf": read_pdf, "docx": read_docx, "pptx": read_pptx}


def register_decoder(file_format: str, decoder: Decoder) -> None:
    """Register the decoder that all jobs use for ``file_format``, such as a full PDF library or an OCR engine."""
    if file_format not in FORMATS:
        raise ValueError(
            f"unknown format {file_format!r}; choose from {', '.join(FORMATS)}"
        )
    _DECODERS[file_format] = decoder


def get_decoders(formats: Iterable[str] = FORMATS) -> dict[str, Decoder]:
    """Return the registered decoders for ``formats``, skipping formats without one."""
    return {name: _DECODERS[name] for name in formats if name in _DECODERS}


def make_command_decoder(command: Sequence[str], timeout: float = 300) -> Decoder:
    """Create a decoder that runs an external command on the executors.

    The command must read the file from stdin and write UTF-8 text to stdout, with form feeds between pages.
    """

    def decode(data: bytes) -> list[str]:
        result = subprocess.run(
            command, input=data, capture_output=True, timeout=timeout, check=False
        )
        if result.returncode:
            raise ValueError(
                f"{command[0]} failed: {result.stderr.decode(errors='replace').strip()}"
            )
        return [
            page.strip()
            for page in result.stdout.decode().removesuffix("\f").split("\f")
        ]

    return decode
