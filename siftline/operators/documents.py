"""Text extraction from a DataFrame of files. Unreadable files produce error rows instead of failing the job."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.types import StructType

from siftline.sources.decoders import Decoder, get_decoders
from siftline.sources.office import DOCUMENT_PART, PRESENTATION_PART

NO_TEXT_ERROR = "the file shows no text"

# Magic bytes for PNG, JPEG and both byte orders of TIFF.
_IMAGE_SIGNATURES = ("89504E470D0A1A0A", "FFD8FF", "49492A00", "4D4D002A")
_PARSE_RESULT_TYPE = pa.struct(
    [("text", pa.string()), ("page_count", pa.int32()), ("error", pa.string())]
)


class ParseResult(NamedTuple):
    """A file's extracted text and page count, or an error message."""

    text: str | None = None
    page_count: int | None = None
    error: str | None = None


def file_format_sql(content_col: str = "content") -> str:
    """Build a SQL expression that detects a file's format from its bytes: pdf, docx, pptx, image or other."""
    header_hex = f"hex(substring({content_col}, 1, 8))"
    is_zip = f"startswith({header_hex}, '504B0304')"
    return f"""CASE
        WHEN startswith({header_hex}, hex('%PDF-')) THEN 'pdf'
        WHEN {is_zip} AND contains({content_col}, binary('{DOCUMENT_PART}')) THEN 'docx'
        WHEN {is_zip} AND contains({content_col}, binary('{PRESENTATION_PART}')) THEN 'pptx'
        WHEN {header_hex} RLIKE '^({"|".join(_IMAGE_SIGNATURES)})' THEN 'image'
        ELSE 'other' END"""


def file_format(content_col: str = "content") -> Column:
    """Return :func:`file_format_sql` as a Column."""
    return expr(file_format_sql(content_col))


def decode_file(
    decoders: Mapping[str, Decoder], file_format: str, data: bytes | None
) -> ParseResult:
    """Decode one file, returning any failure as an error message instead of raising."""
    if not data:
        return ParseResult(error="the file is empty")
    if file_format not in decoders:
        return ParseResult(error=f"no decoder for the format '{file_format}'")
    try:
        pages = decoders[file_format](data)
        text = "\n".join(page for page in pages if page)
    except Exception as error:
        return ParseResult(
            error=(
                str(error)
                if type(error) is ValueError
                else f"the file is damaged: {error!r}"
            )
        )
    return (
        ParseResult(text, len(pages))
        if text.strip()
        else ParseResult(error=NO_TEXT_ERROR)
    )


def parse_documents(
    files: DataFrame, decoders: Mapping[str, Decoder] | None = None
) -> DataFrame:
    """Replace ``content`` with ``file_format``, ``text``, ``page_count`` and ``error``.

    Each file is decoded once, in the task that scanned it, and its bytes are not passed downstream.
    Supports streaming DataFrames. ``decoders`` defaults to the registered decoders.
    """
    decoders = get_decoders() if decoders is None else dict(decoders)
    with_format = files.withColumn("file_format", file_format())
    result_schema = StructType.fromDDL("text STRING, page_count INT, error STRING")

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs = zip(batch["file_format"].to_pylist(), batch["content"])
            parsed = pa.array(
                [decode_file(decoders, fmt, data.as_py()) for fmt, data in inputs],
                _PARSE_RESULT_TYPE,
            )
            metadata = batch.drop_columns("content")
            yield pa.record_batch(
                [*metadata.columns, *parsed.flatten()],
                [*metadata.schema.names, *ParseResult._fields],
            )

    return with_format.mapInArrow(
        parse_batches, StructType([*with_format.drop("content").schema, *result_schema])
    )


def parse_pdfs(files: DataFrame) -> DataFrame:
    """Run :func:`parse_documents` with only the PDF decoder. Other formats produce error rows."""
    return parse_documents(files, get_decoders(["pdf"]))


def filter_files_needing_ocr(files: DataFrame) -> DataFrame:
    """Return the files that need OCR: images, and valid PDFs with no extractable text."""
    pdf_decoders = get_decoders(["pdf"])

    @arrow_udf("boolean")
    def needs_ocr(formats: pa.Array, contents: pa.Array) -> pa.Array:
        inputs = zip(formats.to_pylist(), contents)
        mask = [
            fmt == "image"
            or decode_file(pdf_decoders, fmt, data.as_py()).error == NO_TEXT_ERROR
            for fmt, data in inputs
        ]
        return pa.array(mask, pa.bool_())

    # Mark the UDF nondeterministic so the optimiser does not push the filter below a repartition.
    return files.filter(needs_ocr.asNondeterministic()(file_format(), "content"))
