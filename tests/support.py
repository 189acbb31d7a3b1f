"""Test data builders and brute-force reference implementations."""

from __future__ import annotations

import base64
import io
import math
import re
import uuid
import zipfile
import zlib
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from siftline.sources.tables import SCHEMAS

BLANK_TEXTS = (None, "", " \t", "?!...", "🙂")


class SourceTables:
    """A source data directory for tests. Each call appends one file to simulate newly arrived data."""

    def __init__(self, folder: Path):
        self.folder, self.dir = folder, str(folder)

    def add(self, table: str, rows: list[dict]) -> str:
        """Append rows to a table as a new Parquet file. Missing columns are set to null."""
        table_dir = self.folder / f"{table}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        temp_file = table_dir / f"_{uuid.uuid4().hex}.parquet"
        pq.write_table(
            pa.Table.from_pylist(
                rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
            ),
            temp_file,
        )
        temp_file.rename(table_dir / temp_file.name[1:])
        return self.dir

    def add_texts(self, table: str, column: str, texts, **constants) -> str:
        """Append one row per text, with sequential keys "000", "001" and so on."""
        key_column = SCHEMAS[table].split()[0]
        return self.add(
            table,
            [
                {key_column: f"{i:03}", column: text, **constants}
                for i, text in enumerate(texts)
            ],
        )


def open_tables(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def read_rows_by_key(data_dir: str, table: str) -> dict:
    """Return a source table's rows by key, keeping the latest version for versioned tables."""
    rows = pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    return {
        next(iter(row.values())): row
        for row in sorted(rows, key=lambda row: row.get("created_at", ""))
    }


def collect_by_key(rows: DataFrame, key: str | None = None) -> dict:
    """Collect rows as dictionaries, indexed and sorted by a key that must be unique."""
    records, key = rows.toArrow().to_pylist(), key or rows.columns[0]
    records_by_key = {
        row[key]: row
        for row in sorted(records, key=lambda row: (row[key] is None, row[key]))
    }
    assert len(records_by_key) == len(records), f"{key} repeats"
    return records_by_key


def values(rows: DataFrame, *columns: str) -> list:
    """Collect the values of one column, or tuples of several, sorted by the DataFrame's first column."""
    selected = [
        tuple(row[name] for name in columns) for row in collect_by_key(rows).values()
    ]
    return [record[0] for record in selected] if len(columns) == 1 else selected


def _normalise_rows(rows) -> list[tuple]:
    def normalise_value(value):
        if isinstance(value, float):
            return f"{value + 0.0:.10g}"
        return value.timestamp() if isinstance(value, datetime) else value

    return sorted((tuple(map(normalise_value, row)) for row in rows), key=repr)


def assert_same_rows(actual_df: DataFrame, expected) -> None:
    assert _normalise_rows(actual_df.collect()) == _normalise_rows(expected)


def assert_matches_sql(
    actual_df: DataFrame, connection: duckdb.DuckDBPyConnection, query: str
) -> None:
    expected = connection.sql(query)
    assert actual_df.columns == expected.columns
    assert_same_rows(actual_df, expected.fetchall())


def physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def words(text: str | None) -> set[str]:
    return set(re.findall(r"[^\W_]+", (text or "").lower()))


def trigrams(text: str | None) -> set[str]:
    padded = " " + " ".join(re.findall(r"[^\W_]+", (text or "").lower())) + " "
    return {padded[i : i + 3] for i in range(len(padded) - 2)}


def to_lower_alphanumeric(text: str | None) -> str:
    return "".join(re.findall(r"[^\W_]", (text or "").lower()))


def squared_cosine(left: set, right: set) -> Fraction:
    return Fraction(len(left & right) ** 2, len(left) * len(right) or 1)


def cosine(left: set, right: set) -> float:
    return len(left & right) / math.sqrt(len(left) * len(right) or 1)


def rank_matches(text: str | None, catalog: dict, tokenise) -> list[tuple]:
    """Return (key, score) for every catalog entry, sorted by descending cosine similarity and then by key."""
    query_tokens = tokenise(text)
    catalog_tokens = {key: tokenise(entry) for key, entry in catalog.items()}
    ranked_keys = sorted(
        catalog_tokens,
        key=lambda key: (-squared_cosine(query_tokens, catalog_tokens[key]), key),
    )
    return [(key, cosine(query_tokens, catalog_tokens[key])) for key in ranked_keys]


def round_half_up(number: float, scale: int) -> float:
    return float(
        Decimal(repr(round(number, 10))).quantize(Decimal(10) ** -scale, ROUND_HALF_UP)
    )


def parse_iso_date(text: str | None) -> date | None:
    try:
        return (
            date.fromisoformat(text)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", text or "")
            else None
        )
    except ValueError:
        return None


def first(pattern: str, text: str | None, after: str | None = None) -> str | None:
    """Return the first case-insensitive match, or its capture group, with whitespace trimmed.

    If ``after`` is given, search only the text following its first whole-word match.
    """
    if after:
        text = "".join(re.split(rf"(?i)\b(?:{after})\b", text or "", maxsplit=1)[1:])
    match = re.search(pattern, text or "", re.IGNORECASE)
    return (match[match.lastindex or 0].strip() or None) if match else None


def agreement(pairs) -> float:
    """Return the fraction of pairs with equal values, ignoring pairs that contain a null."""
    matches = [
        left == right for left, right in pairs if left is not None and right is not None
    ]
    return sum(matches) / len(matches)


def make_upload_row(path: str, content: bytes, day: int = 1) -> dict:
    """Build an upload listing row with a modification time on the given day of March 2025."""
    modified_at = datetime(2025, 3, day, tzinfo=UTC)
    return {
        "path": path,
        "modification_time": modified_at,
        "length": len(content),
        "content": content,
    }


def page(*lines: str | tuple[str, ...]) -> bytes:
    """Build a PDF content stream that renders each string as a line and each tuple as a table row."""
    text_objects = []
    for row, line in enumerate(lines):
        for column, cell in enumerate([line] if isinstance(line, str) else line):
            text = re.sub(
                rb"[\\()\x80-\xff]",
                lambda match: b"\\%03o" % match[0][0],
                cell.encode("cp1252"),
            )
            text_objects.append(
                b"BT /F1 10 Tf %d %d Td (%b) Tj ET"
                % (72 + 200 * column, 720 - 14 * row, text)
            )
    return b"\n".join(text_objects)


def pdf(*pages: bytes, filters: tuple[str, ...] = (), trailer: bytes = b"") -> bytes:
    """Build a minimal PDF with its page objects stored in reverse order."""
    encoders = {
        "Flate": zlib.compress,
        "ASCII85": lambda data: base64.a85encode(data, wrapcol=60) + b"~>",
    }
    object_ids = [3 + 2 * i for i in reversed(range(len(pages)))]
    objects = {1: b"<< /Type /Catalog /Pages 2 0 R >>"}
    objects[2] = b"<< /Type /Pages /Kids [%b] >>" % b" ".join(
        b"%d 0 R" % object_id for object_id in object_ids
    )
    for object_id, stream in zip(object_ids, pages):
        for name in reversed(filters):
            stream = encoders[name](stream)
        filter_names = " ".join(f"/{name}Decode" for name in filters).encode()
        objects[object_id] = b"<< /Type /Page /Parent 2 0 R /Contents %d 0 R >>" % (
            object_id + 1
        )
        objects[object_id + 1] = (
            b"<< /Length %d /Filter [%b] >>\nstream\n%b\nendstream"
            % (len(stream), filter_names, stream)
        )
    body = b"".join(
        b"%d 0 obj\n%b\nendobj\n" % entry for entry in sorted(objects.items())
    )
    return (
        b"%PDF-1.4\n" + body + b"trailer\n<< /Root 1 0 R " + trailer + b" >>\n%%EOF\n"
    )


def make_form_pdf(*lines: str | tuple[str, ...]) -> bytes:
    """Build a single-page PDF."""
    return pdf(page(*lines))


def make_zip(parts: dict[str, str]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()
