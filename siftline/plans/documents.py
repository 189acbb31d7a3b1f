"""One-off batch jobs over the full backlog of uploaded files. Each file is parsed once per job."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    inline,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    struct,
    substring_index,
    trim,
    when,
)

from siftline.functions.fields import validate_names
from siftline.functions.text import map_values_with_default
from siftline.functions.values import file_name, top_folder
from siftline.operators.checkpoints import materialise
from siftline.operators.documents import (
    NO_TEXT_ERROR,
    parse_documents,
    filter_files_needing_ocr,
)
from siftline.operators.enrich import enrich, extract_entities
from siftline.operators.ordering import add_row_numbers_by_group
from siftline.operators.quality import count_expectation_results
from siftline.plans.inputs import read_parsed_pdfs
from siftline.presets.common import DocumentKind
from siftline.presets.verticals import DOCUMENTS, get_document_rules
from siftline.session import get_parallelism
from siftline.sources.decoders import Decoder, get_decoders
from siftline.sources.files import read_folder
from siftline.sources.store import TableStore, save_enriched
from siftline.sources.tables import scan_table

DOCUMENT_ENTITIES = {
    vertical: tuple(kind.entities) for vertical, kind in DOCUMENTS.items()
}


def list_documents(
    spark: SparkSession, data_dir: str, glob: str = "*.pdf"
) -> DataFrame:
    """List uploaded files with their sizes, numbered newest first within each vertical.

    ``data_dir`` is the root of the upload directory tree. Only file metadata is read; no file is opened.
    """
    listing_df = read_folder(spark, data_dir, glob).select(
        "path",
        top_folder("path").alias("vertical"),
        file_name("path").alias("filename"),
        col("length").alias("size_bytes"),
        F.round(col("length") / 1024, 1).alias("size_kb"),
        col("modification_time").alias("modified_at"),
    )
    # Coalesce because Spark plans one task per few dozen files, as if it had to open them.
    # Materialise because a sort would otherwise list the files twice.
    listing_df = materialise(listing_df.coalesce(get_parallelism(spark)))
    return add_row_numbers_by_group(
        listing_df, "vertical", [desc("modified_at"), "path"]
    )


def parsed_documents_table(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Save the text and page count of every uploaded PDF to the ``parsed_documents`` table."""
    return save_enriched(
        TableStore(spark, target), "parsed_documents", read_parsed_pdfs(spark, data_dir)
    ).drop("processed_at")


def parse_mixed_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whitespace-normalised text for each PDF, document and slide deck, or an error if there is none."""
    parsed_df = parse_documents(
        scan_table(spark, data_dir, "document_files").select("path", "content")
    )
    normalised_text = trim(regexp_replace("text", r"(?U)\s+", " ")).alias("parsed_text")
    return parsed_df.select("path", "file_format", normalised_text, "error")


def read_scanned_documents(
    spark: SparkSession, data_dir: str, recogniser: Decoder | None = None
) -> DataFrame:
    """Run OCR only on images and on PDFs without a text layer.

    ``recogniser`` defaults to the decoder registered for "image"; this library does not include one.
    Without a recogniser, the result lists the files awaiting OCR. ``status`` is one of
    recognised, illegible, failed or waiting.
    """
    recogniser = recogniser or get_decoders().get("image")
    files_df = scan_table(spark, data_dir, "document_files").select("path", "content")
    ocr_files_df = filter_files_needing_ocr(files_df)
    parsed_df = parse_documents(
        ocr_files_df, {"pdf": recogniser, "image": recogniser} if recogniser else {}
    )
    ocr_status = (
        when(isnull("error"), "recognised")
        .when(col("error") == NO_TEXT_ERROR, "illegible")
        .otherwise("failed")
    )
    return parsed_df.select(
        "path",
        "file_format",
        (ocr_status if recogniser else lit("waiting")).alias("status"),
        col("text").alias("recognised_text"),
        (col("error") if recogniser else lit("no recogniser is set")).alias("error"),
    )


def save_backlog(
    spark: SparkSession,
    data_dir: str,
    vertical: str,
    target: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Parse and classify one vertical's PDFs, then save the extracted fields and raw text to a table."""
    kind = DOCUMENTS[vertical]
    documents_df = read_parsed_pdfs(spark, data_dir, [vertical]).select(
        "path", "filename", "raw_text", "error"
    )
    if model:
        # Model enrichment reads its input twice, so materialise it to avoid parsing the PDFs again.
        documents_df = materialise(documents_df)
    enriched_df = enrich(
        documents_df, "raw_text", kind.backlog_fields, model=model, skip_wordless=False
    )
    saved_df = save_enriched(TableStore(spark, target), kind.backlog_table, enriched_df)
    return saved_df.select(
        "path", "filename", *(field.name for field in kind.backlog_fields)
    )


def parsed_product_sheets(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Extract and save the terms, category and key benefit of each loan and card product sheet."""
    return save_backlog(spark, data_dir, "fins", target, model)


def parsed_appeals(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Extract and save the facts, credibility and recommended decision for each ban appeal."""
    return save_backlog(spark, data_dir, "gaming", target, model)


def parsed_prospects(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Extract and save the sector, size, funding, fit score and outreach angle for each company profile."""
    return save_backlog(spark, data_dir, "dnb", target, model)


def parsed_surveys(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Extract and save the score, follow-up flag, topic and theme of each satisfaction survey."""
    return save_backlog(spark, data_dir, "telco", target, model)


def parsed_inspection_reports(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Extract and save the failure, cause, batch, downtime and required action for each inspection report."""
    return save_backlog(spark, data_dir, "mfg", target, model)


def _text_for_vertical(vertical: str) -> Column:
    """Return ``raw_text`` for the given vertical and null otherwise, so all verticals share one scan and parse."""
    return when(col("vertical") == vertical, col("raw_text"))


def document_entities(
    spark: SparkSession,
    data_dir: str,
    names: Mapping[str, Sequence[str]] = DOCUMENT_ENTITIES,
) -> DataFrame:
    """Return one row per PDF and entity with its verbatim value. ``names`` maps verticals to entity names."""
    documents_df = read_parsed_pdfs(spark, data_dir, names)
    entity_arrays = []
    for index, (vertical, entities) in enumerate(names.items()):
        rules, output_col = (
            DOCUMENTS[vertical].entities if vertical in DOCUMENTS else None
        ), f"entities_{index}"
        documents_df = extract_entities(
            documents_df, _text_for_vertical(vertical), entities, rules, into=output_col
        )
        entity_structs = [
            struct(lit(name).alias("entity"), col(output_col)[name].alias("value"))
            for name in entities
        ]
        entity_arrays.append(when(col("vertical") == vertical, array(*entity_structs)))
    return documents_df.select("path", inline(coalesce(*entity_arrays)))


def with_layer_fields(
    texts: DataFrame, kinds: Mapping[str, DocumentKind], model: str | None = None
) -> DataFrame:
    """Add typed fields extracted from ``raw_text``, populating only those for each row's ``vertical``."""
    validate_names(
        [field.name for kind in kinds.values() for field in kind.layer_fields],
        "layer fields",
    )
    extract_fields = partial(enrich, model=model, skip_wordless=False)
    if model:
        # Validating model responses for all verticals in one stage would exceed Spark's codegen size limit.
        vertical_dfs = [
            extract_fields(
                texts.filter(col("vertical") == name),
                "raw_text",
                kinds[name].layer_fields,
            )
            for name in kinds
        ]
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), vertical_dfs
        )
    for name, kind in kinds.items():
        texts = extract_fields(texts, _text_for_vertical(name), kind.layer_fields)
    return texts


def expectation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents that pass and fail each vertical's data quality rules, before any are dropped."""
    verticals = list(DOCUMENTS)
    enriched_df = with_layer_fields(
        read_parsed_pdfs(spark, data_dir, verticals), DOCUMENTS
    )
    vertical_by_rule = {
        rule.name: name for name in verticals for rule in DOCUMENTS[name].expectations
    }
    counts_df = count_expectation_results(enriched_df, get_document_rules(DOCUMENTS))
    return counts_df.select(
        map_values_with_default("rule_name", vertical_by_rule).alias("vertical"), "*"
    )


def unreadable_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise parse failures by vertical, format and reason, with file count, total bytes and an example path."""
    parsed_df = parse_documents(
        scan_table(spark, data_dir, "document_files").select(
            "path", "length", "content"
        )
    )
    reason = substring_index("error", ":", 1).alias("reason")
    grouped_failures = parsed_df.filter(isnotnull("error")).groupBy(
        top_folder("path").alias("vertical"), "file_format", reason
    )
    return grouped_failures.agg(
        count("*").alias("file_count"),
        F.sum("length").alias("total_bytes"),
        F.min("path").alias("example_path"),
    )
