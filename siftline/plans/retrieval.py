"""Search indexes and nearest-neighbour joins for catalogs too large for pairwise comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, isnull, lit

from siftline.functions.fields import Field
from siftline.functions.spaces import TextSpace, VectorSpace
from siftline.functions.text import has_text, normalise, replace_each
from siftline.models.embedders import TITLE_DIMENSIONS, get_embedder
from siftline.operators.cells import assign_cell, train_centroids
from siftline.operators.checkpoints import materialise, measure
from siftline.operators.enrich import enrich
from siftline.operators.joins import lookup_join
from siftline.operators.neighbours import is_valid_vector, knn_join, knn_self_join
from siftline.operators.ordering import get_latest_per_key
from siftline.operators.search import KeywordIndex, VectorIndex, join_hits_to_records
from siftline.operators.verdicts import validate_matches
from siftline.operators.writing import summarize
from siftline.plans.inputs import read_current_prospects, read_parsed_pdfs
from siftline.presets import dnb
from siftline.sources.store import TableStore
from siftline.sources.tables import read_table, scan_table

NOTES_QUERY = "coolant dripping from a cracked hose, slip hazard"
PROSPECT_QUERY = "Skyvault Lakemint warehouse"

NOTES_INDEX = "maintenance_notes"
PROSPECT_INDEX = "prospect_descriptions"


def build_search_index(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    embedder: str = "words",
) -> DataFrame:
    """Build the ``maintenance_notes`` vector index from all maintenance notes and return its entries."""
    logs = read_table(spark, data_dir, "maintenance_logs")
    index = VectorIndex(TableStore(spark, target), NOTES_INDEX).build(
        logs, "log_id", "technician_notes", embedder
    )
    return index.entries().toDF("log_id", "indexed_text", "embedding")


def _get_latest_descriptions(prospect_versions: DataFrame) -> DataFrame:
    descriptions = prospect_versions.select("prospect_id", "description", "created_at")
    return get_latest_per_key(descriptions, ["prospect_id"], ["created_at"]).drop(
        "created_at"
    )


def sync_prospect_index(
    prospect_versions: DataFrame, store: TableStore, embedder: str = "words"
) -> DataFrame:
    """Sync the ``prospect_descriptions`` index with the latest version of each prospect.

    Builds the index if it does not exist. Returns each prospect's sync action and currently indexed text.
    """
    index = VectorIndex(store, PROSPECT_INDEX)
    latest = _get_latest_descriptions(prospect_versions)
    if store.exists(index.name):
        sync_actions = index.sync(latest, "prospect_id", "description")
    else:
        entries = index.build(latest, "prospect_id", "description", embedder).entries()
        sync_actions = entries.select("record_id", lit("inserted").alias("sync_action"))
    report = sync_actions.join(index.entries(), "record_id", "left")
    return report.selectExpr(
        "record_id AS prospect_id", "sync_action", "text AS indexed_text"
    )


def refresh_prospect_index(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    embedder: str = "words",
) -> DataFrame:
    """Sync the prospect description index in ``target`` with its source table and return the sync actions."""
    return sync_prospect_index(
        read_table(spark, data_dir, "prospect_companies"),
        TableStore(spark, target),
        embedder,
    )


def sync_prospect_keyword_index(
    prospect_versions: DataFrame, store: TableStore, query: str = PROSPECT_QUERY
) -> DataFrame:
    """Sync the ``prospect_words`` keyword index and compare a query's hits before and after.

    Builds the index if it does not exist. Returns every prospect matched before or after the sync, with
    ``score_before`` and ``score_after`` (null when not a hit) and the description for current hits.
    """
    index = KeywordIndex(store, "prospect_words")
    latest = materialise(_get_latest_descriptions(prospect_versions))
    if store.exists(index.name):
        hits_before = materialise(index.all_hits(query))
        index.sync(latest, "prospect_id", "description")
    else:
        hits_before = (
            index.build(latest, "prospect_id", "description").all_hits(query).limit(0)
        )
    hits_after = join_hits_to_records(index.all_hits(query), latest, "prospect_id")
    joined = hits_before.toDF("prospect_id", "score_before").join(
        hits_after, "prospect_id", "full"
    )
    return joined.selectExpr(
        "prospect_id", "score_before", "score AS score_after", "description"
    )


def refresh_prospect_keyword_index(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    query: str = PROSPECT_QUERY,
) -> DataFrame:
    """Sync the prospect keyword index in ``target`` with its source table and return the hits before and after."""
    return sync_prospect_keyword_index(
        read_table(spark, data_dir, "prospect_companies"),
        TableStore(spark, target),
        query,
    )


def _join_maintenance_logs(hits: DataFrame, data_dir: str) -> DataFrame:
    log_columns = ("line_id", "component_id", "downtime_hours", "technician_notes")
    logs = read_table(hits.sparkSession, data_dir, "maintenance_logs").select(
        "log_id", *log_columns
    )
    return join_hits_to_records(hits, logs, "log_id").select(
        "hit_no", "log_id", "score", *log_columns
    )


def search_maintenance_notes(
    spark: SparkSession,
    data_dir: str,
    query: str = NOTES_QUERY,
    num_results: int = 5,
    target: str | None = None,
    rebuild: bool = False,
) -> DataFrame:
    """Return the maintenance notes with the highest word overlap with a query, joined to their source rows.

    An existing index in ``target`` is reused without syncing, unless ``rebuild`` is set.
    """
    index = KeywordIndex(TableStore(spark, target), "maintenance_note_words")
    if rebuild or not index.store.exists(index.name):
        index.build(
            read_table(spark, data_dir, "maintenance_logs"),
            "log_id",
            "technician_notes",
        )
    return _join_maintenance_logs(index.search(query, num_results), data_dir)


def search_notes_by_embedding(
    spark: SparkSession,
    data_dir: str,
    query: str = NOTES_QUERY,
    num_results: int = 5,
    target: str | None = None,
    embedder: str = "words",
    cells: int = 16,
    probes: int = 12,
    rebuild: bool = False,
) -> DataFrame:
    """Search maintenance notes by embedding similarity, probing only the index cells nearest to the query.

    The default probe count gives about 95% recall on short queries; probing 4 of 16 cells gives about two thirds.
    An existing index in ``target`` is reused without syncing, unless ``rebuild`` is set.
    """
    index = VectorIndex(TableStore(spark, target), "maintenance_note_cells")
    if rebuild or not index.store.exists(index.name):
        index.build(
            read_table(spark, data_dir, "maintenance_logs"),
            "log_id",
            "technician_notes",
            embedder,
            cells,
        )
    return _join_maintenance_logs(index.search(query, num_results, probes), data_dir)


def _read_valid_vectors(
    spark: SparkSession, data_dir: str, dimensions: int
) -> DataFrame:
    vectors = scan_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return vectors.filter(is_valid_vector("embedding", dimensions))


def vector_knn_join(
    spark: SparkSession, data_dir: str, k: int = 5, dimensions: int = 64
) -> DataFrame:
    """Return each vector's approximate ``k`` nearest neighbours, excluding itself, with exact cosine similarities."""
    neighbours = knn_self_join(
        _read_valid_vectors(spark, data_dir, dimensions), VectorSpace(), k
    )
    return neighbours.toDF("vec_id", "neighbour_no", "neighbour_id", "cosine")


def train_index_cells(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cells: int = 16,
    dimensions: int = 64,
) -> DataFrame:
    """Cluster the vectors and write them to ``vector_cells``, partitioned by cell, along with the centroids."""
    vectors = materialise(_read_valid_vectors(spark, data_dir, dimensions))
    centroids, means = train_centroids(vectors, "embedding", cells)
    assignments = vectors.withColumn(
        "cell", assign_cell("embedding", centroids, means)
    ).select(*vectors.columns, "cell.*")
    properties = {"centres": centroids.tolist(), "means": means.tolist()}
    return (
        TableStore(spark, target)
        .replace("vector_cells", assignments, "cell_no", properties)
        .drop("embedding")
    )


def lookalike_prospects(
    spark: SparkSession, data_dir: str, k: int = 5, min_score: float = 0.5
) -> DataFrame:
    """Return up to ``k`` companies with a similar description for each prospect."""
    prospects = read_current_prospects(spark, data_dir, "description").filter(
        has_text("description")
    )
    neighbours = knn_self_join(
        prospects.select("prospect_id", normalise("description")),
        TextSpace(),
        k,
        min_score,
    )
    return neighbours.withColumnRenamed("id", "prospect_id")


def _prepend_title(title_col: str, body_col: str) -> Column:
    title = replace_each(coalesce(title_col, lit("")), {"\n": " "})
    return concat_ws("\n", title, body_col)


def retrieve_and_validate_prospects(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Match each uploaded profile to a known prospect: summarise, embed, retrieve the top five, validate the best."""
    prospects = read_current_prospects(spark, data_dir, "company_name", "description")
    summarised = materialise(
        summarize(prospects, "description", model=model).drop("description")
    )
    index = VectorIndex(TableStore(spark, target), "prospect_summaries")
    index.build(
        summarised,
        "prospect_id",
        _prepend_title("company_name", "summary"),
        "titled-text",
    )

    parsed_pdfs = (
        read_parsed_pdfs(spark, data_dir, ["dnb"])
        .filter(isnull("error"))
        .select("path", "raw_text")
    )
    profiles = enrich(
        parsed_pdfs,
        "raw_text",
        [Field("profile_company", dnb.COMPANY_PROFILE.entities["company_name"])],
    )
    profiles = materialise(
        profiles.withColumn(
            "profile", _prepend_title("profile_company", "raw_text")
        ).drop("raw_text")
    )

    queries = profiles.filter(has_text("profile")).select(
        "path", get_embedder("titled-text")(col("profile"))
    )
    entries = index.entries()
    candidates = knn_join(
        queries,
        entries.select("record_id", "embedding"),
        VectorSpace(TITLE_DIMENSIONS),
        5,
    )
    best_matches = candidates.filter("neighbour_no = 1").selectExpr(
        "id AS path",
        "neighbour_id AS prospect_id",
        "least(1D, greatest(0D, score)) AS score",
    )
    entry_texts = measure(
        entries.selectExpr("record_id AS prospect_id", "text AS entry")
    )
    matched = profiles.join(
        lookup_join(best_matches, entry_texts, "prospect_id"), "path", "left"
    )
    question = "Are the uploaded profile and the known prospect the same company?"
    validated = validate_matches(
        matched,
        "profile",
        "entry",
        dnb.SAME_COMPANY_VERDICT,
        question=question,
        model=model,
    )
    default_verdict = {
        "match_confirmed": False,
        "reason": "The profile could not be judged.",
    }
    return validated.select(
        "path", "profile_company", "prospect_id", "score", *default_verdict
    ).fillna(default_verdict)
