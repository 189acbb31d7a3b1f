"""Remove exact and near-duplicate lines with a partition-based similarity join (Li, Deng, Wang and Feng, 2011).

A line with an edit threshold of k is split into k + 1 segments, so at least one appears unchanged in
any line within k edits. Segments are indexed by number and width, and each line probes the index
with the few substrings that could match a segment. The resulting candidate pairs are then verified.
Short lines use a fixed threshold (:mod:`siftline.llm.segments`); for longer lines it grows with length
(:mod:`siftline.llm.long_lines`).
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    sequence,
    split,
    struct,
    transform,
    when,
)

from siftline.llm.batches import counts_to_offsets, owners, slice_by_weight
from siftline.llm.buckets import (
    NodeSet,
    as_tiles,
    process_tiles_in_batches,
    pairs_in_tiles,
    visit_tiles,
)
from siftline.llm.documents import (
    IDENTITY_COLUMNS,
    select_texts_with_identity,
    join_document_results,
)
from siftline.llm.edit_distance import ByteHashedLines, within_edits
from siftline.llm.long_lines import EditTolerance, segment_buckets
from siftline.llm.segments import SEGMENT_KEY_SQL, Segments, find_oversized_buckets
from siftline.llm.words import mix64
from siftline.operators.checkpoints import (
    SizedTable,
    compressed_copy,
    materialise,
    materialise_and_measure,
)
from siftline.operators.joins import lookup_join

Search = Callable[[DataFrame], DataFrame]

_LINE_ID_COLUMNS = [*IDENTITY_COLUMNS, "line_no"]
_MEMBER_COLUMNS = ["bucket", "node", *_LINE_ID_COLUMNS, "bytes", "load", "settled"]
_BLOCK_BYTES, _MEMBER_BYTES = 4 << 20, 64
# Limit on the data replicated to buckets per batch: a fraction of the corpus, with a minimum in bytes.
_WAVE_SHARE, _LEAST_WAVE_BYTES = 1 / 8, 64 << 20
_PARITY_FILTER_EDIT_LIMIT = 12
_LINE_LENGTH_UPPER_BOUND = 1 << 31


def remove_repeated_lines(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    max_edits: int = 2,
    min_chars: int = 20,
    block_rows: int = 2048,
    chars_per_edit: int | None = 20,
) -> DataFrame:
    """Remove lines that duplicate an earlier line from ``text``, and add ``n_lines`` and ``removed_lines``.

    Lines are split on ``\\n``, numbered from 0, and ordered by document id and then line number.
    Two lines are duplicates if they are equal, or if both have at least ``min_chars`` characters and
    their edit distance is within the larger of ``max_edits`` and one edit per ``chars_per_edit``
    characters of the longer line (95% similarity by default). With ``chars_per_edit=None``,
    ``max_edits`` applies at every length. Lines are compared against the original input, so a
    removed line can still cause later lines to be removed. Blank lines are always kept.

    Every input row is returned. Null and empty texts are unchanged and have zero lines, and long texts
    are never truncated. Duplicate rows are treated as one document and get the same result. See
    :mod:`siftline.llm.documents` for null or duplicate ids and column name conflicts. ``block_rows`` sets
    how many lines of an oversized bucket a task processes at once; it does not affect the result.
    """
    if not 0 <= 2 * max_edits < min_chars:
        raise ValueError(
            "min_chars must be more than twice max_edits, which must not be negative"
        )
    if chars_per_edit is not None and chars_per_edit <= 2:
        raise ValueError("chars_per_edit must be more than 2")
    texts = select_texts_with_identity(docs, key, text)
    tolerance = EditTolerance(max_edits, chars_per_edit or _LINE_LENGTH_UPPER_BOUND)
    lines = texts.selectExpr(
        *IDENTITY_COLUMNS, r"posexplode(split(text, '\n')) AS (line_no, line)"
    )
    lines = (
        lines.filter(r"line RLIKE r'\S'")
        .selectExpr("*", "length(line) AS chars")
        .sortWithinPartitions("chars")
    )
    lines = lines.selectExpr(
        "*",
        "octet_length(line) AS bytes",
        "xxhash64(line) AS low",
        "xxhash64(1, line) AS high",
    )
    with compressed_copy(
        lines.withColumn("node", monotonically_increasing_id())
    ) as persisted:
        exact_duplicates = _find_exact_duplicates(persisted)
        wave_bytes = max(
            _LEAST_WAVE_BYTES,
            int(_WAVE_SHARE * (persisted.agg(F.sum("bytes")).first()[0] or 0)),
        )
        load_expr = f"greatest(1 / {block_rows}, bytes / {_BLOCK_BYTES}) AS load"
        persisted = persisted.filter(col("chars") >= min_chars).selectExpr(
            "node", *_LINE_ID_COLUMNS, "chars", "line", "bytes", load_expr
        )
        distinct_lines = NodeSet(exact_duplicates).outside(persisted)
        duplicate_dfs, members = [
            exact_duplicates.filter("is_later").select(_LINE_ID_COLUMNS)
        ], _find_short_line_candidates(distinct_lines, tolerance)
        buckets = segment_buckets(distinct_lines, tolerance, wave_bytes)
        candidate_nodes = (
            members.select("node")
            if buckets is None
            else members.select("node").union(buckets.select("node"))
        )
        with compressed_copy(
            NodeSet(candidate_nodes).inside(persisted.drop("chars"))
        ) as candidates:
            search = partial(
                _search_tiles,
                lines=candidates,
                tolerance=tolerance,
                wave_bytes=wave_bytes,
            )
            if buckets is not None:
                long_duplicates, long_members = _find_long_line_candidates(
                    candidates.drop("line"), buckets, search
                )
                duplicate_dfs, members = [
                    *duplicate_dfs,
                    long_duplicates,
                ], members.union(long_members)
            duplicate_dfs.append(
                _find_near_duplicate_lines(members, search, block_rows)
            )
    by_document = reduce(DataFrame.union, duplicate_dfs).groupBy(*IDENTITY_COLUMNS)
    removals = materialise(
        by_document.agg(expr("sort_array(collect_set(line_no)) AS numbers"))
    )
    return _remove_lines(docs, removals, key, text)


def _find_exact_duplicates(lines: DataFrame) -> DataFrame:
    """Return the node and line id of each occurrence after the first. ``is_later`` is false if it has the first's id."""
    hash_counts = lines.groupBy("low", "high").agg(
        F.min("node").alias("node"), expr("count(*) AS copies")
    )
    hashes = NodeSet(hash_counts.filter("copies = 1")).outside(
        lines.select("low", "high", "node", *_LINE_ID_COLUMNS)
    )
    first_occurrence = F.min(
        struct(struct(*_LINE_ID_COLUMNS).alias("place"), "node")
    ).alias("first")
    duplicates = hashes.join(
        materialise(hashes.groupBy("low", "high").agg(first_occurrence)),
        ["low", "high"],
    )
    duplicates = duplicates.filter("node != first.node")
    return materialise(
        duplicates.select(
            "node",
            *_LINE_ID_COLUMNS,
            (struct(*_LINE_ID_COLUMNS) != col("first.place")).alias("is_later"),
        )
    )


def _find_short_line_candidates(
    lines: DataFrame, tolerance: EditTolerance
) -> DataFrame:
    """Return bucket members for the fixed-threshold lines that match another line on an indexed segment."""
    lines = lines.filter(col("chars") < tolerance.grows_from).drop("chars")
    segments = Segments(tolerance.edits)
    probes = segments.probed(lines, "line", SEGMENT_KEY_SQL).selectExpr(
        "node", "posexplode(probes) AS (probe, bucket)"
    )
    members = segments.split_crowds(
        materialise(segments.hits(probes).join(lines, "node"))
    )
    return members.withColumn("settled", lit(False)).select(_MEMBER_COLUMNS)


def _find_long_line_candidates(
    lines: DataFrame, buckets: DataFrame, search: Search
) -> tuple[DataFrame, DataFrame]:
    """Return the ids of lines that duplicate their best candidate, and the bucket members still to be searched.

    Near-duplicates share many buckets. To avoid verifying them in each one, buckets with the same earliest
    line (``leader``) are merged, and each line is first compared with its most frequent leader. Each bucket
    is then truncated after its last unmatched line.
    """
    members = buckets.join(
        lines.select("node", struct(*_LINE_ID_COLUMNS, "node").alias("place")), "node"
    )
    with_leader = members.join(
        members.groupBy("bucket").agg(F.min("place").alias("leader")), "bucket"
    )
    merged = materialise(
        with_leader.groupBy("place", "leader").agg(F.sum("keys").alias("keys"))
    )
    members = merged.selectExpr("*", "place.node", "leader.node AS bucket")
    multi_key_hits = members.filter("place != leader AND keys > 1")
    best_candidates = multi_key_hits.groupBy("node").agg(
        expr("min(struct(-keys, leader)).leader.node AS partner")
    )
    pairs = best_candidates.selectExpr(
        "node AS tile", "0 AS side", "explode(array(node, partner)) AS node"
    )
    duplicates = search(
        materialise(pairs.join(lines, "node").withColumn("settled", lit(False)))
    )

    flagged = members.select("*", *(f"place.{name}" for name in _LINE_ID_COLUMNS))
    flagged = flagged.join(
        duplicates.withColumn("settled", lit(True)), _LINE_ID_COLUMNS, "left"
    ).fillna({"settled": False})
    cutoffs = (
        flagged.filter("NOT settled AND place != leader")
        .groupBy("bucket")
        .agg(F.max("place").alias("last"))
    )
    remaining = (
        flagged.join(cutoffs, "bucket")
        .filter("place <= last")
        .select("bucket", "node", "settled")
    )
    return duplicates, materialise(
        remaining.join(lines, "node").select(_MEMBER_COLUMNS)
    )


def _search_tiles(
    tiles: DataFrame, lines: DataFrame, tolerance: EditTolerance, wave_bytes: int
) -> DataFrame:
    """Return the ids of previously unmatched lines that are near-duplicates of an earlier line in their tile.

    ``tiles`` has no text column; the text is joined from ``lines`` one batch at a time.
    """

    def verify_batch(batch: DataFrame) -> DataFrame:
        batch = batch.select("tile", "side", "node", "settled").join(
            lines.select("node", *_LINE_ID_COLUMNS, "line"), "node"
        )
        find_duplicates = partial(_find_near_duplicates_in_batch, tolerance=tolerance)
        return visit_tiles(
            batch, find_duplicates, "doc BIGINT, variant INT, line_no INT"
        )

    return process_tiles_in_batches(
        tiles,
        tiles.agg(F.sum(col("bytes") + _MEMBER_BYTES)).first()[0] or 0,
        wave_bytes,
        verify_batch,
    )


def _find_near_duplicate_lines(
    members: DataFrame, search: Search, block_rows: int
) -> DataFrame:
    """Return the ids of lines that are near-duplicates of an earlier line in their bucket.

    One earlier match is enough to mark a duplicate, so oversized buckets are pruned first: they are salted
    into blocks that are searched independently. This repeats on the unmatched lines as long as each round
    halves their number. Only the lines still unmatched are then compared with the whole bucket.
    """

    def search_blocks(
        df: DataFrame, oversized_buckets: SizedTable, seed: int
    ) -> DataFrame:
        tile_expr = f"xxhash64(bucket, pmod(xxhash64(node, {seed}), coalesce(blocks, 1))) AS tile"
        return search(
            lookup_join(df, oversized_buckets, "bucket", "left").selectExpr(
                "*", tile_expr, "0 AS side"
            )
        )

    oversized_buckets = find_oversized_buckets(members)
    duplicate_dfs = [search_blocks(members, oversized_buckets, 0)]
    if oversized_buckets.count:
        skewed_members = remaining = materialise_and_measure(
            lookup_join(members, oversized_buckets.select("bucket"), "bucket")
        )
        while True:
            unmatched = remaining.rows.filter("NOT settled").join(
                duplicate_dfs[-1], _LINE_ID_COLUMNS, "left_anti"
            )
            previous_count = remaining.count
            remaining = materialise_and_measure(unmatched)
            if remaining.count <= block_rows or 2 * remaining.count > previous_count:
                break
            duplicate_dfs.append(
                search_blocks(
                    remaining.rows,
                    find_oversized_buckets(remaining.rows),
                    len(duplicate_dfs),
                )
            )
        flags = remaining.rows.selectExpr(
            "bucket", *_LINE_ID_COLUMNS, "false AS settled"
        ).distinct()
        flagged = (
            skewed_members.rows.drop("settled")
            .join(flags, ["bucket", *_LINE_ID_COLUMNS], "left")
            .fillna({"settled": True})
        )
        duplicate_dfs.append(search(as_tiles(flagged)))
    return reduce(DataFrame.union, duplicate_dfs)


def _find_near_duplicates_in_batch(
    members: pa.RecordBatch, tolerance: EditTolerance
) -> pa.RecordBatch:
    lines = members["line"].to_pylist()
    hashed_lines = ByteHashedLines(lines)
    lengths = hashed_lines.lengths
    chunks = list(slice_by_weight(lengths, 1 << 16))
    limits = tolerance.limit(lengths)
    # Skip the 64-bit parity filter at high edit thresholds, where it prunes few pairs.
    filterable = np.flatnonzero(limits < _PARITY_FILTER_EDIT_LIMIT)
    char_parity, bigram_parity = parities = np.zeros((2, len(lines)), np.uint64)
    for subset in (
        filterable[chunk] for chunk in slice_by_weight(lengths[filterable], 1 << 16)
    ):
        parities[:, subset] = _parity_signatures(
            [lines[i] for i in subset], lengths[subset]
        )
    trigrams = np.vstack(
        [_trigram_counts(lines[chunk], lengths[chunk]) for chunk in chunks]
    )
    rank = np.argsort(
        np.lexsort([members[name].to_numpy() for name in reversed(_LINE_ID_COLUMNS)])
    )
    already_matched = members["settled"].to_numpy(zero_copy_only=False)
    matched = already_matched.copy()
    nodes = members["node"].to_numpy()
    for left, right in pairs_in_tiles(members):
        later = np.where(rank[left] > rank[right], left, right)
        limit = np.maximum(limits[left], limits[right])
        is_candidate = (
            ~matched[later]
            & (nodes[left] != nodes[right])
            & (np.abs(lengths[left] - lengths[right]) <= limit)
        )
        passes_parity = (
            np.bitwise_count(char_parity[left] ^ char_parity[right]) <= 2 * limit
        )
        passes_parity &= (
            np.bitwise_count(bigram_parity[left] ^ bigram_parity[right]) <= 4 * limit
        )
        is_candidate &= passes_parity | (limit >= _PARITY_FILTER_EDIT_LIMIT)
        later, earlier, limit = (
            later[is_candidate],
            (left + right - later)[is_candidate],
            limit[is_candidate],
        )
        trigram_distances = np.abs(trigrams[later] - trigrams[earlier]).sum(
            axis=1, dtype=np.int16
        )
        order = np.argsort(trigram_distances, kind="stable")
        pairs = np.stack([later, earlier, limit], axis=1)[
            order[(trigram_distances <= 6 * limit)[order]]
        ]
        # One match is enough, so verify each line's most similar candidate first.
        best_indices = np.unique(pairs[:, 0], return_index=True)[1]
        for subset in (pairs[best_indices], np.delete(pairs, best_indices, axis=0)):
            _mark_near_duplicates(
                matched, subset[~matched[subset[:, 0]]], lines, hashed_lines
            )
    return members.select(_LINE_ID_COLUMNS).filter(pa.array(matched & ~already_matched))


def _mark_near_duplicates(
    matched: np.ndarray,
    pairs: np.ndarray,
    lines: list[str],
    hashed_lines: ByteHashedLines,
) -> None:
    """Set ``matched[line_idx]`` for each (line_idx, other_idx, max_edits) whose lines are within ``max_edits``."""
    is_close = hashed_lines.within_edits(*pairs.T)
    is_lossless = hashed_lines.verbatim[pairs[:, :2]].all(axis=1)
    matched[pairs[is_close & is_lossless, 0]] = True
    for line_idx, other_idx, max_edits in pairs[is_close & ~is_lossless].tolist():
        if not matched[line_idx]:
            matched[line_idx] = within_edits(
                lines[line_idx], lines[other_idx], max_edits
            )


def _trigram_counts(lines: list[str], lengths: np.ndarray) -> np.ndarray:
    """Return a 256-bin trigram histogram per line. One edit changes the counts by at most 6 in total."""
    code_points = np.frombuffer(
        "\n\n".join(["", *lines, ""]).encode("utf-32-le"), np.uint32
    )
    bins = (
        (code_points[:-2] * 8191 + code_points[1:-1]) * 8191 + code_points[2:]
    ) * 0x9E3779B1 >> 24
    counts = np.bincount(owners(lengths + 2) << 8 | bins, minlength=len(lines) << 8)
    return np.minimum(counts, 127).astype(np.int8).reshape(-1, 256)


def _parity_signatures(lines: list[str], lengths: np.ndarray) -> np.ndarray:
    """Return 64-bit character and bigram parities per line. One edit flips at most 2 and 4 bits, respectively."""
    code_points = np.frombuffer(
        "\n".join(["", *lines, ""]).encode("utf-32-le"), np.uint32
    ).astype(np.uint64)
    bits = np.uint64(1) << np.stack(
        [code_points[1:] & 63, mix64(code_points[:-1] << 32 | code_points[1:]) >> 58]
    )
    return np.bitwise_xor.reduceat(bits, counts_to_offsets(lengths + 1)[:-1], axis=1)


def _remove_lines(
    docs: DataFrame, removals: DataFrame, key: str, text: str
) -> DataFrame:
    joined, result_col = join_document_results(
        docs, removals.hint("shuffle_hash"), key, text
    )
    removed_indices = col(result_col)["numbers"]

    def rebuild_text(lines: Column) -> Column:
        retained_indices = array_except(
            sequence(lit(0), array_size(lines) - 1), removed_indices
        )
        return array_join(transform(retained_indices, lambda i: lines[i]), "\n")

    # Bind the split to a lambda argument so it runs once, rather than once per line if a filter inlines it.
    deduplicated_text = transform(array(split(text, "\n")), rebuild_text)[0]
    newline_count = octet_length(text) - octet_length(replace(text, lit("\n")))
    output_columns = {
        text: when(removed_indices.isNull(), col(text)).otherwise(deduplicated_text),
        "n_lines": when(col(text) != "", newline_count + 1).otherwise(0).cast("bigint"),
        "removed_lines": coalesce(removed_indices, array().cast("array<int>")),
    }
    return joined.withColumns(output_columns).drop(result_col)
