"""Segment index for edit-distance joins: generate each line's probe substrings with DataFrame operations.

Each line is split into ``max_edits + 1`` segments. In any line within that edit distance, some segment ``i``
is unchanged, with ``i`` edits before it and the remaining edits after it. Its shift, measured from the nearer
end of the line, is therefore at most the number of segments between it and that end.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, xxhash64

from siftline.operators.checkpoints import (
    SizedTable,
    materialise,
    materialise_and_measure,
)
from siftline.operators.joins import lookup_join

# SQL templates evaluated for each probe substring: its index key, or the line with the substring removed.
SEGMENT_KEY_SQL = "xxhash64({segment}, substring({line}, {start}, {width}))"
REMAINDER_SQL = "overlay({line} PLACING '' FROM {start} FOR {width})"


def find_oversized_buckets(members: DataFrame) -> SizedTable:
    """Return (bucket, blocks) for the buckets that need more than one block."""
    return materialise_and_measure(
        members.groupBy("bucket")
        .agg(expr("ceil(sum(load)) AS blocks"))
        .filter("blocks > 1")
    )


@dataclass(frozen=True)
class Segments:
    max_edits: int

    def probed(self, df: DataFrame, line_col: str, template: str) -> DataFrame:
        """Add ``probes``: ``template`` evaluated at the line's own segment width, then at that of shorter lines.

        Large widths are rounded down to a multiple of four, so most lines of similar length share a width.
        """

        def width_sql(length: str) -> str:
            exact_width = f"int(({length}) div {self.max_edits + 1})"
            return f"if({exact_width} < 16, {exact_width}, {exact_width} & -4)"

        def probe_sql(segment: int, shift: int, width: str) -> str:
            from_left = 2 * segment <= self.max_edits
            offset = (
                f"{segment} * {width}"
                if from_left
                else f"chars - {self.max_edits + 1 - segment} * {width}"
            )
            return template.format(
                line=line_col,
                segment=segment,
                start=f"{offset} + {shift + 1}",
                width=width,
            )

        def probe_array_sql(width: str) -> str:
            return f"array({', '.join(probe_sql(segment, shift, width) for segment, shift in self._shifts())})"

        sized = df.selectExpr("*", f"length({line_col}) AS chars")
        sized = sized.selectExpr(
            "*",
            f"{width_sql('chars')} AS own",
            f"{width_sql(f'chars - {self.max_edits}')} AS narrower",
        )
        probes_expr = f"concat({probe_array_sql('own')}, if(narrower < own, {probe_array_sql('narrower')}, array())) AS probes"
        return sized.selectExpr(*df.columns, "chars", probes_expr)

    def hits(self, probes: DataFrame) -> DataFrame:
        """Filter rows with a ``probe`` index and its ``bucket`` to those that match an indexed segment."""
        unshifted = [
            index for index, (_, shift) in enumerate(self._shifts()) if not shift
        ]
        is_hit = bool_or(col("probe").isin(unshifted)) & (count("*") > 1)
        buckets = probes.groupBy("bucket").agg(is_hit.alias("is_hit"))
        return probes.join(
            materialise(buckets.filter("is_hit").select("bucket")), "bucket"
        )

    def split_crowds(self, members: DataFrame) -> DataFrame:
        """Split oversized buckets into smaller ones without losing any matching pair of lines.

        Matching lines that share a segment still match after removing that segment and the bucket's common
        prefix and suffix. The remainder is indexed recursively, as long as that does not inflate the pair count.
        """
        oversized = find_oversized_buckets(members)
        completed = []
        columns = members.columns
        if not oversized.count:
            return members
        members = self.probed(members, "line", REMAINDER_SQL).selectExpr(
            *columns, "probes[probe] AS rest"
        )
        while oversized.count:
            affixes = self._common_ends(lookup_join(members, oversized, "bucket"))
            trim_expr = "substring(rest, head + 1, length(rest) - head - tail) AS core"
            trimmed = lookup_join(members, affixes, "bucket").selectExpr(
                *columns, trim_expr
            )
            probes = self.probed(
                trimmed,
                "core",
                f"struct({SEGMENT_KEY_SQL} AS key, {REMAINDER_SQL} AS rest)",
            ).drop("probe")
            probes = probes.selectExpr(
                "*", "bucket AS parent", "posexplode(probes) AS (probe, taken)"
            )
            probes = probes.withColumn("bucket", xxhash64("parent", "taken.key"))
            child_members = materialise(
                self.hits(probes.select(*columns, "parent", "taken.rest"))
            )

            child_loads = child_members.groupBy("parent", "bucket").agg(
                F.sum("load").alias("load")
            )
            split_costs = child_loads.groupBy(col("parent").alias("bucket")).agg(
                expr("sum(load * load) AS work")
            )
            splittable = affixes.rows.join(split_costs, "bucket", "left").filter(
                "coalesce(work, 0) <= 1.1 * work_before"
            )
            to_split = materialise_and_measure(
                splittable.selectExpr("bucket", "true AS is_split")
            )
            completed.append(
                lookup_join(members, to_split, "bucket", "left")
                .filter("is_split IS NULL")
                .select(columns)
            )
            members = lookup_join(
                child_members, to_split.select(col("bucket").alias("parent")), "parent"
            ).drop("parent")
            oversized = find_oversized_buckets(members)
        return materialise(
            reduce(DataFrame.union, [*completed, members.select(columns)])
        )

    def _common_ends(self, members: DataFrame) -> SizedTable:
        """Return the common prefix (``head``) and suffix (``tail``) lengths of each bucket's remainders.

        Buckets are omitted if trimming would leave too few characters to split into segments.
        """

        def prefix_length_sql(value: str) -> str:
            char_matches = f"zip_with(split(min({value}), ''), split(max({value}), ''), (one, other) -> one <=> other)"
            return (
                f"int(array_position(array_append({char_matches}, false), false) - 1)"
            )

        affixes = members.groupBy("bucket").agg(
            expr(f"{prefix_length_sql('rest')} AS head"),
            expr(f"{prefix_length_sql('reverse(rest)')} AS tail"),
            expr("min(length(rest)) AS shortest"),
            expr("pow(sum(load), 2) AS work_before"),
        )
        return materialise_and_measure(
            affixes.filter(f"shortest - head - tail > {2 * self.max_edits}").drop(
                "shortest"
            )
        )

    def _shifts(self) -> list[tuple[int, int]]:
        """Return the (segment, shift) pair for each probe."""
        max_shifts = {
            segment: min(segment, self.max_edits - segment)
            for segment in range(self.max_edits + 1)
        }
        return [
            (segment, shift)
            for segment, max_shift in max_shifts.items()
            for shift in range(-max_shift, max_shift + 1)
        ]
