"""Jaccard similarity join within regions of any size, using tasks of bounded size.

A region too large for one task is recursively partitioned across the cluster into the Voronoi
regions of sampled pivots, and tasks continue partitioning in memory; see `voronoi`. A large region
that splitting cannot shrink is a dense region of near-duplicates. Its core is joined without
pairwise comparisons, and the rest is joined in tiles. Tasks return a link count and one edge per
member, never the full set of pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlake.llm.shingles import (
    jaccard_distances,
    meets_similarity_threshold,
    build_shingle_sets,
)
from orderlake.llm.voronoi import (
    NUM_PIVOTS,
    MAX_SPLIT_COST_RATIO,
    RegionMember,
    assign,
    compute_centroid,
    core_radius,
    join_region,
)
from orderlake.llm.words import lengths_to_offsets, split_text_batches
from orderlake.operators.joins import lookup_join, union_all
from orderlake.sources.scratch import materialize

# A member's load is its shingle count plus this overhead, so the task load also caps the member count.
MEMBER_LOAD = 2_000
TASK_LOAD = 3_000_000

_MEMBER_COLUMNS = ["region", "node", "copies", "load", "marks", "text"]

ShingleSets = list[np.ndarray]


@dataclass(frozen=True)
class RegionJoin:
    """Similarity self-join over member rows: `region`, `node`, `copies`, `load`, `marks` and `text`."""

    width: int
    min_percent: int
    task_load: int = TASK_LOAD
    counts_links: bool = True

    def links(self, members: DataFrame) -> DataFrame:
        """Return rows with a `node`, a connected `partner` and a partial count of the node's `links`."""
        task_inputs, core_links = [], []
        while not (large_regions := self._large_regions(members)).isEmpty():
            sized = lookup_join(members, large_regions, "region", spread="node")
            task_inputs.append(_with_default_tile(sized.filter("slices IS NULL")))
            assigned = materialize(self._measure(sized.filter("slices IS NOT NULL")))
            flagged = lookup_join(
                assigned,
                materialize(_evaluate_splits(assigned)),
                "region",
                spread="node",
            )
            dense_members = materialize(
                self._with_cores(flagged.filter("NOT is_split"))
            )
            core_links.append(_compute_core_links(dense_members))
            task_inputs.append(self._tiles(dense_members))
            members = materialize(_split_regions(flagged.filter("is_split")))
        join_fn = partial(_join_partition, self.width, self.min_percent)
        joined = (
            union_all([_with_default_tile(members), *task_inputs])
            .repartition("region", "tile")
            .sortWithinPartitions("region", "tile", "node")
            .mapInArrow(join_fn, "node long, partner long, links long")
        )
        return union_all([joined, *core_links])

    def _large_regions(self, members: DataFrame) -> DataFrame:
        """Return the regions that exceed `task_load`, with their number of task-sized `slices`."""
        num_slices = F.ceil(F.sum("load") / self.task_load).alias("slices")
        sizes = members.groupBy("region").agg(num_slices, F.count("*").alias("members"))
        return materialize(sizes.filter("slices > 1 AND members > 2").drop("members"))

    def _measure(self, members: DataFrame) -> DataFrame:
        """Add each member's primary pivot (`home`), all assigned pivots (`inside`) and `centre_distance`."""
        min_percent = self.min_percent

        def assign_pivots(shingle_sets: ShingleSets, pivots: ShingleSets) -> list:
            distances = jaccard_distances(
                shingle_sets, [*pivots, compute_centroid(pivots)]
            )
            primary_pivots, mask = assign(distances[:, :-1], min_percent)
            regions = pa.ListArray.from_arrays(
                lengths_to_offsets(mask.sum(axis=1)), np.nonzero(mask)[1]
            )
            return [primary_pivots, regions, distances[:, -1]]

        node_hash = F.xxhash64("region", "node")
        ddl = "home long, inside array<long>, centre_distance double"
        return self._against_pivots(
            members, F.pmod(node_hash, F.lit(NUM_PIVOTS)), node_hash, assign_pivots, ddl
        )

    def _with_cores(self, dense_members: DataFrame) -> DataFrame:
        """Add `in_core`, which flags members that need no pairwise comparison with each other.

        To count links in bulk, core members must all be linked to each other and have no pairs that
        are counted elsewhere. If only groups are needed, a link to the dense region's most central
        member is sufficient.
        """
        distance = F.col("centre_distance")
        min_percent = self.min_percent
        if self.counts_links:
            in_radius = distance <= core_radius(min_percent)
            return dense_members.select(
                *_MEMBER_COLUMNS, (in_radius & (F.size("marks") == 0)).alias("in_core")
            )

        def compare_to_hub(shingle_sets: ShingleSets, hub: ShingleSets) -> list:
            return [meets_similarity_threshold(shingle_sets, *hub, min_percent)]

        hub_rank = F.struct(distance, "node")
        flagged = self._against_pivots(
            dense_members, F.lit(0), hub_rank, compare_to_hub, "in_core boolean"
        )
        return flagged.select(*_MEMBER_COLUMNS, "in_core")

    def _against_pivots(
        self,
        members: DataFrame,
        pivot_id: Column,
        rank: Column,
        compare_fn: Callable[[ShingleSets, ShingleSets], list],
        result_ddl: str,
    ) -> DataFrame:
        """Add the columns that `compare_fn` computes from members' shingles and their region's pivots.

        The member with the lowest `rank` for each `pivot_id` becomes that pivot and is replicated to
        every slice of its region.
        """

        def compare_slice(table: pa.Table) -> pa.Table:
            pivot_rows = table.filter(table["pivot"].is_valid()).sort_by("pivot")
            table = table.filter(table["pivot"].is_null()).select(input_cols)
            results = compare_fn(
                *(
                    build_shingle_sets(part["text"], width)
                    for part in (table, pivot_rows)
                )
            )
            return pa.table([*table.columns, *results], names=schema.names)

        input_cols = [*_MEMBER_COLUMNS, "slices"]
        width = self.width
        schema = StructType(
            [*members.select(input_cols).schema, *StructType.fromDDL(result_ddl)]
        )
        pivots = (
            members.groupBy("region", "slices", pivot_id.alias("pivot"))
            .agg(F.min_by("text", rank).alias("text"))
            .withColumn("slice", F.expr("explode(sequence(0, slices - 1))"))
        )
        return (
            members.select(
                *input_cols, F.pmod(F.xxhash64("node"), "slices").alias("slice")
            )
            .unionByName(pivots, allowMissingColumns=True)
            .groupBy("region", "slice")
            .applyInArrow(compare_slice, schema)
        )

    def _tiles(self, dense_members: DataFrame) -> DataFrame:
        """Split each dense region into blocks and create a tile for each block pair that needs joining.

        Members with a region's most common mark, usually its core or replicas from other regions,
        need no comparison with each other. They go into separate blocks with negative ids, which
        are paired only with the non-negative blocks.
        """

        def count_blocks(load: Column) -> Column:
            return F.ceil(2 * load / self.task_load).cast("int")

        dense_members = _append_mark(
            dense_members, "in_core", "xxhash64(region, 'core')"
        )
        top_marks = (
            dense_members.select("region", "load", F.explode("marks").alias("mark"))
            .groupBy("region", "mark")
            .agg(F.sum("load").alias("load"))
            .groupBy("region")
            .agg(F.max(F.struct("load", "mark")).alias("commonest"))
        )
        mark_load = F.coalesce("commonest.load", F.lit(0))
        layouts = materialize(
            dense_members.groupBy("region")
            .agg(F.sum("load").alias("total"))
            .join(top_marks, "region", "left")
            .withColumns(
                {
                    "settled": count_blocks(mark_load),
                    "open": count_blocks(F.col("total") - mark_load),
                }
            )
        )
        block_expr = """if(array_contains(marks, commonest.mark),
            -1 - pmod(hash(node), settled), pmod(hash(node), open))"""
        return (
            lookup_join(dense_members, layouts, "region", spread="node")
            .filter("open > 0")
            .withColumn("block", F.expr(block_expr))
            .withColumn(
                "other",
                F.expr("explode(sequence(if(block < 0, 0, -settled), open - 1))"),
            )
            .transform(
                _append_mark, "other != block", "xxhash64(region, 'block', block)"
            )
            .select(
                *_MEMBER_COLUMNS, F.sort_array(F.array("block", "other")).alias("tile")
            )
        )


def _join_partition(
    width: int, min_percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    links = (
        link
        for (region, _), tile_rows in groupby(
            _iter_members(batches, width), itemgetter(0)
        )
        for link in join_region(
            region, [member for _, member in tile_rows], min_percent
        )
    )
    while chunk := list(islice(links, 10_000)):
        yield pa.record_batch(
            list(np.array(chunk, np.int64).T), ["node", "partner", "links"]
        )


def _iter_members(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[tuple, RegionMember]]:
    """Yield `((region, tile), member)` for each row."""
    for batch in split_text_batches(batches):
        rows = batch.drop_columns("text").to_pylist()
        for row, shingles in zip(
            rows, build_shingle_sets(batch["text"], width), strict=True
        ):
            member = RegionMember(row["node"], row["copies"], row["marks"], shingles)
            yield (row["region"], row["tile"]), member


def _with_default_tile(members: DataFrame) -> DataFrame:
    return members.select(*_MEMBER_COLUMNS, F.lit([0, 0]).alias("tile"))


def _append_mark(members: DataFrame, condition: str, mark: str) -> DataFrame:
    return members.withColumn(
        "marks", F.expr(f"if({condition}, marks || array({mark}), marks)")
    )


def _evaluate_splits(assigned: DataFrame) -> DataFrame:
    """Return `is_split` per region: whether splitting sufficiently reduces its candidate pairs."""
    primary_count = F.count_if(F.col("pivot") == F.col("home")).alias("at_home")
    pairs_after = F.sum(F.pow("present", 2))
    pairs_before = F.pow(F.sum("at_home"), 2)
    return (
        assigned.select("region", "home", F.explode("inside").alias("pivot"))
        .groupBy("region", "pivot")
        .agg(F.count("*").alias("present"), primary_count)
        .groupBy("region")
        .agg((pairs_after <= MAX_SPLIT_COST_RATIO * pairs_before).alias("is_split"))
    )


def _split_regions(assigned: DataFrame) -> DataFrame:
    """Move each member to its primary subregion, with a marked replica in each overlapping one."""
    return (
        assigned.withColumn("pivot", F.explode("inside"))
        .withColumn("region", F.xxhash64("region", "pivot"))
        .transform(_append_mark, "pivot != home", "region")
        .select(_MEMBER_COLUMNS)
    )


def _compute_core_links(dense_members: DataFrame) -> DataFrame:
    """Compute the links within each core from a single aggregate per region."""
    core_members = dense_members.filter("in_core").select("region", "node", "copies")
    agg_exprs = F.min("node").alias("partner"), F.sum("copies").alias("documents")
    totals = materialize(core_members.groupBy("region").agg(*agg_exprs))
    joined = lookup_join(core_members, totals, "region", spread="node")
    return joined.selectExpr("node", "partner", "documents - copies AS links")
