"""Build verified clusters of similar sets from LSH buckets without materializing all pairs.

Each bucket member is first compared with a single pivot: the member with the most collisions
across all its buckets, and therefore the most central in its cluster. This resolves a cluster of
near-duplicates of any size in a few comparisons per member. Only buckets that still span multiple
components are then searched exhaustively, in bounded-size tiles that skip already connected pairs
and emit a spanning forest. Both stages prefilter pairs by the sketches' Jaccard estimate and
verify them against the full shingle sets.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bedledger.llm import hyperminhash
from bedledger.llm.words import concat_ranges, sum_runs
from bedledger.llm.workers import offsets_from_lengths
from bedledger.operators.components import connected_components
from bedledger.operators.joins import salted_join
from bedledger.sources.scratch import Scratch

# These settings only control how the work is partitioned; they do not affect the result.
SHINGLES_PER_BLOCK = 100_000
CROWDED_BUCKET = 200
LINKS_PER_TASK = 250_000

# Approximate number of buckets in which a pivot collides with the same near-duplicate.
_TYPICAL_BUCKET_COLLISIONS = 8
_LINKS_SCHEMA = "node long, component long"


@dataclass(frozen=True)
class Linker:
    """Links similar `sets` (`node`, `n_shingles`, `registers`, `shingles`) that share a bucket."""

    sets: DataFrame
    threshold: Fraction
    scratch: Scratch

    def components(self, members: DataFrame) -> DataFrame:
        """Return the connected `component` of each linked `node`.

        `members` has one row per (`bucket`, `node`), with the node's `n_shingles`, the total size
        of its buckets (`company`), and the size of this bucket (`count`).
        """
        pivot_components = self._connect(self._pivot_links(members))
        labeled = members.filter(F.col("count") > 2).join(
            pivot_components, "node", "left"
        )
        labeled = labeled.drop("company").withColumns(
            {
                "linked": F.isnotnull("component"),
                "component": F.coalesce("component", "node"),
            }
        )
        candidates = self._thin_crowds(self.scratch.save(labeled))
        layout = self.scratch.save(_tile_layout(candidates))
        if layout.isEmpty():
            return pivot_components
        return self._connect(
            self._tile_links(candidates, layout).union(pivot_components)
        )

    def _pivot_links(self, members: DataFrame) -> DataFrame:
        """Compare each pivot with its buckets' members, scaling the tile count with the workload."""
        # Consistent tie-breaking makes a cluster's buckets choose the same few pivots.
        pivot = F.max(F.struct("company", "node", "n_shingles"))
        weight = (
            pivot["company"]
            * (pivot["n_shingles"] + hyperminhash.BUCKETS)
            / _TYPICAL_BUCKET_COLLISIONS
        )
        pivots = members.groupBy("bucket", "count").agg(
            pivot["node"].alias("pivot"),
            F.ceil(weight / SHINGLES_PER_BLOCK).alias("tiles"),
        )
        pivots = self.scratch.save(pivots)
        members = members.select("bucket", "node")
        pairs = salted_join(members, pivots, "bucket", "node", counts=pivots)
        endpoints = pairs.filter("node <> pivot").select(
            "pivot",
            F.pmod(F.xxhash64("node"), "tiles").alias("tile"),
            F.posexplode(F.array("pivot", "node")).alias("block", "node"),
        )
        search_cols = {"partner": 1 - F.col("block"), "component": F.col("node")}
        return self._search(
            endpoints.distinct().withColumns(search_cols), "pivot", "tile"
        )

    def _thin_crowds(self, members: DataFrame) -> DataFrame:
        """Prune sets from oversized buckets if they provably have no match in another component.

        These buckets arise when many different texts, or clusters of texts, share a passage.
        """
        is_oversized = F.col("count") > CROWDED_BUCKET
        oversized = members.filter(is_oversized)
        is_mixed = F.min("component") < F.max("component")
        if (
            oversized.groupBy("bucket")
            .agg(is_mixed.alias("mixed"))
            .filter("mixed")
            .isEmpty()
        ):
            return members
        bounds = self._overlap_bounds(
            oversized.select("node", "n_shingles", "component", "linked")
        )
        overlap = F.col("overlap")
        can_match = _meets_jaccard_threshold(
            overlap, overlap + F.col("n_shingles"), self.threshold
        )
        candidates = members.join(bounds, "node", "left").filter(
            ~is_oversized | can_match
        )
        return self.scratch.save(candidates.drop("overlap"))

    def _overlap_bounds(self, nodes: DataFrame) -> DataFrame:
        """Return an upper bound on each node's `overlap` with any node in another component.

        The overlap excludes shingles unique to the node, and cannot exceed the number of shingles
        that its component shares with other components.
        """
        nodes = self.scratch.save(nodes.distinct())
        node_shingles = nodes.join(self.sets.select("node", "shingles"), "node").select(
            "node", "component", "linked", F.explode("shingles").alias("shingle")
        )
        owners = node_shingles.groupBy("shingle").agg(
            _single_value_or_null("component"), _single_value_or_null("node")
        )
        exclusive_counts = (
            owners.filter(F.isnotnull("component")).groupBy("component", "node").count()
        )
        exclusive_counts = self.scratch.save(exclusive_counts)
        node_exclusive = exclusive_counts.filter(F.isnotnull("node")).select(
            "node", F.col("count").alias("own")
        )
        component_exclusive = exclusive_counts.groupBy("component").agg(
            F.sum("count").alias("inner")
        )
        component_shingles = (
            node_shingles.filter("linked").select("component", "shingle").distinct()
        )
        shared_counts = (
            component_shingles.groupBy("component")
            .count()
            .join(component_exclusive, "component", "left")
            .select(
                "component", (F.col("count") - F.zeroifnull("inner")).alias("exposed")
            )
        )
        overlap = F.least("exposed", F.col("n_shingles") - F.zeroifnull("own")).alias(
            "overlap"
        )
        joined = salted_join(nodes, shared_counts, "component", "node", "left")
        return joined.join(node_exclusive, "node", "left").select("node", overlap)

    def _tile_links(self, members: DataFrame, layout: DataFrame) -> DataFrame:
        node_hash = F.xxhash64("node")
        n_outer = F.col("outer_blocks")
        n_blocks = F.col("blocks")
        block = (
            F.when(n_blocks == 1, 0)
            .when(F.col("component") != F.col("largest"), F.pmod(node_hash, n_outer))
            .otherwise(n_outer + F.pmod(node_hash, n_blocks - n_outer))
        )
        partners = F.sequence(
            F.lit(0), F.when(F.col("block") < n_outer, n_blocks).otherwise(n_outer) - 1
        )
        members = members.select("bucket", "node", "component")
        tiled = (
            salted_join(members, layout, "bucket", "node", counts=layout)
            .withColumn("block", block)
            .select(*members.columns, "block", F.explode(partners).alias("partner"))
            .withColumn("low", F.least("block", "partner"))
            .withColumn("high", F.greatest("block", "partner"))
        )
        return self._search(tiled, "bucket", "low", "high")

    def _search(self, tiled: DataFrame, *tile_key: str) -> DataFrame:
        """Find links between each node's `block` and its `partner` block within each tile."""
        threshold = self.threshold
        tiles = tiled.join(self.sets, "node").groupBy(*tile_key)
        links = tiles.applyInArrow(
            lambda tile: _find_spanning_links(tile, threshold), _LINKS_SCHEMA
        )
        return self.scratch.save(links)

    def _connect(self, links: DataFrame) -> DataFrame:
        """Find connected components, contracting the graph in parallel until it fits in one task."""

        def connect_in_single_task(remaining_links: DataFrame) -> DataFrame:
            return remaining_links.coalesce(1).mapInArrow(_union_find, _LINKS_SCHEMA)

        return connected_components(
            links, self.scratch, LINKS_PER_TASK, connect_in_single_task
        )


def _single_value_or_null(column: str) -> Column:
    """Aggregate a column to its only distinct value in the group, or null if it has several."""
    return F.when(F.min(column) == F.max(column), F.min(column)).alias(column)


def _meets_jaccard_threshold(overlap, size_sum, threshold: Fraction):
    """Check the Jaccard threshold from two sets' overlap and summed sizes (columns or arrays)."""
    return (
        overlap * (threshold.denominator + threshold.numerator)
        >= size_sum * threshold.numerator
    )


def _tile_layout(members: DataFrame) -> DataFrame:
    """Compute the number of blocks for each bucket that spans multiple components.

    Members of the `largest` component get dedicated blocks, which are numbered after the
    `outer_blocks` holding all other members and are never compared with each other.
    """
    component_stats = members.groupBy("bucket", "component").agg(
        F.sum(F.col("n_shingles") + hyperminhash.BUCKETS).alias("weight"),
        F.count("*").alias("count"),
    )
    total_weight = F.sum("weight")
    max_weight = F.max("weight")
    outer_blocks = F.ceil((total_weight - max_weight) / SHINGLES_PER_BLOCK)
    blocks = outer_blocks + F.ceil(max_weight / SHINGLES_PER_BLOCK)
    layout = component_stats.groupBy("bucket").agg(
        F.count("*").alias("components"),
        F.sum("count").alias("count"),
        F.max_by("component", "weight").alias("largest"),
        outer_blocks.alias("outer_blocks"),
        F.when(total_weight > SHINGLES_PER_BLOCK, blocks).otherwise(1).alias("blocks"),
    )
    return layout.filter(F.col("components") > 1).drop("components")


def _find_spanning_links(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Merge components linked within one block or across two, and return the merges as edges."""
    sizes, blocks, partners, initial = (
        tile[name].to_numpy()
        for name in ("n_shingles", "block", "partner", "component")
    )
    registers = np.frombuffer(b"".join(tile["registers"].to_numpy()), np.uint16)
    registers = registers.reshape(len(tile), hyperminhash.BUCKETS)
    encoded = tile["shingles"].combine_chunks().flatten().dictionary_encode()
    shingles = encoded.indices.to_numpy()
    offsets = offsets_from_lengths(sizes)
    min_estimate = hyperminhash.estimate_lower_bound(float(threshold))
    components = initial.copy()
    for row in range(1, len(tile)):
        is_eligible = (blocks[:row] == partners[row]) & (
            components[:row] != components[row]
        )
        can_match = _meets_jaccard_threshold(
            np.minimum(sizes[:row], sizes[row]), sizes[:row] + sizes[row], threshold
        )
        candidates = np.flatnonzero(is_eligible & can_match)
        if len(candidates):
            estimates = hyperminhash.estimate_jaccard(
                registers[row], registers[candidates], sizes[row], sizes[candidates]
            )
            candidates = candidates[estimates >= min_estimate]
        if len(candidates):
            shingle_mask = np.zeros(len(encoded.dictionary), bool)
            shingle_mask[shingles[offsets[row] : offsets[row + 1]]] = True
            overlap = sum_runs(
                shingle_mask[
                    shingles[concat_ranges(offsets[candidates], sizes[candidates])]
                ],
                sizes[candidates],
            )
            matches = candidates[
                _meets_jaccard_threshold(
                    overlap, sizes[candidates] + sizes[row], threshold
                )
            ]
            components[np.isin(components, components[matches])] = components[row]
    merged = np.unique(
        np.stack([initial, components])[:, initial != components], axis=1
    )
    return pa.table({"node": merged[0], "component": merged[1]})


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parents[parent]
        return node

    for batch in batches:
        for left, right in zip(*batch.to_pydict().values(), strict=True):
            parents[find_root(left)] = find_root(right)
    nodes = np.fromiter(parents, np.int64)
    roots = np.fromiter(map(find_root, nodes.tolist()), np.int64)
    yield pa.record_batch({"node": nodes, "component": roots})
