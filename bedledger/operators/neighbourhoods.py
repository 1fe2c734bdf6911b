"""Compute exact sums over each point's neighbours within a radius by comparing bounding boxes.

Two boxes entirely within the radius of each other are aggregated without comparing their points.
Only box pairs that straddle the radius are subdivided, until every box is small enough, and then
compared point by point (the dual-tree method of Gray and Moore, "N-body problems in statistical
learning", 2000). A dense cluster of n points costs about O(n^1.5). Points are matched to boxes only
in partial aggregations and at the leaf level, where every box is small, so no join has a hot key.
"""

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bedledger.functions import geo
from bedledger.functions.rows import repartition_evenly
from bedledger.sources.scratch import Scratch

# Boxes are split until none exceeds this many points. Affects performance only, not results.
POINTS_PER_BOX = 16

_NUM_SPLIT_BUCKETS = 8


def sum_neighbours(
    points: DataFrame,
    key: str,
    value_cols: Sequence[str],
    radius_km: float,
    scratch: Scratch,
) -> DataFrame:
    """For each `key`, sum `value_cols` over the other points whose `place` is within the radius.

    A point's own values are never added, so even very large ones cause no precision loss in its sums.
    """
    position = F.col("position")
    max_chord = geo.chord_km(radius_km)
    points = scratch.save(
        points.withColumn("position", geo.to_cartesian(F.col("place")))
    )
    sums = [F.sum(name).alias(name) for name in value_cols]
    root_side = max_chord + geo.TOLERANCE_KM
    split_keys = [_cell_key(geo.to_grid_cell(position, root_side))]
    pairs = None
    box_totals = None
    while True:
        indexed = points.withColumns(
            {"parent": _path(split_keys[:-1]), "box": _path(split_keys)}
        )
        box_aggs = [*geo.bounding_box(position), F.count("*").alias("points"), *sums]
        boxes = scratch.save(indexed.groupBy("parent", "box").agg(*box_aggs))
        candidates = (
            _adjacent_box_pairs(boxes, root_side)
            if pairs is None
            else _children(pairs, boxes)
        )
        classified = scratch.save(_judge(candidates, value_cols, max_chord))
        pairs = classified.filter(~F.col("inside")).select("box", "other")
        contributions = classified.filter("inside").select("box", *value_cols)
        if box_totals is not None:
            inherited = boxes.select("parent", "box").join(
                box_totals.toDF("parent", *value_cols), "parent"
            )
            contributions = contributions.unionByName(inherited.drop("parent"))
        box_totals = contributions.groupBy("box").agg(*sums)
        if (
            split_key := _next_split_key(boxes, key, len(split_keys), root_side)
        ) is None:
            break
        split_keys.append(split_key)
    by_box = indexed.select(key, "box").join(box_totals, "box", "left").drop("box")
    partial_sums = by_box.unionByName(
        _join_neighbour_points(pairs, indexed, key, value_cols, radius_km)
    )
    return partial_sums.groupBy(key).agg(*sums).fillna(0, list(value_cols))


def _next_split_key(
    boxes: DataFrame, key: str, level: int, root_side: float
) -> Column | None:
    """Return a key that splits the widest oversized box, if any; coincident points split by hash."""
    extent = F.greatest(
        *(F.col("high")[axis] - F.col("low")[axis] for axis in geo.AXES)
    )
    (max_extent,) = (
        boxes.filter(F.col("points") > POINTS_PER_BOX).agg(F.max(extent)).first()
    )
    if max_extent is None:
        return None
    if max_extent < geo.TOLERANCE_KM:
        return F.pmod(F.xxhash64(F.lit(level), key), F.lit(_NUM_SPLIT_BUCKETS)).cast(
            "string"
        )
    # Divide the root side length by a power of two to keep grids aligned and avoid slivers.
    depth = math.floor(math.log2(root_side / max_extent)) + 1
    return _cell_key(geo.to_grid_cell(F.col("position"), root_side / 2**depth))


def _cell_key(cell: Column, offset: Column | None = None) -> Column:
    return F.concat_ws(
        ":", *(cell[a] if offset is None else cell[a] + offset[a] for a in geo.AXES)
    )


def _path(steps: Sequence[Column]) -> Column:
    return F.concat_ws("/", *steps)


def _pack_as_struct(rows: DataFrame, key: str, key_alias: str, name: str) -> DataFrame:
    return rows.select(F.col(key).alias(key_alias), F.struct("*").alias(name))


def _adjacent_box_pairs(boxes: DataFrame, side: float) -> DataFrame:
    """Pair each top-level box (`origin`) with itself and every adjacent box (`target`)."""
    offsets = [
        F.struct(
            *(
                F.lit(delta).alias(axis)
                for axis, delta in zip(geo.AXES, offset, strict=True)
            )
        )
        for offset in itertools.product((-1, 0, 1), repeat=len(geo.AXES))
    ]
    probes = boxes.select(
        F.struct("*").alias("origin"), F.explode(F.array(*offsets)).alias("shift")
    )
    target_key = _cell_key(geo.to_grid_cell(F.col("origin.low"), side), F.col("shift"))
    return probes.withColumn("other", target_key).join(
        _pack_as_struct(boxes, "box", "other", "target"), "other"
    )


def _children(pairs: DataFrame, members: DataFrame, of: str = "parent") -> DataFrame:
    """Expand each box pair into the cross product of its members, as `origin` and `target`."""
    origins = _pack_as_struct(members, of, "box", "origin")
    targets = _pack_as_struct(members, of, "other", "target")
    return repartition_evenly(pairs).join(origins, "box").join(targets, "other")


def _judge(
    candidates: DataFrame, value_cols: Sequence[str], max_chord: float
) -> DataFrame:
    """Prune out-of-range box pairs and flag those entirely within range as `inside`.

    A box is never `inside` itself, since its totals include each point's own values.
    """
    origin, target = F.col("origin"), F.col("target")
    min_dist, max_dist = geo.box_distance_bounds(
        origin["low"], origin["high"], target["low"], target["high"]
    )
    return candidates.filter(min_dist <= max_chord).select(
        origin["box"].alias("box"),
        target["box"].alias("other"),
        ((max_dist <= max_chord) & (origin["box"] != target["box"])).alias("inside"),
        *(target[name].alias(name) for name in value_cols),
    )


def _join_neighbour_points(
    pairs: DataFrame,
    points: DataFrame,
    key: str,
    value_cols: Sequence[str],
    radius_km: float,
) -> DataFrame:
    origin, target = F.col("origin"), F.col("target")
    coords = (
        point[field] for point in (origin, target) for field in ("place", "position")
    )
    neighbours = _children(pairs, points.drop("parent"), of="box").filter(
        (origin[key] != target[key]) & geo.is_within_radius(*coords, radius_km)
    )
    return neighbours.select(
        origin[key].alias(key), *(target[n].alias(n) for n in value_cols)
    )
