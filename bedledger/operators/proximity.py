"""Exact spatial radius searches that avoid pairwise comparisons in dense regions.

A *place* is a struct of `longitude` and `latitude`; inputs must be unique by place. Space is
partitioned into cubic grid cells. Pairwise distances are computed only against places in nearby
sparse cells. Dense cells are subdivided into boxes, and a box is expanded only if its distance
bounds are inconclusive. A city with a third of all places therefore adds a few levels, while
sparse data needs only one. Joins on heavily probed cells are salted to handle skew.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bedledger.functions.geo import (
    AXES,
    TOLERANCE_KM,
    bounding_box,
    to_grid_cell,
    chord_km,
    great_circle_km,
    is_within_radius,
    box_distance_bounds,
    to_cartesian,
)
from bedledger.functions.rows import repartition_evenly, union_all
from bedledger.operators.joins import salted_join
from bedledger.sources.scratch import Scratch

# Maximum number of places in a sparse cell.
SPARSE_CELL = 64

_SPLITS_PER_AXIS = 4


class _RadiusSearchResult(NamedTuple):
    """Radius search results for each `origin`.

    `pairs` contains the targets within the radius found by pairwise comparison, with their
    `distance_km`. `boxes` contains, per level, the boxes in range with their `near` and `far`
    distance bounds, whether they are fully `inside` the radius, and the requested aggregates.
    """

    pairs: DataFrame
    boxes: list[DataFrame]


def nearest_within(
    origins: DataFrame,
    targets: DataFrame,
    tie_break_col: str,
    radius_km: float,
    scratch: Scratch,
) -> DataFrame:
    """Return the nearest target and its `distance_km` for each origin `place` with one in range."""

    def filter_candidate_boxes(boxes: DataFrame) -> DataFrame:
        upper_bound = F.min("far").over(Window.partitionBy("origin"))
        return boxes.withColumn("certain", upper_bound).filter(
            F.col("near") <= F.col("certain")
        )

    pairs = _search(
        origins, targets, radius_km, [], filter_candidate_boxes, scratch
    ).pairs
    payload_cols = [
        name for name in targets.columns if name not in ("place", tie_break_col)
    ]
    nearest = F.min(F.struct("distance_km", tie_break_col, *payload_cols)).alias("best")
    return (
        pairs.groupBy(F.col("origin").alias("place"))
        .agg(nearest)
        .select("place", "best.*")
    )


def patch_key(place: Column, radius_km: float) -> Column:
    """Return the key of a place's patch: a grid cell whose places are all within `radius_km` of each other."""
    cell = to_grid_cell(
        to_cartesian(place), _initial_cell_size(radius_km) / _SPLITS_PER_AXIS
    )
    return F.concat_ws(":", *(cell[axis] for axis in AXES))


def find_linked_patches(
    places: DataFrame, radius_km: float, scratch: Scratch
) -> DataFrame:
    """Return pairs of patches with places within the radius of each other; see `patch_key`."""
    origin_patch = patch_key(F.col("origin"), radius_km).alias("own_patch")

    def filter_unlinked_boxes(boxes: DataFrame) -> DataFrame:
        cross_patch = boxes.select("*", origin_patch).filter(
            F.col("own_patch") != F.col("patch")
        )
        links = scratch.save(
            cross_patch.filter("inside").select("own_patch", "patch").distinct()
        )
        return cross_patch.join(links, links.columns, "left_anti")

    # Patches are the first-level boxes, so every box belongs to exactly one patch.
    targets = places.select(
        "place", patch_key(F.col("place"), radius_km).alias("patch")
    )
    aggregates = [F.min("patch").alias("patch")]
    result = _search(
        places, targets, radius_km, aggregates, filter_unlinked_boxes, scratch
    )
    matches = [result.pairs, *(boxes.filter("inside") for boxes in result.boxes)]
    return union_all(df.select(origin_patch, "patch") for df in matches)


def _search(
    origins: DataFrame,
    targets: DataFrame,
    radius_km: float,
    aggregates: Sequence[Column],
    select_boxes_to_expand: Callable[[DataFrame], DataFrame],
    scratch: Scratch,
) -> _RadiusSearchResult:
    side = _initial_cell_size(radius_km)
    probes = _probe_cells(origins, side)
    targets = targets.withColumn("position", to_cartesian(F.col("place")))
    pairs, boxes = [], []
    while True:
        targets = targets.withColumn("cell", to_grid_cell(F.col("position"), side))
        dense_cells = scratch.save(
            targets.groupBy("cell").count().filter(F.col("count") > SPARSE_CELL)
        )
        if side < TOLERANCE_KM or dense_cells.isEmpty():
            pairs.append(salted_join(probes, targets, "cell", "origin"))
            break
        sparse_targets = targets.join(dense_cells, "cell", "left_anti")
        pairs.append(salted_join(probes, sparse_targets, "cell", "origin"))
        side /= _SPLITS_PER_AXIS
        targets = scratch.save(targets.join(dense_cells, "cell", "left_semi"))
        boxes.append(_boxes_within_radius(probes, targets, side, radius_km, aggregates))
        next_probes = select_boxes_to_expand(boxes[-1]).select(
            "origin", "centre", F.col("box").alias("cell")
        )
        probes = scratch.save(next_probes)
        if probes.isEmpty():
            break
    return _RadiusSearchResult(
        _filter_within_radius(union_all(pairs), radius_km), boxes
    )


def _filter_within_radius(pairs: DataFrame, radius_km: float) -> DataFrame:
    origin, place = F.col("origin"), F.col("place")
    in_range = pairs.filter(
        is_within_radius(origin, F.col("centre"), place, F.col("position"), radius_km)
    )
    return in_range.withColumn("distance_km", great_circle_km(origin, place))


def _initial_cell_size(radius_km: float) -> float:
    return 2 * (chord_km(radius_km) + TOLERANCE_KM)


def _probe_cells(origins: DataFrame, side: float) -> DataFrame:
    """Explode each origin into the eight first-level cells its search radius can intersect."""
    probes = repartition_evenly(origins.select(F.col("place").alias("origin")))
    probes = probes.withColumn("centre", to_cartesian(F.col("origin")))
    for axis in AXES:
        lower = F.floor(F.col("centre")[axis] / side - 0.5)
        probes = probes.withColumn(axis, F.explode(F.array(lower, lower + 1)))
    return probes.select("origin", "centre", F.struct(*AXES).alias("cell"))


def _boxes_within_radius(
    probes: DataFrame,
    targets: DataFrame,
    side: float,
    radius_km: float,
    aggregates: Sequence[Column],
) -> DataFrame:
    position = F.col("position")
    centre = F.col("centre")
    boxes = targets.groupBy("cell", to_grid_cell(position, side).alias("box")).agg(
        *bounding_box(position), *aggregates
    )
    min_dist, max_dist = box_distance_bounds(
        F.col("low"), F.col("high"), centre, centre
    )
    chord_radius = chord_km(radius_km)
    with_bounds = salted_join(probes, boxes, "cell", "origin").withColumns(
        {"near": min_dist, "far": max_dist}
    )
    return with_bounds.filter(F.col("near") <= chord_radius).withColumn(
        "inside", F.col("far") <= chord_radius
    )
