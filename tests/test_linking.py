"""Check connected components, name matching and spatial search by brute force on synthetic data."""

import itertools
import math
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from bedledger.analytics import geography, identity
from bedledger.operators import neighbourhoods, proximity, similarity
from bedledger.operators.components import connected_components
from bedledger.operators.joins import salted_join
from bedledger.plans import analysis
from bedledger.plans.sql import load_sql
from bedledger.schemas import (
    ADULT_BEDS,
    BEDS,
    HOSPITALS,
    ICU_BEDS,
    ICU_USED,
    WEEK,
    Table,
)
from bedledger.sources.scratch import Scratch
from tests.building import TABLES, create_df, write_tables
from tests.comparing import assert_same_rows, run_sql, collect_tuples

EDGES = Table("edges", {"a": "bigint", "b": "bigint"})


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain = [(n, n + 1) for n in range(300)]
    star = [(n, 1000) for n in range(1001, 2000)]
    edges = [{"a": a, "b": b} for a, b in [*chain, *star, *star, (7, 6), (5000, 5000)]]
    members = {}
    components_df = connected_components(create_df(spark, EDGES, edges), Scratch(spark))
    for node, component in collect_tuples(components_df):
        members.setdefault(component, []).append(node)
    assert sorted(map(sorted, members.values())) == [
        [*range(301)],
        [*range(1000, 2000)],
    ]


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev, row = row, [i]
        for j, right_char in enumerate(right, start=1):
            row.append(
                min(prev[j] + 1, row[-1] + 1, prev[j - 1] + (left_char != right_char))
            )
    return row[-1]


@pytest.mark.parametrize("small_bucket", [similarity.SMALL_BUCKET, 3])
def test_finds_all_similar_name_pairs(spark, monkeypatch, small_bucket):
    monkeypatch.setattr(similarity, "SMALL_BUCKET", small_bucket)
    rng = random.Random(3)
    hospitals = [
        {
            "hospital_pk": f"{n:03}",
            "zip": rng.choice([1, 1, 1, 2, None]),
            "hospital_name": rng.choice(["{}", "{} CLINIC", "ST {} clinic"]).format(
                "".join(rng.choices("aBCé😀 ", k=rng.randrange(7)))
            ),
        }
        for n in range(350)
    ]
    normalised = [
        (row["hospital_pk"], row["zip"], b" ".join(words).upper().decode())
        for row in hospitals
        if row["zip"] and (words := row["hospital_name"].encode().split())
    ]
    expected = [
        (a, b, zip_a, distance)
        for (a, zip_a, name_a), (b, zip_b, name_b) in itertools.combinations(
            normalised, 2
        )
        if zip_a == zip_b and (distance := edit_distance(name_a, name_b)) <= 2
    ]
    assert {distance for *_, distance in expected} == {0, 1, 2}
    assert_same_rows(
        identity.find_similar_names(create_df(spark, HOSPITALS, hospitals)), expected
    )


def test_long_names_are_compared_without_truncation(spark):
    prefix = "GENERAL " * 370
    names = {"a": f"{prefix}ABC", "b": f"X{prefix}AB", "c": f"{prefix}XYZ"}
    rows = [
        {"hospital_pk": key, "zip": 1, "hospital_name": name}
        for key, name in names.items()
    ]
    assert collect_tuples(
        identity.find_similar_names(create_df(spark, HOSPITALS, rows))
    ) == [("a", "b", 1, 2)]


def test_matches_many_long_names_with_common_prefix_and_suffix(spark):
    codes = [f"{number:05}" for number in random.Random(1).sample(range(10**5), 300)]
    name = "GENERAL " * 200 + "{}" + " HOSPITAL" * 100
    rows = [
        {"hospital_pk": code, "zip": 1, "hospital_name": name.format(code)}
        for code in codes
    ]
    expected = [
        (a, b, 1, distance)
        for a, b in itertools.combinations(sorted(codes), 2)
        if (distance := edit_distance(a, b)) <= 2
    ]
    assert_same_rows(
        identity.find_similar_names(create_df(spark, HOSPITALS, rows)), expected
    )


@pytest.fixture(scope="module")
def crowded_folder(tmp_path_factory) -> str:
    """Write tables with dense, co-located, antimeridian and polar clusters of hospitals."""
    rng = random.Random(5)
    clusters = [
        (-80, 40, 0.35, 350),
        (-80.1, 40.1, 0.01, 200),
        (-80.2, 39.9, 1e-6, 100),
    ]
    clusters += [(-79.9, 40, 0, 80), (180, -20, 0.15, 150), (0, 89.85, 0.04, 120)]
    tables = {table.name: [] for table in TABLES}
    for lon, lat, stddev, count in clusters:
        for _ in range(count):
            key = f"{rng.random():.12f}"
            longitude = (
                rng.gauss(lon, stddev / math.cos(math.radians(lat))) + 180
            ) % 360 - 180
            location = {
                "longitude": longitude,
                "latitude": min(rng.gauss(lat, stddev), 89.999),
            }
            measures = {
                ADULT_BEDS: rng.choice([None, -1, 20.5]),
                ICU_USED: rng.randrange(6, 12),
            }
            tables["hospitals"].append({"hospital_pk": key, **location})
            week = date(2022, 7, rng.choice([1, 8, 8, 8]))
            tables["hospital_beds"].append(
                {"hospital": key, WEEK: week, ICU_BEDS: 10, **measures}
            )
    return write_tables(tables, tmp_path_factory.mktemp("crowded"))


@pytest.mark.parametrize(
    "query",
    [
        analysis.nearest_free_icu,
        analysis.beds_within_radius,
        analysis.hospital_service_areas,
    ],
)
def test_spatial_searches_are_exact_in_dense_regions(
    spark, monkeypatch, crowded_folder, query
):
    monkeypatch.setattr(proximity, "SPARSE_CELL", 8)
    expected = run_sql(load_sql(query.__name__), crowded_folder)
    assert_same_rows(query(spark, crowded_folder), expected)


def count_rows_per_partition(df) -> list[int]:
    return [
        count for _, count in collect_tuples(df.groupBy(F.spark_partition_id()).count())
    ]


def test_identical_name_pairs_are_balanced_across_partitions(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    rows = [
        {"hospital_pk": str(n), "zip": 1, "hospital_name": "SAME"} for n in range(3000)
    ]
    counts = count_rows_per_partition(
        identity.find_similar_names(create_df(spark, HOSPITALS, rows))
    )
    assert sum(counts) == 3000 * 2999 // 2
    assert max(counts) < 2 * sum(counts) / 8


def test_salted_join_distributes_hot_key_and_preserves_rows(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    skewed_df = spark.range(30_000).selectExpr(
        "id", "if(id % 2 = 0, 0, nullif(id, 7)) AS key"
    )
    lookup_df = spark.range(20_000).selectExpr("id AS key", "1 AS found")
    joined_df = salted_join(skewed_df, lookup_df, "key", "id", "left")
    assert collect_tuples(joined_df.agg(F.count("*"), F.sum("found"))) == [
        (30_000, 15_000 + 9_999)
    ]
    assert max(count_rows_per_partition(joined_df)) < 2 * 30_000 / 8


@pytest.mark.parametrize("latitude", [40.0, 40.01])
def test_radius_sum_excludes_own_beds_without_precision_loss(spark, latitude):
    sites = {"huge": (40.0, 1e18), "small": (latitude, 20.5)}
    hospitals = [
        {"hospital_pk": k, "longitude": 0, "latitude": y} for k, (y, _) in sites.items()
    ]
    beds = [
        {"hospital": k, WEEK: date(2022, 7, 1), ADULT_BEDS: n}
        for k, (_, n) in sites.items()
    ]
    nearby_df = geography.beds_within_radius(
        create_df(spark, HOSPITALS, hospitals), create_df(spark, BEDS, beds)
    )
    assert dict(collect_tuples(nearby_df, "hospital_pk", "adult_beds")) == {
        "huge": 20.5,
        "small": 1e18,
    }


def test_sum_neighbours_scales_subquadratically_with_density(spark, monkeypatch):
    pair_counts = []
    original_children = neighbourhoods._children

    def children_spy(*args, **kwargs):
        pairs = original_children(*args, **kwargs)
        pair_counts[-1] += pairs.count()
        return pairs

    monkeypatch.setattr(neighbourhoods, "_children", children_spy)
    location = F.struct(
        (0.9 * F.rand(1)).alias("longitude"), (0.9 * F.rand(99)).alias("latitude")
    )
    for size in (5000, 20_000):
        pair_counts.append(0)
        points = spark.range(size).select(
            "id", location.alias("place"), F.lit(1).alias("beds")
        )
        neighbourhoods.sum_neighbours(points, "id", ["beds"], 25, Scratch(spark))
    assert pair_counts[1] < 9 * pair_counts[0]
