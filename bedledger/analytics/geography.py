"""Hospital proximity analyses using great-circle distance and the latest week's bed data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedledger.functions.measures import (
    ICU_STRAIN_THRESHOLD,
    icu_occupancy,
    non_negative,
)
from bedledger.functions.rows import first_per
from bedledger.operators import proximity
from bedledger.operators.components import connected_components, relabel_by_component
from bedledger.operators.neighbourhoods import sum_neighbours
from bedledger.operators.snapshots import latest_snapshot
from bedledger.schemas import ADULT_BEDS, ICU_BEDS, ICU_USED, WEEK
from bedledger.sources.scratch import Scratch


def find_nearest_available_icu(
    hospitals: DataFrame, beds: DataFrame, radius_km: float = 50
) -> DataFrame:
    """For each strained ICU, find the nearest unstrained ICU with a free bed within the radius."""
    scratch = Scratch(hospitals.sparkSession)
    occupancy = F.col("occupancy")
    free_beds = F.col("free_beds")
    icus = scratch.save(
        _get_geocoded_hospitals(hospitals, beds)
        .withColumns(
            {
                "occupancy": icu_occupancy(),
                "free_beds": F.col(ICU_BEDS) - F.col(ICU_USED),
            }
        )
        .select("hospital_pk", "place", occupancy, free_beds)
        .dropna()
    )
    strained_icus = icus.filter(occupancy >= ICU_STRAIN_THRESHOLD).drop("free_beds")
    available_icus = icus.filter((occupancy < ICU_STRAIN_THRESHOLD) & (free_beds >= 1))
    candidates = available_icus.select(
        "place", F.col("hospital_pk").alias("nearest_pk"), free_beds
    )
    nearest = proximity.nearest_within(
        strained_icus.select("place").distinct(),
        first_per(candidates, ["place"], "nearest_pk"),
        "nearest_pk",
        radius_km,
        scratch,
    )
    return strained_icus.join(scratch.save(nearest), "place", "left").select(
        "hospital_pk", occupancy, "nearest_pk", "distance_km", free_beds
    )


def beds_within_radius(
    hospitals: DataFrame, beds: DataFrame, radius_km: float = 25
) -> DataFrame:
    """Count each hospital's neighbours within `radius_km` and sum their reported beds."""
    scratch = Scratch(hospitals.sparkSession)
    measures = {
        "neighbours": F.lit(1),
        "reporting": F.isnotnull(WEEK).cast("int"),
        "adult_beds": F.zeroifnull(non_negative(ADULT_BEDS)),
        "icu_beds": F.zeroifnull(non_negative(ICU_BEDS)),
    }
    points = (
        _get_geocoded_hospitals(hospitals, beds)
        .withColumns(measures)
        .select("hospital_pk", "place", *measures)
    )
    return sum_neighbours(points, "hospital_pk", list(measures), radius_km, scratch)


def cluster_service_areas(
    hospitals: DataFrame, beds: DataFrame, link_km: float = 10
) -> DataFrame:
    """Build service areas by single-linkage clustering and compute each hospital's bed share."""
    scratch = Scratch(hospitals.sparkSession)
    hospital_beds = scratch.save(
        _get_geocoded_hospitals(hospitals, beds).select(
            "hospital_pk",
            "place",
            proximity.patch_key(F.col("place"), link_km).alias("area"),
            F.zeroifnull(non_negative(ADULT_BEDS)).alias("beds"),
        )
    )
    edges = proximity.find_linked_patches(
        hospital_beds.select("place").distinct(), link_km, scratch
    )
    members = relabel_by_component(
        hospital_beds, "area", connected_components(edges, scratch)
    )
    areas = members.groupBy("area").agg(
        F.min("hospital_pk").alias("area_pk"),
        F.count("*").alias("members"),
        F.sum("beds").alias("area_beds"),
    )
    bed_share = F.try_divide("beds", "area_beds").alias("bed_share")
    return members.join(scratch.save(areas), "area").select(
        "hospital_pk", "area_pk", "members", "area_beds", bed_share
    )


def _get_geocoded_hospitals(hospitals: DataFrame, beds: DataFrame) -> DataFrame:
    """Return hospitals with coordinates (`place`), left-joined to the latest week's bed rows."""
    coordinates = ["longitude", "latitude"]
    geocoded = hospitals.dropna(subset=coordinates).select(
        "hospital_pk", F.struct(*coordinates).alias("place")
    )
    latest_beds = latest_snapshot(beds).withColumnRenamed("hospital", "hospital_pk")
    return geocoded.join(latest_beds, "hospital_pk", "left")
