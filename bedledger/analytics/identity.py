"""Entity resolution for duplicate hospital records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedledger.functions.rows import repartition_evenly
from bedledger.functions.text import normalize_name
from bedledger.operators.components import connected_components, relabel_by_component
from bedledger.operators.similarity import find_similar_texts
from bedledger.sources.scratch import Scratch

HOSPITALS_PER_BLOCK = 200


def find_similar_names(hospitals: DataFrame, max_edits: int = 2) -> DataFrame:
    """Find hospital pairs in the same ZIP code whose normalized names are within `max_edits` edits.

    Fuzzy matching runs once per distinct name; hospitals are joined back only to list the matching
    pairs. To avoid skew when thousands of hospitals share a name, they are hashed into blocks and
    the block pairs are repartitioned across all tasks.
    """
    scratch = Scratch(hospitals.sparkSession)
    name = normalize_name(F.col("hospital_name"))
    hospital_names = scratch.save(
        hospitals.select(
            F.col("zip").alias("group"), name.alias("text"), "hospital_pk"
        ).dropna()
    )
    name_counts = scratch.save(hospital_names.groupBy("group", "text").count())
    duplicate_names = name_counts.filter(F.col("count") > 1)
    matches = find_similar_texts(name_counts.drop("count"), max_edits, scratch)
    pairs = matches.union(duplicate_names.select("group", "text", "text", F.lit(0)))
    num_blocks = F.ceil(F.coalesce("count", F.lit(1)) / HOSPITALS_PER_BLOCK)
    for side in ("a", "b"):
        with_counts = pairs.join(
            duplicate_names.toDF("group", f"text_{side}", "count"),
            _name_key_columns(side),
            "left",
        )
        pairs = with_counts.withColumn(
            side, F.explode(F.sequence(F.lit(0), num_blocks - 1))
        ).drop("count")
    block_id = F.pmod(F.xxhash64("hospital_pk"), num_blocks).alias("block")
    members = (
        hospital_names.join(duplicate_names, ["group", "text"], "left")
        .groupBy("group", "text", block_id)
        .agg(F.collect_list("hospital_pk"))
    )
    for side in ("a", "b"):
        join_keys = [*_name_key_columns(side), side]
        pairs = pairs.join(members.toDF(*join_keys, f"members_{side}"), join_keys)
    left_pk, right_pk = F.col("one"), F.col("other")
    return (
        repartition_evenly(pairs)
        .withColumn("one", F.explode("members_a"))
        .withColumn("other", F.explode("members_b"))
        .filter((F.col("edits") > 0) | (left_pk < right_pk))
        .select(
            F.least(left_pk, right_pk).alias("hospital_a"),
            F.greatest(left_pk, right_pk).alias("hospital_b"),
            F.col("group").alias("zip"),
            "edits",
        )
    )


def link_duplicates(hospitals: DataFrame) -> DataFrame:
    """Group hospitals into facilities by transitive name or address matches within a ZIP code.

    Names and addresses are the graph's nodes, and each hospital is one edge between its name and
    its address. This avoids pairwise comparison of hospitals that share a value.
    """
    scratch = Scratch(hospitals.sparkSession)
    name_key, address_key = (
        F.concat(
            F.lit(f"{column} "), F.col("zip"), F.lit(" "), normalize_name(F.col(column))
        )
        for column in ("hospital_name", "address")
    )
    fallback_key = F.concat(F.lit("key "), "hospital_pk")
    match_keys = scratch.save(
        hospitals.select(
            "hospital_pk",
            F.coalesce(name_key, address_key, fallback_key).alias("node"),
            address_key.alias("address"),
        )
    )
    # Only addresses shared by different names need edges: link each name to the address's min name.
    with_address = match_keys.filter(F.isnotnull("address"))
    shared_addresses = scratch.save(
        with_address.groupBy("address")
        .agg(F.min("node").alias("first"), F.max("node").alias("last"))
        .filter(F.col("first") != F.col("last"))
    )
    edges = with_address.join(shared_addresses, "address").select("node", "first")
    members = relabel_by_component(
        match_keys, "node", connected_components(edges, scratch)
    )
    facilities = scratch.save(
        members.groupBy("node").agg(
            F.min("hospital_pk").alias("facility_pk"), F.count("*").alias("members")
        )
    )
    return members.join(facilities, "node").select(
        "hospital_pk", "facility_pk", "members"
    )


def _name_key_columns(side: str) -> list[str]:
    return ["group", f"text_{side}"]
