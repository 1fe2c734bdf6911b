"""Imputation of missing hospital states by longest ZIP code prefix match."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedledger.functions.rows import last_per
from bedledger.operators.repairs import PLACEHOLDERS
from bedledger.schemas import HOSPITALS

_ZIP_DIGITS = 5
_MIN_PREFIX_LENGTH = 2


def infer_states(hospitals: DataFrame) -> DataFrame:
    """Impute missing states and label each state's `origin` as stored, inferred or unknown.

    Uses the most frequent known state among hospitals sharing the longest ZIP prefix (at least two
    `digits`), breaking ties alphabetically. For inferred states, `voters` is the number of matching
    hospitals with a known state and `share` is the fraction of them in the chosen state.
    """
    state, zip_code = F.col("state"), F.col("zip")
    valid_zip = F.when(
        zip_code.between(0, 10**_ZIP_DIGITS - 1), zip_code.cast("string")
    )
    normalized = hospitals.withColumns(
        {
            "state": F.when(~state.isin(*PLACEHOLDERS), state),
            "code": F.lpad(valid_zip, _ZIP_DIGITS, "0"),
        }
    )
    zip_counts = normalized.filter(F.isnotnull("code")).groupBy("code", "state").count()
    prefix_lengths = F.sequence(F.lit(_MIN_PREFIX_LENGTH), F.lit(_ZIP_DIGITS))
    prefixes = zip_counts.withColumn("digits", F.explode(prefix_lengths))
    prefixes = prefixes.withColumn("area", F.left("code", "digits"))
    state_counts = (
        prefixes.dropna().groupBy("area", "state").agg(F.sum("count").alias("votes"))
    )
    top_states = state_counts.groupBy("area").agg(
        F.min(F.struct(-F.col("votes"), state))["state"].alias("elected"),
        F.sum("votes").alias("voters"),
        (F.max("votes") / F.sum("votes")).alias("share"),
    )
    to_impute = prefixes.filter(state.isNull()).select(
        F.col("code").alias("asked"), "digits", "area"
    )
    # Safe to broadcast: one row per ZIP code, so at most 100,000 rows.
    state_lookup = F.broadcast(
        last_per(to_impute.join(top_states, "area"), ["asked"], "digits")
    )
    origin = F.when(state.isNotNull(), "stored").when(
        F.isnotnull("elected"), "inferred"
    )
    return (
        normalized.withColumn("asked", F.when(state.isNull(), F.col("code")))
        .join(state_lookup, "asked", "left")
        .withColumns(
            {
                "origin": origin.otherwise("unknown"),
                "state": F.coalesce(state, "elected"),
            }
        )
        .select(*HOSPITALS.columns, "origin", "digits", "voters", "share")
    )
