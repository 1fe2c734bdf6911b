"""Estimate a hospital's quality rating from its profile and bed measures.

Ridge regressions are cross-fitted: hospitals are split into folds, and each fold is predicted by a
model trained on the others. A hospital's own rating therefore never leaks into its estimate, and
the error on rated hospitals indicates the accuracy of the estimates for unrated ones.
"""

from functools import partial

from pyspark.ml.feature import FeatureHasher, VectorAssembler, VectorSizeHint
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bedledger.functions.measures import clamp, non_negative
from bedledger.functions.rows import union_all
from bedledger.models.training import assemble_features, warn_model_fallback
from bedledger.operators.repairs import get_daily_ratings
from bedledger.operators.snapshots import latest_snapshot
from bedledger.parallel import run_concurrently
from bedledger.schemas import ADULT_BEDS, ADULT_USED, COVID_BEDS, ICU_BEDS, ICU_USED
from bedledger.sources.scratch import Scratch

LOWEST_RATING, HIGHEST_RATING = 1.0, 5.0

_CATEGORICAL_COLUMNS = ["type", "ownership", "emergency_services"]
_NUM_HASH_FEATURES = 256
_RIDGE_PENALTY = 0.01
_MAX_RATIO = 1.2
# Some hospitals report a day count (0 to 7) instead of their occupied adult beds.
_MAX_DAY_COUNT = 7


def estimate_ratings(
    hospitals: DataFrame, beds: DataFrame, ratings: DataFrame, num_folds: int = 5
) -> DataFrame:
    """Return each hospital's `rating` in the latest snapshot, if any, and its model `estimate`."""
    labels = get_daily_ratings(latest_snapshot(ratings, "day")).select(
        "hospital", "rating"
    )
    # Hash the name and location rather than the key, so duplicate hospitals share a fold.
    fold = F.pmod(
        F.xxhash64("hospital_name", "zip", "county_name"), F.lit(num_folds)
    ).alias("fold")
    profiles = hospitals.select(
        F.col("hospital_pk").alias("hospital"), fold, *_CATEGORICAL_COLUMNS
    )
    bed_features = _aggregate_bed_features(beds)
    dataset = Scratch(hospitals.sparkSession).save(
        profiles.join(bed_features, "hospital", "left").join(labels, "hospital", "left")
    )
    examples = _with_features(dataset, bed_features.drop("hospital").columns)
    tasks = {fold: partial(_predict_fold, examples, fold) for fold in range(num_folds)}
    estimate = clamp(F.col("prediction"), LOWEST_RATING, HIGHEST_RATING)
    return union_all(run_concurrently(hospitals.sparkSession, tasks).values()).select(
        F.col("hospital").alias("hospital_pk"), "rating", estimate.alias("estimate")
    )


def _aggregate_bed_features(beds: DataFrame) -> DataFrame:
    def mean_ratio(numerator: Column, denominator: str) -> Column:
        return F.avg(
            clamp(F.try_divide(numerator, non_negative(denominator)), 0, _MAX_RATIO)
        )

    adult_used = F.when(F.col(ADULT_USED) > _MAX_DAY_COUNT, F.col(ADULT_USED))
    return beds.groupBy("hospital").agg(
        F.avg(F.log1p(non_negative(ADULT_BEDS))).alias("log_beds"),
        mean_ratio(adult_used, ADULT_BEDS).alias("occupancy"),
        mean_ratio(non_negative(ICU_USED), ICU_BEDS).alias("icu_occupancy"),
        mean_ratio(non_negative(ICU_BEDS), ADULT_BEDS).alias("icu_share"),
        mean_ratio(non_negative(COVID_BEDS), ADULT_BEDS).alias("covid_share"),
    )


def _with_features(df: DataFrame, numeric_cols: list[str]) -> DataFrame:
    """Add the `features` vector, with numeric nulls set to 0 and flagged by missing indicators."""
    null_flags = [F.isnull(name).cast("int") for name in numeric_cols]
    vectorized = df.withColumn(
        "numbers", assemble_features([*numeric_cols, *null_flags])
    )
    hasher = FeatureHasher(
        inputCols=_CATEGORICAL_COLUMNS,
        outputCol="kinds",
        numFeatures=_NUM_HASH_FEATURES,
    )
    assembler = VectorAssembler(inputCols=["numbers", "kinds"], outputCol="features")
    size_hint = VectorSizeHint(
        inputCol="numbers", size=2 * len(numeric_cols), handleInvalid="optimistic"
    )
    return assembler.transform(hasher.transform(size_hint.transform(vectorized)))


def _predict_fold(examples: DataFrame, fold: int) -> DataFrame:
    in_fold = F.col("fold") == fold
    training_set = examples.filter(~in_fold & F.isnotnull("rating"))
    if training_set.isEmpty():
        warn_model_fallback(
            f"fold {fold} of the rating model", "it gives the middle rating"
        )
        midpoint = F.lit((LOWEST_RATING + HIGHEST_RATING) / 2)
        return examples.filter(in_fold).withColumn("prediction", midpoint)
    model = LinearRegression(
        labelCol="rating", regParam=_RIDGE_PENALTY, solver="normal"
    ).fit(training_set)
    return model.transform(examples.filter(in_fold))
