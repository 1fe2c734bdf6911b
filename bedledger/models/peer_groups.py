"""Cluster hospitals into peer groups by size, occupancy and ICU share."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedledger.functions.measures import non_negative
from bedledger.models.training import assemble_features, warn_model_fallback
from bedledger.parallel import run_concurrently
from bedledger.schemas import ADULT_BEDS, ADULT_USED, ICU_BEDS
from bedledger.sources.scratch import Scratch

CLUSTER_FEATURES = ("log_beds", "occupancy", "icu_share")

# K-means can converge to a poor local optimum, so keep the best of several initializations.
_NUM_INITIALIZATIONS = 3
_MAX_ITERATIONS = 100
_TOLERANCE = 1e-3


def build_hospital_features(beds: DataFrame) -> DataFrame:
    """Compute `CLUSTER_FEATURES` for each hospital with beds, averaging non-negative measures."""
    measures = {"beds": ADULT_BEDS, "used": ADULT_USED, "icu": ICU_BEDS}
    means = beds.groupBy("hospital").agg(
        *(
            F.avg(non_negative(measure)).alias(name)
            for name, measure in measures.items()
        )
    )
    avg_beds = F.col("beds")
    return (
        means.dropna()
        .filter(avg_beds > 0)
        .select(
            "hospital",
            F.log1p(avg_beds).alias("log_beds"),
            F.least(F.col("used") / avg_beds, F.lit(1.0)).alias("occupancy"),
            F.least(F.col("icu") / avg_beds, F.lit(1.0)).alias("icu_share"),
        )
    )


def assign_peer_groups(beds: DataFrame, num_groups: int = 5) -> DataFrame:
    """Return each hospital's features and `peer_group`, using k-means on standardized features."""
    features = Scratch(beds.sparkSession).save(build_hospital_features(beds))
    if len(features.select(*CLUSTER_FEATURES).distinct().take(2)) < 2:
        warn_model_fallback("the peer grouping", "all hospitals are in group 0")
        return features.withColumn("peer_group", F.lit(0))
    vectors = features.withColumn("traits", assemble_features(CLUSTER_FEATURES))
    scaled = (
        StandardScaler(inputCol="traits", outputCol="features")
        .fit(vectors)
        .transform(vectors)
    )
    k_means = partial(KMeans, k=num_groups, maxIter=_MAX_ITERATIONS, tol=_TOLERANCE)
    tasks = {
        seed: partial(k_means(seed=seed).fit, scaled)
        for seed in range(_NUM_INITIALIZATIONS)
    }
    models = run_concurrently(beds.sparkSession, tasks).values()
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return (
        best_model.setPredictionCol("peer_group")
        .transform(scaled)
        .drop("traits", "features")
    )
