"""Impute the small counts that the weekly feed suppresses.

Each measure is modelled as a ratio to a denominator, such as occupied ICU beds to all ICU beds. The
expected count is the product of that denominator, the typical ratio for the state and week, and a
per-hospital scale factor. A suppressed count is known to be below the suppression limit, so it is
imputed as the median of its distribution truncated at that limit. Scale factors and estimates are
updated alternately, and dispersion is fitted per measure.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bedledger.functions.cells import SUPPRESSED
from bedledger.functions.measures import DAYS_PER_WEEK, clamp
from bedledger.functions.rows import first_per, pin_columns
from bedledger.models.training import region_key
from bedledger.operators.cleaning import get_valid_reports
from bedledger.schemas import (
    ADULT_BEDS,
    ADULT_USED,
    BED_KEY,
    COVID_BEDS,
    FEED_MEASURES,
    ICU_BEDS,
    ICU_COVID,
    ICU_USED,
    MEASURES,
    PEDIATRIC_BEDS,
    PEDIATRIC_USED,
    WEEK,
)
from bedledger.sources.scratch import Scratch

# The feed suppresses counts above 0 and below this limit.
SUPPRESSION_LIMIT = 4.0

# Maps each measure to the denominator of its ratio.
_DENOMINATORS = dict.fromkeys(MEASURES, ADULT_BEDS) | {
    PEDIATRIC_USED: PEDIATRIC_BEDS,
    ICU_USED: ICU_BEDS,
    ICU_COVID: COVID_BEDS,
}
# Single-bed wards are implausible, so a suppressed capacity is assumed to be at least limit / 2.
_CAPACITY_MEASURES = (ADULT_BEDS, PEDIATRIC_BEDS, ICU_BEDS)
# Bounds on the log-logistic shape parameter; higher means less dispersion around the expectation.
_LOOSEST_SHAPE, _TIGHTEST_SHAPE = 2.0, 12.0
# Prior weight, in beds, for shrinking a state's ratio towards the national ratio.
_NATIONAL_BEDS = 200.0
_REFINEMENT_ITERATIONS = 2
# A hospital reports day counts if this fraction of its values looks like them; the rest are typos.
_MAJORITY_THRESHOLD = 0.8


def impute_suppressed_counts(
    weekly: DataFrame, hospitals: DataFrame, beds: DataFrame
) -> DataFrame:
    """Return an `estimate` per suppressed `measure` in each hospital-week's first valid row."""
    scratch = Scratch(weekly.sparkSession)
    records = _combine_weekly_records(weekly, hospitals, beds, scratch)
    return _estimate_suppressed(records, SUPPRESSION_LIMIT, scratch).filter(
        F.isnotnull("row_id")
    )


def backtest_imputation(
    weekly: DataFrame,
    hospitals: DataFrame,
    beds: DataFrame,
    limit: float = 3 * SUPPRESSION_LIMIT,
) -> DataFrame:
    """Mask and impute published counts below `limit`; return the mean absolute error per measure.

    Two baselines are included: imputing half the limit, and imputing zero, as totals currently do.
    """
    scratch = Scratch(weekly.sparkSession)
    records = _combine_weekly_records(weekly, hospitals, beds, scratch)
    values = {name: F.col(name) for name in MEASURES}
    masked = {
        name: F.when((value > 0) & (value < limit), SUPPRESSED).otherwise(value)
        for name, value in values.items()
    }
    actual = F.col("truth")
    published = records.unpivot(BED_KEY, list(MEASURES), "measure", "truth")
    estimates = _estimate_suppressed(records.withColumns(masked), limit, scratch)
    actuals = published.filter((actual > 0) & (actual < limit))
    return _compute_error_metrics(estimates, actuals, limit, "hidden_counts")


def audit_imputation(estimates: DataFrame, audits: DataFrame) -> DataFrame:
    """Return the mean absolute error of the estimates against auditors' recounts, per measure.

    Recounts far outside the suppressed range are ignored as data entry errors. Multiple recounts
    of the same value are averaged.
    """
    counted = F.col("counted")
    stored_names = {raw: name for name, raw in FEED_MEASURES.items()}
    recounts = (
        audits.filter((counted > 0) & (counted < SUPPRESSION_LIMIT + 1))
        .replace(stored_names, subset="measure")
        .groupBy(*BED_KEY, "measure")
        .agg(F.avg(counted).alias("truth"))
    )
    return _compute_error_metrics(estimates, recounts, SUPPRESSION_LIMIT, "recounted")


def _compute_error_metrics(
    estimates: DataFrame, actuals: DataFrame, limit: float, count_name: str
) -> DataFrame:
    actual = F.col("truth")
    by_measure = estimates.join(actuals, [*BED_KEY, "measure"]).groupBy("measure")
    return by_measure.agg(
        F.count("*").alias(count_name),
        F.avg(F.abs(F.col("estimate") - actual)).alias("model_error"),
        F.avg(F.abs(limit / 2 - actual)).alias("midpoint_error"),
        F.avg(actual).alias("zero_error"),
    )


def _combine_weekly_records(
    weekly: DataFrame, hospitals: DataFrame, beds: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return each hospital-week's first valid feed row, or else its stored row, with its `region`.

    Day counts reported as occupied adult beds are set to null, since they do not measure occupancy.
    """
    reports = get_valid_reports(weekly, keep_suppressed=True).drop("file_id")
    combined = reports.unionByName(beds, allowMissingColumns=True)
    states = hospitals.select(F.col("hospital_pk").alias("hospital"), "state")
    records = first_per(combined, BED_KEY, F.isnull("row_id"), "row_id").join(
        states, "hospital", "left"
    )
    records = scratch.save(records.select(*BED_KEY, "row_id", region_key(), *MEASURES))
    used = F.col(ADULT_USED)
    is_day_count = F.when(
        used > 0, (used <= DAYS_PER_WEEK) & (used == F.rint(used))
    ).cast("int")
    day_count_rates = records.groupBy("hospital").agg(
        F.avg(is_day_count).alias("like_days")
    )
    day_count_hospitals = scratch.save(
        day_count_rates.filter(F.col("like_days") >= _MAJORITY_THRESHOLD)
    )
    is_bed_count = F.isnull("like_days") | (used == SUPPRESSED)
    flagged = records.join(day_count_hospitals, "hospital", "left")
    return flagged.withColumn(ADULT_USED, F.when(is_bed_count, used)).drop("like_days")


def _estimate_suppressed(
    records: DataFrame, limit: float, scratch: Scratch
) -> DataFrame:
    def initial_count(name: str) -> Column:
        reported = F.col(name)
        return F.when(reported > 0, reported).when(reported == SUPPRESSED, limit / 2)

    # The geometric mean is robust to order-of-magnitude data entry errors.
    geometric_means = {
        name: F.exp(F.avg(F.log(initial_count(name)))).alias(name)
        for name in _DENOMINATORS.values()
    }
    censored = [F.when(F.bool_or(F.col(name) == SUPPRESSED), name) for name in MEASURES]
    by_hospital = records.groupBy("hospital").agg(
        F.struct(*geometric_means.values()).alias("usual"),
        F.array_compact(F.array(*censored)).alias("censored"),
    )
    measure_structs = {
        name: F.struct(
            F.col(name).alias("value"),
            initial_count(name).alias("count"),
            F.coalesce(
                initial_count(denominator), F.col("usual")[denominator], F.lit(limit)
            ).alias("whole"),
        )
        for name, denominator in _DENOMINATORS.items()
    }
    enriched = records.join(scratch.save(by_hospital), "hospital").withColumns(
        measure_structs
    )
    value = F.col("figure.value")
    measure = F.col("measure")
    selected_struct = F.coalesce(
        *(F.when(measure == name, F.col(name)) for name in MEASURES)
    )
    series = (
        enriched.withColumn("measure", F.explode("censored"))
        .select(*BED_KEY, "row_id", "region", measure, selected_struct.alias("figure"))
        .transform(pin_columns)
        .filter(F.isnotnull("figure.count"))
        .join(scratch.save(_regional_ratios(enriched)), ["measure", "region", WEEK])
    )
    baseline = (F.col("figure.whole") * F.col("share")).alias("typical")
    return _refine_estimates(
        scratch.save(series.select(*BED_KEY, measure, "row_id", value, baseline)), limit
    )


def _refine_estimates(series: DataFrame, limit: float) -> DataFrame:
    value = F.col("value")
    baseline = F.col("typical")
    measure = F.col("measure")
    shapes = (
        F.when(measure == name, shape)
        for name, shape in _fit_shape_parameters(series).items()
    )
    series = series.withColumn("shape", F.coalesce(*shapes, F.lit(_TIGHTEST_SHAPE)))
    lower_bound = F.when(measure.isin(*_CAPACITY_MEASURES), limit / 2)
    imputed = F.greatest(
        _truncated_median(F.col("expected"), F.col("shape"), limit), lower_bound
    )
    series_window = Window.partitionBy("hospital", "measure")
    scale = F.lit(1.0)
    for _ in range(1 + _REFINEMENT_ITERATIONS):
        estimate = F.when(value > 0, value).otherwise(imputed)
        series = series.withColumn("expected", baseline * scale).withColumn(
            "estimate", estimate
        )
        scale = F.exp(F.avg(F.log(F.col("estimate") / baseline)).over(series_window))
    return series.filter(value == SUPPRESSED).select(
        *BED_KEY, "measure", "row_id", "estimate"
    )


def _fit_shape_parameters(series: DataFrame) -> dict[str, float]:
    """Fit each measure's shape to the mean within-hospital dispersion of published counts."""
    log_stddev = F.stddev(F.log(F.col("value") / F.col("typical"))).alias("scatter")
    by_series = (
        series.filter(F.col("value") > 0).groupBy("hospital", "measure").agg(log_stddev)
    )
    shape = F.try_divide(F.lit(math.pi / math.sqrt(3)), F.avg("scatter"))
    fitted = by_series.groupBy("measure").agg(
        clamp(shape, _LOOSEST_SHAPE, _TIGHTEST_SHAPE)
    )
    return {name: shape for name, shape in fitted.collect() if shape is not None}


def _regional_ratios(enriched: DataFrame) -> DataFrame:
    """Compute smoothed ratios of non-zero counts to denominators per measure, region and week."""
    totals = []
    for name in MEASURES:
        count = F.col(name)["count"]
        denominator = F.when(count.isNotNull(), F.col(name)["whole"])
        sums = F.struct(F.sum(count).alias("count"), F.sum(denominator).alias("whole"))
        totals.append(sums.alias(name))
    by_region = enriched.groupBy("region", WEEK).agg(*totals)
    count = F.col("totals.count")
    denominator = F.col("totals.whole")
    national_window = Window.partitionBy("measure", WEEK)
    national_ratio = F.sum(count).over(national_window) / F.sum(denominator).over(
        national_window
    )
    ratio = (count + _NATIONAL_BEDS * national_ratio) / (denominator + _NATIONAL_BEDS)
    unpivoted = by_region.unpivot(["region", WEEK], list(MEASURES), "measure", "totals")
    return unpivoted.select("measure", "region", WEEK, ratio.alias("share"))


def _truncated_median(expected: Column, shape: Column, limit: float) -> Column:
    return expected / F.pow(1 + 2 * F.pow(expected / limit, shape), 1 / shape)
