"""Raw weekly feed quality: column profiles, duplicates, revisions, latency and frequent values."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bedledger.functions import cells
from bedledger.functions.rows import filter_without_pushdown
from bedledger.operators.cleaning import get_valid_reports, get_feed_weeks
from bedledger.operators.repairs import get_latest_reports
from bedledger.operators.snapshots import filter_matching_dates
from bedledger.schemas import BED_KEY, FEED_MEASURES, MEASURES, POINT, WEEK, WEEKLY

CELL_CLASSES = ("blank", "suppressed", "unreadable", "good")
FREQUENT_VALUE_COLUMNS = ("hospital_pk", "state", "city", "zip")

# A sketch of 2**14 hashes is exact up to that many hospitals, with about 0.8% error above that.
_DISTINCT_SKETCH_BITS = 14


def profile_columns(weekly: DataFrame) -> DataFrame:
    """Count blank, suppressed, unreadable and good cells per file and column.

    Cells are pre-aggregated by value, so each distinct value is classified only once.
    """
    column_name = F.col("column_name")
    is_parsable = (
        F.when(column_name == WEEK, cells.as_week("cell").isNotNull())
        .when(column_name == "zip", cells.as_integer("cell").isNotNull())
        .when(column_name == POINT, cells.is_point("cell"))
        .when(
            column_name.isin(*FEED_MEASURES.values()),
            cells.as_number("cell").isNotNull(),
        )
        .otherwise(True)
    )
    classification = (
        F.when(cells.is_blank("cell"), "blank")
        .when(cells.is_suppressed("cell"), "suppressed")
        .when(is_parsable, "good")
        .otherwise("unreadable")
    )
    kind, count = F.col("kind"), F.col("count")
    return (
        weekly.unpivot("file_id", list(WEEKLY.required), "column_name", "cell")
        .groupBy("file_id", "column_name", "cell")
        .count()
        .withColumn("kind", classification)
        .groupBy("file_id", "column_name")
        .agg(
            *(
                F.sum(F.when(kind == label, count).otherwise(0)).alias(label)
                for label in CELL_CLASSES
            ),
            F.count_if(kind == "good").alias("distinct_good"),
        )
    )


def find_duplicate_reports(weekly: DataFrame) -> DataFrame:
    """Find duplicate (hospital, week) reports; `versions` is 1 if their measures are identical."""
    return (
        get_valid_reports(weekly)
        .groupBy(F.col("hospital").alias("hospital_pk"), WEEK)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("file_id").alias("file_count"),
            F.count_distinct(F.struct(*MEASURES)).alias("versions"),
            F.min("row_id").alias("first_row_id"),
            F.max("row_id").alias("last_row_id"),
        )
        .filter(F.col("row_count") > 1)
    )


def diff_feed_against_store(weekly: DataFrame, beds: DataFrame) -> DataFrame:
    """Return stored measures that differ from the latest feed row for that hospital and week."""
    stored, incoming = F.col("stored"), F.col("sent")
    stored_rows = filter_matching_dates(beds, get_feed_weeks(weekly)).select(
        *BED_KEY, F.struct(*MEASURES).alias("stored")
    )
    incoming_rows = get_latest_reports(weekly).select(
        *BED_KEY, "row_id", F.struct(*MEASURES).alias("sent")
    )
    comparisons = [
        F.struct(
            F.lit(name).alias("measure"),
            "row_id",
            stored[name].alias("stored_value"),
            incoming[name].alias("feed_value"),
        )
        for name in MEASURES
    ]
    change_type = (
        F.when(F.isnull("stored_value"), "filled")
        .when(F.isnull("feed_value"), "withdrawn")
        .otherwise("changed")
    )
    return (
        incoming_rows.join(stored_rows, BED_KEY)
        .filter(stored != incoming)
        .select(*BED_KEY, F.inline(F.array(*comparisons)))
        .filter(~F.equal_null("stored_value", "feed_value"))
        .withColumn("kind", change_type)
    )


def delivery_lateness(weekly: DataFrame, files: DataFrame) -> DataFrame:
    """Summarize the delivery latency, in days, of hospitals' first reports for each week.

    Percentiles are exact, computed from a histogram with one row per week and delay.
    """
    arrivals = files.select("file_id", F.to_date("received_at").alias("arrival"))
    histogram = (
        get_valid_reports(weekly)
        .join(arrivals, "file_id")
        .groupBy(*BED_KEY)
        .agg(F.datediff(F.min("arrival"), WEEK).alias("delay"))
        .groupBy(WEEK, "delay")
        .count()
    )
    week_window = Window.partitionBy(WEEK)
    cumulative = histogram.withColumns(
        {
            "arrived": F.sum("count").over(week_window.orderBy("delay")),
            "expected": F.sum("count").over(week_window),
        }
    )
    return cumulative.groupBy(WEEK).agg(
        F.sum("count").alias("hospital_count"),
        F.min("delay").alias("min_delay"),
        _delay_percentile(50).alias("median_delay"),
        _delay_percentile(99).alias("p99_delay"),
        F.max("delay").alias("max_delay"),
        (F.sum("count") - F.min("arrived")).alias("late_hospitals"),
    )


def _delay_percentile(percent: int) -> Column:
    return F.min(
        F.when(F.col("arrived") * 100 >= F.col("expected") * percent, F.col("delay"))
    )


def estimate_distinct_hospitals(weekly: DataFrame) -> DataFrame:
    """Estimate distinct reporting hospitals per state and month, with subtotals and a grand total.

    Totals merge the (state, month) sketches. A theta sketch depends only on the set of keys, so
    duplicates and row order do not affect the estimates.
    """
    parsed = weekly.select(
        cells.weekly_text("hospital_pk").alias("hospital"),
        cells.weekly_text("state").alias("state"),
        F.trunc(cells.as_week(WEEK), "month").alias("month_start"),
    )
    valid_rows = filter_without_pushdown(
        parsed, F.isnotnull("hospital") & F.isnotnull("month_start"), "*"
    )
    sketches = valid_rows.groupBy("state", "month_start").agg(
        F.count("*").alias("rows"),
        F.theta_sketch_agg("hospital", _DISTINCT_SKETCH_BITS).alias("sketch"),
    )
    level = F.lit(["state_month", "state", "month", "all"])[F.grouping_id().cast("int")]
    merged_sketch = F.theta_union_agg("sketch", _DISTINCT_SKETCH_BITS)
    totals = sketches.cube("state", "month_start").agg(
        level.alias("level"),
        F.sum("rows").alias("row_count"),
        F.theta_sketch_estimate(merged_sketch).alias("hospitals_estimate"),
    )
    return totals.select(
        "level", "state", "month_start", "row_count", "hospitals_estimate"
    )


def find_frequent_values(weekly: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find hospital keys and locations that appear in at least `min_share` of the feed's rows.

    A frequent-items sketch yields a bounded set of candidates per column with no false negatives.
    Only the candidates are counted, which avoids shuffling the long tail of rare values.
    """
    sketch = weekly.freqItems(list(FREQUENT_VALUE_COLUMNS), min_share / 2).toDF(
        *FREQUENT_VALUE_COLUMNS
    )
    unpivoted = sketch.unpivot(
        [], list(FREQUENT_VALUE_COLUMNS), "column_name", "values"
    )
    candidates = unpivoted.select("column_name", F.explode("values").alias("value"))
    valid_candidates = candidates.filter(cells.weekly_text("value").isNotNull())
    return (
        weekly.unpivot([], list(FREQUENT_VALUE_COLUMNS), "column_name", "value")
        .join(F.broadcast(valid_candidates), ["column_name", "value"], "left_semi")
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("rows_estimate"))
        .withColumn("total_rows", weekly.agg(F.count("*")).scalar())
        .filter(F.col("rows_estimate") / F.col("total_rows") >= min_share)
    )
