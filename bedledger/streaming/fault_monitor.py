"""Count the weekly feed's validation errors by reason and file arrival week."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bedledger.operators.cleaning import WEEKLY_ERROR_FLAGS, clean_weekly
from bedledger.schemas import FEED_FILES, WEEKLY_FEED, Table
from bedledger.sources.scratch import Scratch
from bedledger.sources.store import Store
from bedledger.streaming.landing import LandingZone
from bedledger.streaming.running import start

FAULT_COUNTS = Table(
    "live_fault_counts",
    {
        "window_start": "date",
        "reason": "string",
        "row_count": "bigint",
        "share": "double",
    },
)
NO_FAULT = "ok"


def monitor_faults(
    zone: LandingZone, store: Store, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains `live_fault_counts` in Monday-to-Sunday windows.

    The state store holds just one row of counters per file, so late rows never need to be dropped.
    Files are assigned to windows on output, using the arrival time registered at that point.
    """
    counters = [
        F.count("*").alias("rows"),
        F.count_if(~F.greatest(*WEEKLY_ERROR_FLAGS)).alias(NO_FAULT),
        *(F.count_if(flag).alias(flag) for flag in WEEKLY_ERROR_FLAGS),
    ]
    per_file = clean_weekly(zone.stream(WEEKLY_FEED)).groupBy("file_id").agg(*counters)
    process_batch = partial(_publish, zone, store)
    return start(
        per_file, store, FAULT_COUNTS.name, process_batch, every, output_mode="complete"
    )


def _publish(zone: LandingZone, store: Store, per_file: DataFrame) -> None:
    reasons = [NO_FAULT, *WEEKLY_ERROR_FLAGS]
    window_start = F.trunc(F.to_date("received_at"), "week").alias("window_start")
    with Scratch(store.spark) as scratch, store.update() as update:
        # Spark commits state only if the whole batch is consumed, which a join does not guarantee.
        counts_df = (
            scratch.save(per_file)
            .join(zone.read(FEED_FILES), "file_id")
            .groupBy(window_start)
            .agg(*(F.sum(name).alias(name) for name in ["rows", *reasons]))
            .unpivot(["window_start", "rows"], reasons, "reason", "row_count")
            .filter(F.col("row_count") > 0)
            .withColumn("share", F.col("row_count") / F.col("rows"))
        )
        update.replace(FAULT_COUNTS, counts_df.select(*FAULT_COUNTS.columns))
