"""Track the change in COVID beds between each hospital's two latest reports."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bedledger.functions.rows import first_per
from bedledger.functions.timelines import hospital_window
from bedledger.operators.cleaning import get_valid_reports
from bedledger.schemas import COVID_BEDS, WEEK, WEEKLY_FEED, Table
from bedledger.sources.scratch import Scratch
from bedledger.sources.store import Store
from bedledger.streaming.landing import LandingZone
from bedledger.streaming.running import merge_by_key, start

COVID_CHANGES = Table(
    "live_covid_changes",
    {
        "hospital_pk": "string",
        **dict.fromkeys(["latest_week", "previous_week"], "date"),
        **dict.fromkeys(["latest_covid", "previous_covid", "difference"], "double"),
    },
)
# Append-only log of every committed row, with the store version that committed it.
COVID_CHANGE_LOG = Table(
    "live_covid_change_log", {**COVID_CHANGES.columns, "version": "bigint"}
)

# The same table plus the source row ids of both values. No other state is needed: a week that has
# dropped out of a hospital's latest two can never re-enter them.
_COVID_CHANGE_STATE = Table(
    COVID_CHANGES.name,
    {**COVID_CHANGES.columns, "latest_row": "bigint", "previous_row": "bigint"},
)
_REPORT_COLUMNS = {"week": WEEK, "covid": "covid", "row": "row_id"}


def keep_covid_changes(
    zone: LandingZone, store: Store, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains `live_covid_changes` and appends changed rows to its log."""
    stream_df = zone.stream(WEEKLY_FEED)
    process_batch = partial(_merge_batch, store)
    return start(
        stream_df,
        store,
        COVID_CHANGES.name,
        process_batch,
        every,
        growing=[COVID_CHANGE_LOG],
    )


def _merge_batch(store: Store, rows: DataFrame) -> None:
    reports_df = get_valid_reports(rows).select(
        F.col("hospital").alias("hospital_pk"),
        WEEK,
        F.col(COVID_BEDS).alias("covid"),
        "row_id",
    )
    with Scratch(store.spark) as scratch, store.update() as update:
        incoming_df = scratch.save(
            first_per(reports_df.dropna(), ["hospital_pk", WEEK], "row_id")
        )

        def merge(state_df: DataFrame) -> DataFrame:
            return _lines(incoming_df.unionByName(_unpivot_reports(state_df).dropna()))

        old_df, new_df = merge_by_key(
            update, _COVID_CHANGE_STATE, "hospital_pk", incoming_df, merge, scratch
        )
        changed_df = new_df.select(*COVID_CHANGES.columns).exceptAll(
            old_df.select(*COVID_CHANGES.columns)
        )
        version = F.lit(update.version).cast("bigint")
        update.append(COVID_CHANGE_LOG, changed_df.withColumn("version", version))


def _unpivot_reports(state_df: DataFrame) -> DataFrame:
    report_structs = [
        F.struct(
            *(
                F.col(f"{prefix}_{suffix}").alias(name)
                for suffix, name in _REPORT_COLUMNS.items()
            )
        )
        for prefix in ("latest", "previous")
    ]
    return state_df.select("hospital_pk", F.inline(F.array(*report_structs)))


def _lines(reports_df: DataFrame) -> DataFrame:
    window = hospital_window("hospital_pk")
    columns = {"is_latest": F.lead(WEEK).over(window).isNull()}
    for suffix, name in _REPORT_COLUMNS.items():
        columns[f"latest_{suffix}"] = F.col(name)
        columns[f"previous_{suffix}"] = F.lag(name).over(window)
    return (
        first_per(reports_df, ["hospital_pk", WEEK], "row_id")
        .withColumns(columns)
        .filter("is_latest")
        .withColumn("difference", F.col("latest_covid") - F.col("previous_covid"))
        .select(*_COVID_CHANGE_STATE.columns)
    )
