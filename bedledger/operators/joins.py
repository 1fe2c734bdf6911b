"""Join helpers for skewed data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_HOT_KEYS = 10_000
ROWS_PER_SALT = 200
BROADCAST_BYTES = 32 << 20


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_by: Column | str,
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Inner- or left-join `rows` to `lookup` on `key`, salting hot keys to spread them over tasks.

    Rows with a hot key are salted by hashing `salt_by`, and matching `lookup` rows are replicated
    per salt. Only the `MAX_HOT_KEYS` most frequent keys are salted, which bounds the size of their
    broadcast; any other key holds less than 1 / `MAX_HOT_KEYS` of the rows. Pass `counts`, the
    precomputed row `count` per key, to avoid an extra scan of `rows`.
    """
    if counts is None:
        counts = rows.groupBy(key).count()
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salts_per_key = F.least(
        F.ceil(F.col("count") / ROWS_PER_SALT), F.lit(8 * num_partitions)
    )
    hot_keys = F.broadcast(
        counts.filter(F.col("count") > ROWS_PER_SALT)
        .orderBy(F.desc("count"), key)
        .limit(MAX_HOT_KEYS)
        .select(key, salts_per_key.alias("_salts"))
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    left = rows.join(hot_keys, key, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), num_salts)
    )
    right = lookup.join(hot_keys, key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        left.drop("_salts")
        .join(right.drop("_salts"), [key, "_salt"], how)
        .drop("_salt")
    )


def broadcast_if_small(df: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Add a broadcast hint to a materialized table if its size is at most `BROADCAST_BYTES`.

    A larger table is returned unchanged, and a join with it shuffles both sides.
    """
    total_bytes = df.agg(F.sum(F.lit(row_bytes))).first()[0] or 0
    return F.broadcast(df) if total_bytes <= BROADCAST_BYTES else df
