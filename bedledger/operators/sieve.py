"""A table-backed Bloom filter that lets most rows of a wide table skip a join shuffle.

The filter is blocked into 4 kB bitmaps, with all bits of a key in one bitmap (Putze, Sanders and
Singler, "Cache-, hash- and space-efficient Bloom filters", 2007). It uses two bytes per key, up
to `MAX_BITMAPS`. Beyond that, additional keys only increase the false positive rate.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bedledger.sources.scratch import Scratch

# Caps the broadcast at 32 MB. At this size, the false positive rate is 0.5% at 16 million keys
# and 30% at 100 million.
MAX_BITMAPS = 8192

_BITS_PER_KEY = 16
_NUM_HASHES = 3
_POSITION_BITS = 15
_BITMAP_BITS = 1 << _POSITION_BITS


class BloomSplit(NamedTuple):
    """Rows split into possible matches (`suspects`) and definite non-matches (`clear`)."""

    suspects: DataFrame
    clear: DataFrame


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, key: str, scratch: Scratch
) -> BloomSplit:
    """Split `rows`, without shuffling them, by whether `key` may be in the materialized `keys` table.

    Each row appears in exactly one output with its columns unchanged. Null is a regular key value.
    """
    n_bitmaps = (
        min(math.ceil(keys.count() * _BITS_PER_KEY / _BITMAP_BITS), MAX_BITMAPS) or 1
    )
    bitmap_index, positions = _bloom_positions(
        F.col(key).cast(rows.schema[key].dataType), n_bitmaps
    )
    set_bits = keys.select(
        bitmap_index.alias("number"), F.explode(F.array(*positions)).alias("position")
    )
    bitmaps = set_bits.groupBy("number").agg(
        F.bitmap_construct_agg("position").alias("bitmap")
    )
    bitmaps = F.broadcast(scratch.save(bitmaps))
    bitmap_index, positions = _bloom_positions(rows[key], n_bitmaps)
    might_contain = bitmap_index == bitmaps["number"]
    for position in positions:
        might_contain &= _is_bit_set(bitmaps["bitmap"], position)
    return BloomSplit(
        rows.join(bitmaps, might_contain, "left_semi"),
        rows.join(bitmaps, might_contain, "left_anti"),
    )


def _bloom_positions(key: Column, n_bitmaps: int) -> tuple[Column, list[Column]]:
    """Derive a key's bitmap index and bit positions from disjoint bit ranges of a single hash."""
    *hash_parts, high_bits = (
        F.shiftright(F.xxhash64(key), _POSITION_BITS * n)
        for n in range(_NUM_HASHES + 1)
    )
    return F.pmod(high_bits, n_bitmaps), [
        F.pmod(part, _BITMAP_BITS).cast("int") for part in hash_parts
    ]


def _is_bit_set(bitmap: Column, position: Column) -> Column:
    byte = F.substr(bitmap, F.shiftright(position, 3) + 1, F.lit(1))
    return F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), position % 8) == 1
