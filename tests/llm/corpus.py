"""Small test corpora. All text is synthetic, including the junk text."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Column names that collide with the operators' own columns or require escaping.
CONFLICTING_COLUMNS = (
    "Digest blocks component_id copies copy count draw found held_out host keep_id kept node page "
    "quality rank row score site size spans statistics text_hash token_ids words _salt a.b c`d"
).split()


def prose(seed: int, n_words: int = 120) -> str:
    """Generate sentences of synthetic words. Different seeds share almost no word trigrams."""
    rng = random.Random(seed)
    syllables = "ta ne ri so lu ka mi do ve pu sha ing".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    separators = [" ", ", ", ". ", ".\n"]
    return "".join(word + rng.choices(separators, [16, 1, 2, 1])[0] for word in words)


def generate_junk_text(seed: int) -> str:
    rng = random.Random(seed)
    words = prose(seed).split()
    variants = (
        " ".join(word + rng.choice("#*$%&") * 3 for word in words),
        " ".join(f"{word.upper()}!!" for word in words[:20] * 6),
        " ".join(word for word in words[:8] for _ in range(15)),
        " | ".join(words),
    )
    return variants[seed % len(variants)]


def split_words(text: str | None, lower: bool = False) -> list[str]:
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.encode().lower().decode() if lower else text
    )


# Rows of `doc_id`, `text`, `lang` and `source`.
EDGE_CASE_ROWS = [
    (1, prose(1), "en", "a"),
    (1, prose(1), "en", "a"),
    (2, prose(1).replace(" ", " \t"), "de", "b"),
    (3, None, None, None),
    (4, "", "en", ""),
    (5, " \n\x0b\x0c\r\t", None, "a"),
    (None, prose(6), "de", None),
    (None, None, None, None),
    (7, prose(7, 40_000), "en", "é"),
    (8, "x" * 30_000, "en", "b"),
    (9, "É\x00😀 中文\xa0a\x1cb   A", "zh", "😀"),
    (10, prose(10), "en", "a"),
    (10, prose(11), "en", "a"),
    (-(2**63), "12345 ...", "en", "a"),
]


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples in `SCHEMA` order; omitted trailing columns are null."""
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return spark.createDataFrame(table).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = [F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS]
    return df.select(
        "*", *extra_columns, F.create_map(F.lit(1), F.lit(2)).alias("meta")
    )
