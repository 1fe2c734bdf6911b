"""Column expressions shared by the text operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"\x20\x09-\x0D"


def to_valid_utf8(column: Column | str = "text") -> Column:
    """Convert the column to valid UTF-8, replacing nulls with empty strings."""
    value = F.col(column) if isinstance(column, str) else column
    return F.make_valid_utf8(F.coalesce(value.cast("string"), F.lit("")))


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty strings."""
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def extract_host(url: Column) -> Column:
    """Extract a URL's lowercase host, without user info, port or `www.`; null if it is not a URL."""
    pattern = (
        r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:\s]*)"
    )
    return F.nullif(F.regexp_extract(F.lower(url), pattern, 1), F.lit(""))


def text_hash() -> Column:
    """Hash the text to distinguish rows with a duplicate or null `doc_id`.

    Used as a join key by `document_join_condition`.
    """
    return F.xxhash64(to_valid_utf8()).alias("text_hash")


def document_join_condition(docs: DataFrame, results: DataFrame) -> Column:
    """Build a null-safe condition joining documents to saved results on `doc_id` and `text_hash`."""
    same_text = F.xxhash64(to_valid_utf8(docs["text"])) == results["text_hash"]
    return docs["doc_id"].eqNullSafe(results["doc_id"]) & same_text


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
