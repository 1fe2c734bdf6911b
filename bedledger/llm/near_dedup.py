"""Near-duplicate detection with HyperMinHash.

Each text is ASCII-lowercased and represented as a set of 64-bit word shingle hashes. Identical
sets are deduplicated first, so exact duplicates add no further work. LSH banding of the compressed
registers then groups candidates into buckets, and `near_links` filters and verifies them. Only
texts that share a bucket are re-read to build their full shingle sets; a Bloom filter on their ids
keeps the rest out of every shuffle.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from bedledger.llm import hyperminhash
from bedledger.llm.columns import document_join_condition, text_hash, to_valid_utf8
from bedledger.llm.near_links import Linker
from bedledger.llm.words import Words
from bedledger.llm.workers import list_array, matrix_array, struct_array, text_udf
from bedledger.operators.joins import salted_join
from bedledger.operators.sieve import split_by_bloom_filter
from bedledger.sources.scratch import Scratch

SHINGLE_WORDS = 5
THRESHOLD = 0.8
MISS_RATE = 1e-5


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    miss_rate: float = MISS_RATE,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for every row.

    Two texts are linked if the Jaccard similarity of their shingle sets is at least `threshold`.
    There are no false positives. A pair exactly at the threshold is missed with probability
    `miss_rate`, and more similar pairs far less often. `component_id` is the smallest `doc_id` in
    the connected component (nulls last), and that document is kept. A text shorter than
    `shingle_words` has one shingle. A text with no words has none and is never linked. Duplicate
    rows get the same result.
    """
    clusters = _cluster_documents(docs, shingle_words, threshold, miss_rate)
    return clusters.select("doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    miss_rate: float = MISS_RATE,
) -> DataFrame:
    """Return the input rows that `find_near_duplicates` keeps: one document per cluster.

    Duplicate rows of a kept document are retained; use `drop_exact_duplicates` to remove them.
    """
    clusters = _cluster_documents(docs, shingle_words, threshold, miss_rate)
    duplicates = clusters.filter(~F.col("kept")).select("doc_id", "text_hash")
    candidates, unmatched = split_by_bloom_filter(
        docs, duplicates, "doc_id", Scratch(docs.sparkSession)
    )
    return unmatched.union(
        candidates.join(
            duplicates, document_join_condition(candidates, duplicates), "left_anti"
        )
    )


def _cluster_documents(
    docs: DataFrame, shingle_words: int, threshold: float, miss_rate: float
) -> DataFrame:
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError("the threshold must lie in (0, 1], and a shingle needs a word")
    spark = docs.sparkSession
    signature_udf = text_udf(
        spark,
        partial(
            _compute_signatures,
            shingle_words,
            hyperminhash.choose_band_width(threshold, miss_rate),
        ),
        "n_shingles long, digest binary, buckets array<long>",
    )
    with Scratch(spark) as scratch:
        with_signature = docs.select(
            "doc_id", text_hash(), signature_udf(to_valid_utf8()).alias("signature")
        )
        signatures = scratch.save(
            with_signature.select("doc_id", "text_hash", "signature.*")
        )
        nodes = scratch.save(_deduplicate_shingle_sets(signatures))
        members = scratch.save(_find_candidate_buckets(nodes, scratch))
        shingle_sets = scratch.save(
            _build_candidate_sets(docs, nodes, members, shingle_words, scratch)
        )
        linker = Linker(
            shingle_sets, Fraction(threshold).limit_denominator(1_000_000), scratch
        )
        return Scratch(spark).save(
            _assign_component_ids(
                signatures, nodes, linker.components(members), scratch
            )
        )


def _deduplicate_shingle_sets(signatures: DataFrame) -> DataFrame:
    """Return one `node` id per distinct non-empty set, with its `first` document and row `count`."""
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash"
    )
    grouped = signatures.filter(F.col("n_shingles") > 0).groupBy("digest", "n_shingles")
    unique_sets = grouped.agg(
        F.min(sort_key).alias("first"),
        F.count("*").alias("count"),
        F.first("buckets").alias("buckets"),
    )
    return unique_sets.withColumn("node", F.monotonically_increasing_id())


def _find_candidate_buckets(nodes: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the members of every bucket with more than one node, with the bucket size as `count`.

    `company` is the total size of all such buckets that a node belongs to.
    """
    entries = nodes.select("node", "n_shingles", F.explode("buckets").alias("bucket"))
    shared_buckets = scratch.save(
        entries.groupBy("bucket").count().filter(F.col("count") > 1)
    )
    members = salted_join(
        entries, shared_buckets, "bucket", "node", counts=shared_buckets
    )
    return members.withColumn(
        "company", F.sum("count").over(Window.partitionBy("node"))
    )


def _build_candidate_sets(
    docs: DataFrame,
    nodes: DataFrame,
    members: DataFrame,
    shingle_words: int,
    scratch: Scratch,
) -> DataFrame:
    candidates = nodes.join(members, "node", "left_semi")
    candidates = scratch.save(
        candidates.select("node", "first.doc_id", "first.text_hash")
    )
    texts = split_by_bloom_filter(docs, candidates, "doc_id", scratch).suspects.select(
        "doc_id", text_hash(), "text"
    )
    # A struct key makes the join null-safe, and the join's shuffle is reused for deduplication.
    join_key = F.struct("doc_id", "text_hash").alias("document")
    texts = texts.select(join_key, "text").join(
        candidates.select(join_key, "node"), "document"
    )
    shingle_udf = text_udf(
        docs.sparkSession,
        partial(_compute_shingle_sets, shingle_words),
        "n_shingles long, registers binary, shingles array<long>",
    )
    shingle_sets = texts.distinct().select(
        "node", shingle_udf(to_valid_utf8()).alias("set")
    )
    return shingle_sets.select("node", "set.*")


def _assign_component_ids(
    signatures: DataFrame, nodes: DataFrame, components: DataFrame, scratch: Scratch
) -> DataFrame:
    """Label every row with the id of its component's first document, and flag the rows to keep."""
    clustered = scratch.save(
        nodes.join(components, "node", "left")
        .filter(F.col("component").isNotNull() | (F.col("count") > 1))
        .select(
            "digest",
            "first",
            "count",
            F.coalesce("component", "node").alias("component"),
        )
    )
    canonical_docs = clustered.groupBy("component").agg(F.min("first").alias("leader"))
    by_digest = salted_join(clustered, canonical_docs, "component", "digest").select(
        "digest", "leader"
    )
    signatures = signatures.drop("buckets")
    has_shingles = F.col("n_shingles") > 0
    labeled = salted_join(
        signatures.filter(has_shingles),
        by_digest,
        "digest",
        "doc_id",
        "left",
        clustered,
    )
    is_singleton = F.col("leader").isNull()
    canonical = F.col("leader")
    is_canonical = canonical["doc_id"].eqNullSafe(F.col("doc_id")) & (
        canonical["text_hash"] == F.col("text_hash")
    )
    return labeled.unionByName(
        signatures.filter(~has_shingles), allowMissingColumns=True
    ).select(
        "doc_id",
        "text_hash",
        "n_shingles",
        F.when(is_singleton, F.col("doc_id"))
        .otherwise(canonical["doc_id"])
        .alias("component_id"),
        (is_singleton | is_canonical).alias("kept"),
    )


def _compute_signatures(
    shingle_words: int, band_width: int, texts: pa.Array
) -> pa.Array:
    shingles, sizes = Words.of(pc.ascii_lower(texts)).shingle_sets(shingle_words)
    digests = [
        xxh3_128_digest(hashes) for hashes in np.split(shingles, np.cumsum(sizes)[:-1])
    ]
    buckets = hyperminhash.band_keys(
        hyperminhash.build_sketches(shingles, sizes), band_width
    )
    return struct_array(
        n_shingles=sizes, digest=pa.array(digests), buckets=matrix_array(buckets)
    )


def _compute_shingle_sets(shingle_words: int, texts: pa.Array) -> pa.Array:
    shingles, sizes = Words.of(pc.ascii_lower(texts)).shingle_sets(shingle_words)
    return struct_array(
        n_shingles=sizes,
        registers=pa.array(
            [
                sketch.tobytes()
                for sketch in hyperminhash.build_sketches(shingles, sizes)
            ]
        ),
        shingles=list_array(shingles.view(np.int64), sizes),
    )
