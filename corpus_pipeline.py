"""From raw documents to a tokenized training mix.

Each stage takes the session, the previous stage's output, and the table directory. Its result is
materialized as Parquet, so losing an executor requires recomputing at most one stage. All stages
but the last preserve their input columns, including any extra ones, and every stage returns an
empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from bedledger.llm import exact_dedup, mixing, near_dedup, quality_classifier, queries
from bedledger.session import build_session
from bedledger.sources.scratch import Scratch


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the classifier rejects, including those with null text or no words."""
    return quality_classifier.drop_low_quality(
        docs, queries.train_quality_model(docs, sf_dir)
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the smallest id; identical rows collapse to one."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (80% similarity on five-word shingles)."""
    return near_dedup.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to each source's weight, including the null source."""
    return mixing.mix_sources(docs, queries.MIX_CONFIG)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Compute token ids and a digest of the decoded text for every row, including duplicates."""
    return queries.tokenize_documents(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("source_mixing", mix),
    ("byte_bpe", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final output."""
    scratch = Scratch(spark)
    docs = queries.read(spark, sf_dir)
    for _, stage in STAGES:
        docs = scratch.save(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the tokenized mix")
    args = parser.parse_args()
    run_pipeline(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
