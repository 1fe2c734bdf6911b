"""Test the corpus pipeline end to end, with each stage consuming the previous stage's output."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from bedledger.sources.scratch import Scratch
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SCHEMA,
    create_documents_df,
    generate_junk_text,
    prose,
    with_conflicting_columns,
)

LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})


def test_applies_every_stage_to_regular_and_edge_case_rows(spark, tmp_path):
    clean_texts = {n: prose(n, 60 + n) for n in range(100, 220)}
    injected_texts = {n: generate_junk_text(n) for n in range(300, 360)} | {
        400: clean_texts[100],
        401: clean_texts[101] + " more",
    }
    rows = [
        (n, text, "en", "abc"[n % 3])
        for n, text in (clean_texts | injected_texts).items()
    ]
    labeled_ids = [*range(100, 180), *range(300, 340)]
    labels = pa.table([labeled_ids, [int(n < 300) for n in labeled_ids]], LABELS_SCHEMA)
    pq.write_table(labels, tmp_path / "labels.parquet")
    docs_df, id_counts_by_stage = (
        with_conflicting_columns(create_documents_df(spark, [*rows, *EDGE_CASE_ROWS])),
        [],
    )
    input_columns = docs_df.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        docs_df = Scratch(spark).save(stage(spark, docs_df, str(tmp_path)))
        id_counts_by_stage.append(
            Counter(row.doc_id for row in docs_df.select("doc_id").collect())
        )
    filtered, exact_deduped, near_deduped, mixed, tokenized = id_counts_by_stage
    assert {*clean_texts, 400, 401, 1, 2, None} <= filtered.keys()
    assert not {*range(300, 360), 3, 4, 5} & filtered.keys()
    assert filtered - exact_deduped == {400: 1, 1: 1, 2: 1}
    assert exact_deduped - near_deduped == {401: 1}
    assert mixed.keys() < near_deduped.keys()
    assert max(mixed[n] for n in clean_texts) in (2, 3)
    assert tokenized == mixed
    assert docs_df.filter("n_tokens <> size(token_ids) OR n_tokens = 0").isEmpty()


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    pq.write_table(SCHEMA.empty_table(), tmp_path / "documents.parquet")
    pq.write_table(LABELS_SCHEMA.empty_table(), tmp_path / "labels.parquet")
    result_df = corpus_pipeline.run_pipeline(spark, str(tmp_path))
    assert result_df.columns == [
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
        "token_ids",
    ]
    assert result_df.isEmpty()
