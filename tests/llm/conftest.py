"""Fixtures for the edge-case inputs that every corpus operator must handle."""

import pytest
from pyspark.sql import DataFrame

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    with_conflicting_columns,
)


@pytest.fixture(params=[EDGE_CASE_ROWS, []], ids=["odd rows", "no rows"])
def odd_rows(request) -> list[tuple]:
    return request.param


@pytest.fixture
def odd_docs(spark, odd_rows) -> DataFrame:
    return with_conflicting_columns(create_documents_df(spark, odd_rows))


@pytest.fixture(scope="session")
def corpus_folder(sample_data) -> str:
    return str(sample_data / "sf0.01")
