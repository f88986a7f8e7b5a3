"""Shared fixtures for the corpus operator tests."""

import pytest

from meterwise.llm.tables import read_corpus_table
from meterwise.runtime import store
from tests.llm.made_up import (
    create_corpus_df,
    make_edge_case_rows,
    with_clashing_columns,
)


@pytest.fixture(scope="session")
def odd_docs(spark):
    return store(with_clashing_columns(create_corpus_df(spark, make_edge_case_rows())))


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return store(odd_docs.limit(0))


@pytest.fixture(scope="session")
def supplied_rows(spark, small_dir):
    """Return (doc_id, text) tuples for the 200 documents in the sample dataset."""
    return [
        tuple(row)
        for row in read_corpus_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    ]
