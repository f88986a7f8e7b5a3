"""Test row selection by ID, including semi joins and anti joins."""

import pytest

from meterwise.llm import id_sets
from meterwise.llm.id_sets import semi_join_ids, anti_join_ids
from meterwise.llm.tables import select_rows_by_id
from meterwise.operators.joins import BROADCAST_SETTING
from meterwise.runtime import store
from tests.llm.made_up import create_corpus_df, sorted_rows
from tests.support import physical_plan, table


def ids(spark, *doc_ids):
    return table(spark, zip(doc_ids), "doc_id long")


def test_rows_with_distinct_ids_are_neither_sorted_nor_shuffled(spark):
    docs = store(
        create_corpus_df(
            spark, [(1, "a"), (2, None), (3, "c"), (None, "d"), (None, "e")]
        )
    )
    selected_df = select_rows_by_id(docs, ids(spark, 1, 1, 2, 9, None))
    assert "Sort" not in physical_plan(
        selected_df
    ) and "hashpartitioning" not in physical_plan(selected_df)
    assert sorted_rows(selected_df) == [(1, "a"), (2, None)]


def test_hot_key_is_partially_deduplicated_before_shuffle(spark):
    docs = store(
        create_corpus_df(
            spark, [(1, None), (2, "b"), *((1, f"text {i:03}") for i in range(300))]
        )
    )
    selected_df = select_rows_by_id(docs, ids(spark, 1))
    assert "1, Partial" in physical_plan(selected_df)
    assert sorted_rows(selected_df) == [(1, "text 299")]


@pytest.fixture
def small_broadcasts(spark):
    """Set the broadcast threshold too low for 1,000 IDs, but high enough for a Bloom filter with 16 bits per ID."""
    spark.conf.set(BROADCAST_SETTING, "8000")
    yield
    spark.conf.unset(BROADCAST_SETTING)


def test_joins_above_broadcast_threshold_are_bloom_filtered_and_exact(
    spark, small_broadcasts
):
    rows = [(None, "nameless"), *((doc_id, "text") for doc_id in range(10_000))]
    docs = store(create_corpus_df(spark, rows))
    ids_df = ids(spark, None, 0, *range(0, 10_000, 10))
    assert (
        1000
        < id_sets._with_bloom_flag(docs, ids_df, "doc_id").filter("_suspect").count()
        < 1200
    )
    assert sorted_rows(semi_join_ids(docs, ids_df, "doc_id")) == sorted_rows(
        rows[1::10]
    )
    assert sorted_rows(anti_join_ids(docs, ids_df, "doc_id")) == sorted_rows(
        set(rows) - set(rows[1::10])
    )
