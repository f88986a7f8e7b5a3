"""Test exact deduplication by tree-merging digest runs against a reference that groups by text."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from meterwise.llm import exact_dedup
from meterwise.llm.exact_dedup import (
    DigestCollision,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from meterwise.llm.queries import EXACT_DUPLICATE_GROUPS_SQL, exact_duplicate_groups
from tests.llm import brute_force
from tests.llm.made_up import create_corpus_df, sorted_rows, make_edge_case_rows
from tests.support import physical_plan


def expected_groups(rows, choose) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        if doc_id is not None:
            groups[brute_force.ascii_lower(text)].append(doc_id)
    return sorted_rows(
        (member_id, choose(ids), len(ids), member_id == choose(ids))
        for ids in groups.values()
        for member_id in ids
    )


@pytest.mark.parametrize("keep_largest, choose", [(False, min), (True, max)])
def test_edge_cases_match_reference(odd_docs, keep_largest, choose):
    expected = expected_groups(make_edge_case_rows(), choose)
    assert (
        sorted_rows(find_exact_duplicates(odd_docs, keep_largest).drop("digest"))
        == expected
    )

    deduplicated_df = drop_exact_duplicates(odd_docs, keep_largest)
    keep_ids = {keep_id for _, keep_id, _, _ in expected}
    assert deduplicated_df.dtypes == odd_docs.dtypes
    assert sorted_rows(deduplicated_df) == sorted_rows(
        {row for row in odd_docs.collect() if row.doc_id in keep_ids}
    )


@pytest.mark.parametrize("partners, exchanges", [(2, 3), (4, 2), (64, 1)])
def test_groups_are_independent_of_merge_fan_in(
    spark, either_join, partners, exchanges
):
    rows = [
        (doc_id, "Hot" if doc_id % 3 == 0 else f"text {doc_id % 170}")
        for doc_id in range(600)
    ]
    groups_df = find_exact_duplicates(
        create_corpus_df(spark, rows, 11), partners=partners, compare_texts=False
    )
    plan = physical_plan(groups_df)
    assert plan.count("Exchange shufflepartitionidpassthrough") == exchanges
    assert (
        "Python" not in plan
        and "Arrow" not in plan
        and "hashpartitioning(holder" not in plan
    )
    assert sorted_rows(groups_df.drop("digest")) == expected_groups(rows, min)


def test_digest_collision_does_not_merge_distinct_texts(spark, monkeypatch):
    docs_df = create_corpus_df(spark, [(1, "ab"), (2, "ba"), (3, "AB")])
    original_identity = exact_dedup._identity
    monkeypatch.setattr(
        exact_dedup,
        "_identity",
        lambda text: original_identity(text) | {"digest": F.lit(b"same")},
    )
    assert sorted_rows(find_exact_duplicates(docs_df).select("doc_id", "keep_id")) == [
        (1, 1),
        (2, 2),
        (3, 1),
    ]

    monkeypatch.setattr(
        exact_dedup,
        "_identity",
        lambda text: dict.fromkeys(original_identity(text), F.lit(0)),
    )
    with pytest.raises(DigestCollision, match="Document 2"):
        find_exact_duplicates(docs_df)


def test_empty_corpus(no_docs):
    assert drop_exact_duplicates(no_docs).collect() == []


def test_sample_dataset_matches_sql(spark, medium_dir):
    expected = brute_force.run_sql(medium_dir, EXACT_DUPLICATE_GROUPS_SQL)
    assert sorted_rows(exact_duplicate_groups(spark, medium_dir)) == sorted_rows(
        expected
    )
