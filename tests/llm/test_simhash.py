"""Test SimHash fingerprints, pivot search and connected components against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from meterwise.llm.groups import connected_components
from meterwise.llm.pivots import choose_pivots, find_close_pairs
from meterwise.llm.queries import near_duplicate_groups
from meterwise.llm.simhash import (
    SimHash,
    drop_near_duplicates,
    fingerprint,
    group_fingerprints,
    find_near_duplicates,
)
from tests.llm import brute_force
from tests.llm.made_up import sorted_rows, make_edge_case_rows
from tests.support import collect_by_key, table


def generate_similar_fingerprints(count: int, seed: int) -> list[int]:
    """Generate fingerprints, most within a small Hamming distance of an earlier one and a third near the first."""
    rng, fingerprints = random.Random(seed), []
    for _ in range(count):
        base = (
            rng.choice([fingerprints[0], rng.choice(fingerprints), rng.getrandbits(64)])
            if fingerprints
            else 2**64 - 1
        )
        fingerprints.append(
            base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        )
    return fingerprints


def test_single_shingle_fingerprint_equals_its_hash(spark):
    assert (
        fingerprint("ÉA\x0b b ".encode())
        == spark.sql("SELECT xxhash64('Éa b')").first()[0]
    )


@pytest.mark.parametrize("pivots, radius", [(1, 3), (32, 3), (7, 0), (32, 8)])
def test_pivot_search_finds_all_pairs_within_radius(pivots, radius):
    fingerprints = generate_similar_fingerprints(300, pivots)
    batches = find_close_pairs(
        np.arange(300) % 2,
        np.array(fingerprints, np.uint64),
        choose_pivots(pivots),
        radius,
    )
    actual = sorted(
        tuple(sorted(pair))
        for left, right in batches
        for pair in zip(left, right, strict=True)
    )
    pairs = combinations(range(300), 2)
    assert actual == [
        (a, b)
        for a, b in pairs
        if a % 2 == b % 2 and (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]


def test_connected_components_of_long_chain_and_star_graph(spark):
    chain = random.Random(1).sample(range(100), 100)
    pairs = [
        *zip(chain, chain[1:], strict=False),
        *((900, leaf) for leaf in range(500, 800)),
    ]
    edges_df = table(
        spark, [(max(pair), min(pair)) for pair in pairs * 2], "high long, low long"
    )
    expected = [(node, 0) for node in range(1, 100)] + [
        (node, 500) for node in [*range(501, 800), 900]
    ]
    assert sorted_rows(connected_components(edges_df)) == sorted_rows(expected)


@pytest.mark.parametrize(
    "rule",
    [SimHash(), SimHash(bucket_nodes=40), SimHash(max_distance=1, bucket_nodes=8)],
)
def test_skewed_buckets_preserve_connected_components(spark, many_partitions, rule):
    fingerprints = dict(
        zip(
            random.Random(2).sample(range(-500, 500), 500),
            generate_similar_fingerprints(500, 3),
            strict=True,
        )
    )
    signed_rows = [
        (doc_id, (value + 2**63) % 2**64 - 2**63)
        for doc_id, value in fingerprints.items()
    ]
    groups_df = group_fingerprints(
        table(spark, signed_rows, "doc_id long, fingerprint long"), rule
    )
    assert collect_by_key(
        groups_df, "component_id", "doc_id"
    ) == brute_force.components(fingerprints, rule.max_distance)


def test_deduplicates_edge_case_rows(odd_docs):
    rows_with_id = [row for row in make_edge_case_rows() if row[0] is not None]
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in rows_with_id}
    component_ids = brute_force.components(fingerprints)
    assert (fingerprints[30], component_ids[33], component_ids[39]) == (0, 30, 3)
    actual = [
        (doc_id, value % 2**64, group)
        for doc_id, value, group in find_near_duplicates(odd_docs).collect()
    ]
    assert sorted_rows(actual) == sorted_rows(
        (doc_id, fingerprints[doc_id], component_ids[doc_id])
        for doc_id, _ in rows_with_id
    )

    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.dtypes == odd_docs.dtypes
    assert sorted_rows(deduplicated_df) == sorted_rows(
        {row for row in odd_docs.collect() if row.doc_id in component_ids.values()}
    )


def test_empty_corpus(no_docs):
    assert drop_near_duplicates(no_docs).collect() == []


def test_supplied_documents_match_brute_force(spark, small_dir, supplied_rows):
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in supplied_rows}
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in brute_force.components(fingerprints).items()
    ]
    assert sorted_rows(near_duplicate_groups(spark, small_dir)) == sorted_rows(expected)
