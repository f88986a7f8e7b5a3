"""Test that the label model recovers known accuracies, and evaluate the quality scorer on held-out labels."""

import numpy as np
import pyarrow as pa
import pytest

from meterwise.llm.label_model import fit_label_model
from meterwise.llm.quality import drop_low_quality, fit_quality_model, score_quality
from meterwise.llm.quality_signals import LABELLERS, Tokens, compute_votes
from meterwise.llm.queries import quality_scores
from meterwise.llm.tables import read_corpus_table
from tests.llm import plain_quality
from tests.llm.made_up import (
    create_corpus_df,
    sorted_rows,
    make_edge_case_rows,
    generate_text,
    words,
)
from tests.support import as_pandas, collect_by_key


def junk(seed: int) -> str:
    """Generate low-quality text by applying one of three corruptions to synthetic words."""
    corrupt = [
        lambda word: f"{word}###",
        lambda word: f"{word.upper()}!!",
        lambda word: f"{word} " * 12,
    ][seed % 3]
    return " ".join(map(corrupt, words(60, seed)))


def test_label_model_recovers_accuracies_without_labels():
    rng = np.random.default_rng(0)
    accuracy = np.array([[0.99, 0.97, 0.96, 0.98, 0.97], [0.9, 0.6, 0.8, 0.4, 0.7]])
    is_junk = rng.random(100_000) < 0.3
    is_correct = rng.random((100_000, 5)) < accuracy[is_junk.astype(int)]
    votes = np.where(is_correct != is_junk[:, None], 1, -1) * (
        rng.random((100_000, 5)) < 0.8
    )
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True), ["junk"] * 5)
    np.testing.assert_allclose(model.share, [0.7, 0.3], atol=0.01)
    np.testing.assert_allclose(model.accuracy, accuracy, atol=0.015)


def assert_agrees_with_labels(spark, data_dir, scores_df) -> None:
    labelled_scores = as_pandas(
        scores_df.join(read_corpus_table(spark, data_dir, "labels"), "doc_id")
    )
    keep_rate = labelled_scores.groupby("quality").keep.mean()
    assert keep_rate[1] > 0.99 and keep_rate[0] < 0.05


def test_scores_agree_with_labels_on_supplied_documents(spark, medium_dir):
    assert_agrees_with_labels(spark, medium_dir, quality_scores(spark, medium_dir))


def test_model_trained_on_sample_generalizes_to_unseen_documents(spark, medium_dir):
    docs, labels = (
        read_corpus_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    model = fit_quality_model(
        docs.join(labels, "doc_id", "anti"), training_documents=400
    )
    assert_agrees_with_labels(spark, medium_dir, score_quality(docs, model))


@pytest.mark.parametrize(
    "text, verdict",
    [(lambda seed: generate_text(5 + 7 * seed, seed), True), (junk, False)],
)
def test_single_class_corpus_gets_uniform_predictions(spark, text, verdict):
    docs = create_corpus_df(spark, [(seed, text(seed)) for seed in range(90)])
    assert set(
        collect_by_key(
            score_quality(docs, fit_quality_model(docs)), "keep", "doc_id"
        ).values()
    ) == {verdict}


def test_scores_and_filters_edge_case_rows(spark, odd_docs):
    docs = odd_docs.unionByName(
        create_corpus_df(spark, [(100 + i, junk(i)) for i in range(9)]),
        allowMissingColumns=True,
    )
    model = fit_quality_model(docs)
    scores = score_quality(docs, model).collect()
    assert len(scores) == len(make_edge_case_rows()) + 9
    assert {row.doc_id for row in scores if row.score == 0} == {30, 31, 32, 33}
    rejected_ids = {row.doc_id for row in scores if not row.keep}
    assert {30, 31, 32, 33, *range(100, 109)} <= rejected_ids and not rejected_ids & {
        *range(30),
        36,
        None,
    }

    filtered_df = drop_low_quality(docs, model)
    assert filtered_df.dtypes == docs.dtypes
    assert sorted_rows(filtered_df) == sorted_rows(
        row for row in docs.collect() if row.doc_id not in rejected_ids
    )
    assert drop_low_quality(docs, model, threshold=0.0).count() == len(scores)


def test_votes_posteriors_and_scores_match_reference(spark, supplied_rows):
    texts = [text for _, text in make_edge_case_rows() + supplied_rows] + [
        junk(seed) for seed in range(9)
    ]
    docs = create_corpus_df(spark, enumerate(texts))
    word_features = list(map(plain_quality.described_words, texts))
    votes = compute_votes(Tokens(pa.array([text or "" for text in texts])))
    assert votes.tolist() == [
        [plain_quality.vote(labeller, doc) for labeller in LABELLERS]
        for doc in word_features
    ]
    model = fit_quality_model(docs)
    assert model.labels.posterior(votes) == pytest.approx(
        [plain_quality.posterior(model.labels, row) for row in votes]
    )
    expected = {
        i: plain_quality.score(model.weights, model.intercept, doc)
        for i, doc in enumerate(word_features)
    }
    assert collect_by_key(
        score_quality(docs, model), "score", "doc_id"
    ) == pytest.approx(expected, abs=1e-9)


def test_empty_corpus_and_blank_documents(spark, no_docs):
    assert score_quality(no_docs, fit_quality_model(no_docs)).collect() == []
    blank_df = create_corpus_df(spark, [(1, None), (2, " ")])
    assert sorted_rows(score_quality(blank_df, fit_quality_model(blank_df))) == [
        (1, 0.0, False),
        (2, 0.0, False),
    ]
