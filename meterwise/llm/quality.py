"""Classify documents as prose or junk using weak supervision, without manual labels (Ratner et al. 2016).

1. Overlapping heuristics vote on every document (``quality_signals``), and Spark counts each vote pattern.
2. Expectation-maximisation over those counts estimates the heuristics' accuracies (``label_model``).
3. The resulting probabilities are the soft labels of a logistic regression on hashed features.
4. The classifier alone scores the documents, including those on which the heuristics abstain.

Only vote patterns and the bounded training sample are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterwise.llm.arrays import text_slices
from meterwise.llm.label_model import LabelModel, fit_label_model
from meterwise.llm.quality_signals import (
    LABELLERS,
    Tokens,
    hashed_features,
    compute_votes,
)
from meterwise.llm.tables import (
    DOC_ID,
    TEXT,
    hash_sample,
    select_id_and_text,
    sanitize_text,
)
from meterwise.runtime import register_module_by_value, store

register_module_by_value(__name__)

TRAINING_DOCUMENTS = 20_000
DIMENSIONS = 2048

_PENALTY, _MAX_ITERATIONS = 1e-5, 40
_EXAMPLE_SCHEMA = StructType().add("good", "double").add("features", VectorUDT())


class QualityModel(NamedTuple):
    """Logistic regression weights and intercept for the hashed features, and the label model used to train them."""

    weights: np.ndarray
    intercept: float
    labels: LabelModel

    def probabilities(self, tokens: Tokens) -> np.ndarray:
        """Return the probability that each text is good. A text without words scores 0."""
        word_weights = self.weights[hashed_features(tokens, len(self.weights))].sum(
            axis=0
        )
        margin = (
            np.bincount(tokens.row, word_weights, len(tokens.counts))
            / np.maximum(tokens.counts, 1)
            + self.intercept
        )
        return (0.5 + 0.5 * np.tanh(margin / 2)) * (tokens.counts > 0)

    def score(self, text: Column) -> Column:
        def score_texts(texts: pa.Array) -> pa.Array:
            scores = [
                self.probabilities(Tokens(texts[row_slice]))
                for row_slice in text_slices(texts)
            ]
            return pa.array(np.concatenate([[], *scores]))

        return F.arrow_udf(score_texts, "double")(text)


def _tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Tokens]:
    return (
        Tokens(batch[TEXT][row_slice])
        for batch in batches
        for row_slice in text_slices(batch[TEXT])
    )


def _count_vote_patterns(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct vote patterns and their counts. There are at most ``3 ** len(LABELLERS)`` patterns."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in _tokenize_batches(batches):
            patterns, counts = np.unique(
                compute_votes(tokens), axis=0, return_counts=True
            )
            yield pa.record_batch(
                {"votes": [pattern.tobytes() for pattern in patterns], "texts": counts}
            )

    partial_counts = texts.select(TEXT).mapInArrow(
        count_partition, "votes binary, texts long"
    )
    pattern_counts = sorted(partial_counts.groupBy("votes").sum("texts").collect())
    patterns = np.frombuffer(
        b"".join(pattern for pattern, _ in pattern_counts), np.int8
    ).reshape(-1, len(LABELLERS))
    return patterns, np.array([count for _, count in pattern_counts], np.int64)


def _to_sparse_vectors(
    tokens: Tokens, dimensions: int, vector_type: pa.StructType
) -> pa.StructArray:
    flat_indices, counts = np.unique(
        tokens.row * dimensions + hashed_features(tokens, dimensions),
        return_counts=True,
    )
    rows, indices = np.divmod(flat_indices, dimensions)
    bounds = np.searchsorted(rows, np.arange(len(tokens.counts) + 1)).astype(np.int32)
    fields = {
        "type": np.zeros(len(tokens.counts), np.int8),
        "size": np.full(len(tokens.counts), dimensions, np.int32),
        "indices": pa.ListArray.from_arrays(bounds, indices.astype(np.int32)),
        "values": pa.ListArray.from_arrays(bounds, counts / tokens.counts[rows]),
    }
    return pa.record_batch(fields).to_struct_array().cast(vector_type)


def _build_training_examples(
    sample: DataFrame, label_model: LabelModel, dimensions: int
) -> DataFrame:
    """Return the ``features`` of each text that has words, and the label model's probability that it is ``good``."""
    schema = to_arrow_schema(_EXAMPLE_SCHEMA)

    def featurize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tokens in _tokenize_batches(batches):
            vectors = _to_sparse_vectors(
                tokens, dimensions, schema.field("features").type
            )
            yield pa.record_batch(
                [label_model.posterior(compute_votes(tokens)), vectors], schema
            ).filter(tokens.counts > 0)

    return sample.mapInArrow(featurize_partition, _EXAMPLE_SCHEMA)


def fit_quality_model(
    docs: DataFrame,
    training_documents: int = TRAINING_DOCUMENTS,
    dimensions: int = DIMENSIONS,
) -> QualityModel:
    """Fit the label model to all documents, and the classifier to a hash sample of about ``training_documents``.

    If the sample contains no words, the classifier falls back to the prior probability that a text is good.
    """
    texts = select_id_and_text(docs)
    patterns, counts = _count_vote_patterns(texts)
    label_model = fit_label_model(
        patterns, counts, [labeller.aim for labeller in LABELLERS]
    )

    examples = store(
        _build_training_examples(
            hash_sample(texts, training_documents, int(counts.sum())),
            label_model,
            dimensions,
        )
    )
    if examples.isEmpty():
        return QualityModel(
            np.zeros(dimensions),
            float(np.log(label_model.share[0] / label_model.share[1:].sum())),
            label_model,
        )

    # Represent soft labels by emitting each example once per class, weighted by that class's probability.
    exploded = examples.withColumn("label", F.explode(F.lit([0.0, 1.0])))
    weighted = exploded.withColumn(
        "weight", F.greatest(1 - F.abs(F.col("label") - F.col("good")), F.lit(1e-9))
    )
    classifier = LogisticRegression(
        weightCol="weight",
        regParam=_PENALTY,
        standardization=False,
        maxIter=_MAX_ITERATIONS,
    )
    lr_model = classifier.fit(weighted)
    return QualityModel(
        lr_model.coefficients.toArray(), lr_model.intercept, label_model
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 (junk) to 1 (prose), and a ``keep`` flag for each row.

    The threshold is inclusive. Null, empty and blank texts score 0, and long texts are not truncated. Every input
    row produces one result, including duplicates and rows with a null id. Other columns are ignored. Empty input
    returns no rows.
    """
    scored = select_id_and_text(docs).select(
        DOC_ID, model.score(F.col(TEXT)).alias("score")
    )
    return scored.withColumn("keep", F.col("score") >= threshold)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that ``score_quality`` would keep, preserving all columns."""
    return docs.where(model.score(sanitize_text()) >= threshold)
