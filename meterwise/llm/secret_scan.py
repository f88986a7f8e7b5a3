"""Detect credentials in documents: high-recall patterns find candidates, and a random forest filters false positives.

The classifier is trained on manually labelled findings (Saha et al. 2020): run ``find_candidates``, add
``is_secret`` to some of its rows, and pass them to ``fit_secret_filter``. The scan itself requires no shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import ArrayType, DoubleType, StructType

from meterwise.llm.arrays import as_binary, plain_words, text_slices
from meterwise.llm.secret_features import (
    CONTEXT_CHARACTERS,
    LONGEST_WORD,
    SHORTEST_WORD,
    candidate_spans,
    extract_features,
)
from meterwise.llm.tables import DOC_ID, ROW, TEXT, hash_sample, sanitize_text
from meterwise.runtime import new_scratch_path, register_module_by_value, store

register_module_by_value(__name__)

MIN_WORD_FREQUENCY = 1e-6
TRAINING_FINDINGS = 100_000

_FEATURE_INPUT_COLUMNS = ("value", "before", "after", "path")
_CANDIDATE_SCHEMA = pa.schema(
    {
        DOC_ID: pa.int64(),
        "start": pa.int64(),
        **dict.fromkeys(_FEATURE_INPUT_COLUMNS, pa.string()),
    }
)


class SecretFilter(NamedTuple):
    """A fitted random forest and the dictionary used to compute its features."""

    forest: RandomForestClassificationModel
    dictionary: frozenset[str]

    def judge(self, candidates: DataFrame) -> DataFrame:
        """Add each candidate's ``probability`` of being a secret."""
        return _score_candidates(
            self.forest,
            _featurize_candidates(candidates.drop("probability"), self.dictionary),
        )


def find_frequent_words(
    docs: DataFrame, min_frequency: float = MIN_WORD_FREQUENCY
) -> frozenset[str]:
    """Build a dictionary for the corpus's own languages from its frequent words (letters A-Z only).

    A word must occur at least twice and account for at least ``min_frequency`` of all occurrences of eligible words,
    which limits the dictionary to 1 / ``min_frequency`` entries.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter[bytes] = Counter()
            for text in as_binary(batch[TEXT]):
                counts.update(plain_words(text.as_py()))
            words = [
                word
                for word in counts
                if SHORTEST_WORD <= len(word) <= LONGEST_WORD and word.isalpha()
            ]
            yield pa.record_batch(
                [words, [counts[word] for word in words]], count_schema
            )

    count_schema = pa.schema({"word": pa.string(), "uses": pa.int64()})
    partial_counts = docs.select(sanitize_text().alias(TEXT)).mapInArrow(
        count_words, from_arrow_schema(count_schema)
    )
    totals = store(partial_counts.groupBy("word").agg(F.sum("uses").alias("uses")))
    min_count = max(min_frequency * (totals.agg(F.sum("uses")).first()[0] or 0), 2)
    return frozenset(
        totals.where(F.col("uses") >= min_count).toArrow()["word"].to_pylist()
    )


def _texts_with_paths(docs: DataFrame, path: str | None) -> DataFrame:
    path_col = sanitize_text(path) if path else F.lit("")
    return docs.select(
        F.col(DOC_ID).cast("long").alias(DOC_ID),
        sanitize_text().alias(TEXT),
        path_col.alias("path"),
    )


def _extract_candidates(doc: dict) -> Iterator[dict]:
    text = doc[TEXT]
    for start, stop in candidate_spans(text):
        before = text[max(start - CONTEXT_CHARACTERS, 0) : start]
        after = text[stop : stop + CONTEXT_CHARACTERS]
        yield {
            **doc,
            "start": start,
            "value": text[start:stop],
            "before": before,
            "after": after,
        }


def _extract_candidate_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in text_slices(batch[TEXT]):
            candidates = [
                candidate
                for doc in batch[rows].to_pylist()
                for candidate in _extract_candidates(doc)
            ]
            yield pa.RecordBatch.from_pylist(candidates, _CANDIDATE_SCHEMA)


def find_candidates(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Return one row per candidate secret.

    Each row has ``doc_id``, the character offset ``start``, ``value``, the text ``before`` and ``after`` it, and
    ``path``. The optional ``path`` argument names the column that holds each document's source path.
    """
    return _texts_with_paths(docs, path).mapInArrow(
        _extract_candidate_batches, from_arrow_schema(_CANDIDATE_SCHEMA)
    )


def _with_features(
    df: DataFrame,
    to_candidates: Callable[[Iterator], Iterator],
    schema: StructType,
    dictionary: frozenset[str],
) -> DataFrame:
    """Apply ``to_candidates`` to the batches of ``df`` and return each candidate as a struct, plus its ``features``."""
    dictionary_bc = df.sparkSession.sparkContext.broadcast(dictionary)

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in to_candidates(batches):
            inputs = zip(
                *(
                    batch[name].fill_null("").to_pylist()
                    for name in _FEATURE_INPUT_COLUMNS
                ),
                strict=True,
            )
            features = pa.array(
                [
                    extract_features(*candidate, dictionary_bc.value)
                    for candidate in inputs
                ],
                pa.list_(pa.float64()),
            )
            yield pa.record_batch({ROW: batch.to_struct_array(), "features": features})

    featurized = df.mapInArrow(
        featurize,
        StructType().add(ROW, schema).add("features", ArrayType(DoubleType())),
    )
    return featurized.withColumn("features", array_to_vector("features"))


def _featurize_candidates(
    candidates: DataFrame, dictionary: frozenset[str]
) -> DataFrame:
    return _with_features(candidates, iter, candidates.schema, dictionary)


def _score_candidates(
    forest: RandomForestClassificationModel, featurized: DataFrame
) -> DataFrame:
    return forest.transform(featurized).select(
        f"{ROW}.*", vector_to_array("probability")[1].alias("probability")
    )


def fit_secret_filter(
    findings: DataFrame,
    dictionary: frozenset[str],
    sample_size: int = TRAINING_FINDINGS,
    num_trees: int = 50,
) -> SecretFilter:
    """Fit a random forest to rows of ``value``, ``before``, ``after``, ``path`` and ``is_secret``.

    Inputs with more than ``sample_size`` rows are hash-sampled down to about that many. Unlabelled findings are
    dropped, and null texts are treated as empty. Raises ``ValueError`` unless both classes are present.
    """
    labelled = findings.select(
        *_FEATURE_INPUT_COLUMNS, F.col("is_secret").cast("double").alias("label")
    ).dropna(subset="label")
    sample = hash_sample(labelled, sample_size, labelled.count())
    examples = store(
        _featurize_candidates(sample, dictionary).select(f"{ROW}.label", "features")
    )
    if examples.select("label").distinct().count() < 2:
        raise ValueError("The findings must include both secrets and false alarms")
    forest = RandomForestClassifier(
        numTrees=num_trees, maxDepth=10, featureSubsetStrategy="onethird", seed=0
    )
    # A newly fitted model references its session through its training summary, and a session cannot always be
    # serialized for tasks. Saving and reloading the model drops the summary.
    model_path = new_scratch_path(findings.sparkSession, "secret-forest")
    forest.fit(examples).save(model_path)
    return SecretFilter(RandomForestClassificationModel.load(model_path), dictionary)


def scan_secrets(
    docs: DataFrame,
    model: SecretFilter,
    path: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Return the rows of ``find_candidates`` with a ``probability`` and an ``is_secret`` flag.

    The threshold is inclusive. Null and empty texts have no candidates, long texts are scanned in full, and a null
    path is treated as empty. Every row is scanned, including duplicates and rows with a null id.
    Other columns are ignored. Empty input returns no rows.
    """
    featurized = _with_features(
        _texts_with_paths(docs, path),
        _extract_candidate_batches,
        from_arrow_schema(_CANDIDATE_SCHEMA),
        model.dictionary,
    )
    return _score_candidates(model.forest, featurized).withColumn(
        "is_secret", F.col("probability") >= threshold
    )
