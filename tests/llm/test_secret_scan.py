"""Test candidate detection, feature extraction and held-out random forest accuracy. All credentials are fake."""

import random
import string

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from meterwise.llm.secret_features import (
    candidate_spans,
    extract_features,
    dictionary_coverage,
)
from meterwise.llm.secret_scan import (
    fit_secret_filter,
    find_frequent_words,
    scan_secrets,
)
from tests.llm import plain_secrets
from tests.llm.made_up import create_corpus_df, sorted_rows, generate_text
from tests.support import table

DICTIONARY = frozenset(
    "your key goes here long name for the thing that makes other things".split()
)
FINDING_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)
TOKEN = "q7Zr2LmX9vB4nK8sD1fH6jW3"


def generate_findings(count: int, seed: int) -> list[tuple]:
    """Generate secrets, plus false positives identifiable by exactly one of value, surrounding text or path."""
    rng, rows = random.Random(seed), []
    for _ in range(count):
        random_value = "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 40))
        )
        placeholder = rng.choice(
            ["".join(rng.choices(sorted(DICTIONARY), k=7)), rng.choice("xz0") * 30]
        )
        context = generate_text(6, rng.randrange(10**6))
        secret_prefix, hash_prefix = (
            f'{context} {rng.choice(names)} = "'
            for names in (["token", "api_key"], ["commit", "etag"])
        )
        false_positive = rng.choice(
            [
                (
                    placeholder,
                    rng.choice([secret_prefix, ""]),
                    '"',
                    rng.choice(["src/app.py", None]),
                    False,
                ),
                (random_value, hash_prefix, '"', "src/app.py", False),
                (random_value, secret_prefix, '"', "tests/data.py", False),
            ]
        )
        rows += [
            false_positive,
            (random_value, secret_prefix, '"', rng.choice(["src/app.py", None]), True),
        ]
    return rows


@pytest.fixture(scope="module")
def model(spark):
    return fit_secret_filter(
        table(spark, [*generate_findings(200, 1), (None,) * 5], FINDING_SCHEMA),
        DICTIONARY,
    )


@pytest.mark.parametrize(
    "text, values",
    [
        (f'x token = "{TOKEN}" y', [TOKEN]),
        ("db_password: hunter2!x\nname: someone", ["hunter2!x"]),
        ("see postgres://me:s3cr3t@db.example.com", ["s3cr3t"]),
        ("url=postgres://me:s3cr3t@db.example.com", ["s3cr3t"]),
        (f"blob {TOKEN}== and key={TOKEN}.tail", [f"{TOKEN}==", f"{TOKEN}.tail"]),
        ("nothing: to see here, key = ab", ["ab"]),
        (
            'password = "correct horse, battery: staple" ok',
            ["correct horse, battery: staple"],
        ),
        ("""password := "a\\"b", 'secret' => 'it', token == x""", ['a\\"b', "it", "x"]),
        ('note: "my password=abc", pwd = "", key: "open\nend"', ["abc", "open"]),
        (f"sent ab1.{TOKEN}.{TOKEN}x.9z. Next", [f"ab1.{TOKEN}.{TOKEN}x.9z"]),
    ],
)
def test_extracts_candidate_spans(text, values):
    assert [text[start:stop] for start, stop in candidate_spans(text)] == values


def test_dictionary_coverage_uses_optimal_rather_than_greedy_matching():
    assert dictionary_coverage("ThereinX", {"there", "the", "rein"}) == 7 / 8
    assert dictionary_coverage("your_KEY-1go2es", DICTIONARY) == 7 / 15
    assert (
        dictionary_coverage("", DICTIONARY)
        == dictionary_coverage(TOKEN, DICTIONARY)
        == 0
    )


def test_finds_most_frequent_words_across_documents(spark):
    rows = [
        (1, "Bbb aaa, AAA 123 123 of of"),
        (2, "bbb ccc aaa"),
        (3, None),
        (4, "ccc once"),
        (5, "été été"),
    ]
    assert (
        find_frequent_words(create_corpus_df(spark, rows), 0.3)
        == find_frequent_words(create_corpus_df(spark, rows * 50), 0.3)
        == {"aaa"}
    )
    assert find_frequent_words(create_corpus_df(spark, rows)) == {"aaa", "bbb", "ccc"}


def test_held_out_accuracy(spark, model):
    predictions = model.judge(
        table(spark, generate_findings(150, 2), FINDING_SCHEMA)
    ).collect()
    assert sum(
        (row.probability >= 0.5) == row.is_secret for row in predictions
    ) >= 0.98 * len(predictions)


def test_fit_rejects_single_class_training_data(spark):
    with pytest.raises(ValueError, match="both"):
        fit_secret_filter(
            table(spark, generate_findings(5, 1)[::2], FINDING_SCHEMA), DICTIONARY
        )


def test_scans_edge_case_rows(spark, odd_docs, model):
    long_text = generate_text(30_000, 1)
    secret_text = f' token = "{TOKEN}"'
    rows = [
        (50, long_text + secret_text),
        (None, secret_text),
        (51, secret_text),
        (51, secret_text),
        (52, f' commit = "{TOKEN}"'),
    ]
    docs = odd_docs.unionByName(create_corpus_df(spark, rows), allowMissingColumns=True)
    findings_df = scan_secrets(docs, model, path="path").select(
        "doc_id", "start", "value", "is_secret"
    )
    secrets = [
        (50, len(long_text) + 10, TOKEN, True),
        *((doc_id, 10, TOKEN, True) for doc_id in (None, 51, 51)),
    ]
    assert sorted_rows(findings_df) == sorted_rows(
        [*secrets, (37, 0, "z" * 5000, False), (52, 11, TOKEN, False)]
    )


def test_probabilities_match_mean_tree_probability_on_reference_features(
    spark, odd_docs, model
):
    texts = [
        before + value + after for value, before, after, *_ in generate_findings(4, 3)
    ]
    texts += [
        "myPassword => 'your kéy goes'",
        "ftp://me:x@example.com",
        f"Bearer {TOKEN}.{TOKEN} SHAThing",
    ]
    docs = odd_docs.unionByName(
        create_corpus_df(spark, enumerate(texts, 100)), allowMissingColumns=True
    )
    findings = scan_secrets(docs, model, path="path").collect()
    assert {row.doc_id for row in findings} == {37, *range(100, 100 + len(texts))}
    for row in findings:
        feature_args = row.value, row.before, row.after, row.path, DICTIONARY
        assert extract_features(*feature_args) == pytest.approx(
            plain_secrets.features(*feature_args)
        )
        vector = Vectors.dense(plain_secrets.features(*feature_args))
        tree_probabilities = [
            tree.predictProbability(vector)[1] for tree in model.forest.trees
        ]
        assert row.probability == pytest.approx(np.mean(tree_probabilities))


def test_empty_corpus(no_docs, model):
    assert find_frequent_words(no_docs) == set()
    assert scan_secrets(no_docs, model).collect() == []
