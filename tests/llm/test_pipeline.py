"""Test that each pipeline stage removes exactly the documents injected for that stage."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from meterwise.runtime import store
from tests.llm import brute_force
from tests.llm.made_up import (
    create_corpus_df,
    sorted_rows,
    generate_text,
    with_clashing_columns,
    words,
)
from tests.support import table

BENCHMARK_TEXT = generate_text(20, 500)
CLEAN_DOCS = [(doc_id, generate_text(80 + doc_id, doc_id)) for doc_id in range(40)] + [
    (40, generate_text(20_000, 40))
]
# One list per filtering stage. The low-quality documents are deliberately corrupted.
INJECTED_DOCS = [
    [(50, None), (51, ""), *((52 + i, "*** ".join(words(90, i))) for i in range(5))],
    [
        (-1, CLEAN_DOCS[1][1]),
        (-2, CLEAN_DOCS[2][1].replace("the", "The", 1)),
        CLEAN_DOCS[3],
        (None, generate_text(90, 60)),
    ],
    [(70, CLEAN_DOCS[40][1] + " Extra.")],
    [(80, f"{generate_text(60, 80)} {BENCHMARK_TEXT} {generate_text(60, 81)}")],
]


def write_corpus(spark, data_dir, rows) -> str:
    with_clashing_columns(create_corpus_df(spark, rows)).write.parquet(
        str(data_dir / "documents.parquet")
    )
    table(spark, [(1, BENCHMARK_TEXT)], "item_id long, text string").write.parquet(
        str(data_dir / "benchmark.parquet")
    )
    return str(data_dir)


def test_each_stage_removes_only_its_injected_documents(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path, sum(INJECTED_DOCS, CLEAN_DOCS))
    docs_df = input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for num_completed, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1], start=1):
        docs_df = store(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_df.dtypes
        assert sorted_rows(docs_df.select("doc_id", "text")) == sorted_rows(
            sum(INJECTED_DOCS[num_completed:], CLEAN_DOCS)
        )


def test_packed_tokens_decode_to_clean_documents(spark, tmp_path):
    pieces_df = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, sum(INJECTED_DOCS, CLEAN_DOCS))
    )
    ids_by_doc = {}
    for piece in pieces_df.orderBy("start").collect():
        ids_by_doc.setdefault(piece.doc_id, []).extend(memoryview(piece.ids).cast("I"))
    tokenizer = brute_force.load_tokenizer()
    assert {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in ids_by_doc.items()
    } == dict(CLEAN_DOCS)


def test_interrupted_run_resumes_from_failed_stage(spark, tmp_path, monkeypatch):
    data_dir = write_corpus(spark, tmp_path, CLEAN_DOCS[:10])
    work_dir = str(tmp_path / "work")
    calls = []

    def keep_even_ids(spark, docs_df, data_dir):
        calls.append("even")
        return docs_df.filter(F.col("doc_id") % 2 == 0)

    def keep_low_ids(spark, docs_df, data_dir):
        calls.append("low")
        first_attempt_failure = F.when(
            (F.col("doc_id") == 4) & F.lit(len(calls) == 2), F.raise_error("stopped")
        )
        return docs_df.filter(first_attempt_failure.otherwise(F.col("doc_id") < 5))

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("even", keep_even_ids), ("low", keep_low_ids)]
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, data_dir, work_dir)
    for _ in range(2):
        assert (
            sorted_rows(
                corpus_pipeline.run(spark, data_dir, work_dir).select("doc_id", "text")
            )
            == CLEAN_DOCS[:5:2]
        )
    assert calls == ["even", "low", "low"]

    with_clashing_columns(create_corpus_df(spark, CLEAN_DOCS[10:12])).write.mode(
        "append"
    ).parquet(f"{data_dir}/documents.parquet")
    with pytest.raises(ValueError, match="other input"):
        corpus_pipeline.run(spark, data_dir, work_dir)


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
