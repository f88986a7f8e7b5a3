"""From raw documents to packed training sequences: filter, deduplicate twice, decontaminate and pack.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages except the last only
filter rows and preserve every input column, regardless of its name. Cheap filters run first to reduce the input to
the more expensive ones.

Usage: ``spark-submit corpus_pipeline.py DATA_FOLDER NEW_OUTPUT_FOLDER [--work-dir FOLDER]``.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from meterwise.llm.decontamination import drop_contaminated
from meterwise.llm.exact_dedup import drop_exact_duplicates
from meterwise.llm.packing import pack_documents
from meterwise.llm.quality import drop_low_quality, fit_quality_model
from meterwise.llm.queries import explode_pieces
from meterwise.llm.resuming import bind_folder_to_inputs, load_or_build
from meterwise.llm.simhash import drop_near_duplicates
from meterwise.llm.tables import read_corpus_table
from meterwise.runtime import freeing_scratch, new_scratch_path
from meterwise.sources.files import join_path


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Train a quality classifier on ``docs`` and drop low-quality documents. Scores equal to the threshold pass.

    Null and blank texts are dropped, and long texts are scored without truncation. Duplicate rows get the same result.
    Ids are ignored, so rows with a null id can pass. Empty input returns no rows.
    """
    return drop_low_quality(docs, fit_quality_model(docs))


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep one row with the largest id per group.

    Null and empty texts compare equal, and long texts are compared in full. Duplicate rows are kept at most once, and
    rows with a null id are dropped. Empty input returns no rows.
    """
    return drop_exact_duplicates(docs, keep_largest=True)


def keep_one_near_copy(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one row with the smallest id per cluster, linking SimHashes within a Hamming distance of three.

    Null and empty texts have fingerprint 0, and long texts are hashed in full. Duplicate rows are kept at most once,
    and rows with a null id are dropped. Empty input returns no rows.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or all of a shorter item.

    Null and empty texts are kept, and long texts are scanned in full. Each row is checked independently, including
    duplicates and rows with a null id. Empty input returns no rows, and an empty benchmark drops nothing.
    """
    return drop_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 2,048 tokens; return one row per piece with its ``ids`` and position.

    A null or empty text yields only the end token, and a long text spans as many sequences as needed. Every row is
    packed, including duplicates and rows with a null id. Empty input returns no rows.
    """
    return explode_pieces(pack_documents(docs))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", keep_one_copy),
    ("simhash_near_dedup", keep_one_near_copy),
    ("benchmark_decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``data_dir``, checkpointing each stage's output as Parquet.

    Checkpoints are written to ``work_dir``, which defaults to a new directory in shared scratch space. Rerunning with
    the same ``work_dir`` skips completed stages, and fails if the input files have changed.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    work_dir = work_dir or new_scratch_path(spark, "pipeline")
    bind_folder_to_inputs(
        spark, work_dir, [docs, read_corpus_table(spark, data_dir, "benchmark")]
    )
    for name, stage in STAGES:
        docs = load_or_build(
            spark, join_path(work_dir, name), partial(stage, spark, docs, data_dir)
        )
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "input", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    parser.add_argument(
        "--work-dir",
        help="where each stage's result is kept; give it again to resume after a stop",
    )
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    with freeing_scratch():
        run(spark, args.input, args.work_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
