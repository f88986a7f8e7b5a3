"""Test corpus builders. All texts are synthetic, and many are deliberate edge cases."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

# Names that the operators use for intermediate and output columns.
CONFLICTING_NAMES = (
    "row key rank digest node bucket path start value score keep kept anchor shared first items spans number total "
    "place turn count fingerprint features label probability payload original _salt _row _range position key0"
).split()

_SYLLABLES = "ka lo mi ten sur an or el ish tion ver du é ñu".split()
_SHORT_WORDS = "the of and a to in is it".split()


def words(num_words: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        (
            rng.choice(_SHORT_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(num_words)
    ]


def generate_text(num_words: int, seed: int) -> str:
    """Generate ``num_words`` synthetic words, grouped into nine-word sentences."""
    tokens = words(num_words, seed)
    return " ".join(
        " ".join(tokens[i : i + 9]).capitalize() + "." for i in range(0, num_words, 9)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return regular documents plus null, empty, very long and duplicate texts, a duplicate row and a null ID."""
    rows = [(doc_id, generate_text(40 + doc_id, doc_id)) for doc_id in range(30)]
    return rows + [
        (30, None),
        (31, None),
        (32, ""),
        (33, " \t\n "),
        (34, "one"),
        (35, "Two Words"),
        (36, generate_text(40_000, 36)),
        (37, "z" * 5000),
        (38, rows[3][1]),
        (39, rows[3][1].replace("a", "A")),
        (40, "Émile K İ    nul\0byte \U0001f600 <|endoftext|> it's  \r\n"),
        (41, "émile k i    nul\0byte \U0001f600 <|endoftext|> it's  \r\n"),
        (-(2**63), rows[7][1]),
        (2**63 - 1, rows[7][1]),
        rows[5],
        (None, generate_text(50, 99)),
    ]


def create_corpus_df(spark: SparkSession, rows, num_partitions: int = 3) -> DataFrame:
    return table(spark, rows, "doc_id long, text string", num_partitions)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns, some of them null, whose names could collide with an operator's columns or need escaping."""
    columns = {
        name: F.lit(name if i % 2 else None).cast("string")
        for i, name in enumerate(CONFLICTING_NAMES)
    }
    return df.withColumns(columns | {"dotted.name": F.lit(1)})


def sorted_rows(rows) -> list[tuple]:
    """Convert a DataFrame or iterable of rows to tuples in a deterministic, null-safe order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
