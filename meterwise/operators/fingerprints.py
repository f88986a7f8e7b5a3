"""Content hashes of DataFrames and settings, used as cache keys for results that depend on them."""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def digest(*values) -> str:
    """Hash JSON-serializable values. Integers are normalized to floats, so 1 and 1.0 have the same hash."""
    normalized = json.loads(json.dumps(values), parse_int=float)
    return hashlib.sha256(json.dumps(normalized, sort_keys=True).encode()).hexdigest()[
        :32
    ]


def fingerprint(df: DataFrame) -> str:
    """Hash a DataFrame's schema and contents, ignoring row order. Duplicate rows affect the hash."""
    renamed_df = df.toDF(*(f"value_{i}" for i in range(len(df.columns))))
    # Spark's hash functions skip nulls, so also hash a null indicator for each column.
    cols = [*renamed_df.columns, *map(F.isnull, renamed_df.columns)]
    checksums = renamed_df.agg(
        F.count("*"),
        *(F.sum(fn(*cols).cast("decimal(38,0)")) for fn in (F.xxhash64, F.hash)),
    )
    return digest(df.dtypes, *map(str, checksums.first()))
