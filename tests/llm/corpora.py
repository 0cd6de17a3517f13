"""Synthetic text generators and sample table loaders for the corpus operator tests."""

from __future__ import annotations

from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import Rows, make_df, sample_dir

DOCUMENTS_SCHEMA = "doc_id long, text string, source string, lang string"

# Column names that the operators use internally or in their output.
_CONFLICTING_COLUMNS = (
    "address block bucket class_id count data digest document end epoch first host kept key length"
    " n_words offset part parts path payload position rank repeated_spans row score size start"
).split()


def prose(rng: Random, num_words: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_cols = [
        name
        for name in [*_CONFLICTING_COLUMNS, "dotted.name"]
        if name not in df.columns
    ]
    return df.withColumns({name: F.lit("extra") for name in extra_cols})


def documents(spark: SparkSession, rows: Rows) -> DataFrame:
    """Build a multi-partition documents DataFrame with extra columns to test name collisions."""
    return with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows).repartition(3)
    )


def load_sample_rows(table: str, scale: str = "sf0.001") -> list[dict]:
    return pq.read_table(f"{sample_dir(scale)}/{table}.parquet").to_pylist()


def split_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def prior_by_moments(groups: list[tuple[int, float, float]]) -> float:
    """Estimate the strength of a beta prior by the method of moments, clamped to [2, 1000].

    Each group is a ``(rows, hits, expected rate)`` tuple.
    """
    excess_variance = sum(
        (hits - n * p) ** 2 / n - p * (1 - p) for n, hits, p in groups
    )
    scale = sum((n - 1) * p * (1 - p) for n, _, p in groups)
    return (
        min(max(scale / excess_variance - 1, 2), 1000)
        if scale and excess_variance > 0
        else 1000
    )
