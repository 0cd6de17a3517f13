"""A Merkle tree over id ranges, used to locate differences between two copies of a set of tables.

Each leaf stores the row count of one range and the XOR of its 128-bit row hashes. XOR is
order-independent, so most of the aggregation happens before the shuffle. Parent nodes combine
their children the same way. Trees are compared top-down, descending only into mismatched nodes.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from hourledger.workspace import materialize, save

NODE_KEYS = ["source_table", "node"]

_DIGEST_COLUMNS = ["rows", "low", "high"]
_LEVELS = 3
_FAN_OUT_BITS = 8
_TEXT_ID_BITS = 32


def range_no(df: DataFrame, range_width: int) -> Column:
    """Return ``id`` floor-divided by ``range_width``. Non-integer ids are hashed first."""
    numeric_id = F.col("id")
    if not isinstance(df.schema["id"].dataType, IntegralType):
        numeric_id = F.shiftrightunsigned(F.xxhash64("id"), 64 - _TEXT_ID_BITS)
    return F.call_function("div", numeric_id, F.lit(range_width)) - (
        numeric_id % range_width < 0
    ).cast("long")


def compute_leaf_digests(
    tables: Mapping[str, DataFrame], range_width: int
) -> DataFrame:
    """Compute one leaf digest per table and non-empty range of ``range_width`` ids."""

    def hash_rows(table_name: str, df: DataFrame) -> DataFrame:
        # xxhash64 skips nulls, so follow each value with a null indicator.
        hash_inputs = [
            expr for column in df.columns for expr in (F.col(column), F.isnull(column))
        ]
        hash_halves = (F.xxhash64(F.lit(seed), *hash_inputs) for seed in (1, 2))
        return df.select(
            F.lit(table_name), range_no(df, range_width), F.lit(1), *hash_halves
        )

    row_hashes = reduce(DataFrame.union, [hash_rows(*item) for item in tables.items()])
    return _combine_digests(row_hashes.toDF(*NODE_KEYS, *_DIGEST_COLUMNS))


@dataclass(frozen=True)
class DigestTree:
    """A persisted Merkle tree with ``levels`` ordered leaves first. A leaf's ``node`` is its range number."""

    levels: tuple[DataFrame, ...]

    @classmethod
    def store(cls, leaves: DataFrame, folder: str) -> DigestTree:
        levels = [save(leaves, f"{folder}/level-0")]
        for level in range(1, _LEVELS):
            parents = _combine_digests(levels[-1].withColumn("node", _parent_node()))
            levels.append(save(parents, f"{folder}/level-{level}"))
        return cls(tuple(levels))

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> DigestTree:
        return cls(
            tuple(
                spark.read.parquet(f"{folder}/level-{level}")
                for level in range(_LEVELS)
            )
        )

    @property
    def leaves(self) -> DataFrame:
        return self.levels[0]

    def differences(self, other: DigestTree) -> DataFrame:
        """Return ``source_table`` and ``node`` for leaves that differ or exist in only one tree."""
        # Identical digests XOR to zero.
        xor_diff = reduce(Column.bitwiseOR, map(F.bit_xor, _DIGEST_COLUMNS)).alias(
            "remainder"
        )
        mismatched_nodes = None
        for left_level, right_level in zip(self.levels[::-1], other.levels[::-1]):
            nodes = left_level.union(right_level).withColumn("parent", _parent_node())
            if mismatched_nodes is not None:
                mismatched_parents = mismatched_nodes.withColumnRenamed(
                    "node", "parent"
                )
                nodes = nodes.join(
                    mismatched_parents, mismatched_parents.columns, "left_semi"
                )
            level_diffs = (
                nodes.groupBy(*NODE_KEYS).agg(xor_diff).filter("remainder != 0")
            )
            mismatched_nodes = materialize(level_diffs.select(*NODE_KEYS), "differing")
            if mismatched_nodes.isEmpty():
                break
        return mismatched_nodes


def _parent_node() -> Column:
    return F.shiftright("node", _FAN_OUT_BITS)


def _combine_digests(digests: DataFrame) -> DataFrame:
    xor_aggs = (F.bit_xor(column).alias(column) for column in ("low", "high"))
    return digests.groupBy(*NODE_KEYS).agg(F.sum("rows").alias("rows"), *xor_aggs)
