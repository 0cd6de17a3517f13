"""Skew-resistant many-to-one joins."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourledger.operators.frequent import find_heavy_hitters
from hourledger.session import get_shuffle_partitions

_SALT = "_salt"
_MIN_HOT_KEY_SHARE = 1e-4
_SALTS_PER_PARTITION = 4


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    row_id: str,
    counted_in: str | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with few rows per key, using an inner or left join type.

    If either side is within the session's broadcast threshold, a plain join is used because no
    task can be large. Otherwise hot keys, including null, are salted in proportion to their share
    of the rows. The salt is a hash of ``row_id``, so it is deterministic across task retries, and
    only the ``table`` rows for hot keys are replicated.

    Detecting hot keys requires one scan of the key columns of ``rows``. If ``table`` is
    materialized and has a per-key row count, pass that column as ``counted_in`` to skip the scan.

    Adaptive query execution (AQE) cannot handle this skew: it does not split a join whose other
    side comes directly from an aggregation, as every key index does.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if is_broadcastable(table) or is_broadcastable(rows):
        return rows.join(table, join_keys, how)

    key_hash = F.xxhash64(
        *(F.col(key).cast(dict(rows.dtypes)[key]) for key in join_keys)
    )
    if counted_in:
        hot_key_shares = _count_hot_key_shares(table, key_hash, counted_in)
    else:
        hot_key_shares = _estimate_hot_key_shares(rows, key_hash)
    if not hot_key_shares:
        return rows.join(table, join_keys, how)

    num_salts = _salt_count(
        key_hash, hot_key_shares, get_shuffle_partitions(rows.sparkSession)
    )
    salted_rows = rows.withColumn(_SALT, F.pmod(F.hash(row_id), num_salts))
    replicated_table = table.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_rows.join(replicated_table, [*join_keys, _SALT], how).drop(_SALT)


def lookup_preserving_partitioning(
    rows: DataFrame, table: DataFrame, key: str, *, row_id: str
) -> DataFrame:
    """Run a left ``lookup`` without repartitioning ``table``, which has one row per string ``key``.

    Salting would shuffle the table. Instead, the bounded set of hot keys is resolved with a
    broadcast join, and their rows use ``row_id`` as an evenly distributed key in the main join.
    """
    can_broadcast = is_broadcastable(table) or is_broadcastable(rows)
    hot_key_hashes = (
        [] if can_broadcast else list(_estimate_hot_key_shares(rows, F.xxhash64(key)))
    )
    if not hot_key_hashes:
        return rows.join(table, key, "left")

    is_hot_key = F.xxhash64(key).isin(hot_key_hashes)
    value_struct = F.struct(*table.drop(key).columns)
    join_key = F.when(is_hot_key, F.col(row_id).cast("string")).otherwise(F.col(key))
    return (
        rows.withColumn("_route", join_key)
        .join(
            table.select(F.col(key).alias("_route"), value_struct.alias("_met")),
            "_route",
            "left",
        )
        .join(
            F.broadcast(
                table.filter(is_hot_key).select(key, value_struct.alias("_sent"))
            ),
            key,
            "left",
        )
        .withColumn(
            "_found", F.when(is_hot_key, F.col("_sent")).otherwise(F.col("_met"))
        )
        .select(*rows.columns, "_found.*")
    )


def is_broadcastable(rows: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(estimated_bytes)) <= threshold


def _hot_key_threshold(rows: DataFrame) -> float:
    """Return the share of rows above which a key is hot.

    There are always fewer than ``2 / _MIN_HOT_KEY_SHARE`` hot keys, regardless of table size.
    """
    return max(0.25 / get_shuffle_partitions(rows.sparkSession), _MIN_HOT_KEY_SHARE)


def _estimate_hot_key_shares(rows: DataFrame, key_hash: Column) -> dict[int, float]:
    heavy_hitters = find_heavy_hitters(
        rows, key_hash, _hot_key_threshold(rows)
    ).collect()
    return {row.value: row.estimate / row.total for row in heavy_hitters}


def _count_hot_key_shares(
    table: DataFrame, key_hash: Column, counted_in: str
) -> dict[int, float]:
    total = table.agg(F.sum(counted_in)).first()[0] or 0
    hot_keys = table.filter(
        F.col(counted_in) > total * _hot_key_threshold(table)
    ).select(key_hash, counted_in)
    return {hash_value: count / total for hash_value, count in hot_keys.collect()}


def _salt_count(
    key_hash: Column, hot_key_shares: dict[int, float], partitions: int
) -> Column:
    """Return the number of salts per key, rounded up to a power of two to keep the expression small."""
    hashes_by_salt_count = defaultdict(list)
    for hash_value, share in hot_key_shares.items():
        min_salts = math.ceil(share * partitions * _SALTS_PER_PARTITION)
        hashes_by_salt_count[1 << (min_salts - 1).bit_length()].append(hash_value)
    cases = [
        F.when(key_hash.isin(hashes), n)
        for n, hashes in sorted(hashes_by_salt_count.items())
    ]
    return F.coalesce(*cases, F.lit(1))
