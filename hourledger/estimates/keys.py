"""Key sketches and Bloom filters that forecast a sync before any rows are matched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourledger.entities import CLIENTS, PROJECTS, Entity, union_entities
from hourledger.functions.keys import id_to_key
from hourledger.operators.bloom import build_filter, probe_filter
from hourledger.operators.frequent import merge_shard
from hourledger.operators.matching import filter_matchable_records
from hourledger.sources.tables import Tables
from hourledger.workspace import resolve_output_folder, save

# A theta sketch of 2**14 hashes has a standard error of 0.8%.
_SKETCH_BITS = 14


def approx_sync_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of updates, creates and orphans per table for a sync run."""
    tables = Tables(spark, data_dir)
    return union_entities(
        forecast_matches(tables.clients, tables.client_records, CLIENTS),
        forecast_matches(tables.projects, tables.project_records, PROJECTS),
    )


def approx_key_filter(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check every project against a persisted Bloom filter of the destination's keys.

    A project that is not ``maybe_present`` is definitely new and needs no lookup in the store.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir, "key-filter")
    matchable_records = filter_matchable_records(tables.project_records, PROJECTS)
    bloom_filter = save(build_filter(matchable_records, F.col(PROJECTS.key)), folder)
    projects = tables.projects.select(F.col("id").alias("project_id"))
    return probe_filter(
        projects, id_to_key("project_id"), bloom_filter, "maybe_present"
    )


def forecast_matches(
    source: DataFrame, records: DataFrame, entity: Entity
) -> DataFrame:
    """Return one row of set cardinalities from theta sketches of source ids and stored keys."""
    # Hash the keys first, because the sketch would skip the empty string, which is a valid key.
    key_hashes = source.select(F.xxhash64(id_to_key("id")).alias("source")).unionByName(
        filter_matchable_records(records, entity).select(
            F.xxhash64(entity.key).alias("store")
        ),
        allowMissingColumns=True,
    )
    sketches = (
        key_hashes.groupBy(merge_shard())
        .agg(
            *(
                F.theta_sketch_agg(side, _SKETCH_BITS).alias(side)
                for side in key_hashes.columns
            )
        )
        .agg(
            *(
                F.theta_union_agg(side, _SKETCH_BITS).alias(side)
                for side in key_hashes.columns
            )
        )
    )
    return sketches.select(
        _estimate_cardinality(F.col("source")).alias("source_keys"),
        _estimate_cardinality(F.col("store")).alias("store_keys"),
        _estimate_cardinality(F.theta_intersection("source", "store")).alias("updates"),
        _estimate_cardinality(F.theta_difference("source", "store")).alias("creates"),
        _estimate_cardinality(F.theta_difference("store", "source")).alias("orphans"),
    )


def _estimate_cardinality(sketch: Column) -> Column:
    return F.theta_sketch_estimate(sketch).cast("long")
