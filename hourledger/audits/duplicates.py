"""Detect and merge duplicate client records."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourledger.audits.keys import count_links
from hourledger.entities import CLIENTS, PROJECTS
from hourledger.functions.keys import normalize_key_digits
from hourledger.functions.text import normalize_name
from hourledger.operators.components import connected_components
from hourledger.operators.joins import lookup
from hourledger.operators.matching import SCAN_ORDER, filter_matchable_records
from hourledger.session import run_concurrently
from hourledger.sources.tables import Tables
from hourledger.workspace import resolve_output_folder, materialize, save


class MergeResult(NamedTuple):
    """The merge outcome for each client record, and both tables after the merge."""

    fates: DataFrame
    client_records: DataFrame
    project_records: DataFrame


def merge_duplicate_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge client records that share a key and write a new copy of both tables.

    Returns every original record with its survivor and its link counts before and after the merge.
    """
    tables = Tables(spark, data_dir)
    output = Tables(spark, resolve_output_folder(spark, out_dir, "merged"))
    result = merge_duplicates(tables.client_records, tables.project_records)
    _, relinked = run_concurrently(
        spark,
        lambda: save(result.client_records, output.path(CLIENTS.table)),
        lambda: save(result.project_records, output.path(PROJECTS.table)),
    )
    return (
        result.fates.join(
            count_links(tables.project_records, "links_before"), "record_id", "left"
        )
        .join(count_links(relinked, "links_after"), "record_id", "left")
        .fillna({"links_before": 0, "links_after": 0})
    )


def client_record_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merge candidates by clustering client records transitively on matching keys or names."""
    return cluster_records(Tables(spark, data_dir).client_records)


def merge_duplicates(
    client_records: DataFrame, project_records: DataFrame
) -> MergeResult:
    """Merge duplicates into the record the sync updates, with the latest notes and all links."""
    scan_order = F.struct(*SCAN_ORDER)
    survivors = (
        filter_matchable_records(client_records, CLIENTS)
        .groupBy("client_id", "in_view")
        .agg(
            F.max(scan_order)["record_id"].alias("survivor_id"),
            F.max_by("notes", F.when(F.col("notes").isNotNull(), scan_order)).alias(
                "group_notes"
            ),
        )
    )
    survivor_id = F.coalesce("survivor_id", "record_id")
    is_survivor = survivor_id == F.col("record_id")
    outcome_columns = {
        "survivor_id": survivor_id,
        "kept": is_survivor,
        "notes": F.when(is_survivor, F.coalesce("group_notes", "notes")),
    }
    with_survivors = lookup(
        client_records, survivors, ["client_id", "in_view"], row_id="record_id"
    )
    outcomes = materialize(
        with_survivors.withColumns(outcome_columns).drop("group_notes"), "survivors"
    )

    id_mapping = outcomes.filter(~F.col("kept")).select(
        F.col("record_id").alias("client_record_id"), "survivor_id"
    )
    relinked = lookup(
        project_records, id_mapping, "client_record_id", row_id="record_id"
    ).withColumn("client_record_id", F.coalesce("survivor_id", "client_record_id"))
    return MergeResult(
        fates=outcomes.select("record_id", "survivor_id", "kept", "notes"),
        client_records=outcomes.filter("kept").select(*client_records.columns),
        project_records=relinked.select(*project_records.columns),
    )


def cluster_records(client_records: DataFrame) -> DataFrame:
    """Assign each record to a cluster, identified by its last member in scan order.

    Avoids pairwise record comparison. The graph's nodes are the distinct keys, and each key has
    an edge to the minimum key with the same name, so only keys that actually share a name enter
    the connected components iteration.
    """
    records = client_records.select(
        *SCAN_ORDER,
        normalize_key_digits(F.col("client_id")).alias("key"),
        normalize_name(F.col("name")).alias("name"),
    )
    min_keys = records.dropna().groupBy("name").agg(F.min("key").alias("key_of_name"))
    with_min_key = materialize(
        lookup(records, min_keys, "name", row_id="record_id"), "clean-records"
    )
    components = connected_components(
        with_min_key.select("key", "key_of_name").toDF("a", "b")
    )

    with_node = with_min_key.withColumn("node", F.coalesce("key", "key_of_name"))
    cluster = F.coalesce(
        F.concat(F.lit("key "), F.coalesce("component", "node")),
        F.concat(F.lit("name "), "name"),
        F.concat(F.lit("record "), "record_id"),
    )
    with_component = lookup(with_node, components, "node", row_id="record_id")
    members = materialize(
        with_component.select(*SCAN_ORDER, "key", cluster.alias("cluster")), "members"
    )
    cluster_stats = members.groupBy("cluster").agg(
        F.max(F.struct(*SCAN_ORDER))["record_id"].alias("cluster_id"),
        F.count("*").alias("cluster_size"),
        F.count_distinct("key").alias("distinct_keys"),
    )
    with_stats = lookup(members, cluster_stats, "cluster", "inner", row_id="record_id")
    return with_stats.select("record_id", "cluster_id", "cluster_size", "distinct_keys")
