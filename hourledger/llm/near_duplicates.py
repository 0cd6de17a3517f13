"""Cluster near-duplicate documents using ProbMinHash LSH banding and exact verification.

Buckets are neither expanded into all their pairs nor capped in size:

1. Exact duplicates are collapsed into the document with the smallest id.
2. Each bucket member is compared with the bucket's representative (its smallest id), which
   connects a group of near duplicates in linear time.
3. Oversized buckets of dissimilar documents, such as those caused by shared boilerplate, are
   rebucketed with a prefix filter.
4. Bucket members that are still in different classes are compared in bounded-size tiles, which
   emit only the edges needed to connect them.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourledger.llm import near_tasks
from hourledger.llm.frames import (
    deduplicate_by_key,
    int_div,
    ceil_div,
    small_batches,
    stepwise,
)
from hourledger.llm.near_tasks import TILE_COLUMNS, SimilarityConfig
from hourledger.llm.words import text_or_empty
from hourledger.operators.components import connected_components
from hourledger.operators.joins import lookup
from hourledger.session import get_shuffle_partitions
from hourledger.workspace import materialize

_SIGNATURE_SCHEMA = (
    "doc_id long, digest binary, load long, buckets array<long>, sketch array<tinyint>"
)
_MEMBER_SCHEMA = "bucket long, doc_id long, class_id long, load long"
_EDGE_SCHEMA = "a long, b long"
# When sizing blocks, a text counts as one unit of load, plus one for every this many bytes.
_BYTES_PER_LOAD = 32 << 10


def near_duplicate_classes(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster ``documents(doc_id, text)``, returning ``doc_id`` and ``class_id``.

    Two texts are linked if the probability Jaccard similarity of their count-weighted word shingles
    meets the threshold. A class is a connected component, and ``class_id`` is its smallest id.

    A text shorter than a shingle is one shingle, so null, empty and blank texts form one class.
    Texts are not truncated. Rows with a null id are dropped, rows are deduplicated by id, and
    other columns are ignored. Empty input produces an empty result.
    """
    texts = deduplicate_by_key(documents, "doc_id", "text").select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    with small_batches(documents.sparkSession), stepwise(
        documents.sparkSession
    ) as persist_result:
        signed = _compute_signatures(texts, similarity)
        exact_duplicates = materialize(
            _find_duplicates_by_key(signed.select("doc_id", "digest"), "digest"),
            "copies",
        )
        unique_docs = signed.join(exact_duplicates, "doc_id", "left_anti")
        banded = unique_docs.select(
            "doc_id", "load", F.explode("buckets").alias("bucket")
        )
        members = materialize(_find_duplicates_by_key(banded, "bucket"), "members")
        candidate_ids = members.select(
            F.explode(F.array("doc_id", "first")).alias("doc_id")
        ).distinct()
        texts = materialize(
            texts.join(materialize(candidate_ids, "involved"), "doc_id", "left_semi"),
            "texts",
        )

        initial_labels = _connected_components(
            _link_to_representatives(members, signed, texts, similarity)
        )
        self_labelled = members.select(
            "bucket", "doc_id", F.col("doc_id").alias("class_id"), "load"
        )
        unresolved = _find_unresolved_members(
            _apply_labels(self_labelled, "class_id", initial_labels, row_id="bucket")
        )
        rebucketed = _apply_prefix_filter(unresolved, texts, similarity)
        merge_labels = _connected_components(
            _links_in_tiles(rebucketed, signed, texts, similarity)
        )

        exact_classes = signed.join(exact_duplicates, "doc_id", "left").select(
            "doc_id", F.coalesce("first", "doc_id").alias("class_id")
        )
        labels = _compose_labels(initial_labels, merge_labels)
        return persist_result(
            _apply_labels(exact_classes, "class_id", labels, row_id="doc_id"), "classes"
        )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each class, preserving all columns."""
    documents = deduplicate_by_key(documents, "doc_id", "text")
    duplicates = near_duplicate_classes(documents, similarity).filter(
        "doc_id != class_id"
    )
    return documents.join(
        materialize(duplicates.select("doc_id"), "duplicates"), "doc_id", "left_anti"
    )


def _compute_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    load = 1 + int_div(F.octet_length("text"), _BYTES_PER_LOAD)
    enriched = texts.withColumns({"digest": F.unhex(F.sha2("text", 256)), "load": load})
    return materialize(
        enriched.mapInArrow(partial(near_tasks.sign, similarity), _SIGNATURE_SCHEMA),
        "signed",
    )


def _find_duplicates_by_key(df: DataFrame, key: str) -> DataFrame:
    """Return rows that share ``key`` with a smaller ``doc_id``, with the smallest as ``first``."""
    groups = df.groupBy(key).agg(
        F.min("doc_id").alias("first"), F.count("*").alias("size")
    )
    duplicate_keys = materialize(groups.filter("size > 1"), "shared")
    joined = lookup(
        df, duplicate_keys, key, "inner", row_id="doc_id", counted_in="size"
    )
    return joined.filter("doc_id != first").drop("size")


def _link_to_representatives(
    members: DataFrame,
    signed: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    def join_both_sides(pairs: DataFrame, values: DataFrame, column: str) -> DataFrame:
        """Attach ``column`` for both documents of each pair.

        Only ``a`` can be skewed: a representative may have any number of pairs, while ``b`` has at
        most one per band.
        """
        a, b = (
            values.select("doc_id", column).toDF(side, f"{side}_{column}")
            for side in "ab"
        )
        return lookup(materialize(pairs, "pairs"), a, "a", "inner", row_id="b").join(
            b, "b"
        )

    pairs = members.select("first", "doc_id").distinct().toDF("a", "b")
    register_matches = F.zip_with("a_sketch", "b_sketch", lambda a, b: a == b)
    is_candidate = (
        F.size(F.array_remove(register_matches, False)) >= similarity.least_agreement
    )
    candidates = (
        join_both_sides(pairs, signed, "sketch").filter(is_candidate).select("a", "b")
    )
    verify = partial(near_tasks.verify_pairs, similarity)
    return materialize(
        join_both_sides(candidates, texts, "text").mapInArrow(verify, _EDGE_SCHEMA),
        "links",
    )


def _find_unresolved_members(members: DataFrame) -> DataFrame:
    """Return the members of buckets that contain more than one class.

    ``main_class`` is the class with the highest load in the bucket, ``main_load`` is its load, and
    ``stray_load`` is the total load of the remaining (minority) classes.
    """
    members = materialize(members, "labelled")
    main_class = F.max(F.struct("load", "class_id"))
    loads = {
        "main_load": main_class["load"],
        "stray_load": F.sum("load") - main_class["load"],
    }
    mixed_buckets = (
        members.groupBy("bucket", "class_id")
        .agg(F.sum("load").alias("load"))
        .groupBy("bucket")
        .agg(
            main_class["class_id"].alias("main_class"),
            *(load.alias(name) for name, load in loads.items()),
        )
        .filter("stray_load > 0")
    )
    mixed_buckets = materialize(mixed_buckets, "mixed").withColumn(
        "size", F.col("main_load") + F.col("stray_load")
    )
    return lookup(
        members, mixed_buckets, "bucket", "inner", row_id="doc_id", counted_in="size"
    )


def _apply_prefix_filter(
    undecided: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Rebucket the documents of oversized buckets by their rarest registers.

    Two signatures that differ in at most d registers share one of their d + 1 rarest (Chaudhuri,
    Ganti and Kaushik, 2006). Similar documents therefore still share a bucket, while those with
    only boilerplate in common do not.
    """
    is_oversized = (
        F.col("stray_load") > similarity.crowded_blocks * similarity.block_size
    )
    oversized_members = undecided.filter(is_oversized).select(
        "doc_id", "class_id", "load"
    )
    if oversized_members.isEmpty():
        return undecided
    explode_registers = partial(near_tasks.list_registers, similarity)
    registers = (
        oversized_members.distinct()
        .join(texts, "doc_id")
        .mapInArrow(explode_registers, _MEMBER_SCHEMA)
    )
    registers = materialize(registers, "registers")
    doc_freqs = materialize(registers.groupBy("bucket").count(), "holders")
    by_frequency = F.sort_array(F.collect_list(F.struct("count", "bucket")))
    prefix = F.slice(
        by_frequency, 1, similarity.registers - similarity.least_agreement + 1
    )
    rebucketed = (
        lookup(
            registers, doc_freqs, "bucket", "inner", row_id="doc_id", counted_in="count"
        )
        .groupBy(*oversized_members.columns)
        .agg(prefix.alias("rarest"))
        .select(F.inline("rarest"), *oversized_members.columns)
        .filter("count > 1")
    )
    return undecided.filter(~is_oversized).unionByName(
        _find_unresolved_members(rebucketed.drop("count"))
    )


def _links_in_tiles(
    undecided: DataFrame,
    signed: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Find the edges between classes that share a bucket.

    Each bucket is split into blocks, minority classes first and then the main class. A tile is a
    pair of blocks. Only tiles with a minority block are needed, so a huge class with a few outliers
    takes linear time. Texts are joined only for rows with a similar sketch in their tile.
    """

    def partition_by_tile(df: DataFrame) -> DataFrame:
        repartitioned = df.repartition(
            get_shuffle_partitions(df.sparkSession), *TILE_COLUMNS
        )
        return repartitioned.sortWithinPartitions(*TILE_COLUMNS, "block")

    is_minority = F.col("class_id") != F.col("main_class")
    minority_blocks = ceil_div(F.col("stray_load"), similarity.block_size)
    main_blocks = ceil_div(F.col("main_load"), similarity.block_size)
    doc_hash = F.xxhash64("doc_id")
    block = F.when(is_minority, F.pmod(doc_hash, minority_blocks)).otherwise(
        minority_blocks + F.pmod(doc_hash, main_blocks)
    )
    num_partners = minority_blocks + F.when(is_minority, main_blocks).otherwise(0)
    tiled = (
        undecided.join(signed.select("doc_id", "buckets", "sketch"), "doc_id")
        .withColumn("block", block)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_partners - 1)))
        .withColumn("low_block", F.least("block", "partner"))
        .withColumn("high_block", F.greatest("block", "partner"))
        .select("doc_id", *TILE_COLUMNS, "block", "class_id", "buckets", "sketch")
    )
    filter_candidates = partial(near_tasks.screen_tiles, similarity)
    candidates = (
        partition_by_tile(tiled)
        .mapInArrow(filter_candidates, tiled.schema)
        .join(texts, "doc_id")
    )
    find_edges = partial(near_tasks.link_tiles, similarity)
    return materialize(
        partition_by_tile(candidates).mapInArrow(find_edges, _EDGE_SCHEMA), "links"
    )


def _connected_components(links: DataFrame) -> DataFrame:
    """Return each ``node`` with ``label``, the smallest id in its component, omitting self-labels."""
    # Contracting each node into its smallest neighbour collapses star subgraphs, most of the graph.
    parents = materialize(
        links.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("label")), "hops"
    )
    contracted = _apply_labels(
        _apply_labels(links, "a", parents, row_id="b"), "b", parents, row_id="a"
    )
    components = materialize(
        connected_components(contracted).toDF("doc_id", "component"), "components"
    )
    return _compose_labels(
        parents,
        _find_duplicates_by_key(components, "component").select("doc_id", "first"),
    )


def _compose_labels(labels: DataFrame, later: DataFrame) -> DataFrame:
    """Compose two label mappings, applying ``labels`` first and then ``later``."""
    unlabelled = later.toDF("node", "label").join(labels, "node", "left_anti")
    return materialize(
        _apply_labels(labels, "label", later, row_id="node").union(unlabelled), "labels"
    )


def _apply_labels(
    df: DataFrame, column: str, labels: DataFrame, row_id: str
) -> DataFrame:
    """Replace the ids in ``column`` with their labels, leaving unmatched ids unchanged."""
    joined = lookup(df, labels.toDF(column, "new_label"), column, row_id=row_id)
    return joined.withColumn(column, F.coalesce("new_label", column)).select(
        *df.columns
    )
