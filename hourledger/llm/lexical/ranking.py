"""Exact top-k search of a corpus for a table of query items, such as benchmark questions.

The corpus is read once and indexed into shards within each partition. Items are hashed into groups,
and each task scores one group against the postings for its terms in one shard, so task size does
not grow with either input. Shards are searched in waves of increasing size. Each wave uses the
current kth-best score as a threshold, which prunes most masks and keeps the number of hits per item
small regardless of the shard count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from hourledger.llm.frames import LARGE_ROW_WRITE_OPTIONS, deduplicate_by_key
from hourledger.llm.lexical.masks import ScoreThreshold, search_shard
from hourledger.llm.lexical.postings import (
    DOC_INDEX_DTYPE,
    SHARD_SCHEMA,
    invert,
    list_terms,
)
from hourledger.llm.lexical.scoring import CorpusSize, Scoring
from hourledger.llm.words import text_or_empty
from hourledger.operators.joins import lookup
from hourledger.session import get_shuffle_partitions
from hourledger.workspace import empty_table, materialize, scratch

_HIT_SCHEMA = "item long, doc_id long, score long"
_FIRST_WAVE_SHARDS = 64
_WAVE_GROWTH = 32
_OFFSET_BYTES = 4


def rank_documents(
    documents: DataFrame,
    items: DataFrame,
    k: int,
    scoring: Scoring = Scoring(),
    *,
    shard_size: int = 16_384,
    group_terms: int = 16_384,
    most_broadcast_bytes: int = 1 << 20,
) -> DataFrame:
    """Return the top ``k`` of ``documents(doc_id, text)`` for each of ``items(item_id, text)``.

    The result has ``item_id``, a 1-based ``rank``, ``doc_id`` and ``score``. A term is a run of
    ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Each item's terms are
    deduplicated. Only positive scores are returned, and ties are broken by the smaller ``doc_id``.

    Null or empty texts have no terms: such documents never match and are excluded from corpus
    statistics, and such items produce no rows. Long texts are not truncated. Rows with a null id
    are dropped, rows are deduplicated by id, and other columns are ignored. Empty input produces
    an empty result.

    The keyword-only arguments affect performance, not results. ``shard_size`` sets the documents
    per shard and ``group_terms`` the terms per item group. If the item vocabulary fits in
    ``most_broadcast_bytes``, only those terms are indexed; otherwise all terms are.
    """
    if k < 1 or not 0 < shard_size <= np.iinfo(DOC_INDEX_DTYPE).max:
        raise ValueError("k must be positive, and shard_size between 1 and 65,535")
    spark = documents.sparkSession
    texts = deduplicate_by_key(
        documents.select("doc_id", "text"), "doc_id", "text"
    ).select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    with scratch(spark) as persist_result:
        items, num_groups = _group_items(items, group_terms)
        exploded_terms = items.select("group", F.explode("terms").alias("term"))
        query_terms = materialize(exploded_terms.distinct(), "terms")
        build_index = partial(
            invert, _collect_vocabulary(query_terms, most_broadcast_bytes), shard_size
        )
        shards = materialize(
            texts.mapInArrow(build_index, SHARD_SCHEMA),
            "shards",
            **LARGE_ROW_WRITE_OPTIONS,
        )

        non_empty_docs = F.size(F.array_remove("lengths", 0))
        shard_count, *sizes = shards.agg(
            F.count("*"), F.sum(non_empty_docs), F.sum("n_terms")
        ).first()
        corpus = CorpusSize(*(size or 0 for size in sizes))
        doc_freqs = (
            _explode_postings(shards)
            .groupBy("term")
            .agg(F.sum("holders").alias("holders"))
        )
        weight = scoring.weight(F.col("holders"), corpus).alias("weight")
        weights = materialize(
            query_terms.join(doc_freqs, "term").select("term", "group", weight),
            "weights",
        )

        def search(postings: pa.Table, queries: pa.Table) -> pa.Table:
            return search_shard(postings, queries, k, scoring, corpus)

        top_hits = empty_table(spark, f"{_HIT_SCHEMA}, rank int")
        for is_in_wave in _shard_wave_filters(shard_count):
            wave = shards.filter(is_in_wave)
            postings = lookup(
                _explode_postings(wave), weights, "term", "inner", row_id="shard"
            )
            queries = _build_shard_queries(
                wave, items, num_groups, kth=top_hits.filter(F.col("rank") == k)
            )
            cogrouped = _group_by_shard_and_group(postings).cogroup(
                _group_by_shard_and_group(queries)
            )
            hits = cogrouped.applyInArrow(search, _HIT_SCHEMA)
            top_hits = materialize(
                _top_k_hits(hits.union(top_hits.drop("rank")), k), "best"
            )
        ranking = top_hits.join(items, "item").select(
            "item_id", "rank", "doc_id", "score"
        )
        return persist_result(ranking, "ranking")


def _group_items(items: DataFrame, group_terms: int) -> tuple[DataFrame, int]:
    """Return the items with a surrogate key, distinct ``terms`` and ``group``, and the group count."""
    texts = deduplicate_by_key(items.select("item_id", "text"), "item_id", "text")
    schema = f"item_id {dict(texts.dtypes)['item_id']}, terms array<binary>"
    tokenized = texts.withColumn("text", text_or_empty()).mapInArrow(list_terms, schema)
    numbered = materialize(
        tokenized.withColumn("item", F.monotonically_increasing_id()), "items"
    )
    num_groups = math.ceil(
        (numbered.agg(F.sum(F.size("terms"))).first()[0] or 1) / group_terms
    )
    return (
        numbered.withColumn("group", F.pmod(F.hash("item"), F.lit(num_groups))),
        num_groups,
    )


def _collect_vocabulary(query_terms: DataFrame, max_bytes: int) -> pa.Array | None:
    terms = query_terms.select("term").distinct()
    size_bytes = (
        terms.agg(F.sum(F.octet_length("term") + _OFFSET_BYTES)).first()[0] or 0
    )
    return terms.toArrow()["term"].combine_chunks() if size_bytes <= max_bytes else None


def _explode_postings(shards: DataFrame) -> DataFrame:
    return shards.select("shard", F.inline("postings"))


def _shard_wave_filters(shard_count: int) -> Iterator[Column]:
    """Yield predicates that split the shards by hash into waves of increasing size."""
    start, end = 0, _FIRST_WAVE_SHARDS
    while start < shard_count:
        yield F.pmod(F.xxhash64("shard"), F.lit(shard_count)).between(start, end - 1)
        start, end = end, end * _WAVE_GROWTH


def _build_shard_queries(
    shards: DataFrame, items: DataFrame, num_groups: int, kth: DataFrame
) -> DataFrame:
    """Return one row per shard and group, with the documents, items and score thresholds."""
    threshold = [
        F.coalesce(name, F.lit(default)).alias(name)
        for name, default in ScoreThreshold()._asdict().items()
    ]
    item_list = F.collect_list(F.struct("item", "terms", *threshold)).alias("items")
    grouped = materialize(
        items.join(kth, "item", "left").groupBy("group").agg(item_list), "groups"
    )
    group_id = F.explode(F.sequence(F.lit(0), F.lit(num_groups - 1))).alias("group")
    # The alias creates a new attribute, which Spark needs to disambiguate the two cogroup sides.
    shard_groups = shards.select(
        F.col("shard").alias("shard"), "doc_ids", "lengths", group_id
    )
    return lookup(shard_groups, grouped, "group", "inner", row_id="shard")


def _group_by_shard_and_group(df: DataFrame) -> GroupedData:
    """Group by shard and item group, using a fixed partition count.

    Compute cost is not proportional to data size, so small partitions must not be coalesced.
    """
    keys = "shard", "group"
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys).groupBy(*keys)


def _top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    )
    return hits.withColumn("rank", rank).filter(F.col("rank") <= k)
