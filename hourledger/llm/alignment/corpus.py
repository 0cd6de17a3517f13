"""Align a corpus and compute the document frequency of each linked pair of token ids.

Counting is an external merge sort distributed with Spark. Tasks spill sorted, compressed runs per
radix partition of the A ids. Each partition's runs are salted into *stripes*, so even a token that
occurs in every document cannot overload a task. Each stripe is merged into a run of counts, and
those are merged repeatedly until each partition has a single run, bounded in length only by the
vocabulary sizes. Each stripe then merge-joins its records with that run to get per-document totals.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from hourledger.llm.alignment import tasks
from hourledger.llm.alignment.vocabularies import TokenizerPair
from hourledger.llm.frames import LARGE_ROW_WRITE_OPTIONS, deduplicate_by_key, int_div
from hourledger.llm.words import text_or_empty
from hourledger.session import get_shuffle_partitions
from hourledger.workspace import materialize

_RUN_SCHEMA = "partition int, stripe long, run array<binary>"
_MAX_RADIX_BITS = 16


@dataclass(frozen=True)
class Alignment:
    """An aligned corpus with materialized records and pair counts.

    A *link* connects an A token and a B token whose byte ranges overlap in a text. Offsets where
    both tokenizers end a token split the text into *groups*. The *count* of an id pair is the
    number of documents in which it is linked. A pair is *best* if it has the highest count for its
    A id, including ties.
    """

    texts: DataFrame
    tokenizers: TokenizerPair
    spills: DataFrame
    stripes: int
    totals: DataFrame

    def documents(self) -> DataFrame:
        """Return alignment statistics for each document.

        These are the token counts ``n_a`` and ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links
        of best pairs) and ``count_sum`` (pair counts summed over all links). ``groups_sha256`` is
        the digest of the groups serialized as ``a1,a2|b1;a3|b2,b3``, or empty without tokens.
        """
        stripe_ids = F.explode(
            F.sequence(F.lit(0).cast("long"), F.lit(self.stripes - 1))
        )
        totals_df = self.totals.withColumn("stripe", stripe_ids)
        doc_sums_df = (
            _group_by_stripe(_explode_record_runs(self.spills, self.stripes))
            .cogroup(_group_by_stripe(totals_df))
            .applyInArrow(tasks.hand_back, "doc_id long, n_best long, count_sum long")
            .groupBy("doc_id")
            .agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
        )
        stats_df = (
            self.spills.select(F.inline("documents"))
            .join(doc_sums_df, "doc_id", "left")
            .fillna(0)
        )
        return stats_df.select(*stats_df.drop("groups_sha256").columns, "groups_sha256")

    def pairs(self) -> DataFrame:
        """Return ``a_id``, ``b_id``, ``count`` and ``is_best`` for every linked pair."""
        schema = "a_id long, b_id long, count long, is_best boolean"
        return self.totals.mapInArrow(tasks.list_pairs, schema)

    def groups(self) -> DataFrame:
        """Retokenize each document and return its ``groups``, each with ``a_ids`` and ``b_ids``."""

        def parse_group(group: Column) -> Column:
            a_ids, b_ids = (
                F.split(F.split_part(group, F.lit("|"), F.lit(n)), ",") for n in (1, 2)
            )
            return F.struct(a_ids, b_ids).cast(
                "struct<a_ids array<int>, b_ids array<int>>"
            )

        task = partial(tasks.list_groups, self.tokenizers)
        serialized_df = self.texts.mapInArrow(task, "doc_id long, groups string")
        group_strings = F.array_remove(F.split("groups", ";"), "")
        return serialized_df.withColumn(
            "groups", F.transform(group_strings, parse_group)
        )


def align_tokenizers(
    documents: DataFrame,
    tokenizers: TokenizerPair,
    *,
    radix_bits: int = 4,
    spill_records: int = 1 << 21,
    fan_in: int = 16,
) -> Alignment:
    """Encode ``documents(doc_id, text)`` with both tokenizers, align the tokens and count pairs.

    Both tokenizers see the text with a leading space and treat special tokens as plain text.

    Null and empty texts have no tokens, nor do texts that fail a byte-exact round trip through
    either tokenizer; all statistics for such documents are 0. Long texts are not truncated, and
    identical texts with different ids count separately. Rows with a null id are dropped, rows are
    deduplicated by id, and other columns are ignored. Empty input produces empty results.

    The keyword arguments only affect performance: ``radix_bits`` is the number of A id bits used
    for partitioning, ``spill_records`` is the number of records a task buffers before spilling,
    and ``fan_in`` is the approximate number of runs per merge.
    """
    if not 0 <= radix_bits <= _MAX_RADIX_BITS or fan_in < 2 or spill_records < 1:
        raise ValueError("radix_bits, spill_records or fan_in is out of range")
    texts_df = deduplicate_by_key(
        documents.select("doc_id", "text"), "doc_id", "text"
    ).select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    task = partial(tasks.spill, tokenizers, 1 << radix_bits, spill_records)
    spills_df = materialize(
        texts_df.mapInArrow(task, tasks.SPILL_SCHEMA),
        "spills",
        **LARGE_ROW_WRITE_OPTIONS,
    )

    num_stripes = remaining_stripes = max(1, math.ceil(spills_df.count() / fan_in))
    counts_df = _merged(
        _explode_record_runs(spills_df, num_stripes).drop("doc_ids"),
        tasks.count_records,
    )
    while remaining_stripes > 1:
        regrouped_df = counts_df.withColumn("stripe", int_div(F.col("stripe"), fan_in))
        counts_df = _merged(regrouped_df, tasks.add_counts)
        remaining_stripes = math.ceil(remaining_stripes / fan_in)
    return Alignment(
        texts_df,
        tokenizers,
        spills_df,
        num_stripes,
        materialize(counts_df, "pair-counts", **LARGE_ROW_WRITE_OPTIONS),
    )


def _explode_record_runs(spills_df: DataFrame, num_stripes: int) -> DataFrame:
    return spills_df.select(
        F.posexplode("runs").alias("partition", "run"),
        F.pmod(F.xxhash64("spill"), F.lit(num_stripes)).alias("stripe"),
        F.col("documents.doc_id").alias("doc_ids"),
    )


def _merged(runs_df: DataFrame, merge_fn: Callable[[pa.Table], pa.Table]) -> DataFrame:
    return _group_by_stripe(runs_df).applyInArrow(merge_fn, _RUN_SCHEMA)


def _group_by_stripe(runs_df: DataFrame) -> GroupedData:
    """Group runs by partition and stripe, using a fixed number of shuffle partitions.

    The runs are compressed, so AQE must not coalesce partitions that only appear small.
    """
    group_keys = "partition", "stripe"
    return runs_df.repartition(
        get_shuffle_partitions(runs_df.sparkSession), *group_keys
    ).groupBy(*group_keys)
