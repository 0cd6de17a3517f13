"""Mix sources to target weights in fixed-size word blocks, using only built-in SQL functions.

Each source's documents are concatenated and split into blocks. Every output shard samples how many
blocks it takes from each source, and each source supplies its blocks in a pseudorandom order that
changes every epoch. Only counts and indices are shuffled; texts are joined in on demand.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourledger.llm.frames import (
    join_results,
    null_safe_key,
    let,
    deduplicate_by_key,
    int_div,
    ceil_div,
)
from hourledger.llm.words import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    text_or_empty,
    word_count,
    split_words,
)
from hourledger.operators.joins import lookup
from hourledger.operators.ordering import (
    sort_into_slices,
    apply_split_window,
    sum_before,
    with_position,
)
from hourledger.session import get_shuffle_partitions
from hourledger.workspace import materialize

_SHUFFLE_PASSES = 48


@dataclass(frozen=True)
class MixConfig:
    """Sampling weights and output layout for a mix.

    ``weights`` maps source names to weights, and unlisted sources get weight 0. A sequence is
    assigned cyclically to the sources, sorted by code point with nulls last. The mix has ``volume``
    times the word count of the corpus, and reads each source at most ``max_epochs`` times.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: int = 1
    block_words: int = 1024
    shard_blocks: int = 1024
    seed: int = 0


class MixPlan(NamedTuple):
    """The sampling plan for a mix.

    ``sizes`` has one row per document, with ``doc_id``, ``size``, ``source``, ``source_size`` and
    the source's ``target``. Each row of ``pieces`` maps a span of a document (``length`` of the
    ``size`` words of ``doc_id``, beginning at ``start``) to an ``offset`` in the block identified
    by ``shard`` and ``slot``, and records the source ``epoch`` in which it was sampled.
    """

    documents: DataFrame
    sizes: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return ``sizes`` with ``taken``, the number of words sampled, including repeats."""
        sampled_words = self.pieces.groupBy("doc_id").agg(
            F.sum("length").alias("taken")
        )
        return self.sizes.join(sampled_words, "doc_id", "left").fillna(0, ["taken"])

    def blocks(self) -> DataFrame:
        """Return one row per block of the mix: ``shard``, ``slot``, ``source`` and ``words``."""

        def slice_parts(words: Column) -> Column:
            return F.transform(
                "parts", lambda part: part.withField("words", _slice_words(words, part))
            )

        parts = F.collect_list(F.struct("shard", "slot", "offset", "start", "length"))
        by_document = self.pieces.groupBy("doc_id").agg(parts.alias("parts"))
        joined = self.documents.select("doc_id", "source", "text").join(
            by_document, "doc_id"
        )
        sorted_parts = F.sort_array(F.collect_list(F.struct("offset", "words")))
        return (
            joined.select(
                "source", F.inline(let(split_words(F.col("text")), slice_parts))
            )
            .groupBy("shard", "slot", "source")
            .agg(F.flatten(sorted_parts["words"]).alias("words"))
        )

    def taken_documents(self) -> DataFrame:
        """Return one row per sampled document and ``epoch``, with only the sampled ``text``.

        Whitespace after each word is preserved. ``parts`` lists the ``(start, length)`` of each
        sampled span, and is null if the entire document is sampled.
        """

        def concat_parts(words: Column) -> Column:
            return F.array_join(
                F.flatten(F.transform("parts", lambda p: _slice_words(words, p))), ""
            )

        spans = F.sort_array(F.collect_list(F.struct("start", "length")))
        parts = F.when(F.sum("length") < F.max("size"), spans).alias("parts")
        by_epoch = self.pieces.groupBy("doc_id", "epoch").agg(parts)
        spaced_words = F.regexp_extract_all(
            "text", F.lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0
        )
        text = F.when(F.col("parts").isNull(), F.col("text")).otherwise(
            let(spaced_words, concat_parts)
        )
        return join_results(self.documents, by_epoch, "doc_id", "inner").withColumn(
            "text", text
        )


def mix_sources(documents: DataFrame, config: MixConfig) -> MixPlan:
    """Build a deterministic mix plan for ``documents(doc_id, source, text)``.

    The volume is allocated in proportion to the weights. A source that would exceed ``max_epochs``
    is capped, and the excess is redistributed among the others. Each source then contributes its
    target rounded to a whole word; only the last block of an epoch, or of the target, may be short.

    Null or blank texts have size 0 and are never sampled; long texts span multiple blocks. Null
    sources are treated as one source. Rows with a null id are dropped, and rows are deduplicated by
    id. Other columns are passed through only by ``taken_documents``. Empty input produces an empty
    mix.
    """
    documents = deduplicate_by_key(documents, "doc_id", "text")
    size = word_count(text_or_empty()).alias("size")
    key = null_safe_key(F.col("source")).alias("key")
    sizes = materialize(documents.select("doc_id", "source", key, size), "sizes")
    sources = _compute_source_targets(sizes, config)

    sampled = materialize(
        _sample_blocks(_sample_shard_counts(sources, config), sources, config), "draws"
    )
    pieces = _pack_blocks(sizes, config).join(sampled, ["key", "block"])
    trimmed = pieces.withColumn(
        "length", F.least("length", F.col("words") - F.col("offset"))
    )
    columns = "shard", "slot", "offset", "doc_id", "epoch", "start", "length", "size"
    enriched = lookup(
        sizes, sources, "key", "inner", row_id="doc_id", counted_in="documents"
    )
    return MixPlan(
        documents,
        enriched.select("doc_id", "size", "source", "source_size", "target"),
        trimmed.filter("length > 0").select(*columns),
    )


def permute_index(index: Column, count: Column, key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of ``0 .. count - 1`` seeded by ``key``.

    This is the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which needs no lookup table
    and works for any count: each round pairs up the indices, and a hash bit decides whether each
    pair swaps.
    """

    def shuffle(params: Column) -> Column:
        def swap_or_not(position: Column, round_num: Column) -> Column:
            pivot = F.shiftrightunsigned(F.xxhash64(params[0], round_num), 1)
            partner = F.pmod(pivot - position, params[1])
            should_swap = (
                F.xxhash64(params[0], round_num, F.greatest(position, partner)) < 0
            )
            return F.when(should_swap, partner).otherwise(position)

        rounds = F.sequence(F.lit(1), F.lit(_SHUFFLE_PASSES))
        return F.aggregate(rounds, index.cast("long"), swap_or_not)

    return let(F.array(key.cast("long"), count.cast("long")), shuffle)


def _compute_source_targets(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's size, target word count and range of global sample indices.

    The range starts at ``first_lot`` and contains ``lots`` indices, one per block to sample.
    """
    totals = F.sum("size").alias("source_size"), F.count("*").alias("documents")
    source_sizes = materialize(sizes.groupBy("key").agg(*totals), "source-sizes")
    sources = with_position(source_sizes, "key").withColumn(
        "weight", _source_weight(config.weights)
    )
    targets = (
        sources.withColumn("target", _capped_target(sources, config))
        .withColumn("quota", F.round("target").cast("long"))
        .withColumn("blocks", ceil_div(F.col("source_size"), config.block_words))
    )
    size = F.greatest("source_size", F.lit(1))
    full_epochs = int_div(F.col("quota"), size)
    remainder = F.col("quota") % size
    num_samples = full_epochs * F.col("blocks") + ceil_div(
        remainder, config.block_words
    )
    ordered = sort_into_slices(
        targets.withColumns({"lots": num_samples, "urn": F.lit(0)}), "urn", "key"
    )
    return materialize(
        apply_split_window(ordered, "urn", first_lot=sum_before(F.col("lots"))),
        "sources",
    )


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("there must be weights, and none may be negative")
    weight_array = F.lit([float(value) for value in values])
    if not isinstance(weights, Mapping):
        return weight_array[((F.col("position") - 1) % len(values)).cast("int")]
    keys = F.array(*(null_safe_key(F.lit(name)) for name in weights))
    return F.zeroifnull(F.try_element_at(F.map_from_arrays(keys, weight_array), "key"))


def _capped_target(sources: DataFrame, config: MixConfig) -> Column:
    """Allocate the volume by weight, redistributing the excess until no more sources are capped."""
    cap = F.col("source_size") * config.max_epochs
    weight = F.col("weight")
    allocation, prev_num_capped = F.lit(0.0), -1
    while True:
        is_capped = cap <= allocation
        total_words, num_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.zeroifnull(F.sum(F.when(is_capped, cap))),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return F.least(cap.cast("double"), allocation)
        allocation = (
            weight * float(config.volume * total_words - capped_words) / uncapped_weight
        )
        prev_num_capped = num_capped


def _pack_blocks(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return the document spans that make up each ``block`` of each source."""
    random_order = F.xxhash64(F.lit(config.seed), "doc_id")
    ordered = sort_into_slices(sizes.filter("size > 0"), "key", random_order, "doc_id")
    with_offsets = apply_split_window(ordered, "key", first=sum_before(F.col("size")))
    doc_start = F.col("first")
    doc_end = F.col("first") + F.col("size")
    block_size = config.block_words
    spanned_blocks = F.sequence(
        int_div(doc_start, block_size), int_div(doc_end - 1, block_size)
    )
    block_start = F.col("block") * block_size
    span_start = F.greatest(doc_start, block_start)
    return with_offsets.withColumn("block", F.explode(spanned_blocks)).select(
        "key",
        "block",
        "doc_id",
        "size",
        (span_start - block_start).alias("offset"),
        (span_start - doc_start).alias("start"),
        (F.least(doc_end, block_start + block_size) - span_start).alias("length"),
    )


def _sample_shard_counts(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Sample how many blocks each shard takes from each source.

    Each required block has one sample index (``lot``). The indices are randomly permuted and split
    into shards, which amounts to a multinomial draw for every shard, conditioned on the totals
    meeting the targets.
    """
    total = sources.agg(F.sum("lots")).first()[0] or 0
    first = F.col("first_lot")
    last = F.col("first_lot") + F.col("lots") - 1
    # A large source has too many sample indices for one task, so generate them in chunks.
    chunk_size = max(config.shard_blocks, round(total**0.5))
    chunks = sources.filter("lots > 0").select(
        "key",
        last.alias("last"),
        F.explode(F.sequence(first, last, F.lit(chunk_size))).alias("first"),
    )
    repartitioned = chunks.repartition(
        get_shuffle_partitions(sources.sparkSession), "first"
    )
    sample_indices = F.sequence(
        "first", F.least("last", F.col("first") + (chunk_size - 1))
    )
    permuted_index = permute_index(
        F.col("lot"), F.lit(max(total, 1)), F.lit(config.seed)
    )
    return (
        repartitioned.select("key", F.explode(sample_indices).alias("lot"))
        .select("key", int_div(permuted_index, config.shard_blocks).alias("shard"))
        .groupBy("key", "shard")
        .count()
    )


def _sample_blocks(
    counts: DataFrame, sources: DataFrame, config: MixConfig
) -> DataFrame:
    """Assign each shard slot a source ``block``, its ``epoch`` and the number of ``words`` used."""
    ordered = sort_into_slices(materialize(counts, "shard-counts"), "key", "shard")
    with_offsets = apply_split_window(ordered, "key", first=sum_before(F.col("count")))
    enriched = lookup(
        with_offsets, sources, "key", "inner", row_id="shard", counted_in="lots"
    )
    draws = F.sequence("first", F.col("first") + F.col("count") - 1)

    block_size = config.block_words
    source_size = F.col("source_size")
    epoch = F.col("epoch")
    index = F.col("draw") % F.col("blocks")
    full_blocks = int_div(source_size, block_size)
    # A source's trailing partial block stays last in each epoch, so every earlier draw is full.
    permuted_index = permute_index(
        index, full_blocks, F.xxhash64(F.lit(config.seed), "key", "epoch")
    )
    slot_window = Window.partitionBy("shard").orderBy(
        F.xxhash64(F.lit(config.seed), "key", "draw"), "key", "draw"
    )
    return (
        # Each small count row explodes into many draws, so partitions must not be sized by bytes.
        enriched.repartition(get_shuffle_partitions(counts.sparkSession), "shard")
        .withColumn("draw", F.explode(draws))
        .withColumn("epoch", int_div(F.col("draw"), F.col("blocks")))
        .withColumn("slot", F.row_number().over(slot_window) - 1)
        .select(
            "shard",
            "slot",
            "key",
            "epoch",
            F.when(index < full_blocks, permuted_index).otherwise(index).alias("block"),
            F.least(
                F.lit(block_size),
                F.col("quota") - epoch * source_size - index * block_size,
            ).alias("words"),
        )
    )


def _slice_words(words: Column, part: Column) -> Column:
    return F.slice(words, (part["start"] + 1).cast("int"), part["length"].cast("int"))
