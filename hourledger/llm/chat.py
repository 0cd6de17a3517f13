"""Deduplicate logged conversations and render them for training, using only built-in SQL functions.

A service that logs the full history with every request produces many snapshots of a conversation,
each one turn longer than the last. A rolling hash identifies every prefix of every conversation,
and an anti-join keeps the conversations that are not a proper prefix of another. Deduplication runs
on digests; the texts are shuffled only for rendering. Conversations too long for one task are
hashed in slices, which produces the same hash values.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourledger.llm.frames import let, int_div, stepwise
from hourledger.llm.words import text_or_empty
from hourledger.operators.joins import lookup
from hourledger.operators.ordering import (
    sort_into_slices,
    apply_split_window,
    sum_before,
)
from hourledger.workspace import materialize

# Each turn hashes to 88 bits, so a sum over 10**11 turns still fits in 38 decimal digits.
_EXTRA_HASH_VALUES = 1 << 24
_PREFIX_COLUMNS = "conv_id", "position", "term", "before"


@dataclass(frozen=True)
class ChatTemplate:
    """The delimiters around a turn's role and content. Defaults to ChatML."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_content: str = "<|im_end|>\n"
    trained_role: str = "assistant"
    missing_role: str = "unknown"


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
    in_parts: bool = False,
) -> DataFrame:
    """Deduplicate and render the conversations in ``turns(conv_id, turn, role, text)``.

    A conversation is dropped if its ordered roles and texts are a prefix of a longer one. Among
    exact duplicates, the smallest ``conv_id`` is kept and ``n_copies`` holds their count. Returns
    one row per conversation: ``conv_id``, ``n_turns``, ``n_copies``, ``text`` and
    ``trained_spans``, the ``(start, end)`` code point offsets of the trained role's content,
    including the closing delimiter.

    Long conversations are hashed and rendered in parts of ``turns_per_part`` turns, which are then
    concatenated. For conversations too long for one row, set ``in_parts`` to return one row per
    part instead, with its index in ``part`` and spans relative to the start of that part.

    Turns are ordered by ``turn`` (nulls last, gaps allowed), with ties broken by role and the
    text's SHA-256. A null text is treated as empty, and a null role as the template's
    ``missing_role``. Duplicate rows count once, rows with a null ``conv_id`` are dropped, and other
    columns are ignored. Texts are never truncated. Empty input produces no rows.
    """
    role = F.coalesce("role", F.lit(template.missing_role)).alias("role")
    message = F.struct("turn", role, text_or_empty().alias("text"))
    messages_df = turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id", message.alias("said"), _turn_key(message).alias("key")
    )
    part = int_div(F.col("position"), turns_per_part).cast("int").alias("part")
    with stepwise(turns.sparkSession) as materialize_step:
        turn_counts_df = messages_df.groupBy("conv_id").count()
        long_ids_df = materialize_step(
            turn_counts_df.filter(F.col("count") > turns_per_part), "long-chats"
        )
        short_df, long_df = (
            lookup(
                messages_df,
                long_ids_df,
                "conv_id",
                how,
                row_id="key",
                counted_in="count",
            )
            for how in ("left_anti", "left_semi")
        )
        long_hashes_df = _hash_prefixes_in_slices(long_df)
        hashes_df = materialize(
            _hash_prefixes(short_df).union(long_hashes_df.select(*_PREFIX_COLUMNS)),
            "prefixes",
        )
        part_keys_df = hashes_df.filter(F.col("position") % turns_per_part == 0).select(
            "conv_id", part
        )
        maximal_parts_df = materialize_step(
            lookup(
                part_keys_df,
                _find_maximal_conversations(hashes_df),
                "conv_id",
                "inner",
                row_id="part",
            ),
            "kept",
        )
        part_assignments_df = materialize_step(
            long_hashes_df.select("conv_id", "key", part), "places"
        )

    long_parts_df = long_df.dropDuplicates(["conv_id", "key"]).join(
        part_assignments_df, ["conv_id", "key"]
    )
    rendered_short_df = _render_parts(
        short_df.withColumn("part", F.lit(0)), maximal_parts_df, template
    )
    rendered_long_df = _render_parts(long_parts_df, maximal_parts_df, template)
    return (
        rendered_short_df.union(rendered_long_df)
        if in_parts
        else rendered_short_df.drop("part").union(_joined(rendered_long_df))
    )


def _render_parts(
    messages_df: DataFrame, maximal_parts_df: DataFrame, template: ChatTemplate
) -> DataFrame:
    # The join and the aggregation use the same keys, so the texts are shuffled only once.
    parts_df = (
        messages_df.join(maximal_parts_df, ["conv_id", "part"])
        .groupBy("conv_id", "part")
        .agg(F.max("n_copies").alias("n_copies"), F.collect_set("said").alias("turns"))
    )
    rendered = let(
        _sort_turns(F.col("turns")),
        lambda sorted_turns: _render_turns(sorted_turns, template),
    )
    n_turns = F.size("turns").cast("long").alias("n_turns")
    return parts_df.select(
        "conv_id", "part", n_turns, "n_copies", F.inline(F.array(rendered))
    )


def _joined(parts_df: DataFrame) -> DataFrame:
    """Concatenate parts into one row per conversation, shifting spans by each part's offset."""

    def append_offset(offsets: Column, text: Column) -> Column:
        return F.array_append(offsets, F.element_at(offsets, -1) + F.length(text))

    def shift_spans(spans: Column, offset: Column) -> Column:
        fields = "start", "end"
        return F.transform(
            spans, lambda span: F.struct(*((span[f] + offset).alias(f) for f in fields))
        )

    sorted_parts = F.sort_array(
        F.collect_list(F.struct("part", "text", "trained_spans"))
    )
    offsets = F.aggregate("parts.text", F.array(F.lit(0).cast("long")), append_offset)
    spans = F.zip_with(
        "parts.trained_spans", F.slice(offsets, 1, F.size("parts")), shift_spans
    )
    return (
        parts_df.groupBy("conv_id", "n_copies")
        .agg(F.sum("n_turns").alias("n_turns"), sorted_parts.alias("parts"))
        .withColumns(
            {"text": F.array_join("parts.text", ""), "trained_spans": F.flatten(spans)}
        )
        .select(*parts_df.drop("part").columns)
    )


def _turn_key(message: Column) -> Column:
    """Build the key used to sort and deduplicate turns within a conversation."""
    return F.struct(
        message["turn"].isNull().alias("unnumbered"),
        message["turn"].alias("turn"),
        message["role"].alias("role"),
        F.unhex(F.sha2(message["text"], 256)).alias("digest"),
    )


def _term() -> Column:
    """Return a turn's contribution to the rolling hash."""
    hash_inputs = F.col("position").cast("long"), "key.role", "key.digest"
    high, low = (F.xxhash64(F.lit(seed), *hash_inputs) for seed in (1, 2))
    return high.cast("decimal(20,0)") * _EXTRA_HASH_VALUES + F.pmod(
        low, F.lit(_EXTRA_HASH_VALUES)
    )


def _hash_prefixes(messages_df: DataFrame) -> DataFrame:
    """Compute each turn's ``position``, ``term`` and prefix hash (``before``) in one shuffle."""
    turn_window = Window.partitionBy("conv_id").orderBy("key")
    preceding_window = turn_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        messages_df.select("conv_id", "key")
        .repartition("conv_id")
        .distinct()
        .withColumn("position", F.count("*").over(preceding_window))
        .withColumn("term", _term())
        .withColumn("before", F.zeroifnull(F.sum("term").over(preceding_window)))
        .select(*_PREFIX_COLUMNS)
    )


def _hash_prefixes_in_slices(messages_df: DataFrame) -> DataFrame:
    """Like ``_hash_prefixes``, but scales to any conversation length and also returns ``key``."""
    sorted_df = sort_into_slices(
        messages_df.select("conv_id", "key").distinct(), "conv_id", "key"
    )
    positions_df = apply_split_window(
        sorted_df, "conv_id", position=sum_before(F.lit(1))
    )
    terms_df = materialize(positions_df.withColumn("term", _term()), "turns")
    hashes_df = apply_split_window(
        terms_df, "conv_id", before=sum_before(F.col("term"))
    )
    return materialize(hashes_df.select(*_PREFIX_COLUMNS, "key"), "sliced")


def _find_maximal_conversations(hashes_df: DataFrame) -> DataFrame:
    """Return the distinct conversations that are not a proper prefix of another.

    Both sides of the anti-join are aggregated first, so a common prefix is one row and cannot
    cause skew.
    """
    conversations_df = (
        hashes_df.groupBy("conv_id")
        .agg(F.count("*").alias("length"), F.sum("term").alias("hash"))
        .groupBy("length", "hash")
        .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
    )
    prefixes_df = (
        hashes_df.select("position", "before").distinct().toDF("length", "hash")
    )
    return conversations_df.join(prefixes_df, ["length", "hash"], "left_anti").select(
        "conv_id", "n_copies"
    )


def _sort_turns(turns: Column) -> Column:
    keyed_turns = F.transform(
        turns, lambda message: F.struct(_turn_key(message), message.alias("said"))
    )
    return F.sort_array(keyed_turns)["said"]


def _render_turns(turns: Column, template: ChatTemplate) -> Column:
    """Render sorted turns as a struct of ``text`` and ``trained_spans``."""

    def render_header(message: Column) -> Column:
        return F.concat(
            F.lit(template.before_role), message["role"], F.lit(template.after_role)
        )

    def render_content(message: Column) -> Column:
        return F.concat(message["text"], F.lit(template.after_content))

    def build_state(end: Column, spans: Column) -> Column:
        return F.struct(end.alias("end"), spans.alias("spans"))

    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["end"] + F.length(render_header(message))
        end = start + F.length(render_content(message))
        extended_spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        is_trained = message["role"] == template.trained_role
        return build_state(
            end, F.when(is_trained, extended_spans).otherwise(acc["spans"])
        )

    text = F.array_join(
        F.transform(
            turns,
            lambda message: F.concat(render_header(message), render_content(message)),
        ),
        "",
    )
    initial_state = build_state(
        F.lit(0).cast("long"), F.array().cast("array<struct<start:long,end:long>>")
    )
    spans = F.aggregate(turns, initial_state, accumulate_spans)["spans"]
    return F.struct(text.alias("text"), spans.alias("trained_spans"))
