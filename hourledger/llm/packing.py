"""Bin-pack document pieces into as few training sequences as possible, without splitting any.

Pieces of equal length are interchangeable, so the whole corpus is planned from a length histogram,
which has at most as many rows as a sequence has tokens. Spark then indexes the pieces within each
length and joins each index to its placement in the plan.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourledger.llm.bin_patterns import BinPattern, plan_bins
from hourledger.llm.frames import int_div, small_batches
from hourledger.workspace import materialize

_MIN_SALT_BUCKETS = 256
_PIECES_PER_SALT_BUCKET = 100_000
_PLACEMENT_COLUMNS = (
    "length",
    "first",
    "end",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces(doc_id, piece, length)``.

    Sets of pieces that dominate all alternatives are packed first (see ``bin_patterns``), and the
    rest by best-fit decreasing. Sequence ids start at 0, and pieces are contiguous in a sequence.

    Every row gets its own position, including duplicates and rows with a null id. Other columns
    pass through, but existing ``sequence_id`` and ``offset`` columns are replaced. Empty input
    returns no rows. Raises ``ValueError`` if a length is null or not between 1 and ``capacity``.
    """
    # Materializing may trigger tokenization, and token ids only compress with entropy coding.
    with small_batches(pieces.sparkSession):
        pieces = materialize(
            pieces.drop("sequence_id", "offset"), "pieces", compression="zstd"
        )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )

    # Safe to broadcast: the plan's size is bounded by the capacity, regardless of corpus size.
    placements = F.broadcast(
        _build_placements(pieces.sparkSession, plan_bins(histogram, capacity))
    )
    num_salt_buckets = max(
        _MIN_SALT_BUCKETS, sum(histogram.values()) // _PIECES_PER_SALT_BUCKET
    )
    candidates = _add_index_per_length(pieces, num_salt_buckets).join(
        placements, "length"
    )
    relative_index = F.col("number") - F.col("first")
    per_sequence = F.col("per_sequence")
    return candidates.filter("first <= number AND number < end").select(
        "row.*",
        (F.col("first_sequence") + int_div(relative_index, per_sequence)).alias(
            "sequence_id"
        ),
        (F.col("first_offset") + relative_index % per_sequence * F.col("length")).alias(
            "offset"
        ),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the pieces' ``ids`` per ``sequence_id``, with their ``offsets`` and ``doc_ids``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            F.col("parts.offset").alias("offsets"),
            F.col("parts.doc_id").alias("doc_ids"),
        )
    )


def _add_index_per_length(pieces: DataFrame, num_salt_buckets: int) -> DataFrame:
    """Add a zero-based index within each length, salting to avoid skew on frequent lengths."""
    # Rows with the same id may differ, so a tie-breaker keeps their order stable on task retries.
    hashable_columns = [
        f"`{name}`" for name, dtype in pieces.dtypes if "map<" not in dtype
    ]
    salted = pieces.select(
        F.xxhash64(*hashable_columns).alias("tie_breaker"),
        F.struct("*").alias("row"),
        "length",
        F.pmod(F.xxhash64("doc_id", "piece"), F.lit(num_salt_buckets)).alias("lane"),
    )
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    counts = salted.groupBy("length", "lane").count()
    bucket_offsets = counts.select(
        "length", "lane", (running_count - F.col("count")).alias("before")
    )
    bucket_window = Window.partitionBy("length", "lane").orderBy(
        "row.doc_id", "row.piece", "tie_breaker"
    )
    index = F.col("before") + F.row_number().over(bucket_window) - 1
    return salted.join(bucket_offsets, ["length", "lane"]).withColumn("number", index)


def _build_placements(spark: SparkSession, patterns: list[BinPattern]) -> DataFrame:
    """Build a lookup table mapping each length's index ranges to sequence ranges and offsets."""
    rows = []
    assigned_counts = Counter()
    sequence_id = 0
    for num_bins, contents in patterns:
        offset = 0
        for length, count in contents:
            first_index = assigned_counts[length]
            assigned_counts[length] += num_bins * count
            rows.append(
                (
                    length,
                    first_index,
                    assigned_counts[length],
                    count,
                    sequence_id,
                    offset,
                )
            )
            offset += length * count
        sequence_id += num_bins
    schema = pa.schema([(name, pa.int64()) for name in _PLACEMENT_COLUMNS])
    records = [dict(zip(_PLACEMENT_COLUMNS, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))
