"""A global address space for the corpus: one address per byte, ordered by document and offset."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from hourledger.llm.arrays import columns_to_numpy, rebatch_by_key
from hourledger.llm.frames import scan_task_bytes
from hourledger.llm.words import text_or_empty
from hourledger.operators.ordering import with_position
from hourledger.session import get_shuffle_partitions

BatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

_ADDRESS_BITS = 62
_MIN_BUCKETS_PER_PARTITION = 4
_SPANS_SCHEMA = "document long, spans array<struct<start:int,end:int>>"


class Corpus:
    """Byte addresses with the document index in the high bits and the offset in ``place_bits``.

    Documents are separated by unused addresses, so an address range never spans two documents.
    """

    def __init__(self, documents: DataFrame):
        data = text_or_empty().cast("binary").alias("data")
        self._texts = documents.select(F.col("doc_id").cast("long"), data)
        size = F.octet_length("data")
        agg_exprs = (
            F.min("doc_id"),
            F.max("doc_id"),
            F.max(size),
            F.sum(size),
            F.count("*"),
        )
        self._least_id, max_id, max_size, self.total_bytes, count = (
            value or 0 for value in self._texts.agg(*agg_exprs).first()
        )
        self.place_bits = (max_size + 1).bit_length()

        capacity = 1 << (_ADDRESS_BITS - self.place_bits)
        if count >= capacity:
            raise ValueError(
                f"{count} documents of up to {max_size} bytes cannot be addressed"
            )
        # If the id range fits, derive document indexes directly from the ids to avoid a join.
        self._numbers = None
        if max_id - self._least_id >= capacity:
            ranked_df = with_position(self._texts.select("doc_id"), "doc_id")
            self._numbers = ranked_df.select(
                "doc_id", F.col("position").alias("document")
            )

    def texts(self) -> DataFrame:
        """Return each ``document`` index, its start ``address``, and its bytes as ``data``."""
        if self._numbers is None:
            indexed_df = self._texts.withColumn(
                "document", F.col("doc_id") - self._least_id
            )
        else:
            indexed_df = self._texts.join(self._numbers, "doc_id")
        address = F.shiftleft("document", self.place_bits)
        return indexed_df.select("document", address.alias("address"), "data")

    def with_ids(self, df: DataFrame) -> DataFrame:
        """Replace the ``document`` index column with the original ``doc_id``."""
        if self._numbers is None:
            return df.withColumn("doc_id", F.col("document") + self._least_id).drop(
                "document"
            )
        return df.join(self._numbers, "document").drop("document")

    def document_of(self, address_col: str) -> Column:
        return F.shiftright(address_col, self.place_bits)

    def buckets(self, bytes_per_bucket: int) -> int:
        """Return a bucket count that averages at most ``bytes_per_bucket`` of text per bucket."""
        min_buckets = _MIN_BUCKETS_PER_PARTITION * get_shuffle_partitions(
            self._texts.sparkSession
        )
        return max(min_buckets, math.ceil(self.total_bytes / bytes_per_bucket))

    def dealt(self, df: DataFrame, *keys: str, times_text: float) -> GroupedData:
        """Group rows by integer ``keys``, assigning the groups to partitions round-robin.

        Each partition gets only a few groups, so hash partitioning would give some twice their
        share. ``times_text`` is the estimated size of ``df`` as a multiple of the corpus size,
        and determines the number of partitions.
        """
        spark = df.sparkSession
        min_partitions = math.ceil(
            self.total_bytes * times_text / scan_task_bytes(spark)
        )
        num_partitions = max(get_shuffle_partitions(spark), min_partitions)
        partition_id = F.pmod(sum(map(F.col, keys)), F.lit(num_partitions)).cast("int")
        return (
            df.withColumn("turn", partition_id)
            .repartitionById(num_partitions, "turn")
            .groupBy("turn", *keys)
        )

    def in_text_order(
        self, df: DataFrame, transform: BatchTransform, schema: str
    ) -> DataFrame:
        """Apply ``transform`` to rows partitioned by ``document`` and sorted by ``address``."""
        keyed_df = df.withColumn("document", self.document_of("address"))
        sorted_df = keyed_df.repartition("document").sortWithinPartitions("address")
        return sorted_df.mapInArrow(transform, schema)

    def covered(self, ranges_df: DataFrame, width: int) -> DataFrame:
        """Merge the ``width``-byte windows that start within the ``(address, length)`` ranges.

        Returns each ``document`` with its maximal ``spans``, as sorted ``(start, end)`` offsets.
        """
        end = (F.col("address") + F.col("length") + (width - 1)).alias("end")
        transform = partial(_merge_ranges, self.place_bits)
        return self.in_text_order(
            ranges_df.select("address", end), transform, _SPANS_SCHEMA
        )


def _merge_ranges(
    place_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "document"):
        start, end = columns_to_numpy(batch, "address", "end")
        max_end = np.maximum.accumulate(end)
        span_starts = np.flatnonzero(np.append(True, start[1:] > max_end[:-1]))
        start, end = start[span_starts], max_end[np.append(span_starts[1:], 0) - 1]
        documents, first_indices = np.unique(start >> place_bits, return_index=True)
        offsets = [
            (bound & ((1 << place_bits) - 1)).astype(np.int32) for bound in (start, end)
        ]
        spans = pa.StructArray.from_arrays(offsets, ["start", "end"])
        spans_by_document = pa.ListArray.from_arrays(
            np.append(first_indices, len(start)), spans
        )
        yield pa.record_batch({"document": documents, "spans": spans_by_document})
