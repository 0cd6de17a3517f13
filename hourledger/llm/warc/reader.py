"""Read WARC files in parallel splits by verifying the chain of record boundaries.

A payload can contain arbitrary bytes, including entire records, so a task that starts mid-file
cannot identify a record boundary from its content alone. Instead, each task emits every candidate
record with the offset of its successor. The real records are those reachable from offset 0. They
are found by pointer jumping: locally within each split, and across splits in a logarithmic number
of Spark joins.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourledger.llm.warc.records import PAGE_ID_FIELD, Split
from hourledger.operators.joins import lookup
from hourledger.remote.files import resolve_filesystem
from hourledger.workspace import materialize, scratch

_SPLIT_COLUMNS = ["path", "file_size", "start", "end"]
_CANDIDATE_SCHEMA = "path string, file_size long, start long, end long, offset long, successor long, exit long"
_RECORD_SCHEMA = "path string, offset long, fields map<string,string>, payload binary"
_RECORD_ARROW_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)
_SPLITS_PER_TASK = 16


class BrokenArchive(ValueError):
    """Raised when a file's record chain stops before the end of the file."""


def read_archives(
    spark: SparkSession, folder: str, split_bytes: int = 4 << 20, strict: bool = True
) -> DataFrame:
    """Read the records of the ``.warc`` and ``.warc.gz`` files in ``folder``.

    Returns ``path``, ``offset``, ``record_id``, ``record_type``, ``url``, ``refers_to`` (a record
    id), ``page_id``, ``fields`` (all headers, keyed by lowercase name) and ``payload``. Missing
    fields are null. Records are read in full regardless of size. An empty folder returns no rows.

    A truncated or corrupt file raises ``BrokenArchive``. If ``strict`` is false, the records before
    the corruption are returned instead.
    """
    listing = spark.read.format("binaryFile").load(
        folder, pathGlobFilter="*.{warc,warc.gz}"
    )
    files = listing.select("path", F.col("length").alias("file_size")).filter(
        "file_size > 0"
    )
    total_bytes, max_file_size = (
        files.agg(F.sum("file_size"), F.max("file_size")).fillna(0).first()
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        total_bytes // (split_bytes * _SPLITS_PER_TASK),
    )
    starts = F.sequence(F.lit(0), F.col("file_size") - 1, F.lit(split_bytes))
    splits = files.withColumn("start", F.explode(starts))
    splits = splits.withColumn(
        "end", F.least("file_size", F.col("start") + split_bytes)
    )

    with scratch(spark) as checkpoint:
        scan_results = splits.repartition(num_partitions, *_SPLIT_COLUMNS).mapInArrow(
            _find_candidates, _CANDIDATE_SCHEMA
        )
        candidates = materialize(scan_results, "candidates")
        entry_offsets = _find_entry_offsets(
            files, candidates, math.ceil(max_file_size / split_bytes)
        )
        if strict:
            _validate_chains_complete(files, entry_offsets)
        links = F.sort_array(F.collect_list(F.struct("offset", "successor"))).alias(
            "links"
        )
        entry_candidates = candidates.join(
            entry_offsets, ["path", "offset"], "left_semi"
        )
        chains = (
            candidates.groupBy(*_SPLIT_COLUMNS)
            .agg(links)
            .join(
                entry_candidates.select(
                    *_SPLIT_COLUMNS, F.col("offset").alias("entry")
                ),
                _SPLIT_COLUMNS,
            )
        )
        chains = checkpoint(
            chains.select(*_SPLIT_COLUMNS, "entry", "links.offset", "links.successor"),
            "chains",
        )

    records = chains.repartition(num_partitions, *_SPLIT_COLUMNS).mapInArrow(
        _read_reachable, _RECORD_SCHEMA
    )
    fields = F.col("fields")
    return records.select(
        "path",
        "offset",
        fields["warc-record-id"].alias("record_id"),
        fields["warc-type"].alias("record_type"),
        fields["warc-target-uri"].alias("url"),
        fields["warc-refers-to"].alias("refers_to"),
        fields[PAGE_ID_FIELD.lower()].try_cast("long").alias("page_id"),
        "fields",
        "payload",
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's ``columns`` from the record it refers to, or with null if that is missing.

    Pass either the payload column or columns derived from it, which move far less data in the join.
    """
    records = materialize(records, "records")
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    originals = records.filter(~is_revisit)
    original_values = originals.select(F.col("record_id").alias("refers_to"), *columns)
    revisits = records.filter(is_revisit).drop(*columns)
    deduplicated = original_values.dropDuplicates(["refers_to"])
    return originals.unionByName(
        lookup(revisits, deduplicated, "refers_to", row_id="record_id")
    )


def _find_entry_offsets(
    files: DataFrame, candidates: DataFrame, max_splits: int
) -> DataFrame:
    """Return each ``path`` and ``offset`` where a record chain enters a split or reaches EOF."""
    reached = files.select("path", F.lit(0).cast("long").alias("offset"))
    targets = (
        candidates.select("path", F.col("exit").alias("offset"))
        .union(reached)
        .distinct()
    )
    entry_candidates = candidates.filter("exit IS NOT NULL").join(
        targets, ["path", "offset"], "left_semi"
    )
    jumps = entry_candidates.select("path", "offset", "exit")
    # After n iterations, a jump is 2**n split-to-split hops, and ``reached`` holds every offset
    # reachable in fewer hops.
    for _ in range(max_splits.bit_length()):
        jumps = materialize(jumps, "jumps")
        newly_reached = jumps.join(reached, ["path", "offset"], "left_semi").select(
            "path", "exit"
        )
        reached = materialize(reached.union(newly_reached), "reached")
        first_jump = jumps.toDF("path", "offset", "middle")
        second_jump = jumps.toDF("path", "middle", "exit")
        jumps = first_jump.join(second_jump, ["path", "middle"]).drop("middle")
    return reached


def _validate_chains_complete(files: DataFrame, entry_offsets: DataFrame) -> None:
    incomplete_files = files.join(
        entry_offsets.toDF("path", "file_size"), ["path", "file_size"], "left_anti"
    )
    if examples := incomplete_files.take(3):
        paths = ", ".join(file.path for file in examples)
        raise BrokenArchive(f"the records do not reach the end of {paths}")


@contextmanager
def _open_split(split: dict) -> Iterator[Split]:
    filesystem, path = resolve_filesystem(split["path"])
    with filesystem.open_input_file(path) as file:
        yield Split(file, split["start"], split["end"], is_gzip=path.endswith(".gz"))


def _find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each candidate with its successor and the ``exit`` where its chain leaves the split."""
    for row in (row for batch in batches for row in batch.to_pylist()):
        with _open_split(row) as split:
            parsed = (
                (offset, split.record_at(offset)) for offset in split.magic_offsets()
            )
            links = [(offset, record.successor) for offset, record in parsed if record]
        if not links:
            continue
        offsets, successors = np.array(links).T.copy()
        tail_indices = _successor_indices(offsets, successors)
        for _ in range(len(tail_indices).bit_length()):
            tail_indices = tail_indices[tail_indices]
        exits = pa.array(
            successors[tail_indices], mask=successors[tail_indices] < row["end"]
        )
        columns = {name: pa.repeat(row[name], len(links)) for name in _SPLIT_COLUMNS}
        yield pa.record_batch(
            columns | {"offset": offsets, "successor": successors, "exit": exits}
        )


def _read_reachable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in (
        batch[i : i + 1].to_pylist()[0] for batch in batches for i in range(len(batch))
    ):
        offsets = np.array(row["offset"])
        is_reachable = offsets == row["entry"]
        jumps = _successor_indices(offsets, np.array(row["successor"]))
        for _ in range(len(jumps).bit_length()):
            is_reachable[jumps[is_reachable]] = True
            jumps = jumps[jumps]

        record_offsets = offsets[is_reachable].tolist()
        with _open_split(row) as split:
            records = [split.record_at(offset) for offset in record_offsets]
            payloads = [record.payload() for record in records]
        paths = [row["path"]] * len(record_offsets)
        fields = [record.fields for record in records]
        yield pa.record_batch(
            [paths, record_offsets, fields, payloads], _RECORD_ARROW_SCHEMA
        )


def _successor_indices(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Return the index of each candidate's successor, or its own index if not in ``offsets``."""
    indices = np.minimum(np.searchsorted(offsets, successors), len(offsets) - 1)
    return np.where(offsets[indices] == successors, indices, np.arange(len(offsets)))
