"""Base class and helpers for starting and resuming streaming jobs and replaying landed tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from typing import ClassVar, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hourledger.sources.schemas import SCHEMAS, schema_with_string_ids
from hourledger.sources.tables import Tables, align_feed_id_types
from hourledger.workspace import exists, new_scratch_path, publish_atomically, scratch

_DUPLICATE_SPREAD = 64


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint in ``folder``.

    A job recreated with the same folder resumes from that checkpoint.
    ``feeds`` lists the source tables of its input streams.
    """

    feeds: ClassVar[tuple[str, ...]]

    def __init__(self, folder: str):
        self.folder = folder

    @classmethod
    @abstractmethod
    def over(cls, tables: Tables, folder: str) -> Self:
        """Create the job with its static inputs from ``tables``."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Process available data and stop, or keep running with trigger interval ``every``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.writer(*streams).trigger(**trigger)
        return writer.option("checkpointLocation", f"{self.folder}/progress").start()

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the streaming query and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""


def foreach_micro_batch(
    stream: DataFrame, process_batch: Callable[[DataFrame, int], object]
) -> DataStreamWriter:
    """Pass each micro-batch and its id to ``process_batch``, then delete its scratch tables."""

    def process_in_scratch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    return stream.writeStream.foreachBatch(process_in_scratch)


def read_feed(
    spark: SparkSession,
    table: str,
    folder: str,
    max_bytes: int = 2**36,
    text_ids: bool = False,
) -> DataFrame:
    """Stream the Parquet files that land in ``folder``, at most ``max_bytes`` per micro-batch."""
    schema = schema_with_string_ids(table) if text_ids else SCHEMAS[table]
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes)
    return reader.option("recursiveFileLookup", "true").parquet(folder)


def align_stream_id_types(
    stream: DataFrame, static_df: DataFrame, *id_columns: str
) -> DataFrame:
    """Cast the stream's ``id_columns`` to match their types in ``static_df``."""
    return align_feed_id_types(
        stream, "stream", static_df, dict(zip(id_columns, id_columns))
    )


def replay(job: StreamJob, *tables: DataFrame, num_batches: int = 3) -> DataFrame:
    """Replay landed tables through a job as streams and return its result.

    Rows are distributed round-robin across micro-batches, so they arrive out of order and
    duplicates span batches. The query stops after each batch and resumes from its checkpoint.
    """
    spark = tables[0].sparkSession
    feed_paths = [new_scratch_path(spark, "feed") for _ in tables]
    for df, feed_path in zip(tables, feed_paths):
        batched = df.withColumn(
            "increment", F.monotonically_increasing_id() % num_batches
        )
        batched.write.partitionBy("increment").parquet(f"{feed_path}/staged")
    streams = [
        spark.readStream.schema(df.schema).parquet(f"{feed_path}/landed/*")
        for df, feed_path in zip(tables, feed_paths)
    ]
    for batch_index in range(num_batches):
        for feed_path in feed_paths:
            if exists(
                spark, staging_path := f"{feed_path}/staged/increment={batch_index}"
            ):
                publish_atomically(
                    spark, staging_path, f"{feed_path}/landed/{batch_index}"
                )
        job.start(*streams).awaitTermination()
    return job.result()


def deduplicate_stream(
    stream: DataFrame, key: str, watermark_delay: str | None = None
) -> DataFrame:
    """Keep the first row for each key. By default, state is retained indefinitely.

    A ``watermark_delay``, such as ``30 days``, bounds the state. The watermark uses arrival time,
    so no row is dropped as late, but a duplicate that arrives after the delay is emitted again.

    Spark's streaming deduplication shuffles all duplicates of a key to one task. To limit skew,
    rows are first deduplicated on a salted key, leaving only a few for that task. The stream must
    not have been shuffled yet, so a retried task sees the same row order and assigns the same salts.
    """
    salted = stream.withColumn(
        "_salt", (F.rand(seed=0) * _DUPLICATE_SPREAD).cast("int")
    )
    if watermark_delay is None:
        return salted.dropDuplicates([key, "_salt"]).dropDuplicates([key]).drop("_salt")
    return (
        salted.withColumn("_arrival", F.current_timestamp())
        .withWatermark("_arrival", watermark_delay)
        .dropDuplicatesWithinWatermark([key, "_salt"])
        .dropDuplicatesWithinWatermark([key])
        .drop("_salt", "_arrival")
    )
