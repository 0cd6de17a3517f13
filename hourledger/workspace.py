"""Shared storage for intermediate tables, and file system helpers.

Lineage is truncated by writing Parquet under ``spark.checkpoint.dir``, so losing an executor
reruns only its active tasks. This module never overwrites files. Only ``scratch`` and
``TempTableManager`` delete data, and only the folders they created.
"""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def get_shared_root(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hourledger-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder, namespaced by application id."""
    app_id = spark.sparkContext.applicationId
    return qualify_path(
        spark, f"{get_shared_root(spark)}/hourledger/{app_id}/{_unique_name(purpose)}"
    )


def resolve_output_folder(
    spark: SparkSession, out_dir: str | None, purpose: str
) -> str:
    """Return a job's output folder: ``out_dir``, which must not exist, or a new scratch path."""
    if out_dir and exists(spark, out_dir):
        raise FileExistsError(f"{out_dir} exists already")
    folder = (
        qualify_path(spark, out_dir) if out_dir else new_scratch_path(spark, purpose)
    )
    log.info("writing %s to %s", purpose, folder)
    return folder


def save(rows: DataFrame, path: str, *partition_by: str, **options: str) -> DataFrame:
    """Write ``rows`` as Parquet to a path that must not exist yet, and read them back."""
    rows.write.options(**options).partitionBy(*partition_by).parquet(path)
    saved_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return saved_df.select(*rows.columns) if partition_by else saved_df


def materialize(rows: DataFrame, purpose: str, **options: str) -> DataFrame:
    """Write ``rows`` to the shared folder with the given Parquet ``options`` and read them back."""
    return _materialize_in(_scratch_folder.get(), rows, purpose, **options)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Store tables materialized inside the block in a temporary folder that is deleted on exit.

    Yields a function like ``materialize`` for results that must outlive the block.
    """
    materialize_outer = partial(_materialize_in, _scratch_folder.get())
    folder = new_scratch_path(spark, "scratch")
    token = _scratch_folder.set(folder)
    try:
        yield materialize_outer
    finally:
        _scratch_folder.reset(token)
        fs, path = _resolve_hadoop_path(spark, folder)
        fs.delete(path, True)


class TempTableManager:
    """Writes tables to new folders and tracks them, so cleanup deletes only what it created."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._made: set[str] = set()

    def write(
        self, rows: DataFrame, path: str, *partition_by: str, **options: str
    ) -> None:
        rows.write.mode("errorifexists").options(**options).partitionBy(
            *partition_by
        ).parquet(path)
        self._made.add(path)

    def keep_only(self, retained_paths: Collection[str]) -> None:
        for unused_path in self._made.difference(retained_paths):
            fs, path = _resolve_hadoop_path(self._spark, unused_path)
            fs.delete(path, True)
            self._made.remove(unused_path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within the block. Partitions are recomputed if an executor is lost."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer prunes from query plans."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in fields]
    return spark.range(0).select(*columns).limit(0)


def literal_table(
    spark: SparkSession, schema: str, rows: Sequence[Sequence]
) -> DataFrame:
    """Build a small DataFrame from literals, so reading it does not start a Python worker."""
    if not rows:
        return empty_table(spark, schema)
    row_structs = F.array(
        *(F.struct(*map(F.lit, row)).cast(f"struct<{schema}>") for row in rows)
    )
    return spark.range(1, numPartitions=1).select(F.inline(row_structs))


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return an absolute path with its scheme, which resolves the same way on every node."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.makeQualified(path).toString()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names directly inside ``folder``, or an empty list if it does not exist."""
    fs, path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(path)]


def publish_atomically(
    spark: SparkSession, staging_path: str, target_path: str
) -> None:
    """Rename a completed staging folder to an unused path, so readers never see partial output."""
    fs, path = _resolve_hadoop_path(spark, target_path)
    fs.mkdirs(path.getParent())
    if fs.exists(path) or not fs.rename(
        _resolve_hadoop_path(spark, staging_path)[1], path
    ):
        raise OSError(f"could not publish {staging_path} as {target_path}")


def _materialize_in(
    folder: str | None, rows: DataFrame, purpose: str, **options: str
) -> DataFrame:
    path = (
        f"{folder}/{_unique_name(purpose)}"
        if folder
        else new_scratch_path(rows.sparkSession, purpose)
    )
    return save(rows, path, **options)


def _unique_name(purpose: str) -> str:
    return f"{purpose}-{uuid.uuid4().hex[:12]}"


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
