"""Versioned tables stored as numbered, write-once Parquet directories.

Plain Parquet cannot be updated in place, and a killed job leaves partial output. Each attempt
therefore writes to its own directory, which is committed only once it has Spark's success marker.
Concurrent writers are not supported. New readers never need directories older than the latest
committed full version.
"""

from __future__ import annotations

import re
import time
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from hourledger.workspace import TempTableManager, list_child_names, exists

SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

_VERSION_PATH_PATTERN = re.compile(
    r"\d+/v(?P<number>\d+)-(?P<attempt>\d+)-(?P<kind>whole|part)"
)
# Group versions into subdirectories so that finding the latest stays fast as they accumulate.
_VERSIONS_PER_DIR = 100


class VersionedTable:
    """A table of full (``whole``) versions, which supersede earlier ones, and deltas (``part``).

    With ``tidy``, writing a full version deletes the older versions written by this instance,
    except those a retry of the write would read. Versions from earlier runs are never deleted.
    """

    def __init__(self, spark: SparkSession, folder: str, tidy: bool = False):
        self.spark = spark
        self.folder = folder
        self._tidy = tidy
        self._written = TempTableManager(spark)

    def write(
        self, df: DataFrame, version: int, *partition_by: str, whole: bool
    ) -> str:
        """Write a version and return its path. Reusing a version number replaces that version."""
        path = self.new_path(version, whole=whole)
        self._written.write(df, path, *partition_by, **SUCCESS_MARKER_OPTIONS)
        if whole and self._tidy:
            self._written.keep_only([path, *self.current(before=version)])
        return path

    def new_path(self, version: int, *, whole: bool) -> str:
        """Return the path for a new attempt at a version. Write it with ``SUCCESS_MARKER_OPTIONS``."""
        name = f"v{version:08d}-{time.time_ns()}-{'whole' if whole else 'part'}"
        return f"{self.folder}/{version // _VERSIONS_PER_DIR:06d}/{name}"

    def next_number(self) -> int:
        return 1 + next((int(attempt["number"]) for attempt in self._attempts()), 0)

    def current(self, before: int | None = None) -> list[str]:
        """List paths of committed versions below ``before``, newest first, back to a full version."""
        paths: dict[int, str] = {}
        for attempt in self._attempts():
            version = int(attempt["number"])
            path = f"{self.folder}/{attempt[0]}"
            is_candidate = version not in paths and (before is None or version < before)
            if is_candidate and exists(self.spark, f"{path}/_SUCCESS"):
                paths[version] = path
                if attempt["kind"] == "whole":
                    break
        return list(paths.values())

    def _attempts(self) -> Iterator[re.Match[str]]:
        """Yield the parsed path of every write attempt, newest first."""
        for subdir in sorted(list_child_names(self.spark, self.folder), reverse=True):
            for name in sorted(
                list_child_names(self.spark, f"{self.folder}/{subdir}"), reverse=True
            ):
                if attempt := _VERSION_PATH_PATTERN.fullmatch(f"{subdir}/{name}"):
                    yield attempt
