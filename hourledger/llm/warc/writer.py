"""Write pages as WARC records, deduplicating large payloads with revisit records."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourledger.llm.arrays import sliced
from hourledger.llm.frames import deduplicate_by_key, stepwise
from hourledger.llm.warc.records import BLANK_LINE, GZIP_WBITS, PAGE_ID_FIELD
from hourledger.llm.words import text_or_empty
from hourledger.operators.joins import lookup
from hourledger.remote.files import resolve_filesystem
from hourledger.workspace import resolve_output_folder, materialize

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NO_URL = "about:blank"


def write_archives(
    pages: DataFrame,
    folder: str,
    gzip_level: int | None = 1,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per row of ``pages(page_id, url, html)`` to the new ``folder``.

    Each partition becomes one file, with every record gzipped separately unless ``gzip_level`` is
    None. Among identical payloads of at least ``min_revisit_bytes``, the highest ``page_id`` is
    written as the response and the others as revisits of it. Files are written under a temporary
    name and renamed on completion, so task retries do not create duplicates.

    A null html is written as empty and a null url as ``about:blank``; whitespace in a url is
    percent-encoded. Payloads are never truncated. Rows are deduplicated by id, rows with a null id
    are dropped, and other columns are ignored. Empty input produces an empty folder.
    """
    spark = pages.sparkSession
    folder = resolve_output_folder(spark, folder, "archives")
    filesystem, path = resolve_filesystem(folder)
    filesystem.create_dir(path)

    pages = deduplicate_by_key(
        pages.select("page_id", "url", "html"), "page_id", "html"
    )
    payload = text_or_empty("html").cast("binary").alias("payload")
    payloads = pages.select("page_id", _escape_url("url").alias("url"), payload)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    with stepwise(spark):
        joined = payloads.join(
            _find_revisits(payloads, min_revisit_bytes), "page_id", "left"
        )
        records = joined.select(_format_record(folder, date).alias("record"))
        written = records.mapInArrow(
            partial(_write_file, folder, gzip_level), "file string"
        )
        written.write.format("noop").mode("append").save()


def _find_revisits(payloads: DataFrame, min_bytes: int) -> DataFrame:
    large_payloads = payloads.filter(F.octet_length("payload") >= min_bytes)
    digest = F.unhex(F.sha2("payload", 256)).alias("digest")
    digests = materialize(large_payloads.select("page_id", digest), "digests")
    groups = digests.groupBy("digest").agg(
        F.max("page_id").alias("original"), F.count("*").alias("copies")
    )
    duplicates = materialize(groups.filter("copies > 1"), "shared")
    joined = lookup(
        digests, duplicates, "digest", "inner", row_id="page_id", counted_in="copies"
    )
    return materialize(
        joined.filter("page_id != original").select("page_id", "original"), "revisits"
    )


def _escape_url(url_col: str) -> Column:
    escaped = F.coalesce(url_col, F.lit(_NO_URL))
    for char in " \t\r\n":
        escaped = F.replace(escaped, F.lit(char), F.lit(f"%{ord(char):02X}"))
    return escaped


def _format_record(collection: str, date: str) -> Column:
    is_revisit = F.col("original").isNotNull()
    size = F.octet_length("payload")
    html_type = F.lit("text/html; charset=utf-8")
    http_header = _format_header(
        "HTTP/1.1 200 OK", {"Content-Type": html_type, "Content-Length": size}
    )
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(collection, "page_id"),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.sha1("payload")),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": _record_id(collection, "original"),
        PAGE_ID_FIELD: F.col("page_id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header) + F.octet_length(body),
    }
    return F.concat(
        _format_header("WARC/1.1", fields), http_header, body, F.lit(BLANK_LINE)
    )


def _format_header(start_line: str, fields: dict[str, Column]) -> Column:
    """Format a header block, including its terminating blank line. Null fields are omitted."""
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    joined = F.concat_ws("\r\n", F.lit(start_line), *lines)
    return F.concat(joined.cast("binary"), F.lit(BLANK_LINE))


def _record_id(collection: str, page_id_col: str) -> Column:
    """Build a name-based UUID, so a revisit can reference its response without a lookup."""
    digest = F.md5(F.concat(F.lit(f"{collection}#"), F.col(page_id_col).cast("string")))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _write_file(
    folder: str, gzip_level: int | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    slices = sliced(batches, "record")
    if (first := next(slices, None)) is None:
        return
    task = TaskContext.get()
    filesystem, path = resolve_filesystem(folder)
    name = f"part-{task.partitionId():05d}.warc" + ("" if gzip_level is None else ".gz")
    temp_path = f"{path}/.{name}.{task.taskAttemptId()}"
    with filesystem.open_output_stream(temp_path, compression=None) as file:
        for batch in chain([first], slices):
            records = batch["record"].to_pylist()
            if gzip_level is not None:
                records = [
                    zlib.compress(record, gzip_level, GZIP_WBITS) for record in records
                ]
            file.write(b"".join(records))
    filesystem.move(temp_path, f"{path}/{name}")
    yield pa.record_batch({"file": [name]})
