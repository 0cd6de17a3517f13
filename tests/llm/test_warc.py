"""Test lossless WARC round trips, including synthetic payloads that resemble WARC records."""

import gzip
import hashlib
from collections import Counter
from random import Random

import pytest
from pyspark import TaskContext

from hourledger.llm.queries import archive_round_trip
from hourledger.llm.warc import (
    BrokenArchive,
    read_archives,
    resolve_revisits,
    write_archives,
    writer,
)
from tests.llm.corpora import prose, load_sample_rows, with_conflicting_columns
from tests.support import by_key, make_df, collect_sorted_rows

PAGES_SCHEMA = "page_id long, url string, html string"


def record(block: bytes, target_uri: str = "x") -> bytes:
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI:\r\n {target_uri}\r\n"
    return (
        f"{header}content-length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


@pytest.mark.parametrize("gzip_level", [None, 0])
def test_round_trip_preserves_payloads_without_parsing_nested_records(
    large_spark, tmp_path, gzip_level
):
    rng = Random(14)
    nested = record(record(b"inner") * 20).decode() * 3
    htmls = [None, "", nested, nested[:-4], "WARC/1.1\r\n" * 300, prose(rng, 20_000)]
    htmls += ["é" * 500] * 30 + ["x" * 999] * 2 + [prose(rng, 40) for _ in range(60)]
    rows = [(n, f"https://site.example/{n}", html) for n, html in enumerate(htmls)]
    rows += [(-1, None, "a"), (-2, "a b\r\nContent-Length: 0", "b")]
    pages_df = make_df(
        large_spark, PAGES_SCHEMA, [*rows, rows[3], (None, "u", "c")]
    ).repartition(3)
    archive_dir = str(tmp_path / "web archives %41")

    write_archives(with_conflicting_columns(pages_df), archive_dir, gzip_level)
    records_df = read_archives(large_spark, archive_dir, split_bytes=3000)
    rows_by_id = by_key(resolve_revisits(records_df, "payload"), "page_id")
    payloads = {page_id: row.payload.decode() for page_id, row in rows_by_id.items()}
    assert payloads == {page_id: html or "" for page_id, _, html in rows}
    assert (rows_by_id[-1].url, rows_by_id[-2].url) == (
        "about:blank",
        "a%20b%0D%0AContent-Length:%200",
    )
    revisits = {
        n: row.refers_to
        for n, row in rows_by_id.items()
        if row.record_type == "revisit"
    }
    assert revisits == dict.fromkeys(range(6, 35), rows_by_id[35].record_id)


def test_retried_write_task_does_not_duplicate_records(spark, tmp_path, monkeypatch):
    original_write_file = writer._write_file

    def fail_after_write(*args):
        yield from original_write_file(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("the executor is gone")

    monkeypatch.setattr(writer, "_write_file", fail_after_write)
    archive_dir = str(tmp_path / "archives")
    write_archives(
        make_df(spark, PAGES_SCHEMA, zip(range(20))).repartition(2), archive_dir
    )
    assert collect_sorted_rows(read_archives(spark, archive_dir), "page_id") == list(
        zip(range(20))
    )


def test_nested_archive_is_read_as_payload(spark, tmp_path):
    inner_archive = b"".join(gzip.compress(record(b"inner")) for _ in range(30))
    blocks = {"first": b"\xff\x00", "archive": inner_archive, "last": b""}
    members = [gzip.compress(record(block, uri), 0) for uri, block in blocks.items()]
    (tmp_path / "outer.warc.gz").write_bytes(b"".join(members))
    (tmp_path / "empty.warc").touch()
    records_df = read_archives(spark, str(tmp_path), split_bytes=700)
    assert collect_sorted_rows(records_df, "url", "payload") == sorted(blocks.items())


def test_corrupt_file_raises_in_strict_mode_and_is_partially_read_otherwise(
    spark, tmp_path
):
    # The second record's length is wrong on purpose.
    corrupt_record = record(b"12345", "b").replace(b"length: 5", b"length: 4")
    (tmp_path / "a.warc").write_bytes(
        record(b"1", "a") + corrupt_record + record(b"3", "c")
    )
    with pytest.raises(BrokenArchive, match="a.warc"):
        read_archives(spark, str(tmp_path))
    assert collect_sorted_rows(
        read_archives(spark, str(tmp_path), strict=False), "url"
    ) == [("a",)]


def test_empty_input_writes_no_records_and_existing_output_raises(spark, tmp_path):
    archive_dir = str(tmp_path / "archives")
    write_archives(make_df(spark, PAGES_SCHEMA, []), archive_dir)
    assert read_archives(spark, archive_dir).isEmpty()
    with pytest.raises(FileExistsError):
        write_archives(make_df(spark, PAGES_SCHEMA, []), archive_dir)


def test_duplicate_sample_pages_round_trip_as_revisits(spark, tmp_path):
    rows = [tuple(row.values()) for row in load_sample_rows("pages")]
    rows += [(page_id + 10**6, url, html) for page_id, url, html in rows[:20]]
    make_df(spark, PAGES_SCHEMA, rows).write.parquet(str(tmp_path / "pages.parquet"))
    max_id_by_html = {html: page_id for page_id, _, html in sorted(rows)}
    expected = []
    for page_id, _, html in sorted(rows):
        payload = html.encode()
        is_revisit = len(payload) >= 1000 and max_id_by_html[html] != page_id
        type_and_ref = (
            ("revisit", max_id_by_html[html]) if is_revisit else ("response", None)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref)
        )
    assert collect_sorted_rows(archive_round_trip(spark, str(tmp_path))) == expected
    assert Counter(row[3] for row in expected)["revisit"] > 10
