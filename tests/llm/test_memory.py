"""Test that Python workers receive text in small Arrow batches and release memory after a task."""

import multiprocessing
import re
from concurrent.futures import ProcessPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from hourledger.llm.near_duplicates import near_duplicate_classes
from hourledger.llm.packing import pack_pieces
from hourledger.llm.queries import tokenizer_path
from hourledger.llm.tokens import tokenize_documents
from tests.support import make_df, collect_sorted_rows, session_with_settings

MB = 1 << 20
ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture
def long_texts(spark):
    """Return a single-partition DataFrame of about 12 MB: two synthetic texts, 100 copies each."""
    text = F.repeat(
        F.when(F.col("id") % 2 == 0, "something ").otherwise("different "), 6000
    )
    return spark.range(200, numPartitions=1).select(
        F.col("id").alias("doc_id"), text.alias("text")
    )


@pytest.fixture
def batch_sizes(spark, monkeypatch, tmp_path):
    """Return a function that lists the size in bytes of every mapInArrow input batch so far."""
    df_class = type(spark.range(0))
    log_path = tmp_path / "sizes"
    original_map_in_arrow = df_class.mapInArrow

    def log_size(batch):
        with log_path.open("a") as file:
            print(batch.nbytes, file=file)
        return batch

    def spy_map_in_arrow(df, task, schema):
        return original_map_in_arrow(
            df, lambda batches: task(map(log_size, batches)), schema
        )

    monkeypatch.setattr(df_class, "mapInArrow", spy_map_in_arrow)
    return lambda: list(map(int, log_path.read_text().split()))


def bytes_left_behind(pickled_task):
    """Run the task on 12 MB of synthetic text and return the growth in anonymous RSS, in bytes."""

    def get_rss_bytes():
        return (
            int(
                re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]
            )
            << 10
        )

    task = cloudpickle.loads(pickled_task)
    batch = pa.record_batch(
        {"doc_id": range(1000), "text": ["to be or not " * 1000] * 1000}
    )
    rss_before = get_rss_bytes()
    assert sum(map(len, task(iter([batch])))) == 2000
    return get_rss_bytes() - rss_before


def test_near_duplicate_detection_uses_small_batches(long_texts, batch_sizes):
    classes_df = near_duplicate_classes(long_texts)
    assert dict(collect_sorted_rows(classes_df, "doc_id", "class_id")) == {
        n: n % 2 for n in range(200)
    }
    assert sum(batch_sizes()) > 11 * MB and max(batch_sizes()) < 5 * MB


def test_packed_texts_are_tokenized_in_small_batches(long_texts, batch_sizes):
    packed_df = pack_pieces(tokenize_documents(long_texts, tokenizer_path()))
    assert packed_df.agg(F.sum("length")).first()[0] == 200 * 6001
    assert sum(batch_sizes()) > 11 * MB and max(batch_sizes()) < 5 * MB


@pytest.mark.parametrize("limit", ["1m", "32m"])
def test_packing_error_leaves_batch_limit_unchanged(spark, limit):
    session = session_with_settings(spark, {ARROW_BATCH_BYTES_SETTING: limit})
    with pytest.raises(ValueError, match="no length"):
        pack_pieces(
            make_df(session, "doc_id long, piece int, length long", [(1, 0, 0)])
        )
    assert session.conf.get(ARROW_BATCH_BYTES_SETTING) == limit


def test_worker_releases_memory_after_tokenization(long_texts, monkeypatch):
    monkeypatch.setattr(type(long_texts), "mapInArrow", lambda df, task, schema: task)
    pickled_task = cloudpickle.dumps(tokenize_documents(long_texts, tokenizer_path()))
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as worker:
        assert worker.submit(bytes_left_behind, pickled_task).result() < 50 * MB
