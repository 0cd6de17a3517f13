"""Queries that run each corpus operator with production settings on a directory of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourledger.llm.alignment import TokenizerPair, align_tokenizers
from hourledger.llm.chat import format_chats
from hourledger.llm.extraction import extract_main_text
from hourledger.llm.lexical import rank_documents
from hourledger.llm.mixing import MixConfig, mix_sources
from hourledger.llm.near_duplicates import near_duplicate_classes
from hourledger.llm.near_vectors import link_near_vectors
from hourledger.llm.packing import pack_pieces
from hourledger.llm.quality_classifier import classify_quality
from hourledger.llm.quality_rules import apply_quality_rules
from hourledger.llm.repeats import kept_bytes, mark_repeats
from hourledger.llm.search import quantize, top_inner_products
from hourledger.llm.tokens import tokenize_documents
from hourledger.llm.warc import read_archives, resolve_revisits, write_archives
from hourledger.llm.words import text_or_empty
from hourledger.workspace import resolve_output_folder

RECIPE = MixConfig(weights=(3, 1, 2), volume=1.5, max_epochs=2)
SEQUENCE_TOKENS = 2048
TOKENIZER_FILE = "word_bpe_49k.json"
ALIGNED_TOKENIZER_FILES = "byte_bpe_50k.json", "piece_bpe_32k.model"
QUERY_SAMPLE_INTERVAL = 50


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load_aligned_tokenizers(folder: str | None = None) -> TokenizerPair:
    return TokenizerPair.read(
        *(tokenizer_path(folder, name) for name in ALIGNED_TOKENIZER_FILES)
    )


def archive_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC files, read them back, and return each page's record metadata."""
    archive_dir = resolve_output_folder(spark, out_dir, "archives")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    records_df = read_archives(spark, archive_dir).select(
        "record_id",
        "record_type",
        "refers_to",
        "page_id",
        F.col("page_id").alias("payload_page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
    )
    resolved_df = resolve_revisits(
        records_df, "payload_page_id", "payload_bytes", "payload_digest"
    )
    original_page_id = F.when(
        F.col("record_type") == "revisit", F.col("payload_page_id")
    )
    return resolved_df.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        original_page_id.alias("refers_to"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document stats on repeats of 100+ bytes, and a digest of the remaining text."""
    marked_df = mark_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    spans = F.col("repeated_spans")
    removed_bytes = F.aggregate(
        spans, F.lit(0), lambda acc, span: acc + (span["end"] - span["start"])
    )
    return marked_df.select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        removed_bytes.cast("long").alias("n_removed"),
        F.size(spans).cast("long").alias("n_spans"),
        F.sha2(kept_bytes(text_or_empty(), spans), 256).alias("kept_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbours of every 50th vector, ranked by quantized inner product."""
    vectors_df = quantize(read_table(spark, data_dir, "embeddings"))
    return top_inner_products(
        vectors_df.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), vectors_df, k=5
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations for training, dropping any that are a prefix of a longer one."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being good, using source as host and lang as path."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return classify_quality(documents, labels, host="source", path="lang")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, and whether it and its source pass the quality rules."""
    return apply_quality_rules(read_table(spark, data_dir, "documents"), host="source")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, and flag the one to keep per cluster."""
    clusters_df = near_duplicate_classes(read_table(spark, data_dir, "documents"))
    return clusters_df.withColumn("kept", F.col("doc_id") == F.col("class_id"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document adds to the mix, with source size and target."""
    usage_df = mix_sources(read_table(spark, data_dir, "documents"), RECIPE).usage()
    return usage_df.select("doc_id", "size", "source_size", "target", "taken", "source")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed sequences, with a token checksum."""
    documents = read_table(spark, data_dir, "documents")
    chunks_df = tokenize_documents(
        documents, tokenizer_path(tokenizer_dir), SEQUENCE_TOKENS
    )
    return pack_pieces(
        chunks_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link same-label vectors at a cosine similarity threshold of 0.93, and pick one to keep."""
    return link_near_vectors(read_table(spark, data_dir, "embeddings"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents for each benchmark item, ranked by lexical score."""
    documents, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return rank_documents(documents, items, k=50)


def token_alignments(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align two tokenizers on each document, and report how common the aligned pairs are."""
    documents = read_table(spark, data_dir, "documents")
    return align_tokenizers(
        documents, load_aligned_tokenizers(tokenizer_dir)
    ).documents()
