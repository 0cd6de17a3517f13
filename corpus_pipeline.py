"""Build packed training sequences from raw documents: filter, deduplicate twice, mix and pack.

Each stage takes the session, the previous stage's output, and the input table directory. Every
stage except the last returns the document columns. Extra columns pass through unchanged,
regardless of name, except that ``n_chars`` is recomputed by stages that trim text. Every stage
returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourledger.llm.mixing import mix_sources
from hourledger.llm.near_duplicates import drop_near_duplicates
from hourledger.llm.packing import pack_pieces
from hourledger.llm.quality_rules import drop_rejected
from hourledger.llm.queries import RECIPE, SEQUENCE_TOKENS, read_table, tokenizer_path
from hourledger.llm.repeats import remove_repeats
from hourledger.llm.tokens import tokenize_documents
from hourledger.workspace import resolve_output_folder, save, scratch

# Columns required by the stages that trim text. Other columns pass through under internal aliases.
_PIPELINE_COLUMNS = "doc_id", "text", "source", "n_chars"


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a source whose documents mostly fail.

    Null and empty texts fail, and long texts are evaluated in full. Rows without an id are
    dropped, and rows are deduplicated by id.
    """
    return drop_rejected(docs, host="source")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near duplicates.

    Null and empty texts form one cluster, and long texts are compared in full. Rows without an id
    are dropped, and rows are deduplicated by id.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of at least 100 bytes, dropping documents left empty as a result.

    Each passage is kept in the document with the lowest id. Null and empty texts are unchanged,
    and long texts are processed in full. Rows without an id are dropped, and rows are
    deduplicated by id.
    """
    deduped = remove_repeats(docs.toDF(*_internal_column_names(docs)))
    return _restore_columns(
        docs, deduped.filter((F.size("repeated_spans") == 0) | (F.col("text") != ""))
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents by the mixing recipe. One sampled twice appears twice, with the same id.

    Null and empty texts are never sampled, and a long text may be sampled in part. Null sources
    count as one source. Input rows without an id are dropped, and the rest are deduplicated by id.
    """
    mixed = mix_sources(docs.toDF(*_internal_column_names(docs)), RECIPE)
    return _restore_columns(docs, mixed.taken_documents())


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into chunks of 16-bit token ids and assign each a sequence and offset.

    A null or empty text yields only the end token, and a long text is split into several chunks.
    Every row is packed, including duplicates and rows without an id. Other columns are dropped.
    """
    chunks = tokenize_documents(docs, tokenizer_path(), SEQUENCE_TOKENS, id_bytes=2)
    return pack_pieces(chunks, SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", filter_by_rules),
    ("near_dedup", keep_one_of_each),
    ("suffix_dedup", cut_repeated_passages),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents, saving each stage's output under the stage name."""
    output_dir = resolve_output_folder(spark, out_dir, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch(spark):
            docs = save(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs


def _internal_column_names(docs: DataFrame) -> list[str]:
    return [
        c if c.lower() in _PIPELINE_COLUMNS else f"_carried_{i}"
        for i, c in enumerate(docs.columns)
    ]


def _restore_columns(docs: DataFrame, transformed: DataFrame) -> DataFrame:
    """Restore the original column names of ``docs`` and recompute ``n_chars``."""
    with_n_chars = transformed.withColumn("n_chars", F.length("text").cast("long"))
    return with_n_chars.select(*_internal_column_names(docs)).toDF(*docs.columns)
