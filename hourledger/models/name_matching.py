"""Suggest a source client for records without a key, using fuzzy name matching.

Each name is expanded into hashed *variants*: unchanged, normalized for case and spacing, with the
last word removed, and with one letter removed. A record and a client are a candidate match if they
share a variant, and their pair of variant types is the match *route*. Transposed letters, for
example, match when both sides drop one letter. Keyed records provide the precision of each route.

Clients are deduplicated to one per variant before the join, which avoids pairwise comparisons and
keeps the cost linear in the length of the names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourledger.functions.keys import id_to_key
from hourledger.models.evaluation import TRAIN, assign_split
from hourledger.operators.joins import lookup
from hourledger.operators.latest import earliest
from hourledger.sources.tables import Tables
from hourledger.workspace import materialize

AS_TYPED, SAME_WORDS, SAME_LETTERS, LAST_WORD_DROPPED, LETTER_DROPPED = range(5)

_ROUTE_COLUMNS = ["record_variant", "client_variant", "shared"]
# Split tokens longer than 32 characters into several words to bound the size of their variants.
_WORD_PATTERN = r"(?U)\S{1,32}"


def match_keyless_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a client for each record without a key and for held-out keyed records."""
    tables = Tables(spark, data_dir)
    client_ids = tables.clients.select(id_to_key("id"), "id").toDF(
        "client_id", "true_client_id"
    )
    records = (
        lookup(tables.client_records, client_ids, "client_id", row_id="record_id")
        .filter(F.col("client_id").isNull() | F.col("true_client_id").isNotNull())
        .withColumn(
            "split", assign_split("scan_pos", F.col("true_client_id"), "keyless")
        )
    )
    label = F.when(F.col("split") == TRAIN, F.col("true_client_id")).alias("label")
    suggestions = suggest_clients(
        records.select("record_id", "name", label), tables.clients
    )
    to_match = records.filter(F.col("split") != TRAIN).select(
        "record_id", "split", "true_client_id"
    )
    return to_match.join(suggestions, "record_id", "left")


def suggest_clients(records: DataFrame, clients: DataFrame) -> DataFrame:
    """Train on records with a ``label`` and return the best client and ``score`` for the rest."""
    candidates = materialize(find_candidates(records, clients), "name-candidates")
    unlabelled = candidates.filter(F.col("label").isNull())
    scored = lookup(
        unlabelled, fit_route_precision(candidates), _ROUTE_COLUMNS, row_id="record_id"
    ).select(
        "record_id",
        F.col("candidate").alias("suggested_client_id"),
        F.coalesce("precision", _laplace_smooth(F.lit(0), F.lit(0))).alias("score"),
    )
    ranked = scored.withColumn("doubt", 1 - F.col("score"))
    return earliest(ranked, ["record_id"], ["doubt", "suggested_client_id"]).drop(
        "doubt"
    )


def find_candidates(records: DataFrame, clients: DataFrame) -> DataFrame:
    """Return each record's closest candidates and routes, preferring same-word matches to edits."""
    client_index = (
        generate_name_variants(clients.select("id", "name"))
        .groupBy("signature", F.col("variant").alias("client_variant"))
        .agg(
            F.min("id").alias("candidate"), (F.min("id") != F.max("id")).alias("shared")
        )
    )
    record_variants = generate_name_variants(records).withColumnRenamed(
        "variant", "record_variant"
    )
    distance = F.least(
        F.greatest("record_variant", "client_variant"), F.lit(LAST_WORD_DROPPED)
    )
    matches = (
        lookup(record_variants, client_index, "signature", "inner", row_id="record_id")
        .select("record_id", "label", "candidate", *_ROUTE_COLUMNS)
        .distinct()
    )
    is_nearest = distance == F.min(distance).over(Window.partitionBy("record_id"))
    return matches.withColumn("nearest", is_nearest).filter("nearest").drop("nearest")


def fit_route_precision(candidates: DataFrame) -> DataFrame:
    """Estimate the Laplace-smoothed precision of each route from the labelled candidates."""
    num_correct = F.count_if(F.col("candidate") == F.col("label"))
    labelled = candidates.dropna(subset="label")
    return labelled.groupBy(*_ROUTE_COLUMNS).agg(
        _laplace_smooth(num_correct, F.count("*")).alias("precision")
    )


def generate_name_variants(df: DataFrame) -> DataFrame:
    """Explode ``name`` into one row per ``variant`` and ``signature``. Blank names yield no rows.

    The signature of a word list is the XOR of its word hashes, so a variant's signature can be
    computed incrementally from the one word that differs.
    """
    other_cols = [column for column in df.columns if column != "name"]
    words = F.regexp_extract_all(F.lower("name"), F.lit(_WORD_PATTERN), 0)
    hashes = F.transform("words", lambda word, position: F.xxhash64(position, word))
    name_hash = F.aggregate(
        hashes, F.lit(0).cast("long"), lambda acc, x: acc.bitwiseXOR(x)
    )
    hashed = (
        df.withColumn("words", words)
        .filter(F.size("words") > 0)
        .withColumn("whole", name_hash)
    )

    letters = F.nullif(
        F.regexp_replace(F.lower("name"), r"[^\p{L}\p{N}]", ""), F.lit("")
    )
    last_index = F.size("words") - 1
    hash_without_last = F.col("whole").bitwiseXOR(
        F.xxhash64(last_index, F.get("words", last_index))
    )
    signatures = {
        AS_TYPED: F.xxhash64(F.lit("as typed"), "name"),
        SAME_WORDS: F.col("whole"),
        SAME_LETTERS: F.when(
            letters.isNotNull(), F.xxhash64(F.lit("letters"), letters)
        ),
        LAST_WORD_DROPPED: F.when(last_index > 0, hash_without_last),
    }
    signature_map = F.map_from_arrays(
        F.lit(list(signatures)), F.array(*signatures.values())
    )
    name_variants = hashed.select(
        *other_cols, F.explode(signature_map).alias("variant", "signature")
    )

    shortened_word = F.overlay("word", F.lit(""), "letter", 1)
    hash_delta = F.xxhash64("place", "word").bitwiseXOR(
        F.xxhash64("place", shortened_word)
    )
    deletion_variants = (
        hashed.select(
            *other_cols, "whole", F.posexplode("words").alias("place", "word")
        )
        .withColumn("letter", F.explode(F.sequence(F.lit(1), F.length("word"))))
        .select(
            *other_cols, F.lit(LETTER_DROPPED), F.col("whole").bitwiseXOR(hash_delta)
        )
    )
    return name_variants.dropna(subset="signature").union(deletion_variants)


def _laplace_smooth(successes: Column, trials: Column) -> Column:
    return (successes + 1) / (trials + 2)
