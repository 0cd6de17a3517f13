"""Test mixing targets against exact fractions and blocks against the source texts."""

import struct
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle, islice, product
from random import Random

import pytest
import xxhash
from pyspark.sql import functions as F

from hourledger.llm.mixing import MixConfig, mix_sources, permute_index
from hourledger.llm.queries import source_mix
from tests.llm.corpora import documents, load_sample_rows, split_words
from tests.support import by_key, collect_sorted_rows, sample_dir

SMALL_BLOCKS_RECIPE = MixConfig(
    (3, 1, 2), volume=1.5, max_epochs=2, block_words=16, shard_blocks=50
)


def reference_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, budget, targets = (
        dict(zip(names, cycle([3, 1, 2]))),
        sizes.total() * Fraction(3, 2),
        {},
    )
    while True:
        shares = {
            name: budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped = {
            name: 2 * sizes[name] for name in shares if shares[name] > 2 * sizes[name]
        }
        if not capped:
            return targets | shares
        targets, budget = targets | capped, budget - sum(capped.values())
        weights = {
            name: weight for name, weight in weights.items() if name not in capped
        }


def spark_hash(type_codes, *values):
    """Compute Spark's xxhash64 of ints (i), longs (q) and strings (s); each hash seeds the next."""
    state = 42
    for type_code, value in zip(type_codes, values):
        data = (
            value.encode() if type_code == "s" else struct.pack(f"<{type_code}", value)
        )
        state = xxhash.xxh64_intdigest(data, state)
    return state - (state >> 63 << 64)


def shuffled(index, count, key):
    for round_num in range(1, 49):
        partner = (spark_hash("qi", key, round_num) % 2**64 // 2 - index) % count
        index = (
            partner
            if spark_hash("qiq", key, round_num, max(index, partner)) < 0
            else index
        )
    return index


def reference_shard_blocks(rows, width, per_shard):
    """Sample each source's blocks in order and assign them to shards using a seeded permutation."""
    words = defaultdict(list)
    for _, text, source in sorted(rows, key=lambda row: spark_hash("iq", 0, row[0])):
        words[source] += split_words(text)
    targets = reference_targets(
        Counter({source: len(source_words) for source, source_words in words.items()})
    )

    draws = {}
    for source in sorted(words, key=lambda name: (name is None, name)):
        key, source_words = "1" if source is None else f"0{source}", words[source]
        remaining, full_blocks, draws[key] = (
            int(targets[source] + Fraction(1, 2)),
            len(source_words) // width,
            [],
        )
        for epoch, index in product(range(2), range(-(-len(source_words) // width))):
            epoch_seed = spark_hash("isq", 0, key, epoch)
            block = (
                shuffled(index, full_blocks, epoch_seed)
                if index < full_blocks
                else index
            )
            if sampled := source_words[block * width :][: min(width, remaining)]:
                draws[key].append((source, sampled))
                remaining -= len(sampled)

    total = sum(map(len, draws.values()))
    shards = defaultdict(list)
    shard_ids = (shuffled(position, total, 0) // per_shard for position in range(total))
    for key, blocks in draws.items():
        for draw, (shard, block) in enumerate(
            zip(sorted(islice(shard_ids, len(blocks))), blocks)
        ):
            shards[shard].append((spark_hash("isq", 0, key, draw), block))
    return [
        (shard, slot, *block)
        for shard in sorted(shards)
        for slot, (_, block) in enumerate(sorted(shards[shard]))
    ]


def assert_meets_targets(usage, rows):
    sizes, sampled_counts = Counter(), Counter()
    for doc_id, text, source in rows:
        sizes[source] += len(split_words(text))
        sampled_counts[source] += usage[doc_id].taken
    targets = reference_targets(sizes)
    assert len(usage) == len(rows)
    for doc_id, text, source in rows:
        actual = usage[doc_id]
        assert (actual.size, actual.source_size) == (
            len(split_words(text)),
            sizes[source],
        )
        assert actual.target == pytest.approx(targets[source], rel=1e-12)
        assert 0 <= actual.taken <= 2 * actual.size
        assert abs(sampled_counts[source] - targets[source]) <= 0.5


@pytest.fixture(scope="module")
def corpus():
    rng = Random(10)
    sources = ["hot"] * 8 + ["Z", "a", "", "\uffff", "😀", None]
    sizes = [rng.randint(1, 90) for _ in range(300)] + [5000]
    rows = [
        (doc_id, "\n".join(f"{doc_id}:{n}" for n in range(size)), rng.choice(sources))
        for doc_id, size in enumerate(sizes)
    ]
    return [*rows, (-1, None, "mute"), (-2, " ", "hot"), (-3, "-3:0", "tiny")]


@pytest.fixture(scope="module")
def mix(large_spark, corpus):
    return mix_sources(
        documents(large_spark, [*corpus, corpus[0], (None, "x", "y")]),
        SMALL_BLOCKS_RECIPE,
    )


@pytest.fixture(scope="module")
def usage(mix):
    return by_key(mix.usage(), "doc_id")


def test_each_source_meets_capped_target(usage, corpus):
    assert_meets_targets(usage, corpus)


def test_shard_blocks_match_reference(mix, corpus):
    assert collect_sorted_rows(mix.blocks()) == reference_shard_blocks(
        corpus, width=16, per_shard=50
    )


def test_shards_are_full_mixed_and_match_usage(mix, usage):
    blocks = mix.blocks().collect()
    positions = sorted((block.shard, block.slot) for block in blocks)
    assert positions == [divmod(index, 50) for index in range(len(blocks))]
    word_counts = Counter(word for block in blocks for word in block.words)
    assert max(word_counts.values()) == 2
    words_per_doc = Counter(int(word.split(":")[0]) for word in word_counts.elements())
    assert words_per_doc == Counter(
        {doc_id: row.taken for doc_id, row in usage.items()}
    )
    assert max(Counter(b.source for b in blocks if len(b.words) != 16).values()) <= 2

    hot_counts = Counter(block.shard for block in blocks if block.source == "hot")
    per_full_shard = [hot_counts[shard] for shard in range(len(blocks) // 50)]
    assert len(set(per_full_shard)) > 3
    assert all(
        abs(count - 50 * hot_counts.total() / len(blocks)) < 15
        for count in per_full_shard
    )


def test_sampled_document_word_counts_match_usage(mix, usage):
    words = defaultdict(list)
    for row in mix.taken_documents().collect():
        assert row.size == "extra" and " " not in row.text
        words[row.doc_id] += row.text.split()
    assert all(len(words[doc_id]) == row.taken for doc_id, row in usage.items())


def test_mix_is_independent_of_row_order_and_partitioning(spark, corpus, mix):
    rerun = mix_sources(
        documents(spark, corpus[::-1]).repartition(5), SMALL_BLOCKS_RECIPE
    )
    assert collect_sorted_rows(rerun.pieces) == collect_sorted_rows(mix.pieces)


def test_named_weights_exclude_unlisted_sources(spark):
    rows = [(1, "a " * 100, "x"), (2, "b " * 100, None), (3, "c " * 200, "y")]
    mixed = mix_sources(
        documents(spark, rows), MixConfig({"x": 3, None: 1}, volume=0.25)
    )
    assert collect_sorted_rows(mixed.usage(), "doc_id", "taken") == [
        (1, 75),
        (2, 25),
        (3, 0),
    ]


def test_empty_input_returns_empty_mix(spark):
    assert mix_sources(documents(spark, []), SMALL_BLOCKS_RECIPE).usage().isEmpty()


@pytest.mark.parametrize("count", [1, 2, 1000])
def test_indexes_are_permuted(spark, count):
    permuted_cols = [
        permute_index(F.col("id"), F.lit(count), F.lit(key)) for key in (1, 2)
    ]
    first, second = zip(*spark.range(count).select(*permuted_cols).collect())
    assert sorted(first) == sorted(second) == list(range(count))
    assert sum(a == b for a, b in zip(first, second)) < 10


def test_sample_documents_meet_targets(spark):
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in load_sample_rows("documents")
    ]
    assert_meets_targets(
        by_key(source_mix(spark, sample_dir("sf0.001")), "doc_id"), rows
    )
