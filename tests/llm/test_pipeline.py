"""Test that each pipeline stage processes the previous stage's output."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from random import Random

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from hourledger.llm.queries import tokenizer_path
from tests.llm.corpora import documents, prose
from tests.support import make_df

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = prose(Random(15), 60)


def run_corpus_pipeline(spark, data_dir, texts):
    rows = [(n, text, None, "abc"[n % 3], len(text or "")) for n, text in texts.items()]
    make_df(spark, SCHEMA, rows).write.parquet(str(data_dir / "documents.parquet"))
    corpus_pipeline.run(spark, str(data_dir), str(data_dir / "out"))
    return [
        pq.read_table(data_dir / "out" / name) for name, _ in corpus_pipeline.STAGES
    ]


@pytest.fixture(scope="module")
def texts():
    rng = Random(16)
    clean_texts = {doc_id: prose(rng, 400) for doc_id in range(30)}
    return clean_texts | {
        30: None,
        31: "spam " * 100,
        32: clean_texts[1],
        33: f"{clean_texts[2]} and more",
        34: f"{prose(rng, 200)} {PASSAGE}",
        35: f"{PASSAGE}\n{prose(rng, 200)}",
    }


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory, texts):
    return run_corpus_pipeline(spark, tmp_path_factory.mktemp("pipeline"), texts)


def texts_in(table):
    return {row["doc_id"]: row["text"] for row in table.to_pylist()}


def test_removes_low_quality_text_then_duplicates_then_repeated_passages(stages, texts):
    filtered, near_deduped, suffix_deduped = map(texts_in, stages[:3])
    assert filtered == {n: text for n, text in texts.items() if n not in (30, 31)}
    assert near_deduped == {
        n: text for n, text in filtered.items() if n not in (32, 33)
    }
    assert suffix_deduped == near_deduped | {35: texts[35].removeprefix(PASSAGE)}


def test_packed_token_counts_match_mixed_documents(stages):
    deduped, mixed, packed = (table.to_pylist() for table in stages[2:])
    words_before, words_after = (
        sum(len(row["text"].split()) for row in rows) for rows in (deduped, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, abs=2)
    tokenizer = Tokenizer.from_file(tokenizer_path())
    token_counts = Counter()
    for row in mixed:
        token_counts[row["doc_id"]] += (
            len(tokenizer.encode(row["text"], add_special_tokens=False)) + 1
        )
    for row in packed:
        token_counts[row["doc_id"]] -= row["length"]
    assert set(token_counts.values()) == {0}


def test_stages_before_packing_preserve_document_schema(stages):
    for table in stages[:-1]:
        assert table.column_names == ["doc_id", "text", "lang", "source", "n_chars"]
        assert all(row["n_chars"] == len(row["text"]) for row in table.to_pylist())


def test_pipeline_completes_when_all_documents_are_filtered_out(spark, tmp_path):
    assert [
        len(table) for table in run_corpus_pipeline(spark, tmp_path, {1: None})
    ] == [0] * 5


@pytest.fixture(scope="module")
def odd_input(spark):
    """Build null, empty, identical and long texts, a duplicate row, a null ID and conflicting columns."""
    rng = Random(17)
    duplicate_text, long_text, null_id_text = (
        prose(rng, num_words) for num_words in (300, 60_000, 50)
    )
    rows = [
        (1, None),
        (2, ""),
        (3, duplicate_text, "a"),
        (4, duplicate_text, "a"),
        (5, long_text),
        (None, null_id_text),
    ]
    return documents(spark, [*rows, rows[2]])


@pytest.fixture(scope="module")
def odd_output(spark, odd_input):
    def run_stage(stage):
        return stage(spark, odd_input, "").toArrow()

    names, stages = zip(*corpus_pipeline.STAGES)
    with ThreadPoolExecutor(len(stages)) as pool:
        return dict(zip(names, pool.map(run_stage, stages)))


@pytest.mark.parametrize(
    ("stage", "doc_ids"),
    [
        ("quality_rules", [3, 4, 5]),
        ("near_dedup", [1, 3, 5]),
        ("suffix_dedup", [1, 2, 3, 5]),
    ],
)
def test_filters_leave_retained_edge_case_rows_unchanged(
    odd_input, odd_output, stage, doc_ids
):
    input_by_id = {row["doc_id"]: row for row in odd_input.toArrow().to_pylist()}
    assert odd_output[stage].sort_by("doc_id").to_pylist() == [
        input_by_id[n] for n in doc_ids
    ]


def test_mixing_samples_nonempty_edge_case_rows_and_preserves_extra_columns(
    odd_input, odd_output
):
    mixed = odd_output["source_mixing"]
    assert mixed.column_names == odd_input.columns
    assert sorted(mixed["doc_id"].to_pylist()) == [3, 3, 4, 4, 5, 5]
    assert all(
        mixed[name].unique().to_pylist() == ["extra"] for name in odd_input.columns[4:]
    )


def test_packs_all_edge_case_rows(odd_output):
    piece_counts = Counter(odd_output["packing"]["doc_id"].to_pylist())
    assert piece_counts.pop(5) > 30 and piece_counts == {
        1: 1,
        2: 1,
        3: 2,
        4: 1,
        None: 1,
    }
