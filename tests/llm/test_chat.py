"""Test chat snapshot deduplication against an all-pairs reference. All chats are synthetic."""

from collections import defaultdict
from hashlib import sha256
from random import Random

from hourledger.llm.chat import ChatTemplate, format_chats
from hourledger.llm.queries import formatted_chats
from tests.llm.corpora import load_sample_rows, with_conflicting_columns
from tests.support import make_df, collect_sorted_rows, sample_dir

SIMPLE_TEMPLATE = ChatTemplate(
    before_role="[", after_role="]", after_content=";", trained_role="bot"
)


def make_turns_df(spark, rows):
    df = make_df(spark, "conv_id long, turn long, role string, text string", rows)
    return with_conflicting_columns(df.repartition(3))


def reference_maximal_chats(chats):
    for conv_id, turns in sorted(chats.items()):
        prefix_ids = [other for other in chats if chats[other][: len(turns)] == turns]
        if all(chats[other] == turns for other in prefix_ids) and conv_id == min(
            prefix_ids
        ):
            text = "".join(
                f"<|im_start|>{role}\n{content}<|im_end|>\n" for role, content in turns
            )
            yield conv_id, len(turns), len(prefix_ids), text


def test_keeps_only_maximal_conversations(large_spark):
    rng = Random(13)
    chats = {
        conv_id: [("system", "hello")]
        + [(rng.choice(["user", "assistant"]), rng.choice("ab")) for _ in range(size)]
        for conv_id, size in enumerate(rng.choices(range(5), k=300))
    }
    rows = [
        (conv_id, conv_id + 3 * index, *turn)
        for conv_id, turns in chats.items()
        for index, turn in enumerate(turns)
    ]
    result_df = format_chats(make_turns_df(large_spark, rows))
    expected = list(reference_maximal_chats(chats))
    assert (
        collect_sorted_rows(result_df, "conv_id", "n_turns", "n_copies", "text")
        == expected
    )


def test_orders_turns_with_nulls_ties_and_duplicates(spark):
    rows = [
        (1, None, "bot", "é😀"),
        (1, 0, None, None),
        (1, 1, "me", "b"),
        (1, 1, "me", "a"),
    ]
    rows += [rows[2], (None, 0, "me", "lost"), (4, 0, "m", "ea")]
    rows += [(2, 0, "me", "a"), (2, 1, "me", "b"), (3, 0, "me", "b"), (3, 1, "me", "a")]
    first, second = sorted("ab", key=lambda text: sha256(text.encode()).digest())
    result_df = format_chats(make_turns_df(spark, rows), SIMPLE_TEMPLATE)
    assert collect_sorted_rows(result_df, "conv_id", "text", "trained_spans") == [
        (1, f"[unknown];[me]{first};[me]{second};[bot]é😀;", [(27, 30)]),
        (2, "[me]a;[me]b;", []),
        (3, "[me]b;[me]a;", []),
        (4, "[m]ea;", []),
    ]


def test_large_conversation_is_hashed_across_tasks_and_split_into_parts(large_spark):
    turns = [("bot" if index % 2 else "me", f"t{index}") for index in range(999)]
    turns.append(("bot", "long " * 200_000))
    rows = [(1, index, *turn) for index, turn in enumerate(turns[:700])]
    rows += [(2, index, *turn) for index, turn in enumerate(turns)]
    parts = sorted(
        format_chats(
            make_turns_df(large_spark, rows), SIMPLE_TEMPLATE, 300, in_parts=True
        ).collect()
    )
    assert [part[:3] for part in parts] == [
        (2, 0, 300),
        (2, 1, 300),
        (2, 2, 300),
        (2, 3, 100),
    ]
    assert "".join(part.text for part in parts) == "".join(
        f"[{r}]{t};" for r, t in turns
    )
    trained_texts = [
        part.text[start:end] for part in parts for start, end in part.trained_spans
    ]
    assert trained_texts == [f"{text};" for role, text in turns if role == "bot"]


def test_returns_one_row_per_conversation_regardless_of_turn_count(spark):
    lengths = {1: 1024, 2: 1026, 3: 2500}
    chats = {
        conv_id: [("bot" if n % 2 else "me", f"é{conv_id}.{n}") for n in range(length)]
        for conv_id, length in lengths.items()
    }
    rows = [
        (conv_id, n, *turn)
        for conv_id, chat in chats.items()
        for n, turn in enumerate(chat)
    ]
    actual = collect_sorted_rows(
        format_chats(make_turns_df(spark, rows), SIMPLE_TEMPLATE)
    )
    assert [row[:3] for row in actual] == [
        (*id_and_length, 1) for id_and_length in lengths.items()
    ]
    for (*_, text, spans), chat in zip(actual, chats.values()):
        assert text == "".join(f"[{role}]{content};" for role, content in chat)
        assert [text[start:end] for start, end in spans] == [
            f"{content};" for _, content in chat[1::2]
        ]


def test_deduplicates_across_short_and_long_conversations(large_spark):
    turns = [(index, "bot" if index % 2 else "me", f"t{index}") for index in range(6)]
    other_turns = [(0, "me", "x"), (1, "bot", "y"), (2, "me", "z")]
    # Duplicate rows make conversations 3 and 5 count as long despite having few distinct turns.
    chats = {
        1: turns[:3],
        2: turns,
        3: other_turns[:2] * 9,
        4: other_turns,
        5: other_turns * 9,
    }
    rows = [(conv_id, *turn) for conv_id, chat in chats.items() for turn in chat]
    assert collect_sorted_rows(
        format_chats(
            make_turns_df(large_spark, rows), SIMPLE_TEMPLATE, 4, in_parts=True
        )
    ) == [
        (2, 0, 4, 1, "[me]t0;[bot]t1;[me]t2;[bot]t3;", [(12, 15), (27, 30)]),
        (2, 1, 2, 1, "[me]t4;[bot]t5;", [(12, 15)]),
        (4, 0, 3, 2, "[me]x;[bot]y;[me]z;", [(11, 13)]),
    ]


def test_empty_input_returns_no_rows(spark):
    assert format_chats(make_turns_df(spark, [])).isEmpty()


def test_matches_reference_on_sample_conversations(spark):
    chats = defaultdict(list)
    for row in sorted(load_sample_rows("conversations"), key=lambda row: row["turn"]):
        chats[row["conv_id"]].append((row["role"], row["text"]))
    result_df = formatted_chats(spark, sample_dir("sf0.001"))
    expected = list(reference_maximal_chats(chats))
    assert (
        collect_sorted_rows(result_df, "conv_id", "n_turns", "n_copies", "text")
        == expected
    )
