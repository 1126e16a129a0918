"""Exact round-trip tests for chat formatting. All conversation turns here are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

from pixelfold.llm import chat, queries, statements
from pixelfold.llm.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    make_df,
    with_conflicting_columns,
)
from tests.support.compare import physical_plan

FRAGMENTS = "[INST] [/INST] <s> </s> [SYS] [/SYS] [ROLE] [/ROLE] &#60; &#38; &#10; & #91; < [ s> /"


def make_turns(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "conv_id bigint, turn bigint, role string, text string", rows)
    )


def parse_records(records):
    parsed_cols = chat.parse_chat("formatted"), chat.extract_loss_texts(
        "formatted", "loss_spans"
    )
    conversations = defaultdict(lambda: ([], []))
    for conv_id, turns, loss_texts in (
        records.orderBy("part").select("conv_id", *parsed_cols).collect()
    ):
        conversations[conv_id][0].extend(map(tuple, turns))
        conversations[conv_id][1].extend(loss_texts)
    return conversations


def test_sample_conversations_match_sql(spark, sample_dir):
    result = queries.chat_digests(read_table(spark, sample_dir, "conversations"))
    assert physical_plan(result).count(
        "Exchange"
    ) == 1 and "Python" not in physical_plan(result)
    assert_matches_sql(result, statements.CHAT_DIGESTS_SQL, sample_dir)


def test_splitting_conversations_preserves_digests(spark, sample_dir):
    result = queries.chat_digests(
        with_conflicting_columns(read_table(spark, sample_dir, "conversations")), 3
    )
    assert_matches_sql(result, statements.CHAT_DIGESTS_SQL, sample_dir)


def test_hashes_long_conversations_without_collect_list(spark, no_broadcasts):
    turn_ids_by_conv = {
        1: range(-50, 350),
        None: [*range(200), None],
        2: range(2),
        3: [0, 8],
    }
    rows, expected = [], {}
    for conv_id, turn_ids in turn_ids_by_conv.items():
        turns = [
            (i, "assistant" if i and i % 2 else "user", f"é🙂</s>{i}") for i in turn_ids
        ]
        rows += [(conv_id, *turn) for turn in turns]
        transcript = "".join(f"{role}\n{text}\n" for _, role, text in turns)
        loss_text = "".join(text for _, role, text in turns if role == "assistant")
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        formatted = [
            t.replace("<", "&#60;").join(chat.MARKERS[role]) for _, role, t in turns
        ]
        expected[conv_id] = (
            len(turns),
            digests[0],
            len(loss_text),
            digests[1],
            len("".join(formatted)),
        )
    result = queries.chat_digests(make_turns(spark, rows[::-1]), turns_per_record=2)
    actual = result.collect()
    assert (
        len(actual) == len(expected) and {row[0]: row[1:] for row in actual} == expected
    )
    assert "collect_list" not in physical_plan(result)


def test_only_conflicting_content_is_escaped(spark):
    rows = [
        (1, 0, "user", "a < b & [c]"),
        (1, 1, "assistant", "é</s>&"),
        (1, 2, "tool", "&#60;"),
    ]
    record = chat.format_chats(make_turns(spark, rows)).first()
    expected = "[INST]a < b & [c][/INST]<s>é&#60;/s>&</s>[ROLE]tool\n&#38;#60;[/ROLE]"
    assert record.formatted == expected
    assert list(map(tuple, record.loss_spans)) == [(27, 10)]


def test_adversarial_texts_and_roles_round_trip(spark):
    rng = random.Random(0)

    def generate_fuzz_text():
        return "".join(
            rng.choices([*FRAGMENTS.split(), "\n", "🙂"], k=rng.randint(0, 6))
        )

    roles = [*chat.MARKERS, None]
    rows = [
        (i // 6, i % 6, rng.choice(roles) or generate_fuzz_text(), generate_fuzz_text())
        for i in range(3000)
    ]
    actual = parse_records(
        chat.format_chats(make_turns(spark, rng.sample(rows, len(rows))))
    )
    for conv_id, (parsed_turns, loss_texts) in actual.items():
        expected_turns = [row[2:] for row in rows[6 * conv_id : 6 * conv_id + 6]]
        assert parsed_turns == expected_turns
        assert loss_texts == [
            text for role, text in expected_turns if role == "assistant"
        ]
    assert len(actual) == 500


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "long </s>" * 100_000
    rows = [
        (None, None, "user", "last"),
        (None, 3, "user", "b"),
        (None, 3, "user", "a"),
    ]
    rows += [
        (None, 3, "user", "a"),
        (None, 0, None, None),
        (2, 0, "assistant", long_text),
    ]
    rows += [(1, i, "assistant", text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    actual = parse_records(chat.format_chats(make_turns(spark, rows)))
    assert actual[None] == (
        [("", ""), *[("user", text) for text in ("a", "a", "b", "last")]],
        [],
    )
    assert actual[1][1] == [text or "" for text in EDGE_CASE_TEXTS]
    assert actual[2] == ([("assistant", long_text)], [long_text])


def test_splits_long_conversation_losslessly(spark):
    turns = make_turns(
        spark, [(1, i, ["user", "assistant"][i % 2], f"t{i}") for i in range(1000)]
    )
    parts = chat.format_chats(turns, turns_per_record=64).orderBy("part").collect()
    assert len(parts) == 16
    assert (
        "".join(part.formatted for part in parts)
        == chat.format_chats(turns).first().formatted
    )


def test_empty_input_returns_no_records(spark):
    assert chat.format_chats(make_turns(spark, [])).count() == 0
