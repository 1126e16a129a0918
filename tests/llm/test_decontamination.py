"""Tests for benchmark decontamination against a brute-force n-gram search."""

import random

import pytest

from pixelfold.llm import decontamination, queries, statements
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    make_documents,
    make_df,
    generate_text,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support.compare import assert_rows_equal, physical_plan


def make_benchmark(spark, rows):
    return with_conflicting_columns(make_df(spark, "item_id bigint, text string", rows))


def brute_force_contamination(text, items, window):
    words = tokenize_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize_words(item)
        size = min(window, len(item))
        ngrams = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} - {()}
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in ngrams:
                hit_positions.update(range(i, i + size))
                matched_ids.add(item_id)
    item_ids = sorted(map(str, matched_ids - {None}))
    return (
        len(words),
        len(hit_positions),
        item_ids,
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


def test_sample_corpus_matches_sql_without_shuffle(spark, sample_dir):
    result = queries.benchmark_overlap(spark, sample_dir)
    assert "Exchange" not in physical_plan(result)
    assert_matches_sql(result, statements.BENCHMARK_OVERLAP_SQL, sample_dir)


@pytest.mark.parametrize("window", [13, 8, 1])
def test_dense_partial_overlaps_match_brute_force(spark, window):
    rng = random.Random(window)

    def random_text(num_words):
        return "".join(
            rng.choice("aAÅ") + rng.choice([" ", ", ", "\n"]) for _ in range(num_words)
        )

    items = [(i % 40, random_text(rng.randint(7, 45))) for i in range(50)]
    items += [
        (None, "word"),
        (77, None),
        (78, "!"),
        (79, EDGE_CASE_TEXTS[-1]),
        (79, EDGE_CASE_TEXTS[-1]),
    ]
    texts = [random_text(rng.randint(0, 90)) for _ in range(300)] + EDGE_CASE_TEXTS
    rows = [*enumerate(texts), (None, "a word"), (None, "a word")]
    result = decontamination.find_contamination(
        make_documents(spark, rows), make_benchmark(spark, items), window=window
    )
    assert_rows_equal(
        result.drop("spans"),
        [(i, *brute_force_contamination(text, items, window)) for i, text in rows],
    )


def test_spans_are_offsets_into_original_text(spark):
    question = generate_text(1, 15)
    answer = "Quarante-deux, évidemment"
    items = make_df(
        spark, "item_id int, question string, answer string", [(1, question, answer)]
    )
    quoted = question.upper().replace(" ", " \n ")[:-1]
    text = f"🙂 Où? {quoted}. {generate_text(2, 200_000)} (quarante deux; évidemment)"
    docs = make_documents(spark, [text])
    row = decontamination.find_contamination(
        docs, items, ["question", "answer"]
    ).first()
    assert [text[start:end] for start, end in row.spans] == [
        quoted,
        "quarante deux; évidemment",
    ]
    assert (row.n_hit, row.item_ids, row.contaminated) == (18, ["1"], False)


def test_drops_documents_at_five_percent_overlap(spark):
    item = generate_text(1, 13)
    docs = make_documents(
        spark,
        [f"{generate_text(2, 247)} {item}", f"{generate_text(2, 248)} {item}", None],
    )
    clean_df = decontamination.drop_contaminated(
        docs, make_benchmark(spark, [(1, item)])
    )
    assert physical_plan(clean_df).count("ArrowEvalPython") == 1
    assert clean_df.collect() == docs.collect()[1:]


def test_handles_empty_corpus_or_benchmark(spark):
    docs = make_documents(spark, ["text"])
    empty_docs = make_documents(spark, [])
    assert (
        decontamination.drop_contaminated(docs, make_benchmark(spark, [])).count() == 1
    )
    assert (
        decontamination.find_contamination(
            empty_docs, make_benchmark(spark, [(1, "a")])
        ).collect()
        == []
    )


@pytest.mark.parametrize("routes", ["spark", "no_broadcasts"])
def test_partitioned_benchmark_matches_single_automaton(
    spark, routes, request, monkeypatch
):
    request.getfixturevalue(routes)
    words = f"Où? {generate_text(1, 399)}".split()
    # Overlapping, nested, adjacent and isolated passages; the last one exceeds part_bytes.
    word_ranges = [
        (0, 20),
        (10, 35),
        (15, 30),
        (35, 50),
        (60, 74),
        (80, 94),
        (200, 320),
    ]
    passages = [" ".join(words[start:end]) for start, end in word_ranges]
    items = [*enumerate(passages, 7), (7, passages[4]), (None, "word"), (3, None)]
    text_with_two_small_overlaps = (
        f"{passages[4]} {generate_text(2, 400)} {passages[5]}"
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(0, " ".join(words))] * 50,
        (None, text_with_two_small_overlaps),
    ]
    docs = make_documents(spark, rows)
    benchmark_df = make_benchmark(spark, items)
    baseline_df = decontamination.find_contamination(docs, benchmark_df)

    items_per_part = []
    original_broadcast = decontamination.broadcast_model

    def broadcast_spy(session, scanner, size):
        items_per_part.append(scanner.items.num_rows)
        return original_broadcast(session, scanner, size)

    monkeypatch.setattr(decontamination, "broadcast_model", broadcast_spy)
    result = decontamination.find_contamination(docs, benchmark_df, part_bytes=250)
    assert len(items_per_part) > 2 and sum(items_per_part) == len(items)
    assert_rows_equal(
        result.drop("spans"),
        [(i, *brute_force_contamination(text, items, 13)) for i, text in rows],
    )
    assert sorted(map(str, result.collect())) == sorted(map(str, baseline_df.collect()))

    clean_df = decontamination.drop_contaminated(docs, benchmark_df, part_bytes=250)
    expected = [
        row for row in rows if not brute_force_contamination(row[1], items, 13)[-1]
    ]
    assert clean_df.columns == docs.columns
    assert_rows_equal(clean_df.select("doc_id", "text"), expected)
