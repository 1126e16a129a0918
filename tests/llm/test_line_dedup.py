"""Tests for line deduplication against a brute-force comparison with all earlier lines."""

import random
from fractions import Fraction

import pytest

from pixelfold.llm import line_dedup, queries
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_random_words,
    generate_text,
    read_rows,
    word,
    tokenize_words,
)
from tests.support.compare import assert_rows_equal


def brute_force_line_dedup(rows, threshold="0.8"):
    numerator, denominator = Fraction(threshold).as_integer_ratio()
    seen = set()

    def is_new(line):
        words = frozenset(tokenize_words(line))
        overlaps = (
            (len(words & seen_words), len(words) + len(seen_words))
            for seen_words in seen
        )
        is_duplicate = words and any(
            n * denominator >= (total - n) * numerator for n, total in overlaps
        )
        seen.add(words)
        return not is_duplicate

    for doc_id, text in sorted(rows):
        lines = [] if text is None else text.split("\n")
        retained_lines = list(filter(is_new, lines))
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def generate_borderline_lines(rng):
    """Generate line variants in each length class, above and below the similarity threshold."""
    lines = [
        " ".join(map(word, rng.sample(range(12), rng.randint(1, 9))))
        for _ in range(400)
    ]
    for size in (5, 10, 44, 50, 90, 100, 200, 400, 760, 1500):
        base_ids = rng.sample(range(3000), size)
        for _ in range(25):
            retained_ids = rng.sample(base_ids, size - rng.randint(0, size // 5))
            added_ids = rng.sample(range(3000), rng.randint(0, size // 5))
            lines.append(" ".join(map(word, retained_ids + added_ids)))
    return rng.sample(lines, len(lines))


def test_smallest_sample_corpus_matches_brute_force(spark, sample_dir):
    data_dir = sample_dir.replace("sf0.01", "sf0.001")
    expected = brute_force_line_dedup(
        read_rows(data_dir, "documents", "doc_id", "text")
    )
    assert_rows_equal(queries.deduplicated_lines(spark, data_dir), expected)


@pytest.mark.parametrize(
    "threshold, postings", [("0.8", 1 << 18), ("0.8", 30), ("0.45", 1 << 18)]
)
def test_borderline_lines_match_brute_force(
    spark, no_broadcasts, monkeypatch, threshold, postings
):
    monkeypatch.setattr(line_dedup, "GROUP_POSTINGS", postings)
    lines = generate_borderline_lines(random.Random(postings))
    rows = [(i - 99, "\n".join(lines[i : i + 5])) for i in range(0, len(lines), 5)]
    result = line_dedup.remove_similar_lines(
        make_documents(spark, rows), float(threshold)
    )
    assert_rows_equal(result, brute_force_line_dedup(rows, threshold))


def test_verified_pair_count_is_linear_for_many_near_duplicates(spark, monkeypatch):
    pair_counts = []
    original_verify = line_dedup._verified

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(line_dedup, "_verified", verify_spy)
    docs = make_documents(
        spark,
        [replace_random_words(generate_text(1, 60), seed, 1) for seed in range(5000)],
    )
    matches = line_dedup.find_similar_lines(docs).collect()
    assert sorted(row.doc_id for row in matches) == list(range(1, 5000))
    assert (
        all(row.other_doc_id < row.doc_id for row in matches)
        and sum(pair_counts) < 5000
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 100_000, vocabulary=50_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        f"x\n{replace_random_words(long_text, 1, 900)}\n",
        "a b\nB, A!\n--\n--",
    ]
    rows = list(enumerate(texts))
    docs = make_documents(
        spark, [*rows, rows[4], (5, "A lesser text"), (None, "no id")]
    )
    assert_rows_equal(
        line_dedup.remove_similar_lines(docs), brute_force_line_dedup(rows)
    )


@pytest.mark.parametrize("texts", [[], [None, "..."]])
def test_corpus_without_words_is_unchanged(spark, texts):
    result = line_dedup.remove_similar_lines(make_documents(spark, texts))
    assert_rows_equal(result, brute_force_line_dedup(enumerate(texts)))
