"""Tests for exact deduplication and its minimal perfect hash."""

import numpy as np
import pytest

from pixelfold.llm import exact_dedup, queries, statements
from pixelfold.llm.perfect_hash import PerfectHash
from tests.llm.corpora import assert_matches_sql, make_documents
from tests.support.compare import assert_rows_equal

RESULT_COLUMNS = ["doc_id", "keep_id", "group_size", "kept", "in_history"]


def make_fingerprints(spark, rows):
    return exact_dedup.fingerprint(make_documents(spark, rows))


@pytest.mark.parametrize("count", [1, 2, 33, 50_000])
def test_hash_is_perfect_and_minimal(count):
    digests = np.random.default_rng(count).integers(0, 2**64, (2 * count, 4), np.uint64)
    perfect_hash = PerfectHash.build(digests[:count])
    assert sorted(perfect_hash.slots(digests[:count])) == list(range(count))
    assert set(perfect_hash.slots(digests[count:])) <= set(range(count))
    assert sum(perfect_hash.level_sizes) <= 3.5 * count + 256


def test_sample_corpus_matches_sql(spark, sample_dir):
    result = queries.exact_duplicates(spark, sample_dir)
    assert_matches_sql(result, statements.EXACT_DUPLICATES_SQL, sample_dir)


def test_deduplicates_new_batch_against_stored_index(spark, tmp_path):
    history = make_fingerprints(spark, [(5, "old text"), (6, "oldtext"), (7, "other")])
    exact_dedup.build_index(history, str(tmp_path / "index"))
    rows = [(1, " old  text "), (2, "new"), (3, "n e w")]
    rows += [(i, f"fresh {i}") for i in range(10, 99)]
    index = exact_dedup.load_index(spark, str(tmp_path / "index"))
    expected = [(1, 5, 2, False, True), (2, 3, 2, False, False), (3, 3, 2, True, False)]
    expected += [(i, i, 1, True, False) for i in range(10, 99)]
    result = exact_dedup.find_exact_duplicates(make_fingerprints(spark, rows), index)
    assert_rows_equal(result.select(RESULT_COLUMNS), expected)
    docs = make_documents(spark, rows)
    assert (
        sorted(exact_dedup.drop_exact_duplicates(docs, index).collect())
        == docs.collect()[2:]
    )

    extended_index = exact_dedup.extend_index(index, make_fingerprints(spark, rows))
    third_batch = make_fingerprints(
        spark, [(100, "oldtext"), (101, "new"), (102, "other"), (103, "newer")]
    )
    expected = [
        (100, 5, 3, False, True),
        (101, 3, 2, False, True),
        (102, 7, 1, False, True),
    ]
    result = exact_dedup.find_exact_duplicates(third_batch, extended_index)
    assert_rows_equal(
        result.select(RESULT_COLUMNS), [*expected, (103, 103, 1, True, False)]
    )


@pytest.mark.parametrize("indexed", [True, False])
def test_handles_edge_case_rows_and_hot_key(spark, no_broadcasts, monkeypatch, indexed):
    monkeypatch.setattr(exact_dedup, "SHARD_ROWS", 20)
    long_text = "long " * 200_000
    rows = [
        (0, None),
        (1, ""),
        (2, "\t\n"),
        (3, "\u00a0"),
        (4, "tie"),
        (4, "tie"),
        (None, "tie"),
    ]
    rows += [
        (5, long_text + "a"),
        (6, long_text + "b"),
        *[(i, "hot") for i in range(100, 400)],
    ]
    batch = make_fingerprints(spark, rows)
    index = exact_dedup.build_index(batch if indexed else make_fingerprints(spark, []))
    expected = [
        (0, 2, 3),
        (1, 2, 3),
        (2, 2, 3),
        (3, 3, 1),
        (4, 4, 3),
        (4, 4, 3),
        (None, 4, 3),
    ]
    expected += [(5, 5, 1), (6, 6, 1), *[(i, 100, 300) for i in range(100, 400)]]
    expected = [(*row, row[0] == row[1], indexed) for row in expected]
    assert_rows_equal(
        exact_dedup.find_exact_duplicates(batch, index).select(RESULT_COLUMNS), expected
    )
    assert (
        exact_dedup.find_exact_duplicates(make_fingerprints(spark, []), index).count()
        == 0
    )
