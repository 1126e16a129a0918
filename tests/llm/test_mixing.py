"""Tests for source mixing against independently computed targets and systematic sampling bounds."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import monotonically_increasing_id

from pixelfold.llm import mixing, queries, statements
from tests.llm.corpora import EDGE_CASE_TEXTS, assert_matches_sql, make_documents
from tests.support.compare import physical_plan

CYCLED_WEIGHTS = mixing.round_robin_weights((5, 2, 1))


def compute_expected_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    remaining_weights = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)
    }
    targets = {}
    while remaining_weights:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(
            remaining_weights.values()
        )
        capped = [
            source
            for source in remaining_weights
            if remaining_weights[source] * scale > 3 * sizes[source]
        ]
        for source in capped or list(remaining_weights):
            targets[source] = min(
                remaining_weights.pop(source) * scale, 3 * sizes[source]
            )
    return targets


def assert_valid_plan(plan_rows):
    by_source = defaultdict(list)
    for row in plan_rows:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in by_source.items()
    }
    for source, target in compute_expected_targets(sizes).items():
        rows = by_source[source]
        epochs = target / sizes[source] if sizes[source] else 0
        assert {row.source_size for row in rows} == {sizes[source]}
        assert all(row.target == pytest.approx(target) for row in rows)
        assert all(abs(row.copies - epochs) < 1 and row.copies <= 3 for row in rows)
        assert all(row.taken == row.copies * row.size for row in rows)
        assert abs(sum(row.copies for row in rows) - epochs * len(rows)) < 1.001
        assert abs(sum(row.taken for row in rows) - target) <= max(
            row.size for row in rows
        )


def test_sample_corpus_plan_meets_targets(spark, sample_dir):
    plan = queries.source_mix(spark, sample_dir)
    assert_matches_sql(plan, statements.SOURCE_SIZES_SQL, sample_dir)
    assert_valid_plan(plan.collect())
    assert "Python" not in physical_plan(plan)


def test_plan_with_skewed_and_capped_sources_is_independent_of_partitioning(
    spark, no_broadcasts
):
    rng = random.Random(1)
    sources = (
        ["b"] * 600 + ["B"] * 5 + ["a"] * 70 + ["é"] * 30 + ["🙂"] * 200 + [None] * 90
    )
    docs = make_documents(
        spark, [(i, "w " * rng.randint(0, 40), s) for i, s in enumerate(sources)]
    )
    plan_rows = mixing.plan_mix(docs, CYCLED_WEIGHTS).collect()
    assert_valid_plan(plan_rows)
    assert {row.copies for row in plan_rows if row.source == "B"} == {3}
    assert sorted(plan_rows) == sorted(
        mixing.plan_mix(docs.repartition(3), CYCLED_WEIGHTS).collect()
    )


def test_mixes_edge_case_rows_and_preserves_columns(spark):
    rows = [(i, text, "odd") for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (20, "x y", None),
        (20, "x y", None),
        (None, "z", None),
        (21, "", "silent"),
    ]
    docs = make_documents(spark, [*rows, (22, "long " * 200_000, "z")])
    plan = mixing.plan_mix(docs, CYCLED_WEIGHTS)
    plan_by_id = {row.doc_id: row for row in plan.collect()}
    assert_valid_plan(plan.collect())
    assert plan.count() == docs.count()
    assert [plan_by_id[i].size for i in (0, 1, 2, 6, 20, None, 22)] == [
        0,
        0,
        0,
        3,
        2,
        1,
        200_000,
    ]
    mixed_df = mixing.apply_mix(docs, plan)
    assert mixed_df.columns == docs.columns
    expected = Counter(row.doc_id for row in plan.collect() for _ in range(row.copies))
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected


def test_meets_targets_with_many_null_ids_and_duplicate_rows(spark, no_broadcasts):
    rows = [(7, "the same row", "a")] * 300 + [(8, "another row", None)] * 500
    rows += [(None, "w " * (i % 9) + str(i), "b") for i in range(200)]
    docs = make_documents(spark, rows).withColumn(
        "serial", monotonically_increasing_id()
    )
    plan = mixing.plan_mix(docs, CYCLED_WEIGHTS)
    plan_rows = plan.collect()
    assert_valid_plan(plan_rows)
    assert Counter(plan_rows) == Counter(
        mixing.plan_mix(docs.repartition(3), CYCLED_WEIGHTS).collect()
    )

    mixed_rows = mixing.apply_mix(docs, plan).collect()
    expected = Counter(
        (row.source, row.size) for row in plan_rows for _ in range(row.copies)
    )
    assert (
        Counter((row.source, len(row.text.split())) for row in mixed_rows) == expected
    )
    downsampled_counts = Counter(row.serial for row in mixed_rows if row.source is None)
    # The null source's target is 1/8 of the 2893 total words, at two words per row.
    assert len(downsampled_counts) in (180, 181) and set(
        downsampled_counts.values()
    ) == {1}


def test_named_weights_exclude_unlisted_sources(spark):
    docs = make_documents(
        spark, [(i, "one two", ["a", "b", "c", None][i % 4]) for i in range(40)]
    )
    plan = mixing.plan_mix(docs, mixing.named_weights({"a": 3, "b": 1}), share=0.5)
    words_by_source = dict(plan.groupBy("source").sum("taken").collect())
    assert words_by_source == {"a": 30, "b": 10, "c": 0, None: 0}


def test_empty_corpus_produces_empty_mix(spark):
    docs = make_documents(spark, [])
    assert mixing.apply_mix(docs, mixing.plan_mix(docs, CYCLED_WEIGHTS)).count() == 0
