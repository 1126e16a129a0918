"""End-to-end tests that run each of the five pipeline stages on the previous stage's output."""

from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from pixelfold.runtime.scratch import materialize_to_parquet
from tests.llm.corpora import (
    make_documents,
    replace_random_words,
    make_df,
    generate_text,
)
from tests.support.faults import simulate_executor_loss

BENCHMARK_TEXT = generate_text(-1, 40)


@pytest.fixture(scope="module")
def benchmark_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    items = make_df(spark, "item_id bigint, text string", [(1, BENCHMARK_TEXT)])
    items.write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def collect_outputs(spark, docs, data_dir):
    id_counts = {}
    for name, stage in corpus_pipeline.STAGES:
        result = materialize_to_parquet(stage(spark, docs, data_dir), name)
        assert name == "tokens" or result.columns == docs.columns
        docs, id_counts[name] = result, Counter(row.doc_id for row in result.collect())
    return id_counts


def test_each_stage_removes_only_expected_documents(spark, benchmark_dir):
    clean = [
        (i, generate_text(i + 2, 150), ["a", "b", None][i % 3]) for i in range(120)
    ]
    clean += [
        (None, generate_text(500, 90), "a"),
        clean[7],
        (120, generate_text(501, 20_000), "b"),
    ]
    low_quality = [
        (200 + i, generate_text(i, 99).replace(" ", "### "), "a") for i in range(20)
    ]
    low_quality += [(220, None, "a"), (221, "", None)]
    duplicates = [
        (300, clean[0][1], "b"),
        (301, replace_random_words(clean[1][1], 1, 2), "a"),
    ]
    contaminated = [(400, f"{generate_text(502, 100)} {BENCHMARK_TEXT}", "a")]
    id_counts = collect_outputs(
        spark,
        make_documents(spark, clean + low_quality + duplicates + contaminated),
        benchmark_dir,
    )

    assert id_counts["quality"] == Counter(
        row[0] for row in clean + duplicates + contaminated
    )
    assert id_counts["near_dedup"] == Counter(row[0] for row in clean + contaminated)
    assert id_counts["decontamination"] == Counter(row[0] for row in clean)
    assert {id_counts["mixing"][i] for i in range(0, 120, 3)} == {3}
    assert id_counts["tokens"] == id_counts["mixing"]


def test_empty_corpus_produces_empty_outputs(spark, benchmark_dir):
    assert not any(
        collect_outputs(spark, make_documents(spark, []), benchmark_dir).values()
    )


def test_token_stream_is_contiguous_and_survives_executor_loss(
    spark, sample_dir, monkeypatch
):
    rows = corpus_pipeline.run(spark, sample_dir).orderBy("start").collect()
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]
    assert [row.doc_id for row in rows] == sorted(row.doc_id for row in rows)

    def write_then_lose_executor(
        writer, location, original_write=DataFrameWriter.parquet
    ):
        original_write(writer, location)
        simulate_executor_loss(spark)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_then_lose_executor)
    assert corpus_pipeline.run(spark, sample_dir).orderBy("start").collect() == rows
