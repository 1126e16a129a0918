"""Tests that per-task input size during fitting stays bounded as the sample grows."""

import pytest
from pyspark import AccumulatorParam, TaskContext

from pixelfold.functions.matrices import to_matrix
from pixelfold.operators import moments
from pixelfold.operators.pca_reports import sample_size_sweep
from pixelfold.plans.reduction import reduce_features
from pixelfold.runtime import frames, partitioning
from pixelfold.runtime.scratch import materialize_to_parquet

ROWS, DIM, LABELS = 24_000, 16, 2400


@pytest.fixture
def features(spark):
    """Return highly compressible vectors that are much smaller on disk than in memory."""
    vector_expr = (
        f"transform(sequence(1, {DIM}), i -> float(id % 3 * i % 2)) AS features"
    )
    df = spark.range(0, ROWS, 1, 2).selectExpr(
        "id AS path", f"id % {LABELS} AS label", vector_expr
    )
    return materialize_to_parquet(df, "test")


@pytest.fixture
def task_rows(spark, monkeypatch):
    """Count the vectors aggregated by each task, using two task slots and KB-scale size limits."""

    class TaskCountsParam(AccumulatorParam):
        def zero(self, value):
            return {}

        def addInPlace(self, acc, other):
            return acc | {
                task: acc.get(task, 0) + count for task, count in other.items()
            }

    def to_matrix_spy(vectors):
        context = TaskContext.get()
        row_counts.add({(context.stageId(), context.partitionId()): len(vectors)})
        return to_matrix(vectors)

    row_counts = spark.sparkContext.accumulator({}, TaskCountsParam())
    monkeypatch.setattr(moments, "to_matrix", to_matrix_spy)
    monkeypatch.setattr(moments, "TASK_BYTES", 256 << 10, raising=False)
    monkeypatch.setattr(frames, "CACHED_PIECE_BYTES", 32 << 10, raising=False)
    monkeypatch.setattr(partitioning, "task_slots", lambda _: 2)
    return row_counts


def test_sweep_splits_large_sample_into_more_tasks_than_cores(features, task_rows):
    (row,) = sample_size_sweep(features, [ROWS // LABELS], 2, DIM).collect()
    last_stage = max(task_rows.value)[0]
    row_counts = [
        count for (stage, _), count in task_rows.value.items() if stage == last_stage
    ]
    assert row.fitted == sum(row_counts) == ROWS and max(row_counts) < ROWS / 5


def test_reduce_features_splits_large_sample_into_more_tasks_than_cores(
    features, task_rows, tmp_path
):
    reduce_features(features, str(tmp_path / "scores"), ROWS // LABELS, 2, DIM)
    assert (
        sum(task_rows.value.values()) == ROWS
        and max(task_rows.value.values()) < ROWS / 5
    )
