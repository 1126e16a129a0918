"""Fixtures for the text operator tests."""

import os

import pytest

from pixelfold.runtime import bounded


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    """Simulate a large corpus: no broadcasts, no partition coalescing and small Arrow batches."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    }
    monkeypatch.setattr(bounded, "MAX_BROADCAST_BYTES", -1)
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture(scope="session")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
