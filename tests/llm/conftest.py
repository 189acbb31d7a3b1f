from __future__ import annotations

import os

import pytest

from siftline.session import setting


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder that holds the tokenizer files",
            pytrace=False,
        )
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture
def small_batches(spark):
    """Use a small Arrow batch size, so that groups and shards span multiple batches."""
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "37"):
        yield
