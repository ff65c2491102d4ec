import os
from pathlib import Path

import pytest

from logtally.session import settings


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder of the tokenizer files", pytrace=False
        )
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture
def many_small_tasks(spark):
    """Split even tiny inputs into several partitions and Arrow batches so that groups span them."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    }
    with settings(spark, overrides):
        yield
