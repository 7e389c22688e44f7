"""Small corpus fixtures for testing the corpus operators."""

from collections.abc import Callable

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame


@pytest.fixture(scope="session")
def corpus(table) -> Callable[..., DataFrame]:
    """Return a factory that creates a documents DataFrame from texts, with sequential ids starting at 0."""
    return lambda texts: table("doc_id bigint, text string", enumerate(texts))


@pytest.fixture(scope="session")
def documents(medium_tables) -> list[dict]:
    return (
        pq.read_table(f"{medium_tables}/documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    )
