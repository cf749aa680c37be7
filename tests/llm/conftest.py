"""Shared fixtures for the corpus tests."""

import os
from collections.abc import Callable

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from clickloom.llm.queries import TOKENIZER_FILE


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="session")
def sample_texts(small_dir: str) -> dict[int, str]:
    rows = pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] for row in rows}


@pytest.fixture
def stored(tmp_path) -> Callable[..., str]:
    """Provide a function that writes corpus tables as Parquet and returns their directory."""

    def write_corpus(documents: DataFrame, **extra_tables: DataFrame) -> str:
        for name, table in {"documents": documents, **extra_tables}.items():
            pq.write_table(table.toArrow(), tmp_path / f"{name}.parquet")
        return str(tmp_path)

    return write_corpus
