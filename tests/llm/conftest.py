"""Fixtures for the corpus operators."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_texts(sample_dir):
    """Return the sample texts keyed by document ID."""
    table = pq.read_table(os.path.join(sample_dir, "documents.parquet"))
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
