"""Fixtures for the sample corpus."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample(test_data) -> str:
    return str(test_data / "sf0.001")


@pytest.fixture(scope="session")
def sample_texts(sample) -> dict[int, str]:
    """Return the sample texts keyed by document ID, in ascending ID order."""
    columns = pq.read_table(f"{sample}/documents.parquet").sort_by("doc_id").to_pydict()
    return dict(zip(columns["doc_id"], columns["text"]))
