from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import Doc
from tests.support import collect_sorted_rows


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def sample_docs(sample_dir) -> list[Doc]:
    return collect_sorted_rows(
        pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
    )
