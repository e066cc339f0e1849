"""Small documents, built by the tests, with the odd rows that real tables hold."""

from __future__ import annotations

import os

import pytest

os.environ["PYTHONPATH"] = os.pathsep.join([os.getcwd(), os.environ.get("PYTHONPATH", "")])
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score double, size int"


@pytest.fixture
def documents(spark, tmp_path):
    """Write texts as a documents table with clashing extra columns, and read it from its files."""
    def make(texts: list, ids: list | None = None):
        ids = list(range(len(texts))) if ids is None else ids
        rows = [(i, t, "en", f"src{n % 3}" if n % 5 else None, len(t or ""), 1.0, 2) for n, (i, t) in enumerate(zip(ids, texts, strict=True))]
        path = str(tmp_path / f"documents-{len(list(tmp_path.iterdir()))}")
        spark.createDataFrame(rows, SCHEMA).write.parquet(path)
        return spark.read.parquet(path)

    return make
