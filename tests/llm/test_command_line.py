"""Tests for running a corpus query by name from the CLI."""

from __future__ import annotations

import pytest

from tests.llm.texts import documents
from tests.records import values
from vialtrace.llm.__main__ import main


def test_writes_query_result_and_rejects_unknown_query(spark, tmp_path):
    documents(spark, ["a b", None]).write.parquet(f"{tmp_path}/documents.parquet")
    path_args = ["--corpus", str(tmp_path), "--output", f"{tmp_path}/result"]
    main(["token_digests", *path_args])
    assert values(spark.read.parquet(f"{tmp_path}/result"), "doc_id", "n_tokens") == [
        (0, 2),
        (1, 0),
    ]
    with pytest.raises(SystemExit):
        main(["materialize", *path_args])
