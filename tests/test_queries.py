"""Compare each built-in query with its reference SQL on sample, edge-case and empty datasets."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, nullcontext
from pathlib import Path

import pytest

from tests.comparing import assert_same_rows, run_duckdb_sql
from tests.studies import generate_edge_case_tables, write_study
from vialtrace.catalog import discover_queries
from vialtrace.operators import joins
from vialtrace.runtime import configured
from vialtrace.statements import has_statement, build_statement

QUERIES = discover_queries()
MAX_CONCURRENT_QUERIES = 6


@contextmanager
def as_if_large(spark):
    """Force small inputs through the large-data code paths: salted shuffle joins and multiple partitions.

    Also set a time zone with a half-hour offset and daylight saving, since results must not depend on it.
    """
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    with configured(spark, settings), pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
        patch.setattr(joins, "PROBE_FRACTION", 0.5)
        patch.setattr(joins, "HOT_KEY_ROWS", 4)
        yield


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def study(
    request, spark, data_root, tmp_path_factory
) -> tuple[str, Path, dict[str, Future]]:
    """Run the selected queries concurrently and return the dataset kind, data directory and result futures."""
    kind = request.param
    if kind == "sample":
        data_dir = data_root / "sf0.01"
    else:
        data_dir = write_study(
            tmp_path_factory.mktemp(kind),
            generate_edge_case_tables() if kind == "awkward" else {},
        )
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    query_names = {case["name"] for case in cases if case["study"] == kind}

    def run_query(name: str):
        return QUERIES[name](spark, str(data_dir)).toArrow()

    with as_if_large(spark) if kind == "awkward" else nullcontext():
        with ThreadPoolExecutor(MAX_CONCURRENT_QUERIES) as pool:
            return (
                kind,
                data_dir,
                {name: pool.submit(run_query, name) for name in sorted(query_names)},
            )


@pytest.mark.parametrize("name", [name for name in QUERIES if has_statement(name)])
def test_result_matches_reference_sql(study, name):
    kind, data_dir, futures = study
    expected = run_duckdb_sql(data_dir, build_statement(name))
    assert expected.num_rows > 0 or kind == "empty"
    assert_same_rows(futures[name].result(), expected)


@pytest.mark.parametrize("name", [name for name in QUERIES if not has_statement(name)])
def test_estimate_is_empty_iff_input_is_empty(study, name):
    kind, _, futures = study
    assert (futures[name].result().num_rows == 0) == (kind == "empty")
