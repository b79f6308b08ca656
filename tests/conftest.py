from __future__ import annotations

import itertools
import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from vialtrace.runtime import build_session
from vialtrace.warehouse.layout import Warehouse
from vialtrace.warehouse.manifest import Manifest


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "vialtrace-tests",
        master="local[*]",
        config={
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the sample studies sf0.001, sf0.01 and sf0.1."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def written_plans(monkeypatch, capsys) -> list[str]:
    """Capture the physical plan of every warehouse table write, in order."""
    plans, original_write = [], Manifest.write_folders

    def capture_plan_and_write(manifest, rows, split_by):
        rows.explain("formatted")
        plans.append(capsys.readouterr().out)
        return original_write(manifest, rows, split_by)

    monkeypatch.setattr(Manifest, "write_folders", capture_plan_and_write)
    return plans


@pytest.fixture
def crash(monkeypatch):
    """Return a context manager that injects and expects a failure just before the nth commit across all tables."""

    @contextmanager
    def inject_failure(before_commit: int):
        commit_counter = itertools.count(1)
        original_commit = Manifest.commit

        def failing_commit(manifest, **entries):
            if next(commit_counter) >= before_commit:
                raise RuntimeError("staged crash")
            original_commit(manifest, **entries)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="staged crash"
        ):
            patch.setattr(Manifest, "commit", failing_commit)
            yield

    return inject_failure
