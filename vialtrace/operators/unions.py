"""Union the results of several feeds or detectors into one report."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_tagged(tag_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Like :func:`union_all`, but prepend ``tag_column`` with the name of each row's source DataFrame."""
    return union_all(
        df.select(lit(name).alias(tag_column), "*") for name, df in dfs.items()
    )
