"""Declarative data-quality rules and the suites that group them.

Only :class:`NotNull` rejects nulls. All other rules accept them, so that a missing value is
reported once and an optional column can still be constrained.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from numbers import Real
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit


class Expectation(ABC):
    """Base class for row-level validation rules."""

    @property
    @abstractmethod
    def label(self) -> str:
        """The rule's name in reports and quarantine reasons."""

    @abstractmethod
    def fails(self) -> Column:
        """Return a condition that is true for rows that violate the rule, and false or null otherwise."""


@dataclass(frozen=True)
class NotNull(Expectation):
    """Require non-null values. Empty strings pass."""

    column: str

    @property
    def label(self) -> str:
        return f"expect_column_values_to_not_be_null({self.column})"

    def fails(self) -> Column:
        return isnull(self.column)


@dataclass(frozen=True)
class Unique(Expectation):
    """Require values to be unique within a batch. All rows that share a duplicate value fail."""

    column: str

    @property
    def label(self) -> str:
        return f"expect_column_values_to_be_unique({self.column})"

    @property
    def marker(self) -> str:
        """The name of the temporary column that the audit uses to flag duplicates."""
        return f"_repeated_{self.column}"

    def fails(self) -> Column:
        return col(self.marker)


@dataclass(frozen=True)
class InSet(Expectation):
    """Require an exact match with one of ``values``."""

    column: str
    values: Sequence[Any]

    @property
    def label(self) -> str:
        return f"expect_column_values_to_be_in_set({self.column})"

    def fails(self) -> Column:
        value = col(self.column)
        return value.isNotNull() & ~value.isin(*self.values)


@dataclass(frozen=True)
class Between(Expectation):
    """Require values within inclusive bounds, one of which may be omitted. NaN always fails."""

    column: str
    minimum: Any = None
    maximum: Any = None

    def __post_init__(self) -> None:
        if self.minimum is None and self.maximum is None:
            raise ValueError(f"Between({self.column!r}) needs at least one bound")

    @property
    def label(self) -> str:
        return f"expect_column_values_to_be_between({self.column})"

    def fails(self) -> Column:
        value = col(self.column)
        # Spark orders NaN above infinity, so even an infinite upper bound rejects it.
        is_unbounded_numeric = self.maximum is None and isinstance(self.minimum, Real)
        maximum = float("inf") if is_unbounded_numeric else self.maximum
        return (value < lit(self.minimum)) | (value > lit(maximum))


@dataclass(frozen=True)
class PairGreater(Expectation):
    """Require one column to be strictly greater than another."""

    greater: str
    lesser: str

    @property
    def label(self) -> str:
        return "expect_column_pair_values_a_to_be_greater_than_b"

    def fails(self) -> Column:
        return col(self.greater) <= col(self.lesser)


@dataclass(frozen=True)
class Suite:
    """The validation rules for one table.

    Attributes:
        id_column: The column that identifies a record. Failures are reported against it.
        rules: The rules, in the order in which failures are reported.
        derived: Columns computed only for validation, such as a summary of a nested column.
    """

    id_column: str
    rules: Sequence[Expectation]
    derived: Mapping[str, Callable[[], Column]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not self.rules:
            raise ValueError("A suite needs at least one rule")

    @property
    def labels(self) -> list[str]:
        """The rules' labels, in order."""
        return [rule.label for rule in self.rules]

    def with_derived(self, df: DataFrame) -> DataFrame:
        """Add any derived columns missing from ``df``. Once added, auditing no longer needs their source columns."""
        return df.withColumns(
            {
                name: build()
                for name, build in self.derived.items()
                if name not in df.columns
            }
        )
