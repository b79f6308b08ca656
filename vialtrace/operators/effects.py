"""Ridge regression on categorical factors, with one additive effect per factor level.

Factor cardinality is unbounded, so the effects are stored in DataFrames and only dot products are collected to
the driver. Given the effects of the *coarse* factors, each effect of the *fine* factor is a shrunken mean of the
residuals. Substituting that into the normal equations gives a system in the coarse effects alone (the Schur
complement), which is solved with a matrix-free conjugate gradient method.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, lit, struct

from vialtrace.operators.joins import find_hot_keys, salted_join
from vialtrace.operators.unions import union_all
from vialtrace.runtime import materialize


def fit_ridge_effects(
    df: DataFrame,
    response: str,
    coarse_factors: Sequence[str],
    fine_factor: str,
    penalty: float,
    tolerance: float = 1e-8,
) -> DataFrame:
    """Model ``response`` as its overall mean plus one effect per factor.

    The effects minimize the sum of squared errors plus ``penalty`` times the sum of squared effects.

    Args:
        coarse_factors: Non-null string columns.
        fine_factor: Another non-null string column. The solver is fastest if it has the highest cardinality.
        tolerance: Maximum absolute error of any effect, ignoring floating-point rounding.

    Returns:
        ``factor``, ``factor_value``, ``rows``, ``effect`` and ``overall_mean``.
    """
    cells = materialize(
        df.groupBy(*coarse_factors, fine_factor).agg(
            count("*").alias("rows"), F.sum(response).alias("sum")
        )
    )
    mean = cells.agg(F.sum("sum") / F.sum("rows")).first()[0] or 0.0
    cells = cells.select(
        array(*map(_factor_level, coarse_factors)).alias("combination"),
        array(_factor_level(fine_factor)).alias("group"),
        "rows",
        (col("sum") - col("rows") * mean).alias("excess"),
    )
    coarse_level = explode("combination").alias("level")
    combinations = cells.groupBy("combination").agg(*_sum_columns("rows", "excess"))
    fine_levels = (
        cells.groupBy("group")
        .agg(*_sum_columns("rows", "excess"))
        .withColumn("weight", col("rows") + penalty)
    )
    cross_counts = (
        cells.select("*", coarse_level)
        .groupBy("group", "level")
        .agg(F.sum("rows").alias("share"))
    )

    # Each coarse combination adds a rank-one matrix to the system, and each fine level subtracts one.
    coarse_terms = combinations.select("*", coarse_level).selectExpr(
        "combination AS group",
        "level",
        "1L AS share",
        "double(rows) AS gain",
        "excess AS target",
        "rows",
    )
    fine_terms = salted_join(cross_counts, fine_levels, ["group"]).selectExpr(
        "group",
        "level",
        "share",
        "-1 / weight AS gain",
        "-share * excess / weight AS target",
    )
    system = _LinearSystem(materialize(union_all([coarse_terms, fine_terms])), penalty)
    coarse_effects = system.solve(tolerance)

    fine_effects = fine_levels.join(
        system.group_sums(coarse_effects, "effect"), "group"
    ).selectExpr("group[0] AS level", "rows", "(excess - total) / weight AS effect")
    return coarse_effects.unionByName(fine_effects).select(
        "level.*", "rows", "effect", lit(mean).alias("overall_mean")
    )


def _factor_level(factor: str) -> Column:
    return struct(lit(factor).alias("factor"), col(factor).alias("factor_value"))


def _sum_columns(*columns: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in columns]


class _LinearSystem:
    """A linear system with matrix ``penalty * I`` plus a rank-one term ``gain * share * share'`` per group."""

    def __init__(self, terms: DataFrame, penalty: float) -> None:
        self._terms, self._penalty = terms, penalty
        self._hot = {key: find_hot_keys(terms, [key]) for key in ("level", "group")}

    def group_sums(self, levels: DataFrame, value_column: str) -> DataFrame:
        """Sum ``value_column`` over each group's levels, weighted by ``share``, as ``total``."""
        joined = self._joined(levels.select("level", value_column), "level")
        return joined.groupBy("group").agg(
            F.sum(col("share") * col(value_column)).alias("total")
        )

    def solve(self, tolerance: float) -> DataFrame:
        """Return each level's ``rows`` and ``effect``, using conjugate gradients with a diagonal preconditioner.

        All eigenvalues are at least the penalty, so the residual norm divided by the penalty bounds every effect's error.
        """
        state = self._terms.groupBy("level").agg(*_sum_columns("rows", "target"))
        state = materialize(
            state.selectExpr(
                "level", "rows", "0D AS effect", "target AS residual", "0D AS direction"
            )
        )
        residual = col("residual")
        direction = col("direction")
        scaled_residual = residual / (col("rows") + self._penalty)
        previous_rho = float("inf")
        while True:
            rho, squared_norm = state.agg(
                F.sum(residual * scaled_residual), F.sum(residual * residual)
            ).first()
            if not (squared_norm or 0) ** 0.5 > tolerance * self._penalty:
                return state.select("level", "rows", "effect")
            state = self._with_image(
                state.withColumn(
                    "direction", scaled_residual + direction * (rho / previous_rho)
                )
            )
            step_size = rho / state.agg(expr("sum(direction * image)")).first()[0]
            updates = {
                "effect": col("effect") + direction * step_size,
                "residual": residual - col("image") * step_size,
            }
            state = state.withColumns(updates).drop("image")
            previous_rho = rho

    def _with_image(self, state: DataFrame) -> DataFrame:
        """Add ``image``, the product of the system matrix and the search direction."""
        terms_with_totals = self._joined(self.group_sums(state, "direction"), "group")
        products = terms_with_totals.groupBy("level").agg(
            expr("sum(share * gain * total) AS image")
        )
        penalized_product = col("image") + col("direction") * self._penalty
        return materialize(
            state.join(products, "level").withColumn("image", penalized_product)
        )

    def _joined(self, other: DataFrame, join_key: str) -> DataFrame:
        return salted_join(self._terms, other, [join_key], hot=self._hot[join_key])
