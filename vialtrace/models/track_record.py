"""Logistic regression on target-encoded categorical features.

For each categorical column (a *party*, such as carrier or patient), historical outcomes are counted per value.
Cardinality can be very high, so the counts are joined as a table rather than broadcast as a dictionary.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.regression import GeneralizedLinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    ln,
    zeroifnull,
)

from vialtrace.models import linear
from vialtrace.operators.joins import find_hot_keys, salted_join
from vialtrace.runtime import materialize
from vialtrace.warehouse.layout import Warehouse
from vialtrace.warehouse.table import Table

# Smoothing pseudo-count: each category starts with this many cases at the overall rate, which shrinks rare ones.
PRIOR_CASES = 10


def _log_odds(rate: Column) -> Column:
    return ln(rate / (1 - rate))


@dataclass(frozen=True)
class TargetEncodingModel:
    """A model definition. Its fitted state is stored under ``models/<name>`` in a warehouse.

    Attributes:
        parties: String columns to target-encode. Null and unseen values are encoded as 0.
        traits: Additional features, as SQL expressions with 0 as the neutral value.
    """

    name: str
    parties: Sequence[str]
    traits: Mapping[str, str]

    @property
    def features(self) -> list[str]:
        """The feature column names used by the regression."""
        return [*(f"{column}_record" for column in self.parties), *self.traits]

    def train(self, warehouse: Warehouse, train_df: DataFrame, label_col: str) -> None:
        """Fit the model to labelled rows and replace the stored model in a single commit."""
        extra_features = [expr(sql).alias(name) for name, sql in self.traits.items()]
        train_df = materialize(
            train_df.select(*self.parties, *extra_features, label_col)
        )
        overall_rate = train_df.agg(
            (count_if(label_col) + 0.5) / (count("*") + 1)
        ).first()[0]
        category_stats = materialize(
            train_df.unpivot([label_col], list(self.parties), "party", "value")
            .groupBy("party", "value")
            .agg(count("*").alias("cases"), count_if(label_col).alias("positives"))
        )
        encoded = self._with_records(
            train_df,
            category_stats,
            overall_rate,
            own_outcome=col(label_col).cast("int"),
        )
        regression_path = f"regressions/{uuid.uuid4().hex}"
        table = self._table(warehouse)
        linear.fit(encoded, self.features, col(label_col)).save(
            f"{table.path}/{regression_path}"
        )
        table.overwrite(
            category_stats, overall_rate=overall_rate, regression=regression_path
        )

    def score(
        self, warehouse: Warehouse, df: DataFrame, id_column: str, output_col: str
    ) -> DataFrame:
        """Return each row's id and the probability predicted by the stored model."""
        table = self._table(warehouse)
        extra_features = [expr(sql).alias(name) for name, sql in self.traits.items()]
        features_df = df.select(id_column, *self.parties, *extra_features)
        encoded = self._with_records(
            features_df, table.read(), table.marks["overall_rate"]
        )
        regression = GeneralizedLinearRegressionModel.load(
            f"{table.path}/{table.marks['regression']}"
        )
        return encoded.select(
            id_column, linear.prediction(regression, self.features).alias(output_col)
        )

    def _table(self, warehouse: Warehouse) -> Table:
        return Table(warehouse.spark, f"{warehouse.root}/models/{self.name}")

    def _with_records(
        self,
        df: DataFrame,
        category_stats: DataFrame,
        overall_rate: float,
        own_outcome: Column | None = None,
    ) -> DataFrame:
        """Encode each category as a log odds ratio to the overall rate, leave-one-out if ``own_outcome`` is given."""
        cases = col("cases")
        positives = col("positives")
        if own_outcome is not None:
            cases = cases - 1
            positives = positives - own_outcome
        smoothed_rate = (positives + PRIOR_CASES * overall_rate) / (cases + PRIOR_CASES)
        log_odds_ratio = _log_odds(smoothed_rate) - _log_odds(lit(overall_rate))
        hot_keys = find_hot_keys(
            df.select(explode(array(*self.parties)).alias("value")), ["value"]
        )
        for column in self.parties:
            stats = (
                category_stats.filter(col("party") == column)
                .drop("party")
                .withColumnRenamed("value", column)
            )
            joined = salted_join(df, stats, [column], "left", hot_keys)
            df = joined.select(*df.columns, log_odds_ratio.alias(f"{column}_record"))
        return df.withColumns(
            {name: zeroifnull(col(name).cast("double")) for name in self.features}
        )
