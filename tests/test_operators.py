"""Compare the generic operators with brute-force results, with rows spread across many partitions."""

from __future__ import annotations

import random
from itertools import accumulate, groupby

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc, lit, when

from tests.records import values
from vialtrace.operators import effects
from vialtrace.operators.components import with_component
from vialtrace.operators.quantiles import exact_quantiles
from vialtrace.operators.scoring import compute_ranking_metrics
from vialtrace.operators.series import Series, find_state_runs, with_row_number
from vialtrace.operators.trimming import trimmed_moments
from vialtrace.runtime import configured, create_small_df


@pytest.fixture
def many_slices(spark):
    settings = {
        "spark.sql.shuffle.partitions": "23",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, settings):
        yield


def _make_series() -> dict[str, list[int]]:
    rng = random.Random(5)
    return {
        "alternating": [step % 2 for step in range(100)],
        "constant": [1] * 150,
        "lone": [2],
        "mixed": [
            level
            for _ in range(25)
            for level in [rng.randint(0, 2)] * rng.choice([1, 2, 40])
        ],
    }


@pytest.fixture
def series_rows(spark):
    records = [
        {"key": key, "step": step, "level": level}
        for key, levels in _make_series().items()
        for step, level in enumerate(levels)
    ]
    random.Random(6).shuffle(records)
    return create_small_df(spark, records, "key string, step int, level int")


def test_state_runs_are_merged_across_partitions(many_slices, series_rows):
    runs_df = find_state_runs(
        series_rows, ["key"], ["step"], "level", {"start": (F.min, "step")}
    )
    expected = []
    for key, levels in _make_series().items():
        for level, run in groupby(enumerate(levels), key=lambda pair: pair[1]):
            steps = [step for step, _ in run]
            expected.append((key, steps[0], len(steps), level))
    actual = values(runs_df, "key", "run_order", "start", "length", "level")
    assert [(key, *rest) for key, _, *rest in actual] == expected


def test_running_aggregates_carry_across_partitions(many_slices, series_rows):
    series = (
        Series.of(series_rows, ["key"], ["step"])
        .running_sum("total", col("level"))
        .running_max(
            "last_two_at", when(col("level") == 2, col("total")), include_current=False
        )
    )
    expected = []
    for key, levels in _make_series().items():
        totals = list(accumulate(levels))
        for step, total in enumerate(totals):
            expected.append(
                (
                    key,
                    step,
                    total,
                    max(
                        (totals[n] for n in range(step) if levels[n] == 2), default=None
                    ),
                )
            )
    assert values(series.rows, "key", "step", "total", "last_two_at") == expected


def test_row_numbers_follow_mixed_sort_directions(many_slices, series_rows):
    ranked_df = with_row_number(
        series_rows, ["key"], [desc("level"), "step"], "position"
    )
    window_expr = "row_number() OVER (PARTITION BY key ORDER BY level DESC, step)"
    assert values(ranked_df, "key", "step", "position") == values(
        series_rows, "key", "step", window_expr
    )


@pytest.mark.parametrize("bin_width", [0.001, 1.0, 1e6])
def test_quantiles_are_exact_at_any_bin_width(spark, bin_width):
    rng = random.Random(7)
    groups = {
        "one": [4.0],
        "tied": [0.0] * 30 + [9.0],
        None: [rng.gauss(0, 5) for _ in range(200)],
    }
    records = [
        {"key": key, "x": x} for key, sample in groups.items() for x in [*sample, None]
    ]
    probabilities = {"least": 0.0, "median": 0.5, "high": 0.99, "most": 1.0}
    quantiles_df = exact_quantiles(
        create_small_df(spark, records, "key string, x double"),
        ["key"],
        "x",
        probabilities,
        bin_width,
    )
    assert {row.key: list(row[1:]) for row in quantiles_df.collect()} == {
        key: pytest.approx(list(np.quantile(sample, list(probabilities.values()))))
        for key, sample in groups.items()
    }


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    graphs = {
        "chain": [(node, node + 1) for node in range(1_000)],
        "star": [(5_000, 5_001 + leaf) for leaf in range(300)] * 2,
        "loop": [(9_000, 9_000)],
    }
    records = [
        {"shape": shape, "one": src, "other": dst}
        for shape in graphs
        for src, dst in graphs[shape]
    ]
    edges_df = create_small_df(spark, records, "shape string, one long, other long")
    by_component = with_component(edges_df, "one", "other", "component").groupBy(
        "component"
    )
    components_df = by_component.agg(
        collect_set("shape").alias("shapes"), F.count("*").alias("edges")
    )
    assert values(components_df, "shapes", "edges") == [
        (["chain"], 1_000),
        (["loop"], 1),
        (["star"], 600),
    ]


def test_trimming_iterates_to_convergence_and_keeps_boundary_values(spark):
    groups = {
        "cascade": [0.0, 1.0] * 20 + [10.0**power for power in range(1, 6)],
        "equal": [0.1] * 33,
        "lone": [7.0],
        "on the limit": [0.7] * 9 + [1.7],
    }
    records = [{"key": key, "x": x} for key, sample in groups.items() for x in sample]
    moments_df = trimmed_moments(
        create_small_df(spark, records, "key string, x double"), ["key"], "x", 3
    )
    assert values(
        moments_df,
        "key",
        "total",
        "dropped",
        "passes",
        "round(mean, 9)",
        "round(stddev, 9)",
    ) == [
        ("cascade", 45, 5, 5, 0.5, 0.5),
        ("equal", 33, 0, 0, 0.1, 0.0),
        ("lone", 1, 0, 0, 7.0, 0.0),
        ("on the limit", 10, 0, 0, 0.8, 0.3),
    ]


@pytest.mark.parametrize(
    "side", [6, 30], ids=["36 combinations", "over 500 combinations"]
)
def test_ridge_effects_match_dense_solution(spark, side):
    rng = random.Random(8)
    records = []
    for _ in range(1_500):
        a, b = rng.randrange(side), rng.randrange(side)
        c = max(rng.randint(-15, 30), a % 3)
        records.append(
            {
                "a": str(a),
                "b": str(b),
                "c": str(c),
                "y": 3 * a - b + c % 4 + rng.gauss(0, 1),
            }
        )
    assert len({(record["a"], record["b"]) for record in records}) > min(
        side * side - 1, 500
    )
    levels = sorted(
        {(factor, record[factor]) for record in records for factor in "abc"}
    )
    design = np.array(
        [[record[factor] == value for factor, value in levels] for record in records],
        float,
    )
    response = np.array([record["y"] for record in records])
    regularized_gram = design.T @ design + 10 * np.eye(len(levels))
    expected = np.linalg.solve(
        regularized_gram, design.T @ (response - response.mean())
    )

    df = create_small_df(spark, records, "a string, b string, c string, y double")
    actual = values(
        effects.fit_ridge_effects(df, "y", ["a", "b"], "c", 10.0, tolerance=1e-3), "*"
    )
    assert [row[:3] for row in actual] == [
        (*level, count) for level, count in zip(levels, design.sum(axis=0))
    ]
    assert [row[3] for row in actual] == pytest.approx(list(expected), abs=1e-3)


def test_auc_counts_ties_as_half(spark):
    cases = [(0.9, True), (0.5, True), (0.5, False), (0.1, False), (0.7, None)]
    df = create_small_df(
        spark,
        [{"score": s, "truth": t} for s, t in cases],
        "score double, truth boolean",
    )
    metrics_df = compute_ranking_metrics(df.withColumn("model", lit("only")), ["model"])
    assert values(metrics_df, "cases", "positive_rate", "auc") == [(4, 0.5, 0.875)]
