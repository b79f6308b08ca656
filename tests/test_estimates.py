"""Validate approximate aggregations against exact results, and models against held-out labels."""

from __future__ import annotations

import random
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, lit

from tests.comparing import assert_same_rows, run_duckdb_sql
from tests.records import make_df, make_temperature_log, shipment, values
from tests.studies import generate_edge_case_tables, write_study
from vialtrace.anomalies import ENROLLMENT_RISK
from vialtrace.feeds import DOSING_EVENTS, FEEDS, SHIPMENTS, SITES
from vialtrace.models import (
    data_defects,
    early_warning,
    linear,
    site_risk,
    thermal_profiles,
)
from vialtrace.models import queries as models
from vialtrace.models.enrollment_forecast import forecast_enrollment
from vialtrace.operators.detectors import judge_shipments
from vialtrace.plans.dosing.queries import approx_distinct_patients
from vialtrace.plans.logistics.queries import delay_attribution
from vialtrace.plans.temperature.queries import approx_temperature_quantiles
from vialtrace.statements import build_statement
from vialtrace.study import Study

CUTOFF = date(2025, 10, 1)
YEAR_END = date(2025, 12, 31)


@pytest.fixture(scope="module", params=["sample", "awkward"])
def study(request, spark, data_root, tmp_path_factory) -> Study:
    if request.param == "sample":
        return Study(spark, str(data_root / "sf0.1"))
    return Study(
        spark,
        str(
            write_study(
                tmp_path_factory.mktemp("estimates"), generate_edge_case_tables(seed=3)
            )
        ),
    )


@pytest.fixture
def has_patterns(request) -> bool:
    """Whether the study has a learnable signal. The edge-case study's labels and values are random, so it has none."""
    return request.node.callspec.params["study"] == "sample"


@pytest.fixture(scope="module")
def small_study(spark, data_root) -> Study:
    return Study(spark, str(data_root / "sf0.01"))


def result(query, study: Study) -> pd.DataFrame:
    return query(study.spark, study.data_dir).toArrow().to_pandas()


def stated(name: str, study: Study) -> pd.DataFrame:
    return run_duckdb_sql(study.data_dir, build_statement(name)).to_pandas()


def labels(feed, study: Study) -> pd.DataFrame:
    return run_duckdb_sql(
        study.data_dir, f"SELECT * FROM {feed.label_table}"
    ).to_pandas()


def auc(scores: pd.Series, y_true: pd.Series) -> float:
    num_positives = y_true.sum()
    return (
        (scores.rank()[y_true].sum() - num_positives * (num_positives + 1) / 2)
        / num_positives
        / (~y_true).sum()
    )


def assert_prediction_quality(
    scores: pd.DataFrame,
    score_col: str,
    feed,
    study: Study,
    min_auc: float,
    max_bias: float,
):
    labeled = scores.merge(labels(feed, study))
    assert auc(labeled[score_col], labeled[feed.anomaly_label]) >= min_auc
    assert labeled[score_col].mean() == pytest.approx(
        labeled[feed.anomaly_label].mean(), abs=max_bias
    )


def test_temperature_quantile_rank_error_is_within_a_tenth_of_a_percent(study):
    group_cols = ["carrier", "min_c", "max_c"]
    shipments = stated("silver_shipments", study)[["shipment_id", *group_cols]]
    readings = stated("reading_excursions", study).merge(shipments)
    estimates = result(approx_temperature_quantiles, study).set_index(group_cols)
    assert len(estimates) == readings.groupby(group_cols).ngroups
    for key, temperatures in readings.groupby(group_cols).temp_c:
        count = len(temperatures)
        assert estimates.readings[key] == count
        for column, quantile in {"p01_c": 0.01, "p50_c": 0.5, "p99_c": 0.99}.items():
            assert (temperatures < estimates[column][key]).sum() <= (
                quantile + 0.001
            ) * count + 1
            assert (temperatures <= estimates[column][key]).sum() >= (
                quantile - 0.001
            ) * count - 1


def test_approx_distinct_patients_is_within_five_percent(study):
    exact = run_duckdb_sql(
        study.data_dir,
        f"""SELECT trial_id, date_trunc('month', actual_date)::DATE AS dose_month, count(*) AS doses,
                   count(DISTINCT patient_id) AS true_patients,
                   count(DISTINCT patient_id) FILTER (is_deviation) AS true_deviating_patients
            FROM ({build_statement("dose_verdicts")}) WHERE is_current GROUP BY ROLLUP (trial_id, dose_month)""",
    ).to_pandas()
    estimates = result(approx_distinct_patients, study)
    joined = estimates.merge(exact)
    assert len(joined) == len(exact) == len(estimates)
    for column in ("patients", "deviating_patients"):
        exact_counts = joined[f"true_{column}"]
        assert (
            (joined[column] - exact_counts).abs() <= np.maximum(0.05 * exact_counts, 2)
        ).all()
        assert ((joined[column] == 0) == (exact_counts == 0)).all()


def test_delay_effects_minimize_ridge_loss(study):
    shipments = stated("silver_shipments", study)
    effects = result(delay_attribution, study)
    effects_by_factor = {
        factor: group.set_index("factor_value")
        for factor, group in effects.groupby("factor")
    }
    assert np.allclose(effects.overall_mean_hours, shipments.delay_hours.mean())
    total_effect = sum(
        shipments[factor].map(group.effect_hours)
        for factor, group in effects_by_factor.items()
    )
    residuals = shipments.delay_hours - shipments.delay_hours.mean() - total_effect
    for factor in ("carrier", "origin_site", "destination_site"):
        gradient = (
            residuals.groupby(shipments[factor]).sum()
            - 10 * effects_by_factor[factor].effect_hours
        )
        assert (gradient.abs() < 1e-6).all()
        assert (
            effects_by_factor[factor].shipments.to_dict()
            == shipments[factor].value_counts().to_dict()
        )


def test_breach_risk_model_on_held_out_quarter(study, has_patterns):
    scores = result(models.breach_risk_model, study)
    shipments = stated("silver_shipments", study)
    holdout = shipments[shipments.ship_timestamp.dt.date >= CUTOFF]
    assert sorted(scores.shipment_id) == sorted(holdout.shipment_id)
    assert scores.breach_probability.between(0, 1).all()
    if has_patterns:
        assert_prediction_quality(
            scores, "breach_probability", SHIPMENTS, study, min_auc=0.70, max_bias=0.04
        )


def test_dose_deviation_model_on_held_out_quarter(study, has_patterns):
    scores = result(models.dose_deviation_model, study)
    doses = stated("silver_dosing_events", study)
    assert sorted(scores.event_id) == sorted(
        doses.event_id[doses.scheduled_date >= CUTOFF]
    )
    assert scores.deviation_probability.between(0, 1).all()
    if has_patterns:
        assert_prediction_quality(
            scores,
            "deviation_probability",
            DOSING_EVENTS,
            study,
            min_auc=0.60,
            max_bias=0.05,
        )


def test_dose_deviation_model_has_no_target_leakage(warehouse, small_study):
    doses_df = small_study.current(DOSING_EVENTS)
    labels_df = small_study.labels(DOSING_EVENTS)
    baseline_df = early_warning.predict_deviations(
        warehouse, doses_df, labels_df, CUTOFF
    )
    assert values(warehouse.gold("dose_deviation_quality").read(), "auc > 0.6") == [
        True
    ]

    train_labels_df = labels_df.join(
        doses_df.filter(col("scheduled_date") < lit(CUTOFF)), "event_id", "left_semi"
    )
    planned_df = doses_df.drop("actual_date", "protocol_deviation_flag", "batch_date")
    assert_same_rows(
        early_warning.predict_deviations(
            warehouse, planned_df, train_labels_df, CUTOFF
        ),
        baseline_df,
    )


def assert_report_matches_scores(
    report_df, scores: pd.Series, y_true: pd.Series
) -> None:
    """Assert that a model's stored quality metrics match those recomputed from its scores."""
    (metrics,) = values(report_df, "cases", "positives", "mean_score", "auc")
    assert metrics == pytest.approx(
        (len(y_true), y_true.sum(), scores.mean(), auc(scores.round(4), y_true))
    )


def test_breach_risk_model_uses_held_out_outcomes_only_for_evaluation(
    warehouse, small_study
):
    shipments_df = small_study.current(SHIPMENTS)
    labels_df = small_study.labels(SHIPMENTS)
    baseline_df = early_warning.predict_breaches(
        warehouse, shipments_df, labels_df, CUTOFF
    )
    labeled = baseline_df.toArrow().to_pandas().merge(labels(SHIPMENTS, small_study))
    assert_report_matches_scores(
        warehouse.gold("breach_risk_quality").read(),
        labeled.breach_probability,
        labeled.cold_chain_breach,
    )

    train_labels_df = labels_df.join(baseline_df, "shipment_id", "left_anti")
    at_dispatch_df = shipments_df.drop(
        "temperature_log",
        "actual_arrival",
        "delay_hours",
        "reading_count",
        "batch_date",
    )
    assert_same_rows(
        early_warning.predict_breaches(
            warehouse, at_dispatch_df, train_labels_df, CUTOFF
        ),
        baseline_df,
    )


def test_site_risk_report_compares_model_with_pace_rule(warehouse, small_study):
    inputs = (
        small_study.published(SITES),
        small_study.verdicts(ENROLLMENT_RISK),
        small_study.labels(SITES),
    )
    labeled = (
        site_risk.score_sites(warehouse, *inputs)
        .toArrow()
        .to_pandas()
        .merge(labels(SITES, small_study))
    )
    report_df = warehouse.gold("site_risk_quality").read()
    rule_scored = labeled.dropna(subset="rule_status")
    assert_report_matches_scores(
        report_df.filter("scorer = 'model'"),
        labeled.at_risk_probability,
        labeled.at_risk,
    )
    rule_predictions = rule_scored.rule_status.isin(["AT_RISK", "MISSED"]).astype(float)
    assert_report_matches_scores(
        report_df.filter("scorer = 'pace_rule'"), rule_predictions, rule_scored.at_risk
    )


def test_data_defect_report_compares_model_with_audit(warehouse, small_study):
    inputs = {SITES: small_study.delivered(SITES)}, {SITES: small_study.labels(SITES)}
    scores = data_defects.score_records(warehouse, *inputs).toArrow().to_pandas()
    labeled = scores.merge(
        labels(SITES, small_study), left_on="record_id", right_on="site_id"
    )
    report_df = warehouse.gold("data_defect_quality").read()
    assert_report_matches_scores(
        report_df.filter("scorer = 'model'"),
        labeled.defect_probability,
        labeled.data_defect,
    )
    assert_report_matches_scores(
        report_df.filter("scorer = 'audit'"),
        labeled.was_quarantined.astype(float),
        labeled.data_defect,
    )


def test_forecast_report_normalizes_both_errors_by_enrollment_target(
    warehouse, small_study
):
    reports = small_study.published(SITES)
    forecasts = (
        forecast_enrollment(warehouse, reports, date(2025, 9, 30), YEAR_END)
        .toArrow()
        .to_pandas()
    )
    reports = reports.toArrow().to_pandas()
    targets = reports.rename(columns={"batch_date": "report_date"})[
        ["site_id", "report_date", "enrollment_target"]
    ]
    actuals = reports[reports.batch_date == YEAR_END][
        ["site_id", "enrollment_actual"]
    ].dropna()
    joined = forecasts.merge(targets).merge(actuals)
    abs_errors = (
        joined[["linear_forecast", "forecast"]]
        .sub(joined.enrollment_actual, axis=0)
        .abs()
    )
    (metrics,) = values(warehouse.gold("enrollment_forecast_quality").read(), "*")
    assert metrics == pytest.approx(
        (len(joined), *abs_errors.div(joined.enrollment_target, axis=0).mean())
    )


def test_site_risk_model_on_held_out_sites(study, has_patterns):
    scores = result(models.site_risk_model, study)
    verdicts = stated("gold_enrollment_risk", study)
    assert dict(zip(scores.site_id, scores.rule_status)) == dict(
        zip(verdicts.site_id, verdicts.status)
    )
    assert (
        len(scores) == len(verdicts) and scores.at_risk_probability.between(0, 1).all()
    )
    if has_patterns:
        assert_prediction_quality(
            scores, "at_risk_probability", SITES, study, min_auc=0.88, max_bias=0.04
        )


def test_out_of_fold_score_is_independent_of_own_label(spark):
    df = spark.range(30).selectExpr("id", "id / 30 AS feature")

    def predict_scores(label_expr: str) -> dict[int, float]:
        return dict(
            values(
                linear.predict_out_of_fold(
                    df, "id", ["feature"], expr(label_expr), "p"
                ),
                "id",
                "p",
            )
        )

    before = predict_scores("id % 4 = 0 OR id > 20")
    after = predict_scores("id % 4 = 0 OR id > 20 OR id = 7")
    assert after[7] == pytest.approx(before[7])
    assert after != pytest.approx(before)


def test_data_defect_model_on_held_out_records(study, has_patterns):
    scores = result(models.data_defect_model, study)
    is_published = (
        stated("audited_records", study)
        .groupby(["feed", "record_id"])
        .is_published.all()
    )
    assert (
        len(scores) == len(is_published)
        and scores.defect_probability.between(0, 1).all()
    )
    assert (
        scores.set_index(["feed", "record_id"]).was_quarantined.to_dict()
        == (~is_published).to_dict()
    )
    for feed in FEEDS if has_patterns else ():
        feed_labels = labels(feed, study).rename(columns={feed.id_column: "record_id"})
        labeled = scores[scores.feed == feed.name].merge(feed_labels)
        audit_auc = auc(labeled.was_quarantined, labeled.data_defect)
        assert auc(labeled.defect_probability, labeled.data_defect) > max(
            0.85, audit_auc
        )
        assert labeled.defect_probability.mean() == pytest.approx(
            labeled.data_defect.mean(), rel=0.05
        )


def test_forecast_outperforms_linear_baseline(study, has_patterns):
    forecasts = result(models.enrollment_forecast, study)
    reports = (
        stated("publish_sites", study)
        .query("failure_reason.isna()")
        .drop(columns="failure_reason")
    )
    past_reports = reports[reports.batch_date < CUTOFF].dropna()
    latest_reports = past_reports.sort_values("batch_date").groupby("site_id").tail(1)
    joined = forecasts.merge(latest_reports, on="site_id").set_index("site_id")
    assert len(joined) == len(forecasts) == len(latest_reports)
    assert (joined.report_date == joined.batch_date).all() and (
        joined.last_actual == joined.enrollment_actual
    ).all()
    assert (joined.forecast >= joined.last_actual).all() and np.isfinite(
        joined.forecast
    ).all()

    report_dates = pd.to_datetime(joined.report_date)
    days_open = (report_dates - pd.to_datetime(joined.enrollment_start_date)).dt.days
    days_ahead = (pd.Timestamp(YEAR_END) - report_dates).dt.days
    pace = (joined.last_actual / days_open).where(days_open > 0, 0)
    assert np.allclose(joined.linear_forecast, joined.last_actual + pace * days_ahead)

    if has_patterns:
        actuals = (
            reports[reports.batch_date == YEAR_END]
            .set_index("site_id")
            .enrollment_actual
        )
        errors = (
            joined[["forecast", "linear_forecast"]]
            .sub(actuals, axis=0)
            .div(joined.enrollment_target, axis=0)
        )
        assert errors.forecast.abs().mean() < 0.75 * errors.linear_forecast.abs().mean()


def test_reports_after_cutoff_do_not_leak_into_forecast(warehouse, small_study):
    reports_df = small_study.published(SITES)
    cutoff = date(2025, 9, 30)
    past_reports_df = reports_df.filter(col("batch_date") <= lit(cutoff))
    assert_same_rows(
        forecast_enrollment(warehouse, past_reports_df, cutoff, YEAR_END),
        forecast_enrollment(warehouse, reports_df, cutoff, YEAR_END),
    )


def test_thermal_profiles_match_reference_and_clusters_are_compact(study, has_patterns):
    clustered = (
        result(models.thermal_profile_clusters, study)
        .set_index("shipment_id")
        .sort_index()
    )
    ranges = stated("silver_shipments", study).query("min_c < max_c")[
        ["shipment_id", "min_c", "max_c"]
    ]
    readings = stated("reading_excursions", study).merge(ranges)
    scaled = readings.eval("(temp_c - min_c) / (max_c - min_c)").groupby(
        readings.shipment_id
    )
    expected = pd.concat(
        [scaled.mean(), scaled.std(ddof=0), scaled.min(), scaled.max()], axis=1
    )
    points = clustered[thermal_profiles.PROFILE_FEATURES]
    expected = expected[scaled.size() > 1]
    assert list(points.index) == list(expected.index) and np.allclose(points, expected)

    centroids = points.groupby(clustered.cluster_id).mean()
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == list(range(6))
    assert (squared_distances.argmin(axis=1) == clustered.cluster_id).mean() >= 0.97
    if has_patterns:
        assert (
            squared_distances[range(len(points)), clustered.cluster_id].mean()
            <= 0.4 * points.var(ddof=0).sum()
        )


def test_clustering_converges_and_stores_centroids(spark, warehouse):
    profile_expr = "named_struct('mean_level', double(id), 'spread', 0D, 'lowest', 0D, 'highest', id / 2) AS profile"
    profiles_df = spark.range(0, 300, 1, 1).selectExpr(
        "string(id) AS shipment_id", profile_expr
    )
    clustered = (
        thermal_profiles.cluster_profiles(warehouse, profiles_df).toArrow().to_pandas()
    )
    centroids = (
        warehouse.gold("thermal_clusters")
        .read()
        .toArrow()
        .to_pandas()
        .set_index("cluster_id")
        .sort_index()
    )
    members = clustered.groupby("cluster_id")[thermal_profiles.PROFILE_FEATURES]
    assert list(centroids.shipments) == list(members.size())
    assert np.allclose(centroids[thermal_profiles.PROFILE_FEATURES], members.mean())
    # Evenly spaced points are the slowest to converge. Another iteration must not reassign any of them.
    distances = np.abs(
        clustered.mean_level.to_numpy()[:, None] - centroids.mean_level.to_numpy()
    )
    assert (distances[range(300), clustered.cluster_id] == distances.min(axis=1)).all()


def test_anomaly_scores_rank_all_non_breach_logs_and_detect_stuck_sensors(
    study, has_patterns
):
    scores = result(models.unusual_log_scores, study)
    shipments = stated("silver_shipments", study).merge(
        stated("gold_cold_chain", study)
    )
    assert sorted(scores.shipment_id) == sorted(
        shipments.shipment_id[shipments.is_breach.ne(True)]
    )
    assert np.isfinite(scores.unusual_score).all()
    ordered = scores.sort_values(
        ["unusual_score", "shipment_id"], ascending=[False, True]
    )
    assert (
        ordered.groupby(["min_c", "max_c"], dropna=False).cumcount() + 1
        == ordered.peer_rank
    ).all()
    if has_patterns:
        assert (
            auc(
                scores.unusual_score,
                scores.shipment_id.isin(stated("stuck_sensors", study).shipment_id),
            )
            > 0.9
        )
        logger_labels = run_duckdb_sql(
            study.data_dir, "SELECT * FROM logger_labels"
        ).to_pandas()
        labeled = scores.merge(shipments[["shipment_id", "batch_date"]]).merge(
            logger_labels
        )
        assert auc(labeled.unusual_score, labeled.failure != "none") > 0.7


def test_anomalous_in_range_logs_rank_first(spark):
    rng = random.Random(9)
    curves = {
        f"ordinary-{i}": [rng.gauss(5, 0.2) for _ in range(40)] for i in range(100)
    }
    curves |= {
        f"died after {num_readings}": curves["ordinary-1"][:num_readings]
        for num_readings in (0, 1, 3, 7)
    }
    curves["creeping"] = [2.5 + step / 8 + rng.gauss(0, 0.1) for step in range(40)]
    curves["frozen"] = curves["ordinary-0"][:10] + [5.0] * 30
    curves["jittery"] = [3.5, 6.5] * 20
    curves["breached"] = [20.0] * 40
    records = [
        shipment(
            shipment_id=name,
            temperature_log=make_temperature_log(*zip(range(0, 10_000, 45), curve)),
        )
        for name, curve in curves.items()
    ]
    verdicts_df = judge_shipments(
        SHIPMENTS.enrich(make_df(spark, SHIPMENTS.schema, records))
    )
    ranked_df = thermal_profiles.rank_anomalous_logs(
        thermal_profiles.with_shape_features(verdicts_df)
    )
    assert values(ranked_df, "peer_rank") == list(range(1, 108))
    assert values(
        ranked_df.filter("peer_rank <= 7"), "shipment_id", "leading_trait"
    ) == [
        ("creeping", "drift"),
        *[(f"died after {num_readings}", "length") for num_readings in (0, 1, 3, 7)],
        ("frozen", "repetition"),
        ("jittery", "roughness"),
    ]
