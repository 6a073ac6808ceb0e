"""Tests for ML models: brute-force reference checks, holdout performance and data leakage."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from statistics import fmean

import numpy as np
import pytest

from seatwise import Settings, Warehouse
from seatwise.learning import accounts, queries
from seatwise.learning.anomalies import detect_credit_anomalies, score_weekly_usage
from seatwise.learning.lifetime_value import compute_plan_lifetime_values
from seatwise.learning.propensity import ModelSpec, PropensityModel
from seatwise.learning.segments import (
    FEATURES,
    assign_segments,
    fit_centroids,
    build_usage_profiles,
)
from seatwise.sources.schemas import EXTRACTS
from seatwise.sources.tables import Table
from tests.comparison import assert_same_rows, open_database, query_rows
from tests.rows import (
    collect_by_key,
    make_conversion,
    customer,
    event,
    make_trial,
    use,
    make_warehouse,
    write_sources,
)

PAYING_AT_CUTOFF_SQL = """
    FROM month_end_levels paying WHERE month_end = DATE '2025-12-31' AND new_mrr > 0 AND company_id IS NOT NULL
"""
NEXT_HALF_YEAR_CHANGES_SQL = """
    FROM int_mrr_change_events change
    WHERE change.company_id = paying.company_id
      AND change.effective_date BETWEEN DATE '2026-01-01' AND DATE '2026-06-30'
"""

# Job name -> (output directory, calibration tolerance, SQL returning each company's ID, label and baseline score).
PROPENSITY_MODEL_CASES = {
    "trial_conversion_model": (
        "trial_conversion",
        0.1,
        """
        SELECT company_id, ever_converted, trial_usage_events
        FROM rpt_trial_activation JOIN int_trial_periods USING (company_id)
        WHERE trial_end_date BETWEEN DATE '2025-07-01' AND DATE '2026-06-30'
        """,
    ),
    "churn_risk_model": (
        "churn_risk",
        0.05,
        f"""
        SELECT company_id, EXISTS ({NEXT_HALF_YEAR_CHANGES_SQL} AND change.event_type = 'voluntary_churn'),
               (SELECT -count(*) FROM fct_usage_events used
                WHERE used.company_id = paying.company_id AND usage_date BETWEEN month_end - 89 AND month_end)
        {PAYING_AT_CUTOFF_SQL}
        """,
    ),
    "upgrade_propensity_model": (
        "upgrade_propensity",
        0.05,
        f"""
        SELECT company_id, EXISTS ({NEXT_HALF_YEAR_CHANGES_SQL} AND change.event_type = 'upgrade'),
               ifnull(seat_count / MAP {{'Small': 100, 'Medium': 500, 'Large': 1000}}[plan_name], 0)
        {PAYING_AT_CUTOFF_SQL}
        """,
    ),
}


def compute_roc_auc(labels, scores) -> float:
    labels = np.array(labels)
    scores = np.array(scores, dtype=float)
    return float((np.sign(scores[labels, None] - scores[None, ~labels]).mean() + 1) / 2)


@pytest.fixture(scope="module")
def earlier_dir(sample_dir, tmp_path_factory) -> str:
    """Return a directory of the sample sources, excluding log rows created on or after 2026-01-01."""
    data_dir = tmp_path_factory.mktemp("earlier")
    database = open_database(sample_dir)
    for source in EXTRACTS:
        condition = (
            "true"
            if source.name == "customer_data"
            else "created_at < DATE '2026-01-01'"
        )
        database.execute(
            f"COPY (FROM {source.name} WHERE {condition}) TO '{data_dir}/{source.name}.parquet'"
        )
    return str(data_dir)


@pytest.mark.parametrize("job", PROPENSITY_MODEL_CASES)
def test_holdout_scores_are_calibrated_and_auc_is_comparable_to_baseline(
    spark, large_dir, tmp_path, job
):
    model_dir, tolerance, population_sql = PROPENSITY_MODEL_CASES[job]
    company_ids, labels, baseline = zip(*sorted(query_rows(large_dir, population_sql)))
    scored_company_ids, scored_labels, *baseline_columns, scores = zip(
        *sorted(
            getattr(queries, job)(spark, large_dir, output_dir=str(tmp_path)).collect()
        )
    )

    assert (scored_company_ids, scored_labels) == (company_ids, labels)
    assert all(list(column) == list(map(abs, baseline)) for column in baseline_columns)
    assert compute_roc_auc(labels, scores) >= compute_roc_auc(labels, baseline) - 0.03
    assert fmean(scores) == pytest.approx(fmean(labels), abs=tolerance)

    (metrics,) = Table(spark, tmp_path / model_dir / "quality").read().collect()
    assert metrics.model_auc == pytest.approx(compute_roc_auc(labels, scores))
    assert metrics.baseline_auc == pytest.approx(compute_roc_auc(labels, baseline))


@pytest.mark.parametrize(
    "job", [queries.churn_risk_model, queries.upgrade_propensity_model]
)
def test_post_cutoff_data_does_not_leak_into_scores(
    spark, sample_dir, earlier_dir, job
):
    full_scores, cutoff_scores = (
        collect_by_key(job(spark, data_dir), "company_id", "score")
        for data_dir in (sample_dir, earlier_dir)
    )
    common_ids = full_scores.keys() & cutoff_scores.keys()
    assert len(common_ids) > 0.9 * len(full_scores)
    assert [full_scores[company] for company in common_ids] == pytest.approx(
        [cutoff_scores[company] for company in common_ids], rel=1e-9
    )


@pytest.mark.parametrize("job", PROPENSITY_MODEL_CASES)
def test_company_is_scored_without_training_data(spark, tmp_path, job):
    events = [
        make_trial(1, "2025-12-01", "2025-12-08"),
        make_conversion(1, "2025-12-09", created_at="2026-02-01"),
    ]
    scores_df = getattr(queries, job)(
        spark, write_sources(tmp_path, [customer(1)], events)
    )
    assert collect_by_key(scores_df, "company_id", "score") == {1: pytest.approx(0.5)}


def test_holdout_trial_labels_do_not_leak_into_scores(spark, small_dir, tmp_path):
    database = open_database(small_dir)
    scored_rows = queries.trial_conversion_model(spark, small_dir).collect()
    converted_ids, unconverted_ids = (
        [row.company_id for row in scored_rows if row.ever_converted == label]
        for label in (True, False)
    )
    flipped_labels_sql = f"""
        FROM subscription_events WHERE (company_id IN {converted_ids} AND lower(trim(event_type)) = 'converted') IS NOT TRUE
        UNION ALL BY NAME
        SELECT -id::BIGINT AS subscription_event_id, id::BIGINT AS company_id, 'converted' AS event_type
        FROM unnest({unconverted_ids}) lapsed(id)
    """
    for source in EXTRACTS:
        source_sql = (
            flipped_labels_sql
            if source.name == "subscription_events"
            else f"FROM {source.name}"
        )
        database.execute(f"COPY ({source_sql}) TO '{tmp_path}/{source.name}.parquet'")

    rescored_df = queries.trial_conversion_model(spark, str(tmp_path))
    assert converted_ids and unconverted_ids
    assert collect_by_key(rescored_df, "company_id", "ever_converted") == {
        row[0]: not row.ever_converted for row in scored_rows
    }
    assert collect_by_key(rescored_df, "company_id", "score") == pytest.approx(
        {row[0]: row.score for row in scored_rows}, rel=1e-9
    )


def test_rare_categorical_value_affects_score(spark, tmp_path):
    training_df = spark.range(5000).selectExpr(
        "if(id < 50, 'rare', 'usual') AS region", "id < 50 OR id % 5 = 0 AS won"
    )
    model = PropensityModel(
        spark, str(tmp_path), ModelSpec("wins", "won", {"0": 1.0}, "0", ["region"])
    ).train(training_df)
    scores = collect_by_key(
        model.score(spark.sql("VALUES 'rare', NULL AS regions(region)")),
        "region",
        "score",
    )
    assert scores["rare"] > scores[None] + 0.03


def test_scoring_without_saved_model_raises(spark, tmp_path):
    with pytest.raises(LookupError):
        PropensityModel(spark, str(tmp_path), accounts.CHURN_RISK).score(spark.range(1))


@pytest.mark.parametrize("sources", ["sample_dir", "awkward_dir", "empty_dir"])
def test_regularised_loss_gradient_is_zero_at_conversion_coefficients(
    spark, request, sources
):
    data_dir = request.getfixturevalue(sources)
    columns_sql = "1, trial_active_days, trial_categories_touched, ln(1 + trial_usage_events), has_cs_owner, ever_converted"
    trials = np.array(
        query_rows(data_dir, f"SELECT {columns_sql} FROM rpt_trial_activation"),
        dtype=float,
    ).reshape(-1, 6)
    features, coefficients, odds_ratios = zip(
        *queries.conversion_drivers(spark, data_dir).collect()
    )

    errors = 1 / (1 + np.exp(-trials[:, :5] @ coefficients)) - trials[:, 5]
    assert features == (
        "intercept",
        "active_days",
        "categories",
        "log_events",
        "has_cs_owner",
    )
    assert errors @ trials[:, :5] + coefficients == pytest.approx(np.zeros(5), abs=1e-8)
    assert odds_ratios == pytest.approx(np.exp(coefficients))


def test_segments_have_low_inertia_and_are_reproducible_from_saved_centroids(
    spark, sample_dir, tmp_path
):
    segments_df = queries.usage_segments(spark, sample_dir, output_dir=str(tmp_path))
    rows = sorted(
        segments_df.collect(), key=lambda row: (row.log_events, row.company_id)
    )
    category_shares_sql = ", ".join(
        f"count(*) FILTER (usage_category = '{c}') / count(*)"
        for c in ("Cognitive", "Theoretical", "Technical")
    )
    profiles_sql = f"""
        SELECT company_id, ln(1 + count(*)), {category_shares_sql} FROM fct_usage_events
        WHERE company_id IS NOT NULL AND usage_date BETWEEN DATE '2026-01-01' AND DATE '2026-06-30' GROUP BY company_id
    """
    assert_same_rows([row[:-1] for row in rows], query_rows(sample_dir, profiles_sql))

    points = np.array([[row[name] for name in FEATURES] for row in rows])
    labels = np.array([row.segment for row in rows])
    cluster_means = np.array(
        [points[labels == label].mean(axis=0) for label in range(5)]
    )
    squared_distances = ((points[:, None] - cluster_means[None]) ** 2).sum(axis=2)
    baseline_inertia = sum(
        ((quintile - quintile.mean(axis=0)) ** 2).sum()
        for quintile in np.array_split(points, 5)
    )
    assert (squared_distances.argmin(axis=1) != labels).mean() <= 0.03
    assert squared_distances[np.arange(len(rows)), labels].sum() <= baseline_inertia

    centroids_df = Table(spark, tmp_path / "usage_segment_centres").read()
    assert_same_rows(
        assign_segments(segments_df.drop("segment"), centroids_df).collect(), rows
    )


def test_fit_centroids_raises_when_not_converged(spark, small_dir):
    with pytest.raises(ArithmeticError, match="1 passes"):
        fit_centroids(
            build_usage_profiles(Warehouse.from_parquet(spark, small_dir).usage),
            settled=0,
            max_passes=1,
        )


def test_segmentation_handles_small_and_empty_inputs(spark, empty_dir, tmp_path):
    usage = [
        use(1, "2026-02-01"),
        use(2, "2026-02-01"),
        use(3, "2026-02-01"),
        use(3, "2026-02-02", category=None),
    ]
    segments_df = queries.usage_segments(spark, write_sources(tmp_path, usage=usage))
    assert collect_by_key(segments_df, "company_id", "segment") == {1: 0, 2: 0, 3: 1}
    assert queries.usage_segments(spark, empty_dir).isEmpty()


@pytest.mark.parametrize("sources", ["sample_dir", "awkward_dir", "empty_dir"])
def test_lifetime_values_satisfy_bellman_equation(spark, request, sources):
    data_dir = request.getfixturevalue(sources)
    company_months = query_rows(
        data_dir,
        """
        SELECT plan_name, new_mrr::DOUBLE, lead((new_mrr > 0) IS TRUE) OVER later, lead(plan_name) OVER later
        FROM month_end_levels WHERE company_id IS NOT NULL AND month_end >= DATE '2023-07-31'
        WINDOW later AS (PARTITION BY company_id ORDER BY month_end) QUALIFY new_mrr > 0
        """,
    )
    plans = {
        row.plan_name: row
        for row in queries.plan_lifetime_value(spark, data_dir).collect()
    }
    mrr_by_plan = defaultdict(list)
    next_values_by_plan = defaultdict(list)
    for plan, mrr, is_paying_next_month, next_plan in company_months:
        mrr_by_plan[plan].append(mrr)
        if is_paying_next_month is not None:
            next_values_by_plan[plan].append(
                plans[next_plan].lifetime_value if is_paying_next_month else 0
            )

    assert plans.keys() == mrr_by_plan.keys()
    for plan, row in plans.items():
        expected_ltv = fmean(mrr_by_plan[plan]) + 0.99 * fmean(
            next_values_by_plan[plan] or [0]
        )
        assert row[1:] == pytest.approx(
            (
                len(mrr_by_plan[plan]),
                len(next_values_by_plan[plan]),
                fmean(mrr_by_plan[plan]),
                expected_ltv,
            ),
            rel=1e-11,
        )


def test_lifetime_values_are_independent_of_partitioning(spark, awkward_dir):
    events_df = Warehouse.from_parquet(spark, awkward_dir).events
    single_task_df, multi_task_df = (
        compute_plan_lifetime_values(events_df, discount=0.02, moves_per_task=size)
        for size in (500, 10)
    )
    assert collect_by_key(
        multi_task_df, "plan_name", "lifetime_value"
    ) == pytest.approx(
        collect_by_key(single_task_df, "plan_name", "lifetime_value"), rel=1e-9
    )


def test_lifetime_values_satisfy_bellman_equation_for_long_transition_cycle(spark):
    num_plans = 700
    events = [
        make_conversion(n, "2026-05-01", 10 + n, plan_name=f"Plan {n}")
        for n in range(num_plans)
    ]
    events += [
        event(n - 1, "upgrade", "2026-06-01", 10 + n, plan_name=f"Plan {n}")
        for n in range(1, num_plans)
    ]
    events += [event(num_plans - 1, "downgrade", "2026-06-01", 10, plan_name="Plan 0")]
    ltv_by_plan = collect_by_key(
        compute_plan_lifetime_values(make_warehouse(spark, events=events).events),
        "plan_name",
        "lifetime_value",
    )
    expected = {
        f"Plan {n}": 10 + n + 0.99 * ltv_by_plan[f"Plan {(n + 1) % num_plans}"]
        for n in range(num_plans)
    }
    assert ltv_by_plan == pytest.approx(expected, rel=1e-12)


def test_forecast_is_comparable_to_linear_baseline_and_has_no_leakage(
    spark, sample_dir, earlier_dir
):
    mrr_sql = "SELECT month_end, mrr::DOUBLE FROM fct_mrr_monthly"
    full_series, cutoff_series = (
        dict(query_rows(data_dir, mrr_sql)) for data_dir in (sample_dir, earlier_dir)
    )
    last_mrr = cutoff_series[date(2025, 12, 31)]
    prior_year_mrr = cutoff_series[date(2024, 12, 31)]
    months, actual, baseline, forecast = map(
        np.array, zip(*sorted(queries.mrr_forecast(spark, sample_dir).collect()))
    )

    assert list(months) == sorted(full_series)[-6:] and list(actual) == [
        full_series[month] for month in months
    ]
    assert baseline == pytest.approx(
        last_mrr + np.arange(1, 7) * (last_mrr - prior_year_mrr) / 12
    )
    assert (
        abs(forecast - actual).mean()
        <= abs(baseline - actual).mean() + 0.02 * actual.mean()
    )
    assert [
        row.forecast_mrr
        for row in sorted(queries.mrr_forecast(spark, earlier_dir).collect())
    ] == list(forecast)


def test_forecast_is_zero_for_empty_input(spark, empty_dir):
    assert [row[1:] for row in queries.mrr_forecast(spark, empty_dir).collect()] == [
        (0, 0, 0)
    ] * 6


def test_detects_injected_anomalies_and_ignores_holiday_dip(spark):
    rng = random.Random(5)
    first_monday = date(2025, 9, 1)
    holiday_weeks = range(24, 27)
    anomaly_multipliers = {(1, 30): 6.0, (2, 33): 0.0, (3, 25): 8.0}
    usage = [
        use(None, "2026-01-05", 9_999),
        use(4, None, 9_999),
        use(4, "2026-01-05", None),
        use(99, "2026-01-05", 9_999),
    ]
    for company in range(40):
        for week in range(43):
            num_events = (
                rng.randint(18, 22)
                * (0.15 if week in holiday_weeks else 1)
                * anomaly_multipliers.get((company, week), 1)
            )
            week_start = datetime.fromordinal(first_monday.toordinal()) + timedelta(
                weeks=week
            )
            usage += [
                use(company, week_start + timedelta(hours=n), rng.randint(1, 4))
                for n in range(round(num_events))
            ]
    usage += [usage[-1]] * 500

    anomalies = detect_credit_anomalies(
        make_warehouse(spark, usage=usage).usage
    ).collect()
    assert {
        (row.company_id, (row.week_start - first_monday).days // 7, row.direction)
        for row in anomalies
    } == {
        (1, 30, "spike"),
        (2, 33, "drop"),
        (3, 25, "spike"),
    }


def test_extreme_spike_does_not_mask_later_spike(spark):
    week_starts = [date(2025, 9, 1) + timedelta(weeks=week) for week in range(40)]
    spikes = {(1, 25): 10_000, (1, 30): 300}
    usage = [
        use(company, week_start, spikes.get((company, week), 10))
        for company in range(20)
        for week, week_start in enumerate(week_starts)
    ]
    anomalies_df = detect_credit_anomalies(make_warehouse(spark, usage=usage).usage)
    assert collect_by_key(anomalies_df, "week_start", "credits") == {
        week_starts[25]: 10_000,
        week_starts[30]: 300,
    }


def test_detects_spikes_for_sparse_new_and_pre_calendar_accounts_and_ignores_reversed_charge(
    spark,
):
    steady_usage = [
        use(company, date(2025, 1, 6) + timedelta(weeks=week), 10)
        for company in range(9)
        for week in range(77)
    ]
    sparse_usage = [
        use(10, date(2025, 1, 6) + timedelta(weeks=4 * n), 10) for n in range(16)
    ]
    pre_calendar_usage = [
        use(11, date(2023, 1, 2) + timedelta(weeks=week), 10) for week in range(25)
    ]
    spikes = [
        use(10, "2026-04-01", 100_000),
        use(11, "2023-06-27", 5_000),
        use(12, "2026-02-10", 9_000),
    ]
    other_usage = [
        use(12, "2026-02-02", 12),
        use(1, "2026-03-03 10:00", 50_000),
        use(1, "2026-03-03 10:01", -50_000),
    ]
    anomalies_df = detect_credit_anomalies(
        make_warehouse(
            spark,
            usage=steady_usage
            + sparse_usage
            + pre_calendar_usage
            + spikes
            + other_usage,
        ).usage
    )
    expected_weeks = {
        10: date(2026, 3, 30),
        11: date(2023, 6, 26),
        12: date(2026, 2, 9),
    }
    assert collect_by_key(anomalies_df, "company_id", "week_start") == expected_weeks


def test_later_weeks_do_not_leak_into_earlier_scores(spark, small_dir):
    usage_df = Warehouse.from_parquet(spark, small_dir).usage
    cutoff_scores = score_weekly_usage(
        usage_df, Settings(as_of=date(2025, 6, 29))
    ).collect()
    full_scores = (
        score_weekly_usage(usage_df).filter("week_start <= '2025-06-23'").collect()
    )
    assert {row[:2]: row.score for row in cutoff_scores} == pytest.approx(
        {row[:2]: row.score for row in full_scores}, abs=1e-9
    )


def test_flags_metered_usage_spikes_but_not_normal_weeks(spark, large_dir):
    ratios_to_rolling_median = query_rows(
        large_dir,
        """
        SELECT company_id, date_trunc('week', usage_datetime)::DATE AS week,
               sum(credit_amount) / median(sum(credit_amount)::DOUBLE) OVER recent
        FROM (SELECT DISTINCT company_id, usage_datetime, credit_amount FROM metered_usage)
        WHERE company_id IS NOT NULL AND usage_datetime < DATE '2026-06-29'
        GROUP BY company_id, week
        WINDOW recent AS (PARTITION BY company_id ORDER BY week ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
        QUALIFY count(*) OVER recent = 20
        """,
    )
    flagged_keys = {
        row[:2] for row in queries.metered_usage_anomalies(spark, large_dir).collect()
    }
    assert (
        fmean(row[:2] in flagged_keys for row in ratios_to_rolling_median if row[2] > 5)
        > 0.9
    )
    assert not any(
        row[:2] in flagged_keys
        for row in ratios_to_rolling_median
        if 0.7 < row[2] < 1.5
    )
