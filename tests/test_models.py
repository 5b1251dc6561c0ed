"""Tests that compare estimates with exact values and evaluate models on holdout data."""

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from fieldtally.models.anomalies import find_anomalies
from fieldtally.models.forecast import forecast_totals
from fieldtally.models.imputation import estimate_missing_values
from fieldtally.models.risk import backtest_risk
from fieldtally.operators.months import reporting_calendar
from fieldtally.operators.standardize import standardize
from fieldtally.operators.validation import get_accepted_rows, validate_error_rules
from fieldtally.queries import estimates
from fieldtally.schemas import FILE_KEY, ROW_KEY
from fieldtally.sources.tables import read_submissions, read_table
from tests.builders import (
    make_file_rows,
    make_file_rows_from_values,
    make_df,
    make_revisions_df,
)
from tests.comparing import assert_same_rows, run_duckdb, collect_sorted_rows

parametrize_data_dirs = pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])


def run_reference_query(name: str, data_dir: str) -> pd.DataFrame:
    columns, rows = run_duckdb(name, data_dir)
    return pd.DataFrame(rows, columns=columns)


def mean_abs_log_error(estimate: pd.Series, actual: pd.Series) -> float:
    return np.abs(np.log1p(estimate) - np.log1p(actual)).mean()


def test_holdout_months_do_not_leak_into_backtest(spark, data_dir):
    submissions_df, registry = read_submissions(spark, data_dir)
    calendar = reporting_calendar(submissions_df)
    clean_df = get_accepted_rows(submissions_df, registry)
    inflated_df = clean_df.withColumn(
        "value",
        F.when(F.col("report_month") >= calendar[-3], 1e6).otherwise(F.col("value")),
    )
    backtests = [
        forecast_totals(df, registry, calendar).where("kind = 'backtest'")
        for df in (clean_df, inflated_df)
    ]
    assert_same_rows(*[backtest.drop("actual_value") for backtest in backtests])


def test_forecast_requires_six_months_of_history_and_allows_gaps(spark, registry):
    calendar = ["2024-01", "2024-02", "2024-05", "2024-06", "2024-09", "2024-11"]
    rows = [row for month in calendar for row in make_file_rows({}, month=month)]
    clean_df = get_accepted_rows(
        make_df(
            spark,
            rows + make_file_rows({"indicator_code": "B"}, month="2024-11", name="b"),
        ),
        registry,
    )
    assert forecast_totals(clean_df, registry, calendar[:5]).isEmpty()
    assert_same_rows(
        forecast_totals(clean_df, registry, calendar),
        [("A", month, "backtest", 10.0, 10.0) for month in calendar[3:]]
        + [
            ("A", month, "future", None, 10.0)
            for month in ("2024-12", "2025-01", "2025-02")
        ],
    )


def test_imputation_ignores_holdout_values_and_handles_unseen_keys(spark, registry):
    def impute(*overrides):
        validated_df = validate_error_rules(
            standardize(make_df(spark, make_file_rows(*overrides))), registry
        ).scored()
        return estimate_missing_values(validated_df).select(
            "row_idx", "kind", "estimate"
        )

    unseen_row = {
        "value": "pending",
        "team": "New",
        "indicator_code": "B",
        "region": None,
    }
    assert_same_rows(
        impute({"value": "9999"}, {}, {}, unseen_row),
        [(0, "holdout", 10.0), (3, "missing", 10.0)],
    )
    assert_same_rows(impute(unseen_row), [(0, "missing", 0.0)])


def test_risk_ranks_resubmitted_files_higher_without_label_leakage(spark, data_dir):
    submissions_df, registry = read_submissions(spark, data_dir)
    resubmissions_df = read_table(spark, data_dir, "resubmission_rows")
    resubmitted_files = set(collect_sorted_rows(resubmissions_df, *FILE_KEY))
    files = set(collect_sorted_rows(submissions_df, *FILE_KEY))
    holdout_months = sorted(
        {month for month, _ in resubmitted_files} & {month for month, _ in files}
    )[-3:]
    risk_df = estimates.resubmission_risk(spark, data_dir)
    assert_same_rows(
        risk_df.drop("risk"),
        [
            (*file, file in resubmitted_files)
            for file in files
            if file[0] in holdout_months
        ],
    )

    scores = risk_df.toPandas()
    positives = scores.resubmitted.sum()
    negatives = (~scores.resubmitted).sum()
    roc_auc = (
        scores.risk.rank()[scores.resubmitted].sum() - positives * (positives + 1) / 2
    ) / (positives * negatives)
    assert scores.risk.between(0, 1).all() and roc_auc >= 0.75

    masked_source_file = F.when(
        F.col("batch_month").isin(holdout_months), "unknown.csv"
    ).otherwise(F.col("source_file"))
    masked_scores = backtest_risk(
        submissions_df,
        resubmissions_df.withColumn("source_file", masked_source_file),
        registry,
    ).toPandas()
    merged = scores.merge(masked_scores, on=FILE_KEY)
    assert len(merged) == len(scores) and np.allclose(merged.risk_x, merged.risk_y)


@pytest.mark.parametrize(
    ("months", "risk"), [(3, 0.5), (5, 0.75)], ids=["no training files", "one label"]
)
def test_risk_falls_back_to_base_rate(spark, registry, months, risk):
    rows = [
        row
        for month in range(1, months + 1)
        for row in make_file_rows({}, month=f"2025-0{month}", revision=1)
    ]
    assert (
        collect_sorted_rows(
            backtest_risk(
                make_df(spark, rows), make_revisions_df(spark, rows), registry
            ),
            "risk",
        )
        == [(risk,)] * 3
    )


def test_flags_exactly_the_injected_anomalies(spark, registry):
    rng = random.Random(4)
    submissions = {
        (f"2025-{month:02}", team): [
            round(scale * rng.lognormvariate(0, 0.3))
            for _ in range(rng.randint(20, 26))
        ]
        for month in range(1, 10)
        for team, scale in {"Hill": 30, "Lake": 3000, "Vale": 90}.items()
    }
    submissions["2025-03", "Hill"] = submissions["2025-02", "Hill"]
    submissions["2025-08", "Vale"] = [
        value * 100 for value in submissions["2025-08", "Vale"]
    ]
    submissions["2025-04", "Lake"] = [
        value / 10 for value in submissions["2025-04", "Lake"]
    ]
    submissions["2025-06", "Lake"] = submissions["2025-06", "Lake"][:3]
    submissions["2025-09", "Newcomer"] = submissions["2025-01", "Vale"]
    rows = make_file_rows(
        {"value": "31", "region": None}, month="2025-05", name="Hill supplement"
    )
    for (month, team), values in submissions.items():
        rows += make_file_rows_from_values(values, month=month, name=team, team=team)

    anomalies_df = find_anomalies(get_accepted_rows(make_df(spark, rows), registry))

    assert anomalies_df.count() == len(submissions) + 1
    assert collect_sorted_rows(
        anomalies_df.where("flagged"), *FILE_KEY, "findings", "copy_of"
    ) == [
        ("2025-03", "Hill", ["copied"], "2025-02/Hill"),
        ("2025-04", "Lake", ["rescaled"], None),
        ("2025-06", "Lake", ["incomplete"], None),
        ("2025-08", "Vale", ["rescaled"], None),
        ("2025-09", "Newcomer", ["copied"], "2025-01/Vale"),
    ]


def test_detects_anomalies_in_small_files_and_leaves_flag_null_when_unchecked(
    spark, registry
):
    submissions = {
        (month, "Hill"): [20 + month, 30 - month, 25, 24] for month in range(1, 9)
    }
    submissions |= {
        (7, "Hill"): submissions[2, "Hill"],
        (8, "Hill"): [2400, 2700, 2300],
        (1, "New"): [5],
        (2, "Newer"): [5],
    }
    rows = [
        row
        for (month, team), values in submissions.items()
        for row in make_file_rows_from_values(
            values, month=f"2025-0{month}", name=team, team=team
        )
    ]
    anomalies_df = find_anomalies(
        get_accepted_rows(make_df(spark, rows), registry)
    ).where("batch_month > '2025-05' OR team > 'I'")
    assert collect_sorted_rows(
        anomalies_df, "team", "batch_month", "flagged", "findings", "unchecked"
    ) == [
        ("Hill", "2025-06", False, [], []),
        ("Hill", "2025-07", True, ["copied"], []),
        ("Hill", "2025-08", True, ["rescaled"], []),
        ("New", "2025-01", None, [], ["rescaled", "incomplete"]),
        ("Newer", "2025-02", None, [], ["rescaled", "incomplete"]),
    ]
