import random

import numpy as np
import pytest

from fieldtally.operators.outliers import estimated_outlier_bounds, outlier_bounds
from fieldtally.operators.peeling import peel_outliers
from fieldtally.operators.standardize import standardize
from fieldtally.operators.validation import get_accepted_rows, rejected_rows, validate
from fieldtally.schemas import ROW_KEY
from fieldtally.settings import DEFAULT_SETTINGS, ERROR, WARNING, Rule, Settings
from fieldtally.sources.tables import read_submissions
from tests.builders import make_file_rows, make_file_rows_from_values, make_df
from tests.comparing import assert_same_rows, collect_sorted_rows

SMALL_BLOCK_SETTINGS = Settings(block_rows=11)
parametrize_block_sizes = pytest.mark.parametrize(
    "settings", [DEFAULT_SETTINGS, Settings(block_rows=2)], ids=["short", "long"]
)


@pytest.fixture
def log_of(spark, registry):
    def get_exceptions(rows, settings=DEFAULT_SETTINGS):
        return validate(
            standardize(make_df(spark, rows), settings), registry, settings
        ).exceptions()

    return get_exceptions


def test_row_level_rules_report_expected_failures(log_of):
    cases = [
        ({}, []),
        ({"report_month": "\xa0"}, [1]),
        ({"report_month": "2025/13"}, []),
        ({"team": ""}, [2]),
        ({"indicator_code": None}, [3, 5]),
        ({"indicator_code": " A"}, [5]),
        ({"value": "1,200"}, [4, 6]),
        ({"value": "-1"}, [7]),
        ({"value": "-0"}, []),
        ({"region": "  "}, [8]),
        ({"region": "SOUTH"}, [9]),
        ({"region": "\tNrth\t"}, []),
        ({"submitted_on": "2025/13/45"}, []),
        ({"submitted_on": "01-12-2025"}, [10]),
        (
            dict.fromkeys(["report_month", "team", "value", "region", "submitted_on"]),
            [1, 2, 4, 6, 8, 10],
        ),
    ]
    rows = [
        row
        for n, (overrides, _) in enumerate(cases)
        for row in make_file_rows(overrides, name=f"{n:02}")
    ]
    expected = [
        (f"{n:02}", rule_no)
        for n, (_, failed_rules) in enumerate(cases)
        for rule_no in failed_rules
    ]
    assert collect_sorted_rows(log_of(rows), "source_file", "rule_no") == expected


@parametrize_block_sizes
def test_duplicates_are_detected_only_within_same_file(log_of, settings):
    overrides = [
        {"value": "-1"},
        {"region": "NORTH"},
        {"gender": ""},
        {"gender": None},
        {"gender": None},
        {},
    ]
    rows = make_file_rows(*overrides, age_band=None) + make_file_rows(
        {}, name="b.csv", age_band=None
    )
    rows += make_file_rows({"report_month": "2025-01"}, month="2025-02", age_band=None)
    assert collect_sorted_rows(log_of(rows, settings), "row_idx", "rule_no") == [
        (0, 7),
        (1, 11),
        (4, 11),
        (5, 11),
    ]


@parametrize_block_sizes
def test_outliers_require_eleven_numeric_values_and_strictly_exceed_upper_bound(
    log_of, settings
):
    values_by_file = {
        "ten": [*range(1, 10), 100, "pending"],
        "whole": [*range(1, 11), 2e7],
        "with a gap": [*range(1, 11), 100, "pending"],
        "on the bound": [*range(1, 11), 23.5],
        "low": [*range(1, 11), -1000],
        "rounded": [*[0.125] * 10, 0.25],
    }
    rows = [
        row
        for name, values in values_by_file.items()
        for row in make_file_rows_from_values(values, name=name)
    ]
    assert collect_sorted_rows(
        log_of(rows, settings).filter("rule_no = 12"), "source_file", "issue"
    ) == [
        ("rounded", "Potential outlier value: 0.25 (upper bound ~ 0.12)"),
        ("whole", "Potential outlier value: 20000000 (upper bound ~ 23.5)"),
        ("with a gap", "Potential outlier value: 100.0 (upper bound ~ 23.5)"),
    ]


def test_every_row_is_either_accepted_or_rejected(spark, awkward_dir):
    df, registry = read_submissions(spark, awkward_dir)
    output_keys = collect_sorted_rows(
        get_accepted_rows(df, registry), *ROW_KEY
    ) + collect_sorted_rows(rejected_rows(df, registry), *ROW_KEY)
    assert sorted(output_keys) == collect_sorted_rows(df, *ROW_KEY)


def test_rule_severity_controls_row_rejection(spark, registry):
    df = make_df(
        spark,
        make_file_rows({}, {}, {"value": "-1", "gender": "Male"}, age_band="18-29"),
    )
    swapped_settings = Settings(
        severities={Rule.DUPLICATE: ERROR, Rule.NEGATIVE: WARNING}
    )
    lenient_settings = Settings(
        severities=dict.fromkeys(Rule, WARNING), region_fixes={}, valid_regions=()
    )
    assert collect_sorted_rows(get_accepted_rows(df, registry), "row_idx") == [
        (0,),
        (1,),
    ]
    assert collect_sorted_rows(
        get_accepted_rows(df, registry, swapped_settings), "row_idx"
    ) == [(0,), (2,)]
    assert collect_sorted_rows(
        rejected_rows(df, registry, swapped_settings), "row_idx", "error_rules"
    ) == [(1, [11])]
    assert (
        get_accepted_rows(df, registry, lenient_settings).count(),
        rejected_rows(df, registry, lenient_settings).count(),
    ) == (3, 0)


@pytest.mark.parametrize(
    "values",
    [
        {"outlier_factor": -1},
        {"block_rows": 0},
        {"severities": {"outlier": "fatal"}},
        {"severities": {"no_such_rule": "error"}},
        {"no_such_setting": 1},
    ],
)
def test_invalid_settings_are_rejected(values):
    with pytest.raises(ValueError):
        Settings.from_dict(values)


def test_code_validation_requires_registry(spark):
    with pytest.raises(ValueError, match="registry"):
        validate(standardize(make_df(spark, [])))


@parametrize_block_sizes
def test_quartiles_are_null_for_file_without_numeric_values(spark, settings):
    raw_df = standardize(
        make_df(
            spark,
            make_file_rows_from_values(["x"] * 3)
            + make_file_rows_from_values([1, 2, "x"], name="b.csv"),
        )
    )
    assert collect_sorted_rows(
        outlier_bounds(raw_df, settings), "n", "q1", "q3", "upper_bound"
    ) == [
        (0, None, None, None),
        (2, 1.25, 1.75, None),
    ]


@parametrize_block_sizes
def test_iterative_outlier_removal_matches_reference_implementation(spark, settings):
    values_by_file = {
        "steep": [2.0**power for power in range(40)],
        "ties": [1.0] * 12 + [9.0] * 3,
        "flat": [5.0] * 20,
    }
    expected = []
    for name, values in values_by_file.items():
        remaining, iteration = dict(enumerate(values)), 0
        while len(remaining) > 10:
            q1, q3 = np.quantile(list(remaining.values()), [0.25, 0.75])
            upper_bound, iteration = float(q3 + 3 * (q3 - q1)), iteration + 1
            outlier_indices = [
                row_idx for row_idx, value in remaining.items() if value > upper_bound
            ]
            expected += [
                (
                    "2025-01",
                    name,
                    row_idx,
                    remaining.pop(row_idx),
                    iteration,
                    upper_bound,
                )
                for row_idx in outlier_indices
            ]
            if not outlier_indices:
                break
    rows = [
        row
        for name, values in values_by_file.items()
        for row in make_file_rows_from_values(values, name=name)
    ]
    assert max(row[4] for row in expected) >= 5
    assert_same_rows(
        peel_outliers(standardize(make_df(spark, rows)), settings), expected
    )


def test_estimated_quartiles_are_within_one_percent_rank_error(spark):
    rng = random.Random(1)
    values_by_file = {
        str(n): [round(rng.lognormvariate(3, 1.5), 2) for _ in range(n)]
        for n in [*range(9, 30), 501, 9000]
    }
    rows = [
        row
        for name, values in values_by_file.items()
        for row in make_file_rows_from_values([*values, "x"], name=name)
    ]
    raw_df = standardize(make_df(spark, rows).repartition(7))
    bounds = estimated_outlier_bounds(raw_df, Settings(block_rows=1000)).collect()
    assert {row.source_file for row in bounds} == values_by_file.keys() - {"9", "10"}
    for row in bounds:
        values = values_by_file[row.source_file]
        for estimate, quantile in ((row.q1, 0.25), (row.q3, 0.75)):
            assert np.quantile(values, quantile - 0.01, method="lower") <= estimate
            assert estimate <= np.quantile(values, quantile + 0.01, method="higher")
        assert (row.n, row.upper_bound) == (len(values), row.q3 + 3 * (row.q3 - row.q1))
        assert row.outlier_rows == sum(value > row.upper_bound for value in values)
