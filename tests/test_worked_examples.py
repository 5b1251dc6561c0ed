"""Test queries on small datasets against manually calculated expected results."""

from datetime import UTC, date, datetime

import pytest

from fieldtally.queries import (
    follow_up,
    ingest,
    registry,
    reporting,
    streams,
    validation,
)
from fieldtally.sources.tables import INPUT_SCHEMAS
from tests.builders import (
    append_input_file,
    make_edition_rows,
    make_file_rows,
    make_file_rows_from_values,
    make_indicator_rows,
)
from tests.comparing import assert_same_rows


@pytest.fixture
def ask(spark, tmp_path):
    def run_query(query, rows=(), **tables):
        for table_name, table_rows in (
            {
                "submission_rows": rows,
                "indicator_registry": make_indicator_rows({"A": 800.0}),
            }
            | tables
        ).items():
            append_input_file(
                tmp_path, table_name, table_rows, INPUT_SCHEMAS[table_name]
            )
        return query(spark, str(tmp_path))

    return run_query


def build_monthly_files(**values_by_team):
    """Build submission rows for one file per team and month, from arguments such as `Hill={"2025-01": 4}`."""
    return [
        row
        for team, values_by_month in values_by_team.items()
        for month, value in values_by_month.items()
        for row in make_file_rows_from_values(
            [value], name=team, team=team, month=month
        )
    ]


def test_column_profile_breaks_ties_by_code_point_and_handles_all_null_column(ask):
    rows = make_file_rows(
        *[{"team": team} for team in ("b", "b", "B", "B", " ", None, "🌱🌱")],
        gender=None
    )
    assert_same_rows(
        ask(ingest.column_profile, rows).filter("field IN ('team', 'gender')"),
        [
            ("2025-01", "team", 7, 1, 1, 4, 2, "B", 2),
            ("2025-01", "gender", 7, 7, 0, 0, None, None, None),
        ],
    )


def test_custom_settings_reject_duplicate_of_rejected_row(ask):
    rows = make_file_rows(
        {"region": "SOUTH", "value": "-1"},
        {"region": "South"},
        {"region": "Lakeside"},
        age_band=None,
    )
    assert_same_rows(
        ask(validation.dq_custom_settings, rows), [("2025-01", 3, 2, 0, 1, 10.0, 2)]
    )


def test_quality_scorecard_assigns_same_rank_to_tied_teams(ask):
    rows = make_file_rows(
        {"team": None},
        {"team": "Lake", "region": None},
        {"value": "x", "region": "?"},
        {},
    )
    assert_same_rows(
        ask(follow_up.team_quality_scorecard, rows).drop("batch_month"),
        [
            (None, 1, 1, 1, 0, 0, 1, 0, 0.0, 1),
            ("Lake", 1, 1, 0, 1, 0, 0, 1, 0.0, 1),
            ("Hill", 1, 2, 1, 0, 1, 2, 1, 0.5, 3),
        ],
    )


def test_offending_values_are_grouped_by_raw_value(ask):
    rows = make_file_rows(
        {"value": "x"},
        {"value": "X"},
        {"value": None},
        {"region": " Mars"},
        {"region": "Nrth"},
    )
    assert_same_rows(
        ask(
            follow_up.top_offending_values,
            rows + make_file_rows({"region": " Mars"}, month="2025-02"),
        ),
        [
            ("value", 1, "X", 1, 1),
            ("value", 2, "x", 1, 1),
            ("region", 1, " Mars", 2, 2),
        ],
    )


def test_disaggregation_requires_only_listed_fields_and_counts_only_blanks_as_missing(
    ask,
):
    registry_rows = [
        make_indicator_rows({"A": 1.0})[0]
        | {"disagg_required": " gender,gender,Region"}
    ]
    rows = make_file_rows(
        {"gender": " "},
        {"gender": None, "value": "5"},
        {"gender": "?"},
        {},
        {"gender": "", "value": "-1"},
    )
    result_df = ask(
        follow_up.disaggregation_compliance, rows, indicator_registry=registry_rows
    )
    assert_same_rows(result_df, [("2025-01", "A", "gender", 4, 2, 15.0, 1, 0.5)])


def test_cross_file_duplicates_require_multiple_files_and_distinguish_null_from_empty(
    ask,
):
    rows = make_file_rows(
        {"value": "1"},
        {"value": "2"},
        {"gender": ""},
        {"gender": ""},
        gender=None,
        age_band=None,
    )
    rows += make_file_rows(
        {"region": "Nrth"},
        month="2025-02",
        report_month="2025-01",
        gender=None,
        age_band=None,
    )
    result_df = ask(follow_up.cross_file_duplicates, rows)
    assert_same_rows(
        result_df,
        [("2025-01", "Hill", "A", "North", None, None, 2, 3, 13.0, 1.0, 10.0)],
    )


def test_reporting_gaps_include_cross_year_and_ongoing_gaps(ask):
    rows = build_monthly_files(
        Hill={"2024-11": 1, "2025-02": "x"},
        Lake={"2025-01": 1, "2025-13": 1},
        Vale={"2025-02": 1},
    )
    assert_same_rows(
        ask(follow_up.reporting_gaps, rows),
        [
            ("Hill", "2024-12", "2025-01", 2, False),
            ("Lake", "2025-02", "2025-02", 1, True),
        ],
    )


def test_median_lag_is_interpolated_and_ignores_invalid_dates(ask):
    rows = make_file_rows(
        {"submitted_on": "2025/01/29"},
        {"submitted_on": "2025-02-05"},
        {"submitted_on": "2025-02-30"},
    )
    assert_same_rows(
        ask(
            follow_up.submission_timeliness,
            rows + make_file_rows({"team": None, "submitted_on": None}, name="b.csv"),
        ),
        [("2025-01", "Hill", 2, 1, 1.5, 5), ("2025-01", None, 0, 1, None, None)],
    )


def test_backdated_rows_include_earlier_later_and_malformed_months(ask):
    rows = make_file_rows(
        *[
            {"report_month": month}
            for month in ("2024-11", "2025-02", "2025/01", " ", "2025-01")
        ]
    )
    rows += make_file_rows({"report_month": "2024-11", "value": "x"}, name="b.csv")
    assert_same_rows(
        ask(follow_up.backdated_rows, rows).drop("batch_month"),
        [
            ("2024-11", 2, 2, 2, 1, 10.0),
            ("2025-02", -1, 1, 1, 1, 10.0),
            ("2025/01", None, 1, 1, 1, 10.0),
        ],
    )


def test_resubmission_changes_match_rows_by_key_not_position(ask):
    original_rows = make_file_rows(
        {"age_band": "moved"}, {"age_band": None, "value": "x"}, {"age_band": "gone"}
    )
    latest_rows = make_file_rows(
        {"age_band": None},
        {"age_band": "new"},
        {"age_band": "moved", "submitted_on": None},
        revision=2,
    )
    result_df = ask(
        follow_up.resubmission_changes,
        original_rows,
        resubmission_rows=latest_rows * 2 + make_file_rows({}, revision=1),
    )
    assert_same_rows(
        result_df.select(result_df.columns[7:]),
        [
            (None, "changed", 1, 1, None, 10),
            ("gone", "removed", 1, 0, 10, None),
            ("new", "added", 0, 1, None, 10),
        ],
    )


def test_exception_remediation_classifies_each_outcome(ask):
    original_rows = make_file_rows(
        {"value": "-1", "region": None},
        {"region": None, "team": None},
        {"submitted_on": None},
    )
    latest_rows = make_file_rows(
        {"region": None, "team": None}, {"region": "?"}, revision=1, submitted_on=None
    )
    late_file_rows = make_file_rows({"team": ""}, name="late.csv", revision=1)
    result_df = ask(
        follow_up.exception_remediation,
        original_rows,
        resubmission_rows=latest_rows + late_file_rows,
    )
    assert_same_rows(
        result_df.drop("batch_month", "source_file"),
        [
            (2, 1, 1, "same"),
            (7, 1, 0, "resolved"),
            (8, 2, 1, "fewer"),
            (9, 0, 1, "new"),
            (10, 1, 2, "more"),
        ],
    )


EDITIONS = [
    *make_edition_rows(
        "2025-01-31",
        *make_indicator_rows({"A": 40.0, "B": None}),
        *make_indicator_rows({"A": 99.0})
    ),
    *make_edition_rows("2025-02-01", *make_indicator_rows({"B": None})),
    *make_edition_rows(
        "2025-03-15", *make_indicator_rows({"A": 40.0, "B": 2.0, None: 1.0})
    ),
]


def test_reinstated_code_starts_new_validity_period(ask):
    assert_same_rows(
        ask(registry.registry_history, registry_editions=EDITIONS).drop(
            "indicator_name", "baseline"
        ),
        [
            ("A", date(2025, 1, 31), date(2025, 2, 1), 40.0),
            ("A", date(2025, 3, 15), None, 40.0),
            ("B", date(2025, 1, 31), date(2025, 3, 15), None),
            ("B", date(2025, 3, 15), None, 2.0),
        ],
    )


def test_progress_uses_registry_edition_as_of_month_end(ask):
    rows = build_monthly_files(Hill={"2024-12": 8, "2025-01": 10, "2025-02": 57})
    assert_same_rows(
        ask(registry.progress_as_issued, rows, registry_editions=EDITIONS).drop(
            "indicator_code", "target_now"
        ),
        [
            ("2024-12", 8.0, None, None, None, 0.01),
            ("2025-01", 10.0, date(2025, 1, 31), 40.0, 0.25, 0.0125),
            ("2025-02", 57.0, date(2025, 2, 1), None, None, 0.0713),
        ],
    )


def test_registry_revalidation_counts_only_otherwise_valid_rows(ask):
    rows = make_file_rows(
        {},
        {"indicator_code": "B"},
        {"indicator_code": "B", "value": "-1"},
        {"indicator_code": "OLD"},
    )
    current_registry_rows = make_indicator_rows({"A": 1.0, "OLD": 1.0})
    assert_same_rows(
        ask(
            registry.registry_revalidation,
            rows,
            indicator_registry=current_registry_rows,
            registry_editions=EDITIONS,
        ),
        [
            ("2025-01", "B", "gained", 1, 1, 10.0),
            ("2025-01", "OLD", "lost", 1, 1, 10.0),
        ],
    )


def test_year_to_date_total_resets_each_year(ask):
    assert_same_rows(
        ask(
            reporting.year_to_date_progress,
            build_monthly_files(
                Hill={"2024-12": 80, "2025-01": 8, "2025-02": "x", "2025-04": 8}
            ),
        ),
        [
            ("A", "2024-12", 80.0, None, 80.0, 0.1),
            ("A", "2025-01", 8.0, -72.0, 8.0, 0.01),
            ("A", "2025-02", 0.0, -8.0, 8.0, 0.01),
            ("A", "2025-04", 8.0, None, 16.0, 0.02),
        ],
    )


def test_like_for_like_change_splits_by_retained_new_and_departed_teams(ask):
    rows = build_monthly_files(
        Hill={"2024-12": 0, "2025-01": 6, "2025-03": 1},
        Lake={"2024-12": 5},
        hill={"2025-01": 2},
    )
    assert_same_rows(
        ask(reporting.like_for_like_change, rows),
        [("2025-01", "A", 1, 1, 1, 5.0, 6.0, 2.0, 5.0, 8.0)],
    )


def test_dashboard_slices_distinguish_null_dimension_from_total(ask):
    rows = make_file_rows({"region": None, "value": "20"}, {}, {"team": "Lake"})
    result_df = ask(reporting.dashboard_slices, rows).filter(
        "NOT by_gender AND NOT by_age_band"
    )
    assert_same_rows(
        result_df.select("by_region", "region", *result_df.columns[-3:]),
        [
            (False, None, 40.0, 2, 1.0),
            (True, None, 20.0, 1, 0.5),
            (True, "North", 20.0, 2, 0.5),
        ],
    )


def test_team_contributions_break_ties_by_name_and_have_null_shares_for_zero_total(ask):
    rows = build_monthly_files(
        a={"2025-01": 1, "2025-02": 0}, B={"2025-01": 1}, c={"2025-01": 2}
    )
    assert_same_rows(
        ask(reporting.team_contributions, rows).drop("report_month", "indicator_code"),
        [
            ("c", 2.0, 1, 0.5, 0.5),
            ("B", 1.0, 2, 0.25, 0.75),
            ("a", 1.0, 3, 0.25, 1.0),
            ("a", 0.0, 1, None, None),
        ],
    )


def test_repeated_outlier_counts_as_duplicate(ask):
    rows = make_file_rows(*[{}] * 10, *[{"value": "150", "age_band": None}] * 2)
    assert_same_rows(
        ask(reporting.warning_impact, rows),
        [("2025-01", "A", 400.0, 150.0, 150.0, 100.0, 0.5, 0.125)],
    )


def test_stream_duplicates_are_ordered_by_row_position_not_arrival(ask):
    rows = make_file_rows(
        {"age_band": ""}, {"region": "Nrth"}, {"value": "x"}, {}, age_band=None
    )
    result_df = ask(streams.stream_duplicate_keys, rows[::-1])
    assert_same_rows(
        result_df.select(result_df.columns[5:]), [("North", "Female", None, 1, 3, 2)]
    )


def test_only_totals_changed_by_later_batch_are_restated(ask):
    rows = make_file_rows_from_values([8]) + make_file_rows(
        {"report_month": "2025-01", "value": "72"}, {}, month="2025-03"
    )
    assert_same_rows(
        ask(reporting.restated_totals, rows),
        [
            ("2025-01", "A", "2025-01", 8.0, 8.0, 0.01),
            ("2025-01", "A", "2025-03", 72.0, 80.0, 0.1),
        ],
    )


def test_indicator_is_due_only_once_issued_and_all_rejected_is_distinct_status(ask):
    def make_registry_row(code, frequency):
        return {"indicator_code": code, "frequency": frequency, "owner": " Water "}

    editions = make_edition_rows("2025-01-01", make_registry_row("A", "Monthly"))
    editions += make_edition_rows(
        "2025-03-31",
        make_registry_row("A", "quarterly"),
        make_registry_row("NEW", "monthly"),
    )
    rows = build_monthly_files(Hill={"2025-01": 1, "2025-02": "x", "2025-03": "x"})
    assert_same_rows(
        ask(follow_up.overdue_indicators, rows, registry_editions=editions),
        [
            ("A", "2025-02", "Water", 1, "2025-01", "all_rejected"),
            ("NEW", "2025-03", "Water", 1, None, "not_reported"),
        ],
    )


def test_arrival_delays_are_measured_in_utc_days(ask):
    rows = make_file_rows(
        {},
        {"received_at": datetime(2025, 1, 30, tzinfo=UTC)},
        {"team": None, "submitted_on": "soon"},
    )
    result_df = ask(follow_up.arrival_delays, rows)
    assert_same_rows(
        result_df, [("2025-01", "Hill", -1, 3, 2), ("2025-01", None, 3, 3, None)]
    )
