"""Tests for performance and safety on a cluster: query plans, scratch space and data skew."""

import random
import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fieldtally.models.imputation import Effects, ValueModel
from fieldtally.operators.revisions import diff_observations
from fieldtally.operators.running import with_running_totals
from fieldtally.operators.standardize import standardize
from fieldtally.operators.validation import validate
from fieldtally.plans.load import Load
from fieldtally.queries import reporting, validation
from fieldtally.runtime import (
    materialize,
    run_concurrently,
    create_scratch_folder,
    scratch_scope,
)
from fieldtally.schemas import OBSERVATION_KEY
from fieldtally.settings import Settings
from fieldtally.sources.tables import read_table
from fieldtally.sources.warehouse import EXCEPTIONS, Warehouse
from tests.builders import make_file_rows_from_values, make_df
from tests.comparing import assert_same_rows


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def get_plan(query):
        query(spark, data_dir).explain()
        return capsys.readouterr().out

    return get_plan


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (validation.clean_submissions, 0),
        (validation.dq_required_fields, 0),
        (validation.dq_exceptions, 1),
        (validation.outlier_peeling, 1),
        (reporting.gold_indicator_mart, 1),
        (reporting.national_summary, 1),
    ],
)
def test_core_queries_run_in_jvm_with_minimal_shuffles(plan_of, query, shuffles):
    plan = plan_of(query)
    assert len(re.findall(r"\bExchange ", plan)) == shuffles
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)


def test_national_summary_prunes_scan_to_four_columns(plan_of):
    read_schema = "ReadSchema: struct<report_month:string,team:string,indicator_code:string,value:string>"
    assert read_schema in plan_of(reporting.national_summary)


def test_rank_limit_is_applied_before_shuffle(plan_of):
    assert re.search("WindowGroupLimit.*Partial", plan_of(reporting.top_late_teams))


def test_validation_distributes_single_key_file_across_tasks(like_a_cluster, registry):
    df = make_df(
        like_a_cluster, make_file_rows_from_values([1] * 3999 + [50], age_band="18-29")
    )
    exceptions_df = validate(
        standardize(df), registry, Settings(block_rows=50)
    ).exceptions()
    rows_per_task = [
        row["count"]
        for row in exceptions_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_task) == 4000
    assert max(rows_per_task) < 4000 / 3


def test_imputation_distributes_single_team_across_tasks(like_a_cluster):
    constant_columns = [
        F.lit("same").alias(name) for name in ("batch_month", *OBSERVATION_KEY)
    ]
    df = like_a_cluster.range(4000).select(
        *constant_columns, F.expr("string(id % 97) source_file"), F.expr("id row_idx")
    )
    effect_df = like_a_cluster.range(1).selectExpr(
        "xxhash64('same') AS by_team", "1D AS effect"
    )
    model = ValueModel(
        Effects(0.0, {"by_team": effect_df}), Effects(0.0, {"by_team": effect_df})
    )
    rows_per_task = (
        model.estimate(df).groupBy(F.spark_partition_id()).count().toPandas()["count"]
    )
    assert rows_per_task.sum() == 4000 and rows_per_task.max() < 4000 / 3


def test_exception_write_distributes_single_month_across_tasks(
    like_a_cluster, registry, tmp_path
):
    small_file_rows = [
        row
        for n in range(200)
        for row in make_file_rows_from_values([-1] * 10, name=f"{n}.csv")
    ]
    loader = Load(Warehouse(like_a_cluster, str(tmp_path), buckets=16, lane_rows=100))
    loader.store_registry(registry)
    loader.store_exceptions(
        loader.raw_rows(
            make_df(
                like_a_cluster,
                small_file_rows + make_file_rows_from_values([-1] * 2000),
            )
        ),
        ["2025-01"],
    )
    task_id = F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1)
    rows_per_task = (
        loader.warehouse.read(EXCEPTIONS).groupBy(task_id).count().toPandas()["count"]
    )
    assert rows_per_task.sum() == 4000 and rows_per_task.max() < 4000 / 3


def test_running_totals_match_window_function_and_split_skewed_group(like_a_cluster):
    rng = random.Random(5)
    rows = [
        (rng.choice(["hot"] * 6 + [None] * 3 + [str(n % 40)]), n, rng.randrange(9))
        for n in range(3000)
    ]
    rows = like_a_cluster.createDataFrame(rows, "team string, position int, amount int")
    team_window = Window.partitionBy("team")
    expected_df = rows.select(
        "*",
        F.sum("amount").over(team_window.orderBy(F.desc("position"))),
        F.sum("amount").over(team_window),
    )
    totals_df = with_running_totals(rows, ["team"], [F.desc("position")], ["amount"])
    assert_same_rows(totals_df, expected_df)
    hot_key_df = totals_df.withColumn("task", F.spark_partition_id()).where(
        "team = 'hot' AND running_amount >= 0"
    )
    assert hot_key_df.select("task").distinct().count() > 2


def test_materialize_writes_under_session_checkpoint_dir(spark):
    materialized_path = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert materialized_path.is_relative_to(urlparse(checkpoint_dir).path)


def test_scratch_scope_removes_only_folders_created_inside_it(spark):
    before = create_scratch_folder(spark, "before")
    with scratch_scope():
        inside = [
            create_scratch_folder(spark, "inside"),
            *run_concurrently(spark, lambda: create_scratch_folder(spark, "beside")),
        ]
    after = create_scratch_folder(spark, "after")
    assert [
        Path(urlparse(folder).path).exists() for folder in (before, *inside, after)
    ] == [True, False, False, True]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "frame")
