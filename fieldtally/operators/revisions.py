"""Revision handling for resubmitted files. Each revision is a complete file, and the highest supersedes the rest."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.functions.numbers import TOLERANCE
from fieldtally.operators.blocks import join_on_file, with_block
from fieldtally.operators.frames import union_by_name
from fieldtally.operators.months import batch_months, filter_by_months
from fieldtally.operators.standardize import standardize
from fieldtally.operators.validation import validate
from fieldtally.runtime import materialize
from fieldtally.schemas import SUBMISSION_COLUMNS, FILE_KEY, OBSERVATION_KEY, ROW_KEY
from fieldtally.settings import DEFAULT_SETTINGS, Settings


def get_latest_revisions(
    resubmitted: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each file's highest revision regardless of arrival order, dropping exact duplicates from retries."""
    max_revisions = materialize(
        resubmitted.groupBy(*FILE_KEY).agg(F.max("revision").alias("highest"))
    )
    joined = join_on_file(resubmitted, max_revisions, "inner", settings.block_rows)
    return (
        joined.filter("revision = highest")
        .select(*ROW_KEY, "revision", *SUBMISSION_COLUMNS)
        .distinct()
    )


def get_original_versions(
    originals: DataFrame, resubmitted: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the original rows of the resubmitted files. Months without a resubmission are not read."""
    files = materialize(resubmitted.select(*FILE_KEY).distinct())
    return join_on_file(
        filter_by_months(originals, batch_months(files)),
        files,
        "left_semi",
        settings.block_rows,
    )


def split_revisions(
    stored: DataFrame, incoming: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> tuple[DataFrame, DataFrame]:
    """Return the stored rows of redelivered revisions and the new incoming rows. Both include `revision`.

    A higher revision replaces the stored file, and additional rows of the same revision are appended.
    Lower revisions and duplicates from retries are ignored.
    """
    revisions = union_by_name(
        stored.selectExpr(*FILE_KEY, "revision AS held"),
        incoming.selectExpr(*FILE_KEY, "revision AS offered"),
    )
    files = materialize(
        revisions.groupBy(*FILE_KEY)
        .agg(F.max("held").alias("held"), F.max("offered").alias("offered"))
        .filter("held IS NULL OR offered >= held")
    )
    join_files = partial(join_on_file, block_rows=settings.block_rows)
    candidates = (
        join_files(incoming, files, "inner")
        .filter("revision = offered")
        .select(*ROW_KEY, "revision", *SUBMISSION_COLUMNS)
    )
    same_revision_files = materialize(files.filter("offered = held").select(*FILE_KEY))
    if same_revision_files.isEmpty():
        retained_rows = stored.limit(0)
    else:
        retained_rows = join_files(stored, same_revision_files, "left_semi")
        candidates = candidates.join(
            retained_rows.select(*ROW_KEY).hint("merge"), ROW_KEY, "left_anti"
        )
    # Deduplicate retries within each block. Keeping a file's rows together compresses several times better.
    new_rows = (
        with_block(candidates, settings.block_rows)
        .repartition(*FILE_KEY, "block")
        .distinct()
        .drop("block")
    )
    return retained_rows, new_rows.sortWithinPartitions(*ROW_KEY)


def diff_observations(
    originals: DataFrame, resubmitted: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the observations added, removed or changed between each resubmitted file's original and latest version.

    Rows are matched on the observation key, because row positions shift between versions.
    """
    old_rows = get_original_versions(originals, resubmitted, settings)
    new_rows = get_latest_revisions(resubmitted, settings)
    is_new = F.col("is_new")
    versions = union_by_name(
        old_rows.withColumn("is_new", F.lit(False)),
        new_rows.withColumn("is_new", F.lit(True)),
    )
    agg_exprs = {
        "old_rows": F.count_if(~is_new),
        "new_rows": F.count_if(is_new),
        "old_value": F.sum(F.when(~is_new, F.col("value"))),
        "new_value": F.sum(F.when(is_new, F.col("value"))),
    }
    change_type = F.expr(f"""
        CASE WHEN old_rows = 0 THEN 'added'
             WHEN new_rows = 0 THEN 'removed'
             WHEN old_rows != new_rows
               OR (old_value IS NULL) != (new_value IS NULL)
               OR abs(new_value - old_value) > {TOLERANCE} THEN 'changed' END""")
    return (
        standardize(versions, settings)
        .groupBy(*FILE_KEY, *OBSERVATION_KEY)
        .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
        .select(*FILE_KEY, *OBSERVATION_KEY, change_type.alias("change"), *agg_exprs)
        .filter("change IS NOT NULL")
    )


def compare_revision_exceptions(
    originals: DataFrame,
    resubmitted: DataFrame,
    registry: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compare exception counts between the original and latest version, per resubmitted file and rule."""
    old_rows = get_original_versions(originals, resubmitted, settings)
    # Prefix `batch_month` with a version tag so each version has its own file key and one pass validates both.
    versions = union_by_name(
        old_rows.withColumn("batch_month", F.expr("'0' || batch_month")),
        get_latest_revisions(resubmitted, settings).withColumn(
            "batch_month", F.expr("'1' || batch_month")
        ),
    )
    is_latest = F.col("batch_month").startswith("1")
    counts = (
        validate(standardize(versions, settings), registry, settings)
        .exceptions()
        .groupBy(
            F.expr("substring(batch_month, 2) AS batch_month"), "source_file", "rule_no"
        )
        .agg(
            F.count_if(~is_latest).alias("exceptions_before"),
            F.count_if(is_latest).alias("exceptions_after"),
        )
    )
    outcome = F.expr("""
        CASE WHEN exceptions_after = 0 THEN 'resolved'
             WHEN exceptions_before = 0 THEN 'new'
             WHEN exceptions_after < exceptions_before THEN 'fewer'
             WHEN exceptions_after = exceptions_before THEN 'same'
             ELSE 'more' END""")
    return counts.join(
        old_rows.select(*FILE_KEY).distinct(), FILE_KEY, "left_semi"
    ).withColumn("outcome", outcome)
