"""Predict a file's resubmission risk from its first version."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.functions.text import is_blank
from fieldtally.models.allocation import GENDERS
from fieldtally.operators.months import batch_months, filter_by_months
from fieldtally.operators.standardize import standardize
from fieldtally.operators.validation import fails_any, validate
from fieldtally.runtime import checkpoint
from fieldtally.schemas import FILE_KEY
from fieldtally.settings import DEFAULT_SETTINGS, Rule, Settings

# Rule groups whose failures are counted per file. None of these rules requires a shuffle.
FAULT_RULE_GROUPS = (
    [
        Rule.MISSING_MONTH,
        Rule.MISSING_TEAM,
        Rule.UNKNOWN_CODE,
        Rule.NOT_NUMERIC,
        Rule.NEGATIVE,
    ],
    [Rule.UNKNOWN_CODE],
    [Rule.NOT_NUMERIC, Rule.NEGATIVE],
    [Rule.MISSING_REGION, Rule.INVALID_REGION],
    [Rule.DATE_SHAPE],
)
# Additive smoothing: pseudo-counts at a typical fault rate keep small files from getting extreme rates.
PRIOR_ROWS = 10
PRIOR_FAULT_RATE = 0.03


def file_features(
    rows: DataFrame, registry: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per file with `features`: its smoothed row count and fault rates, log-transformed."""
    rules = {rule for rule_group in FAULT_RULE_GROUPS for rule in rule_group}
    validated = validate(standardize(rows, settings), registry, settings, rules).rows
    fault_conditions = [
        *[fails_any(*rule_group) for rule_group in FAULT_RULE_GROUPS],
        ~F.coalesce(F.col("gender").isin(*GENDERS), F.lit(False)),
        is_blank(F.col("age_band")),
    ]
    smoothed_count = F.count("*") + PRIOR_ROWS
    rates = [
        (F.count_if(condition) + PRIOR_ROWS * PRIOR_FAULT_RATE) / smoothed_count
        for condition in fault_conditions
    ]
    return validated.groupBy(*FILE_KEY).agg(
        F.array(*map(F.log, [smoothed_count, *rates])).alias("features")
    )


def score_risk(training: DataFrame, files: DataFrame) -> DataFrame:
    """Add `risk` to the output of `file_features`, using logistic regression trained on the `resubmitted` label.

    If either class is missing from the training set, every file gets the smoothed training base rate.
    """
    num_files, num_resubmitted = training.agg(
        F.count("*"), F.count_if("resubmitted")
    ).first()
    if num_resubmitted in (0, num_files):
        return files.withColumn("risk", F.lit((num_resubmitted + 1) / (num_files + 2)))
    vector = array_to_vector("features").alias("vector")
    estimator = LogisticRegression(featuresCol="vector", regParam=0.01, tol=1e-4)
    model = estimator.fit(
        training.select(vector, F.col("resubmitted").cast("double").alias("label"))
    )
    scored = model.transform(files.select("*", vector))
    return scored.select(
        *files.columns, F.get(vector_to_array("probability"), 1).alias("risk")
    )


def backtest_risk(
    rows: DataFrame,
    resubmitted: DataFrame,
    registry: DataFrame,
    holdout_months: int = 3,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Score the files from the last `holdout_months` months with resubmissions, training on the earlier ones.

    Months without any resubmission are excluded because no corrections were requested in them.
    """
    labels = (
        resubmitted.select(*FILE_KEY).distinct().withColumn("resubmitted", F.lit(True))
    )
    features = file_features(
        filter_by_months(rows, batch_months(resubmitted)), registry, settings
    )
    files = checkpoint(
        features.join(labels, FILE_KEY, "left").fillna({"resubmitted": False})
    )
    months = batch_months(files)
    training = filter_by_months(files, months[:-holdout_months])
    holdout = filter_by_months(files, months[-holdout_months:])
    return score_risk(training, holdout).select(*FILE_KEY, "resubmitted", "risk")
