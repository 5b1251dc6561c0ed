"""Helpers for measuring how much data Spark reads and shuffles to compute a DataFrame."""

from pyspark import Accumulator
from pyspark.sql import DataFrame


def measure_shuffle_metric(df: DataFrame, metric: str = "shuffleRecordsWritten") -> int:
    """Execute the DataFrame and sum a metric across the shuffle exchanges in its physical plan."""

    def sum_metric(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_metric(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_metric(node.plan())
        node_value = (
            node.metrics().apply(metric).value()
            if node_type == "ShuffleExchangeExec"
            else 0
        )
        return node_value + sum(
            sum_metric(node.children().apply(n)) for n in range(node.children().size())
        )

    df.collect()
    return sum_metric(df._jdf.queryExecution().executedPlan())


def with_read_counter(df: DataFrame, rows_read: Accumulator) -> DataFrame:
    """Return the rows unchanged, incrementing `rows_read` each time they are read."""

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema)
