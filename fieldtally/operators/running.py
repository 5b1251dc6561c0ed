"""Running totals over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldtally.operators.frames import null_safe_join
from fieldtally.runtime import checkpoint


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add an inclusive cumulative sum `running_<name>` and a group total `total_<name>` for each value column.

    `order_by` must have no ties within a group. A plain window would sort each group in one task.
    Instead, rows are range-partitioned and summed within each partition, and groups that span
    partitions are adjusted with the subtotals of their other partitions.
    """
    # Range boundaries are sampled, so checkpoint to ensure both passes below see the same partitions.
    partitioned = checkpoint(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "slice", F.spark_partition_id()
        )
    )

    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy("slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy(*group_cols, "slice")
        .agg(*[F.sum(name).alias(name) for name in value_cols])
        .select(
            *group_cols,
            "slice",
            F.count("*").over(group_window).alias("slices"),
            *[
                F.sum(name).over(preceding_window).alias(f"running_{name}")
                for name in value_cols
            ],
            *[
                F.sum(name).over(group_window).alias(f"total_{name}")
                for name in value_cols
            ],
        )
        .filter("slices > 1")
    )

    local_window = Window.partitionBy("slice", *group_cols)
    running_window = local_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sums = {}
    for name in value_cols:
        sums[f"running_{name}"] = F.coalesce(f"running_{name}", F.lit(0)) + F.sum(
            name
        ).over(running_window)
        sums[f"total_{name}"] = F.coalesce(
            f"total_{name}", F.sum(name).over(local_window)
        )
    # Only a partition's first and last groups can span a boundary, so at most two rows per partition are broadcast.
    joined = null_safe_join(
        partitioned, F.broadcast(offsets), [*group_cols, "slice"], "left"
    )
    return joined.withColumns(sums).drop("slice", "slices")
