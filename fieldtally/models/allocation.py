"""Allocate values with a missing or invalid region or gender across the valid breakdowns."""

from collections.abc import Sequence
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.functions.numbers import total
from fieldtally.schemas import NATIONAL_KEY
from fieldtally.settings import VALID_REGIONS

GENDERS = ("Female", "Male")


def allocate_breakdowns(
    clean: DataFrame,
    regions: Sequence[str] = VALID_REGIONS,
    genders: Sequence[str] = GENDERS,
    iterations: int = 20,
) -> DataFrame:
    """Estimate each region and gender cell so that the cells sum to the national total.

    A row is compatible with the cells that match its valid breakdowns. Starting from uniform estimates,
    each expectation-maximization iteration splits every row across its compatible cells in proportion to
    the current estimates. Rows with the same compatible cells are equivalent and are pre-aggregated, so
    the iterations run on one small contingency table per month and indicator, where row 0 and column 0
    mean "any".
    """
    shape = (len(regions) + 1, len(genders) + 1)
    flat_index = _category_index("region", regions) * shape[1] + _category_index(
        "gender", genders
    )
    tables = (
        clean.groupBy(*NATIONAL_KEY, flat_index.alias("slot"))
        .agg(F.sum("value").alias("value"))
        .groupBy(*NATIONAL_KEY)
        .agg(
            F.array(
                *[
                    total("value", F.expr(f"slot = {n}"))
                    for n in range(shape[0] * shape[1])
                ]
            ).alias("reported")
        )
    )

    @F.pandas_udf("array<double>")
    def estimate(reported: pd.Series) -> pd.Series:
        table = np.array(reported.tolist(), dtype=float).reshape(-1, *shape)
        observed = table[:, 1:, 1:]
        unallocated_by_axes = {
            2: table[:, 1:, :1],
            1: table[:, :1, 1:],
            (1, 2): table[:, :1, :1],
        }
        estimates = np.ones_like(observed)
        for _ in range(iterations):
            next_estimates = observed.copy()
            for axes, values in unallocated_by_axes.items():
                weights = np.where(
                    estimates.sum(axes, keepdims=True) > 0, estimates, 1.0
                )
                next_estimates += values * (weights / weights.sum(axes, keepdims=True))
            estimates = next_estimates
        table[:, 1:, 1:] = estimates
        return pd.Series(
            list(table.reshape(len(table), shape[0] * shape[1])), dtype=object
        )

    valid_cells = [
        F.struct(
            F.lit(region).alias("region"),
            F.lit(gender).alias("gender"),
            F.lit(r * shape[1] + g).alias("slot"),
        )
        for (r, region), (g, gender) in product(
            enumerate(regions, 1), enumerate(genders, 1)
        )
    ]
    return (
        tables.withColumn("estimated", estimate("reported"))
        .select("*", F.inline(F.array(*valid_cells)))
        .select(
            *NATIONAL_KEY,
            "region",
            "gender",
            F.get("reported", "slot").alias("reported_value"),
            F.get("estimated", "slot").alias("estimated_value"),
        )
    )


def _category_index(column: str, categories: Sequence[str]) -> Column:
    """Return the 1-based index of the column's value in `categories`, or 0 if it is null or not listed."""
    return F.coalesce(
        F.array_position(F.lit(list(categories)), F.col(column)), F.lit(0)
    )
