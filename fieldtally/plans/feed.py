"""Load a single-table feed that has source-specific column names and no row index."""

from pyspark.sql import DataFrame

from fieldtally.operators.audit import with_row_outcomes
from fieldtally.operators.headers import conform_table
from fieldtally.operators.months import batch_months
from fieldtally.operators.standardize import with_row_index
from fieldtally.plans.load import Load
from fieldtally.plans.monthly import OutputFolder
from fieldtally.runtime import scratch_scope
from fieldtally.schemas import SUBMISSION_COLUMNS, FILE_KEY, ROW_KEY
from fieldtally.settings import DEFAULT_SETTINGS, Settings
from fieldtally.sources.warehouse import CLEAN, EXCEPTIONS, RAW, Warehouse


@scratch_scope()
def load_feed(
    feed: DataFrame,
    order_column: str,
    output_path: str,
    registry: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> Warehouse:
    """Overwrite the feed's months in all layers, rebuild the mart, and return the warehouse.

    The feed must have `batch_month`, `source_file` and an `order_column` that increases within each file. Other
    columns are matched by name, like sheet headers. No task has to hold an entire file, regardless of its size.
    """
    if missing_columns := [
        name for name in (*FILE_KEY, order_column) if name not in feed.columns
    ]:
        raise ValueError(f"The feed has no column {', '.join(missing_columns)}")
    loader = Load(
        Warehouse(feed.sparkSession, OutputFolder(output_path).tables), settings
    )
    loader.store_registry(registry)
    conformed = conform_table(feed, [*FILE_KEY, order_column], settings).toDF(
        *FILE_KEY, "line_order", *SUBMISSION_COLUMNS
    )
    loader.store_layers(
        with_row_index(conformed, ["line_order"]), batch_months(conformed)
    )
    return loader.warehouse


def get_stored_row_status(warehouse: Warehouse) -> DataFrame:
    """Return each raw row with its logged rule failures and whether it is in the clean table."""
    outcomes = with_row_outcomes(*map(warehouse.read, (RAW, CLEAN, EXCEPTIONS)))
    return outcomes.select(*ROW_KEY, *SUBMISSION_COLUMNS, "failed_rules", "accepted")
