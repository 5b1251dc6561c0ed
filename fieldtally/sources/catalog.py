"""A warehouse whose tables and reporting views can be queried by name in SQL."""

import re
from threading import Lock
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from fieldtally.functions.dates import DATE_LENGTH
from fieldtally.sources.warehouse import (
    CLEAN,
    EXCEPTIONS,
    MART,
    OTHER_PERIOD,
    PERIOD,
    RAW,
    REGISTRY,
    Table,
    Warehouse,
)

PUBLISHED_TABLES = (RAW, CLEAN, EXCEPTIONS, MART, REGISTRY)

# `{database}` is a placeholder for the warehouse's database name.
VIEWS = {
    "vw_indicator_summary_national": f"""
        WITH totals AS (
            SELECT report_month, indicator_code,
                   sum(actual_value) AS actual_value, max(baseline) AS baseline, max(target) AS target
            FROM {{database}}.{MART.name} GROUP BY ALL
        )
        SELECT report_month, indicator_code, indicator_name, actual_value, totals.baseline, totals.target,
               round(try_divide(actual_value, totals.target), 4) AS progress_to_target
        FROM totals JOIN {{database}}.{REGISTRY.name} USING (indicator_code)""",
    "vw_indicator_trend_national": "SELECT * EXCEPT (baseline) FROM {database}.vw_indicator_summary_national",
    "vw_dq_exceptions_monthly": f"""
        SELECT report_month, severity, count(*) AS n FROM {{database}}.{EXCEPTIONS.name} GROUP BY ALL""",
    "vw_late_reporting_flags": f"""
        SELECT report_month, team, count(*) AS flagged_rows
        FROM {{database}}.{RAW.name} WHERE coalesce(length(submitted_on), 0) < {DATE_LENGTH} GROUP BY ALL""",
}

# The current database is shared by all threads of a Spark session.
_DATABASE_SWITCH_LOCK = Lock()


class PublishedWarehouse(Warehouse):
    """A warehouse registered as external tables and views in a Spark catalog database.

    Initialization registers missing objects and discovers partitions without loading or moving
    any data. This is needed because Spark's default catalog does not persist across sessions.
    Writes through this instance are visible immediately. Call `refresh` after writes by another job.

    Each table is registered as `stored_<name>`, with a `<name>` view that hides storage-only columns.
    """

    def __init__(self, spark: SparkSession, root: str, database: str) -> None:
        if not re.fullmatch(r"\w+", database, re.ASCII):
            raise ValueError(f"{database!r} is not a valid database name")
        super().__init__(spark, root)
        self.database = database
        self._create_database()
        for table in PUBLISHED_TABLES:
            self._create_table(table)
        for name, query in VIEWS.items():
            self._create_view(name, query.format(database=database))
        self.refresh()

    def sql(self, query: str, **parameters: object) -> DataFrame:
        """Run SQL against the warehouse database, binding `parameters` to named markers such as `:month`."""
        catalog = self.spark.catalog
        with _DATABASE_SWITCH_LOCK:
            previous_database = catalog.currentDatabase()
            catalog.setCurrentDatabase(self.database)
            try:
                return self.spark.sql(query, args=parameters)
            finally:
                catalog.setCurrentDatabase(previous_database)

    def inventory(self, month: str | None = None) -> DataFrame:
        """Return row counts per `report_month` for each table and view, optionally filtered to one month."""
        object_kinds = {
            table.name: "table" for table in PUBLISHED_TABLES
        } | dict.fromkeys(VIEWS, "view")
        counts_query = " UNION ALL ".join(
            f"SELECT '{name}' AS object_name, {'NULL' if name == REGISTRY.name else 'report_month'} AS report_month, "
            f"'{kind}' AS object_kind, count(*) AS row_count FROM {name} "
            + ("" if name == REGISTRY.name else "GROUP BY report_month")
            for name, kind in object_kinds.items()
        )
        return self.sql(
            f"SELECT * FROM ({counts_query}) WHERE :month IS NULL OR report_month = :month",
            month=month,
        )

    def refresh(self) -> None:
        """Sync the catalog's partition metadata with the files in storage."""
        for table in PUBLISHED_TABLES:
            self._written(table)

    def _written(self, table: Table) -> None:
        if table not in PUBLISHED_TABLES:
            return
        self.spark.sql(
            f"REPAIR TABLE {self.database}.stored_{table.name} SYNC PARTITIONS"
        )

    def _create_database(self) -> None:
        location = self.storage.absolute(f"{self.root}/_catalog")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION :home",
            args={"home": location},
        )
        if (
            self.storage.absolute(
                unquote(self.spark.catalog.getDatabase(self.database).locationUri)
            )
            != location
        ):
            raise ValueError(
                f"The database {self.database} does not belong to the warehouse at {self.root}"
            )

    def _create_table(self, table: Table) -> None:
        self.storage.make_folder(self.path(table))
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.database}.stored_{table.name} ({table.stored_schema.toDDL()}) "
            f"USING parquet PARTITIONED BY ({', '.join(table.layout)}) LOCATION :folder",
            args={"folder": self.storage.absolute(self.path(table))},
        )
        self._create_view(table.name, _published_table_sql(self.database, table))

    def _create_view(self, name: str, query: str) -> None:
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.database}.{name} AS {query}")


def _published_table_sql(database: str, table: Table) -> str:
    """Build the query that defines a table's public view."""
    columns = ", ".join(name for name in table.schema.names if name != "revision")
    query = f"SELECT {columns} FROM {database}.stored_{table.name}"
    if table.partition != PERIOD:
        return query
    # Read valid months from the partition column so that filters on `report_month` get partition pruning.
    valid_months_query = query.replace("report_month", f"{PERIOD} AS report_month")
    return f"{valid_months_query} WHERE {PERIOD} != '{OTHER_PERIOD}' UNION ALL {query} WHERE {PERIOD} = '{OTHER_PERIOD}'"
