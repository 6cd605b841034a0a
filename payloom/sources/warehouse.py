"""Catalog tables partitioned by processing date, with each partition published atomically."""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from payloom.sources.layouts import conform_to_schema
from payloom.sources.parquet import write_and_read_back

PARTITION_COLUMN = "processing_date"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_database(spark: SparkSession, name: str, location: str) -> None:
    """Create a database at ``location`` if it does not already exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS IDENTIFIER({_quote_sql_string(name)}) LOCATION {_quote_sql_string(location)}"
    )


class DayPartition:
    """One date partition of a catalog table. The table is created with ``schema`` if missing.

    New rows are written to a staging folder, and publishing points the partition at it. Readers
    see either the old or the new rows, reruns are idempotent, and no file is overwritten.
    """

    def __init__(self, spark: SparkSession, table: str, day: date, schema: StructType):
        self.spark = spark
        self.table = table
        self.day = day
        self._name = f"IDENTIFIER({_quote_sql_string(table)})"
        data_schema = StructType(
            [field for field in schema if field.name != PARTITION_COLUMN]
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._name} ({data_schema.toNullable().toDDL()}, {PARTITION_COLUMN} DATE)"
            f" USING parquet PARTITIONED BY ({PARTITION_COLUMN})"
        )
        conform_to_schema(spark.table(table), data_schema.toNullable())
        location_df = spark.sql(f"DESCRIBE EXTENDED {self._name}").filter(
            "col_name = 'Location'"
        )
        self._folder = f"{location_df.first().data_type}/run-{uuid.uuid4().hex}"

    def stage(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to the staging folder, not yet visible to readers, and read it back."""
        return write_and_read_back(df.drop(PARTITION_COLUMN), self._folder)

    def publish(self) -> DataFrame:
        """Point the partition at the staged data and return its rows as read from the table."""
        partition_spec = f"PARTITION ({PARTITION_COLUMN} = '{self.day}')"
        location = _quote_sql_string(self._folder)
        self.spark.sql(
            f"ALTER TABLE {self._name} ADD IF NOT EXISTS {partition_spec} LOCATION {location}"
        )
        self.spark.sql(
            f"ALTER TABLE {self._name} {partition_spec} SET LOCATION {location}"
        )
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table).filter(F.col(PARTITION_COLUMN) == self.day)
