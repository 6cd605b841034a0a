"""Read and write UTF-8 CSV files that round-trip losslessly.

Values are quoted where needed and quotes are escaped by doubling. Null is an empty field and an
empty string is ``""``. Timestamps include microseconds and the UTC offset.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from payloom.session import WRITE_SETTINGS, default_settings

# Multiline CSV files are not splittable, so keep each one small enough for a single task.
RECORDS_PER_FILE = 500_000

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def write_delimited(rows: DataFrame, folder: str) -> None:
    """Write the rows to a new directory as CSV files, each with a header."""
    with default_settings(rows.sparkSession, WRITE_SETTINGS):
        rows.write.options(**_CSV_OPTIONS, maxRecordsPerFile=RECORDS_PER_FILE).csv(
            folder
        )


def read_delimited(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read CSV files in this format, failing on any header or record that violates ``schema``."""
    # By default Spark also reads "" as null. A random nullValue matches no real value, so only
    # unquoted empty fields become null.
    strict_options = {
        "mode": "FAILFAST",
        "enforceSchema": False,
        "nullValue": uuid.uuid4().hex,
    }
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, **strict_options, multiLine=True)
        .csv(folder)
    )
