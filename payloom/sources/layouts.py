"""Validate every file in a feed against the feed's declared schema.

Spark infers a directory's schema from one file and fills in nulls for columns missing from the
others. To catch this, executors read every Parquet footer and one file per distinct schema is
validated.
"""

import hashlib
from collections.abc import Iterator, Sequence
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from payloom.errors import LayoutError

_FILES_PER_TASK = 200


def _find_schema_mismatches(
    actual: StructType, expected: StructType, prefix: str = ""
) -> Iterator[str]:
    actual_types = {field.name.lower(): field.dataType for field in actual}
    for field in expected:
        name = prefix + field.name
        expected_type = field.dataType
        actual_type = actual_types.get(field.name)
        if actual_type is None:
            yield f"{name} is missing"
        elif isinstance(expected_type, StructType) and isinstance(
            actual_type, StructType
        ):
            yield from _find_schema_mismatches(actual_type, expected_type, f"{name}.")
        elif actual_type != expected_type:
            yield f"{name} is {actual_type.simpleString()}, not {expected_type.simpleString()}"


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the fields of ``schema`` in order, matching names case-insensitively.

    Extra fields are dropped. A missing field or type mismatch raises ``LayoutError`` instead of
    letting Spark fill in nulls.
    """
    if df.schema == schema:
        return df
    if mismatches := list(_find_schema_mismatches(df.schema, schema)):
        raise LayoutError("; ".join(mismatches))
    return df.to(schema)


def _pick_file_per_schema(spark: SparkSession, uris: Sequence[str]) -> list[str]:
    """Return one file per distinct footer schema, plus every file that PyArrow cannot open."""
    if len(uris) < 2:
        return list(uris)

    # Nested so that they are pickled by value and executors do not need this package installed.
    def fingerprint_schema(uri: str) -> str:
        try:
            schema = pq.read_schema(uri.replace("s3a://", "s3://", 1))
        except (OSError, pa.ArrowException):
            return uri
        return hashlib.sha256(schema.remove_metadata().serialize()).hexdigest()

    def read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "layout", pa.array(map(fingerprint_schema, batch["uri"].to_pylist()))
            )

    uris_df = spark.createDataFrame(pa.table({"uri": uris}))
    footers = uris_df.repartition(len(uris) // _FILES_PER_TASK + 1).mapInArrow(
        read_footers, "uri string, layout string"
    )
    return sorted(
        uri for _, uri in footers.groupBy("layout").agg(F.min("uri")).collect()
    )


def _footer_matches_schema(uri: str, schema: StructType) -> bool:
    """Return True if the footer alone confirms a match with ``schema``, avoiding a Spark job."""
    try:
        footer_schema = from_arrow_schema(
            pq.read_schema(uri), prefer_timestamp_ntz=True
        )
    except (OSError, TypeError, pa.ArrowException):
        return False
    return not any(_find_schema_mismatches(footer_schema, schema))


def validate_file_schemas(
    spark: SparkSession, uris: Sequence[str], schema: StructType
) -> None:
    """Raise ``LayoutError`` if any of the Parquet files has a missing field or type mismatch."""
    for uri in _pick_file_per_schema(spark, uris):
        # Partition columns are encoded in the directory name rather than stored in the file.
        data_schema = StructType(
            [field for field in schema if f"/{field.name}=" not in uri.lower()]
        )
        if _footer_matches_schema(uri, data_schema):
            continue
        if mismatches := list(
            _find_schema_mismatches(
                spark.read.parquet(unquote(uri)).schema, data_schema
            )
        ):
            raise LayoutError(f"{uri}: {'; '.join(mismatches)}")
