"""Helpers for building test feeds and comparing results."""

import io
import math
import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from payloom.operators.skew import HOT_ROWS_SETTING, HotKeys
from payloom.sources import files, parquet, tables
from payloom.sources.schemas import FEED_SCHEMAS
from payloom.sources.sizes import SMALL_INPUT_SETTING
from payloom.sqlspec import common_tables, load_sql_statements

SQL_STATEMENTS = load_sql_statements()

# Force small test inputs through the code paths for large, skewed data.
LARGE_INPUT_SETTINGS = {
    SMALL_INPUT_SETTING: "-1",
    HOT_ROWS_SETTING: "4",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

START = datetime(2024, 3, 4, 12, tzinfo=UTC)


def data_dir(name: str) -> str:
    """Return the directory of a shared test dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def at(**offset: float) -> datetime:
    """Return a timestamp offset from ``START`` (a Monday at noon UTC)."""
    return START + timedelta(**offset)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at(marker: str) -> Iterator[None]:
    """Inject and expect a crash just before the job publishes a path containing ``marker``."""
    original_publish = files.publish_json

    def publish_or_crash(spark: SparkSession, path: str, content: dict) -> None:
        if marker in path:
            raise SimulatedCrash(f"stopped before {marker}")
        original_publish(spark, path, content)

    with mock.patch.object(files, "publish_json", publish_or_crash):
        with pytest.raises(
            (SimulatedCrash, StreamingQueryException), match="stopped before"
        ):
            yield


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema such as ``key string, amount long``."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def feed(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame from rows using the named feed's schema."""
    return spark.createDataFrame(make_arrow_feed(name, rows), FEED_SCHEMAS[name])


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def hashes(spark: SparkSession, *keys: str, parts: int = 4) -> HotKeys:
    """Build a ``HotKeys`` mapping from each string key's xxhash64 to ``parts``."""
    if not keys:
        return {}
    key_hashes = (
        spark.range(1).select(*(F.xxhash64(F.lit(key)) for key in keys)).first()
    )
    return dict.fromkeys(key_hashes, parts)


def count_rows_per_partition(df: DataFrame) -> list[int]:
    """Return the row count of each non-empty partition."""
    return [count for _, count in df.groupBy(F.spark_partition_id()).count().collect()]


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


@contextmanager
def steps_without(pattern: str) -> Iterator[None]:
    """Fail if the plan of any intermediate result written in the block matches ``pattern``."""
    original_write = parquet.write_parquet

    def check_plan_and_write(df: DataFrame, *args: str | None) -> None:
        assert not re.search(pattern, get_physical_plan(df))
        original_write(df, *args)

    with mock.patch.object(parquet, "write_parquet", check_plan_and_write):
        yield


@contextmanager
def shuffles_by_step() -> Iterator[list[Counter]]:
    """Record how many shuffles include each column, for every DataFrame written in the block."""
    original_write = parquet.write_parquet
    shuffle_counts = []

    def count_shuffles_and_write(df: DataFrame, *args: str | None) -> None:
        inputs = re.findall(
            r"\) Exchange\nInput (.*)", get_physical_plan(df, "formatted")
        )
        shuffle_counts.append(
            Counter(name for line in inputs for name in {*re.findall(r"(\w+)#", line)})
        )
        original_write(df, *args)

    with (
        mock.patch.object(parquet, "write_parquet", count_shuffles_and_write),
        mock.patch.object(tables, "write_parquet", count_shuffles_and_write),
    ):
        yield shuffle_counts


def make_arrow_feed(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build a feed's Arrow table. Required report fields get defaults; others default to null."""
    rows = list(rows)
    unknown_fields = {field for row in rows for field in row} - set(
        FEED_SCHEMAS[name].names
    )
    assert not unknown_fields, unknown_fields
    if name == "payment_reports":
        rows = [
            {
                "report_id": i,
                "src_txn_id": f"p{i}",
                "received_at": START,
                "amount": 1.0,
                **row,
            }
            for i, row in enumerate(rows, start=1)
        ]
    return pa.Table.from_pylist(rows, to_arrow_schema(FEED_SCHEMAS[name]))


def append_feed_file(
    feeds_dir: Path, name: str, rows: pa.Table | Iterable[Mapping]
) -> None:
    """Append rows to a feed as a new Parquet part file."""
    target = feeds_dir / f"{name}.parquet"
    target.mkdir(parents=True, exist_ok=True)
    table = rows if isinstance(rows, pa.Table) else make_arrow_feed(name, rows)
    pq.write_table(table, target / f"part-{len(list(target.iterdir())):03d}.parquet")


def write_feeds(feeds_dir: Path, **feeds: Iterable[Mapping]) -> str:
    """Write every feed, empty unless rows are provided, and return the directory path."""
    for name in FEED_SCHEMAS:
        append_feed_file(feeds_dir, name, feeds.pop(name, ()))
    assert not feeds, feeds
    return str(feeds_dir)


def run_duckdb_query(feeds_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the feeds in ``feeds_dir``."""
    with duckdb.connect() as connection:
        for name in FEED_SCHEMAS:
            path = Path(feeds_dir) / f"{name}.parquet"
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source}')"
            )
        return pa.table(connection.sql(sql))


def query_with_shared_ctes(feeds_dir: str, sql: str) -> list[tuple]:
    """Run a query with the SQL spec's shared CTEs in scope and return its rows as tuples."""
    result = run_duckdb_query(feeds_dir, common_tables() + sql)
    return list(zip(*(column.to_pylist() for column in result.columns)))


def _normalize_value(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.12g}")
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    return tuple(value) if isinstance(value, list) else value


def to_multiset(rows: DataFrame | pa.Table | Iterable[tuple]) -> Counter:
    """Return a multiset of row tuples, with UTC timestamps and doubles to 12 significant digits."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def assert_rows_equal(actual, expected) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} surplus, like {unexpected[:3]}; {len(missing)} missing, like {missing[:3]}"


def assert_matches_sql_spec(result_df: DataFrame, job_name: str, feeds_dir: str) -> int:
    """Assert that the schema and rows match the job's SQL spec, and return the row count."""
    actual = result_df.toArrow()
    expected = run_duckdb_query(feeds_dir, SQL_STATEMENTS[job_name])

    def get_dtypes(table: pa.Table) -> list[tuple[str, str]]:
        return [
            (field.name, str(field.type).partition(", tz=")[0])
            for field in table.schema
        ]

    assert get_dtypes(actual) == get_dtypes(expected)
    sort_keys = [(column, "ascending") for column in actual.column_names]
    if actual.sort_by(sort_keys).cast(expected.schema) != expected.sort_by(sort_keys):
        # The slower comparison tolerates floating-point rounding and reports the differing rows.
        assert_rows_equal(actual, expected)
    return len(actual)
