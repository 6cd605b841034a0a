"""Tests for reading feeds, parsing messages and round-tripping delimited files."""

import json
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from payloom import Feeds
from payloom.errors import LayoutError
from payloom.plans.loads.staging import (
    ledger_feed_load,
    ref_feed_load,
    report_feed_load,
)
from payloom.sources.delimited import read_delimited, write_delimited
from payloom.sources.messages import parse_messages
from payloom.sources.schemas import REPORT_SCHEMA, REPORT_BODY_SCHEMA
from payloom.sources.scratch import release_materialized, materialize, new_scratch_path
from payloom.streaming.aggregates import HourlyTotals
from tests.support import (
    START,
    make_arrow_feed,
    assert_rows_equal,
    collect_dicts,
    feed,
    make_df,
    append_feed_file,
    settings,
)


def test_schema_validation_ignores_column_case_and_order(spark, tmp_path):
    rows = make_arrow_feed("payment_reports", [{"currency": "CAD"}])
    input_table = rows.select(rows.column_names[::-1]).append_column("extra", [["x"]])
    uppercase_names = [name.upper() for name in input_table.column_names]
    append_feed_file(
        tmp_path, "payment_reports", input_table.rename_columns(uppercase_names)
    )
    reports = Feeds(spark, str(tmp_path)).reports
    assert reports.schema == REPORT_SCHEMA
    assert_rows_equal(reports, rows)


def test_missing_columns_and_wrong_types_fail_batch_and_stream_reads(spark, tmp_path):
    rows = make_arrow_feed("payment_reports", [{}]).drop_columns(["currency", "amount"])
    append_feed_file(
        tmp_path, "payment_reports", rows.append_column("amount", [["1.00"]])
    )
    feeds = Feeds(spark, str(tmp_path))
    for read in (feeds.read, feeds.stream):
        with pytest.raises(
            LayoutError, match="currency is missing; amount is string, not double"
        ):
            read("payment_reports")


def test_schema_validation_checks_nested_fields(spark, tmp_path):
    rows = make_arrow_feed("ref_codes", [{}]).drop_columns("source_json")
    append_feed_file(
        tmp_path,
        "ref_codes",
        rows.append_column("source_json", pa.array([{"fl_num": 1}])),
    )
    with pytest.raises(LayoutError, match="source_json.fl_num is bigint, not string"):
        Feeds(spark, str(tmp_path)).read("ref_codes")


@pytest.mark.parametrize(
    ("load", "name", "field", "value", "complaint"),
    [
        (
            report_feed_load,
            "payment_reports",
            "debtor_account",
            None,
            "debtor_account is missing",
        ),
        (
            report_feed_load,
            "payment_reports",
            "amount",
            "1",
            "amount is string, not double",
        ),
        (
            ledger_feed_load,
            "ledger_txns",
            "cad_equivalent_amt",
            None,
            "_amt is missing",
        ),
        (ref_feed_load, "ref_codes", "effective_to", None, "effective_to is missing"),
        (
            ref_feed_load,
            "ref_codes",
            "source_json",
            {"other": "x"},
            "json.fl_num is missing",
        ),
        (
            ref_feed_load,
            "ref_codes",
            "source_json",
            {"fl_num": 1},
            "json.fl_num is bigint",
        ),
    ],
)
def test_schema_mismatch_in_single_file_fails_load(
    spark, tmp_path, load, name, field, value, complaint
):
    valid_rows = make_arrow_feed(name, [{}])
    append_feed_file(tmp_path, name, valid_rows)
    Feeds(spark, str(tmp_path)).read(name)
    invalid_rows = valid_rows.drop_columns(field)
    append_feed_file(
        tmp_path,
        name,
        (
            invalid_rows
            if value is None
            else invalid_rows.append_column(field, pa.array([value]))
        ),
    )
    append_feed_file(tmp_path, name, valid_rows)
    with pytest.raises(LayoutError, match=f"part-001.parquet: .*{complaint}"):
        load(spark, str(tmp_path))


def test_schema_validation_checks_files_on_hadoop_only_filesystem(spark, tmp_path):
    rows = make_arrow_feed("ref_codes", [{}])
    append_feed_file(tmp_path / "with space", "ref_codes", rows)
    append_feed_file(tmp_path / "with space", "ref_codes", rows.drop_columns("typ"))
    with settings(spark, {"fs.viewfs.mounttable.feeds.link./in": tmp_path.as_uri()}):
        with pytest.raises(LayoutError, match="typ is missing"):
            Feeds(spark, "viewfs://feeds/in/with space").read("ref_codes")


def test_schema_validation_accepts_partition_columns(spark, tmp_path):
    rows = make_arrow_feed(
        "ledger_txns", [{"processing_date": date(2024, 3, day)} for day in (1, 2)]
    )
    pq.write_to_dataset(rows, tmp_path / "ledger_txns.parquet", ["processing_date"])
    assert_rows_equal(Feeds(spark, str(tmp_path)).ledger, rows)


def test_schema_mismatch_fails_running_stream_before_commit(spark, tmp_path):
    rows = make_arrow_feed("payment_reports", [{"acceptance_date_time": START}] * 2)
    append_feed_file(tmp_path, "payment_reports", rows[:1])
    stream = Feeds(spark, str(tmp_path)).stream("payment_reports")
    job = HourlyTotals(spark, f"{tmp_path}/out")
    query = job.start(stream, every=timedelta(seconds=0.1))
    try:
        query.processAllAvailable()
        append_feed_file(tmp_path, "payment_reports", rows[1:].drop_columns("currency"))
        with pytest.raises(
            StreamingQueryException, match="LayoutError.*currency is missing"
        ):
            query.awaitTermination(120)
    finally:
        query.stop()
    with pytest.raises(LayoutError, match="currency is missing"):
        job.catch_up(stream)
    assert job.table.progress == {"batch_id": 0}


def test_reads_feed_from_catalog_table(spark):
    reports = feed(spark, "payment_reports", [{}, {}])
    reports.createOrReplaceGlobalTempView("staged")
    feeds = Feeds(spark, tables={"payment_reports": "global_temp.staged"})
    assert_rows_equal(feeds.reports, reports)
    with pytest.raises(LookupError, match="ledger_txns"):
        feeds.read("ledger_txns")


def parse_payloads(spark, payloads):
    messages = feed(
        spark, "report_messages", [{"payload": payload} for payload in payloads]
    )
    return collect_dicts(parse_messages(messages))


def test_parses_all_report_fields_from_payload(spark):
    body = {name: f' "{name}"\n🙂' for name in REPORT_BODY_SCHEMA.names} | {
        "amount": 0.1 + 0.2
    }
    payload = body | {
        "acceptance_date_time": "2024-03-04T07:00:00-05:00",
        "extra": {"amount": 1},
    }
    (message,) = parse_payloads(spark, [f" {json.dumps(payload)}\n"])
    assert {name: message[name] for name in body} == body | {
        "acceptance_date_time": START
    }


def test_payload_must_be_single_json_object(spark):
    # These payloads are intentionally invalid.
    invalid_payloads = [
        None,
        "",
        " ",
        "null",
        "1",
        '"{}"',
        "[{}]",
        "{",
        '{"a": 1,}',
        "{'a': 1}",
    ]
    invalid_payloads += ['{"a": NaN}', '{"a": 01}', '{"a": "\n"}']
    invalid_payloads += ["{}{}", "{},{}", "{} x", "{}]", "{},1]", '{},{"a":[']
    assert [
        message["is_object"]
        for message in parse_payloads(spark, ["{}", *invalid_payloads])
    ] == [
        True,
        *[False] * len(invalid_payloads),
    ]


def test_amount_must_be_json_number_and_id_json_string(spark):
    values = [
        "12",
        "-1.5e3",
        "123456789012345678901234567890",
        '"12"',
        "true",
        "null",
        "[1]",
        "{}",
    ]
    messages = parse_payloads(
        spark, [f'{{"amount": {value}, "src_txn_id": {value}}}' for value in values]
    )
    assert [message["amount"] for message in messages] == [
        *map(float, values[:3]),
        *[None] * 5,
    ]
    assert [message["id_is_text"] for message in messages] == [
        value == '"12"' for value in values
    ]
    assert all(message["is_object"] for message in messages)


def test_delimited_round_trip_preserves_strings_timestamps_and_dates(spark, tmp_path):
    # Generate synthetic strings from characters that delimited formats treat specially.
    rng, alphabet = random.Random(0), ' ,"\\\n\r\t#\0\ufeff a🙂'
    texts = [None, "", '""', "null", "\\N", "x" * 100_000, *alphabet]
    texts += ["".join(rng.choices(alphabet, k=rng.randint(2, 6))) for _ in range(3_000)]
    texts += [chr(code) for code in range(0x1_0100) if not 0xD800 <= code < 0xE000]
    timestamps = [None, datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC)]
    timestamps.append(datetime(1500, 1, 1, tzinfo=UTC))
    dates = [None, date.min, date.max]
    rows = [
        (text, rng.choice(timestamps), rng.choice(dates), rng.choice(texts))
        for text in texts
    ]
    rows += [(None, None, None, text) for text in texts]
    input_df = make_df(spark, rows, "first string, at timestamp, day date, last string")
    write_delimited(input_df, str(tmp_path / "files"))
    assert_rows_equal(
        read_delimited(spark, str(tmp_path / "files"), input_df.schema), rows
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    (file_uri,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert Path(urlparse(file_uri).path).is_relative_to(urlparse(checkpoint_dir).path)


def test_only_materialized_dataframes_can_be_released(spark):
    materialized_df = materialize(spark.range(3, numPartitions=1))
    file_path = Path(urlparse(materialized_df.inputFiles()[0]).path)
    with pytest.raises(KeyError):
        release_materialized(spark.read.parquet(str(file_path)))
    release_materialized(materialized_df)
    assert not file_path.exists()


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "job")
