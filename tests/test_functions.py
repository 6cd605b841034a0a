"""Unit tests for column functions, using hand-picked edge cases."""

from datetime import UTC, date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from payloom.functions import accounts, dates, money, text
from tests.support import collect_dicts, make_df


def assert_maps(spark, column_fn, data_type, cases):
    input_df = make_df(spark, [(value,) for value in cases], f"value {data_type}")
    results = collect_dicts(input_df.select(column_fn("value").alias("result")))
    assert dict(zip(cases, (row["result"] for row in results), strict=True)) == cases


def test_account_extraction_strips_only_leading_zeros(spark):
    def extract_parts(account):
        return F.array(
            accounts.extract_branch(account), accounts.extract_account_number(account)
        )

    cases = {
        "010-00162-0020036": ["162", "20036"],
        "010-00162": ["162", None],
        "010-000-": ["", ""],
        "1- 07-0a0-9": [" 07", "a0"],
        "": [None, None],
        None: [None, None],
    }
    assert_maps(spark, extract_parts, "string", cases)


def test_account_format_validation(spark):
    cases = {
        "0-0-01": True,
        "1-2-000": False,
        "1-2-3\n": False,
        "1-2-３": False,
        "1-2-3-4": False,
    }
    assert_maps(spark, accounts.is_proper, "string", cases)


def test_round_to_cents_rounds_half_up_from_shortest_decimal_repr(spark):
    cases = {
        1.005: "1.01",
        2.675: "2.68",
        -1234.5: "-1234.50",
        -0.005: "-0.01",
        -0.004: "0.00",
        1e7: "10000000.00",
        1e16: None,
        float("inf"): None,
        float("nan"): None,
    }
    assert_maps(
        spark,
        lambda amount: money.round_to_cents(amount).cast("string"),
        "double",
        cases,
    )


def test_is_positive_in_cents_agrees_with_round_to_cents(spark):
    def matches_rounded_check(amount):
        expected = F.coalesce(money.round_to_cents(amount) > 0, F.lit(False))
        return money.is_positive_in_cents(amount) == expected

    amounts = (
        0.0,
        0.004999999999999999,
        0.005,
        -1.0,
        1e16 - 2,
        1e16,
        float("inf"),
        float("nan"),
    )
    assert_maps(spark, matches_rounded_check, "double", dict.fromkeys(amounts, True))


def test_parse_number_accepts_only_valid_ledger_formats(spark):
    valid_inputs = {"40": "40", " 12.50 ": "12.5", "-1,234.505": "-1234.51", "007": "7"}
    invalid_inputs = (
        "12,50",
        "1234,567",
        "1e3",
        "+1",
        ".5",
        "5.",
        "",
        "n/a",
        "1\n",
        "9" * 17,
        None,
    )
    cases = {raw: Decimal(value) for raw, value in valid_inputs.items()}
    assert_maps(
        spark, money.parse_number, "string", cases | dict.fromkeys(invalid_inputs)
    )


def test_posting_date_rolls_over_at_0500_utc_regardless_of_dst(spark):
    cases = {
        datetime(2024, 1, 15, 4, 59, 59, 999_999, UTC): date(2024, 1, 14),
        datetime(2024, 1, 15, 5, tzinfo=UTC): date(2024, 1, 15),
        datetime(2024, 7, 15, 4, 59, 59, tzinfo=UTC): date(2024, 7, 14),
        datetime(2024, 7, 15, 5, tzinfo=UTC): date(2024, 7, 15),
        datetime(1969, 12, 31, 4, 59, 59, 500_000, UTC): date(1969, 12, 30),
        None: None,
    }
    assert_maps(spark, dates.posting_date, "timestamp", cases)


def test_parse_date_requires_valid_zero_padded_date(spark):
    invalid_inputs = (
        "2023-02-29",
        "2024-7-1",
        "2024-07-01 00:00",
        "0000-00-00",
        "\t2024-07-01",
        "",
    )
    cases = {" 2024-02-29 ": date(2024, 2, 29), "9999-12-31": date.max}
    assert_maps(
        spark, dates.parse_date, "string", cases | dict.fromkeys(invalid_inputs)
    )


def test_parse_iso_instant_requires_valid_time_with_offset(spark):
    cases = {
        "2024-03-04T08:00:00.5-04:00": datetime(2024, 3, 4, 12, 0, 0, 500_000, UTC),
        "2024-03-04T12:00:00Z": datetime(2024, 3, 4, 12, tzinfo=UTC),
        "2024-03-04T12:00:00": None,
        "2024-03-04T24:00:00Z": None,
        "2024-03-04T23:59:60Z": None,
    }
    assert_maps(spark, dates.parse_iso_instant, "string", cases)


def test_names_are_normalized_to_sorted_tokens(spark):
    # These names are synthetic.
    cases = {
        "Vel-Orz,  ANÄ Ltd.": "anä orz vel",
        "b Inc b 7": "7 b b",
        "Inch": "inch",
        "&": "",
    }
    assert_maps(spark, text.sorted_words, "string", cases)


def test_emails_and_phone_numbers_are_normalized(spark):
    # These contact details are synthetic.
    cases = {
        " Ana@Example.TEST ": "ana@example.test",
        "+1 (555) 000-1234": "5550001234",
        "1-000-000-0000": None,
        "555-0001": None,
    }
    assert_maps(spark, text.contact, "string", cases)
