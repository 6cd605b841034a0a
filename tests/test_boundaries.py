"""Boundary value tests for each rule's thresholds, with hand-calculated expected results.

All names and accounts are fictitious.
"""

from datetime import date
from decimal import Decimal

import pytest

from payloom.catalog import get_jobs
from payloom.functions.dates import MICROSECOND
from tests.support import assert_rows_equal, at, write_feeds

JOBS = get_jobs()
MONDAY = date(2024, 3, 4)


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name, reports=(), **feeds):
        return JOBS[name](
            spark, write_feeds(tmp_path, payment_reports=reports, **feeds)
        )

    return run_job


def account(party_id):
    return f"1-1-{ord(party_id)}"


def make_payment(payer, payee, amount, accepted_at, **fields):
    return {
        "debtor_id": payer,
        "creditor_id": payee,
        "debtor_account": account(payer),
        "creditor_account": account(payee),
        "amount": float(amount),
        "currency": "CAD",
        "acceptance_date_time": accepted_at,
    } | fields


def test_large_transfer_requires_at_least_10000_in_under_24_hours(run):
    reports = [
        *(make_payment(payer, "z", 6_000, at()) for payer in "abc"),
        make_payment("a", "z", 4_000, at(hours=24) - MICROSECOND),
        make_payment("b", "z", 4_000, at(hours=24)),
        make_payment("c", "z", 3_999.99, at(hours=1)),
        *[make_payment("d", "z", 4_999.995, at())] * 2,
    ]
    expected = [
        ("p4", "a", at(hours=24) - MICROSECOND),
        ("p7", "d", at()),
        ("p8", "d", at()),
    ]
    assert_rows_equal(
        run("large_transfers_24h", reports), [(*row, 2, 10_000) for row in expected]
    )


def test_structuring_requires_three_payments_from_9000_to_under_10000_at_most_72_hours_apart(
    run,
):
    last_payments = {
        "a": (9_000, 0),
        "b": (9_000, 1),
        "c": (8_999.99, 0),
        "d": (10_000, 0),
    }
    reports = []
    for payer, (amount, offset_micros) in last_payments.items():
        reports += [
            make_payment(payer, "y", 9_999.99, at()),
            make_payment(payer, "z", 9_500, at(hours=72)),
        ]
        reports += [
            make_payment(
                payer, "z", amount, at(hours=144) + offset_micros * MICROSECOND
            )
        ]
    expected = [("a", at(), at(hours=144), 3, Decimal("28499.99"), 2)]
    assert_rows_equal(run("structuring_alerts", reports), expected)


def test_pass_through_requires_80_to_100_percent_of_trailing_24_hour_inflow(run):
    reports = [
        make_payment("a", "z", 1_600, at(hours=24)),
        make_payment("b", "z", 2_000, at() + MICROSECOND),
        make_payment("c", "z", 1_599.99, at(hours=1)),
        make_payment("d", "z", 2_000.01, at(hours=1)),
        make_payment("e", "z", 2_000, at(hours=24) + MICROSECOND),
        make_payment("f", "z", 2_000, at()),
        make_payment("g", "z", 1_000, at(hours=1)),
        make_payment("h", "z", 999.99, at(hours=1)),
        *(make_payment("y", payee, 2_000, at()) for payee in "abcdef"),
        *(make_payment("y", payee, 1_000, at()) for payee in "gh"),
    ]
    expected = [
        ("p1", "a", 1_600, 2_000),
        ("p2", "b", 2_000, 2_000),
        ("p7", "g", 1_000, 1_000),
    ]
    rows = [
        (txn_id, account(payer), outflow, 1, inflow)
        for txn_id, payer, outflow, inflow in expected
    ]
    assert_rows_equal(run("pass_through_alerts", reports), rows)


def test_spike_requires_five_times_mean_of_at_least_five_payments_in_prior_90_days(run):
    reports = [
        make_payment("a", "z", 50, at(days=90)),
        make_payment("b", "z", 49.99, at(days=1)),
        make_payment("c", "z", 50, at(days=91)),
        make_payment("d", "z", 50, at(hours=17) - MICROSECOND),
        make_payment("e", "z", 50, at(hours=17)),
        make_payment("f", "z", 50, at(days=1)),
        *(make_payment(payer, "z", 10, at()) for payer in "abcde" * 5 + "f" * 4),
    ]
    expected = [
        ("p1", "a", date(2024, 6, 2), 50, 5, 50),
        ("p5", "e", date(2024, 3, 5), 50, 5, 50),
    ]
    assert_rows_equal(run("amount_spikes", reports), expected)


def test_funnel_requires_five_new_payers_in_week_starting_monday_0500_utc(run):
    week_start = at(hours=-7)
    reports = [
        make_payment(payer, payee, 1, week_start) for payer in "abcde" for payee in "yz"
    ]
    reports += [
        make_payment("a", "z", 1, week_start - MICROSECOND),
        make_payment("a", "y", 1, at(days=7, hours=-7) - MICROSECOND),
    ]
    assert_rows_equal(run("funnel_payees", reports), [("y", MONDAY, 5, 5, 6)])


def test_account_is_dormant_after_60_days(run):
    reports = [make_payment(payer, "z", 1, at()) for payer in "ab"]
    reports += [make_payment("a", "z", 2, at(days=60))] * 2 + [
        make_payment("b", "z", 2, at(days=59))
    ]
    expected = [(account("a"), date(2024, 5, 3), MONDAY, 60, 2, 4)]
    assert_rows_equal(run("dormant_reactivations", reports), expected)


def test_double_submission_requires_same_amount_and_currency_within_five_minutes(run):
    reports = [
        *(make_payment(payer, "z", 7, at()) for payer in "abcde"),
        make_payment("a", "z", 7.004, at(minutes=5)),
        make_payment("b", "z", 7, at(minutes=5) + MICROSECOND),
        make_payment("c", "z", 7.005, at()),
        make_payment("d", "z", 7, at(), currency="USD"),
        make_payment("e", "z", 7, at()),
    ]
    assert_rows_equal(
        run("double_submissions", reports), [("p6", "p1", 7, 300), ("p5", "p10", 7, 0)]
    )


def test_new_device_debit_requires_168_hours_of_user_history(run):
    fields = ("user_id", "user_device_type", "cr_dr_code", "execution_local_date_time")
    rows = [(user, "phone", "D", at()) for user in "abcd"] + [
        ("a", " tablet", "D", at(hours=168)),
        ("b", "tablet", "D", at(hours=168) - MICROSECOND),
        ("c", "tablet", "C", at(hours=168)),
        ("d", " PHONE ", "D", at(hours=168)),
    ]
    ledger = [dict(zip(fields, row), ip_address="192.0.2.1") for row in rows]
    expected = [("a", "192.0.2.1", "TABLET", at(hours=168), at(), 1)]
    assert_rows_equal(run("new_device_debits", ledger_txns=ledger), expected)


def test_name_mismatch_requires_edit_distance_above_quarter_of_length(run):
    entered_names = ["abcdefXY", "abcdeXYZ", "Ltd ABCDEFGH"]
    reports = [
        {"creditor_name": name, "creditor_legal_name": "abcdefgh"}
        for name in entered_names
    ]
    assert_rows_equal(
        run("payee_name_mismatches", reports), [("p2", "abcdexyz", "abcdefgh", 3)]
    )


def test_backtest_threshold_is_inclusive_and_window_is_exclusive(run):
    reports = [
        make_payment("a", "z", 1_000, at(), fraud_check_action="ALLOW"),
        make_payment("a", "z", 1_000, at(hours=1), fraud_check_action="HOLD"),
        make_payment("b", "z", 999.99, at(), fraud_check_action="BLOCK"),
    ]
    param_grid = [
        (hours, threshold)
        for hours in (1, 24, 72, 168)
        for threshold in range(1_000, 50_001, 1_000)
    ]
    expected = dict.fromkeys(param_grid, (0, 0, 0, 0, 2))
    expected |= {(hours, 1_000): (2, 1, 1, 1, 1) for hours in (1, 24, 72, 168)}
    expected |= {(hours, 2_000): (1, 1, 1, 0, 1) for hours in (24, 72, 168)}
    assert_rows_equal(
        run("threshold_backtest", reports), [key + row for key, row in expected.items()]
    )


def test_conversion_uses_latest_valid_rate_as_of_acceptance_and_highest_on_ties(run):
    quotes = [
        ("1.30", at()),
        ("1.3500005", at(hours=1)),
        ("1.34", at(hours=1)),
        ("0", at(hours=2)),
    ]
    ledger = [
        {
            "orig_curr_cd": "USD",
            "txn_to_cad_rate": rate,
            "execution_local_date_time": time,
        }
        for rate, time in quotes
    ]
    times = [at() - MICROSECOND, at(), at(hours=1) - MICROSECOND, at(hours=3)]
    reports = [
        *(make_payment("a", "z", 10.045, time, currency="USD") for time in times),
        make_payment("a", "z", 3, None),
    ]
    expected = [
        (1, "USD", None, None),
        (2, "USD", Decimal("1.3"), Decimal("13.07")),
        (3, "USD", Decimal("1.3"), Decimal("13.07")),
        (4, "USD", Decimal("1.350001"), Decimal("13.57")),
        (5, "CAD", 1, 3),
    ]
    assert_rows_equal(run("cad_conversion", reports, ledger_txns=ledger), expected)


def test_customer_lookup_falls_back_from_party_to_account_to_opening(run):
    fields = ("account_number", "party_key", "ecif_composite_key")
    holders = [("01", "y", "k3"), ("1", "z", "k2"), ("1", "z", "k2"), ("2", "y", None)]
    parties = [dict(zip(fields, row), holding_branch_key="007") for row in holders]
    opened_accounts = [
        {
            "curr_plc_acc_num": number,
            "holding_branch_key_source": "7",
            "ecif_composite_key": "k1",
        }
        for number in "12"
    ]
    lookup_keys = [("1", "y"), ("001", "x"), ("2", "y"), ("3", "y")]
    reports = [dict(zip(fields, row), holding_branch_key="07") for row in lookup_keys]
    expected = [
        (1, "k3", "party", 1, "N"),
        (2, "k2", "account", 2, "N"),
        (3, "k1", "opening", 1, "N"),
        (4, None, None, 0, "Y"),
    ]
    result_df = run(
        "customer_key_lookup",
        reports,
        party_products=parties,
        opened_accounts=opened_accounts,
    )
    assert_rows_equal(result_df, expected)


def test_recurring_status_starts_new_period(run):
    status_updates = [
        ("PENDING", 3),
        ("PENDING", 0),
        ("PENDING", 1),
        (None, 2),
        ("SETTLED", 2),
    ]
    reports = [
        {"src_txn_id": "p", "payment_status": status, "received_at": at(hours=hour)}
        for status, hour in status_updates
    ]
    expected = [
        ("p", 1, "PENDING", at(), at(hours=2), 2),
        ("p", 2, None, at(hours=2), at(hours=2), 1),
        ("p", 3, "SETTLED", at(hours=2), at(hours=3), 1),
        ("p", 4, "PENDING", at(hours=3), None, 1),
    ]
    assert_rows_equal(run("payment_status_history", reports), expected)


def test_corrections_are_detected_against_previous_report(run):
    versions = [
        ("y", 5, "PENDING"),
        ("y", 6, "SETTLED"),
        ("y", 6, "SETTLED"),
        ("z", 6, "SETTLED"),
    ]
    reports = [
        make_payment("a", payee, amount, at(), src_txn_id="p", payment_status=status)
        for payee, amount, status in versions
    ]
    columns = (
        "report_id",
        "previous_report_id",
        "changed",
        "after_final",
        "previous_amount",
    )
    expected = [(2, 1, "amount", False, 5.0), (4, 3, "creditor_account", True, 6.0)]
    assert_rows_equal(run("report_corrections", reports).select(*columns), expected)


def test_funds_tracing_follows_up_to_four_strictly_later_hops(run):
    reports = [
        make_payment("x", "a", 1, at(), fraud_check_action="BLOCK"),
        make_payment("a", "y", 1, at()),
    ]
    reports += [
        make_payment(*pair, 1, at(hours=hour))
        for hour, pair in enumerate(zip("abcde", "bcdef"), 1)
    ]
    reports += [make_payment("a", "c", 1, at(hours=9))]
    reachable = [("a", 0, 0), ("b", 1, 1), ("c", 1, 2), ("d", 3, 3), ("e", 4, 4)]
    expected = [
        (account(party_id), hops, at(hours=hour)) for party_id, hops, hour in reachable
    ]
    assert_rows_equal(run("funds_tracing", reports), expected)


def test_round_trip_requires_at_least_1000_with_90_to_100_percent_returned_within_72_hours(
    run,
):
    cases = {
        "a": (1_000, 900, at(hours=72)),
        "b": (1_000, 1_000, at() + MICROSECOND),
        "c": (1_000, 899.99, at(hours=1)),
        "d": (1_000, 1_000.01, at(hours=1)),
        "e": (1_000, 900, at(hours=72) + MICROSECOND),
        "f": (1_000, 900, at()),
        "g": (999.99, 900, at(hours=1)),
    }
    reports = [
        make_payment(payer, payer.upper(), amount, at())
        for payer, (amount, _, _) in cases.items()
    ]
    reports += [
        make_payment(payer.upper(), payer, *return_leg)
        for payer, (_, *return_leg) in cases.items()
    ]
    expected = [("p1", "a", 2, at(hours=72)), ("p2", "b", 2, at() + MICROSECOND)]
    assert_rows_equal(run("round_trips", reports), expected)


def test_amount_breaks_flag_one_cent_difference_unparseable_amount_or_currency_mismatch(
    run,
):
    fields = ("source_transaction_id", "orig_curr_amount", "orig_curr_cd")
    entries = [("a", "5", "CAD"), ("a", " 5.004 ", None), ("b", "10.005", "CAD")]
    entries += [("c", "10,0", "CAD"), ("d", "10", "USD")]
    reports = [make_payment("a", "z", 10, at(), transaction_id=key) for key in "abcde"]
    expected = [
        ("p2", 1, 10, Decimal("10.01"), Decimal("0.01"), False),
        ("p3", 1, 10, None, None, False),
        ("p4", 1, 10, 10, 0, True),
    ]
    ledger = [dict(zip(fields, row)) for row in entries]
    assert_rows_equal(run("amount_breaks", reports, ledger_txns=ledger), expected)


def test_report_is_late_after_more_than_one_day_and_early_before_acceptance(run):
    arrival_times = [
        at() - MICROSECOND,
        at(),
        at(days=1, seconds=1) - MICROSECOND,
        at(days=1, seconds=1),
    ]
    reports = [
        {"acceptance_date_time": at(), "received_at": time} for time in arrival_times
    ]
    assert_rows_equal(
        run("report_arrival_lag", reports), [(MONDAY, 4, 0, 86_401, 86_401, 1, 1)]
    )


def test_recovery_matches_ledger_entry_within_ten_minutes_and_earlier_on_ties(run):
    fields = ("account_key", "txn_id", "execution_local_date_time")
    entries = [("a", "late", at(minutes=10)), ("a", "soon", at(minutes=-10))]
    entries += [
        ("b", "far", at(minutes=10) + MICROSECOND),
        ("c", "near", at(minutes=10)),
    ]
    ledger = [dict(zip(fields, row), orig_curr_amount="7") for row in entries]
    reports = [make_payment("a", "z", 7, at(), account_key=key) for key in "abc"]
    expected = [(1, "soon", at(minutes=-10)), (3, "near", at(minutes=10))]
    assert_rows_equal(
        run("unmatched_report_recovery", reports, ledger_txns=ledger), expected
    )


def test_ledger_conversion_has_one_cent_tolerance(run):
    fields = ("txn_id", "orig_curr_cd", "txn_to_cad_rate", "cad_equivalent_amt")
    entries = [("a", "USD", "1.5", "15.01"), ("b", "USD", "1.5", "15.02")]
    entries += [("c", "CAD", "1.5", "15"), ("d", "USD", "0", "0")]
    ledger = [dict(zip(fields, row), orig_curr_amount="10") for row in entries]
    expected = [("b", "miscalculated"), ("c", "not_at_par"), ("d", "no_rate")]
    assert_rows_equal(
        run("ledger_rate_breaks", ledger_txns=ledger).select("txn_id", "reason"),
        expected,
    )
