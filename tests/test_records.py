"""Enrichment tests with hand-computed results. All IDs, names and accounts are synthetic."""

from datetime import UTC, date, datetime

from pyspark.sql import functions as F

from payloom import Feeds, enrich
from payloom.plans.controls.matching import fanout_audit
from payloom.plans.enrichment.ledger import join_ledger
from payloom.plans.enrichment.records import enrich_payments, enriched_transactions
from payloom.sources.schemas import LEDGER_SCHEMA
from tests.support import START, assert_rows_equal, at, data_dir, collect_dicts, feed

DAY = date(2024, 7, 1)


def make_bank_row(agent, name, since="2020-01-01", until="9999-12-31", **overrides):
    return {
        "typ": "financial_institution_number",
        "source_id": "CERTAPAY",
        "source_json": {"fl_num": agent},
        "target_json": {"full_name": name},
        "effective_from": since,
        "effective_to": until,
        **overrides,
    }


def make_input_dfs(spark, reports, ledger=(), codes=()):
    rows_by_feed = {
        "payment_reports": reports,
        "ledger_txns": ledger,
        "ref_codes": codes,
    }
    return [feed(spark, name, rows) for name, rows in rows_by_feed.items()]


def test_maps_all_fields_of_single_report(spark):
    report = {
        "cr_dr_ind": "C",
        "src_txn_id": "pay-1",
        "transaction_id": "book-1",
        "account_servicer_reference": "serv-1",
        "debtor_account": "010-00045-0007310",
        "creditor_account": "003-00900-0000088",
        "instructing_agent_fi": "CA000020",
        "instructed_agent_fi": "CA000030",
        "acceptance_date_time": datetime(2024, 7, 1, 3, 30, tzinfo=UTC),
        "amount": 1000.0,
        "currency": "USD",
        "payment_status": "SETTLED",
        "debtor_id": "reported",
    }
    booking = {
        "source_transaction_id": "book-1",
        "cad_equivalent_amt": "1,350.00",
        "card_number": "card-1",
        "execution_local_date_time": START,
        "debtor_id": "booked",
        "channel_cd": "11",
    }
    (record,) = collect_dicts(
        enrich(
            *make_input_dfs(
                spark, [report], [booking], [make_bank_row("001", "Other")]
            ),
            DAY
        )
    )

    assert list(record) == LEDGER_SCHEMA.names
    assert {name: value for name, value in record.items() if value is not None} == {
        "txn_id": "pay-1",
        "source_transaction_id": "pay-1",
        "holding_branch_key": "45",
        "account_number": "7310",
        "opp_branch_key": "900",
        "opp_account_number": "88",
        "addl_field_7": "010-00045-0007310",
        "addl_field_8": "003-00900-0000088",
        "posting_date": date(2024, 6, 30),
        "processing_date": DAY,
        "txn_status_code": "SETTLED",
        "instr_agent_id": "CA000030",
        "debtor_id": "reported",
        "card_number": "card-1",
        "execution_local_date_time": START,
        "rules_cad_equivalent_amt": "1,350.00",
        **dict.fromkeys(("acct_curr_cd", "orig_curr_cd"), "USD"),
        **dict.fromkeys(("orig_curr_amount", "cad_equivalent_amt"), "1000.00"),
        **dict.fromkeys(
            ("acct_to_cad_rate", "txn_to_acct_rate", "txn_to_cad_rate"), "1"
        ),
        **dict.fromkeys(("orig_curr_cash_amount", "case_cad_equivalent_amt"), "0.00"),
        **dict.fromkeys(
            ("cust1_bank_name", "cust2_bank_name", "source_system_cd"), "UNKN"
        ),
        "instrg_agent_clearing_system": "UNKN",
        "rules_cash_cad_equivalent_amt": "0.00",
        "txn_curr_rate_ind": "TXN",
        "channel_cd": "04",
        "cash_code": "N",
        "loaded_to_cerebro": "N",
        "loaded_to_hunter": "Y",
        "orig_process_date": "YYYY-MM-DD",
    }


def test_reference_is_join_key_only_for_external_c_credits_with_null_id(spark):
    eligible = {"cr_dr_ind": "C", "instructing_agent_fi": "CA000020"}
    variants = (
        {},
        {"transaction_id": "unbooked"},
        {"transaction_id": ""},
        {"cr_dr_ind": "CRDT"},
        {"cr_dr_ind": None},
        {"instructing_agent_fi": "CA000010"},
        {"instructing_agent_fi": None},
    )
    reports = [
        {"account_servicer_reference": "r", **eligible, **variant}
        for variant in variants
    ]
    ledger = [
        {"source_transaction_id": key, "card_number": "x"}
        for key in ("r", "r", "R", None)
    ]
    records = enrich(*make_input_dfs(spark, reports, ledger), DAY, keep=["report_id"])
    expected = [(1, "x"), (1, "x"), *((report_id, None) for report_id in range(2, 8))]
    assert_rows_equal(records.select("report_id", "card_number"), expected)


def test_reference_is_txn_id_only_for_external_crdt_credits(spark):
    cases = [
        ("CRDT", "CA1"),
        ("CRDT", "CA000010"),
        ("CRDT", None),
        ("C", "CA1"),
        ("DBIT", "CA1"),
    ]
    reports = [
        {
            "cr_dr_ind": indicator,
            "instructing_agent_fi": agent,
            "account_servicer_reference": "r",
        }
        for indicator, agent in cases
    ]
    records = enrich(*make_input_dfs(spark, reports), DAY)
    expected = [("r", "C"), ("p2", "C"), ("p3", "C"), ("p4", None), ("p5", "D")]
    assert_rows_equal(records.select("txn_id", "cr_dr_code"), expected)


def test_code_lookup_checks_validity_only_for_payer_agent(spark):
    source_system = {
        "typ": "source_system",
        "source_id": "RDM_DFLT",
        "source_cd": "CERTAPAY",
    }
    codes = [
        make_bank_row("A", "Current", until="2024-07-01"),
        make_bank_row("B", "Lapsed", until="2024-06-30"),
        make_bank_row("C", "Undated", since="soon"),
        make_bank_row("D", "System", target_cd="CPAY", **source_system),
    ]
    agents = [("A", "A"), ("A", "B"), ("B", None), ("C", None), ("D", "C"), (None, "D")]
    reports = [
        {"instructing_agent_fi": payer, "instructed_agent_fi": payee}
        for payer, payee in agents
    ]
    records = enrich(
        *make_input_dfs(spark, reports, codes=codes), DAY, keep=["report_id"]
    )
    assert_rows_equal(
        records.select("report_id", "cust1_bank_name", "source_system_cd"),
        [
            (1, "Current", "UNKN"),
            (2, "Current", "UNKN"),
            (2, "Lapsed", "UNKN"),
            (3, "UNKN", "UNKN"),
            (4, "UNKN", "UNKN"),
            (5, "Undated", "UNKN"),
            (6, "System", "CPAY"),
        ],
    )


def test_processing_date_defaults_to_today(spark):
    start_date = datetime.now(UTC).date()
    (processing_date,) = (
        enrich(*make_input_dfs(spark, [{}])).select("processing_date").first()
    )
    assert start_date <= processing_date <= datetime.now(UTC).date()


def test_derived_join_key_is_equivalent_to_conditional_join(spark, awkward_dir):
    feeds = Feeds(spark, awkward_dir)
    condition = F.expr(
        """if(transaction_id IS NOT NULL, transaction_id = source_transaction_id,
              account_servicer_reference = source_transaction_id
              AND cr_dr_ind = 'C' AND instructing_agent_fi <> 'CA000010')"""
    )
    assert_rows_equal(
        join_ledger(feeds.reports, feeds.ledger, ["txn_id"]).select(
            "report_id", "l_txn_id"
        ),
        feeds.reports.join(feeds.ledger, condition, "left").select(
            "report_id", "txn_id"
        ),
    )


def test_payment_takes_all_ledger_fields_from_earliest_booking(spark):
    payment = {"src_txn_id": "p", "transaction_id": "k", "acceptance_date_time": START}
    agents = {"instructing_agent_fi": "A", "instructed_agent_fi": "B"}
    bookings = [
        (None, "c0", "u0"),
        (at(hours=2), "c2", "u2"),
        (at(hours=1), None, "u1"),
    ]
    fields = ("execution_local_date_time", "card_number", "user_id")
    ledger = [
        {"source_transaction_id": "k", **dict(zip(fields, booking))}
        for booking in bookings
    ]
    codes = [
        make_bank_row("A", "Then"),
        make_bank_row("A", "Later", since="2024-03-05"),
        make_bank_row("B", "Payee"),
    ]
    records = enrich_payments(
        *make_input_dfs(spark, [payment, payment | agents], ledger, codes), DAY
    )
    assert_rows_equal(
        records.select("report_id", *fields, "cust1_bank_name", "cust2_bank_name"),
        [(2, at(hours=1), None, "u1", "Then", "Payee")],
    )


def test_fanout_audit_total_matches_enriched_row_count(spark):
    input_dir = data_dir("sf0.001")
    (audit_total,) = fanout_audit(spark, input_dir).agg(F.sum("records")).first()
    assert audit_total == enriched_transactions(spark, input_dir).count()
