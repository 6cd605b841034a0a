"""Source-to-target mapping rules for the 64 fields of a transaction record.

Rules read the report's fields, its ``processing_date``, the matched booking's ``l_``-prefixed
fields and the matched code row's flattened fields. No rule depends on another rule's output, so
any subset can be selected in a single projection.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from payloom.config import UNKNOWN
from payloom.functions.accounts import extract_branch, extract_account_number
from payloom.functions.dates import posting_date
from payloom.functions.keys import direction_code, record_id
from payloom.functions.money import round_to_cents
from payloom.plans.enrichment.codes import in_force, is_system_row

# Target field -> source report field, copied unchanged.
REPORT_FIELD_MAP = {
    "txn_status_code": "payment_status",
    "emit_transfer_cd": "interac_ref_num",
    "emit_recipient_name": "creditor_name",
    "recipient_sms": "creditor_mobile_no",
    "sender_email": "debtor_email",
    "recipient_email": "creditor_email_phone",
    "instr_agent_id": "instructed_agent_fi",
    "txn_status": "transaction_type",
    "txn_type": "transaction_type_desc",
    "sndr_agt_name": "debtor_name",
    "cust1_org_legal_name": "debtor_legal_name",
    "cust2_org_legal_name": "creditor_legal_name",
    "transaction_memo_line_1": "creditor_memo",
    "client_ip_addr": "creditor_ip_address",
    "addl_field_7": "debtor_account",
    "addl_field_8": "creditor_account",
    "addl_field_9": "fraud_check_action",
    "addl_field_10": "creditor_id",
    "acct_curr_cd": "currency",
    "orig_curr_cd": "currency",
    "account_key": "account_key",
    "msg_type_code": "msg_type_code",
    "debtor_id": "debtor_id",
}

# Fields copied from the matched booking without renaming.
PASSTHROUGH_FIELDS = (
    "card_number",
    "execution_local_date_time",
    "acct_curr_amount",
    "ecif_compisite_key",
    "ip_address",
    "orph_ind",
    "operation_type",
    "txn_response_cd",
    "currency_conversion_rate",
    "user_id",
    "user_device_type",
    "user_session_date_time",
)

# Target field -> source booking field. Monitoring rules continue to use the amount as booked.
LEDGER_FIELD_MAP = {name: name for name in PASSTHROUGH_FIELDS} | {
    "rules_cad_equivalent_amt": "cad_equivalent_amt"
}
LEDGER_INPUT_FIELDS = tuple(LEDGER_FIELD_MAP.values())

# Fixed codes that downstream systems expect, including the literal date placeholder.
FIXED_CODES = {
    "channel_cd": "04",
    "cash_code": "N",
    "loaded_to_cerebro": "N",
    "loaded_to_hunter": "Y",
    "fx_rate_exchange_rate": None,
    "orig_process_date": "YYYY-MM-DD",
}

# Fixed amounts and rates: transfers have no cash component and are recorded unconverted.
FIXED_AMOUNTS = {
    "orig_curr_cash_amount": "0.00",
    "case_cad_equivalent_amt": "0.00",
    "rules_cash_cad_equivalent_amt": "0.00",
    "acct_to_cad_rate": "1",
    "txn_to_acct_rate": "1",
    "txn_to_cad_rate": "1",
    "txn_curr_rate_ind": "TXN",
}


def _format_amount() -> Column:
    return round_to_cents("amount").cast("string")


def _bank_name() -> Column:
    return F.coalesce("full_name", F.lit(UNKNOWN))


def _source_system() -> Column:
    is_effective_system_row = is_system_row() & in_force(F.col("processing_date"))
    return F.when(is_effective_system_row, F.col("target_cd")).otherwise(UNKNOWN)


DERIVED_FIELDS: dict[str, Callable[[], Column]] = {
    "txn_id": record_id,
    "source_transaction_id": record_id,
    "cr_dr_code": direction_code,
    "holding_branch_key": lambda: extract_branch("debtor_account"),
    "account_number": lambda: extract_account_number("debtor_account"),
    "opp_branch_key": lambda: extract_branch("creditor_account"),
    "opp_account_number": lambda: extract_account_number("creditor_account"),
    "posting_date": posting_date,
    "processing_date": lambda: F.col("processing_date"),
    "orig_curr_amount": _format_amount,
    "cad_equivalent_amt": _format_amount,
    "cust1_bank_name": _bank_name,
    "cust2_bank_name": _bank_name,
    "instrg_agent_clearing_system": _bank_name,
    "source_system_cd": _source_system,
}


def _build_column(name: str) -> Column:
    if name in DERIVED_FIELDS:
        return DERIVED_FIELDS[name]().alias(name)
    if name in REPORT_FIELD_MAP:
        return F.expr(f"{REPORT_FIELD_MAP[name]} AS {name}")
    if name in LEDGER_FIELD_MAP:
        return F.expr(f"l_{LEDGER_FIELD_MAP[name]} AS {name}")
    return F.lit((FIXED_CODES | FIXED_AMOUNTS)[name]).cast("string").alias(name)


def build_record_columns(*names: str) -> list[Column]:
    """Build a column expression for each named record field from its mapping rule."""
    return [_build_column(name) for name in names]
