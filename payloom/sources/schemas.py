"""Feed schemas. Fields are listed in file order and keep the source systems' spelling."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _build_schema(names: str, **types: DataType) -> StructType:
    """Build a schema of nullable fields, which are strings unless overridden in ``types``."""
    return StructType(
        [StructField(name, types.get(name, StringType())) for name in names.split()]
    )


# A payment report as sent by the payment network.
REPORT_BODY_SCHEMA = _build_schema(
    """
    cr_dr_ind account_servicer_reference src_txn_id debtor_account party_key account_number
    holding_branch_key product_type_code relation_type_cd account_key acceptance_date_time
    msg_type_code currency amount creditor_account payment_status interac_ref_num creditor_name
    creditor_mobile_no debtor_email creditor_email_phone instructed_agent_fi instructing_agent_fi
    transaction_type transaction_type_desc debtor_name debtor_legal_name creditor_legal_name
    creditor_memo creditor_ip_address creditor_id debtor_id fraud_check_action transaction_id
    """,
    acceptance_date_time=TimestampType(),
    amount=DoubleType(),
)

# A staged report: the id and timestamp assigned at ingestion, followed by the report body.
REPORT_SCHEMA = StructType(
    _build_schema(
        "report_id received_at", report_id=LongType(), received_at=TimestampType()
    ).fields
    + REPORT_BODY_SCHEMA.fields
)

# A booked transaction. Enriched records have the same 64 fields.
LEDGER_SCHEMA = _build_schema(
    """
    txn_id card_number account_number holding_branch_key account_key source_system_cd channel_cd
    source_transaction_id execution_local_date_time posting_date cr_dr_code cash_code msg_type_code
    acct_curr_cd acct_curr_amount orig_curr_cd orig_curr_amount cad_equivalent_amt
    orig_curr_cash_amount case_cad_equivalent_amt acct_to_cad_rate txn_to_acct_rate txn_to_cad_rate
    txn_curr_rate_ind ecif_compisite_key ip_address orph_ind orig_process_date loaded_to_cerebro
    loaded_to_hunter opp_account_number opp_branch_key rules_cash_cad_equivalent_amt operation_type
    txn_status_code txn_response_cd rules_cad_equivalent_amt emit_transfer_cd emit_recipient_name
    recipient_sms sender_email processing_date recipient_email instr_agent_id
    instrg_agent_clearing_system txn_status txn_type sndr_agt_name cust1_org_legal_name
    cust2_org_legal_name cust1_bank_name cust2_bank_name currency_conversion_rate user_id
    user_device_type user_session_date_time transaction_memo_line_1 client_ip_addr debtor_id
    addl_field_10 fx_rate_exchange_rate addl_field_7 addl_field_8 addl_field_9
    """,
    execution_local_date_time=TimestampType(),
    posting_date=TimestampType(),
    processing_date=DateType(),
)

# An effective-dated reference code. The two "json" fields are typed structs.
CODES_SCHEMA = _build_schema(
    """
    typ source_id source_cd target_cd effective_from effectibve_to source_json target_json
    effective_to
    """,
    source_json=_build_schema("fl_num"),
    target_json=_build_schema("full_name"),
)

# An account holder at the bank.
PARTIES_SCHEMA = _build_schema("""
    party_key account_number holding_branch_key product_type_code relation_type_cd amount_key
    ecif_composite_key
    """)

# A record in the account-opening register.
OPENINGS_SCHEMA = _build_schema(
    "ecif_composite_key curr_plc_acc_num holding_branch_key_source product_type_code"
)

# A raw broker message whose payload is a JSON-encoded report body.
MESSAGES_SCHEMA = _build_schema(
    "msg_offset msg_shard published_at msg_key payload",
    msg_offset=LongType(),
    msg_shard=LongType(),
    published_at=TimestampType(),
)

FEED_SCHEMAS = {
    "payment_reports": REPORT_SCHEMA,
    "ledger_txns": LEDGER_SCHEMA,
    "ref_codes": CODES_SCHEMA,
    "party_products": PARTIES_SCHEMA,
    "opened_accounts": OPENINGS_SCHEMA,
    "report_messages": MESSAGES_SCHEMA,
}
