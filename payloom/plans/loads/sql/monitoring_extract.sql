SELECT txn_id, source_transaction_id, processing_date, execution_local_date_time,
    cad_equivalent_amt,
    emit_recipient_name, transaction_memo_line_1
FROM ledger_txns WHERE loaded_to_cerebro = 'N'
