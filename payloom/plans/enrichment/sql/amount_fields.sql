SELECT r.report_id, CAST(r.cents AS VARCHAR) AS orig_curr_amount,
    CAST(r.cents AS VARCHAR) AS cad_equivalent_amt, l.cad_equivalent_amt
        AS rules_cad_equivalent_amt,
    '0.00' AS orig_curr_cash_amount, '0.00' AS case_cad_equivalent_amt,
    '0.00' AS rules_cash_cad_equivalent_amt, '1' AS acct_to_cad_rate, '1' AS txn_to_acct_rate,
    '1' AS txn_to_cad_rate, 'TXN' AS txn_curr_rate_ind
FROM reports r LEFT JOIN ledger_txns l ON l.source_transaction_id = r.match_key
