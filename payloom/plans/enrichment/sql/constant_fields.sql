SELECT report_id, '04' AS channel_cd, 'N' AS cash_code, 'N' AS loaded_to_cerebro,
    'Y' AS loaded_to_hunter, CAST(NULL AS VARCHAR) AS fx_rate_exchange_rate,
    'YYYY-MM-DD' AS orig_process_date
FROM reports
