SELECT report_id,
    ltrim(string_split(debtor_account, '-')[2], '0') AS holding_branch_key,
    ltrim(string_split(debtor_account, '-')[3], '0') AS account_number,
    ltrim(string_split(creditor_account, '-')[2], '0') AS opp_branch_key,
    ltrim(string_split(creditor_account, '-')[3], '0') AS opp_account_number
FROM reports
