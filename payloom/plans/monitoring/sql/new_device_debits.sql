WITH firsts AS (
    SELECT user_id, ip_address, upper(trim(user_device_type, ' ')) AS device,
        execution_local_date_time AS first_seen, bool_or(cr_dr_code = 'D') AS debits
    FROM ledger_txns
    WHERE user_id IS NOT NULL AND ip_address IS NOT NULL AND device IS NOT NULL
        AND first_seen IS NOT NULL
    GROUP BY 1, 2, 3, 4
    QUALIFY row_number() OVER (PARTITION BY user_id, ip_address, device ORDER BY first_seen) = 1
)
SELECT user_id, ip_address, device, first_seen,
    min(first_seen) OVER (PARTITION BY user_id) AS user_since,
    rank() OVER (PARTITION BY user_id ORDER BY first_seen) - 1 AS known_devices
FROM firsts
QUALIFY debits AND epoch_us(first_seen) - epoch_us(user_since) >= 604800000000
