-- Bronze transactions whose amount is NULL, NaN, zero or negative, with the reason.
WITH keyed AS (
    SELECT txn_id, account_id, upper(txn_type) AS txn_type, amount, txn_time, description, category,
           upper(txn_status) AS txn_status, channel, dest_account_id, txn_city, batch_no, ingested_at
    FROM txn_feed
    WHERE txn_id IS NOT NULL AND account_id IS NOT NULL
), txn AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY txn_id
            ORDER BY batch_no, ingested_at, account_id NULLS LAST, txn_type NULLS LAST, amount NULLS LAST,
                     txn_time NULLS LAST, description NULLS LAST, category NULLS LAST, txn_status NULLS LAST,
                     channel NULLS LAST, dest_account_id NULLS LAST, txn_city NULLS LAST
        ) AS rn
        FROM keyed
    ) WHERE rn = 1
)
SELECT txn_id, account_id, amount, txn_type, txn_status,
       CASE WHEN amount IS NULL THEN 'amount_null' WHEN isnan(amount) THEN 'amount_nan' ELSE 'amount_not_positive' END AS reason
FROM txn WHERE amount IS NULL OR isnan(amount) OR amount <= 0
