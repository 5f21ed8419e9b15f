-- Completed transfers joined in chains of two and three that end at their start.
WITH t AS (
    SELECT txn_id, account_id AS a, dest_account_id AS b, date_sk, amount, DATE '2024-01-01' + CAST(date_sk - 1 AS INTEGER) AS day
    FROM {fact}
    WHERE txn_status = 'CONCLUIDA' AND date_sk IS NOT NULL AND dest_account_id IS NOT NULL AND dest_account_id <> account_id
)
SELECT x.a, x.txn_id, CAST(NULL AS VARCHAR), y.txn_id, x.day, y.day, least(x.amount, y.amount)
FROM t x JOIN t y ON y.a = x.b AND y.b = x.a AND y.date_sk >= x.date_sk
UNION ALL
SELECT x.a, x.txn_id, y.txn_id, z.txn_id, x.day, z.day, least(x.amount, y.amount, z.amount)
FROM t x JOIN t y ON y.a = x.b AND y.date_sk >= x.date_sk AND y.b <> x.a
JOIN t z ON z.a = y.b AND z.b = x.a AND z.date_sk >= y.date_sk
