-- Each fact row with the customer version of the lowest key that was not yet
-- closed at the end of the transaction's day.
SELECT txn_id, txn_date, customer_id, customer_sk, city, monthly_income, customer_status, amount FROM (
    SELECT f.txn_id, f.txn_date, f.customer_id, v.customer_sk, v.city, v.monthly_income, v.customer_status, f.amount,
           row_number() OVER (PARTITION BY f.txn_id ORDER BY v.customer_sk) AS rn
    FROM (SELECT *, DATE '2024-01-01' + CAST(date_sk - 1 AS INTEGER) AS txn_date FROM {fact}) f
    LEFT JOIN {dim_customer} v
           ON v.customer_id = f.customer_id AND f.txn_date IS NOT NULL
          AND (v.closed_at IS NULL OR CAST(v.closed_at AS DATE) > f.txn_date)
) WHERE rn = 1
