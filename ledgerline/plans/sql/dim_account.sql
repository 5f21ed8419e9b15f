-- Account dimension: first delivered row per account, eight typed columns.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY account_id
        ORDER BY batch_no, customer_id NULLS LAST, account_type NULLS LAST, branch NULLS LAST,
                 account_number NULLS LAST, balance NULLS LAST, credit_limit NULLS LAST,
                 opened_on NULLS LAST, closed_on NULLS LAST, upper(account_status) NULLS LAST,
                 bank_code NULLS LAST, landed_at NULLS LAST
    ) AS rn
    FROM account_feed WHERE account_id IS NOT NULL
)
SELECT account_id, account_type, branch, CAST(account_number AS VARCHAR) AS account_number,
       CASE WHEN regexp_matches(opened_on, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(try_strptime(opened_on, '%Y-%m-%d') AS DATE) END AS opened_on,
       CASE WHEN regexp_matches(closed_on, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(try_strptime(closed_on, '%Y-%m-%d') AS DATE) END AS closed_on,
       upper(account_status) AS account_status, bank_code
FROM ranked WHERE rn = 1
