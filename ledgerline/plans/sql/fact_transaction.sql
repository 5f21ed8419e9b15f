-- The transaction fact: bronze transactions with a positive amount, the owner,
-- balance and limit of the account as first delivered, the account's lowest
-- card (latest delivered row of each card, matched on the account id as text),
-- and the calendar key of the date as written.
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
    ) WHERE rn = 1 AND amount IS NOT NULL AND NOT isnan(amount) AND amount > 0
), acct AS (
    SELECT * FROM (
        SELECT account_id, customer_id, balance, credit_limit,
               row_number() OVER (
                   PARTITION BY account_id
                   ORDER BY batch_no, customer_id NULLS LAST, account_type NULLS LAST, branch NULLS LAST,
                            account_number NULLS LAST, balance NULLS LAST, credit_limit NULLS LAST,
                            opened_on NULLS LAST, closed_on NULLS LAST, upper(account_status) NULLS LAST,
                            bank_code NULLS LAST, landed_at NULLS LAST
               ) AS rn
        FROM account_feed WHERE account_id IS NOT NULL
    ) WHERE rn = 1
), card AS (
    SELECT * FROM (
        SELECT card_id, account_id, card_limit, card_limit_used,
               row_number() OVER (
                   PARTITION BY card_id
                   ORDER BY batch_no DESC, account_id NULLS LAST, upper(card_type) NULLS LAST, brand NULLS LAST,
                            card_limit NULLS LAST, card_limit_used NULLS LAST, issued_on NULLS LAST,
                            expires_on NULLS LAST, upper(card_status) NULLS LAST, is_international NULLS LAST,
                            landed_at NULLS LAST
               ) AS rn
        FROM card_feed WHERE card_id IS NOT NULL
    ) WHERE rn = 1
), lowest_card AS (
    SELECT * FROM (
        SELECT account_id AS card_account, TRY_CAST(card_id AS BIGINT) AS card_id,
               CASE WHEN regexp_matches(card_limit_used, '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(card_limit_used AS DECIMAL(18,2)) END AS card_limit_used,
               CASE WHEN regexp_matches(card_limit, '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(card_limit AS DECIMAL(18,2)) END AS card_limit,
               row_number() OVER (PARTITION BY account_id ORDER BY TRY_CAST(card_id AS BIGINT) NULLS LAST, card_id) AS rn
        FROM card WHERE account_id IS NOT NULL
    ) WHERE rn = 1
)
SELECT t.txn_id, a.customer_id, c.card_id, t.account_id,
       CASE WHEN regexp_matches(substr(t.txn_time, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                 AND year(TRY_CAST(try_strptime(substr(t.txn_time, 1, 10), '%Y-%m-%d') AS DATE)) = 2024
            THEN CAST(datediff('day', DATE '2024-01-01', TRY_CAST(try_strptime(substr(t.txn_time, 1, 10), '%Y-%m-%d') AS DATE)) + 1 AS INTEGER)
       END AS date_sk,
       t.dest_account_id, t.channel, t.category, t.description, t.txn_city, t.txn_type, t.txn_status,
       CAST(t.amount AS DECIMAL(18,2)) AS amount,
       CAST(a.balance AS DECIMAL(18,2)) AS balance,
       CAST(a.credit_limit AS DECIMAL(18,2)) AS credit_limit,
       c.card_limit_used, c.card_limit
FROM txn t
LEFT JOIN acct a ON a.account_id = t.account_id
LEFT JOIN lowest_card c ON c.card_account = CAST(t.account_id AS VARCHAR)
