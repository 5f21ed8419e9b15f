-- Rejected rows per table, layer and reason: bronze key rules over every
-- delivered row, silver rules over the final bronze customers and transactions.
WITH bronze_rej AS (
    SELECT 'customers' AS table_name, 'bronze' AS layer, 'customer_id_null' AS reason FROM customer_feed WHERE customer_id IS NULL
    UNION ALL SELECT 'accounts', 'bronze', 'account_id_null' FROM account_feed WHERE account_id IS NULL
    UNION ALL SELECT 'cards', 'bronze', 'card_id_null' FROM card_feed WHERE card_id IS NULL
    UNION ALL SELECT 'transactions', 'bronze', 'txn_id_null' FROM txn_feed WHERE txn_id IS NULL
    UNION ALL SELECT 'transactions', 'bronze', 'account_id_null' FROM txn_feed WHERE account_id IS NULL
), cust AS (
    SELECT * FROM (
        SELECT customer_id, email, gender_raw, row_number() OVER (
            PARTITION BY customer_id
            ORDER BY batch_no DESC,
                     array_to_string(list_transform(string_split(name, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') NULLS LAST,
                     tax_id NULLS LAST, birth_date NULLS LAST, gender_raw NULLS LAST, email NULLS LAST, phone NULLS LAST,
                     city NULLS LAST, state NULLS LAST, monthly_income NULLS LAST, credit_score NULLS LAST,
                     registered_at NULLS LAST, upper(customer_status) NULLS LAST, landed_at NULLS LAST
        ) AS rn
        FROM customer_feed WHERE customer_id IS NOT NULL
    ) WHERE rn = 1
), cust_rej AS (
    SELECT 'customers' AS table_name, 'silver' AS layer, 'customer_id_invalid' AS reason FROM cust
    WHERE NOT regexp_matches(customer_id, '^[+-]?[0-9]+$') OR TRY_CAST(customer_id AS BIGINT) IS NULL
    UNION ALL SELECT 'customers', 'silver', 'email_invalid' FROM cust WHERE email IS NULL OR NOT suffix(email, '@email.com')
    UNION ALL SELECT 'customers', 'silver', 'gender_unmapped' FROM cust
    WHERE gender_raw IS NULL OR gender_raw NOT IN ('M', 'Masculino', 'MASCULINO', 'male', 'F', 'Feminino', 'female')
), txn AS (
    SELECT * FROM (
        SELECT amount, row_number() OVER (
            PARTITION BY txn_id
            ORDER BY batch_no, ingested_at, account_id NULLS LAST, upper(txn_type) NULLS LAST, amount NULLS LAST,
                     txn_time NULLS LAST, description NULLS LAST, category NULLS LAST, upper(txn_status) NULLS LAST,
                     channel NULLS LAST, dest_account_id NULLS LAST, txn_city NULLS LAST
        ) AS rn
        FROM txn_feed WHERE txn_id IS NOT NULL AND account_id IS NOT NULL
    ) WHERE rn = 1
), txn_rej AS (
    SELECT 'transactions' AS table_name, 'silver' AS layer, 'amount_not_positive' AS reason FROM txn
    WHERE amount IS NULL OR isnan(amount) OR amount <= 0
)
SELECT table_name, layer, reason, CAST(count(*) AS BIGINT) AS row_count
FROM (SELECT * FROM bronze_rej UNION ALL SELECT * FROM cust_rej UNION ALL SELECT * FROM txn_rej)
GROUP BY table_name, layer, reason
