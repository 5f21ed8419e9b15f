-- Each account's register rows in pairs, with the completed transactions dated
-- from the first delivery's day up to the day before the second's.
WITH r AS (
    SELECT * FROM (
        SELECT account_id, batch_no, landed_at, CASE WHEN NOT isnan(balance) THEN CAST(balance AS DECIMAL(18,2)) END AS balance,
               row_number() OVER (
                   PARTITION BY account_id, batch_no
                   ORDER BY customer_id NULLS LAST, account_type NULLS LAST, branch NULLS LAST, account_number NULLS LAST,
                            f.balance NULLS LAST, credit_limit NULLS LAST, opened_on NULLS LAST, closed_on NULLS LAST,
                            account_status NULLS LAST, bank_code NULLS LAST, landed_at NULLS LAST
               ) AS rn
        FROM account_feed f WHERE account_id IS NOT NULL
    ) WHERE rn = 1
), period AS (
    SELECT c.account_id, c.batch_no, o.balance AS opening, c.balance AS closing,
           CAST(o.landed_at AS DATE) AS begins, CAST(c.landed_at AS DATE) AS ends
    FROM r c JOIN r o ON o.account_id = c.account_id
     AND o.batch_no = (SELECT max(x.batch_no) FROM r x WHERE x.account_id = c.account_id AND x.batch_no < c.batch_no)
), paid AS (
    SELECT *, DATE '2024-01-01' + CAST(date_sk - 1 AS INTEGER) AS day FROM {fact} WHERE txn_status = 'CONCLUIDA' AND date_sk IS NOT NULL
), moves AS (
    SELECT account_id, day, amount AS money_in, 0 AS money_out FROM paid WHERE txn_type = 'CREDITO'
    UNION ALL SELECT dest_account_id, day, amount, 0 FROM paid
    UNION ALL SELECT account_id, day, 0, amount FROM paid WHERE txn_type IS DISTINCT FROM 'CREDITO'
), summed AS (
    SELECT p.account_id, p.batch_no, p.opening, p.closing, coalesce(sum(m.money_in), 0) AS money_in, coalesce(sum(m.money_out), 0) AS money_out
    FROM period p LEFT JOIN moves m ON m.account_id = p.account_id AND m.day >= p.begins AND m.day < p.ends
    GROUP BY ALL
)
SELECT account_id, batch_no, opening, closing, CAST(money_in AS DECIMAL(28,2)), CAST(money_out AS DECIMAL(28,2)),
       CAST(closing - opening - money_in + money_out AS DECIMAL(30,2))
FROM summed
