-- For every transaction and delivery, all copies known by then are ranked; the
-- first one counts. Day totals are taken after each delivery and compared.
WITH keyed AS (
    SELECT * FROM txn_feed WHERE txn_id IS NOT NULL AND account_id IS NOT NULL
), moments AS (
    SELECT DISTINCT txn_id, batch_no FROM keyed
), ranked AS (
    SELECT m.txn_id, m.batch_no AS known_at, k.txn_time, k.txn_status, k.amount,
           row_number() OVER (
               PARTITION BY m.txn_id, m.batch_no
               ORDER BY coalesce(upper(k.txn_status) = 'PENDENTE', false), k.batch_no DESC, k.ingested_at DESC,
                        k.account_id NULLS LAST, k.txn_type NULLS LAST, k.amount NULLS LAST, k.txn_time NULLS LAST,
                        k.description NULLS LAST, k.category NULLS LAST, k.txn_status NULLS LAST, k.channel NULLS LAST,
                        k.dest_account_id NULLS LAST, k.txn_city NULLS LAST
           ) AS rn
    FROM moments m JOIN keyed k ON k.txn_id = m.txn_id AND k.batch_no <= m.batch_no
), counting AS (
    SELECT txn_id, known_at,
           CASE WHEN upper(txn_status) = 'CONCLUIDA' AND amount > 0 AND NOT isnan(amount)
                 AND regexp_matches(substr(txn_time, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                THEN TRY_CAST(try_strptime(substr(txn_time, 1, 10), '%Y-%m-%d') AS DATE) END AS day,
           CASE WHEN NOT isnan(amount) THEN CAST(amount AS DECIMAL(18,2)) END AS amount
    FROM ranked WHERE rn = 1
), spans AS (
    SELECT *, lead(known_at) OVER (PARTITION BY txn_id ORDER BY known_at) AS replaced_at FROM counting
), steps AS (
    SELECT day, known_at AS batch_no, 1 AS n, amount FROM spans WHERE day IS NOT NULL
    UNION ALL SELECT day, replaced_at, -1, -amount FROM spans WHERE day IS NOT NULL AND replaced_at IS NOT NULL
), changes AS (
    SELECT day, batch_no, sum(n) AS n, sum(amount) AS amount FROM steps GROUP BY day, batch_no
)
SELECT day, batch_no, CAST(sum(n) OVER w AS BIGINT), CAST(sum(amount) OVER w AS DECIMAL(28,2)), CAST(amount AS DECIMAL(28,2))
FROM changes WHERE n <> 0 OR amount <> 0
WINDOW w AS (PARTITION BY day ORDER BY batch_no)
