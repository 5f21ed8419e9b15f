-- First-arriving copies, sessions by gaps of ten minutes, sessions of three and more.
WITH first AS (
    SELECT * FROM (
        SELECT account_id, txn_time,
               row_number() OVER (
                   PARTITION BY txn_id
                   ORDER BY ingested_at, batch_no, account_id NULLS LAST, upper(txn_type) NULLS LAST, amount NULLS LAST,
                            txn_time NULLS LAST, description NULLS LAST, category NULLS LAST, upper(txn_status) NULLS LAST,
                            channel NULLS LAST, dest_account_id NULLS LAST, txn_city NULLS LAST
               ) AS rn
        FROM txn_feed WHERE txn_id IS NOT NULL AND account_id IS NOT NULL
    ) WHERE rn = 1
), timed AS (
    SELECT account_id, CASE WHEN substr(txn_time, 20, 1) = 'Z' THEN wall
                            ELSE wall - (CASE substr(txn_time, 20, 1) WHEN '-' THEN -1 ELSE 1 END)
                                 * (CAST(substr(txn_time, 21, 2) AS INTEGER) * INTERVAL 1 HOUR + CAST(substr(txn_time, 24, 2) AS INTEGER) * INTERVAL 1 MINUTE) END AS moment
    FROM (SELECT *, try_strptime(substr(txn_time, 1, 19), '%Y-%m-%dT%H:%M:%S') AS wall FROM first
          WHERE regexp_matches(txn_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})$'))
    WHERE wall IS NOT NULL
), marked AS (
    SELECT *, coalesce(moment - lag(moment) OVER (PARTITION BY account_id ORDER BY moment) >= INTERVAL 10 MINUTE, true) AS starts FROM timed
), numbered AS (
    SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY account_id ORDER BY moment ROWS UNBOUNDED PRECEDING) AS burst FROM marked
)
SELECT account_id, min(moment), max(moment), count(*) FROM numbered GROUP BY account_id, burst HAVING count(*) >= 3
