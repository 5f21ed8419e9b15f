-- Counts and amounts per day and channel over those of the whole day.
WITH day AS (
    SELECT date_sk, count(*) AS n, sum(amount) AS amount FROM {fact} WHERE date_sk IS NOT NULL GROUP BY date_sk
)
SELECT DATE '2024-01-01' + CAST(f.date_sk - 1 AS INTEGER), f.channel, CAST(count(*) AS BIGINT), CAST(sum(f.amount) AS DECIMAL(28,2)),
       count(*) / any_value(d.n), CAST(sum(f.amount) AS DOUBLE) / CAST(any_value(d.amount) AS DOUBLE)
FROM {fact} f JOIN day d ON d.date_sk = f.date_sk
GROUP BY f.date_sk, f.channel
