-- Islands of inactive or blocked versions that an active version follows.
WITH v AS (
    SELECT customer_id, customer_sk, closed_at, trim(customer_status) AS status,
           coalesce(trim(customer_status) IN ('INATIVO', 'BLOQUEADO'), false) AS paused,
           row_number() OVER (PARTITION BY customer_id ORDER BY customer_sk) AS n
    FROM {dim_customer}
), island AS (
    SELECT *, n - row_number() OVER (PARTITION BY customer_id ORDER BY n) AS id FROM v WHERE paused
), pause AS (
    SELECT customer_id, id, min(customer_sk) AS first_sk, max(customer_sk) AS last_sk, max(n) AS last_n FROM island GROUP BY customer_id, id
)
SELECT p.customer_id, p.first_sk, p.last_sk, after.customer_sk, before.status, before.closed_at
FROM pause p
JOIN v before ON before.customer_id = p.customer_id AND before.n = p.last_n
JOIN v after ON after.customer_id = p.customer_id AND after.n = p.last_n + 1 AND after.status = 'ATIVO'
