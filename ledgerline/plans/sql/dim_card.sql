-- Card dimension: each card's first delivered row, seven typed columns;
-- ids that are not integers are dropped.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY card_id
        ORDER BY batch_no, account_id NULLS LAST, upper(card_type) NULLS LAST, brand NULLS LAST,
                 card_limit NULLS LAST, card_limit_used NULLS LAST, issued_on NULLS LAST,
                 expires_on NULLS LAST, upper(card_status) NULLS LAST, is_international NULLS LAST,
                 landed_at NULLS LAST
    ) AS rn
    FROM card_feed WHERE card_id IS NOT NULL
)
SELECT CAST(card_id AS BIGINT) AS card_id, upper(card_type) AS card_type, brand,
       CASE WHEN regexp_matches(issued_on, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(try_strptime(issued_on, '%Y-%m-%d') AS DATE) END AS issued_on,
       CASE WHEN regexp_matches(expires_on, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(try_strptime(expires_on, '%Y-%m-%d') AS DATE) END AS expires_on,
       upper(card_status) AS card_status,
       CASE WHEN lower(trim(is_international)) IN ('true', 't', 'yes', 'y', '1') THEN true
            WHEN lower(trim(is_international)) IN ('false', 'f', 'no', 'n', '0') THEN false END AS is_international
FROM ranked WHERE rn = 1 AND regexp_matches(card_id, '^[+-]?[0-9]+$')
