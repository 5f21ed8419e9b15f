-- Card rows against the row of the latest earlier delivery that holds the card.
WITH r AS (
    SELECT * FROM (
        SELECT card_id, batch_no, upper(card_status) AS status,
               CASE WHEN regexp_matches(card_limit, '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(card_limit AS DECIMAL(18,2)) END AS card_limit,
               row_number() OVER (
                   PARTITION BY card_id, batch_no
                   ORDER BY account_id NULLS LAST, card_type NULLS LAST, brand NULLS LAST, f.card_limit NULLS LAST,
                            card_limit_used NULLS LAST, issued_on NULLS LAST, expires_on NULLS LAST, card_status NULLS LAST,
                            is_international NULLS LAST, landed_at NULLS LAST
               ) AS rn
        FROM card_feed f WHERE card_id IS NOT NULL
    ) WHERE rn = 1
)
SELECT c.card_id, c.batch_no, o.batch_no, o.card_limit, c.card_limit, o.status, c.status
FROM r c JOIN r o ON o.card_id = c.card_id
 AND o.batch_no = (SELECT max(x.batch_no) FROM r x WHERE x.card_id = c.card_id AND x.batch_no < c.batch_no)
WHERE c.card_limit IS DISTINCT FROM o.card_limit OR c.status IS DISTINCT FROM o.status
