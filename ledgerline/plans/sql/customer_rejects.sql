-- Customers of the final bronze table that the silver rules reject, with the
-- sorted reasons.
WITH norm AS (
    SELECT customer_id,
           array_to_string(list_transform(string_split(name, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS name,
           tax_id, birth_date, gender_raw, email, phone, city, state, monthly_income, credit_score,
           registered_at, upper(customer_status) AS customer_status, batch_no, landed_at
    FROM customer_feed WHERE customer_id IS NOT NULL
), bronze AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY customer_id
            ORDER BY batch_no DESC, name NULLS LAST, tax_id NULLS LAST, birth_date NULLS LAST,
                     gender_raw NULLS LAST, email NULLS LAST, phone NULLS LAST, city NULLS LAST,
                     state NULLS LAST, monthly_income NULLS LAST, credit_score NULLS LAST,
                     registered_at NULLS LAST, customer_status NULLS LAST, landed_at NULLS LAST
        ) AS rn FROM norm
    ) WHERE rn = 1
), tagged AS (
    SELECT customer_id, name, email, gender_raw,
           CASE WHEN gender_raw IN ('M', 'Masculino', 'MASCULINO', 'male') THEN 'M'
                WHEN gender_raw IN ('F', 'Feminino', 'female') THEN 'F' ELSE 'N/A' END AS gender,
           list_sort(list_filter([
               CASE WHEN NOT regexp_matches(customer_id, '^[+-]?[0-9]+$') OR TRY_CAST(customer_id AS BIGINT) IS NULL THEN 'customer_id_invalid' END,
               CASE WHEN email IS NULL OR NOT suffix(email, '@email.com') THEN 'email_invalid' END,
               CASE WHEN gender_raw IS NULL OR gender_raw NOT IN ('M', 'Masculino', 'MASCULINO', 'male', 'F', 'Feminino', 'female') THEN 'gender_unmapped' END
           ], lambda x: x IS NOT NULL)) AS reasons
    FROM bronze
)
SELECT * FROM tagged WHERE len(reasons) > 0
