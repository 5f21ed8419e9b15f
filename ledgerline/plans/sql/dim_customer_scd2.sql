-- Customer history: per (customer, batch) the delivered row (normalised, first by
-- the other columns), cleaned and validated; a version starts where a valid row's
-- tracked columns differ from the customer's previous valid row and closes at the
-- landing time of the next version; keys follow (batch, customer_id).
WITH norm AS (
    SELECT customer_id,
           array_to_string(list_transform(string_split(name, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS name,
           tax_id, birth_date, gender_raw, email, phone, city, state, monthly_income, credit_score,
           registered_at, upper(customer_status) AS customer_status, batch_no, landed_at
    FROM customer_feed WHERE customer_id IS NOT NULL
), per_batch AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY customer_id, batch_no
            ORDER BY name NULLS LAST, tax_id NULLS LAST, birth_date NULLS LAST, gender_raw NULLS LAST,
                     email NULLS LAST, phone NULLS LAST, city NULLS LAST, state NULLS LAST,
                     monthly_income NULLS LAST, credit_score NULLS LAST, registered_at NULLS LAST,
                     customer_status NULLS LAST, landed_at NULLS LAST
        ) AS rn FROM norm
    ) WHERE rn = 1
), clean AS (
    SELECT customer_id AS source_id,
           CASE WHEN regexp_matches(customer_id, '^[+-]?[0-9]+$') THEN TRY_CAST(customer_id AS BIGINT) END AS customer_id,
           name,
           replace(replace(tax_id, '.', ''), '-', '') AS tax_id,
           CASE WHEN regexp_matches(replace(birth_date, '/', '-'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                     THEN TRY_CAST(try_strptime(replace(birth_date, '/', '-'), '%Y-%m-%d') AS DATE)
                WHEN regexp_matches(replace(birth_date, '/', '-'), '^[0-9]{2}-[0-9]{2}-[0-9]{4}$')
                     THEN TRY_CAST(try_strptime(replace(birth_date, '/', '-'), '%d-%m-%Y') AS DATE) END AS birth_date,
           gender_raw, email,
           regexp_replace(phone, '[()+\s-]', '', 'g') AS phone,
           city, state,
           CASE WHEN regexp_matches(monthly_income, '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(monthly_income AS DECIMAL(18,2)) END AS monthly_income,
           CASE WHEN regexp_matches(credit_score, '^[+-]?[0-9]+$') THEN TRY_CAST(credit_score AS INTEGER) END AS credit_score,
           registered_at, customer_status,
           CASE WHEN gender_raw IN ('M', 'Masculino', 'MASCULINO', 'male') THEN 'M'
                WHEN gender_raw IN ('F', 'Feminino', 'female') THEN 'F' ELSE 'N/A' END AS gender,
           batch_no, landed_at
    FROM per_batch
), valid AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id, batch_no ORDER BY source_id) AS rn
        FROM clean
        WHERE customer_id IS NOT NULL AND email IS NOT NULL AND suffix(email, '@email.com') AND gender <> 'N/A'
    ) WHERE rn = 1
), lagged AS (
    SELECT *,
           lag(batch_no) OVER w AS p_batch, lag(email) OVER w AS p_email, lag(phone) OVER w AS p_phone,
           lag(city) OVER w AS p_city, lag(state) OVER w AS p_state, lag(monthly_income) OVER w AS p_income,
           lag(customer_status) OVER w AS p_status
    FROM valid WINDOW w AS (PARTITION BY customer_id ORDER BY batch_no)
), starts AS (
    SELECT * FROM lagged
    WHERE p_batch IS NULL
       OR email IS DISTINCT FROM p_email OR phone IS DISTINCT FROM p_phone OR city IS DISTINCT FROM p_city
       OR state IS DISTINCT FROM p_state OR monthly_income IS DISTINCT FROM p_income
       OR customer_status IS DISTINCT FROM p_status
), versions AS (
    SELECT *, lead(landed_at) OVER (PARTITION BY customer_id ORDER BY batch_no) AS closed_at FROM starts
)
SELECT customer_id, name, tax_id, birth_date, gender_raw, email, phone, city, state, monthly_income,
       credit_score, registered_at, customer_status, gender, closed_at, closed_at IS NULL AS is_current,
       row_number() OVER (ORDER BY batch_no, customer_id) AS customer_sk,
       md5(concat_ws('|', email, phone, city, state, CAST(monthly_income AS VARCHAR), customer_status)) AS row_hash
FROM versions
