"""Reference SQL (DuckDB dialect) for jobs whose result SQL can state.

Each ``.sql`` file in ``ledgerline/plans/sql`` is named after the job it
checks and reads the raw feed tables as views of the same names. Reports are
written over the silver tables, which are spliced in as subqueries from
those files (``{fact}``, ``{dim_customer}``, ``{dim_account}``,
``{dim_card}``, ``{bronze_accounts}``). Tests run each job on Spark and its SQL on DuckDB over the
same files and compare the rows.
"""

from __future__ import annotations

import re
from importlib import resources

from ledgerline.plans.run_comparison import KEYS
from ledgerline.plans.silver import DIM_ACCOUNT, DIM_CARD, DIM_CUSTOMER, FACT

# The fact's date as a date: key 1 is 2024-01-01.
_TXN_DATE = "(DATE '2024-01-01' + CAST(date_sk - 1 AS INTEGER))"

REPORT_SQL = {
    "report_weekend_spend": """
        SELECT c.name, d.is_weekend, CAST(sum(f.amount) AS DECIMAL(28,2)) AS total_amount,
               CASE WHEN d.is_weekend THEN 'weekend' ELSE 'weekday' END AS day_label
        FROM {fact} f
        JOIN (SELECT * FROM {dim_customer} WHERE is_current) c ON c.customer_id = f.customer_id
        LEFT JOIN (SELECT CAST(datediff('day', DATE '2024-01-01', d) + 1 AS INTEGER) AS date_sk, isodow(d) >= 6 AS is_weekend
                   FROM (SELECT unnest(range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 DAY))::DATE AS d)) d
               ON d.date_sk = f.date_sk
        GROUP BY c.name, d.is_weekend
    """,
    "report_top_card_limits": """
        SELECT brand, card_limit, rn FROM (
            SELECT c.brand, f.card_limit,
                   CAST(rank() OVER (PARTITION BY c.brand ORDER BY f.card_limit DESC NULLS LAST) AS INTEGER) AS rn
            FROM {fact} f JOIN {dim_card} c ON c.card_id = f.card_id AND c.card_status = 'ATIVO'
        ) WHERE rn <= 2
    """,
    "top_card_limits_per_card": """
        SELECT brand, card_id, card_limit, rn FROM (
            SELECT brand, card_id, card_limit,
                   CAST(rank() OVER (PARTITION BY brand ORDER BY card_limit DESC NULLS LAST) AS INTEGER) AS rn
            FROM (SELECT DISTINCT c.brand, f.card_id, f.card_limit
                  FROM {fact} f JOIN {dim_card} c ON c.card_id = f.card_id AND c.card_status = 'ATIVO')
        ) WHERE rn <= 2
    """,
    "income_band_spend": """
        SELECT band, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers, CAST(count(*) AS BIGINT) AS txn_count,
               CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
        FROM (
            SELECT f.customer_id, f.amount,
                   CASE WHEN c.monthly_income IS NULL THEN 'unknown' WHEN c.monthly_income < 1000 THEN 'under_1000'
                        WHEN c.monthly_income < 3000 THEN '1000_2999' WHEN c.monthly_income < 10000 THEN '3000_9999'
                        ELSE 'over_10000' END AS band
            FROM {fact} f JOIN (SELECT * FROM {dim_customer} WHERE is_current) c ON c.customer_id = f.customer_id
            WHERE f.txn_status = 'CONCLUIDA'
        ) GROUP BY band
    """,
    "closed_account_activity": f"""
        SELECT f.txn_id, f.account_id, a.closed_on, {_TXN_DATE} AS txn_date, f.txn_status, f.amount
        FROM {{fact}} f JOIN {{dim_account}} a ON a.account_id = f.account_id
        WHERE f.date_sk IS NOT NULL AND a.closed_on IS NOT NULL AND a.closed_on < {_TXN_DATE}
    """,
    "transactions_after_card_expiry": f"""
        SELECT f.txn_id, f.card_id, c.expires_on, {_TXN_DATE} AS txn_date, f.amount
        FROM {{fact}} f JOIN {{dim_card}} c ON c.card_id = f.card_id
        WHERE f.date_sk IS NOT NULL AND c.expires_on IS NOT NULL AND c.expires_on < {_TXN_DATE}
    """,
    "daily_account_spend": f"""
        SELECT account_id, {_TXN_DATE} AS txn_date, CAST(count(*) AS BIGINT) AS txn_count,
               CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
        FROM {{fact}} WHERE txn_status = 'CONCLUIDA' AND date_sk IS NOT NULL
        GROUP BY account_id, date_sk
    """,
    "monthly_customer_spend": f"""
        SELECT customer_id, strftime({_TXN_DATE}, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS txn_count,
               CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount, CAST(count(DISTINCT account_id) AS BIGINT) AS accounts
        FROM {{fact}} WHERE txn_status = 'CONCLUIDA' AND date_sk IS NOT NULL AND customer_id IS NOT NULL
        GROUP BY 1, 2
    """,
    "spend_by_channel_status": """
        SELECT channel, txn_status, CAST(count(*) AS BIGINT) AS txn_count, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount,
               CAST(sum(amount) AS DOUBLE) / count(*) AS mean_amount
        FROM {fact} GROUP BY channel, txn_status
    """,
    "category_spend_share": """
        SELECT category, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount,
               CAST(sum(amount) AS DOUBLE) / CAST(sum(sum(amount)) OVER () AS DOUBLE) AS share
        FROM {fact} WHERE txn_status = 'CONCLUIDA' GROUP BY category
    """,
    "error_rate_by_channel": """
        SELECT channel, CAST(count(*) AS BIGINT) AS txn_count,
               CAST(count(*) FILTER (WHERE txn_status = 'ERRO') AS BIGINT) AS error_count,
               CAST(count(*) FILTER (WHERE txn_status = 'ERRO') AS DOUBLE) / count(*) AS error_rate
        FROM {fact} GROUP BY channel
    """,
    "daily_totals": f"""
        SELECT {_TXN_DATE} AS txn_date, CAST(count(*) AS BIGINT) AS txn_count,
               CAST(count(*) FILTER (WHERE txn_status = 'CONCLUIDA') AS BIGINT) AS completed_count,
               CAST(coalesce(sum(amount) FILTER (WHERE txn_status = 'CONCLUIDA'), 0) AS DECIMAL(28,2)) AS completed_amount,
               CAST(count(DISTINCT account_id) AS BIGINT) AS accounts
        FROM {{fact}} WHERE date_sk IS NOT NULL GROUP BY date_sk
    """,
    "transfer_pair_totals": """
        SELECT account_id, dest_account_id, CAST(count(*) AS BIGINT) AS txn_count, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
        FROM {fact} WHERE txn_status = 'CONCLUIDA' AND dest_account_id IS NOT NULL GROUP BY 1, 2
    """,
    "transfer_destinations": """
        SELECT txn_type,
               CASE WHEN dest_account_id = account_id THEN 'self'
                    WHEN dest_account_id IN (SELECT account_id FROM {dim_account}) THEN 'internal' ELSE 'external' END AS destination,
               CAST(count(*) AS BIGINT) AS txn_count, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
        FROM {fact} WHERE txn_status = 'CONCLUIDA' AND dest_account_id IS NOT NULL GROUP BY 1, 2
    """,
    "busiest_accounts_top10": """
        SELECT * FROM (
            SELECT account_id, CAST(count(*) AS BIGINT) AS txn_count, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount,
                   CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS rnk
            FROM {fact} WHERE txn_status = 'CONCLUIDA' GROUP BY account_id
        ) WHERE rnk <= 10
    """,
    "city_type_amount_top3": """
        SELECT * FROM (
            SELECT txn_city, txn_type, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount,
                   CAST(rank() OVER (PARTITION BY txn_city ORDER BY sum(amount) DESC) AS INTEGER) AS rnk
            FROM {fact} WHERE txn_status = 'CONCLUIDA' AND txn_city IS NOT NULL AND txn_type IS NOT NULL
            GROUP BY txn_city, txn_type
        ) WHERE rnk <= 3
    """,
    "dormant_accounts": """
        SELECT account_id, account_type, opened_on FROM {dim_account}
        WHERE account_status = 'ATIVA'
          AND account_id NOT IN (SELECT account_id FROM {fact} WHERE account_id IS NOT NULL)
    """,
    "card_expiry_by_month": """
        SELECT strftime(expires_on, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS cards,
               CAST(count(*) FILTER (WHERE is_international) AS BIGINT) AS international
        FROM {dim_card} WHERE card_status = 'ATIVO' AND expires_on IS NOT NULL GROUP BY 1
    """,
    "customer_version_history": """
        SELECT customer_id, CAST(count(*) AS BIGINT) AS versions, min(customer_sk) AS first_sk,
               max(customer_sk) FILTER (WHERE is_current) AS current_sk, max(closed_at) AS last_closed_at,
               max(city) FILTER (WHERE is_current) AS current_city
        FROM {dim_customer} GROUP BY customer_id
    """,
    "customers_without_accounts": """
        SELECT customer_id, name, city FROM {dim_customer}
        WHERE is_current AND customer_id NOT IN (SELECT customer_id FROM {bronze_accounts} WHERE customer_id IS NOT NULL)
    """,
}

_REST_ASC = """account_id NULLS LAST, txn_type NULLS LAST, amount NULLS LAST, txn_time NULLS LAST, description NULLS LAST,
               category NULLS LAST, txn_status NULLS LAST, channel NULLS LAST, dest_account_id NULLS LAST, txn_city NULLS LAST"""
_REST_DESC = """account_id DESC NULLS FIRST, txn_type DESC NULLS FIRST, amount DESC NULLS FIRST, txn_time DESC NULLS FIRST,
               description DESC NULLS FIRST, category DESC NULLS FIRST, txn_status DESC NULLS FIRST, channel DESC NULLS FIRST,
               dest_account_id DESC NULLS FIRST, txn_city DESC NULLS FIRST"""

AUDIT_SQL = {
    "stream_bronze_transactions": f"""
        WITH keyed AS (
            SELECT txn_id, account_id, upper(txn_type) AS txn_type, amount, txn_time, description, category,
                   upper(txn_status) AS txn_status, channel, dest_account_id, txn_city, batch_no, ingested_at
            FROM txn_feed WHERE txn_id IS NOT NULL AND account_id IS NOT NULL
        )
        SELECT * EXCLUDE (rn) FROM (
            SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at, batch_no, {_REST_ASC}) AS rn FROM keyed
        ) WHERE rn = 1
    """,
    "stream_transaction_quarantine": """
        SELECT txn_id, account_id, amount, batch_no, ingested_at,
               list_filter([CASE WHEN txn_id IS NULL THEN 'txn_id_null' END, CASE WHEN account_id IS NULL THEN 'account_id_null' END],
                           lambda x: x IS NOT NULL) AS reasons
        FROM txn_feed WHERE txn_id IS NULL OR account_id IS NULL
    """,
    "stream_city_activity": f"""
        WITH keyed AS (
            SELECT txn_id, account_id, upper(txn_type) AS txn_type, amount, txn_time, description, category,
                   upper(txn_status) AS txn_status, channel, dest_account_id, txn_city, batch_no, ingested_at
            FROM txn_feed WHERE txn_id IS NOT NULL AND account_id IS NOT NULL
        ), firsts AS (
            SELECT * FROM (
                SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at, batch_no, {_REST_ASC}) AS rn FROM keyed
            ) WHERE rn = 1
        )
        SELECT txn_city, txn_type, CAST(count(txn_type) AS BIGINT) AS txn_count FROM firsts
        WHERE txn_status = 'CONCLUIDA' AND amount > 0 AND NOT isnan(amount)
        GROUP BY txn_city, txn_type
    """,
    "stream_fact_enrichment": """
        SELECT txn_id, customer_id, card_id, date_sk, amount FROM {fact}
    """,
    "fact_partitioned_by_month": f"""
        SELECT CASE WHEN date_sk IS NOT NULL THEN strftime({_TXN_DATE}, '%Y-%m') END AS month,
               CAST(count(*) AS BIGINT) AS row_count, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
        FROM {{fact}} GROUP BY 1
    """,
    "schema_evolution_append": """
        SELECT f.txn_id, f.account_id, f.amount, f.date_sk, CASE WHEN b.batch_no > 26 THEN b.ingested_at END AS ingested_at
        FROM {fact} f JOIN {bronze_txns} b USING (txn_id)
    """,
    "blocked_card_activity": """
        WITH latest AS (
            SELECT CAST(card_id AS BIGINT) AS card_id, card_status FROM {bronze_cards} WHERE regexp_matches(card_id, '^[+-]?[0-9]+$')
        )
        SELECT f.card_id, CAST(count(*) AS BIGINT) AS txn_count, CAST(sum(f.amount) AS DECIMAL(28,2)) AS total_amount
        FROM {fact} f WHERE f.txn_status = 'CONCLUIDA'
          AND f.card_id IN (SELECT card_id FROM latest WHERE card_status = 'BLOQUEADO')
        GROUP BY f.card_id
    """,
    "accounts_without_customer": """
        SELECT a.account_id, a.customer_id,
               CASE WHEN a.customer_id IS NULL THEN 'owner_null'
                    WHEN CAST(a.customer_id AS VARCHAR) IN (SELECT customer_id FROM {bronze_customers}) THEN 'owner_rejected'
                    ELSE 'owner_unknown' END AS reason
        FROM {bronze_accounts} a
        WHERE a.customer_id IS NULL OR a.customer_id NOT IN (SELECT customer_id FROM {dim_customer})
    """,
    "customer_360": f"""
        WITH cur AS (SELECT customer_id, name, city FROM {{dim_customer}} WHERE is_current),
        acc AS (SELECT customer_id, count(*) AS n FROM {{bronze_accounts}} WHERE customer_id IS NOT NULL GROUP BY customer_id),
        crd AS (
            SELECT a.customer_id, count(*) AS n FROM {{bronze_cards}} c
            JOIN {{bronze_accounts}} a ON c.account_id = CAST(a.account_id AS VARCHAR)
            WHERE a.customer_id IS NOT NULL GROUP BY a.customer_id
        ),
        tx AS (
            SELECT customer_id, count(*) AS n, sum(amount) AS amt, max({_TXN_DATE}) AS last_day
            FROM {{fact}} WHERE txn_status = 'CONCLUIDA' GROUP BY customer_id
        )
        SELECT cur.customer_id, cur.name, cur.city, CAST(coalesce(acc.n, 0) AS BIGINT) AS accounts,
               CAST(coalesce(crd.n, 0) AS BIGINT) AS cards, CAST(coalesce(tx.n, 0) AS BIGINT) AS txn_count,
               CAST(coalesce(tx.amt, 0) AS DECIMAL(28,2)) AS total_amount, tx.last_day AS last_txn_date
        FROM cur LEFT JOIN acc USING (customer_id) LEFT JOIN crd USING (customer_id) LEFT JOIN tx USING (customer_id)
    """,
    "pending_resolution_times": f"""
        WITH t AS (SELECT *, upper(txn_status) AS s FROM txn_feed WHERE txn_id IS NOT NULL),
        firsts AS (
            SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at, batch_no, {_REST_ASC}) AS rn FROM t)
            WHERE rn = 1 AND s = 'PENDENTE'
        ),
        lasts AS (
            SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC, batch_no, {_REST_ASC}) AS rn
                           FROM t WHERE s <> 'PENDENTE')
            WHERE rn = 1
        )
        SELECT l.txn_id, l.s AS final_status, l.ingested_at AS resolved_at,
               CAST(epoch(l.ingested_at) - epoch(f.ingested_at) AS BIGINT) AS resolution_seconds
        FROM firsts f JOIN lasts l USING (txn_id)
    """,
    "conflicting_transaction_versions": """
        WITH t AS (SELECT * FROM txn_feed WHERE txn_id IS NOT NULL),
        multi AS (SELECT txn_id FROM t GROUP BY txn_id HAVING count(*) >= 2),
        cells AS (
            SELECT txn_id, 'account_id' AS column_name, CAST(account_id AS VARCHAR) AS v FROM t
            UNION ALL SELECT txn_id, 'txn_type', txn_type FROM t
            UNION ALL SELECT txn_id, 'amount', CASE WHEN isnan(amount) THEN 'NaN' ELSE CAST(amount AS VARCHAR) END FROM t
            UNION ALL SELECT txn_id, 'txn_time', txn_time FROM t
            UNION ALL SELECT txn_id, 'description', description FROM t
            UNION ALL SELECT txn_id, 'category', category FROM t
            UNION ALL SELECT txn_id, 'txn_status', txn_status FROM t
            UNION ALL SELECT txn_id, 'channel', channel FROM t
            UNION ALL SELECT txn_id, 'dest_account_id', CAST(dest_account_id AS VARCHAR) FROM t
            UNION ALL SELECT txn_id, 'txn_city', txn_city FROM t
        )
        SELECT txn_id, column_name, CAST(count(DISTINCT coalesce('v:' || v, 'null')) AS BIGINT) AS distinct_values
        FROM cells WHERE txn_id IN (SELECT txn_id FROM multi)
        GROUP BY txn_id, column_name HAVING count(DISTINCT coalesce('v:' || v, 'null')) > 1
    """,
    "transaction_dedup_audit": """
        WITH t AS (SELECT * FROM txn_feed WHERE txn_id IS NOT NULL)
        SELECT txn_id, CAST(count(*) AS BIGINT) AS copies,
               CAST(count(DISTINCT (account_id, txn_type, amount, txn_time, description, category, txn_status, channel,
                                    dest_account_id, txn_city)) AS BIGINT) AS versions,
               min(batch_no) AS first_batch, max(batch_no) AS last_batch,
               min(ingested_at) AS first_ingested, max(ingested_at) AS last_ingested
        FROM t GROUP BY txn_id HAVING count(*) >= 2
    """,
    "replayed_transactions": """
        WITH t AS (SELECT * FROM txn_feed WHERE txn_id IS NOT NULL),
        firsts AS (SELECT txn_id, min(batch_no) AS b FROM t GROUP BY txn_id),
        per AS (SELECT batch_no, count(*) AS rows FROM t GROUP BY batch_no),
        news AS (SELECT b AS batch_no, count(*) AS new_ids FROM firsts GROUP BY b)
        SELECT per.batch_no, CAST(per.rows AS BIGINT) AS rows, CAST(coalesce(new_ids, 0) AS BIGINT) AS new_ids,
               CAST(per.rows - coalesce(new_ids, 0) AS BIGINT) AS repeat_rows
        FROM per LEFT JOIN news USING (batch_no)
    """,
    "gender_mapping_audit": """
        SELECT gender_raw, CAST(count(*) AS BIGINT) AS rows,
               CASE WHEN gender_raw IN ('M', 'Masculino', 'MASCULINO', 'male') THEN 'M'
                    WHEN gender_raw IN ('F', 'Feminino', 'female') THEN 'F' ELSE 'N/A' END AS gender
        FROM customer_feed GROUP BY gender_raw
    """,
    "birth_date_parse_audit": """
        WITH p AS (
            SELECT regexp_replace(birth_date, '[0-9]', '9', 'g') AS shape,
                   CASE WHEN regexp_matches(replace(birth_date, '/', '-'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                             THEN TRY_CAST(try_strptime(replace(birth_date, '/', '-'), '%Y-%m-%d') AS DATE)
                        WHEN regexp_matches(replace(birth_date, '/', '-'), '^[0-9]{2}-[0-9]{2}-[0-9]{4}$')
                             THEN TRY_CAST(try_strptime(replace(birth_date, '/', '-'), '%d-%m-%Y') AS DATE) END AS d
            FROM customer_feed
        )
        SELECT shape, CAST(count(*) AS BIGINT) AS rows, CAST(count(d) AS BIGINT) AS parsed_rows,
               CAST(count(*) - count(d) AS BIGINT) AS null_rows
        FROM p GROUP BY shape
    """,
    "landing_manifest": """
        SELECT path, regexp_extract(path, '([^/]*)$', 1) AS file_name,
               CASE WHEN strpos(regexp_extract(path, '([^/]*)$', 1), '.') > 0
                    THEN regexp_extract(regexp_extract(path, '([^/]*)$', 1), '^(.*)\\.[^.]*$', 1) || '_landing.'
                         || regexp_extract(regexp_extract(path, '([^/]*)$', 1), '\\.([^.]*)$', 1)
                    ELSE regexp_extract(path, '([^/]*)$', 1) || '_landing' END AS landing_name,
               size_bytes
        FROM lake_files WHERE starts_with(path, 'raw/')
    """,
    "lake_inventory": """
        WITH f AS (
            SELECT split_part(path, '/', 1) AS layer, split_part(path, '/', 2) AS table_name, size_bytes, modified_at
            FROM lake_files
            WHERE len(string_split(path, '/')) >= 3
              AND split_part(path, '/', 1) IN ('bronze', 'silver', 'quarantine')
              AND NOT regexp_matches(path, '(^|/)_delta_log(/|$)')
              AND regexp_extract(path, '([^/]*)$', 1) <> '_SUCCESS'
              AND size_bytes > 0
        )
        SELECT layer || '_' || table_name AS dataset, layer, table_name, CAST(count(*) AS BIGINT) AS file_count,
               CAST(sum(size_bytes) AS BIGINT) AS total_bytes, max(modified_at) AS last_modified
        FROM f GROUP BY layer, table_name
    """,
    "email_domain_distribution": """
        SELECT CASE WHEN strpos(email, '@') > 0 THEN regexp_extract(email, '@([^@]*)$', 1) END AS domain,
               CAST(count(*) AS BIGINT) AS customers,
               coalesce(bool_and(suffix(email, '@email.com')), false) AS accepted
        FROM {bronze_customers} GROUP BY 1
    """,
    "feed_schema_conformance": """
        WITH c AS (SELECT * FROM customer_feed), k AS (SELECT * FROM card_feed), a AS (SELECT * FROM account_feed),
        t AS (SELECT * FROM txn_feed)
        SELECT 'customer_feed' AS table_name, 'customer_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
               CAST(count(*) - count(customer_id) AS BIGINT) AS null_count,
               CAST(count(*) FILTER (WHERE NOT regexp_matches(customer_id, '^[+-]?[0-9]+$')) AS BIGINT) AS bad_count FROM c
        UNION ALL SELECT 'customer_feed', 'credit_score', count(*), count(*) - count(credit_score),
               count(*) FILTER (WHERE NOT regexp_matches(credit_score, '^[+-]?[0-9]+$')) FROM c
        UNION ALL SELECT 'customer_feed', 'monthly_income', count(*), count(*) - count(monthly_income),
               count(*) FILTER (WHERE NOT regexp_matches(monthly_income, '^[+-]?[0-9]+(\\.[0-9]+)?$')) FROM c
        UNION ALL SELECT 'card_feed', 'card_id', count(*), count(*) - count(card_id),
               count(*) FILTER (WHERE NOT regexp_matches(card_id, '^[+-]?[0-9]+$')) FROM k
        UNION ALL SELECT 'card_feed', 'account_id', count(*), count(*) - count(account_id),
               count(*) FILTER (WHERE NOT regexp_matches(account_id, '^[+-]?[0-9]+$')) FROM k
        UNION ALL SELECT 'card_feed', 'card_limit', count(*), count(*) - count(card_limit),
               count(*) FILTER (WHERE NOT regexp_matches(card_limit, '^[+-]?[0-9]+(\\.[0-9]+)?$')) FROM k
        UNION ALL SELECT 'card_feed', 'card_limit_used', count(*), count(*) - count(card_limit_used),
               count(*) FILTER (WHERE NOT regexp_matches(card_limit_used, '^[+-]?[0-9]+(\\.[0-9]+)?$')) FROM k
        UNION ALL SELECT 'card_feed', 'is_international', count(*), count(*) - count(is_international),
               count(*) FILTER (WHERE lower(trim(is_international)) NOT IN ('true', 'false', 't', 'f', 'yes', 'no', 'y', 'n', '1', '0')) FROM k
        UNION ALL SELECT 'account_feed', 'opened_on', count(*), count(*) - count(opened_on),
               count(*) FILTER (WHERE opened_on IS NOT NULL AND NOT (regexp_matches(opened_on, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                                           AND try_strptime(opened_on, '%Y-%m-%d') IS NOT NULL)) FROM a
        UNION ALL SELECT 'account_feed', 'closed_on', count(*), count(*) - count(closed_on),
               count(*) FILTER (WHERE closed_on IS NOT NULL AND NOT (regexp_matches(closed_on, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                                           AND try_strptime(closed_on, '%Y-%m-%d') IS NOT NULL)) FROM a
        UNION ALL SELECT 'txn_feed', 'txn_time', count(*), count(*) - count(txn_time),
               count(*) FILTER (WHERE txn_time IS NOT NULL AND NOT (regexp_matches(txn_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})?$')
                                           AND try_strptime(substr(txn_time, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL)) FROM t
    """,
    "late_arriving_transactions": """
        WITH t AS (
            SELECT batch_no, ingested_at,
                   CASE WHEN regexp_matches(txn_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})$')
                        THEN try_strptime(replace(txn_time, 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S%z') END AS ev
            FROM txn_feed
        ), d AS (
            SELECT batch_no, epoch(ingested_at) - epoch(ev) AS delay FROM t
        )
        SELECT batch_no, CAST(count(*) AS BIGINT) AS rows, CAST(count(delay) AS BIGINT) AS timed_rows,
               CAST(count(*) FILTER (WHERE delay > 172800) AS BIGINT) AS late_rows, CAST(max(delay) AS BIGINT) AS max_delay_seconds
        FROM d GROUP BY batch_no
    """,
    "local_vs_utc_date_shift": """
        WITH t AS (
            SELECT txn_id, txn_time,
                   TRY_CAST(try_strptime(substr(txn_time, 1, 10), '%Y-%m-%d') AS DATE) AS local_date,
                   CASE WHEN regexp_matches(txn_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})$')
                        THEN try_strptime(replace(txn_time, 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S%z') END AS ev
            FROM {bronze_txns}
        )
        SELECT txn_id, txn_time, local_date, CAST(to_timestamp(floor(epoch(ev))) AT TIME ZONE 'UTC' AS DATE) AS utc_date
        FROM t WHERE ev IS NOT NULL AND local_date <> CAST(to_timestamp(floor(epoch(ev))) AT TIME ZONE 'UTC' AS DATE)
    """,
    "hourly_activity": """
        WITH t AS (
            SELECT CASE WHEN regexp_matches(txn_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
                             AND try_strptime(substr(txn_time, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL
                        THEN CAST(substr(txn_time, 12, 2) AS INTEGER) END AS hour, amount
            FROM {bronze_txns}
        )
        SELECT hour, CAST(count(*) AS BIGINT) AS txn_count,
               CAST(coalesce(sum(CASE WHEN amount > 0 AND NOT isnan(amount) THEN CAST(amount AS DECIMAL(18,2)) END), 0) AS DECIMAL(28,2)) AS positive_amount
        FROM t WHERE hour IS NOT NULL GROUP BY hour
    """,
    "accounts_latest_upsert": """
        WITH r AS (
            SELECT *, row_number() OVER (
                PARTITION BY account_id
                ORDER BY batch_no DESC, customer_id NULLS LAST, account_type NULLS LAST, branch NULLS LAST,
                         account_number NULLS LAST, balance NULLS LAST, credit_limit NULLS LAST, opened_on NULLS LAST,
                         closed_on NULLS LAST, upper(account_status) NULLS LAST, bank_code NULLS LAST, landed_at NULLS LAST) AS rn
            FROM account_feed WHERE account_id IS NOT NULL
        )
        SELECT account_id, customer_id, CAST(balance AS DECIMAL(18,2)) AS balance, CAST(credit_limit AS DECIMAL(18,2)) AS credit_limit,
               upper(account_status) AS account_status,
               CASE WHEN regexp_matches(closed_on, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(try_strptime(closed_on, '%Y-%m-%d') AS DATE) END AS closed_on,
               batch_no
        FROM r WHERE rn = 1
    """,
    "card_status_latest": """
        WITH r AS (
            SELECT CAST(card_id AS BIGINT) AS card_id, card_status,
                   CASE WHEN regexp_matches(card_limit, '^[+-]?[0-9]+(\\.[0-9]+)?$') THEN TRY_CAST(card_limit AS DECIMAL(18,2)) END AS card_limit,
                   CASE WHEN regexp_matches(card_limit_used, '^[+-]?[0-9]+(\\.[0-9]+)?$') THEN TRY_CAST(card_limit_used AS DECIMAL(18,2)) END AS card_limit_used,
                   batch_no
            FROM {bronze_cards} WHERE regexp_matches(card_id, '^[+-]?[0-9]+$')
        )
        SELECT card_id, card_status, card_limit, card_limit_used, card_limit_used > card_limit AS over_limit, batch_no FROM r
    """,
    "card_limit_utilization": """
        WITH r AS (
            SELECT brand,
                   CASE WHEN regexp_matches(card_limit, '^[+-]?[0-9]+(\\.[0-9]+)?$') THEN TRY_CAST(card_limit AS DECIMAL(18,2)) END AS lim,
                   CASE WHEN regexp_matches(card_limit_used, '^[+-]?[0-9]+(\\.[0-9]+)?$') THEN TRY_CAST(card_limit_used AS DECIMAL(18,2)) END AS used
            FROM {bronze_cards} WHERE regexp_matches(card_id, '^[+-]?[0-9]+$')
        )
        SELECT brand, CAST(count(*) AS BIGINT) AS cards,
               avg(CAST(used AS DOUBLE) / CAST(lim AS DOUBLE)) FILTER (WHERE used IS NOT NULL AND lim > 0) AS mean_utilization,
               CAST(count(*) FILTER (WHERE used > lim) AS BIGINT) AS over_limit_cards
        FROM r GROUP BY brand
    """,
    "incremental_fact_batches": """
        WITH per AS (
            SELECT batch_no, count(*) AS rows,
                   count(*) FILTER (WHERE txn_id IS NULL OR account_id IS NULL) AS missing_key,
                   count(*) FILTER (WHERE txn_id IS NOT NULL AND account_id IS NOT NULL) AS keyed
            FROM txn_feed GROUP BY batch_no
        ), firsts AS (
            SELECT batch_no, count(*) AS new_ids,
                   count(*) FILTER (WHERE amount IS NULL OR isnan(amount) OR amount <= 0) AS rejected
            FROM {bronze_txns} GROUP BY batch_no
        )
        SELECT per.batch_no, CAST(rows AS BIGINT) AS rows, CAST(missing_key AS BIGINT) AS missing_key,
               CAST(keyed - coalesce(new_ids, 0) AS BIGINT) AS ignored, CAST(coalesce(new_ids, 0) AS BIGINT) AS new_ids,
               CAST(coalesce(rejected, 0) AS BIGINT) AS rejected_amount,
               CAST(coalesce(new_ids, 0) - coalesce(rejected, 0) AS BIGINT) AS inserted
        FROM per LEFT JOIN firsts USING (batch_no)
    """,
    "customer_attribute_changes": """
        WITH v AS (
            SELECT *, lag(customer_sk) OVER w AS p_sk, lag(email) OVER w AS p_email, lag(phone) OVER w AS p_phone,
                   lag(city) OVER w AS p_city, lag(state) OVER w AS p_state, lag(monthly_income) OVER w AS p_income,
                   lag(customer_status) OVER w AS p_status
            FROM {dim_customer} WINDOW w AS (PARTITION BY customer_id ORDER BY customer_sk)
        ), p AS (SELECT * FROM v WHERE p_sk IS NOT NULL)
        SELECT 'email' AS column_name, CAST(count(*) FILTER (WHERE email IS DISTINCT FROM p_email) AS BIGINT) AS changes FROM p
        UNION ALL SELECT 'phone', count(*) FILTER (WHERE phone IS DISTINCT FROM p_phone) FROM p
        UNION ALL SELECT 'city', count(*) FILTER (WHERE city IS DISTINCT FROM p_city) FROM p
        UNION ALL SELECT 'state', count(*) FILTER (WHERE state IS DISTINCT FROM p_state) FROM p
        UNION ALL SELECT 'monthly_income', count(*) FILTER (WHERE monthly_income IS DISTINCT FROM p_income) FROM p
        UNION ALL SELECT 'customer_status', count(*) FILTER (WHERE customer_status IS DISTINCT FROM p_status) FROM p
    """,
    "surrogate_key_audit": """
        SELECT CAST(count(*) AS BIGINT) AS versions, max(customer_sk) AS max_sk, CAST(count(DISTINCT customer_sk) AS BIGINT) AS distinct_sk,
               CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
               CAST(count(*) FILTER (WHERE is_current) AS BIGINT) AS current_rows,
               (SELECT CAST(count(*) AS BIGINT) FROM (SELECT customer_id FROM {dim_customer} GROUP BY customer_id
                                                       HAVING count(*) FILTER (WHERE is_current) <> 1)) AS bad_customers
        FROM {dim_customer}
    """,
    "duplicate_tax_ids": """
        WITH t AS (SELECT DISTINCT replace(replace(tax_id, '.', ''), '-', '') AS tax_id, customer_id FROM {bronze_customers} WHERE tax_id IS NOT NULL)
        SELECT tax_id, CAST(count(*) AS BIGINT) AS customers, list_sort(list(customer_id)) AS customer_ids
        FROM t GROUP BY tax_id HAVING count(*) >= 2
    """,
}

# Which file provides each silver table spliced into the reports.
_SILVER = {
    "fact": "fact_transaction",
    "dim_customer": "dim_customer_scd2",
    "dim_account": "dim_account",
    "dim_card": "dim_card",
    "bronze_accounts": "bronze_accounts",
    "bronze_txns": "bronze_transactions",
    "bronze_customers": "bronze_customers",
    "bronze_cards": "bronze_cards",
    "customer_rejects": "customer_rejects",
}


def _files() -> dict[str, str]:
    folder = resources.files("ledgerline.plans") / "sql"
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out


def _run_differences(silver: dict[str, str]) -> str:
    """Compares each silver table with the one from feed rows that had arrived by
    the middle of 2024, column by column."""
    columns = {"dim_customer": DIM_CUSTOMER, "dim_account": DIM_ACCOUNT, "dim_card": DIM_CARD, "fact_transaction": FACT}
    parts = []
    for name, key in KEYS.items():
        later = silver[{"fact_transaction": "fact"}.get(name, name)]
        earlier = re.sub(
            r"FROM (customer_feed|account_feed|card_feed|txn_feed)",
            lambda m: f"FROM (SELECT * FROM {m[1]} WHERE {'ingested_at' if m[1] == 'txn_feed' else 'landed_at'} <= TIMESTAMP '2024-06-30 00:00:00')",
            later,
        )
        differs = {c: f"(e.{key} IS NOT NULL AND l.{key} IS NOT NULL AND e.{c} IS DISTINCT FROM l.{c})" for c in columns[name] if c != key}
        some = " OR ".join(differs.values())
        listed = ", ".join(f"CASE WHEN bool_or({condition}) THEN '{c}' END" for c, condition in differs.items())
        parts.append(f"""
            SELECT '{name}', count_if(e.{key} IS NULL), count_if(l.{key} IS NULL), count_if({some}),
                   count_if(e.{key} IS NOT NULL AND l.{key} IS NOT NULL AND NOT ({some})),
                   list_sort(list_filter([{listed}], lambda x: x IS NOT NULL))
            FROM {earlier} e FULL JOIN {later} l ON e.{key} = l.{key}""")
    return " UNION ALL ".join(parts)


def _subqueries(files: dict[str, str]) -> dict[str, str]:
    return {k: f"({_strip_comments(files[v])})" for k, v in _SILVER.items()}


def with_tables(template: str) -> str:
    """SQL with each ``{table}`` replaced by the query that builds it."""
    for key, sub in _subqueries(_files()).items():
        template = template.replace("{" + key + "}", sub)
    return template


def all_sql() -> dict[str, str]:
    files = _files()
    out = {}
    customer_feed_rows = "FROM customer_feed WHERE customer_id IS NOT NULL"
    scd2 = _strip_comments(files["dim_customer_scd2"])
    out["dim_customer_initial"] = scd2.replace(customer_feed_rows, customer_feed_rows + " AND batch_no <= 1")
    out["dim_customer_as_of_batch"] = (
        "SELECT customer_id, customer_sk, email, city, customer_status, monthly_income FROM ("
        + scd2.replace(customer_feed_rows, customer_feed_rows + " AND batch_no <= 2")
        + ") WHERE is_current"
    )
    for name, template in {**files, **REPORT_SQL, **AUDIT_SQL}.items():
        out[name] = with_tables(template)
    out["run_differences"] = _run_differences(_subqueries(files))
    return out


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


def sql_for(name: str) -> str:
    return all_sql()[name]
