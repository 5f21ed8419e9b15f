"""Audits of the raw feeds, the lake listing and the customer history.

These jobs explain the data rather than load it: how feeds conform to their
declared types, where transactions repeat or disagree, how late they arrive,
how raw values map through the cleaning rules, and whether the history's
keys hold together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions import parse as P
from ledgerline.functions.text import strip_chars
from ledgerline.operators.dedup import first_per_key
from ledgerline.operators.profiling import approx_distinct_by, profile
from ledgerline.plans.feeds import TXN_COLUMNS
from ledgerline.plans.lakehouse import Lakehouse
from ledgerline.plans.silver import TRACKED, gender_code
from ledgerline.sources import listing

LATE_AFTER_SECONDS = 48 * 3600
RECORD_FIELDS = [c for c in TXN_COLUMNS if c != "txn_id"]


def _count() -> Column:
    return F.count(F.lit(1)).cast("bigint")


# ---------------------------------------------------------------- lake

def _lake_files(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/lake_files.parquet")


def landing_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Raw files with the name each takes in the landing folder."""
    return listing.landing_manifest(_lake_files(spark, root))


def lake_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Data files grouped into datasets per layer and table."""
    return listing.lake_inventory(_lake_files(spark, root))


# ---------------------------------------------------------------- feed conformance

# Declared types checked per feed column: (feed, column, shape test).
CONFORMANCE = [
    ("customer_feed", "customer_id", "integer"),
    ("customer_feed", "credit_score", "integer"),
    ("customer_feed", "monthly_income", "decimal"),
    ("card_feed", "card_id", "integer"),
    ("card_feed", "account_id", "integer"),
    ("card_feed", "card_limit", "decimal"),
    ("card_feed", "card_limit_used", "decimal"),
    ("card_feed", "is_international", "boolean"),
    ("account_feed", "opened_on", "date"),
    ("account_feed", "closed_on", "date"),
    ("txn_feed", "txn_time", "datetime"),
]


def _conforms(c: Column, kind: str) -> Column:
    if kind == "integer":
        return P.is_integer_text(c)
    if kind == "decimal":
        return P.is_decimal_text(c)
    if kind == "boolean":
        return P.parse_boolean(c).isNotNull()
    if kind == "date":
        return P.parse_date(c).isNotNull()
    return P.is_datetime_text(c)


def feed_schema_conformance(spark: SparkSession, root: str) -> DataFrame:
    """Per declared feed column: rows, NULLs and values that fail to parse.
    Each feed is scanned once for all of its columns."""
    lh = Lakehouse(spark, root)
    feeds = {"customer_feed": lh.feeds.customers, "account_feed": lh.feeds.accounts, "card_feed": lh.feeds.cards, "txn_feed": lh.feeds.txns}
    out = None
    for feed, df in feeds.items():
        cols = [(c, k) for f, c, k in CONFORMANCE if f == feed]
        aggs = [_count().alias("_rows")]
        for i, (c, kind) in enumerate(cols):
            aggs.append(F.count_if(F.col(c).isNull()).alias(f"_n{i}"))
            aggs.append(F.count_if(F.col(c).isNotNull() & ~F.coalesce(_conforms(F.col(c), kind), F.lit(False))).alias(f"_b{i}"))
        stats = df.agg(*aggs)
        rows = F.array(
            *[
                F.struct(
                    F.lit(feed).alias("table_name"),
                    F.lit(c).alias("column_name"),
                    F.col("_rows").alias("row_count"),
                    F.col(f"_n{i}").cast("bigint").alias("null_count"),
                    F.col(f"_b{i}").cast("bigint").alias("bad_count"),
                )
                for i, (c, _) in enumerate(cols)
            ]
        )
        part = stats.select(F.inline(rows))
        out = part if out is None else out.unionByName(part)
    return out


# ---------------------------------------------------------------- transaction copies

def _record_key(cols: list[str]) -> Column:
    """A NULL-safe, NaN-equal value of the record fields for counting versions."""
    return F.struct(*[F.col(c) for c in cols])


def transaction_dedup_audit(spark: SparkSession, root: str) -> DataFrame:
    """Transaction ids delivered more than once, with copies and versions.

    Distinct versions are counted by first reducing to distinct
    (txn_id, record) pairs, a partial aggregation, so an id with a huge
    number of copies never travels whole."""
    txns = Lakehouse(spark, root).feeds.txns.where(F.col("txn_id").isNotNull())
    per_id = txns.groupBy("txn_id").agg(
        _count().alias("copies"),
        F.min("batch_no").alias("first_batch"),
        F.max("batch_no").alias("last_batch"),
        F.min("ingested_at").alias("first_ingested"),
        F.max("ingested_at").alias("last_ingested"),
    ).where(F.col("copies") >= 2)
    versions = (
        txns.select("txn_id", _record_key(RECORD_FIELDS).alias("_rec"))
        .distinct()
        .groupBy("txn_id")
        .agg(_count().alias("versions"))
    )
    return per_id.join(versions, "txn_id", "inner").select(
        "txn_id", "copies", "versions", "first_batch", "last_batch", "first_ingested", "last_ingested"
    )


def conflicting_transaction_versions(spark: SparkSession, root: str) -> DataFrame:
    """For ids delivered with differing content, each field that differs and
    how many distinct values it takes. Only records of repeated ids are unpivoted
    to (txn_id, field, value) and deduplicated before counting."""
    txns = Lakehouse(spark, root).feeds.txns.where(F.col("txn_id").isNotNull())
    multi = txns.groupBy("txn_id").agg(_count().alias("_n")).where(F.col("_n") >= 2).select("txn_id")
    fields = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.to_json(F.struct(F.col(c).alias("v"))).alias("value"))
            for c in RECORD_FIELDS
        ]
    )
    cells = txns.join(multi, "txn_id", "left_semi").select("txn_id", F.inline(fields)).distinct()
    return cells.groupBy("txn_id", "column_name").agg(_count().alias("distinct_values")).where(F.col("distinct_values") > 1)


def late_arriving_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Per delivery batch: rows, rows with a known event time, rows that
    arrived more than two days late, and the largest delay in seconds."""
    txns = Lakehouse(spark, root).feeds.txns
    event = P.parse_instant("txn_time")
    delay = P.epoch_seconds_wall("ingested_at") - F.unix_seconds(event)
    return (
        txns.select("batch_no", delay.alias("_delay"))
        .groupBy("batch_no")
        .agg(
            _count().alias("rows"),
            F.count("_delay").cast("bigint").alias("timed_rows"),
            F.count_if(F.col("_delay") > LATE_AFTER_SECONDS).cast("bigint").alias("late_rows"),
            F.max("_delay").cast("bigint").alias("max_delay_seconds"),
        )
    )


def replayed_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Per delivery batch: rows, ids first seen in it, and repeated rows."""
    txns = Lakehouse(spark, root).feeds.txns.where(F.col("txn_id").isNotNull())
    first_seen = txns.groupBy("txn_id").agg(F.min("batch_no").alias("batch_no"))
    new_ids = first_seen.groupBy("batch_no").agg(_count().alias("new_ids"))
    rows = txns.groupBy("batch_no").agg(_count().alias("rows"))
    out = rows.join(new_ids, "batch_no", "left").withColumn("new_ids", F.coalesce("new_ids", F.lit(0)).cast("bigint"))
    return out.select("batch_no", "rows", "new_ids", (F.col("rows") - F.col("new_ids")).alias("repeat_rows"))


def pending_resolution_times(spark: SparkSession, root: str) -> DataFrame:
    """How long pending transactions wait for a final status in the feed.

    The first copy (earliest arrival) and the latest copy with another
    status are both found by grouped aggregation over struct orderings."""
    txns = Lakehouse(spark, root).feeds.txns.where(F.col("txn_id").isNotNull())
    rest = [c for c in TXN_COLUMNS if c != "txn_id"]
    status = F.upper(F.col("txn_status"))

    def order_key(*cols: Column) -> list[Column]:
        out = []
        for c in cols:
            out += [c.isNull(), c]
        return out

    rest_key = order_key(*[F.col(c) for c in rest])
    first = txns.groupBy("txn_id").agg(
        F.min(F.struct(*order_key(F.col("ingested_at"), F.col("batch_no")), *rest_key, status.alias("s"), F.col("ingested_at").alias("t"))).alias("_f")
    ).select("txn_id", F.col("_f.s").alias("first_status"), F.col("_f.t").alias("first_at"))
    pending = first.where(F.col("first_status") == F.lit("PENDENTE"))
    # Copies with a final (non-NULL, non-pending) status: the latest arrival,
    # ties broken as for the first copy.
    others = txns.where(status != F.lit("PENDENTE"))
    # Reduced to one row per id before meeting the pending ids, so an id with
    # very many copies is combined map-side instead of shuffled whole.
    latest = others.groupBy("txn_id").agg(
        F.min(
            F.struct(-P.epoch_micros_wall("ingested_at"), *order_key(F.col("batch_no")), *rest_key, status.alias("s"), F.col("ingested_at").alias("t"))
        ).alias("_l")
    )
    joined = pending.join(latest, "txn_id", "inner").select(
        "txn_id", "first_at", F.col("_l.s").alias("final_status"), F.col("_l.t").alias("resolved_at")
    )
    return joined.select(
        "txn_id",
        "final_status",
        "resolved_at",
        (P.epoch_seconds_wall("resolved_at") - P.epoch_seconds_wall("first_at")).cast("bigint").alias("resolution_seconds"),
    )


def local_vs_utc_date_shift(spark: SparkSession, root: str) -> DataFrame:
    """Transactions whose date as written differs from their UTC date."""
    txns = Lakehouse(spark, root).bronze_txns
    instant = P.parse_instant("txn_time")
    out = txns.select(
        "txn_id",
        "txn_time",
        P.local_date("txn_time").alias("local_date"),
        P.utc_date(instant).alias("utc_date"),
    )
    return out.where(instant.isNotNull() & (F.col("local_date") != F.col("utc_date")))


def hourly_activity(spark: SparkSession, root: str) -> DataFrame:
    """Transactions and positive amounts by hour of day as written."""
    txns = Lakehouse(spark, root).bronze_txns.withColumn("hour", P.local_hour("txn_time")).where(
        F.col("hour").isNotNull()
    )
    amt = F.col("amount")
    positive = F.when(amt.isNotNull() & ~F.isnan(amt) & (amt > 0), P.as_money(amt))
    return txns.groupBy("hour").agg(
        _count().alias("txn_count"),
        F.coalesce(F.sum(positive), F.lit(0)).cast("decimal(28,2)").alias("positive_amount"),
    )


def approx_distinct_accounts_per_city(spark: SparkSession, root: str) -> DataFrame:
    txns = Lakehouse(spark, root).feeds.txns.where(F.col("account_id").isNotNull())
    return approx_distinct_by(txns, ["txn_city"], "account_id", "rows", "accounts")


# ---------------------------------------------------------------- customers

def birth_date_parse_audit(spark: SparkSession, root: str) -> DataFrame:
    """Raw birth-date shapes and how many of each the date rule parses."""
    feed = Lakehouse(spark, root).feeds.customers
    parsed = P.parse_mixed_date("birth_date").isNotNull()
    return (
        feed.select(F.regexp_replace("birth_date", "[0-9]", "9").alias("shape"), parsed.alias("_ok"))
        .groupBy("shape")
        .agg(
            _count().alias("rows"),
            F.count_if("_ok").cast("bigint").alias("parsed_rows"),
            F.count_if(~F.col("_ok")).cast("bigint").alias("null_rows"),
        )
    )


def gender_mapping_audit(spark: SparkSession, root: str) -> DataFrame:
    """Each raw gender value, how often it occurs and its mapped code."""
    feed = Lakehouse(spark, root).feeds.customers
    return feed.groupBy("gender_raw").agg(_count().alias("rows")).withColumn("gender", gender_code("gender_raw"))


def duplicate_tax_ids(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned tax ids held by more than one customer id."""
    bronze = Lakehouse(spark, root).bronze_customers
    ids = (
        bronze.select(strip_chars("tax_id", ".-").alias("tax_id"), "customer_id")
        .where(F.col("tax_id").isNotNull())
        .distinct()
    )
    grouped = ids.groupBy("tax_id").agg(_count().alias("customers"))
    shared = grouped.where(F.col("customers") >= 2)
    lists = ids.join(shared.select("tax_id"), "tax_id", "left_semi").groupBy("tax_id").agg(
        F.array_sort(F.collect_list("customer_id")).alias("customer_ids")
    )
    return shared.join(lists, "tax_id")


def email_domain_distribution(spark: SparkSession, root: str) -> DataFrame:
    bronze = Lakehouse(spark, root).bronze_customers
    email = F.col("email")
    domain = F.when(F.instr(email, "@") > 0, F.regexp_extract(email, r"@([^@]*)$", 1))
    return bronze.select(domain.alias("domain"), email.endswith("@email.com").alias("_ok")).groupBy("domain").agg(
        _count().alias("customers"), F.coalesce(F.bool_and("_ok"), F.lit(False)).alias("accepted")
    )


def account_balance_changes(spark: SparkSession, root: str) -> DataFrame:
    """Accounts whose balance, limit or status differs between register
    batches 1 and 2."""
    feed = Lakehouse(spark, root).feeds.accounts.where(F.col("account_id").isNotNull())
    per_batch = first_per_key(feed.drop("landed_at"), ["account_id", "batch_no"])

    def side(b: int) -> DataFrame:
        return per_batch.where(F.col("batch_no") == b).select(
            "account_id",
            F.col("balance").alias(f"_bal{b}"),
            F.col("credit_limit").alias(f"_lim{b}"),
            F.upper("account_status").alias(f"status_{b}"),
        )

    j = side(1).join(side(2), "account_id", "inner")
    changed = ~(
        F.col("_bal1").eqNullSafe(F.col("_bal2"))
        & F.col("_lim1").eqNullSafe(F.col("_lim2"))
        & F.col("status_1").eqNullSafe(F.col("status_2"))
    )
    return j.where(changed).select(
        "account_id",
        P.as_money("_bal1").alias("balance_1"),
        P.as_money("_bal2").alias("balance_2"),
        (P.as_money("_bal2") - P.as_money("_bal1")).cast("decimal(19,2)").alias("delta"),
        "status_1",
        "status_2",
    )


# ---------------------------------------------------------------- customer history

def customer_version_history(spark: SparkSession, root: str) -> DataFrame:
    hist = Lakehouse(spark, root).dim_customer
    cur = F.col("is_current")
    return hist.groupBy("customer_id").agg(
        _count().alias("versions"),
        F.min("customer_sk").alias("first_sk"),
        F.max(F.when(cur, F.col("customer_sk"))).alias("current_sk"),
        F.max("closed_at").alias("last_closed_at"),
        F.max(F.when(cur, F.struct(F.col("customer_sk"), F.col("city")))).getField("city").alias("current_city"),
    )


def customer_attribute_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per tracked column, how many new versions changed it. Windows are per
    customer and hold only that customer's versions."""
    hist = Lakehouse(spark, root).dim_customer
    w = Window.partitionBy("customer_id").orderBy("customer_sk")
    pairs = hist.select(
        F.lag("customer_sk").over(w).alias("_prev"),
        *[(~F.col(c).eqNullSafe(F.lag(c).over(w))).alias(c) for c in TRACKED],
    ).where(F.col("_prev").isNotNull())
    counts = pairs.agg(*[F.count_if(F.col(c)).cast("bigint").alias(c) for c in TRACKED])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("changes")) for c in TRACKED])
    return counts.select(F.inline(rows))


def surrogate_key_audit(spark: SparkSession, root: str) -> DataFrame:
    hist = Lakehouse(spark, root).dim_customer
    per_customer = hist.groupBy("customer_id").agg(F.count_if("is_current").alias("_cur"))
    bad = per_customer.agg(
        F.count_distinct("customer_id").cast("bigint").alias("customers"),
        F.count_if(F.col("_cur") != 1).cast("bigint").alias("bad_customers"),
    )
    stats = hist.agg(
        _count().alias("versions"),
        F.max("customer_sk").cast("bigint").alias("max_sk"),
        F.count_distinct("customer_sk").cast("bigint").alias("distinct_sk"),
        F.count_if("is_current").cast("bigint").alias("current_rows"),
    ).first()
    return bad.select(
        F.lit(stats["versions"]).cast("bigint").alias("versions"),
        F.lit(stats["max_sk"]).cast("bigint").alias("max_sk"),
        F.lit(stats["distinct_sk"]).cast("bigint").alias("distinct_sk"),
        "customers",
        F.lit(stats["current_rows"]).cast("bigint").alias("current_rows"),
        "bad_customers",
    )


# ---------------------------------------------------------------- profiles

def _feeds(lh: Lakehouse) -> dict[str, DataFrame]:
    return {
        "customer_feed": lh.feeds.customers,
        "account_feed": lh.feeds.accounts,
        "card_feed": lh.feeds.cards,
        "txn_feed": lh.feeds.txns,
    }


def profile_columns_exact(spark: SparkSession, root: str) -> DataFrame:
    out = None
    for name, df in _feeds(Lakehouse(spark, root)).items():
        part = profile(df, name, exact=True)
        out = part if out is None else out.unionByName(part)
    return out


def profile_columns_approx(spark: SparkSession, root: str) -> DataFrame:
    out = None
    for name, df in _feeds(Lakehouse(spark, root)).items():
        part = profile(df, name, exact=False)
        out = part if out is None else out.unionByName(part)
    return out
