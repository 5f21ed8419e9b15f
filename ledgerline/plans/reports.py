"""Gold reports and analytical queries over the fact and dimensions.

Each public function takes ``(spark, root)`` with ``root`` a folder of raw
feeds, builds the silver tables it needs lazily and returns the report.
Money sums are exact decimals (``decimal(28,2)``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import date_from_key
from ledgerline.operators.joins import enrich, join_current
from ledgerline.operators.profiling import approx_distinct_by
from ledgerline.operators.ranking import top_k_by_value
from ledgerline.plans import gold as G
from ledgerline.plans.lakehouse import Lakehouse
from ledgerline.plans.loads import card_latest_rows
from ledgerline.session import materialize

TOTAL = "decimal(28,2)"
TRANSFER_TYPES = ["PIX", "TED", "DOC"]


def _total(c: str = "amount") -> Column:
    return F.sum(c).cast(TOTAL)


def _count() -> Column:
    return F.count(F.lit(1)).cast("bigint")


def _dated(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("date_sk").isNotNull()).withColumn("txn_date", date_from_key("date_sk"))


# ---------------------------------------------------------------- gold

def report_city_activity(spark: SparkSession, root: str) -> DataFrame:
    """Completed transactions per city and type."""
    return G.city_activity(Lakehouse(spark, root).payments)


def report_weekend_spend(spark: SparkSession, root: str) -> DataFrame:
    """Amount per current customer name, split into weekend and weekday."""
    lh = Lakehouse(spark, root)
    return G.weekend_spend(lh.fact, lh.customer_versions, lh.dim_date)


def report_top_card_limits(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows of active cards ranked 1 or 2 by card limit within brand."""
    lh = Lakehouse(spark, root)
    return G.top_card_limits(lh.fact, lh.dim_card, 2)


def top_card_limits_per_card(spark: SparkSession, root: str) -> DataFrame:
    """Distinct active cards with transactions ranked 1 or 2 by limit within brand."""
    lh = Lakehouse(spark, root)
    return G.top_card_limits(lh.fact, lh.dim_card, 2, per_card=True)


# ---------------------------------------------------------------- spending

def daily_account_spend(spark: SparkSession, root: str) -> DataFrame:
    fact = _dated(Lakehouse(spark, root).completed_payments())
    return fact.groupBy("account_id", "txn_date").agg(_count().alias("txn_count"), _total().alias("total_amount"))


def monthly_customer_spend(spark: SparkSession, root: str) -> DataFrame:
    fact = _dated(Lakehouse(spark, root).completed_fact()).where(F.col("customer_id").isNotNull())
    return (
        fact.withColumn("month", F.date_format("txn_date", "yyyy-MM"))
        .groupBy("customer_id", "month")
        .agg(
            _count().alias("txn_count"),
            _total().alias("total_amount"),
            F.count_distinct("account_id").cast("bigint").alias("accounts"),
        )
    )


def spend_by_channel_status(spark: SparkSession, root: str) -> DataFrame:
    fact = Lakehouse(spark, root).payments
    return (
        fact.groupBy("channel", "txn_status")
        .agg(_count().alias("txn_count"), _total().alias("total_amount"))
        .withColumn("mean_amount", (F.col("total_amount") / F.col("txn_count")).cast("double"))
    )


def category_spend_share(spark: SparkSession, root: str) -> DataFrame:
    """Each category's share of completed spending. The grand total is the
    sum of the per-category totals, so the data is aggregated once."""
    per = materialize(Lakehouse(spark, root).completed_payments().groupBy("category").agg(_total().alias("total_amount")))
    grand = per.agg(F.sum("total_amount")).first()[0]
    share = F.col("total_amount").cast("double") / F.lit(float(grand)) if grand else F.lit(None).cast("double")
    return per.select("category", "total_amount", share.alias("share"))


def card_limit_utilization(spark: SparkSession, root: str) -> DataFrame:
    cards = card_latest_rows(Lakehouse(spark, root))
    usable = F.col("card_limit_used").isNotNull() & F.col("card_limit").isNotNull() & (F.col("card_limit") > 0)
    return cards.groupBy("brand").agg(
        _count().alias("cards"),
        F.avg(F.when(usable, F.col("card_limit_used").cast("double") / F.col("card_limit").cast("double"))).alias(
            "mean_utilization"
        ),
        F.count_if(F.col("over_limit")).cast("bigint").alias("over_limit_cards"),
    )


def dormant_accounts(spark: SparkSession, root: str) -> DataFrame:
    lh = Lakehouse(spark, root)
    active = lh.dim_account.where(F.col("account_status") == F.lit("ATIVA"))
    used = lh.payments.select("account_id").where(F.col("account_id").isNotNull()).distinct()
    return active.join(used, "account_id", "left_anti").select("account_id", "account_type", "opened_on")


def city_type_amount_top3(spark: SparkSession, root: str) -> DataFrame:
    fact = Lakehouse(spark, root).completed_payments().where(
        F.col("txn_city").isNotNull() & F.col("txn_type").isNotNull()
    )
    totals = fact.groupBy("txn_city", "txn_type").agg(_total().alias("total_amount"))
    return top_k_by_value(totals, ["txn_city"], "total_amount", 3, "rnk")


def closed_account_activity(spark: SparkSession, root: str) -> DataFrame:
    lh = Lakehouse(spark, root)
    closed = lh.dim_account.where(F.col("closed_on").isNotNull()).select("account_id", "closed_on")
    fact = enrich(_dated(lh.payments), closed, "account_id", ["closed_on"], hot=lh.hot_accounts)
    return fact.where(F.col("closed_on") < F.col("txn_date")).select(
        "txn_id", "account_id", "closed_on", "txn_date", "txn_status", "amount"
    )


def blocked_card_activity(spark: SparkSession, root: str) -> DataFrame:
    lh = Lakehouse(spark, root)
    blocked = card_latest_rows(lh).where(F.col("card_status") == F.lit("BLOQUEADO")).select("card_id")
    per_card = lh.completed_fact().where(F.col("card_id").isNotNull()).groupBy("card_id").agg(
        _count().alias("txn_count"), _total().alias("total_amount")
    )
    return per_card.join(blocked, "card_id", "left_semi")


def transfer_pair_totals(spark: SparkSession, root: str) -> DataFrame:
    fact = Lakehouse(spark, root).completed_payments().where(F.col("dest_account_id").isNotNull())
    return fact.groupBy("account_id", "dest_account_id").agg(_count().alias("txn_count"), _total().alias("total_amount"))


def transfer_destinations(spark: SparkSession, root: str) -> DataFrame:
    """Transfers split into self, internal and external destinations.

    Transfers are first aggregated per (type, source, destination) so that
    only distinct destinations meet the account dimension."""
    lh = Lakehouse(spark, root)
    fact = lh.completed_payments().where(F.col("dest_account_id").isNotNull())
    pairs = fact.groupBy("txn_type", "account_id", "dest_account_id").agg(
        _count().alias("_n"), F.sum("amount").alias("_amt")
    )
    known = lh.dim_account.select(F.col("account_id").alias("_known")).distinct()
    tagged = pairs.join(known, pairs["dest_account_id"] == known["_known"], "left").withColumn(
        "destination",
        F.when(F.col("dest_account_id") == F.col("account_id"), F.lit("self"))
        .when(F.col("_known").isNotNull(), F.lit("internal"))
        .otherwise(F.lit("external")),
    )
    return tagged.groupBy("txn_type", "destination").agg(
        F.sum("_n").cast("bigint").alias("txn_count"), F.sum("_amt").cast(TOTAL).alias("total_amount")
    )


def busiest_accounts_top10(spark: SparkSession, root: str) -> DataFrame:
    per = Lakehouse(spark, root).completed_payments().groupBy("account_id").agg(
        _count().alias("txn_count"), _total().alias("total_amount")
    )
    return top_k_by_value(per, [], "txn_count", 10, "rnk")


def daily_totals(spark: SparkSession, root: str) -> DataFrame:
    fact = _dated(Lakehouse(spark, root).payments)
    done = F.col("txn_status") == F.lit("CONCLUIDA")
    return fact.groupBy("txn_date").agg(
        _count().alias("txn_count"),
        F.count_if(done).cast("bigint").alias("completed_count"),
        F.coalesce(F.sum(F.when(done, F.col("amount"))), F.lit(0)).cast(TOTAL).alias("completed_amount"),
        F.count_distinct("account_id").cast("bigint").alias("accounts"),
    )


def error_rate_by_channel(spark: SparkSession, root: str) -> DataFrame:
    fact = Lakehouse(spark, root).payments
    return (
        fact.groupBy("channel")
        .agg(_count().alias("txn_count"), F.count_if(F.col("txn_status") == F.lit("ERRO")).cast("bigint").alias("error_count"))
        .withColumn("error_rate", F.col("error_count").cast("double") / F.col("txn_count").cast("double"))
    )


def income_band_spend(spark: SparkSession, root: str) -> DataFrame:
    lh = Lakehouse(spark, root)
    current = lh.customer_versions.select("customer_id", "monthly_income", "is_current")
    # Summed per customer first, so each customer meets the dimension once.
    per_customer = lh.completed_fact().groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_amount")
    )
    joined = join_current(per_customer, current, ["customer_id"])
    inc = F.col("monthly_income")
    band = (
        F.when(inc.isNull(), F.lit("unknown"))
        .when(inc < 1000, F.lit("under_1000"))
        .when(inc < 3000, F.lit("1000_2999"))
        .when(inc < 10000, F.lit("3000_9999"))
        .otherwise(F.lit("over_10000"))
    )
    return joined.withColumn("band", band).groupBy("band").agg(
        F.count_distinct("customer_id").cast("bigint").alias("customers"),
        F.sum("_n").cast("bigint").alias("txn_count"),
        F.sum("_amount").cast(TOTAL).alias("total_amount"),
    )


def customer_360(spark: SparkSession, root: str) -> DataFrame:
    """One row per current customer with accounts, cards, completed
    transactions, spending and last activity. Every input is aggregated to
    one row per customer before the joins."""
    lh = Lakehouse(spark, root)
    current = lh.customer_versions.where(F.col("is_current")).select("customer_id", "name", "city")
    accounts = lh.bronze_accounts.select("account_id", "customer_id").where(F.col("customer_id").isNotNull())
    per_acct = accounts.groupBy("customer_id").agg(_count().alias("accounts"))
    cards = lh.bronze_cards.select(F.col("account_id").alias("card_account"))
    card_owner = cards.join(
        accounts.select(F.col("account_id").cast("string").alias("card_account"), "customer_id"), "card_account"
    )
    per_card = card_owner.groupBy("customer_id").agg(_count().alias("cards"))
    txns = _dated_or_null(lh.completed_fact()).groupBy("customer_id").agg(
        _count().alias("txn_count"), _total().alias("total_amount"), F.max("txn_date").alias("last_txn_date")
    )
    out = current.join(per_acct, "customer_id", "left").join(per_card, "customer_id", "left").join(
        txns, "customer_id", "left"
    )
    return out.select(
        "customer_id",
        "name",
        "city",
        F.coalesce("accounts", F.lit(0)).cast("bigint").alias("accounts"),
        F.coalesce("cards", F.lit(0)).cast("bigint").alias("cards"),
        F.coalesce("txn_count", F.lit(0)).cast("bigint").alias("txn_count"),
        F.coalesce("total_amount", F.lit(0)).cast(TOTAL).alias("total_amount"),
        "last_txn_date",
    )


def _dated_or_null(fact: DataFrame) -> DataFrame:
    return fact.withColumn("txn_date", date_from_key("date_sk"))


def customers_without_accounts(spark: SparkSession, root: str) -> DataFrame:
    lh = Lakehouse(spark, root)
    current = lh.customer_versions.where(F.col("is_current")).select("customer_id", "name", "city")
    owners = lh.bronze_accounts.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    return current.join(owners, "customer_id", "left_anti")


def accounts_without_customer(spark: SparkSession, root: str) -> DataFrame:
    lh = Lakehouse(spark, root)
    known = lh.customer_versions.select(F.col("customer_id").alias("_v")).distinct()
    bronze_ids = lh.bronze_customers.select(F.col("customer_id").alias("_b")).distinct()
    accts = lh.bronze_accounts.select("account_id", "customer_id")
    missing = accts.join(known, accts["customer_id"] == known["_v"], "left_anti")
    tagged = missing.join(bronze_ids, missing["customer_id"].cast("string") == bronze_ids["_b"], "left")
    return tagged.select(
        "account_id",
        "customer_id",
        F.when(F.col("customer_id").isNull(), F.lit("owner_null"))
        .when(F.col("_b").isNotNull(), F.lit("owner_rejected"))
        .otherwise(F.lit("owner_unknown"))
        .alias("reason"),
    )


def transactions_after_card_expiry(spark: SparkSession, root: str) -> DataFrame:
    lh = Lakehouse(spark, root)
    cards = lh.dim_card.where(F.col("expires_on").isNotNull()).select("card_id", "expires_on")
    fact = _dated(lh.fact).where(F.col("card_id").isNotNull())
    fact = enrich(fact, cards, "card_id", ["expires_on"], hot=lh.hot_cards)
    return fact.where(F.col("expires_on") < F.col("txn_date")).select(
        "txn_id", "card_id", "expires_on", "txn_date", "amount"
    )


def card_expiry_by_month(spark: SparkSession, root: str) -> DataFrame:
    cards = Lakehouse(spark, root).dim_card.where(
        (F.col("card_status") == F.lit("ATIVO")) & F.col("expires_on").isNotNull()
    )
    return cards.groupBy(F.date_format("expires_on", "yyyy-MM").alias("month")).agg(
        _count().alias("cards"), F.count_if(F.col("is_international")).cast("bigint").alias("international")
    )


# ---------------------------------------------------------------- estimates

def amount_quantiles_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amount per type.
    ``percentile_approx`` keeps a bounded summary per group, so a type that
    holds most rows costs no more memory than a small one."""
    fact = Lakehouse(spark, root).payments
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], 10_000)
    return fact.groupBy("txn_type").agg(_count().alias("n"), q.alias("_q")).select(
        "txn_type", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def heavy_hitter_accounts(spark: SparkSession, root: str, min_share: float = 0.01) -> DataFrame:
    """Accounts carrying at least ``min_share`` of all fact rows. Counting
    per account is a partial aggregation; there are at most
    ``1 / min_share`` such accounts."""
    per = materialize(Lakehouse(spark, root).payments.groupBy("account_id").agg(_count().alias("_n")))
    total = per.agg(F.sum("_n")).first()[0] or 0
    return (
        per.withColumn("share", F.col("_n").cast("double") / F.lit(float(max(total, 1))))
        .where(F.col("share") >= F.lit(min_share))
        .select("account_id", "share")
    )


def approx_distinct_customers_per_month(spark: SparkSession, root: str) -> DataFrame:
    fact = _dated(Lakehouse(spark, root).fact).where(F.col("customer_id").isNotNull())
    monthly = fact.withColumn("month", F.date_format("txn_date", "yyyy-MM"))
    return approx_distinct_by(monthly, ["month"], "customer_id", "rows", "customers")


# ---------------------------------------------------------------- anomaly scores

ANOMALY_Z = 3.0
MIN_HISTORY = 5
#: Amounts that never vary still allow for about five per cent either way.
LEAST_DEVIATION = 0.05


def amount_anomaly_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every fact transaction scored for how unusual its amount is for its account."""
    return anomaly_scores(Lakehouse(spark, root).payments)


def anomaly_scores(fact: DataFrame, hot_share: float = 0.01) -> DataFrame:
    """How unusual each amount is for its account.

    Amounts are compared on a log scale against the account's other
    transactions (leave-one-out): from per-account counts, sums and sums of
    squares of ``ln(amount)`` the mean and sample standard deviation of the
    account's remaining history are derived for each row, and the score is
    the row's distance from that mean in standard deviations. Accounts with
    fewer than ``MIN_HISTORY`` other transactions get no score. Per-account
    sums are a partial aggregation, and the join back serves hot accounts
    from a broadcast of their few statistics rows.
    """
    from ledgerline.operators.joins import enrich, hot_keys

    rows = fact.select("txn_id", "account_id", "amount").where(
        F.col("account_id").isNotNull() & (F.col("amount") > 0)
    )
    x = F.ln(F.col("amount").cast("double"))
    stats = rows.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(x).alias("_s1"), F.sum(x * x).alias("_s2")
    )
    hot = hot_keys(rows.select("account_id"), "account_id", hot_share)
    scored = enrich(rows.withColumn("_x", x), stats, "account_id", ["_n", "_s1", "_s2"], hot=hot)
    m = F.col("_n") - 1
    mean = F.try_divide(F.col("_s1") - F.col("_x"), m)
    var = F.try_divide(F.col("_s2") - F.col("_x") * F.col("_x") - m * mean * mean, m - 1)
    sd = F.greatest(F.sqrt(F.greatest(var, F.lit(0.0))), F.lit(LEAST_DEVIATION))
    z = F.when(m >= MIN_HISTORY, (F.col("_x") - mean) / sd)
    return scored.select(
        "txn_id",
        "account_id",
        "amount",
        m.cast("bigint").alias("history_count"),
        F.when(m >= 1, F.exp(mean)).alias("typical_amount"),
        z.alias("z_score"),
        F.coalesce(F.abs(z) >= F.lit(ANOMALY_Z), F.lit(False)).alias("is_anomaly"),
    )
