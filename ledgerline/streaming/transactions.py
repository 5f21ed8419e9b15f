"""Continuous loading of the transaction feed with Structured Streaming.

The feed is read as a file stream and each micro-batch is handled by
``TransactionBatchLoader`` through ``foreachBatch``. Every output is written
under a folder named by the micro-batch id and computed only from tables of
earlier ids, so a micro-batch replayed after a failure overwrites its own
output and nothing is duplicated; the stream's checkpoint remembers which
files were consumed, so a restarted query resumes where it stopped.

Per micro-batch:

* rows missing a key go to the quarantine, with reasons;
* the first-arriving copy of each new id (earliest ``ingested_at``, then
  ``batch_no``, then the other fields) is appended to bronze; ids already in
  bronze are ignored however late they come, so no watermark drops id state;
* optional derived outputs: completed-transaction counts per city and type,
  the enriched fact against static account and card tables, daily spend
  per account in event-time days behind a two-day watermark, and bursts of
  payments per account.

Aggregates are kept as versions: version ``n`` is version ``n-1`` plus the
micro-batch's contribution.
"""

from __future__ import annotations

import time
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions import parse as P
from ledgerline.operators.dedup import first_per_key
from ledgerline.operators.joins import enrich, hot_keys
from ledgerline.operators.rules import REASONS
from ledgerline.operators.sequence import running_max_before
from ledgerline.plans import bronze as B
from ledgerline.plans import silver as S
from ledgerline.plans.feeds import TXN_FEED, load_feed
from ledgerline.plans.lakehouse import Lakehouse
from ledgerline.session import path_exists, scratch_root

WATERMARK_DELAY_MICROS = 48 * 3600 * 1_000_000
DAY_MICROS = 86_400 * 1_000_000
OUTPUTS = ("quarantine", "bronze", "city", "fact", "daily", "bursts")
#: Payments closer than this belong to one burst; a burst has at least so many.
BURST_GAP_SECONDS, BURST_PAYMENTS = 600, 3
#: Records of a feed that is put in order of arrival, per file. A file is read by one
#: task, so a micro-batch takes many.
RECORDS_PER_FILE = 250_000
#: Micro-batches in which a feed that is already there is caught up with. Each looks
#: up the ids of all earlier ones, so their number has to stay the same as feeds grow.
CATCH_UP_BATCHES = 4


def in_arrival_order(feed: DataFrame, folder: str) -> int:
    """Writes a feed to the new ``folder`` in files of rising ``ingested_at`` and
    returns their number.

    A stream takes files by their time of change, so the files get times that
    rise with their number. Whatever files the feed came in, a stream over
    the folder then meets its records in order.
    """
    spark = feed.sparkSession
    feed.repartitionByRange(feed.count() // RECORDS_PER_FILE + 2, "ingested_at").write.parquet(folder)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    parts = sorted((f.getPath() for f in store.listStatus(path) if f.getPath().getName().startswith("part-")), key=lambda p: p.getName())
    newest = int(time.time() * 1000)
    for number, part in enumerate(parts):
        store.setTimes(part, newest - 1000 * (len(parts) - number), -1)
    return len(parts)


def arrivals(feed: DataFrame, folder: str) -> list[str]:
    """Writes a feed to the new ``folder`` in a few parts of rising ``ingested_at``
    and returns their folders in that order.

    Each task deals its own records out to the parts, so nothing is shuffled. Where
    records lie in order of arrival, few tasks write a part; its files are kept small,
    so that many tasks read it. The bounds are approximate, which only shows in how
    many records a part has.
    """
    at = P.epoch_micros_wall("ingested_at")
    count = min(CATCH_UP_BATCHES, feed.count() // RECORDS_PER_FILE + 2)
    bounds = feed.agg(F.percentile_approx(at, [n / count for n in range(1, count)])).first()[0] or []
    part = sum((F.coalesce(at > bound, F.lit(False)).cast("int") for bound in bounds), F.lit(0))
    feed.withColumn("part", part).write.option("maxRecordsPerFile", RECORDS_PER_FILE).partitionBy("part").parquet(folder)
    parts = [f"{folder}/part={n}" for n in range(count) if path_exists(feed.sparkSession, f"{folder}/part={n}")]
    if not parts:
        parts = [f"{folder}/part=0"]
        feed.write.parquet(parts[0])
    return parts


def txn_stream(spark: SparkSession, path: str, files_per_trigger: int | None = 1) -> DataFrame:
    """The transaction feed, a file or a folder of part files, as a stream of records.
    Without ``files_per_trigger`` a micro-batch takes all files that are there."""
    reader = spark.readStream.schema(TXN_FEED)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


class TransactionBatchLoader:
    """``foreachBatch`` handler that loads one micro-batch of transactions."""

    def __init__(
        self,
        out_root: str,
        outputs: Iterable[str] = ("quarantine", "bronze"),
        accounts: DataFrame | None = None,
        cards: DataFrame | None = None,
    ):
        self.out = out_root.rstrip("/")
        self.outputs = set(outputs)
        self.accounts = accounts
        self.cards = cards

    # folders --------------------------------------------------------------
    def path(self, table: str, batch_id: int | None = None) -> str:
        base = f"{self.out}/{table}"
        return base if batch_id is None else f"{base}/batch_id={batch_id}"

    def _earlier(self, spark: SparkSession, table: str, batch_id: int) -> DataFrame | None:
        # The first batch has nothing before it, only what a failed attempt left.
        if batch_id == 0 or not path_exists(spark, self.path(table)):
            return None
        df = spark.read.parquet(self.path(table))
        return df.where(F.col("batch_id") < F.lit(batch_id)).drop("batch_id")

    def _latest_version(self, spark: SparkSession, table: str, batch_id: int) -> DataFrame | None:
        # The first batch has nothing before it, only what a failed attempt left.
        if batch_id == 0 or not path_exists(spark, self.path(table)):
            return None
        df = spark.read.parquet(self.path(table))
        versions = [r[0] for r in df.select("batch_id").distinct().collect() if r[0] < batch_id]
        if not versions:
            return None
        return df.where(F.col("batch_id") == F.lit(max(versions))).drop("batch_id")

    def _write(self, df: DataFrame, table: str, batch_id: int) -> DataFrame:
        df.write.mode("overwrite").parquet(self.path(table, batch_id))
        return df.sparkSession.read.parquet(self.path(table, batch_id))

    # the handler ----------------------------------------------------------
    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        valid, rejected = B.split_txns(batch)
        if "quarantine" in self.outputs:
            self._write(
                rejected.select("txn_id", "account_id", "amount", "batch_no", "ingested_at", REASONS).withColumnRenamed(
                    REASONS, "reasons"
                ),
                "quarantine",
                batch_id,
            )
        first = first_per_key(
            B.normalize_txns(valid.select(*B.TXN_BRONZE)), ["txn_id"], ["ingested_at", "batch_no"]
        )
        seen = self._earlier(spark, "bronze", batch_id)
        new = first if seen is None else first.join(seen.select("txn_id"), "txn_id", "left_anti")
        new = self._write(new, "bronze", batch_id)
        if "city" in self.outputs:
            self._city(spark, new, batch_id)
        if "fact" in self.outputs:
            fact, fact_rej = S.fact_transaction(new, self.accounts, self.cards)
            self._write(fact, "fact", batch_id)
            self._write(fact_rej, "fact_quarantine", batch_id)
        if "daily" in self.outputs:
            self._daily(spark, batch, new, batch_id)
        if "bursts" in self.outputs:
            self._bursts(spark, new, batch_id)

    def _merge_counts(self, spark: SparkSession, table: str, delta: DataFrame, keys: list[str], sums: list[str], batch_id: int) -> None:
        previous = self._latest_version(spark, table, batch_id)
        if previous is None:
            merged = delta
        else:
            cond = None
            for k in keys:
                term = previous[k].eqNullSafe(delta[k])
                cond = term if cond is None else cond & term
            joined = previous.alias("p").join(delta.alias("d"), cond, "full_outer")
            merged = joined.select(
                *[F.coalesce(F.col(f"p.{k}"), F.col(f"d.{k}")).alias(k) for k in keys],
                *[
                    (F.coalesce(F.col(f"p.{s}"), F.lit(0)) + F.coalesce(F.col(f"d.{s}"), F.lit(0)))
                    .cast(delta.schema[s].dataType)
                    .alias(s)
                    for s in sums
                ],
            )
        self._write(merged, table, batch_id)

    def _city(self, spark: SparkSession, new: DataFrame, batch_id: int) -> None:
        amt = F.col("amount")
        done = new.where(
            (F.col("txn_status") == F.lit("CONCLUIDA")) & amt.isNotNull() & ~F.isnan(amt) & (amt > 0)
        )
        delta = done.groupBy("txn_city", "txn_type").agg(F.count("txn_type").cast("bigint").alias("txn_count"))
        self._merge_counts(spark, "city", delta, ["txn_city", "txn_type"], ["txn_count"], batch_id)

    def _daily(self, spark: SparkSession, batch: DataFrame, new: DataFrame, batch_id: int) -> None:
        event = F.unix_micros(P.parse_instant("txn_time"))
        timed = batch.select(P.epoch_micros_wall("ingested_at").alias("_t"), event.alias("_e")).where(
            F.col("_e").isNotNull()
        )
        # The watermark depends only on the arrival time: reduce rows to one
        # per distinct arrival time (a partial aggregation, so a burst of rows
        # arriving together is combined map-side), then take the running
        # maximum over distinct times.
        # They are written once, as the steps below read them several times.
        per_time = self._write(timed.groupBy("_t").agg(F.max("_e").alias("_e")), "arrivals", batch_id)
        marks = running_max_before(per_time, "_t", "_e", "_wm_event").select("_t", "_wm_event")
        carried = self._earlier(spark, "max_event", batch_id)
        carried_max = None if carried is None else carried.agg(F.max("max_event")).first()[0]
        amt = F.col("amount")
        kept = new.where(amt.isNotNull() & ~F.isnan(amt) & (amt > 0)).select(
            P.epoch_micros_wall("ingested_at").alias("_t"),
            event.alias("_event"),
            "account_id",
            P.as_money("amount").alias("_amount"),
        ).where(F.col("_event").isNotNull())
        kept = self._write(kept, "timed", batch_id)
        # One watermark row per arrival time; rows of a hot arrival time meet
        # a broadcast of their few watermark rows.
        hot = hot_keys(kept.select("_t"), "_t")
        marked = enrich(kept, marks, "_t", ["_wm_event"], hot=hot)
        wm_event = F.greatest(F.col("_wm_event"), F.lit(carried_max).cast("long"))
        window_end = (F.floor(F.col("_event") / F.lit(DAY_MICROS)) + 1) * F.lit(DAY_MICROS)
        on_time = wm_event.isNull() | (window_end > wm_event - F.lit(WATERMARK_DELAY_MICROS))
        delta = (
            marked.where(on_time)
            .withColumn("day", F.date_from_unix_date(F.floor(F.col("_event") / F.lit(DAY_MICROS)).cast("int")))
            .groupBy("account_id", "day")
            .agg(F.count(F.lit(1)).cast("bigint").alias("txn_count"), F.sum("_amount").cast("decimal(28,2)").alias("total_amount"))
        )
        self._merge_counts(spark, "daily", delta, ["account_id", "day"], ["txn_count", "total_amount"], batch_id)
        self._write(per_time.agg(F.max("_e").alias("max_event")), "max_event", batch_id)

    def _bursts(self, spark: SparkSession, new: DataFrame, batch_id: int) -> None:
        """Adds the new payments to their accounts' ten-minute slots and finds the
        bursts of those accounts anew. Payments of one slot always belong
        together, so an account's state is one row per slot, however busy it is."""
        seconds = F.unix_seconds(P.parse_instant("txn_time"))
        timed = new.select("account_id", seconds.alias("at")).where(F.col("at").isNotNull())
        slots = timed.groupBy("account_id", F.floor(F.col("at") / BURST_GAP_SECONDS).alias("slot"))
        slots = self._write(slots.agg(F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("n")), "slots", batch_id)
        earlier = self._earlier(spark, "slots", batch_id)
        if earlier is not None:
            slots = slots.unionByName(earlier.join(slots.select("account_id").distinct(), "account_id", "left_semi"))
        self._write(bursts(slots), "bursts", batch_id)


def bursts(slots: DataFrame) -> DataFrame:
    """Bursts of at least three payments from ``slots`` (``account_id``, ``slot``,
    ``first`` and ``last`` time in seconds, ``n`` payments)."""
    merged = slots.groupBy("account_id", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n"))
    in_order = Window.partitionBy("account_id").orderBy("slot")
    starts = F.coalesce(F.col("first") - F.lag("last").over(in_order) >= BURST_GAP_SECONDS, F.lit(True))
    numbered = merged.withColumn("starts", starts.cast("int")).withColumn("burst", F.sum("starts").over(in_order))
    found = numbered.groupBy("account_id", "burst").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("txn_count"))

    def utc(seconds: str) -> Column:
        return F.expr(f"TIMESTAMP_NTZ'1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, `{seconds}`)")

    return found.where(F.col("txn_count") >= BURST_PAYMENTS).select("account_id", utc("first").alias("started_at"), utc("last").alias("ended_at"), "txn_count")


def current_bursts(spark: SparkSession, loader: TransactionBatchLoader) -> DataFrame:
    """Each account's bursts as the last micro-batch with payments of it left them."""
    rows = spark.read.parquet(loader.path("bursts"))
    latest = rows.groupBy("account_id").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(latest, ["account_id", "batch_id"], "left_semi").drop("batch_id")


def run_stream(
    spark: SparkSession,
    source: DataFrame,
    loader: TransactionBatchLoader,
    checkpoint: str,
) -> None:
    """Process everything the source holds now, then stop."""
    query = (
        source.writeStream.foreachBatch(loader)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _run(spark: SparkSession, root: str, outputs: Iterable[str], accounts=None, cards=None) -> TransactionBatchLoader:
    out = scratch_root(spark, "stream")
    loader = TransactionBatchLoader(out, outputs, accounts, cards)
    # The parts arrive one after another in the folder that the stream watches, and
    # the stream goes on from its checkpoint each time.
    paths = spark.sparkContext._jvm.org.apache.hadoop.fs
    watched = paths.Path(f"{out}/_feed")
    store = watched.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    store.mkdirs(watched)
    for number, part in enumerate(arrivals(load_feed(spark, root, "txn_feed"), f"{out}/_parts")):
        if not store.rename(paths.Path(part), paths.Path(watched, f"{number}")):
            raise OSError(f"{part} cannot be moved to {watched}")
        run_stream(spark, txn_stream(spark, f"{out}/_feed/*", files_per_trigger=None), loader, f"{out}/_checkpoint")
    return loader


def _latest(spark: SparkSession, loader: TransactionBatchLoader, table: str) -> DataFrame:
    df = spark.read.parquet(loader.path(table))
    last = df.agg(F.max("batch_id")).first()[0]
    return df.where(F.col("batch_id") == F.lit(last)).drop("batch_id")


# ---------------------------------------------------------------- registered jobs

def stream_bronze_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Bronze transactions loaded from the feed as a stream."""
    loader = _run(spark, root, ("quarantine", "bronze"))
    return spark.read.parquet(loader.path("bronze")).drop("batch_id").select(*B.TXN_BRONZE)


def stream_transaction_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Records missing a key, routed to the quarantine as they arrive."""
    loader = _run(spark, root, ("quarantine", "bronze"))
    return spark.read.parquet(loader.path("quarantine")).drop("batch_id")


def stream_city_activity(spark: SparkSession, root: str) -> DataFrame:
    """Completed-transaction counts per city and type, kept up to date."""
    loader = _run(spark, root, ("bronze", "city"))
    return _latest(spark, loader, "city")


def stream_daily_spend_watermark(spark: SparkSession, root: str) -> DataFrame:
    """Daily spend per account in event-time days behind a two-day watermark."""
    loader = _run(spark, root, ("bronze", "daily"))
    return _latest(spark, loader, "daily")


def stream_fact_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """The fact built continuously against static account and card tables."""
    lh = Lakehouse(spark, root)
    loader = _run(spark, root, ("bronze", "fact"), lh.bronze_accounts, lh.bronze_cards)
    return spark.read.parquet(loader.path("fact")).drop("batch_id").select(
        "txn_id", "customer_id", "card_id", "date_sk", "amount"
    )


def stream_payment_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Bursts of payments per account, kept up to date as the feed arrives: three or
    more, each less than ten minutes after the one before."""
    return current_bursts(spark, _run(spark, root, ("bronze", "bursts")))
