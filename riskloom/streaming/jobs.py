"""Structured Streaming jobs for arriving payments and disputes.

Every job reads a stream, keeps its progress in a checkpoint folder and
writes idempotently, so a restart after a stop or a crash neither loses
nor repeats rows:

- append-only outputs use the file sink, whose commit log is exactly-once;
- running counts use Spark's checkpointed state store and emit changed
  keys in update mode, which ``change_log`` turns into a current table;
- the incremental labelled table is stored by payment month and rebuilds,
  per micro-batch, only the months the batch touches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.operators import decisions, features, labels, models
from riskloom.sources.stages import read_stage, write_stage
from riskloom.sources.tables import order_columns, payments_columns
from riskloom.streaming.change_log import change_writer, current_rows


def run_available(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
        exc = query.exception()
        if exc is not None:
            raise RuntimeError(str(exc))
    return query


# ------------------------------------------------------------ payment scoring


def store_order_snapshots(orders: DataFrame, path: str) -> DataFrame:
    """The fullest snapshot of every order, with the columns that the risk model reads, stored at ``path``.

    Every micro-batch reads the static side again, so what is found once here is not
    searched in each of them.
    """
    fullest = labels.fullest_orders(orders)
    write_stage(fullest.select("order_id", *features.input_columns(fullest)), path)
    return read_stage(orders.sparkSession, path)


def score_payments(payments: DataFrame, orders: DataFrame, model: PipelineModel,
                   cutoff: float | None, stored: bool = False) -> DataFrame:
    """Score a (streaming) payment feed with a saved risk model and a frozen cutoff.

    Each payment is joined to the fullest snapshot of its order (static side) and
    gets ``risk_score`` and an escalate/resolve ``decision``. With ``stored``,
    ``orders`` comes from :func:`store_order_snapshots`.
    """
    p = payments.select(*payments_columns(payments))
    o = orders if stored else labels.fullest_orders(orders)
    joined = p.join(o, p["canonical_order_id"] == o["order_id"], "left")
    scored = model.transform(joined)
    out = scored.select("transaction_id", "paid_at", models.risk_score(scored).alias("risk_score"))
    return decisions.decide(out, cutoff)


def start_payment_scoring(stream: DataFrame, orders: DataFrame, model: PipelineModel,
                          cutoff: float | None, sink: str, checkpoint: str,
                          wait: bool = True, stored: bool = False) -> StreamingQuery:
    """Append decisions for every arriving payment to the Parquet table at ``sink``."""
    out = score_payments(stream, orders, model, cutoff, stored)
    with models.compiled_features(stream.sparkSession):  # a stream keeps the settings it started with
        query = (out.writeStream.format("parquet").option("path", sink)
                 .option("checkpointLocation", checkpoint).outputMode("append")
                 .trigger(availableNow=True).start())
    return run_available(query, wait)


# ------------------------------------------------------------ dispute flags


def dispute_counts(disputes: DataFrame, payment_ids: DataFrame) -> DataFrame:
    """Running dispute count per known payment id (a stateful streaming aggregate)."""
    known = payment_ids.select("transaction_id").distinct()
    d = disputes.where(F.col("transaction_id").isNotNull()).join(known, "transaction_id", "left_semi")
    return d.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("dispute_count"))


def start_dispute_flags(stream: DataFrame, payments: DataFrame, changes: str, checkpoint: str,
                        wait: bool = True) -> StreamingQuery:
    """Keep per-payment dispute counts current as disputes arrive (upserts by batch)."""
    counts = dispute_counts(stream, payments)
    query = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
             .foreachBatch(change_writer(changes, ["transaction_id"]))
             .trigger(availableNow=True).start())
    return run_available(query, wait)


def dispute_flag_table(spark: SparkSession, payments: DataFrame, changes: str) -> DataFrame:
    """One row per distinct payment id: is_disputed and dispute_count, from the change log."""
    ids = payments.select("transaction_id").distinct()
    current = current_rows(spark, changes, ["transaction_id"])
    if current is None:
        current = spark.createDataFrame([], "transaction_id string, dispute_count long")
    out = ids.join(current, "transaction_id", "left")
    return out.select("transaction_id",
                      (F.coalesce("dispute_count", F.lit(0)) > 0).cast("int").alias("is_disputed"),
                      F.coalesce("dispute_count", F.lit(0)).cast("long").alias("dispute_count"))


# ------------------------------------------------------------ merchant counts


def merchant_month_counts(payments: DataFrame, orders: DataFrame, disputes: DataFrame) -> DataFrame:
    """Running payment and disputed-payment counts per (merchant, month of paid_at)."""
    p = payments.select(*payments_columns(payments))
    o = orders.select("order_id", "merchant_id")
    joined = p.join(o, p["canonical_order_id"] == o["order_id"], "inner")
    flagged = _stream_flag(joined, disputes)
    return (flagged.where(F.col("merchant_id").isNotNull())
            .groupBy("merchant_id", F.trunc(F.col("paid_at").cast("date"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("payments"), F.sum("is_disputed").cast("long").alias("disputed_payments")))


def _stream_flag(stream: DataFrame, disputes: DataFrame) -> DataFrame:
    """Flag rows whose payment id any dispute names (static dispute side, no fan-out)."""
    ids = (disputes.where(F.col("transaction_id").isNotNull()).select("transaction_id").distinct()
           .withColumnRenamed("transaction_id", "__d_txn").withColumn("__hit", F.lit(1)))
    s = stream.select("transaction_id", "merchant_id", "paid_at")
    return (s.join(ids, s["transaction_id"] == ids["__d_txn"], "left")
            .select("transaction_id", "merchant_id", "paid_at",
                    F.coalesce("__hit", F.lit(0)).alias("is_disputed")))


def start_merchant_counts(stream: DataFrame, orders: DataFrame, disputes: DataFrame, changes: str,
                          checkpoint: str, wait: bool = True) -> StreamingQuery:
    counts = merchant_month_counts(stream, orders, disputes)
    query = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
             .foreachBatch(change_writer(changes, ["merchant_id", "month"]))
             .trigger(availableNow=True).start())
    return run_available(query, wait)


# ------------------------------------------------------------ incremental labelled table


def _bucket(col: str, buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    """A stored table, or None while nothing was written there; other errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def incremental_labeller(spark: SparkSession, orders: DataFrame, store: str, buckets: int = 64
                         ) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function that merges payment and dispute events into a stored labelled table.

    Events carry ``kind`` ('payment' or 'dispute') and the row in ``payment``
    or ``dispute``. The store is laid out by the payment's month (of
    ``paid_at``), because disputes arrive for recent payments:

    - ``payments/month=/batch=``: payment rows joined to their order rows;
    - ``index/bucket=/batch=``: payment id -> month, hash-bucketed by id, so
      a dispute batch reads only the buckets of its ids;
    - ``disputes/month=/batch=``: disputes filed under their payment's month;
    - ``pending/batch=``: disputes whose payment has not arrived yet,
      versioned per batch and retried on every batch;
    - ``labelled/month=``: the labelled table, rebuilt only for the months
      a batch touches.

    Every write replaces exactly the partitions of the current batch id
    (dynamic partition overwrite) and reads only versions up to it, so
    replaying a batch after a crash gives the same store. Rows are brought
    together by partition first: otherwise every task would write a file in
    every month, and small files would take most of the time. A payment id is
    assumed to keep its month (copies and re-exports share ``paid_at``).
    """
    orders = orders.select(*order_columns(orders))
    dynamic = {"partitionOverwriteMode": "dynamic"}

    def merge(events: DataFrame, batch_id: int) -> None:
        events = events.persist()
        pay = events.where(F.col("kind") == "payment").select("payment.*")
        dis = (events.where(F.col("kind") == "dispute").select("dispute.*")
               .where(F.col("transaction_id").isNotNull()))
        month = F.date_trunc("month", F.col("paid_at")).cast("date")

        po = labels.payments_with_orders(pay, orders).withColumn("month", month)
        (po.withColumn("batch", F.lit(batch_id)).hint("rebalance", "month").write.mode("overwrite").options(**dynamic)
         .partitionBy("month", "batch").parquet(f"{store}/payments"))
        (pay.select("transaction_id", month.alias("month")).distinct()
         .withColumn("bucket", _bucket("transaction_id", buckets)).withColumn("batch", F.lit(batch_id))
         .hint("rebalance", "bucket").write.mode("overwrite").options(**dynamic).partitionBy("bucket", "batch")
         .parquet(f"{store}/index"))

        # Disputes of this batch plus those still waiting from earlier batches.
        waiting = dis
        pending = _read(spark, f"{store}/pending/batch={batch_id - 1}")
        if pending is not None:
            waiting = waiting.unionByName(pending)
        waiting = waiting.withColumn("bucket", _bucket("transaction_id", buckets))
        touched_buckets = [r[0] for r in waiting.select("bucket").distinct().collect()]
        index = _read(spark, f"{store}/index")
        if index is not None and touched_buckets:
            ids = (index.where(F.col("bucket").isin(touched_buckets) & (F.col("batch") <= batch_id))
                   .select(F.col("transaction_id").alias("__t"), "month").distinct())
            located = waiting.join(ids, waiting["transaction_id"] == ids["__t"], "left").drop("__t", "bucket")
        else:
            located = waiting.drop("bucket").withColumn("month", F.lit(None).cast("date"))
        located = located.persist()
        (located.where(F.col("month").isNotNull()).withColumn("batch", F.lit(batch_id))
         .hint("rebalance", "month").write.mode("overwrite").options(**dynamic).partitionBy("month", "batch")
         .parquet(f"{store}/disputes"))
        # Written even when empty: the next batch must not find an older version.
        (located.where(F.col("month").isNull()).drop("month")
         .write.mode("overwrite").parquet(f"{store}/pending/batch={batch_id}"))

        months = [r[0] for r in po.select("month")
                  .union(located.where(F.col("month").isNotNull()).select("month")).distinct().collect()]
        located.unpersist()
        events.unpersist()
        if not months:
            return
        stored_po = (spark.read.parquet(f"{store}/payments")
                     .where(F.col("month").isin(months) & (F.col("batch") <= batch_id)).drop("batch"))
        stored_d = _read(spark, f"{store}/disputes")
        if stored_d is None:
            stored_d = spark.createDataFrame([], dis.schema).withColumn("month", F.lit(None).cast("date"))
        else:
            stored_d = stored_d.where(F.col("month").isin(months) & (F.col("batch") <= batch_id)).drop("batch")
        # Disputes are filed under their payment's month, so the join key is (payment id, month).
        dl = stored_d.select(F.col("transaction_id").alias("__t"), F.col("month").alias("__m"),
                             "dispute_id", *labels.DISPUTE_ATTRIBUTES, F.lit(1).alias("is_disputed"))
        rows = stored_po.join(dl, (stored_po["transaction_id"] == F.col("__t"))
                              & (stored_po["month"] == F.col("__m")), "left").drop("__t", "__m")
        rows = rows.withColumn("is_disputed", F.coalesce("is_disputed", F.lit(0)).cast("int"))
        rows.hint("rebalance", "month").write.mode("overwrite").options(**dynamic).partitionBy("month").parquet(f"{store}/labelled")

    return merge


def event_stream(payments: DataFrame, disputes: DataFrame) -> DataFrame:
    """One stream of payment and dispute events with a common schema."""
    p_struct = F.struct(*[F.col(c) for c in payments.columns])
    d_struct = F.struct(*[F.col(c) for c in disputes.columns])
    p = payments.select(F.lit("payment").alias("kind"), p_struct.alias("payment"),
                        F.lit(None).cast(disputes.select(d_struct.alias("x")).schema["x"].dataType).alias("dispute"))
    d = disputes.select(F.lit("dispute").alias("kind"),
                        F.lit(None).cast(payments.select(p_struct.alias("x")).schema["x"].dataType).alias("payment"),
                        d_struct.alias("dispute"))
    return p.unionByName(d)


def start_incremental_labelling(spark: SparkSession, events: DataFrame, orders: DataFrame, store: str,
                                checkpoint: str, buckets: int = 64, wait: bool = True) -> StreamingQuery:
    query = (events.writeStream.option("checkpointLocation", checkpoint)
             .foreachBatch(incremental_labeller(spark, orders, store, buckets))
             .trigger(availableNow=True).start())
    return run_available(query, wait)


def stored_labelled_table(spark: SparkSession, store: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(f"{store}/labelled").select(*columns)
