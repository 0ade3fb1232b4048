"""Disputes that wait for their payment.

A dispute may arrive before the payment that it names has landed. Both feeds
are read as streams, and the state of each payment id is its earliest landing
and its disputes. Whatever arrives first, the dispute's row is written at once
and again when its payment lands, so nothing is dropped for being late and no
batch goes through all waiting disputes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.columns import parse_event_time
from riskloom.streaming.change_log import change_writer, current_rows
from riskloom.streaming.jobs import run_available

PATIENCE_DAYS = 10
COLUMNS = "dispute_id string, transaction_id string, opened timestamp_ntz, landed timestamp_ntz, outcome string"


def match_disputes(disputes: DataFrame, payments: DataFrame) -> DataFrame:
    """The state of every payment id: ``landed``, its earliest landing, and its distinct ``disputes``.

    Disputes without a payment id are kept under their own id.
    """
    named = F.concat(F.lit("payment "), "transaction_id")
    opened = disputes.select(
        F.coalesce(named, F.concat(F.lit("dispute "), "dispute_id")).alias("key"), F.lit(None).cast("timestamp_ntz").alias("ingested_at"),
        F.struct("dispute_id", "transaction_id", parse_event_time("dispute_opened_at").alias("opened")).alias("dispute"))
    landed = payments.select(named.alias("key"), "ingested_at", F.lit(None).cast(opened.schema["dispute"].dataType).alias("dispute"))
    return (opened.unionAll(landed).where("key is not null").groupBy("key")
            .agg(F.min("ingested_at").alias("landed"), F.collect_set("dispute").alias("disputes")))


def dispute_rows(matched: DataFrame) -> DataFrame:
    """One row per dispute: matched, overdue (the payment took over ten days) or missing."""
    rows = matched.select("landed", F.inline("disputes"))
    return rows.select("dispute_id", "transaction_id", "opened", "landed", F.when(F.col("landed").isNull(), "missing")
                       .when(F.col("landed") > _patience_end(), "overdue").otherwise("matched").alias("outcome"))


def _patience_end() -> Column:
    return F.col("opened") + F.expr(f"INTERVAL {PATIENCE_DAYS} DAYS")


def start_dispute_matching(disputes: DataFrame, payments: DataFrame, table: str, checkpoint: str, wait: bool = True) -> StreamingQuery:
    """Keep the dispute table at ``table`` current; a restart goes on from ``checkpoint``."""
    write = change_writer(table, ["dispute_id"])
    query = (match_disputes(disputes, payments).writeStream.outputMode("update").option("checkpointLocation", checkpoint)
             .foreachBatch(lambda batch, number: write(dispute_rows(batch), number)).trigger(availableNow=True).start())
    return run_available(query, wait)


def matched_disputes(spark: SparkSession, table: str) -> DataFrame:
    """One row per dispute seen so far."""
    rows = current_rows(spark, table, ["dispute_id"])
    return spark.createDataFrame([], COLUMNS) if rows is None else rows


def unpaid_disputes(matched: DataFrame, now: Column) -> DataFrame:
    """Disputes whose payment has not landed ten days after they were opened."""
    return matched.where((F.col("outcome") == "missing") & (_patience_end() < now))
