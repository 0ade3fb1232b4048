"""What merchants add to dispute risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.level_effects import level_effects
from riskloom.plans.claims import canonical_table
from riskloom.plans.common import load


def merchant_effect_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each merchant's effect on dispute risk, with payment type, channel and late delivery held equal."""
    raw = load(spark, base_dir)
    payments = canonical_table(raw.payments, raw.orders, raw.disputes)
    found = level_effects(payments, "merchant_id", ["payment_type", "order_channel", "derived_delivery_state"], "is_disputed")
    return found.select("merchant_id", F.col("rows").alias("payments"), F.col("positives").alias("disputed"), "effect")
