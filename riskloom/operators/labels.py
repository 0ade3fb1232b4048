"""Building the labelled payments table and the dispute flags.

The label "disputed" is not stored anywhere: it comes from matching
payments to disputes. Three definitions are kept apart on purpose:

- the training label repeats a payment once per matching dispute
  (:func:`label_payments`);
- the diagnostic flag marks a payment row once however many disputes it
  has (:func:`flag_disputed_payments`);
- class balance counts distinct disputed ids in the dispute feed, even ids
  the payment feed lacks (see ``operators.diagnostics``).

After the fan-out ``transaction_id`` is not unique; ``dispute_id`` is kept
as a tie-break.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.joins import existence_flag, left_join_spread_nulls
from riskloom.sources.tables import DISPUTE_COLUMNS, order_columns, payments_columns

DISPUTE_ATTRIBUTES = ["dispute_type", "dispute_reason", "dispute_amount", "dispute_status"]
_DISPUTE_NAMES = {"dispute_id", "is_disputed", *DISPUTE_ATTRIBUTES}


def dispute_labels(disputes: DataFrame, more: list[str] | None = None) -> DataFrame:
    """Slim dispute table: key, dispute id, four attributes, ``is_disputed = 1`` and the columns in ``more``."""
    return disputes.select("transaction_id", "dispute_id", *DISPUTE_ATTRIBUTES,
                           F.lit(1).cast("int").alias("is_disputed"), *(more or []))


def fullest_orders(orders: DataFrame) -> DataFrame:
    """The snapshot with the fewest nulls of every order id; ties go by status, then by the other columns."""
    names = order_columns(orders)
    nulls = sum((F.col(c).isNull().cast("int") for c in names), F.lit(0))
    ranked = ["order_status", *[c for c in names if c != "order_status"]]
    return (orders.where(F.col("order_id").isNotNull()).groupBy(F.col("order_id").alias("__key"))
            .agg(F.min(F.struct(nulls.alias("__nulls"), *ranked)).alias("row"))
            .select(*[F.col("row")[c].alias(c) for c in names]))


def payments_with_orders(payments: DataFrame, orders: DataFrame, extras: bool = False) -> DataFrame:
    """Left-join each payment to its order rows; orphans keep NULL order columns.

    ``extras`` keeps columns that the feeds carry beyond the declared ones; where
    both feeds or the disputes use a name, the payment's column or the dispute's stays.
    """
    more = [c for c in payments.columns if c not in payments_columns(payments) and c not in _DISPUTE_NAMES] if extras else []
    p = payments.select(*payments_columns(payments), *more)
    more = [c for c in orders.columns if c not in order_columns(orders) and c not in p.columns
            and c not in _DISPUTE_NAMES] if extras else []
    o = orders.select(*order_columns(orders), *more)
    return left_join_spread_nulls(p, o, "canonical_order_id", "order_id")


def label_payments(payments: DataFrame, orders: DataFrame, disputes: DataFrame, extras: bool = False) -> DataFrame:
    """The labelled table: payments, their orders and their disputes.

    One row per payment row × matching order row × matching dispute row;
    ``is_disputed`` is 1 where a dispute matched and 0 otherwise. ``extras``
    keeps columns that the feeds carry beyond the declared ones. Those of the
    disputes are known only after the fact, so no model may use them.
    """
    po = payments_with_orders(payments, orders, extras)
    declared = {name for name, _ in DISPUTE_COLUMNS}
    more = [c for c in disputes.columns if c not in declared and c not in po.columns] if extras else []
    dl = dispute_labels(disputes, more).withColumnRenamed("transaction_id", "__dispute_txn")
    joined = left_join_spread_nulls(po, dl, "transaction_id", "__dispute_txn")
    return (joined.drop("__dispute_txn")
            .withColumn("is_disputed", F.coalesce(F.col("is_disputed"), F.lit(0)).cast("int")))


def flag_disputed_payments(payments: DataFrame, disputes: DataFrame,
                           flag: str = "is_disputed") -> DataFrame:
    """Add a 0/1 flag per payment row: does any dispute name its transaction id?"""
    return existence_flag(payments, "transaction_id", disputes, "transaction_id", flag)


def flag_disputed_orders(orders: DataFrame, disputes: DataFrame,
                         flag: str = "is_disputed_order") -> DataFrame:
    """Add a 0/1 flag per order row: does any dispute name its order id?"""
    return existence_flag(orders, "order_id", disputes, "canonical_order_id", flag)


def disputed_order_ids(disputes: DataFrame) -> DataFrame:
    """Distinct non-null order ids named by disputes."""
    return (disputes.select("canonical_order_id")
            .where(F.col("canonical_order_id").isNotNull()).distinct())


def disputed_orders(orders: DataFrame, disputes: DataFrame) -> DataFrame:
    """Order rows with at least one dispute, never multiplied by several disputes."""
    ids = disputes.select(F.col("canonical_order_id").alias("__cid"))
    return orders.join(ids, orders["order_id"] == ids["__cid"], "left_semi")


def disputes_with_order_times(disputes: DataFrame, orders: DataFrame) -> DataFrame:
    """Each dispute with the purchase and delivery times of its order row(s)."""
    d = disputes.select("dispute_id", "transaction_id", "canonical_order_id", "dispute_opened_at")
    o = orders.select("order_id", "order_purchase_timestamp", "order_delivered_customer_date")
    return (left_join_spread_nulls(d, o, "canonical_order_id", "order_id")
            .select("dispute_id", "transaction_id", "canonical_order_id", "dispute_opened_at",
                    "order_purchase_timestamp", "order_delivered_customer_date"))


def order_payment_value(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Total paid per distinct order id; unpaid orders (or all-missing amounts) get 0.

    Payments are summed per order before the join, so the join sees one
    row per order on each side.
    """
    per_order = (payments.where(F.col("canonical_order_id").isNotNull())
                 .groupBy("canonical_order_id")
                 .agg(F.sum(F.col("payment_value").cast("decimal(28,10)")).cast("double")
                      .alias("__paid")))
    ids = orders.select("order_id").distinct()
    return (ids.join(per_order, ids["order_id"] == per_order["canonical_order_id"], "left")
            .select("order_id", F.coalesce(F.col("__paid"), F.lit(0.0)).alias("order_value")))
