"""Prior-order customer and merchant histories.

For every order row, features summarise the *earlier* rows of the same
customer or merchant. "Earlier" is a position in a total order of the
entity's rows (purchase time, nulls last; then order id; then delivery
delay, nulls first; then status), so rows with the same timestamp and a
smaller id count as prior, and repeated rows are separate rows.

A plain window partitioned by entity puts each entity in one task; one
marketplace seller holding a tenth of all orders would then be a single
task at cluster scale. :func:`prior_totals` therefore works in two levels:

1. rows are counted and summed per (entity, bucket), where the bucket is a
   monotone function of the ordering (the purchase day);
2. a window over that small table turns the sums into offsets, the totals of
   all earlier buckets, and joins consecutive buckets into cells of about
   ``CELL_ROWS`` rows. The same rule holds for every entity;
3. the rows are joined to their cell's offsets and a window partitioned by
   (entity, cell) adds the totals of earlier rows in the same cell.

Rows with a NULL entity never enter a window; their features are NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import days_between, is_canceled, is_delayed, parse_event_time
from riskloom.operators.joins import existence_flag, left_join_spread_nulls

TS = "order_purchase_timestamp"
# Bucket for rows without a purchase time: after every real day.
NULL_TIME_BUCKET = "9999-12-31"
# Width of the smallest history cell. A day keeps even a merchant with a
# tenth of all orders to a small share per window partition.
BUCKET_UNIT = "day"
# Consecutive cells of an entity are ordered together up to about this many rows.
CELL_ROWS = 100_000
# Exact type for summing amounts, with room for fractions of a cent.
MONEY = "decimal(28,10)"

CUSTOMER_FEATURES = [
    "customer_previous_order_count",
    "customer_previous_total_spend",
    "customer_previous_avg_order_value",
    "customer_previous_cancel_count",
    "customer_previous_cancellation_rate",
    "customer_previous_avg_delivery_delay",
    "customer_previous_delayed_order_rate",
    "customer_days_since_previous_order",
]

MERCHANT_FEATURES = [
    "merchant_previous_order_count",
    "merchant_previous_dispute_count",
    "merchant_previous_dispute_rate",
]


def chronological_order() -> list[Column]:
    """The total order of an entity's order rows that defines "prior"."""
    return [F.asc_nulls_last(TS), F.asc("order_id"),
            F.asc_nulls_first("delivery_delay_days"), F.asc_nulls_first("order_status")]


def time_bucket(ts: str | Column = TS, unit: str = BUCKET_UNIT) -> Column:
    """Truncated purchase time; rows without a time go to a bucket after all others."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.coalesce(F.date_trunc(unit, t), F.lit(NULL_TIME_BUCKET).cast("timestamp_ntz"))


def prior_totals(df: DataFrame, entity: str, bucket: Column, order_by: list[Column],
                 sums: dict[str, Column], last: tuple[str, Column] | None = None,
                 count_name: str = "__prior_rows") -> DataFrame:
    """Add, for every row, totals over the rows of its entity that precede it.

    ``order_by`` is the within-entity order; ``bucket`` must be monotone in
    it (every row of an earlier bucket precedes every row of a later one).
    Consecutive buckets of an entity are joined into cells of about
    ``CELL_ROWS`` rows, and each cell is ordered in one task.
    Adds ``count_name`` (rows before this one) and one column per entry of
    ``sums`` (sum of that expression over earlier rows, 0 when none). With
    ``last = (name, expr)`` also adds ``name``: ``expr`` of the immediately
    preceding row, where ``expr`` must be non-decreasing in the order and
    NULL only in the last bucket. Rows with a NULL entity are returned with
    NULL totals.
    """
    keyed = df.where(F.col(entity).isNotNull()).withColumn("__pt_bucket", bucket)
    for name, expr in sums.items():
        keyed = keyed.withColumn(f"__x_{name}", expr)
    if last is not None:
        keyed = keyed.withColumn("__last_src", last[1])

    cell_aggs = [F.count(F.lit(1)).alias("__cell_rows")]
    cell_aggs += [F.sum(f"__x_{name}").alias(f"__cell_{name}") for name in sums]
    if last is not None:
        cell_aggs.append(F.max("__last_src").alias("__cell_last"))
    cells = keyed.groupBy(entity, "__pt_bucket").agg(*cell_aggs)

    before = Window.partitionBy(entity).orderBy("__pt_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offs = [F.coalesce(F.sum("__cell_rows").over(before), F.lit(0)).alias("__off_rows")]
    offs += [F.coalesce(F.sum(f"__cell_{name}").over(before), F.lit(0)).alias(f"__off_{name}")
             for name in sums]
    if last is not None:
        offs.append(F.max("__cell_last").over(before).alias("__off_last"))
    offsets = cells.select(entity, "__pt_bucket", *offs).withColumn(
        "__pt_cell", F.floor(F.col("__off_rows") / CELL_ROWS))
    # Every bucket of a cell starts from the totals before the cell's first bucket.
    starts = Window.partitionBy(entity, "__pt_cell").orderBy("__pt_bucket")
    offsets = offsets.select(entity, "__pt_bucket", "__pt_cell", *[
        F.first(c).over(starts).alias(c) for c in offsets.columns if c.startswith("__off_")])

    joined = keyed.join(offsets, [entity, "__pt_bucket"], "inner")
    w = Window.partitionBy(entity, "__pt_cell").orderBy(*order_by)
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    out = joined.withColumn(count_name, (F.col("__off_rows") + F.row_number().over(w) - 1).cast("long"))
    for name in sums:
        out = out.withColumn(name, F.col(f"__off_{name}")
                             + F.coalesce(F.sum(f"__x_{name}").over(earlier), F.lit(0)))
    if last is not None:
        out = out.withColumn(last[0], F.coalesce(F.lag("__last_src").over(w), F.col("__off_last")))
    helper = ["__pt_bucket", "__pt_cell", "__off_rows", "__last_src", "__off_last"]
    helper += [f"__x_{n}" for n in sums] + [f"__off_{n}" for n in sums]
    out = out.drop(*helper)

    added = [f for f in out.schema.fields if f.name not in df.columns]
    nulls = df.where(F.col(entity).isNull()).select(
        "*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in added])
    return out.unionByName(nulls)


def money(c: str) -> Column:
    """Amounts as exact decimals, so sums do not depend on partition order."""
    return F.col(c).cast(MONEY)


def order_values(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Each order row with ``order_value``: the exact sum of its payments, 0 if none."""
    per_order = (payments.where(F.col("canonical_order_id").isNotNull())
                 .groupBy("canonical_order_id").agg(F.sum(money("payment_value")).alias("__paid")))
    return (orders.join(per_order, orders["order_id"] == per_order["canonical_order_id"], "left")
            .drop("canonical_order_id")
            .withColumn("order_value", F.coalesce(F.col("__paid"), F.lit(0).cast(MONEY)))
            .drop("__paid"))


def customer_history(orders: DataFrame, payments: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``order_id`` and eight prior-order customer features per order row.

    ``keep`` lists extra order columns to carry along.
    """
    base = order_values(orders, payments)
    ranked = prior_totals(
        base, "customer_id", time_bucket(), chronological_order(),
        sums={"__spend": F.col("order_value"), "__cancels": is_canceled("order_status"),
              "__late": is_delayed("delivery_delay_days"),
              "__delay": F.coalesce(F.col("delivery_delay_days"), F.lit(0.0))},
        last=("__prev_ts", F.col(TS)))
    n = F.col("__prior_rows")

    def per(c: str) -> Column:
        return F.try_divide(F.col(c).cast("double"), F.when(n > 0, n))

    return ranked.select(
        "order_id", *(keep or []),
        n.alias("customer_previous_order_count"),
        F.col("__spend").cast("double").alias("customer_previous_total_spend"),
        per("__spend").alias("customer_previous_avg_order_value"),
        F.col("__cancels").cast("long").alias("customer_previous_cancel_count"),
        per("__cancels").alias("customer_previous_cancellation_rate"),
        F.when(F.col("delivery_delay_days").isNotNull(), per("__delay"))
        .alias("customer_previous_avg_delivery_delay"),
        per("__late").alias("customer_previous_delayed_order_rate"),
        days_between("__prev_ts", TS).alias("customer_days_since_previous_order"))


def merchant_history(orders: DataFrame, disputes: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``order_id`` and prior order count, disputed-order count and rate per order row.

    An earlier order counts as disputed if any dispute names it, whenever
    that dispute opened; see :func:`point_in_time_merchant_history` for the
    variant that only counts disputes already open at purchase time.
    """
    flagged = existence_flag(orders, "order_id", disputes, "canonical_order_id", "__flagged")
    ranked = prior_totals(flagged, "merchant_id", time_bucket(), chronological_order(),
                          sums={"__disputed": F.col("__flagged")})
    n = F.col("__prior_rows")
    return ranked.select(
        "order_id", *(keep or []),
        n.alias("merchant_previous_order_count"),
        F.col("__disputed").cast("long").alias("merchant_previous_dispute_count"),
        F.try_divide(F.col("__disputed").cast("double"), F.when(n > 0, n))
        .alias("merchant_previous_dispute_rate"))


def point_in_time_merchant_history(orders: DataFrame, disputes: DataFrame) -> DataFrame:
    """Merchant history that only counts disputes opened before the purchase.

    For an order row ``cur`` the count is the number of prior rows ``o`` of
    its merchant whose order has a dispute opened strictly before
    ``cur``'s purchase time. With ``f(o)`` the earliest valid opening time
    of ``o``'s disputes, ``o`` counts exactly when an *event* placed at
    ``max((f(o), after all rows at that instant), (right after o))`` lies
    before ``cur`` in the merchant's order. (If the dispute opened at or
    after ``o``'s purchase, ``f(o) < ts(cur)`` already implies that ``o``
    is prior.) Events and rows are merged into one sequence per merchant and
    a running count is taken with :func:`prior_totals`, so the job is a
    handful of shuffles with no per-merchant hot spot.
    """
    ranked = prior_totals(orders.where(F.col("merchant_id").isNotNull()), "merchant_id",
                          time_bucket(), chronological_order(), sums={},
                          count_name="__rank")
    first_open = (disputes.where(F.col("canonical_order_id").isNotNull())
                  .select("canonical_order_id", parse_event_time("dispute_opened_at").alias("__opened"))
                  .where(F.col("__opened").isNotNull())
                  .groupBy("canonical_order_id").agg(F.min("__opened").alias("__first_open")))
    with_open = ranked.join(first_open, ranked["order_id"] == first_open["canonical_order_id"], "left")

    # Sequence key (t, phase, position): rows sit at (ts, 0, rank); an event at
    # (f, 1, 0) or (ts, 0, rank + 0.5), whichever is later.
    rows = with_open.select(
        "merchant_id", "order_id", "__rank", F.col(TS).alias("__t"), F.lit(0).alias("__phase"),
        F.col("__rank").cast("double").alias("__pos"), F.lit(0).alias("__w"),
        F.lit(True).alias("__is_row"))
    late_open = F.col("__first_open") >= F.col(TS)
    events = with_open.where(F.col("__first_open").isNotNull() & F.col(TS).isNotNull()).select(
        "merchant_id", F.lit(None).cast("long").alias("order_id"),
        F.lit(None).cast("long").alias("__rank"),
        F.when(late_open, F.col("__first_open")).otherwise(F.col(TS)).alias("__t"),
        F.when(late_open, F.lit(1)).otherwise(F.lit(0)).alias("__phase"),
        F.when(late_open, F.lit(0.0)).otherwise(F.col("__rank") + 0.5).alias("__pos"),
        F.lit(1).alias("__w"), F.lit(False).alias("__is_row"))
    seq = rows.unionByName(events)
    counted = prior_totals(seq, "merchant_id", time_bucket("__t"),
                           [F.asc_nulls_last("__t"), F.asc("__phase"), F.asc("__pos")],
                           sums={"__known": F.col("__w")}, count_name="__seq_rows")
    n = F.col("__rank")
    known = F.when(F.col("__t").isNotNull(), F.col("__known").cast("long"))
    result = counted.where("__is_row").select(
        "order_id", n.alias("merchant_previous_order_count"),
        known.alias("known_disputed_count"),
        F.try_divide(known.cast("double"), F.when(n > 0, n)).alias("known_dispute_rate"))
    nulls = orders.where(F.col("merchant_id").isNull()).select(
        "order_id", F.lit(None).cast("long").alias("merchant_previous_order_count"),
        F.lit(None).cast("long").alias("known_disputed_count"),
        F.lit(None).cast("double").alias("known_dispute_rate"))
    return result.unionByName(nulls)


def cold_start(merchant_hist: DataFrame) -> DataFrame:
    """Rows whose merchant had no earlier order, over all rows."""
    return merchant_hist.agg(
        F.count_if(F.col("merchant_previous_order_count") == 0).alias("cold_orders"),
        F.count(F.lit(1)).alias("total_rows")).withColumn(
        "cold_share", F.try_divide(F.col("cold_orders").cast("double"), F.col("total_rows")))


def attach_history(labelled: DataFrame, customer: DataFrame, merchant: DataFrame) -> DataFrame:
    """Left-join customer and then merchant history to labelled rows on ``order_id``."""
    c = customer.withColumnRenamed("order_id", "__c_order")
    m = merchant.withColumnRenamed("order_id", "__m_order")
    out = left_join_spread_nulls(labelled, c, "order_id", "__c_order").drop("__c_order")
    return left_join_spread_nulls(out, m, "order_id", "__m_order").drop("__m_order")
