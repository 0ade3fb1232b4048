"""Reading the three raw feeds with declared column types.

The feeds arrive as the source systems export them: nothing is
deduplicated or validated. Reading binds columns by name and casts each
known column to its declared type, so a file that carries the columns in
another order, as strings, or with extra columns still loads the same way.
A NaN amount is turned into SQL NULL at ingestion: in Spark NaN is a value
that compares greater than every number and poisons averages, while the
feeds use it to mean "missing".
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.sources.csv_records import read_csv_text

PAYMENTS = "payments"
ORDERS = "shop_orders"
DISPUTES = "disputes"

# Declared types of the columns each feed is known to carry, in feed order.
PAYMENT_COLUMNS: list[tuple[str, T.DataType]] = [
    ("transaction_id", T.StringType()),
    ("canonical_order_id", T.LongType()),
    ("payment_value", T.DoubleType()),
    ("payment_type", T.StringType()),
    ("payment_installments", T.LongType()),
    ("authorization_status", T.StringType()),
    ("transaction_status", T.StringType()),
    ("paid_at", T.TimestampNTZType()),
    ("ingested_at", T.TimestampNTZType()),
]

ORDER_COLUMNS: list[tuple[str, T.DataType]] = [
    ("order_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("merchant_id", T.LongType()),
    ("order_status", T.StringType()),
    ("order_channel", T.StringType()),
    ("order_purchase_timestamp", T.TimestampNTZType()),
    ("order_approved_at", T.TimestampNTZType()),
    ("order_delivered_carrier_date", T.TimestampNTZType()),
    ("order_delivered_customer_date", T.TimestampNTZType()),
    ("order_estimated_delivery_date", T.TimestampNTZType()),
    ("delivery_delay_days", T.DoubleType()),
    ("purchase_to_delivery_days", T.DoubleType()),
    ("derived_delivery_state", T.StringType()),
    ("payment_total", T.DoubleType()),
    ("payment_count", T.LongType()),
]

DISPUTE_COLUMNS: list[tuple[str, T.DataType]] = [
    ("dispute_id", T.StringType()),
    ("transaction_id", T.StringType()),
    ("canonical_order_id", T.LongType()),
    ("dispute_type", T.StringType()),
    ("dispute_reason", T.StringType()),
    ("dispute_status", T.StringType()),
    ("dispute_amount", T.DoubleType()),
    ("dispute_opened_at", T.StringType()),
    ("claim_text", T.StringType()),
]

DECLARED: dict[str, list[tuple[str, T.DataType]]] = {
    PAYMENTS: PAYMENT_COLUMNS,
    ORDERS: ORDER_COLUMNS,
    DISPUTES: DISPUTE_COLUMNS,
}

# Floating columns in which NaN means "missing".
NAN_IS_MISSING = {"payment_value", "delivery_delay_days", "purchase_to_delivery_days",
                  "payment_total", "dispute_amount"}


# Text is read as this type on its way to bigint.
WHOLE = "decimal(38,6)"


@dataclass(frozen=True)
class RawTables:
    """The three raw feeds, typed and NaN-normalised but otherwise as landed."""

    payments: DataFrame
    orders: DataFrame
    disputes: DataFrame


def _typed(col_name: str, source_type: T.DataType, target: T.DataType, strict: bool = False) -> Column:
    c = F.col(col_name)
    if source_type == target:
        out = c
    elif strict:
        # ANSI casts fail the job on an unreadable value instead of giving NULL.
        out = c.cast(WHOLE).cast(target) if isinstance(target, T.LongType) else c.cast(target)
    elif isinstance(target, T.LongType) and isinstance(source_type, T.StringType):
        # "3.0" cast straight to bigint is NULL; a decimal keeps every digit of a long id.
        out = c.try_cast(WHOLE).try_cast("bigint")
    else:
        out = c.try_cast(target)
    if col_name in NAN_IS_MISSING:
        out = F.nanvl(out, F.lit(None).cast("double"))
    return out.alias(col_name)


def conform(df: DataFrame, table: str, strict: bool = False) -> DataFrame:
    """Cast the known columns of ``table`` to their declared types, by name.

    Known columns come first in declared order; unknown columns follow
    unchanged. Absent known columns are skipped, so partial extracts load.
    Unreadable values become NULL, or fail the job when ``strict``.
    """
    declared = DECLARED[table]
    present = {f.name: f.dataType for f in df.schema.fields}
    cols = [_typed(name, present[name], dtype, strict) for name, dtype in declared if name in present]
    known = {name for name, _ in declared}
    cols += [F.col(f.name) for f in df.schema.fields if f.name not in known]
    return df.select(*cols)


def table_path(base_dir: str, table: str, fmt: str = "parquet") -> str:
    return f"{base_dir.rstrip('/')}/{table}.{fmt}"


def read_table(spark: SparkSession, base_dir: str, table: str, fmt: str = "parquet", strict: bool = False) -> DataFrame:
    """Read one raw feed from ``base_dir`` and conform its types.

    ``fmt`` is ``parquet`` (the default) or ``csv``. CSV is read as text, with
    line breaks in quotes, and cast by column name. ``strict`` makes an
    unreadable number or time fail the job rather than load as NULL.
    """
    path = table_path(base_dir, table, fmt)
    if fmt == "parquet":
        raw = spark.read.parquet(path)
    elif fmt == "csv":
        raw = read_csv_text(spark, path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    return conform(raw, table, strict)


def read_raw_tables(spark: SparkSession, base_dir: str, fmt: str = "parquet") -> RawTables:
    """Read payments, shop_orders and disputes from one folder."""
    return RawTables(*(read_table(spark, base_dir, table, fmt) for table in (PAYMENTS, ORDERS, DISPUTES)))


def payments_columns(payments: DataFrame) -> list[str]:
    return [c for c, _ in PAYMENT_COLUMNS if c in payments.columns]


def order_columns(orders: DataFrame) -> list[str]:
    return [c for c, _ in ORDER_COLUMNS if c in orders.columns]
