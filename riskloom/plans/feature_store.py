"""The feature table that model training reads, as a stored job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import features, labels
from riskloom.plans.common import load, source_name, store_report, work_path
from riskloom.plans.modelling import BUCKETED_SQL
from riskloom.sources.stages import read_stage, write_stage

_ENCODED = [*features.CATEGORICALS, features.BUCKET_COLUMN]
_DUMMIES_SQL = ", ".join(f"'{c}_' || coalesce({c}, 'nan')" for c in _ENCODED)

FEATURE_TABLE_SQL = f"""
SELECT * EXCLUDE ({", ".join(_ENCODED)}, filled), payment_total / nullif(payment_value, 0) AS total_to_value_ratio,
       CAST(CASE WHEN delivery_delay_days > 0 AND NOT isnan(delivery_delay_days) THEN 1 ELSE 0 END AS INTEGER) AS is_delayed,
       CAST(hour(order_purchase_timestamp) AS INTEGER) AS purchase_hour,
       CAST(isodow(order_purchase_timestamp) - 1 AS INTEGER) AS purchase_dow, [{_DUMMIES_SQL}] AS dummies
FROM ({BUCKETED_SQL})"""


def build_feature_table(spark: SparkSession, base_dir: str, out_path: str, labelled_path: str) -> tuple[DataFrame, DataFrame]:
    """Write the labelled table to ``labelled_path`` and the encoded feature table to ``out_path``.

    Both replace earlier versions. Columns that the feeds carry beyond the
    declared ones are kept, and derived or encoded columns whose source is
    absent are left out. Levels may differ only by case, so read the table with
    ``spark.sql.caseSensitive`` on. Returns the rows with the names of their
    true dummies, and a report of the written table's rows and columns.
    """
    raw = load(spark, base_dir)
    write_stage(labels.label_payments(raw.payments, raw.orders, raw.disputes, extras=True), labelled_path)
    labelled = read_stage(spark, labelled_path)
    state = features.fit_feature_state(labelled)
    exact = spark.newSession()
    exact.conf.set("spark.sql.caseSensitive", "true")
    write_stage(features.feature_table(read_stage(exact, labelled_path), state), out_path)
    written = read_stage(exact, out_path)
    report = spark.createDataFrame([(written.count(), len(written.columns))], "rows bigint, columns int")
    return features.named_dummies(features.with_derived(labelled, state)), report


def feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled rows with derived features and the names of their true dummies."""
    name = source_name(base_dir)
    rows, report = build_feature_table(spark, base_dir, work_path(spark, "feature_table", name),
                                       work_path(spark, "feature_input", name))
    store_report(report, base_dir, "feature_table", "shape")
    return rows
