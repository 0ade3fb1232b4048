"""Feature derivation, imputation and categorical encoding.

Fitted statistics (medians, tertile edges, level vocabularies, scaling
moments) are computed by distributed aggregates and kept as small Python
values; applying them is a single projection. :func:`feature_statement`
renders the applied projection as SQL, so it can be saved with a model as
an ``SQLTransformer`` stage and replayed on new data.

Semantics kept on purpose:

- medians and quantiles are exact and linearly interpolated (the median of
  1, 2, 3, 10 is 2.5);
- amount buckets are right-closed: ``low`` if filled ≤ e1, ``medium`` if
  ≤ e2, else ``high``; equal edges leave ``medium`` empty;
- every categorical becomes one boolean per observed level, named
  ``<column>_<level>`` with the level's exact text, plus ``<column>_nan``
  for NULL; a level unseen at fit time gives all-false dummies.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions.columns import is_delayed, purchase_dow, purchase_hour, total_to_value_ratio
from riskloom.functions.quantiles import interpolate, interpolation_ranks, select_ranks

CATEGORICALS = ["payment_type", "authorization_status", "transaction_status",
                "order_status", "order_channel", "derived_delivery_state"]
BUCKET_COLUMN = "amount_bucket"
BUCKET_LEVELS = ["low", "medium", "high"]
CURRENT_NUMERIC = ["payment_value", "payment_total", "payment_installments", "payment_count",
                   "delivery_delay_days", "purchase_to_delivery_days"]
# Ids, label, dispute attributes (known only after the fact) and timestamps.
NON_FEATURES = ["transaction_id", "order_id", "canonical_order_id", "customer_id", "merchant_id",
                "is_disputed", "dispute_id", "dispute_type", "dispute_reason", "dispute_amount",
                "dispute_status"]
# A categorical with more distinct levels than this is rejected rather than
# pulled to the driver.
MAX_LEVELS = 10_000


def fill_missing(col: str, value: float | None) -> Column:
    """``col`` as double with NULL and NaN replaced by ``value``."""
    x = F.col(col).cast("double")
    x = F.when(~F.isnan(x), x)
    return F.coalesce(x, F.lit(value).cast("double")) if value is not None else x


def tertile_edges(df: DataFrame, col: str = "payment_value") -> tuple[float | None, float | None, float | None]:
    """Median of ``col`` and the 1/3 and 2/3 quantiles of the median-filled values.

    In the order of the filled values the medians stand between the lower and the upper
    half of the present ones, so all three are found in one search of these.
    """
    values = df.select(F.lit(0).alias("k"), fill_missing(col, None).alias("v")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        total, n, distinct = values.agg(F.count("k"), F.count("v"), F.approx_count_distinct("v", 0.05)).first()
        if not n:
            return None, None, None
        lower, missing = (n + 1) // 2, total - n

        def present(rank: int) -> int | None:
            """Rank among the present values of a rank among the filled ones; None for a filled-in median."""
            return rank if rank < lower else None if rank < lower + missing else rank - missing

        middle = interpolation_ranks(n, 0.5)
        edges = [interpolation_ranks(total, p) for p in (1 / 3, 2 / 3)]
        wanted = {*middle[:2], *[present(rank) for edge in edges for rank in edge[:2]]} - {None}
        found = {rank: v for (_, rank), v in select_ranks(values.where("v is not null"), {0: sorted(wanted)}, {0: n}, {0: distinct}).items()}
    finally:
        values.unpersist()
    med = interpolate(found[middle[0]], found[middle[1]], middle[2])
    low, high = [interpolate(*[found.get(present(rank), med) for rank in edge[:2]], edge[2]) for edge in edges]
    return med, low, high


def bucket_expr(col: str, med: float | None, e1: float | None, e2: float | None) -> Column:
    x = fill_missing(col, med)
    return (F.when(x <= F.lit(e1), F.lit("low")).when(x <= F.lit(e2), F.lit("medium"))
            .when(x.isNotNull(), F.lit("high")))


def level_vocabulary(df: DataFrame, columns: list[str]) -> dict[str, list[str]]:
    """Observed non-null levels of each categorical, in one distinct pass.

    String levels are sorted by their text; ``amount_bucket`` always has low,
    medium and high, in this order.
    """
    pairs = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v")) for c in columns])))
    levels = pairs.where(F.col("v").isNotNull()).distinct()
    n = levels.count()
    if n > MAX_LEVELS:
        raise ValueError(f"{n} categorical levels exceed the limit of {MAX_LEVELS}")
    vocab: dict[str, list[str]] = {c: [] for c in columns}
    for r in levels.collect():
        vocab[r["c"]].append(r["v"])
    for c in columns:
        if c == BUCKET_COLUMN:
            vocab[c] = BUCKET_LEVELS
        else:
            vocab[c].sort()
    return vocab


def dummy_name(col: str, level: str | None) -> str:
    return f"{col}_nan" if level is None else f"{col}_{level}"


def one_hot_exprs(vocab: dict[str, list[str]]) -> list[tuple[str, Column]]:
    """(dummy name, boolean expression) per level and per NULL indicator."""
    out = []
    for c, levels in vocab.items():
        for lv in levels:
            out.append((dummy_name(c, lv), F.coalesce(F.col(c).cast("string") == F.lit(lv), F.lit(False))))
        out.append((dummy_name(c, None), F.col(c).isNull()))
    return out


def one_hot_columns(vocab: dict[str, list[str]]) -> list[Column]:
    """Dummy columns named ``<column>_<level>``; names may differ only by case."""
    return [e.alias(n) for n, e in one_hot_exprs(vocab)]


def dummy_names(vocab: dict[str, list[str]]) -> list[str]:
    return [dummy_name(c, lv) for c, levels in vocab.items() for lv in [*levels, None]]


def vocabulary_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per (source column, level or NULL) with its dummy name and row count.

    The NULL row of each column and the three buckets are there even if no row has them.
    """
    pairs = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("source_column"), F.col(c).cast("string").alias("level"), F.lit(1).alias("n"))
        for c in columns])))
    fixed = [(c, level, 0) for c in columns for level in [None, *(BUCKET_LEVELS if c == BUCKET_COLUMN else [])]]
    known = df.sparkSession.createDataFrame(fixed, "source_column string, level string, n int")
    name = F.concat("source_column", F.lit("_"), F.coalesce("level", F.lit("nan")))
    return (pairs.unionAll(known).groupBy("source_column", "level").agg(F.sum("n").alias("rows"))
            .select("source_column", "level", name.alias("dummy_column"), "rows"))


@dataclass
class FeatureState:
    """Everything fitted on the labelled table that the feature projection needs."""

    amount_median: float | None = None
    edge_low: float | None = None
    edge_high: float | None = None
    vocabulary: dict[str, list[str]] = field(default_factory=dict)
    medians: dict[str, float | None] = field(default_factory=dict)
    features: list[str] = field(default_factory=list)


def derived_columns(state: FeatureState, present: list[str]) -> list[Column]:
    """Amount bucket, total-to-value ratio, lateness flag and purchase calendar parts.

    A column whose inputs are not all ``present`` is left out.
    """
    bucket = bucket_expr("payment_value", state.amount_median, state.edge_low, state.edge_high)
    derived = [
        (["payment_value"], BUCKET_COLUMN, lambda: bucket),
        (["payment_total", "payment_value"], "total_to_value_ratio",
         lambda: total_to_value_ratio("payment_total", "payment_value")),
        (["delivery_delay_days"], "is_delayed", lambda: is_delayed("delivery_delay_days")),
        (["order_purchase_timestamp"], "purchase_hour", lambda: purchase_hour("order_purchase_timestamp")),
        (["order_purchase_timestamp"], "purchase_dow", lambda: purchase_dow("order_purchase_timestamp")),
    ]
    return [make().alias(name) for inputs, name, make in derived if set(inputs) <= set(present)]


def with_derived(labelled: DataFrame, state: FeatureState) -> DataFrame:
    return labelled.select("*", *derived_columns(state, labelled.columns))


def fit_feature_state(labelled: DataFrame) -> FeatureState:
    """Fit bucket edges and level vocabularies on the labelled table."""
    med, e1, e2 = tertile_edges(labelled) if "payment_value" in labelled.columns else (None, None, None)
    state = FeatureState(amount_median=med, edge_low=e1, edge_high=e2)
    derived = with_derived(labelled, state)
    state.vocabulary = level_vocabulary(derived, encoded_columns(derived))
    return state


def encoded_columns(derived: DataFrame) -> list[str]:
    """The categorical columns that ``derived`` has."""
    return [c for c in [*CATEGORICALS, BUCKET_COLUMN] if c in derived.columns]


def named_dummies(derived: DataFrame) -> DataFrame:
    """``derived`` with ``dummies``, each row's true dummy names, in place of its categorical columns."""
    encoded = encoded_columns(derived)
    names = [F.concat(F.lit(f"{c}_"), F.coalesce(F.col(c).cast("string"), F.lit("nan"))) for c in encoded]
    return derived.select(*[F.col(quote(c)) for c in derived.columns if c not in encoded],
                          (F.array(*names) if names else F.array().cast("array<string>")).alias("dummies"))


def feature_table(labelled: DataFrame, state: FeatureState) -> DataFrame:
    """Labelled rows with derived columns; categoricals replaced by their dummies."""
    derived = with_derived(labelled, state)
    encoded = [c for c in state.vocabulary]
    keep = [F.col(quote(c)) for c in derived.columns if c not in encoded]
    return derived.select(*keep, *one_hot_columns(state.vocabulary))


def model_feature_columns(table: DataFrame) -> list[tuple[str, str]]:
    """(name, 'numeric' | 'boolean') of the feature-table columns a model may use."""
    out = []
    for f in table.schema.fields:
        if f.name in NON_FEATURES:
            continue
        if isinstance(f.dataType, T.BooleanType):
            out.append((f.name, "boolean"))
        elif isinstance(f.dataType, T.NumericType):
            out.append((f.name, "numeric"))
    return out


def input_columns(labelled: DataFrame) -> list[str]:
    """The labelled table's columns that model features are made of, in its order."""
    times = (T.TimestampType, T.TimestampNTZType)
    return [f.name for f in labelled.schema.fields if f.name == "order_purchase_timestamp"
            or f.name not in NON_FEATURES and not isinstance(f.dataType, times)]


def impute(df: DataFrame, medians: dict[str, float | None], passthrough: list[str]) -> DataFrame:
    """Keep ``passthrough`` columns and each feature filled with its median, as double."""
    return df.select(*passthrough, *[fill_missing(c, m).alias(c) for c, m in medians.items()])


def standardization(train: DataFrame, columns: list[str]) -> list[tuple[str, float, float, float]]:
    """(feature, mean, population std, scale) over training rows; scale is 1 for a constant."""
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
    row = train.agg(*aggs).collect()[0]
    out = []
    for i, c in enumerate(columns):
        m, s = row[f"m{i}"], row[f"s{i}"]
        out.append((c, m, s, s if s else 1.0))
    return out


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def sql_literal(v) -> str:
    if v is None:
        return "NULL"
    if isinstance(v, str):
        return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return repr(float(v))


def feature_statement(state: FeatureState, passthrough: list[str] | None = None,
                      prefix: str = "feature_") -> str:
    """SQL over ``__THIS__`` that derives, encodes and imputes the model features.

    Applied to raw labelled rows it yields the ``passthrough`` columns (all
    input and derived columns when None) plus one double column
    ``prefix + i`` for the i-th feature name in ``state.features`` (dummy
    names may differ only by case, so outputs are positional); saved inside
    a model it carries all fitted state with it.
    """
    x = "CAST(payment_value AS DOUBLE)"
    filled = f"COALESCE(CASE WHEN isnan({x}) THEN NULL ELSE {x} END, {sql_literal(state.amount_median)})"
    derived = {
        BUCKET_COLUMN: (f"CASE WHEN {filled} <= {sql_literal(state.edge_low)} THEN 'low' "
                        f"WHEN {filled} <= {sql_literal(state.edge_high)} THEN 'medium' "
                        f"WHEN {filled} IS NOT NULL THEN 'high' END"),
        "total_to_value_ratio": "try_divide(payment_total, CASE WHEN payment_value <> 0 THEN payment_value END)",
        "is_delayed": "CASE WHEN delivery_delay_days > 0 THEN 1 ELSE 0 END",
        "purchase_hour": "hour(order_purchase_timestamp)",
        "purchase_dow": "weekday(order_purchase_timestamp)",
    }
    # A feature that was left out at fitting may lack its input columns.
    inner = ", ".join(["*"] + [f"{expr} AS {quote(name)}" for name, expr in derived.items()
                               if name in state.vocabulary or name in state.features])
    exprs = {}
    for c, levels in state.vocabulary.items():
        for lv in levels:
            exprs[dummy_name(c, lv)] = f"COALESCE(CAST({quote(c)} AS STRING) = {sql_literal(lv)}, false)"
        exprs[dummy_name(c, None)] = f"{quote(c)} IS NULL"
    cols = ["*"] if passthrough is None else [quote(p) for p in passthrough]
    for i, f in enumerate(state.features):
        v = f"CAST({exprs.get(f, quote(f))} AS DOUBLE)"
        if f in exprs:  # dummies are never missing
            cols.append(f"{v} AS {quote(prefix + str(i))}")
            continue
        med = state.medians.get(f)
        cols.append(f"COALESCE(CASE WHEN isnan({v}) THEN NULL ELSE {v} END, {sql_literal(med)}) "
                    f"AS {quote(prefix + str(i))}")
    return f"SELECT {', '.join(cols)} FROM (SELECT {inner} FROM __THIS__)"
