"""Feature, split and model jobs over a raw folder.

Model inputs are written once to the shared folder and read back, which
cuts the lineage of the joins before the many passes that fitting,
ranking and scoring make, and lets a lost executor recover from files
instead of recomputing the joins.
"""

from __future__ import annotations

import hashlib
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.quantiles import exact_medians
from riskloom.operators import bootstrap, decisions, features, forest, history, metrics, models, split
from riskloom.plans.common import load, report_path, store_report, work_path
from riskloom.plans.labelling import CLEAN_PAYMENTS_SQL, LABELLED_PAYMENTS_SQL, labelled_table
from riskloom.sources.stages import checkpoint, read_audit_trail, read_stage, remove_stage, write_audit_trail, write_stage
from riskloom.sources.tables import DISPUTES, ORDERS, PAYMENTS, table_path

WEIGHT = "__weight"
LABEL = "is_disputed"
KEYS = ["transaction_id", "dispute_id"]


def _new_stage(spark: SparkSession, name: str) -> str:
    """A folder below the shared folder that no other job uses, even one running beside this."""
    return work_path(spark, "stages", f"{name}-{uuid.uuid4().hex}")


def _materialise(spark: SparkSession, df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``df`` to ``path`` or a folder of its own and read it back."""
    path = path or _new_stage(spark, name)
    write_stage(df, path)
    return read_stage(spark, path)


# ---------------------------------------------------------------- payments


def median_imputed_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    p = load(spark, base_dir).payments
    med = exact_medians(p, ["payment_value", "payment_installments"])
    return p.select("transaction_id",
                    features.fill_missing("payment_value", med["payment_value"]).alias("payment_value_filled"),
                    features.fill_missing("payment_installments", med["payment_installments"])
                    .alias("payment_installments_filled"))


def amount_tertile_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    p = load(spark, base_dir).payments
    med, e1, e2 = features.tertile_edges(p)
    return p.select("transaction_id", "payment_value",
                    features.bucket_expr("payment_value", med, e1, e2).alias("amount_bucket"),
                    F.lit(e1).cast("double").alias("edge_low"), F.lit(e2).cast("double").alias("edge_high"))


def approximate_amount_tertiles(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    p = load(spark, base_dir).payments
    med = exact_medians(p, ["payment_value"])["payment_value"]
    q = F.percentile_approx(features.fill_missing("payment_value", med), [1 / 3, 2 / 3], accuracy)
    return p.agg(q.alias("q")).select(F.col("q")[0].alias("edge_low"), F.col("q")[1].alias("edge_high"))


# ---------------------------------------------------------------- features


@dataclass
class Prepared:
    """Materialised labelled rows with split membership and fitted feature state."""

    rows: DataFrame
    state: features.FeatureState
    path: str


def _prepared(spark: SparkSession, table: DataFrame, fit_state) -> Prepared:
    """Write ``table`` once, fit its state, then mark its test rows and weigh its classes."""
    path = work_path(spark, "stages", uuid.uuid4().hex)
    write_stage(table, path)
    table = read_stage(spark, path)
    state = fit_state(table)
    split_path = _new_stage(spark, "split")
    rows = _materialise(spark, split.stratified_split(table), "split", split_path)
    rows = rows.withColumn(WEIGHT, split.weight_column(split.balanced_weights(rows)))
    remove_stage(spark, path)
    return Prepared(rows, state, split_path)


def prepare(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> Prepared:
    """Labelled rows with ``is_test`` and class weights, plus bucket edges and vocabularies.

    Only the keys and the columns that features are made of are joined and written.
    With ``columns`` these are the given ones, and only the vocabularies of the
    categorical ones are fitted.
    """
    labelled = labelled_table(spark, base_dir)
    if columns is None:
        return _prepared(spark, labelled.select(*KEYS, LABEL, *features.input_columns(labelled)), features.fit_feature_state)
    return _prepared(spark, labelled.select(*KEYS, LABEL, *columns), _vocabulary_state)


def _vocabulary_state(table: DataFrame) -> features.FeatureState:
    encoded = features.encoded_columns(table)
    return features.FeatureState(vocabulary=features.level_vocabulary(table, encoded) if encoded else {})


def _split_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """The labelled rows' keys and labels: all that a split needs, joined once."""
    return checkpoint(labelled_table(spark, base_dir).select(*KEYS, LABEL))


def one_hot_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    labelled = labelled_table(spark, base_dir)
    med, e1, e2 = features.tertile_edges(labelled)
    state = features.FeatureState(amount_median=med, edge_low=e1, edge_high=e2)
    return features.vocabulary_counts(features.with_derived(labelled, state),
                                      features.CATEGORICALS + [features.BUCKET_COLUMN])


def _model_features(spark: SparkSession, base_dir: str) -> list[tuple[str, str]]:
    labelled = labelled_table(spark, base_dir)
    state = features.fit_feature_state(labelled)
    table = features.feature_table(labelled, state)
    return [(n, t) for n, t in features.model_feature_columns(table)]


def model_feature_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.createDataFrame(_model_features(spark, base_dir), "feature string, feature_type string")


def _current_dummies(vocab: dict[str, list[str]]) -> list[str]:
    return features.dummy_names({c: vocab[c] for c in features.CATEGORICALS})


def feature_sets(vocab: dict[str, list[str]]) -> dict[str, list[str]]:
    """Columns of the six comparison models, A to F."""
    a = features.CURRENT_NUMERIC + _current_dummies(vocab)
    b = list(history.CUSTOMER_FEATURES)
    d = list(history.MERCHANT_FEATURES)
    return {"A": a, "B": b, "C": a + b, "D": d, "E": a + b + d, "F": a + b + d}


def comparison_feature_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    labelled = labelled_table(spark, base_dir)
    vocab = features.level_vocabulary(labelled, features.CATEGORICALS)
    rows = [(m, f) for m, cols in feature_sets(vocab).items() for f in cols]
    return spark.createDataFrame(rows, "model string, feature string")


# ---------------------------------------------------------------- splits


def stratified_split_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    marked = split.stratified_split(_split_keys(spark, base_dir))
    return split.split_counts(marked).select(F.col(LABEL).cast("int").alias(LABEL), "rows", "test_rows",
                                             "train_rows")


def order_grouped_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return split.order_grouped_split(labelled_table(spark, base_dir))


def balanced_class_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    marked = split.stratified_split(_split_keys(spark, base_dir))
    counts = marked.where(F.col("is_test") == 0).groupBy(LABEL).agg(F.count(F.lit(1)).alias("train_rows"))
    # Two rows, one per class: the total over them is a window over a tiny frame.
    total = F.sum("train_rows").over(Window.partitionBy())
    return counts.select(F.col(LABEL).cast("int").alias(LABEL), "train_rows",
                         (total / (2.0 * F.col("train_rows"))).alias("weight"))


def training_standardization(spark: SparkSession, base_dir: str) -> DataFrame:
    prep = prepare(spark, base_dir, features.CURRENT_NUMERIC)
    med = exact_medians(prep.rows, features.CURRENT_NUMERIC)
    filled = features.impute(prep.rows, med, [*KEYS, LABEL, "is_test", WEIGHT])
    stats = features.standardization(filled.where(F.col("is_test") == 0), features.CURRENT_NUMERIC)
    return spark.createDataFrame(stats, "feature string, mean double, std double, scale double")


# ---------------------------------------------------------------- models


def positional(names: list[str]) -> list[str]:
    """Column names f0, f1, ... for features whose names may differ only by case."""
    return [f"f{i}" for i in range(len(names))]


def feature_frame(rows: DataFrame, exprs: list[tuple[str, F.Column]], keep: list[str]
                  ) -> tuple[DataFrame, list[str], list[str]]:
    """``keep`` columns plus each feature expression as a positional double column."""
    names = [n for n, _ in exprs]
    cols = positional(names)
    out = rows.select(*keep, *[e.cast("double").alias(c) for (_, e), c in zip(exprs, cols)])
    return out, names, cols


def _imputed(frame: DataFrame, cols: list[str], keep: list[str]) -> tuple[DataFrame, dict]:
    # A column that cannot be null, such as a dummy, needs no median.
    found = exact_medians(frame, [c for c in cols if frame.schema[c].nullable])
    med = {c: found.get(c, 0.0) for c in cols}
    return frame.select(*keep, *[features.fill_missing(c, med[c]).alias(c) if c in found else F.col(c) for c in cols]), med


def _current_exprs(vocab: dict[str, list[str]]) -> list[tuple[str, F.Column]]:
    numeric = [(c, F.col(c)) for c in features.CURRENT_NUMERIC]
    return numeric + features.one_hot_exprs({c: vocab[c] for c in features.CATEGORICALS})


SPLIT_KEEP = [*KEYS, LABEL, "is_test", WEIGHT]


def _fit_scores(train: DataFrame, test: DataFrame, columns: list[str], learner,
                keep: list[str]) -> tuple[PipelineModel, DataFrame]:
    model = models.fit_pipeline(train, None, columns, learner)
    return model, models.score(model, test, keep)


def logistic_coefficients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Balanced L2 logistic fit on the six unscaled numeric features; coefficients and intercept."""
    prep = prepare(spark, base_dir, features.CURRENT_NUMERIC)
    filled, _ = _imputed(prep.rows, features.CURRENT_NUMERIC, SPLIT_KEEP)
    train = filled.where(F.col("is_test") == 0)
    n_train = train.count()
    model = models.fit_pipeline(train, None, features.CURRENT_NUMERIC,
                                models.logistic(WEIGHT, LABEL, n_train))
    return models.coefficient_frame(spark, models.coefficients(model, features.CURRENT_NUMERIC))


def _standardised(df: DataFrame, stats: list[tuple[str, float, float, float]], keep: list[str]) -> DataFrame:
    return df.select(*keep, *[((F.col(c) - F.lit(m)) / F.lit(s)).alias(c) for c, m, _, s in stats])


def _scaled_logistic(filled: DataFrame, columns: list[str], max_iter: int = 2000,
                     tol: float = 1e-6) -> DataFrame:
    """Standardise by training mean and population std, fit, score the test rows."""
    train = filled.where(F.col("is_test") == 0)
    stats = features.standardization(train, columns)
    scaled = _standardised(filled, stats, SPLIT_KEEP)
    n_train = train.count()
    _, scores = _fit_scores(scaled.where(F.col("is_test") == 0), scaled.where(F.col("is_test") == 1),
                            columns, models.logistic(WEIGHT, LABEL, n_train, max_iter=max_iter, tol=tol),
                            [*KEYS, LABEL])
    return scores


def scaled_logistic_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out scores of the standardised balanced logistic model on current features (A)."""
    prep = prepare(spark, base_dir, features.CURRENT_NUMERIC + features.CATEGORICALS)
    frame, _, cols = feature_frame(prep.rows, _current_exprs(prep.state.vocabulary), SPLIT_KEEP)
    filled, _ = _imputed(frame, cols, SPLIT_KEEP)
    return _scaled_logistic(filled, cols).select(*KEYS, "risk_score", F.col(LABEL).cast("int"))


def prepare_enriched(spark: SparkSession, base_dir: str) -> Prepared:
    """History-enriched labelled rows with their own split, weights and vocabularies."""
    raw = load(spark, base_dir)
    labelled = labelled_table(spark, base_dir)
    enriched = history.attach_history(labelled, history.customer_history(raw.orders, raw.payments),
                                      history.merchant_history(raw.orders, raw.disputes))
    enriched = enriched.select(*KEYS, LABEL, *features.CURRENT_NUMERIC, *features.CATEGORICALS,
                               *history.CUSTOMER_FEATURES, *history.MERCHANT_FEATURES)
    return _prepared(spark, enriched, _vocabulary_state)


def _set_exprs(vocab: dict[str, list[str]], name: str) -> list[tuple[str, F.Column]]:
    current = _current_exprs(vocab)
    cust = [(c, F.col(c)) for c in history.CUSTOMER_FEATURES]
    merch = [(c, F.col(c)) for c in history.MERCHANT_FEATURES]
    return {"A": current, "B": cust, "C": current + cust, "D": merch,
            "E": current + cust + merch, "F": current + cust + merch}[name]


def _forest_scores(filled: DataFrame, columns: list[str], trees: int) -> DataFrame:
    fitted = forest.fit_forest(filled.where(F.col("is_test") == 0), columns, LABEL, split.balanced_weights(filled),
                               lambda packed: _materialise(filled.sparkSession, packed, "forest_rows"), trees=trees)
    return forest.forest_scores(fitted, filled.where(F.col("is_test") == 1), [*KEYS, LABEL])


def _enriched_forest_scores(spark: SparkSession, base_dir: str, trees: int) -> DataFrame:
    prep = prepare_enriched(spark, base_dir)
    frame, _, cols = feature_frame(prep.rows, _set_exprs(prep.state.vocabulary, "F"), SPLIT_KEEP)
    filled, med = _imputed(frame, cols, SPLIT_KEEP)
    # The forest reads the features several times: encode and fill them once.
    return _forest_scores(_materialise(spark, filled, "forest_input"), [c for c in cols if med[c] is not None], trees)


def random_forest_scores(spark: SparkSession, base_dir: str, trees: int = 300) -> DataFrame:
    """Held-out scores of the balanced random forest on current and history features (F)."""
    return _enriched_forest_scores(spark, base_dir, trees).select(*KEYS, "risk_score", F.col(LABEL).cast("int"))


def compare_models(spark: SparkSession, base_dir: str, trees: int = 300, replicates: int = 1000,
                   parallelism: int = 6) -> tuple[DataFrame, DataFrame]:
    """Six models on one shared split: (model, n_features, roc_auc) and the forest's bootstrap."""
    prep = prepare_enriched(spark, base_dir)
    everything = _set_exprs(prep.state.vocabulary, "E")
    frame, names, cols = feature_frame(prep.rows, everything, SPLIT_KEEP)
    filled, med = _imputed(frame, cols, SPLIT_KEEP)
    filled = _materialise(spark, filled, "comparison_input")
    position = dict(zip(names, cols))

    def fit(model_name: str) -> tuple[str, int, float | None, DataFrame]:
        wanted = [n for n, _ in _set_exprs(prep.state.vocabulary, model_name)]
        use = [position[n] for n in wanted if med.get(position[n]) is not None]
        scores = _forest_scores(filled, use, trees) if model_name == "F" else _scaled_logistic(filled, use)
        scores = _materialise(spark, scores, f"comparison_scores_{model_name}")
        auc = metrics.roc_auc(scores, "risk_score", LABEL).collect()[0]["roc_auc"]
        return model_name, len(wanted), auc, scores

    # The six fits are independent; like MLlib's own model tuning, run them
    # from parallel threads so their many small iteration jobs overlap.
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        fitted = list(pool.map(fit, ["A", "B", "C", "D", "E", "F"]))
    results = [(m, n, auc) for m, n, auc, _ in fitted]
    forest_scores = fitted[-1][3]
    table = spark.createDataFrame(results, "model string, n_features int, roc_auc double")
    interval = bootstrap.bootstrap_auc(forest_scores, "risk_score", LABEL, replicates=replicates)
    return table, interval


def model_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC-AUC of the six models; the bootstrap interval of the forest's is stored beside them."""
    table, interval = compare_models(spark, base_dir)
    store_report(interval, base_dir, "model_comparison", "forest_interval")
    return table


# ---------------------------------------------------------------- main risk model


@dataclass
class RiskModelRun:
    """One training run of the main risk model: its model and where its tables are."""

    model: PipelineModel
    feature_names: list[str]
    coefficients: list[tuple[str, float]]
    cutoff: float | None
    audit_path: str
    model_path: str
    scores_path: str
    rows_path: str
    spark: SparkSession

    @property
    def decisions(self) -> DataFrame:
        """Test rows: keys, risk_score, actual_disputed and decision."""
        return read_audit_trail(self.spark, self.audit_path, [*KEYS, "risk_score", "actual_disputed", "decision"])

    @property
    def imputed_test(self) -> DataFrame:
        """Test rows: keys, label and positional imputed features."""
        return read_stage(self.spark, self.scores_path).drop("risk_score")

    @property
    def raw_test(self) -> DataFrame:
        """Test rows as labelled, the model's raw input."""
        return read_stage(self.spark, self.rows_path).where(F.col("is_test") == 1).drop("is_test")


def train_risk_model(spark: SparkSession, base_dir: str, model_path: str, audit_path: str) -> RiskModelRun:
    """Fit the class-balanced logistic model, decide on held-out rows, save model and audit trail.

    Features are every numeric or boolean feature-table column except ids,
    the label, dispute attributes and timestamps, each filled with its
    median over all labelled rows. The saved model starts with an
    ``SQLTransformer`` holding bucket edges, vocabularies and medians, so it
    scores raw labelled rows.
    """
    with models.compiled_features(spark):
        return _fit_risk_model(spark, prepare(spark, base_dir), model_path, audit_path)


def _fit_risk_model(spark: SparkSession, prep: Prepared, model_path: str, audit_path: str) -> RiskModelRun:
    table = features.feature_table(prep.rows, prep.state)
    all_names = table.columns
    kinds = {n: kind for n, kind in features.model_feature_columns(table) if n not in ("is_test", WEIGHT)}
    index = {n: f"c{i}" for i, n in enumerate(all_names)}
    found = exact_medians(table.toDF(*index.values()), [index[n] for n, kind in kinds.items() if kind == "numeric"])
    medians = {n: found.get(index[n], 0.0) for n in kinds}  # dummies are never missing
    names = [n for n in kinds if medians[n] is not None]
    prep.state.medians = {n: medians[n] for n in names}
    prep.state.features = names
    statement = features.feature_statement(prep.state, None, prefix="feature_")
    cols = [f"feature_{i}" for i in range(len(names))]
    train = prep.rows.where(F.col("is_test") == 0)
    n_train = train.count()
    model = models.fit_pipeline(train, statement, cols, models.logistic(WEIGHT, LABEL, n_train, tol=1e-8))
    model.write().overwrite().save(model_path)

    test = prep.rows.where(F.col("is_test") == 1)
    transformed = model.transform(test)
    scored = transformed.select(*KEYS, F.col(LABEL).alias("actual_disputed"), *cols,
                                models.risk_score(transformed).alias("risk_score"))
    scores_path = _new_stage(spark, "risk_test_scores")
    scored = _materialise(spark, scored, "risk_test_scores", scores_path)
    cutoff = decisions.risk_cutoff(scored)
    decided = decisions.decide(scored, cutoff)
    feature_map = F.map_from_arrays(F.array(*[F.lit(n) for n in names]), F.array(*[F.col(c) for c in cols]))
    write_audit_trail(decided, audit_path,
                      columns=[*KEYS, feature_map.alias("features"), "risk_score", "actual_disputed", "decision"])
    return RiskModelRun(model, names, models.coefficients(model, names), cutoff, audit_path, model_path, scores_path,
                        prep.path, spark)


_RUN = ("inputs string, names array<string>, coefficients array<struct<name: string, value: double>>, cutoff double, "
        "audit_path string, model_path string, scores_path string, rows_path string")


def _input_version(spark: SparkSession, base_dir: str) -> str:
    """A digest of the names, sizes and times of the feeds' files."""
    files = []
    for table in (PAYMENTS, ORDERS, DISPUTES):
        for name in spark.read.parquet(table_path(base_dir, table)).inputFiles():
            path = spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(name))
            status = path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path)
            files.append((name, status.getLen(), status.getModificationTime()))
    return hashlib.sha256(repr(sorted(files)).encode()).hexdigest()


def _train(spark: SparkSession, base_dir: str) -> RiskModelRun:
    """A new training run, stored with what it was trained on."""
    inputs, name = _input_version(spark, base_dir), uuid.uuid4().hex
    run = train_risk_model(spark, base_dir, work_path(spark, "models", "risk_model", name),
                           work_path(spark, "decision_audit_trail", name))
    entry = (inputs, run.feature_names, run.coefficients, run.cutoff, run.audit_path, run.model_path, run.scores_path, run.rows_path)
    write_stage(spark.createDataFrame([entry], _RUN), report_path(spark, base_dir, "risk_model_training", "run"))
    return run


def _run(spark: SparkSession, base_dir: str) -> RiskModelRun:
    """The stored run that was trained on the folder's present files; a new one if there is none."""
    try:
        stored = read_stage(spark, report_path(spark, base_dir, "risk_model_training", "run")).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = None
    if stored is None or stored.inputs != _input_version(spark, base_dir):
        return _train(spark, base_dir)
    return RiskModelRun(PipelineModel.load(stored.model_path), stored.names, [tuple(pair) for pair in stored.coefficients],
                        stored.cutoff, stored.audit_path, stored.model_path, stored.scores_path, stored.rows_path, spark)


def risk_model_training(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decisions on the held-out rows; the model's reports are stored beside them."""
    run = _train(spark, base_dir)
    for name, report in risk_model_report(run, spark).items():
        store_report(report, base_dir, "risk_model_training", name)
    return run.decisions


def risk_model_report(run: RiskModelRun, spark: SparkSession) -> dict[str, DataFrame]:
    """Confusion matrix, classification report, ROC-AUC and top coefficients of a run."""
    pred = run.decisions.select(F.col("actual_disputed").alias("actual"),
                                metrics.predict_labels(run.decisions).alias("predicted"))
    confusion = metrics.confusion_matrix(pred)
    return {"confusion_matrix": confusion,
            "classification_report": metrics.classification_report(confusion),
            "roc_auc": metrics.roc_auc(run.decisions, "risk_score", "actual_disputed"),
            "top_coefficients": models.top_coefficients(models.coefficient_frame(spark, run.coefficients))}


def top_coefficients(spark: SparkSession, base_dir: str) -> DataFrame:
    run = _run(spark, base_dir)
    return models.top_coefficients(models.coefficient_frame(spark, run.coefficients))


def saved_model_rescoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reload the saved model, rescore the held-out rows and set them beside the stored scores.

    One row per (payment, dispute, score): rows rescored, rows stored with
    the same score, and the largest absolute score difference.
    """
    run = _run(spark, base_dir)
    loaded = PipelineModel.load(run.model_path)
    rescored = models.score(loaded, run.raw_test, KEYS)
    a = rescored.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("rows"),
                                    F.min("risk_score").alias("low"), F.max("risk_score").alias("high"))
    b = run.decisions.groupBy(*[F.col(k).alias(f"s_{k}") for k in KEYS]).agg(
        F.count(F.lit(1)).alias("stored_rows"), F.min("risk_score").alias("s_low"),
        F.max("risk_score").alias("s_high"))
    cond = [a[k].eqNullSafe(b[f"s_{k}"]) for k in KEYS]
    joined = a.join(b, cond, "full")
    return joined.select(
        F.coalesce(*[F.col(k) for k in ["transaction_id", "s_transaction_id"]]).alias("transaction_id"),
        F.coalesce(*[F.col(k) for k in ["dispute_id", "s_dispute_id"]]).alias("dispute_id"),
        F.coalesce("rows", F.lit(0)).alias("rescored_rows"),
        F.coalesce("stored_rows", F.lit(0)).alias("stored_rows"),
        F.greatest(F.abs(F.col("low") - F.col("s_low")), F.abs(F.col("high") - F.col("s_high")))
        .alias("max_abs_difference"))


def case_contributing_factors(spark: SparkSession, base_dir: str) -> DataFrame:
    run = _run(spark, base_dir)
    cols = [f"feature_{i}" for i in range(len(run.feature_names))]
    return models.contributions(run.imputed_test, run.coefficients, cols, KEYS)


# ---------------------------------------------------------------- the same results in DuckDB SQL

_CLEAN = CLEAN_PAYMENTS_SQL

MEDIAN_IMPUTED_PAYMENTS_SQL = f"""
WITH p AS ({_CLEAN}),
m AS (SELECT quantile_cont(payment_value, 0.5) AS mv, quantile_cont(payment_installments, 0.5) AS mi FROM p)
SELECT transaction_id, coalesce(payment_value, mv) AS payment_value_filled,
       coalesce(CAST(payment_installments AS DOUBLE), mi) AS payment_installments_filled
FROM p, m"""

AMOUNT_TERTILE_BUCKETS_SQL = f"""
WITH p AS ({_CLEAN}),
m AS (SELECT quantile_cont(payment_value, 0.5) AS mv FROM p),
f AS (SELECT p.*, coalesce(payment_value, mv) AS filled FROM p, m),
e AS (SELECT quantile_cont(filled, 1 / 3) AS e1, quantile_cont(filled, 2 / 3) AS e2 FROM f)
SELECT transaction_id, payment_value,
       CASE WHEN filled <= e1 THEN 'low' WHEN filled <= e2 THEN 'medium' WHEN filled IS NOT NULL THEN 'high' END
         AS amount_bucket, e1 AS edge_low, e2 AS edge_high
FROM f, e"""

BUCKETED_SQL = f"""
WITH l AS ({LABELLED_PAYMENTS_SQL}),
m AS (SELECT quantile_cont(payment_value, 0.5) AS mv FROM l),
f AS (SELECT l.*, coalesce(payment_value, mv) AS filled FROM l, m),
e AS (SELECT quantile_cont(filled, 1 / 3) AS e1, quantile_cont(filled, 2 / 3) AS e2 FROM f)
SELECT f.*, CASE WHEN filled <= e1 THEN 'low' WHEN filled <= e2 THEN 'medium'
                 WHEN filled IS NOT NULL THEN 'high' END AS amount_bucket
FROM f, e"""

ONE_HOT_VOCABULARY_SQL = f"""
WITH b AS ({BUCKETED_SQL}),
u AS (""" + " UNION ALL ".join(
    f"SELECT '{c}' AS source_column, CAST({c} AS VARCHAR) AS level FROM b"
    for c in features.CATEGORICALS + [features.BUCKET_COLUMN]) + """),
k AS (SELECT source_column, level, 0 AS n FROM (VALUES """ + ", ".join(
    f"('{c}', {level})" for c in features.CATEGORICALS + [features.BUCKET_COLUMN]
    for level in ["NULL", *(["'low'", "'medium'", "'high'"] if c == features.BUCKET_COLUMN else [])]) + """) v(source_column, level))
SELECT source_column, level, source_column || '_' || coalesce(level, 'nan') AS dummy_column, CAST(sum(n) AS BIGINT) AS rows
FROM (SELECT source_column, level, 1 AS n FROM u UNION ALL SELECT * FROM k) GROUP BY source_column, level"""

_NUMERIC_MODEL_FEATURES = ["payment_value", "payment_installments", "delivery_delay_days",
                           "purchase_to_delivery_days", "payment_total", "payment_count",
                           "total_to_value_ratio", "is_delayed", "purchase_hour", "purchase_dow"]

MODEL_FEATURE_COLUMNS_SQL = (
    " UNION ALL ".join(f"SELECT '{c}' AS feature, 'numeric' AS feature_type" for c in _NUMERIC_MODEL_FEATURES)
    + f" UNION ALL SELECT dummy_column, 'boolean' FROM ({ONE_HOT_VOCABULARY_SQL})")

_CURRENT_DUMMIES_SQL = f"""
SELECT dummy_column FROM ({ONE_HOT_VOCABULARY_SQL}) WHERE source_column <> 'amount_bucket'"""


def _set_sql(model: str, parts: list[str]) -> str:
    sel = []
    for part in parts:
        if part == "A":
            sel += [f"SELECT '{model}' AS model, '{c}' AS feature" for c in features.CURRENT_NUMERIC]
            sel.append(f"SELECT '{model}', dummy_column FROM ({_CURRENT_DUMMIES_SQL})")
        elif part == "B":
            sel += [f"SELECT '{model}', '{c}'" for c in history.CUSTOMER_FEATURES]
        else:
            sel += [f"SELECT '{model}', '{c}'" for c in history.MERCHANT_FEATURES]
    return " UNION ALL ".join(sel)


COMPARISON_FEATURE_SETS_SQL = " UNION ALL ".join(
    _set_sql(m, p) for m, p in [("A", ["A"]), ("B", ["B"]), ("C", ["A", "B"]), ("D", ["D"]),
                                ("E", ["A", "B", "D"]), ("F", ["A", "B", "D"])])

_QUOTAS_SQL = f"""
WITH l AS ({LABELLED_PAYMENTS_SQL}),
k AS (SELECT is_disputed, count(*) AS nc FROM l GROUP BY 1),
t AS (SELECT sum(nc) AS n, CAST(ceil(0.2 * sum(nc)) AS BIGINT) AS tt FROM k),
q AS (SELECT k.is_disputed, k.nc, (tt * nc) // n AS base, (tt * nc) % n AS rem, tt FROM k, t),
r AS (SELECT *, row_number() OVER (ORDER BY rem DESC, is_disputed) AS rk,
             tt - sum(base) OVER () AS extra FROM q)
SELECT is_disputed, nc, CAST(base + CASE WHEN rk <= extra THEN 1 ELSE 0 END AS BIGINT) AS quota FROM r"""

STRATIFIED_SPLIT_COUNTS_SQL = f"""
SELECT CAST(is_disputed AS INTEGER) AS is_disputed, nc AS rows, quota AS test_rows, nc - quota AS train_rows
FROM ({_QUOTAS_SQL})"""

BALANCED_CLASS_WEIGHTS_SQL = f"""
WITH c AS ({STRATIFIED_SPLIT_COUNTS_SQL})
SELECT is_disputed, train_rows, (SELECT sum(train_rows) FROM c) / (2.0 * train_rows) AS weight FROM c"""

_SPLIT_ROWS_SQL = f"""
WITH l AS ({LABELLED_PAYMENTS_SQL}), q AS ({_QUOTAS_SQL}),
h AS (SELECT l.*, row_number() OVER (PARTITION BY l.is_disputed
             ORDER BY md5('42:' || transaction_id || ':' || coalesce(dispute_id, ''))) AS hr FROM l)
SELECT h.*, CASE WHEN hr <= q.quota THEN 1 ELSE 0 END AS is_test
FROM h JOIN q ON q.is_disputed = h.is_disputed"""

TRAINING_STANDARDIZATION_SQL = f"""
WITH s AS ({_SPLIT_ROWS_SQL}),
m AS (SELECT """ + ", ".join(f"quantile_cont({c}, 0.5) AS m_{c}" for c in features.CURRENT_NUMERIC) + """ FROM s),
f AS (SELECT is_test, """ + ", ".join(f"coalesce(CAST({c} AS DOUBLE), m_{c}) AS {c}"
                                       for c in features.CURRENT_NUMERIC) + """ FROM s, m),
u AS (""" + " UNION ALL ".join(f"SELECT '{c}' AS feature, {c} AS x FROM f WHERE is_test = 0"
                               for c in features.CURRENT_NUMERIC) + """)
SELECT feature, avg(x) AS mean, stddev_pop(x) AS std,
       CASE WHEN stddev_pop(x) = 0 THEN 1.0 ELSE stddev_pop(x) END AS scale
FROM u GROUP BY feature"""


# ---------------------------------------------------------------- reports on the trained models


def model_review_business_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Business view of the trained risk model's stored audit trail (no re-ranking)."""
    run = _run(spark, base_dir)
    return metrics.review_metrics(run.decisions)


def model_classification_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-class report of the trained risk model at probability one half."""
    return risk_model_report(_run(spark, base_dir), spark)["classification_report"]


def model_confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out rows of the trained risk model by outcome and by prediction at probability one half."""
    return risk_model_report(_run(spark, base_dir), spark)["confusion_matrix"]


def model_case_details(spark: SparkSession, base_dir: str, case_id: str | None = None) -> DataFrame:
    """All that the trained model knew about one case, one row per feature.

    By default the case is the smallest transaction id of the audit trail.
    """
    run = _run(spark, base_dir)
    trail = read_audit_trail(spark, run.audit_path, [*KEYS, "risk_score", "decision", "actual_disputed", "features"])
    if case_id is None:
        case_id = trail.agg(F.min("transaction_id")).first()[0]
    return trail.where(F.col("transaction_id") == F.lit(case_id)).select(
        *KEYS, "risk_score", "decision", "actual_disputed", F.explode("features").alias("feature", "number")
    ).withColumn("value", F.col("number").cast("string")).drop("number")


def forest_bootstrap_auc_interval(spark: SparkSession, base_dir: str, trees: int = 300) -> DataFrame:
    """Bootstrap interval of the comparison forest's held-out ROC-AUC."""
    scores = _materialise(spark, _enriched_forest_scores(spark, base_dir, trees), "forest_scores")
    return bootstrap.bootstrap_auc(scores, "risk_score", LABEL, replicates=1000)
