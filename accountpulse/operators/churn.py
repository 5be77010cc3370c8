"""Churn models on MLlib: labels, features, stratified split, scaling, weights, fits and evaluation.

The label stands in for real churn outcomes, which the source systems lack: an
account is labelled 1 when its rule band is High. Because a payment issue both
forces the High band and is a model feature, hold-out scores measure how well
the model recovers the rules, not forecasting skill.

Only model parameters and metrics reach the driver (feature means and
deviations, class counts, coefficients); rows stay distributed throughout.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from accountpulse.config import PAYMENT_ISSUES

FEATURES = (
    "active_users_30d", "login_recency_days", "adopted_features_30d", "total_sessions_30d",
    "avg_session_minutes_30d", "ticket_count_30d", "avg_resolution_hours_30d", "avg_csat_30d",
    "days_to_renewal", "tenure_days", "arr", "payment_issue",
)
LABEL = "churn_label"
_BUCKET_SHIFT = 54  # 64-bit hash >> 54: 1024 ordered buckets for distributed ranking


def churn_label(health: DataFrame) -> DataFrame:
    """1 for the High rule band, else 0."""
    return health.select("account_id", _label().alias(LABEL))


def _label() -> Column:
    return F.when(F.col("churn_risk_band") == "High", 1).otherwise(0).cast(T.IntegerType())


def label_distribution(labelled: DataFrame) -> DataFrame:
    """Rows per label and the overall churn rate (the same on every row)."""
    counts = labelled.groupBy(LABEL).agg(F.count(F.lit(1)).alias("accounts"))
    everything = Window.partitionBy()  # at most two rows here
    rate = F.sum(F.col(LABEL) * F.col("accounts")).over(everything) / F.sum("accounts").over(everything)
    return counts.withColumn("churn_rate", rate.cast(T.DoubleType())).orderBy(LABEL)


def churn_features(health: DataFrame, label: Column | None = None) -> DataFrame:
    """Eleven numeric signals and a payment-issue flag as doubles (nulls as 0), with account id and label.

    The label is that of the rule band unless ``label`` gives another.
    """
    payment = F.when(F.col("payment_status").isin(*PAYMENT_ISSUES), 1.0).otherwise(0.0)
    cols = [
        F.coalesce((payment if f == "payment_issue" else F.col(f)).cast(T.DoubleType()), F.lit(0.0)).alias(f)
        for f in FEATURES
    ]
    return health.select("account_id", *cols, (_label() if label is None else label).alias(LABEL))


# Rows are hashed and ordered by these columns alone, so that further columns change no split and no layout.
_KEYS = ("account_id", *FEATURES, LABEL)


def _row_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in _KEYS])


def stratified_split(features: DataFrame, test: float = 0.25, seed: int = 42) -> DataFrame:
    """Add ``is_test``: a repeatable split with ceil(test * n) test rows, floor or ceil of test * n_c per label.

    Rows are ordered inside their label by a hash of (seed, row), so the split
    does not depend on partitioning. The rank of each row is found without a
    single-task window: rows fall into 1024 hash-ordered buckets, bucket sizes
    (a table of at most 1024 rows per label) give each bucket's offset, and
    rows are ranked only within their (label, bucket).
    """
    share = Fraction(test).limit_denominator(10**6)
    p, q = share.numerator, share.denominator
    hashed = features.withColumn("_h", _row_hash(seed)).withColumn(
        "_b", F.shiftright(F.col("_h"), _BUCKET_SHIFT)
    )
    sizes = hashed.groupBy(LABEL, "_b").agg(F.count(F.lit(1)).alias("_bn"))
    by_label = Window.partitionBy(LABEL).orderBy("_b")
    offsets = sizes.withColumn("_off", F.sum("_bn").over(by_label) - F.col("_bn"))
    # Quotas per label: floor(share * n_c), plus one for the labels with the largest remainders
    # until the total reaches ceil(share * n). At most one row per label.
    per_label = sizes.groupBy(LABEL).agg(F.sum("_bn").alias("_n"))
    all_rows = Window.partitionBy()
    quotas = (
        per_label.withColumn("_base", F.floor(F.col("_n") * p / q))
        .withColumn("_rem", F.col("_n") * p - F.col("_base") * q)
        .withColumn("_total", F.ceil(F.sum("_n").over(all_rows) * p / q))
        .withColumn("_extra", F.col("_total") - F.sum("_base").over(all_rows))
        .withColumn("_order", F.row_number().over(Window.partitionBy().orderBy(F.col("_rem").desc(), F.col(LABEL))))
        .select(LABEL, (F.col("_base") + F.when((F.col("_order") <= F.col("_extra")) & (F.col("_rem") > 0), 1).otherwise(0)).alias("_quota"))
    )
    within = Window.partitionBy(LABEL, "_b").orderBy("_h", *_KEYS)
    ranked = (
        hashed.join(F.broadcast(offsets.select(LABEL, "_b", "_off")), [LABEL, "_b"])
        .join(F.broadcast(quotas), LABEL)
        .withColumn("_rank", F.col("_off") + F.row_number().over(within))
    )
    return ranked.withColumn("is_test", F.col("_rank") <= F.col("_quota")).select(*features.columns, "is_test")


def feature_stats(fit_rows: DataFrame, features: tuple[str, ...] = FEATURES) -> dict[str, tuple[float, float]]:
    """Mean and population standard deviation of each feature over the fitting rows (model parameters)."""
    row = fit_rows.agg(
        *[F.avg(f).alias(f"m_{i}") for i, f in enumerate(features)],
        *[F.stddev_pop(f).alias(f"s_{i}") for i, f in enumerate(features)],
    ).first()
    return {f: (row[f"m_{i}"] or 0.0, row[f"s_{i}"] or 0.0) for i, f in enumerate(features)}


def standardize(rows: DataFrame, stats: dict[str, tuple[float, float]]) -> DataFrame:
    """Replace each feature by its z-score under ``stats``; by ``value - mean`` where the deviation is 0."""
    cols = []
    for c in rows.columns:
        if c in stats:
            mean, std = stats[c]
            centred = F.col(c) - F.lit(mean)
            cols.append((centred / F.lit(std) if std != 0 else centred).alias(c))
        else:
            cols.append(F.col(c))
    return rows.select(*cols)


def class_counts(rows: DataFrame) -> dict[int, int]:
    return {r[LABEL]: r["n"] for r in rows.groupBy(LABEL).agg(F.count(F.lit(1)).alias("n")).collect()}


def balanced_weights(rows: DataFrame, counts: dict[int, int] | None = None) -> DataFrame:
    """Add ``weight`` = n / (2 n_c) for the row's label c, so each label's weights sum to n / 2."""
    counts = counts if counts is not None else class_counts(rows)
    n = sum(counts.values())
    weight = F.lit(None).cast(T.DoubleType())
    for label, n_c in counts.items():
        weight = F.when(F.col(LABEL) == label, F.lit(n / (2.0 * n_c))).otherwise(weight)
    return rows.withColumn("weight", weight)


def _assemble(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)


def _stable_layout(rows: DataFrame) -> DataFrame:
    """Fix the partitioning and row order of training rows so seeded fits repeat exactly."""
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = _row_hash(7)
    return rows.withColumn("_k", key).repartition(n, "_k").sortWithinPartitions("_k").drop("_k")


def fit_logistic(train: DataFrame, max_iter: int = 1000):
    """Class-weighted logistic regression minimising sum(weight * log-loss) + 0.5 * |beta|^2 (intercept free).

    MLlib scales the data term by 1 / sum(weight), so the L2 weight is 1 / sum(weight).
    ``train`` holds standardised features, the label and ``weight``.
    """
    total_weight = train.agg(F.sum("weight")).first()[0]
    lr = LogisticRegression(
        featuresCol="features", labelCol=LABEL, weightCol="weight", maxIter=max_iter, tol=1e-12,
        regParam=1.0 / total_weight, elasticNetParam=0.0, standardization=False, fitIntercept=True,
    )
    return lr.fit(_assemble(_stable_layout(train)))


def logistic_coefficients(model) -> list[tuple[str, float]]:
    return [("intercept", float(model.intercept))] + [
        (f, float(c)) for f, c in zip(FEATURES, model.coefficients.toArray())
    ]


def fit_forest(train: DataFrame, trees: int = 100, depth: int = 4, seed: int = 42):
    """Class-weighted random forest on unscaled features: square-root feature sampling per split."""
    rf = RandomForestClassifier(
        featuresCol="features", labelCol=LABEL, weightCol="weight", numTrees=trees, maxDepth=depth,
        featureSubsetStrategy="sqrt", seed=seed,
    )
    return rf.fit(_assemble(_stable_layout(train)))


def predict_probability(model, rows: DataFrame, name: str = "probability") -> DataFrame:
    """Add the model's probability of label 1 as column ``name``; 0 if it was trained on label 0 alone."""
    scored = model.transform(_assemble(rows)).withColumn("_p", F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0)))
    return scored.drop("features", "rawPrediction", "prediction", "probability").withColumnRenamed("_p", name)


def feature_importance(model) -> list[tuple[str, float]]:
    """Impurity-based importance of each feature, largest first (ties by name)."""
    pairs = [(f, float(v)) for f, v in zip(FEATURES, model.featureImportances.toArray())]
    return sorted(pairs, key=lambda p: (-p[1], p[0]))


def classification_report(pred: DataFrame, label: str = LABEL, prediction: str = "prediction") -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy, and macro and weighted means (0/0 gives 0)."""
    y, yh = F.col(label), F.col(prediction)
    c = pred.agg(
        F.count(F.when((y == 1) & (yh == 1), 1)).alias("tp"),
        F.count(F.when((y == 0) & (yh == 1), 1)).alias("fp"),
        F.count(F.when((y == 1) & (yh == 0), 1)).alias("fn"),
        F.count(F.when((y == 0) & (yh == 0), 1)).alias("tn"),
    )

    def ratio(num: Column, den: Column) -> Column:
        return F.when(den > 0, num.cast(T.DoubleType()) / den).otherwise(F.lit(0.0))

    tp, fp, fn, tn = F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")
    n = tp + fp + fn + tn
    p1, r1 = ratio(tp, tp + fp), ratio(tp, tp + fn)
    p0, r0 = ratio(tn, tn + fn), ratio(tn, tn + fp)
    metrics = c.select(
        p0.alias("p0"), r0.alias("r0"), (tn + fp).alias("s0"),
        p1.alias("p1"), r1.alias("r1"), (tp + fn).alias("s1"),
        ratio(tp + tn, n).alias("acc"), n.alias("n"),
    )
    f0 = ratio(F.col("p0") * F.col("r0") * 2, F.col("p0") + F.col("r0"))
    f1 = ratio(F.col("p1") * F.col("r1") * 2, F.col("p1") + F.col("r1"))
    metrics = metrics.withColumn("f0", f0).withColumn("f1", f1)

    def weighted(a: str, b: str) -> Column:
        return ratio(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), F.col("n"))

    def entry(label: str, precision: Column, recall: Column, f1: Column, support: Column) -> Column:
        return F.struct(
            F.lit(label).alias("row_label"), precision.cast(T.DoubleType()).alias("precision"),
            recall.cast(T.DoubleType()).alias("recall"), f1.cast(T.DoubleType()).alias("f1_score"),
            support.cast(T.LongType()).alias("support"),
        )

    none = F.lit(None).cast(T.DoubleType())
    rows = F.array(
        entry("0", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        entry("1", F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")),
        entry("accuracy", none, none, F.col("acc"), F.col("n")),
        entry("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2, (F.col("f0") + F.col("f1")) / 2, F.col("n")),
        entry("weighted avg", weighted("p0", "p1"), weighted("r0", "r1"), weighted("f0", "f1"), F.col("n")),
    )
    return metrics.select(F.explode(rows).alias("r")).select(
        "r.row_label", "r.precision", "r.recall", "r.f1_score", F.col("r.support").cast(T.LongType()).alias("support")
    )


def roc_auc(scored: DataFrame, score: str, label: str = LABEL) -> float | None:
    """Exact area under the ROC curve (ties count one half); None when a label is absent.

    MLlib sorts the distinct scores across the cluster and integrates the curve
    over all thresholds (``numBins=0`` disables down-sampling).
    """
    counts = class_counts(scored.select(F.col(label).alias(LABEL)))
    if counts.get(0, 0) == 0 or counts.get(1, 0) == 0:
        return None
    ev = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label, metricName="areaUnderROC", numBins=0)
    return float(ev.evaluate(scored.select(F.col(score).cast(T.DoubleType()), F.col(label).cast(T.DoubleType()))))


def probability_band(p: Column) -> Column:
    """Low for (0, 0.33], Medium for (0.33, 0.66], High for (0.66, 1]; null otherwise (so exactly 0 has no band)."""
    return F.when((p > 0) & (p <= 0.33), "Low").when((p > 0.33) & (p <= 0.66), "Medium").when((p > 0.66) & (p <= 1), "High")


def standin_probability(health: DataFrame) -> DataFrame:
    """A deterministic stand-in for the model: p = (100 - health_score) / 100, with its band.

    The score has one decimal, so p is a whole number of thousandths. Divided once,
    it equals the band limits where it should.
    """
    milli = F.lit(1000) - F.round(F.col("health_score") * 10).cast(T.LongType())
    banded = health.withColumn("ml_churn_probability", milli.cast(T.DoubleType()) / 1000.0)
    return banded.withColumn("ml_risk_band", probability_band(F.col("ml_churn_probability")))


def risk_agreement(banded: DataFrame) -> DataFrame:
    """Rows, rows whose model band equals the rule band, and the agreement rate."""
    agree = F.coalesce(F.col("churn_risk_band") == F.col("ml_risk_band"), F.lit(False))
    return banded.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(agree, 1)).alias("agreeing_rows"),
    ).withColumn("agreement_rate", F.when(F.col("rows") > 0, F.col("agreeing_rows") / F.col("rows")))


def prediction_table(banded: DataFrame) -> DataFrame:
    """The published prediction columns; the probability is rounded half up to 4 decimals after banding."""
    p = F.col("ml_churn_probability")
    rounded = F.floor(p * 10000 + 0.5) / 10000.0
    return banded.select(
        "account_id", "account_name", "segment", "plan_tier", "arr", "health_score", "churn_risk_band",
        rounded.cast(T.DoubleType()).alias("ml_churn_probability"),
        "ml_risk_band",
        F.coalesce(F.col("churn_risk_band") == F.col("ml_risk_band"), F.lit(False)).alias("risk_agreement"),
    )


def top_churn_probability(predictions: DataFrame, k: int = 20) -> DataFrame:
    """The k highest churn probabilities with both bands."""
    return (
        predictions.orderBy(F.col("ml_churn_probability").desc(), F.col("account_id").asc())
        .limit(k)
        .select("account_name", "segment", "arr", "health_score", "churn_risk_band", "ml_churn_probability", "ml_risk_band")
    )
