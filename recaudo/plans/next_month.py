"""Who pays next month? A model that learns from past snapshots.

Rows are ``monthly_features``: an obligation at a snapshot, described by what
was known that day. The rows of past snapshots, whose next month is known,
train the model; the newest snapshot is scored. There is no random split: the
backtest trains on the months before each tested one, as a real run would.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import QuantileDiscretizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recaudo.operators.metrics import roc_auc_of_counts, score_counts, threshold_table
from recaudo.operators.model import LABEL, class_weights, fit_scaled_logistic, score_scaled, weight_of_class
from recaudo.plans.snapshots import monthly_features_job
from recaudo.session import materialize

FEATURES = ("saldo_capital_mes", "pago_minimo", "dias_mora", "saldo_total_cliente", "dias_con_pago_30d",
            "dias_con_pago_90d")
LOGISTIC, TREES = "LOGISTICA", "ARBOLES"
TREE_COUNT, TREE_DEPTH, SEED = 40, 6, 42
#: Ranges of equally many rows in which the trees see an amount; counts of days they see as they are.
TREE_RANGES = 32
AMOUNTS = FEATURES[:4]


def _model_rows(monthly: DataFrame, keys: tuple[str, ...] = ("identificacion", "obligacion")) -> DataFrame:
    """The features as doubles, written once: every fit and score reads them."""
    return materialize(monthly.select("fecha_corte", *keys, LABEL,
                                      *[F.col(f).cast("double").alias(f) for f in FEATURES]), "monthly-model-rows")


def _training_rows(rows: DataFrame) -> DataFrame:
    """Rows whose next month is known and that miss no feature."""
    return rows.where(F.col(LABEL).isNotNull()).dropna(subset=list(FEATURES))


def logistic_scores(train: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` with ``probabilidad`` of a payment, null where a feature is.

    Both classes must occur in ``train``, else ``ValueError``.
    """
    return score_scaled(rows, fit_scaled_logistic(train, FEATURES)).select(*rows.columns, "probabilidad")


def tree_scores(train: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` (none missing a feature) with the ``probabilidad`` of a random forest.

    A tree splits an amount only between a few ranges. Training rows that are
    alike in all ranges are therefore counted first and learned from as one row
    of their joint weight, which a tree's random draw takes or leaves as a
    whole: the passes over the data, one for each level of the trees, then grow
    with the number of different rows.
    """
    seen = [f"__{f}" for f in AMOUNTS] + [f for f in FEATURES if f not in AMOUNTS]
    ranges = QuantileDiscretizer(numBuckets=TREE_RANGES, inputCols=list(AMOUNTS),
                                 outputCols=seen[:len(AMOUNTS)]).fit(train)
    alike = ranges.transform(train).groupBy(LABEL, *seen).agg(F.count("*").alias("__rows"))
    # In a fixed order, as the trees' random draws depend on it.
    alike = materialize(alike.repartition(train.sparkSession.sparkContext.defaultParallelism, *seen)
                        .sortWithinPartitions(LABEL, *seen), "tree-rows")
    weight = weight_of_class(class_weights(train).collect()) * F.col("__rows")
    assembler = VectorAssembler(inputCols=seen, outputCol="__features")
    forest = RandomForestClassifier(featuresCol="__features", labelCol=LABEL, weightCol="__weight",
                                    probabilityCol="__probability", numTrees=TREE_COUNT, maxDepth=TREE_DEPTH,
                                    seed=SEED).fit(assembler.transform(alike.withColumn("__weight", weight)))
    return forest.transform(assembler.transform(ranges.transform(rows))).select(
        *rows.columns, vector_to_array("__probability")[1].alias("probabilidad"))


def next_month_propensity(monthly: DataFrame) -> DataFrame:
    """Every obligation of the newest snapshot with its probability of a
    payment before the next one."""
    rows = _model_rows(monthly)
    newest = rows.where(F.col(LABEL).isNull())
    return logistic_scores(_training_rows(rows), newest).select(
        "fecha_corte", "identificacion", "obligacion", "probabilidad")


def score_explanations(monthly: DataFrame) -> DataFrame:
    """Every obligation of the newest snapshot with what makes up its score.

    ``base`` is the log-odds of an obligation with average features; each
    ``aporte_`` column is what its feature adds to them, 0 at the average of
    the training rows. Together they give ``probabilidad``. A missing feature
    has a null contribution and leaves the probability null.
    """
    rows = _model_rows(monthly)
    model = fit_scaled_logistic(_training_rows(rows), FEATURES)
    return score_scaled(rows.where(F.col(LABEL).isNull()), model).select(
        "fecha_corte", "identificacion", "obligacion", "probabilidad", F.lit(model.intercept).alias("base"),
        *[(F.lit(w) * F.col(f"z_{f}")).alias(f"aporte_{f}") for f, w in zip(FEATURES, model.coefficients)])


def _months(rows: DataFrame) -> dict[dt.date, dict[int, int]]:
    """Per snapshot in order, its rows by class; a few numbers a month."""
    months: dict[dt.date, dict[int, int]] = {}
    for r in rows.groupBy("fecha_corte", LABEL).count().orderBy("fecha_corte").collect():
        months.setdefault(r.fecha_corte, {})[r[LABEL]] = r["count"]
    return months


def _learnable(months: list[dict[int, int]]) -> bool:
    """Whether both classes occur in these months together."""
    return len({label for classes in months for label in classes}) == 2


def propensity_backtest(monthly: DataFrame) -> DataFrame:
    """Per model and past snapshot, how well the months before it predicted it.

    ``roc_auc`` is null where the training or the tested rows hold one class.
    The scores of all models and months are counted together, once.
    """
    rows = _training_rows(_model_rows(monthly, keys=()))
    months = _months(rows)
    dates = list(months)
    key = ["modelo", "fecha_corte"]
    tests = []
    tested = rows.limit(0).select(F.lit("").alias("modelo"), "fecha_corte", LABEL, F.lit(0.0).alias("probabilidad"))
    for i, date in enumerate(dates[1:], 1):
        past = [months[d] for d in dates[:i]]
        size = sum(sum(classes.values()) for classes in past)
        train, test = rows.where(F.col("fecha_corte") < date), rows.where(F.col("fecha_corte") == date)
        for name, scores in ((LOGISTIC, logistic_scores), (TREES, tree_scores)):
            tests.append((name, date, size, sum(months[date].values()), months[date].get(1, 0)))
            if _learnable(past):
                tested = tested.union(scores(train, test).select(
                    F.lit(name), "fecha_corte", LABEL, "probabilidad"))
    areas = roc_auc_of_counts(materialize(score_counts(tested, key), "tested-scores"), key)
    return rows.sparkSession.createDataFrame(
        tests, "modelo string, fecha_corte date, filas_entrenamiento long, filas long, positivos long"
    ).join(areas, key, "left")


def decision_thresholds(monthly: DataFrame) -> DataFrame:
    """How well each threshold would have told who pays, over all past months.

    Every past snapshot but the first is scored by the logistic model of the
    months before it, as in the backtest; months that cannot be learned from
    are left out. See ``threshold_table`` for the columns.
    """
    rows = _training_rows(_model_rows(monthly, keys=()))
    months = _months(rows)
    dates = list(months)
    tested = rows.limit(0).select(LABEL, F.lit(0.0).alias("probabilidad"))
    for i, date in enumerate(dates[1:], 1):
        if _learnable([months[d] for d in dates[:i]]):
            tested = tested.union(logistic_scores(
                rows.where(F.col("fecha_corte") < date), rows.where(F.col("fecha_corte") == date)
            ).select(LABEL, "probabilidad"))
    return threshold_table(tested)


def next_month_propensity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Obligations of the newest snapshot by their probability of a payment."""
    return next_month_propensity(monthly_features_job(spark, tables_dir))


def propensity_backtest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both models, tested month by month."""
    return propensity_backtest(monthly_features_job(spark, tables_dir))


def score_explanations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What moves each obligation's probability of a payment up or down."""
    return score_explanations(monthly_features_job(spark, tables_dir))


def decision_threshold_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability above which predicting a payment works best."""
    return decision_thresholds(monthly_features_job(spark, tables_dir))
