"""Cross-validation of the payment model with whole customers held out.

Obligations of one customer resemble each other, so a split by rows would test
the model on customers it has seen. Here a customer's rows share a fold, and
every row is scored by the model of the other folds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recaudo.operators.metrics import payer_metrics, roc_auc
from recaudo.operators.model import LABEL, fit_scaled_logistic, score_scaled
from recaudo.plans.propensity import model_input_job
from recaudo.session import materialize

FOLDS, SEED = 5, 42
METRICS = ("precision", "recall", "f1", "roc_auc")


def customer_folds(rows: DataFrame, folds: int = FOLDS, seed: int = SEED) -> DataFrame:
    """Add ``pliegue``, 1 to ``folds``, the same for all rows of a customer.

    It depends on the customer's id alone; rows without one share a fold.
    """
    return rows.withColumn("pliegue", (F.pmod(F.xxhash64(F.lit(seed), "identificacion"), F.lit(folds)) + 1).cast("int"))


def held_out_scores(rows: DataFrame, folds: int = FOLDS, seed: int = SEED) -> DataFrame:
    """Rows of the model input with ``pliegue`` and the ``probabilidad`` and
    ``prediccion`` of a model that saw no row of that fold.

    Scaling, class weights and fit use the training rows of each fold only;
    these must hold both classes, else ``ValueError``.
    """
    dealt = materialize(customer_folds(rows, folds, seed), "customer-folds")
    scored = [score_scaled(dealt.where(F.col("pliegue") == fold),
                           fit_scaled_logistic(dealt.where(F.col("pliegue") != fold)))
              for fold in range(1, folds + 1)]
    return reduce(DataFrame.union, scored).select(
        "identificacion", "obligacion", LABEL, "pliegue", "probabilidad", "prediccion")


def fold_metrics(scores: DataFrame, folds: int = FOLDS) -> DataFrame:
    """One row per fold with rows: the four confusion counts, and precision, recall and
    F1 of class 1 with the ROC area (null where the fold holds one class)."""
    actual, predicted = F.col(LABEL) == 1, F.col("prediccion") == 1
    counts = scores.groupBy("pliegue").agg(
        F.count_if(actual & predicted).alias("tp"), F.count_if(~actual & predicted).alias("fp"),
        F.count_if(actual & ~predicted).alias("fn"), F.count_if(~actual & ~predicted).alias("tn"))
    areas = reduce(DataFrame.union, [
        roc_auc(scores.where(F.col("pliegue") == fold)).select(F.lit(fold).alias("pliegue"), "roc_auc")
        for fold in range(1, folds + 1)])
    return counts.select("*", *payer_metrics(F.col("tp"), F.col("fp"), F.col("fn"))).join(areas, "pliegue")


def metric_spread(metrics: DataFrame) -> DataFrame:
    """Per metric, its mean, population standard deviation and range over the folds."""
    return metrics.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("metrica"), F.col(m).alias("valor")) for m in METRICS]))).groupBy("metrica").agg(
        F.avg("valor").alias("media"), F.stddev_pop("valor").alias("desviacion"),
        F.min("valor").alias("minimo"), F.max("valor").alias("maximo"))


def customer_cross_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of the model input, scored without its customer."""
    return held_out_scores(model_input_job(spark, tables_dir)).drop("prediccion")


def cross_validation_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the payment model does on customers it has not seen, and how
    much that varies."""
    scores = materialize(held_out_scores(model_input_job(spark, tables_dir)), "held-out-scores")
    return metric_spread(materialize(fold_metrics(scores), "fold-metrics"))
