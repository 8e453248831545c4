"""Payment-propensity baseline: does an obligation receive a payment?

From the enriched table: label ``target_pago`` (at least one approved
amount), four numeric features, an exact stratified 70/30 split (seed 42),
standardisation with training statistics only, balanced class weights, a
weighted L2 logistic regression (C = 1, at most 1000 iterations), and
hold-out metrics: confusion matrix, classification report and ROC area.

The split table is written once to the shared folder; statistics, fit and
scoring all read it, so the enrichment is computed once per run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recaudo.functions.rules import delinquency_band
from recaudo.operators import metrics
from recaudo.operators.model import (
    FEATURES,
    INTERCEPT,
    LABEL,
    TEST,
    TRAIN,
    apply_scaler,
    class_weights,
    fit_logistic,
    model_input,
    scaler_statistics,
    score,
    stratified_split,
)
from recaudo.plans import reports
from recaudo.session import materialize

Z_FEATURES = [f"z_{f}" for f in FEATURES]
KEYS = ["identificacion", "obligacion"]


@dataclass
class Prepared:
    """Split rows (materialised), scaled features and class weights."""
    split: DataFrame
    scaled: DataFrame
    weights: DataFrame
    stats: dict


@dataclass
class Fitted:
    prepared: Prepared
    coefficients: list
    intercept: float
    scored_test: DataFrame
    scores: DataFrame


def prepare(enriched: DataFrame, test_fraction=0.3, seed: int = 42) -> Prepared:
    # The split reads its input twice (class counts, then ranking); writing
    # the narrow model input first keeps the enrichment to one computation.
    rows = materialize(model_input(enriched, on_null="drop"), "model-input")
    split = materialize(stratified_split(rows, test_fraction, seed), "model-split")
    train = split.where(F.col("conjunto") == TRAIN)
    stats = scaler_statistics(train)
    scaled = apply_scaler(split, stats)
    return Prepared(split, scaled, class_weights(train), stats)


def fit(prepared: Prepared, c: float = 1.0, max_iter: int = 1000) -> Fitted:
    train = prepared.scaled.where(F.col("conjunto") == TRAIN)
    coefficients, intercept = fit_logistic(train, prepared.weights, Z_FEATURES, LABEL, c, max_iter)
    test = prepared.scaled.where(F.col("conjunto") == TEST)
    scored = score(test, coefficients, intercept, Z_FEATURES)
    scores = scored.select(*KEYS, LABEL, "probabilidad", "prediccion")
    return Fitted(prepared, coefficients, intercept, scored, scores)


def coefficient_table(spark: SparkSession, fitted: Fitted) -> DataFrame:
    """One row per term: the four scaled features and the intercept."""
    rows = list(zip(Z_FEATURES, fitted.coefficients)) + [(INTERCEPT, fitted.intercept)]
    return spark.createDataFrame(rows, "termino string, coeficiente double")


def evaluate(fitted: Fitted) -> DataFrame:
    """Hold-out metrics as ``(metrica, clase, valor)`` rows."""
    confusion = metrics.confusion_matrix(fitted.scores)
    report = metrics.classification_report(confusion)
    return metrics.metrics_table(confusion, report, metrics.roc_auc(fitted.scores))


# ------------------------------------------------ jobs over a tables folder

def _prepared(spark: SparkSession, tables_dir: str) -> Prepared:
    return prepare(reports.with_payments(spark, tables_dir))


def model_input_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label and the four double features per complete enriched row."""
    return model_input(reports.with_payments(spark, tables_dir), on_null="drop")


def stratified_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model rows with their ``train`` / ``test`` assignment."""
    return _prepared(spark, tables_dir).split.select(*KEYS, LABEL, "conjunto")


def scaled_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model rows with features standardised by training statistics."""
    return _prepared(spark, tables_dir).scaled.select(*KEYS, "conjunto", LABEL, *Z_FEATURES)


def class_weights_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balanced class weights of the training rows."""
    return _prepared(spark, tables_dir).weights


def fit_propensity_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fitted coefficients of the scaled features and the intercept."""
    return coefficient_table(spark, fit(_prepared(spark, tables_dir)))


def propensity_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test rows with probability of payment and predicted class."""
    return fit(_prepared(spark, tables_dir)).scores


def confusion_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.confusion_matrix(propensity_scores_job(spark, tables_dir))


def classification_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.classification_report(confusion_matrix_job(spark, tables_dir))


def roc_auc_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.roc_auc(propensity_scores_job(spark, tables_dir))


def calibration_by_band(scored_test: DataFrame) -> DataFrame:
    """Per days-past-due band of scored test rows: rows, observed share with
    a payment and mean predicted probability."""
    return scored_test.groupBy(delinquency_band("dias_mora").alias("rango_dias_mora")).agg(
        F.count(F.lit(1)).alias("filas"),
        F.avg(F.col(LABEL).cast("double")).alias("proporcion_pago"),
        F.avg("probabilidad").alias("probabilidad_media"))


def propensity_by_band_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model calibration per days-past-due band on the test rows."""
    return calibration_by_band(fit(_prepared(spark, tables_dir)).scored_test)


def roc_auc_binned_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.roc_auc_binned(propensity_scores_job(spark, tables_dir))
