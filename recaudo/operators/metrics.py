"""Hold-out metrics of a binary classifier as DataFrames.

Inputs are scored rows with the actual label, the predicted class and the
probability of class 1. Counting is a grouped aggregate; per-class metrics
are arithmetic on the four confusion-matrix cells. The exact ROC area
groups rows by score, then needs, for each distinct score, the number of
negatives scored lower: a running sum in score order. That sum is taken over
order-preserving score buckets (``sum_before``), so no task holds more than
one bucket of distinct scores.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recaudo.operators.ranking import sum_before

LABEL = "target_pago"
PREDICTION = "prediccion"
PROBABILITY = "probabilidad"


def confusion_matrix(scored: DataFrame, label: str = LABEL, prediction: str = PREDICTION) -> DataFrame:
    """Exactly four rows, one per (actual, predicted) pair; ``filas`` may be 0."""
    counts = scored.groupBy(F.col(label).cast("int").alias(label),
                            F.col(prediction).cast("int").alias(prediction)).agg(
        F.count(F.lit(1)).alias("filas"))
    cells = scored.sparkSession.createDataFrame(
        [(a, p) for a in (0, 1) for p in (0, 1)], f"{label} int, {prediction} int")
    return (F.broadcast(cells).join(counts, [label, prediction], "left")
            .select(label, prediction, F.coalesce("filas", F.lit(0)).cast("long").alias("filas")))


def _cells(confusion: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row with the four cells ``tn``, ``fp``, ``fn``, ``tp`` as doubles."""
    def cell(a, p):
        return F.sum(F.when((F.col(label) == a) & (F.col(prediction) == p), F.col("filas"))
                     .otherwise(0)).cast("double")
    return confusion.agg(cell(0, 0).alias("tn"), cell(0, 1).alias("fp"),
                         cell(1, 0).alias("fn"), cell(1, 1).alias("tp"))


def _ratio(num, den):
    return F.when(den == 0, F.lit(0.0)).otherwise(num / den)


def _f1(p, r):
    return F.when((p + r) == 0, F.lit(0.0)).otherwise(2 * p * r / (p + r))


def payer_metrics(tp: Column, fp: Column, fn: Column) -> list[Column]:
    """``precision``, ``recall`` and ``f1`` of class 1; 0 where undefined."""
    return [_ratio(tp, tp + fp).alias("precision"), _ratio(tp, tp + fn).alias("recall"),
            _ratio(2 * tp, 2 * tp + fp + fn).alias("f1")]


def classification_report(confusion: DataFrame, label: str = LABEL,
                          prediction: str = PREDICTION) -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy and averages.

    Zero denominators give 0. The averages have the support of all rows;
    the accuracy row has null precision and recall and the accuracy as F1.
    """
    c = _cells(confusion, label, prediction)
    tn, fp, fn, tp = (F.col(x) for x in ("tn", "fp", "fn", "tp"))
    s0, s1 = tn + fp, fn + tp
    n = s0 + s1
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, s0)
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, s1)
    f0, f1 = _f1(p0, r0), _f1(p1, r1)

    def row(clase, precision, recall, f1_score, support):
        return F.struct(F.lit(clase).alias("clase"), precision.cast("double").alias("precision"),
                        recall.cast("double").alias("recall"), f1_score.cast("double").alias("f1"),
                        support.cast("double").alias("support"))

    none = F.lit(None)
    rows = F.array(
        row("0", p0, r0, f0, s0),
        row("1", p1, r1, f1, s1),
        row("accuracy", none, none, _ratio(tn + tp, n), n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
        row("weighted avg", _ratio(p0 * s0 + p1 * s1, n), _ratio(r0 * s0 + r1 * s1, n),
            _ratio(f0 * s0 + f1 * s1, n), n),
    )
    return (c.select(F.inline(rows))
            .select("clase", "precision", "recall", "f1", F.col("support").cast("long")))


def score_counts(scored: DataFrame, by: Sequence[str] = (), label: str = LABEL,
                 probability: str = PROBABILITY) -> DataFrame:
    """Rows of class 1 and of class 0 per distinct score, within each group of ``by``."""
    return scored.groupBy(*by, F.col(probability).alias("__s")).agg(
        F.count_if(F.col(label) == 1).alias("__pos"), F.count_if(F.col(label) != 1).alias("__neg"))


def roc_auc_of_counts(counts: DataFrame, by: Sequence[str] = (), bucket_count: int = 1 << 16) -> DataFrame:
    """The area of ``roc_auc`` for each group of ``by``, from its ``score_counts``."""
    bucket = F.least(F.greatest(F.floor(F.col("__s") * bucket_count), F.lit(0)),
                     F.lit(bucket_count - 1))
    with_below = sum_before(counts, list(by), "__s", "__neg", bucket, "__below")
    agg = with_below.groupBy(*by).agg(
        F.sum(F.col("__pos") * (F.col("__below") + F.col("__neg") / 2)).alias("__num"),
        F.sum("__pos").alias("__p"), F.sum("__neg").alias("__n"))
    return agg.select(
        *by, F.when((F.col("__p") > 0) & (F.col("__n") > 0),
                    F.col("__num") / (F.col("__p").cast("double") * F.col("__n"))).alias("roc_auc"))


def roc_auc(scored: DataFrame, label: str = LABEL, probability: str = PROBABILITY,
            bucket_count: int = 1 << 16) -> DataFrame:
    """Exact area under the ROC curve; ties between classes count one half.

    ``sum(pos * (negatives_below + neg / 2)) / (P * N)`` over distinct
    scores. Null when a class is absent.
    """
    return roc_auc_of_counts(score_counts(scored, (), label, probability), (), bucket_count)


def roc_auc_binned(scored: DataFrame, label: str = LABEL, probability: str = PROBABILITY,
                   bins: int = 1000, relative_error: float = 1e-4) -> DataFrame:
    """ROC area from at most ``bins`` equal-frequency score bins.

    Bin edges are approximate quantiles (one small sketch job); rows are
    counted per bin and the area is taken over the bins, pairs inside a bin
    counting one half. With equal-frequency bins the error is at most about
    ``0.5 / bins`` times ``n / negatives``.
    """
    binned = QuantileDiscretizer(numBuckets=bins, inputCol=probability, outputCol="__bin",
                                 relativeError=relative_error, handleInvalid="keep").fit(
        scored).transform(scored)
    per_bin = binned.groupBy("__bin").agg(
        F.count_if(F.col(label) == 1).alias("__pos"), F.count_if(F.col(label) != 1).alias("__neg"))
    # At most ``bins`` rows: a single ordered window is bounded.
    below = F.coalesce(F.sum("__neg").over(
        Window.orderBy("__bin").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    agg = per_bin.withColumn("__below", below).agg(
        F.sum(F.col("__pos") * (F.col("__below") + F.col("__neg") / 2)).alias("__num"),
        F.sum("__pos").alias("__p"), F.sum("__neg").alias("__n"))
    return agg.select(
        F.when((F.col("__p") > 0) & (F.col("__n") > 0),
               F.col("__num") / (F.col("__p").cast("double") * F.col("__n"))).alias("roc_auc"))


def threshold_table(scored: DataFrame, label: str = LABEL, probability: str = PROBABILITY) -> DataFrame:
    """Confusion counts, precision, recall and F1 at ``umbral`` 0.01 to 0.99.

    A row is predicted as class 1 when its probability is above the threshold.
    ``mejor`` marks the threshold with the highest F1, the lowest of equals.
    Rows are counted by the number of thresholds below their probability, so
    what is put in order are 100 counts, however many rows there are.
    """
    below = F.least(F.greatest(F.ceil(F.col(probability) * 100) - 1, F.lit(0)), F.lit(99)).cast("long")
    counts = scored.groupBy(below.alias("id")).agg(
        F.count_if(F.col(label) == 1).alias("__pos"), F.count_if(F.col(label) != 1).alias("__neg"))
    levels = scored.sparkSession.range(100).join(F.broadcast(counts), "id", "left").na.fill(0)
    above, every = Window.orderBy(F.desc("id")), Window.partitionBy()
    cells = levels.select(
        (F.col("id") / 100).cast("decimal(3,2)").alias("umbral"),
        F.sum("__pos").over(above).alias("tp"), F.sum("__neg").over(above).alias("fp"),
        F.sum("__pos").over(every).alias("__p"), F.sum("__neg").over(every).alias("__n"))
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("__p") - F.col("tp")
    rated = cells.where("umbral > 0").select(
        "umbral", "tp", "fp", fn.alias("fn"), (F.col("__n") - fp).alias("tn"),
        *payer_metrics(tp, fp, fn))
    best = F.row_number().over(Window.orderBy(F.desc("f1"), "umbral")) == 1
    return rated.withColumn("mejor", best)


def metrics_table(confusion: DataFrame, report: DataFrame, auc: DataFrame,
                  label: str = LABEL, prediction: str = PREDICTION) -> DataFrame:
    """Long table ``(metrica, clase, valor)`` of every hold-out metric."""
    c = _cells(confusion, label, prediction)
    cells = c.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("metrica"), F.lit(None).cast("string").alias("clase"),
                 F.col(m).alias("valor")) for m in ("tn", "fp", "fn", "tp")])))

    def entry(metric, value):
        return F.struct(F.lit(metric).alias("metrica"), F.col("clase").alias("clase"),
                        value.cast("double").alias("valor"))

    per_class = report.where(F.col("clase") != "accuracy").select(F.inline(F.array(
        entry("precision", F.col("precision")), entry("recall", F.col("recall")),
        entry("f1-score", F.col("f1")), entry("support", F.col("support")))))
    accuracy = report.where(F.col("clase") == "accuracy").select(
        F.lit("accuracy").alias("metrica"), F.lit(None).cast("string").alias("clase"),
        F.col("f1").alias("valor"))
    area = auc.select(F.lit("roc_auc").alias("metrica"), F.lit(None).cast("string").alias("clase"),
                      F.col("roc_auc").alias("valor"))
    return cells.unionByName(per_class).unionByName(accuracy).unionByName(area)
