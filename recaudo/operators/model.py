"""Payment-propensity model steps: input, split, scaling, weights, fit, scores.

Only bounded results reach the driver: class counts (one row per class),
scaler statistics (two numbers per feature) and the fitted coefficients.
Everything row-sized stays distributed. The split is exact and
deterministic: rows are ordered within their class by a seeded hash of the
whole row, and the first ``quota`` rows of each class go to test. Only the
rows next to the quota are ranked, so neither a class nor a group of identical
rows is ever gathered into one task.
"""

from __future__ import annotations

import math
from fractions import Fraction
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from recaudo.functions.rules import payment_label
from recaudo.operators.ranking import expand_copies
from recaudo.session import materialize

FEATURES = ("saldo_capital_mes", "pago_minimo", "dias_mora", "saldo_total_cliente")
LABEL = "target_pago"
TRAIN = "train"
TEST = "test"
INTERCEPT = "intercepto"


def model_input(enriched: DataFrame, features=FEATURES, on_null: str = "error",
                keys=("identificacion", "obligacion")) -> DataFrame:
    """Label and double features per enriched row.

    ``target_pago`` is 1 when the row counted at least one approved amount.
    A missing feature makes the call fail by default (``on_null='error'``,
    one counting job that stops at the first such row), because a fit on
    silently dropped rows describes a different population; with
    ``on_null='drop'`` those rows are left out.
    """
    rows = enriched.select(*keys, *[F.col(f).cast("double").alias(f) for f in features],
                           payment_label("num_pagos").alias(LABEL))
    complete = F.lit(True)
    for f in features:
        complete = complete & F.col(f).isNotNull()
    if on_null == "drop":
        return rows.where(complete)
    if on_null == "error":
        missing = rows.where(~complete).limit(1).count()
        if missing:
            raise ValueError("model input has rows with a missing feature; use on_null='drop'")
        return rows
    raise ValueError(f"unknown on_null={on_null!r}")


def split_quotas(class_counts: dict[int, int], test_fraction) -> dict[int, int]:
    """Test rows per class: ``ceil(f * n)`` in total, ``floor(f * n_c)`` per
    class, the remainder to the classes with the largest fractional part."""
    f = Fraction(str(test_fraction))
    n = sum(class_counts.values())
    total = math.ceil(f * n)
    exact = {c: f * k for c, k in class_counts.items()}
    quotas = {c: math.floor(v) for c, v in exact.items()}
    left = total - sum(quotas.values())
    by_fraction = sorted(exact, key=lambda c: (-(exact[c] - quotas[c]), c))
    for c in by_fraction[:left]:
        quotas[c] += 1
    return quotas


def stratified_split(rows: DataFrame, test_fraction=0.3, seed: int = 42, label: str = LABEL,
                     bucket_bits: int = 16) -> DataFrame:
    """Add ``conjunto`` (``train`` or ``test``) with exact class quotas.

    Within each class, rows are ordered by a seeded hash of the whole row
    (ties broken by the row's values) and the first ``quota`` rows go to
    test. Row counts per class and hash prefix tell in which prefix the quota
    is reached: only that one is ranked, all other rows are decided by their
    prefix where they are. Identical rows are counted before they are ranked.
    Membership depends only on the rows' values and ``seed``, never on
    partitioning or order. A class with fewer than two rows is an error.
    """
    columns = rows.columns
    hashed = rows.withColumn("__h", F.xxhash64(F.lit(seed), *columns)).withColumn(
        "__prefix", F.shiftright("__h", 64 - bucket_bits))
    sizes = materialize(hashed.groupBy(label, "__prefix").agg(F.count("*").alias("__n")), "split-sizes")
    counts = {r[label]: r["n"] for r in sizes.groupBy(label).agg(F.sum("__n").alias("n")).collect()}
    small = {c: n for c, n in counts.items() if n < 2}
    if small:
        raise ValueError(f"every class needs at least two rows to split: {small}")

    def of_class(values: dict) -> Column:
        pairs = F.create_map(*[F.lit(x) for pair in values.items() for x in pair]).cast("map<int,long>")
        return F.element_at(pairs, F.col(label).cast("int"))

    quotas = split_quotas(counts, test_fraction)
    earlier = Window.partitionBy(label).rowsBetween(Window.unboundedPreceding, -1)
    reached = sizes.withColumn("__before", F.coalesce(F.sum("__n").over(earlier.orderBy("__prefix")), F.lit(0))).where(
        (F.col("__before") < of_class(quotas)) & (F.col("__before") + F.col("__n") >= of_class(quotas))).collect()
    edge = of_class({r[label]: r["__prefix"] for r in reached})
    missing = of_class({r[label]: quotas[r[label]] - r["__before"] for r in reached})

    decided = hashed.where(~F.coalesce(F.col("__prefix") == edge, F.lit(False))).select(
        *columns, F.when(F.col("__prefix") < edge, TEST).otherwise(TRAIN).alias("conjunto"))
    ranked = hashed.where(F.col("__prefix") == edge).groupBy("__h", *columns).agg(
        F.count("*").alias("__copies")).withColumn(
        "__before", F.coalesce(F.sum("__copies").over(earlier.orderBy("__h", *columns)), F.lit(0)))
    test_copies = F.greatest(F.lit(0), F.least(F.col("__copies"), missing - F.col("__before")))
    parts = ranked.select(*columns, F.inline(F.array(
        F.struct(F.lit(TEST).alias("conjunto"), test_copies.alias("__copies")),
        F.struct(F.lit(TRAIN).alias("conjunto"), (F.col("__copies") - test_copies).alias("__copies")),
    ))).withColumn("__before", F.lit(0).cast("long"))
    expanded = expand_copies(parts, "__copies", "__before", "__copy", [*columns, "conjunto"])
    return decided.unionByName(expanded.drop("__copy"))


def scaler_statistics(train: DataFrame, features=FEATURES) -> dict[str, tuple[float, float]]:
    """Mean and population standard deviation per feature over ``train``;
    a zero deviation becomes scale 1. One aggregate row reaches the driver."""
    aggs = []
    for f in features:
        aggs += [F.avg(f).alias(f"{f}__mean"), F.stddev_pop(f).alias(f"{f}__std")]
    row = train.agg(*aggs).first()
    stats = {}
    for f in features:
        mean, std = row[f"{f}__mean"], row[f"{f}__std"]
        stats[f] = (mean, 1.0 if not std else std)
    return stats


def apply_scaler(df: DataFrame, stats: dict[str, tuple[float, float]], prefix: str = "z_") -> DataFrame:
    """Add ``z_<feature> = (x - mean) / scale`` for each feature."""
    return df.withColumns({f"{prefix}{f}": (F.col(f) - F.lit(m)) / F.lit(s)
                           for f, (m, s) in stats.items()})


def class_weights(train: DataFrame, label: str = LABEL) -> DataFrame:
    """Balanced weights: ``n_train / (classes * rows of the class)``."""
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("filas_train"))
    # Windows over the aggregated counts, which hold one row per class.
    n = F.sum("filas_train").over(Window.partitionBy())
    k = F.count(F.lit(1)).over(Window.partitionBy())
    return counts.select(F.col(label).cast("int").alias(label), "filas_train",
                         (n / (k * F.col("filas_train"))).cast("double").alias("peso"))


def weight_of_class(classes: list[Row], label: str = LABEL) -> Column:
    """Each row's weight, from the collected rows of ``class_weights``."""
    return F.element_at(F.create_map(*[F.lit(x) for r in classes for x in (r[label], r["peso"])]), F.col(label))


def fit_logistic(train: DataFrame, weights: DataFrame, features: list[str],
                 label: str = LABEL, c: float = 1.0, max_iter: int = 1000, tol: float = 1e-8):
    """Weighted L2 logistic regression with an unpenalised intercept.

    ``weights`` is the ``class_weights`` table (one row per class, collected);
    it must hold both classes, else ``ValueError`` is raised.
    Minimises ``0.5 * |w|^2 + C * sum(weight * log_loss)``. MLlib scales the
    loss by the total weight, so ``regParam = 1 / (C * total_weight)``;
    standardisation is off because the features come scaled. Returns the
    coefficients (in ``features`` order) and the intercept.
    """
    classes = weights.collect()
    if len(classes) != 2:
        raise ValueError("training rows must hold both classes")
    total_weight = sum(r["peso"] * r["filas_train"] for r in classes)
    rows = train.select(*features, F.col(label).cast("double").alias("__label"),
                        weight_of_class(classes, label).alias("__weight"))
    assembled = VectorAssembler(inputCols=list(features), outputCol="__features").transform(rows)
    lr = LogisticRegression(featuresCol="__features", labelCol="__label", weightCol="__weight",
                            maxIter=max_iter, regParam=1.0 / (c * total_weight), elasticNetParam=0.0,
                            standardization=False, fitIntercept=True, tol=tol, family="binomial")
    model = lr.fit(assembled)
    return [float(x) for x in model.coefficients], float(model.intercept)


def score(df: DataFrame, coefficients: list[float], intercept: float, features: list[str],
          threshold: float = 0.5) -> DataFrame:
    """Add ``probabilidad`` and ``prediccion`` with native arithmetic."""
    margin = F.lit(intercept)
    for w, f in zip(coefficients, features):
        margin = margin + F.lit(w) * F.col(f)
    prob = F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))
    return (df.withColumn("probabilidad", prob)
            .withColumn("prediccion", (F.col("probabilidad") > threshold).cast("int")))


class ScaledLogistic(NamedTuple):
    """A logistic model with the mean and scale of each feature it was fitted on."""
    scaling: dict[str, tuple[float, float]]
    coefficients: list[float]
    intercept: float


def fit_scaled_logistic(train: DataFrame, features=FEATURES) -> ScaledLogistic:
    """Scale, weigh and fit ``train``, whose rows miss no feature.

    Both classes must occur in it, else ``ValueError``.
    """
    scaling = scaler_statistics(train, features)
    return ScaledLogistic(scaling, *fit_logistic(
        apply_scaler(train, scaling), class_weights(train), [f"z_{f}" for f in features]))


def score_scaled(df: DataFrame, model: ScaledLogistic) -> DataFrame:
    """Add each scaled feature ``z_<feature>``, ``probabilidad`` and ``prediccion``."""
    return score(apply_scaler(df, model.scaling), model.coefficients, model.intercept,
                 [f"z_{f}" for f in model.scaling])
