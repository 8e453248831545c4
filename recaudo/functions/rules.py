"""Business classification rules as column expressions.

In each rule the first matching condition wins. Bounds and labels are
parameters whose defaults are the collections team's published rules.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Days-past-due bands: exclusive upper bounds in days, each labelled
# "MENOS <bound>"; exactly 0 days is "AL DIA", anything from the last bound
# up, and unknown days, is "MAS DE 540".
BAND_BOUNDS = (30, 60, 90, 120, 180, 360, 540)
BAND_CURRENT = "AL DIA"
BAND_BELOW = "MENOS {bound}"
BAND_WORST = "MAS DE 540"

# Minimum-payment compliance labels and ratio thresholds.
COMPLIES_FULLY = "CUMPLE TOTAL"
COMPLIES_PARTIALLY = "CUMPLE PARCIAL"
DOES_NOT_COMPLY = "NO CUMPLE"
FULL_RATIO = Decimal("1")
PARTIAL_RATIO = Decimal("0.7")

# Agreement status labels.
WITH_AGREEMENT = "CON_ACUERDO"
WITHOUT_AGREEMENT = "SIN_ACUERDO"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def band_labels(bounds=BAND_BOUNDS) -> list[str]:
    """All band labels from best to worst."""
    return [BAND_CURRENT] + [BAND_BELOW.format(bound=b) for b in bounds] + [BAND_WORST]


def delinquency_band(days: Column | str, bounds=BAND_BOUNDS,
                     unknown_label: str | None = None) -> Column:
    """Band of days past due.

    0 is ``AL DIA``; below each bound (negatives fall in the first band) is
    ``MENOS <bound>``; the rest is ``MAS DE 540``. Unknown days fall in the
    worst band unless ``unknown_label`` names another.
    """
    d = _col(days)
    expr = F.when(d == 0, F.lit(BAND_CURRENT))
    for bound in bounds:
        expr = expr.when(d < bound, F.lit(BAND_BELOW.format(bound=bound)))
    if unknown_label is not None:
        expr = expr.when(d.isNull(), F.lit(unknown_label))
    return expr.otherwise(F.lit(BAND_WORST))


def minimum_payment_status(paid: Column | str, minimum: Column | str,
                           full_ratio: Decimal = FULL_RATIO,
                           partial_ratio: Decimal = PARTIAL_RATIO) -> Column:
    """Compliance of ``paid / minimum`` in exact decimal arithmetic.

    A zero or unknown minimum never complies. Above ``full_ratio`` is full
    compliance, from ``partial_ratio`` to ``full_ratio`` (both included) is
    partial. The ratio is compared by cross-multiplication with the sign of
    the minimum, so no rounded quotient decides a boundary case.
    """
    t = _col(paid)
    m = _col(minimum)
    full_at = m * F.lit(full_ratio).cast(DecimalType(10, 4))
    partial_at = m * F.lit(partial_ratio).cast(DecimalType(10, 4))
    positive = m > 0
    above_full = F.when(positive, t > full_at).otherwise(t < full_at)
    partial = F.when(positive, (t >= partial_at) & (t <= full_at)).otherwise(
        (t <= partial_at) & (t >= full_at))
    return (F.when(m.isNull() | (m == 0), F.lit(DOES_NOT_COMPLY))
            .when(above_full, F.lit(COMPLIES_FULLY))
            .when(partial, F.lit(COMPLIES_PARTIALLY))
            .otherwise(F.lit(DOES_NOT_COMPLY)))


def agreement_status(status: Column | str) -> Column:
    """``CON_ACUERDO`` when the status reads as the number 1, else ``SIN_ACUERDO``."""
    s = _col(status)
    is_one = F.coalesce(s.try_cast(DecimalType(38, 10)) == 1, F.lit(False))
    return F.when(is_one, F.lit(WITH_AGREEMENT)).otherwise(F.lit(WITHOUT_AGREEMENT))


def payment_label(num_payments: Column | str) -> Column:
    """1 when at least one approved amount was counted, else 0 (integer)."""
    return F.when(_col(num_payments) > 0, F.lit(1)).otherwise(F.lit(0)).cast("int")
