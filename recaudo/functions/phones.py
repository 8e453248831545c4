"""Phone number cleaning and classification.

A valid mobile has ten digits: ``7``, then ``0``-``5``, then eight more. A
valid landline has seven digits, the first ``1``-``5``. Country prefixes are
not removed, so ``+57 7012345678`` is not valid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MOBILE = "CELULAR"
LANDLINE = "FIJO"

MOBILE_PATTERN = "^7[0-5][0-9]{8}$"
LANDLINE_PATTERN = "^[1-5][0-9]{6}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_phone(c: Column | str) -> Column:
    """Keep only the digits 0-9; empty results become null."""
    return F.nullif(F.regexp_replace(_col(c), "[^0-9]", ""), F.lit(""))


def is_mobile(c: Column | str, pattern: str = MOBILE_PATTERN) -> Column:
    return F.coalesce(_col(c).rlike(pattern), F.lit(False))


def is_landline(c: Column | str, pattern: str = LANDLINE_PATTERN) -> Column:
    return F.coalesce(_col(c).rlike(pattern), F.lit(False))


def classify_phone(c: Column | str) -> Column:
    """``CELULAR`` or ``FIJO`` for a cleaned number, otherwise null."""
    c = _col(c)
    return F.when(is_mobile(c), F.lit(MOBILE)).when(is_landline(c), F.lit(LANDLINE))


def phone_priority(type_col: Column | str) -> Column:
    """Sort key of a phone type: mobiles first, then landlines."""
    t = _col(type_col)
    return F.when(t == MOBILE, F.lit(0)).when(t == LANDLINE, F.lit(1))
