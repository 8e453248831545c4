"""Join keys: canonical identifiers and account numbers inside free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def canonical_digits(c: Column | str) -> Column:
    """Drop leading zeros from all-digit text, keeping one ``0`` for zeros.

    ``00123`` becomes ``123`` and ``000`` becomes ``0``; text with anything
    other than the digits 0-9 is returned unchanged, null stays null.
    """
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]+\z"), F.regexp_replace(c, "^0+(?=[0-9])", "")).otherwise(c)


def extract_key(c: Column | str) -> Column:
    """The first run of digits in the text, leading zeros kept; else null.

    ``TC-007-9`` gives ``007``. This is how an obligation's free text is
    matched to the account number that payments carry.
    """
    return F.regexp_substr(_col(c), F.lit("[0-9]+"))
