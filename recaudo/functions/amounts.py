"""Parsing of money and day counts written in the local format.

Extracts write amounts as ``$ 1.234.567,89``: a dot groups thousands and a
comma marks decimals. The rule deletes every ``$``, space and ``.``, turns
``,`` into ``.`` and reads what is left as a decimal number with an optional
leading minus. Anything else (``SIN DATO``, ``NA``, ``(5)``, ``1,2,3``, empty
text) is null. Values are exact decimals, rounded half up to the scale, so
sums and ratios carry no binary floating-point error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, NumericType

AMOUNT_TYPE = DecimalType(18, 2)

# What may remain after cleaning: optional minus, digits with an optional
# decimal part, or a bare decimal part.
_NUMBER_PATTERN = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_amount_text(c: Column | str) -> Column:
    """The text the amount rule would read, before the decimal cast."""
    return F.translate(_col(c), ",$ .", ".")


def parse_amount(c: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """Parse local-format amount text to ``decimal(precision, scale)``.

    Values that do not form a number, or overflow the precision, are null.
    """
    cleaned = clean_amount_text(c)
    return F.when(cleaned.rlike(_NUMBER_PATTERN), cleaned).try_cast(DecimalType(precision, scale))


def amount_column(df, name: str, precision: int = 18, scale: int = 2) -> Column:
    """Parse column ``name`` of ``df``; numeric columns are only cast.

    Text cleaning would corrupt values that are already numbers (``30.0``
    would lose its dot and become 300), so typed columns skip it.
    """
    dtype = df.schema[name].dataType
    if isinstance(dtype, NumericType):
        return F.col(name).try_cast(DecimalType(precision, scale))
    return parse_amount(F.col(name), precision, scale)
