"""Column expressions for the collections business rules.

Every function here takes and returns ``pyspark.sql.Column`` objects built
from native Spark expressions, so they stay inside whole-stage code
generation and never call back into Python per row.
"""

from recaudo.functions.amounts import parse_amount, AMOUNT_TYPE
from recaudo.functions.keys import canonical_digits, extract_key
from recaudo.functions.phones import clean_phone, classify_phone, is_landline, is_mobile
from recaudo.functions.rules import (
    agreement_status,
    delinquency_band,
    minimum_payment_status,
    payment_label,
)

__all__ = [
    "AMOUNT_TYPE",
    "agreement_status",
    "canonical_digits",
    "classify_phone",
    "clean_phone",
    "delinquency_band",
    "extract_key",
    "is_landline",
    "is_mobile",
    "minimum_payment_status",
    "parse_amount",
    "payment_label",
]
