"""Phone cleaning, slot numbering and the wide phone layout.

Phones arrive one per row. The enriched table wants them as columns per
customer: ``celular_1``, ``celular_2``, ..., ``fijo_1``, ... Numbers are
ranked within customer and type in ascending text order; repeated numbers
take separate slots.

Ranking counts identical rows first and ranks distinct numbers with
``sum_before`` over phone-number prefix buckets, so neither a customer with
very many phones nor one number repeated very many times lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recaudo.functions.keys import canonical_digits
from recaudo.functions.phones import LANDLINE, MOBILE, classify_phone, clean_phone, phone_priority
from recaudo.operators.ranking import expand_copies, sum_before

# Leading characters of a cleaned number used to split a customer's phones
# into independently ranked buckets.
SLOT_BUCKET_PREFIX = 5


def classify_phones(phones: DataFrame, phone_col: str = "telefono_1") -> DataFrame:
    """Add ``telefono_limpio`` and ``tipo_telefono`` to every row."""
    cleaned = phones.withColumn("telefono_limpio", clean_phone(phone_col))
    return cleaned.withColumn("tipo_telefono", classify_phone("telefono_limpio"))


def valid_phones(phones: DataFrame, phone_col: str = "telefono_1") -> DataFrame:
    """Rows with a customer id and a valid mobile or landline number.

    The customer id loses leading zeros when all digits; the raw columns
    pass through. Rows with a null id are dropped because they can belong
    to no customer.
    """
    classified = classify_phones(phones, phone_col).withColumn(
        "identificacion", canonical_digits("identificacion"))
    return classified.where(F.col("identificacion").isNotNull() & F.col("tipo_telefono").isNotNull())


def sort_phones(valid: DataFrame) -> DataFrame:
    """Valid phones by customer, mobiles before landlines, then number.

    A global sort for presentation; slot numbering does not need it.
    """
    return valid.orderBy("identificacion", phone_priority("tipo_telefono"), "telefono_limpio")


def phone_slots(valid: DataFrame, scope: list[str] | None = None,
                bucket_prefix: int = SLOT_BUCKET_PREFIX) -> DataFrame:
    """Number each customer's phones within type and name their slots.

    ``n`` runs 1, 2, ... in ascending text order of ``telefono_limpio``;
    repeated numbers take consecutive slots; ``slot`` is the lowercase type,
    ``_`` and ``n``. Identical rows are first counted (so a number repeated
    very many times is one row), distinct numbers are ranked over
    number-prefix buckets, and the copies are expanded back.
    """
    scope = list(scope or [])
    group = [*scope, "identificacion", "tipo_telefono"]
    counts = valid.groupBy(*group, "telefono_limpio").agg(F.count(F.lit(1)).alias("__copies"))
    ranged = sum_before(counts, group, "telefono_limpio", "__copies",
                        bucket=F.substring("telefono_limpio", 1, bucket_prefix), name="__before")
    slots = expand_copies(ranged, "__copies", "__before", "n", [*group, "telefono_limpio"])
    return (slots.select(*group, "telefono_limpio", F.col("n").cast("int").alias("n"))
            .withColumn("slot", F.concat_ws("_", F.lower("tipo_telefono"), F.col("n").cast("string"))))


def first_phones(valid: DataFrame, per_type: int = 2, scope: list[str] | None = None) -> DataFrame:
    """One row per customer with the first ``per_type`` numbers of each type.

    Columns ``celular_1..k`` then ``fijo_1..k``; a missing slot is null. Spark
    keeps only the first rows of each group before the shuffle, so a customer
    with very many phones is no burden.
    """
    group = [*(scope or []), "identificacion"]
    n = F.row_number().over(Window.partitionBy(*group, "tipo_telefono").orderBy("telefono_limpio"))
    kept = valid.select(*group, "tipo_telefono", "telefono_limpio", n.alias("n")).where(F.col("n") <= per_type)
    slots = [(kind, i) for kind in (MOBILE, LANDLINE) for i in range(1, per_type + 1)]
    return kept.groupBy(*group).agg(*[
        F.max(F.when((F.col("tipo_telefono") == kind) & (F.col("n") == i), F.col("telefono_limpio")))
        .alias(f"{kind.lower()}_{i}") for kind, i in slots])


def slot_columns(valid: DataFrame) -> list[str]:
    """Slot column names the data needs, mobiles first, each type sorted as text.

    The widest slot of a type is the largest number of valid phones of that
    type for one customer: a plain aggregate, of which two rows reach the
    driver.
    """
    per_customer = valid.groupBy("identificacion", "tipo_telefono").agg(F.count(F.lit(1)).alias("k"))
    widest = {r["tipo_telefono"]: r["m"] for r in
              per_customer.groupBy("tipo_telefono").agg(F.max("k").alias("m")).collect()}
    names = []
    for kind in (MOBILE, LANDLINE):
        m = widest.get(kind) or 0
        names.append(sorted(f"{kind.lower()}_{i}" for i in range(1, m + 1)))
    return names[0] + names[1]


def phones_wide(valid: DataFrame) -> DataFrame:
    """Pivot valid phones to one row per customer and one column per slot.

    Mobile slots come first, then landline slots, each group sorted as text
    (``celular_10`` before ``celular_2``). The slot list comes from the data
    before the pivot, so the pivot needs no pass of its own to find values.
    One customer with many phones widens every row; ``phone_slots`` gives the
    same data as one row per phone.
    """
    columns = slot_columns(valid)
    if not columns:
        return valid.select("identificacion").distinct()
    return (phone_slots(valid).groupBy("identificacion").pivot("slot", columns)
            .agg(F.max("telefono_limpio")).select("identificacion", *columns))
