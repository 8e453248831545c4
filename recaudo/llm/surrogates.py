"""Surrogates for personal data, the same for the same person everywhere.

E-mail addresses, phone, card and account numbers, network addresses, keys,
passwords and titled names are found in the texts and replaced by invented ones
of the same kind and look: digits stay digits, cards stay valid, names keep
gender and script, keywords and punctuation stay. A surrogate follows from a
secret key and the entity's identity (its digits, or its letters in lower case),
so spellings of one entity get spellings of one surrogate. All surrogates
are checked against each other and against all real entities; where two would
coincide, one takes its next variant.

Everything is built-in column functions. A surrogate's first variant is worked out
in the row of the text; only the distinct entities are dealt between tasks for
the check, and only the few that need a later variant are joined to their texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recaudo.session import materialize

#: Titles that announce a name, by gender.
MALE_TITLES = "Mr|Mister|Sir|Herr|Monsieur|Señor|Sr|Don|Господин|г-н"
FEMALE_TITLES = "Mrs|Ms|Miss|Madam|Frau|Madame|Mme|Mlle|Señora|Señorita|Sra|Srta|Doña|Госпожа|г-жа"
SECRET_WORDS = "password|passwd|pwd|token|secret|api[_-]?key|access[_-]?key"
# Syllables that invented names are made of, by script.
SYLLABLES = {
    "latin": "ba bel cor dan del far gar hal jor kal lan mar nel or pal ren sal tor val wen".split(),
    "cyrillic": "ба бел вар гор дан зор кал лан мар нел ор пал рен сал тор фед хар яр лев мир".split(),
}
MAX_VARIANTS = 1000

_NAME = r"\p{Lu}[\p{L}'’-]++"
# Every entity starts where no letter or digit stands before, and each pattern
# reads a run of characters once.
_PATTERNS = {
    "email": r"(?<![._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++",
    "secret": rf"(?i:{SECRET_WORDS})\s{{0,3}}[=:]\s{{0,3}}[\"']?[^\s\"']{{6,}}+",
    "code": r"(?:AKIA|ASIA)[0-9A-Z]{16}(?![\p{L}\p{N}])|(?:ghp_|sk-)[\p{L}\p{N}_-]{20,}+",
    "iban": r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}])",
    "card": r"\d(?:[ -]?\d){12,18}(?!\d)",
    "address": r"(?<!\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)",
    "phone": r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\d)"
             r"|\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)|\d{3}[ .-]\d{3}[ .-]\d{4}(?!\d)",
    "number": r"\d{3}-\d{2}-\d{4}(?!\d)",
    "name": rf"(?:{MALE_TITLES}|{FEMALE_TITLES})\.?[ ]{_NAME}(?: {_NAME})?",
}
ENTITY = r"(?<![\p{L}\p{N}])(?:" + "|".join(_PATTERNS.values()) + ")"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` worked out once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _part(kind: str, value: Column) -> Column:
    return F.struct(F.lit(kind).alias("kind"), value.alias("value"))


def _split_off(mention: Column, kind: str, pattern: str) -> Column:
    """A part that stays, matched by ``pattern``, and the part to replace."""
    kept = F.regexp_extract(mention, pattern, 0)
    return F.array(_part("kept", kept), _part(kind, F.substring(mention, F.length(kept) + 1, F.length(mention))))


def _name_parts(mention: Column, title: Column) -> Column:
    names = F.split(F.substring(mention, F.length(title) + 1, F.length(mention)), " ")
    gender = F.when(F.rlike(title, F.lit(rf"^(?:{MALE_TITLES})\b")), "male").otherwise("female")
    first = F.struct(gender.alias("kind"), F.get(names, F.lit(0)).alias("value"))
    last = _part("surname", F.element_at(names, -1))
    return F.when(F.size(names) > 1, F.array(_part("kept", title), first, _part("kept", F.lit(" ")), last)
                  ).otherwise(F.array(_part("kept", title), last))


def _parts(mention: Column) -> Column:
    """What a mention is made of: text that stays, and entities by kind."""
    whole = lambda kind: F.array(_part(kind, mention))
    title = F.regexp_extract(mention, rf"^(?:{MALE_TITLES}|{FEMALE_TITLES})\.? ", 0)
    is_a = lambda kind: F.rlike(mention, F.lit(f"^(?:{_PATTERNS[kind]})$"))
    return (F.when(is_a("email"), whole("email"))
            .when(is_a("secret"), _split_off(mention, "letters", r"^[^=:]+[=:]\s*[\"']?"))
            .when(is_a("code"), _split_off(mention, "letters", r"^(?:AKIA|ASIA|ghp_|sk-)"))
            .when(is_a("iban"), _split_off(mention, "account", r"^[A-Z]{2}"))
            .when(is_a("card"), whole("card")).when(is_a("address"), whole("address"))
            .when(is_a("phone"), _split_off(mention, "digits", r"^(?:\+\d{1,3}(?=[ .(-]))?"))
            .when(is_a("number"), whole("digits")).otherwise(_name_parts(mention, title)))


def _identity(kind: Column, value: Column) -> Column:
    return F.when(kind.isin("card", "digits"), F.regexp_replace(value, r"\D", "")).when(
        kind.isin("letters", "account"), F.replace(value, F.lit(" "))).otherwise(F.lower(value))


def _draws(key: str, seed: Column, count: Column) -> Column:
    """``count`` numbers from 0 to 65535 that follow from key and seed."""
    # A digest gives 32 numbers of four hexadecimal digits.
    digests = _let(F.sha2(F.concat_ws("\x1f", F.lit(key), seed), 256), lambda start: F.transform(
        F.sequence(F.lit(0), F.floor(count / 32).cast("int")),
        lambda block: F.sha2(F.concat_ws("\x1f", start, block.cast("string")), 512)))
    return _let(digests, lambda found: F.transform(
        F.sequence(F.lit(0), F.greatest(count - 1, F.lit(0))), lambda i: F.conv(F.substring(
            F.get(found, F.floor(i / 32).cast("int")), i % 32 * 4 + 1, F.lit(4)), 16, 10).cast("int")))


def _pick(options: Column, draw: Column) -> Column:
    return F.substring(options, F.pmod(draw, F.length(options)) + 1, F.lit(1))


def _letters(text: Column, draws: Column) -> Column:
    """Digits for digits and letters for letters; hexadecimal stays so."""
    alphabet = F.when(F.rlike(text, F.lit("^[0-9a-fA-F]+$")), "abcdef").otherwise("abcdefghijklmnopqrstuvwxyz")
    return _let(alphabet, lambda letters: F.array_join(F.transform(F.split(text, ""), lambda c, i: (
        F.when(F.rlike(c, F.lit("[0-9]")), _pick(F.lit("0123456789"), F.get(draws, i)))
        .when(F.rlike(c, F.lit(r"\p{Lu}")), F.upper(_pick(letters, F.get(draws, i))))
        .when(F.rlike(c, F.lit(r"\p{L}")), _pick(letters, F.get(draws, i))).otherwise(c))), ""))


def _with_check_digit(digits: Column) -> Column:
    """The last digit set so that the sum of a card number's digits fits."""
    body = F.substring(digits, F.lit(1), F.length(digits) - 1)
    doubled = F.transform(F.split(F.reverse(body), ""), lambda d, i: F.when(
        i % 2 == 0, F.floor(d.cast("int") * 2 / 10) + d.cast("int") * 2 % 10).otherwise(d.cast("int")).cast("int"))
    total = F.aggregate(doubled, F.lit(0), lambda a, b: a + b)
    return F.concat(body, ((10 - total % 10) % 10).cast("string"))


def _invented_name(kind: Column, identity: Column, draws: Column, variant: Column) -> Column:
    cyrillic = F.rlike(identity, F.lit(r"\p{IsCyrillic}"))
    syllables = F.when(cyrillic, F.array(*map(F.lit, SYLLABLES["cyrillic"]))).otherwise(
        F.array(*map(F.lit, SYLLABLES["latin"])))
    # Later variants are longer, so there are always names left.
    count = F.lit(3) + F.floor(variant / 4).cast("int")
    stem = F.array_join(F.transform(F.slice(draws, F.lit(1), count), lambda d: F.get(
        syllables, F.pmod(d, F.size(syllables)))), "")
    ends_in_a = F.endswith(identity, F.lit("а"))
    ending = (F.when(kind == "male", F.when(cyrillic, "ан").otherwise("o"))
              .when(kind == "female", F.when(cyrillic, "а").otherwise("a"))
              .when(cyrillic, F.when(ends_in_a, "ова").otherwise("ов")).otherwise(""))
    return F.concat(stem, ending)


def _surrogate(key: str, kind: Column, identity: Column, variant: Column) -> Column:
    """The identity that takes the place of ``identity``."""
    seed = F.concat_ws("\x1f", kind, identity, variant.cast("string"))
    return _let(_draws(key, seed, F.length(identity) + 8 + variant),
                lambda draws: _surrogate_from(kind, identity, variant, draws))


def _surrogate_from(kind: Column, identity: Column, variant: Column, draws: Column) -> Column:
    octet = lambda i, low: (low + F.pmod(F.get(draws, F.lit(i)), F.lit(256 - low))).cast("string")
    local = F.substring_index(identity, "@", 1)
    host = F.array_join(F.transform(F.slice(draws, F.length(local) + 1, F.lit(8)),
                                    lambda d: _pick(F.lit("abcdefghijklmnopqrstuvwxyz"), d)), "")
    return (F.when(kind == "email", F.concat(_letters(local, draws), F.lit("@"), host, F.lit(".example.com")))
            .when(kind == "card", _with_check_digit(F.concat(
                F.substring(identity, 1, 1), F.substring(_letters(identity, draws), F.lit(2), F.length(identity)))))
            # Addresses from 240 on are given to nobody.
            .when(kind == "address", F.concat_ws(".", octet(0, 240), octet(1, 0), octet(2, 0), octet(3, 0)))
            .when(kind.isin("letters", "account", "digits"), _letters(identity, draws))
            .otherwise(_invented_name(kind, identity, draws, variant)))


def surrogate_table(entities: DataFrame, key: str) -> DataFrame:
    """``(kind, identity, surrogate, variant)``, one row for each distinct entity.

    No two entities of a kind share a surrogate and no surrogate is a real
    entity of the kind. Raises ``ValueError`` if a kind has no free variants.
    """
    real = materialize(entities.distinct(), "entities")
    table = real.withColumn("variant", F.lit(0))
    taken = real.select("kind", F.col("identity").alias("surrogate")).withColumn("real", F.lit(True))
    rank = F.row_number().over(Window.partitionBy("kind", "surrogate").orderBy("variant", "identity"))
    for _ in range(MAX_VARIANTS):
        made = table.withColumn("surrogate", _surrogate(key, F.col("kind"), F.col("identity"), F.col("variant")))
        checked = materialize(made.join(taken, ["kind", "surrogate"], "left").withColumn(
            "again", F.col("real").isNotNull() | (rank > 1)), "surrogates")
        if checked.where("again").isEmpty():
            return checked.select("kind", "identity", "surrogate", "variant")
        table = checked.select("kind", "identity", (F.col("variant") + F.col("again").cast("int")).alias("variant"))
    raise ValueError("too many entities of one kind for distinct surrogates")


def _dressed(kind: Column, value: Column, surrogate: Column) -> Column:
    """The surrogate in the spelling of this mention."""
    before = lambda i: F.length(F.regexp_replace(F.substring(value, F.lit(1), i), r"\D", ""))
    digits = F.array_join(F.transform(F.split(value, ""), lambda c, i: F.when(
        F.rlike(c, F.lit("[0-9]")), F.substring(surrogate, before(i) + 1, F.lit(1))).otherwise(c)), "")
    written = lambda i: F.length(F.replace(F.substring(value, F.lit(1), i), F.lit(" ")))
    spaced = F.array_join(F.transform(F.split(value, ""), lambda c, i: F.when(c == " ", c).otherwise(
        F.substring(surrogate, written(i) + 1, F.lit(1)))), "")
    capital = F.concat(F.upper(F.substring(surrogate, 1, 1)), F.substring(surrogate, F.lit(2), F.length(surrogate)))
    return (F.when(kind == "kept", value).when(kind.isin("card", "digits"), digits).when(kind == "account", spaced)
            .when(kind.isin("male", "female", "surname"),
                  F.when((F.length(value) > 1) & (value == F.upper(value)), F.upper(surrogate)).otherwise(capital))
            .otherwise(surrogate))


def _first_variant(key: str, mention: Column) -> Column:
    """The mention with every entity in it replaced by its first surrogate."""
    new = lambda part: _dressed(part["kind"], part["value"], F.when(part["kind"] != "kept", _let(
        _identity(part["kind"], part["value"]),
        lambda identity: _surrogate(key, part["kind"], identity, F.lit(0)))))
    return F.array_join(F.transform(_parts(mention), new), "")


def _later_variants(docs: DataFrame, text: Column, key: str) -> DataFrame:
    """``(__a, __b, __later)``: for texts with entities whose first surrogate
    was taken, the new spelling of such mentions by their place."""
    in_order = lambda at, value: F.transform(F.sort_array(F.collect_list(F.struct(at, value))), lambda x: x[value])
    found = materialize(
        docs.select(F.xxhash64(text).alias("__a"), F.hash(text).alias("__b"),
                    F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0)).alias("mentions"))
        .where(F.size("mentions") > 0).dropDuplicates(["__a", "__b"]), "mentions")
    places = found.select("__a", "__b", F.posexplode("mentions").alias("place", "mention"))
    parts = materialize(
        places.select("mention").distinct().select("mention", F.posexplode(_parts(F.col("mention"))).alias("at", "part"))
        .select("mention", "at", "part.*").withColumn("identity", _identity(F.col("kind"), F.col("value"))),
        "mention-parts")
    table = surrogate_table(parts.where("kind <> 'kept'").select("kind", "identity"), key)
    late = parts.join(table.where("variant > 0"), ["kind", "identity"], "left_semi").select("mention").distinct()
    spelled = (parts.join(materialize(late, "late-mentions"), "mention").join(table, ["kind", "identity"], "left")
               .withColumn("new", _dressed(F.col("kind"), F.col("value"), F.col("surrogate")))
               .groupBy("mention").agg(F.array_join(in_order("at", "new"), "").alias("new")))
    return materialize(places.join(materialize(spelled, "late-surrogates"), "mention").groupBy("__a", "__b").agg(
        F.map_from_entries(F.collect_list(F.struct("place", "new"))).alias("__later")), "late-texts")


def _same_names(piece: Column, names: Column) -> Column:
    """``piece`` with the given ``(old, new)`` names replaced as whole words."""
    word = lambda name: F.concat(F.lit(r"(?<![\p{L}\p{N}])\Q"), name["old"], F.lit(r"\E(?![\p{L}\p{N}])"))
    return F.aggregate(names, piece, lambda text, name: F.regexp_replace(text, word(name), name["new"]))


def with_surrogates(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with every entity in ``text_col`` replaced, and ``n_replaced``.

    A name that a title announces is also replaced where it stands alone in the
    same text. Texts without entities, null ones included, stay as they are.
    Repeated rows and equal texts get equal results; an empty table stays empty.
    A column ``n_replaced`` of ``docs`` gives way to the new one.
    """
    text = F.col(text_col)
    columns = [c for c in docs.columns if c != "n_replaced"]
    joined = docs.select(*columns).join(_later_variants(docs, text, key),
                                        (F.xxhash64(text) == F.col("__a")) & (F.hash(text) == F.col("__b")), "left")
    found = joined.withColumn("__mentions", F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0)))
    new = F.transform("__mentions", lambda mention, i: F.coalesce(
        F.element_at("__later", i), _first_variant(key, mention)))
    made = found.withColumn("n_replaced", F.greatest(F.size("__mentions"), F.lit(0))).withColumn(
        "__new", F.when(F.col("n_replaced") > 0, new))
    # A title and its names are words with one space between them, before and after.
    words = lambda mention: F.slice(F.split(mention, " "), F.lit(2), F.lit(2))
    none = F.array().cast("array<struct<old:string,new:string>>")
    titled = F.lit(rf"^(?:{MALE_TITLES}|{FEMALE_TITLES})\.? ")
    names = F.array_distinct(F.flatten(F.transform("__mentions", lambda mention, i: F.when(
        F.rlike(mention, titled), F.arrays_zip(words(mention).alias("old"), words(F.get("__new", i)).alias("new"))
    ).otherwise(none))))
    known = made.withColumn("__names", F.when(F.col("n_replaced") > 0, names))
    woven = F.array_join(F.transform(F.split(text, ENTITY, -1), lambda piece, i: F.concat(
        F.when(F.size("__names") > 0, _same_names(piece, F.col("__names"))).otherwise(piece),
        F.coalesce(F.get("__new", i), F.lit("")))), "")
    return known.withColumn(text_col, F.when(F.col("n_replaced") > 0, woven).otherwise(text)
                            ).select(*columns, "n_replaced")
