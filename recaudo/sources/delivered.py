"""Delivered text files held as a table of lines.

A delivery is a folder of three extracts (``EVOLUCION.txt``, ``PAGOS.txt``,
``TELEFONOS.txt``). Each file is stored as rows ``(archivo, linea,
contenido)``: its path, the line number from 1 (the header) and the line's
Latin-1 bytes. Reading a file here means:

* decode Latin-1 and drop one trailing carriage return; skip empty lines;
* split on the file's separator (tab, or ``|`` for payments) honouring
  double quotes: a field that starts with a quote runs to its closing quote
  and a doubled quote inside is one quote;
* normalise the header (trim, lowercase, spaces to ``_``, accents kept) and
  validate it: required columns present and no repeated names;
* quarantine data lines with more fields than the header, pad short lines
  with nulls, and turn missing-value tokens into null.

All of it is native column work on the lines table: fields are split with
one regular expression per line, headers are taken from line 1 of each file
and joined to that file's lines. A single very large file is spread over
many tasks like any other table; the only per-file state is its header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


OBLIGATIONS_FILE = "EVOLUCION"
PAYMENTS_FILE = "PAGOS"
PHONES_FILE = "TELEFONOS"

SEPARATORS = {OBLIGATIONS_FILE: "\t", PAYMENTS_FILE: "|", PHONES_FILE: "\t"}

# Required columns per file kind, in reporting order.
REQUIRED = {
    OBLIGATIONS_FILE: ["identificacion", "obligacion", "saldo_capital_mes", "pago_minimo",
                       "dias_mora", "estado_cliente"],
    PAYMENTS_FILE: ["cuenta", "pagos", "estado_pago"],
    PHONES_FILE: ["identificacion", "telefono"],
}

# Columns each reader returns, after ``archivo`` and ``linea``.
OUTPUT_COLUMNS = {
    OBLIGATIONS_FILE: ["identificacion", "obligacion", "saldo_capital_mes", "pago_minimo",
                       "dias_mora", "estado_cliente", "producto"],
    PAYMENTS_FILE: ["cuenta", "pagos", "estado_pago", "fecha_pago"],
    PHONES_FILE: ["identificacion", "telefono", "fuente"],
}

# Text that a delivered file uses for a missing value; each becomes null.
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Header renames applied after normalisation, per file kind.
RENAMES = {PHONES_FILE: {"telefono_1": "telefono"}}

_SPACE = r"[\p{IsWhite_Space}\x1C-\x1F]"


def _split_pattern(sep: str) -> str:
    s = "\\t" if sep == "\t" else "\\" + sep
    # Text after a closing quote belongs to the field.
    return f'{s}("(?:[^"]++|"")*+"[^{s}]*+|[^{s}]*+)'


def file_kind(archivo: Column) -> Column:
    """``EVOLUCION``, ``PAGOS`` or ``TELEFONOS`` from the file name."""
    name = F.upper(F.regexp_extract(archivo, r"([^/]+)\.[^./]+$", 1))
    return F.when(name.isin(*SEPARATORS), name)


def delivery_of(archivo: Column) -> Column:
    """The delivery: the path before the first ``/``."""
    return F.regexp_extract(archivo, "^([^/]*)/", 1)


def decoded_line(contenido: Column) -> Column:
    """Latin-1 text of the line without one trailing carriage return."""
    return F.regexp_replace(F.decode(contenido, "ISO-8859-1"), r"\r\z", "")


def split_fields(line: Column, kind: Column) -> Column:
    """Fields of a line, quotes honoured and removed.

    A separator is put before the line, so that every field follows one and
    no match is empty; an empty match would make the search skip a separator.
    """
    def fields(sep: str) -> Column:
        return F.regexp_extract_all(F.concat(F.lit(sep), line), F.lit(_split_pattern(sep)), 1)

    raw = F.when(kind == PAYMENTS_FILE, fields("|")).otherwise(fields("\t"))

    def unquote(f):
        quoted = r'(?s)^"((?:[^"]++|"")*+)"(.*)\z'
        inner = F.replace(F.regexp_extract(f, quoted, 1), F.lit('""'), F.lit('"'))
        return F.when(f.rlike(quoted), F.concat(inner, F.regexp_extract(f, quoted, 2))).otherwise(f)
    return F.transform(raw, unquote)


def normalize_name(name: Column) -> Column:
    """Trim white space, lowercase, each space to ``_``; accents kept."""
    trimmed = F.regexp_replace(name, f"^{_SPACE}+|{_SPACE}+\\z", "")
    return F.replace(F.lower(trimmed), F.lit(" "), F.lit("_"))


def _kind_map(values: dict) -> Column:
    """A per-kind literal chosen with the row's ``kind`` column."""
    expr = None
    for kind, value in values.items():
        lit = F.array(*[F.lit(v) for v in value]) if isinstance(value, list) else F.lit(value)
        expr = (F.when(F.col("kind") == kind, lit) if expr is None
                else expr.when(F.col("kind") == kind, lit))
    return expr


def _renamer(old: str, new: str):
    def rename(n: Column) -> Column:
        return F.when(n == old, F.lit(new)).otherwise(n)
    return rename


def decoded_lines(lines: DataFrame, kind_override: str | None = None) -> DataFrame:
    """Lines with kind, delivery, decoded text and split fields.

    The kind comes from the file name unless ``kind_override`` names it.
    """
    kind = F.lit(kind_override) if kind_override else file_kind(F.col("archivo"))
    text = decoded_line(F.col("contenido"))
    return (lines.select("archivo", "linea", kind.alias("kind"), delivery_of(F.col("archivo")).alias("entrega"),
                         text.alias("texto"))
            .withColumn("campos_lista", split_fields(F.col("texto"), F.col("kind"))))


def headers(decoded: DataFrame) -> DataFrame:
    """One row per file: normalised names, missing and repeated names, validity."""
    first = decoded.where(F.col("linea") == 1)
    names = F.transform(F.col("campos_lista"), normalize_name)
    for kind, renames in RENAMES.items():
        for old, new in renames.items():
            names = F.when(F.col("kind") == kind, F.transform(names, _renamer(old, new))).otherwise(names)
    with_names = first.select("archivo", "kind", "entrega", names.alias("columnas"))
    required = _kind_map(REQUIRED)
    missing = F.filter(required, lambda r: ~F.array_contains(F.col("columnas"), r))
    repeated = F.array_distinct(F.filter(
        F.col("columnas"), lambda n: F.size(F.filter(F.col("columnas"), lambda m: m == n)) > 1))
    checked = with_names.select(
        "archivo", "kind", "entrega", "columnas",
        F.coalesce(missing, F.array().cast("array<string>")).alias("faltantes"),
        repeated.alias("repetidas"))
    valid = (F.size("faltantes") == 0) & (F.size("repetidas") == 0) & F.col("kind").isNotNull()
    return checked.withColumn("valido", valid)


def data_lines(decoded: DataFrame, header_table: DataFrame) -> DataFrame:
    """Non-empty data lines of valid files with their header and field counts."""
    hdr = header_table.where("valido").select("archivo", "columnas")
    body = decoded.where((F.col("linea") > 1) & (F.col("texto") != ""))
    return (body.join(hdr, "archivo", "inner")
            .withColumn("campos", F.size("campos_lista"))
            .withColumn("esperados", F.size("columnas")))


def rejected(lines_with_header: DataFrame) -> DataFrame:
    """Over-long lines: more fields than the header."""
    return lines_with_header.where(F.col("campos") > F.col("esperados")).select(
        "archivo", "linea", F.col("campos").cast("int"), F.col("esperados").cast("int"),
        F.col("texto").alias("contenido"))


def field_value(name: str) -> Column:
    """Value of column ``name`` of the line, by its header position; null
    tokens and missing trailing fields are null."""
    pos = F.array_position(F.col("columnas"), F.lit(name))
    value = F.when(pos > 0, F.try_element_at(F.col("campos_lista"), pos.cast("int")))
    return F.when(value.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(value)


def accepted(lines_with_header: DataFrame, kind: str, with_delivery: bool = False) -> DataFrame:
    """Rows of the valid files of ``kind``: ``archivo``, ``linea`` and its columns."""
    rows = lines_with_header.where((F.col("kind") == kind) & (F.col("campos") <= F.col("esperados")))
    extra = ["entrega"] if with_delivery else []
    return rows.select(*extra, "archivo", "linea",
                       *[field_value(c).alias(c) for c in OUTPUT_COLUMNS[kind]])


def _extract_file(spark: SparkSession, path: str, kind: str) -> tuple[DataFrame, list[str]]:
    """Lines and header of one extract file; raises if the header is invalid."""
    decoded = decoded_lines(_numbered_lines(spark.read.option("lineSep", "\n").text(path)), kind_override=kind)
    header_table = headers(decoded)
    found = header_table.collect()
    if len(found) != 1:
        raise ValueError(f"{path}: expected one file with a header line, found {len(found)}")
    header = found[0]
    if not header["valido"]:
        raise ValueError(f"{path}: required columns missing: {list(header['faltantes'])}; "
                         f"repeated columns: {list(header['repetidas'])}")
    return data_lines(decoded, header_table), header["columnas"]


def read_extract_file(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Rows of one extract file of ``kind`` with every column of its header.

    The rules of delivered files apply: the header is normalised and checked
    before any row is read (a missing required column or a repeated name
    raises), lines with more fields than the header are left to
    ``rejected_extract_lines``, short lines are padded with nulls and
    missing-value tokens become null. The file is read as splittable text; one
    header row reaches the driver.
    """
    body, columns = _extract_file(spark, path, kind)
    kept = body.where(F.col("campos") <= F.col("esperados"))
    return kept.select(*[field_value(name).alias(name) for name in columns])


def rejected_extract_lines(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """The over-long lines that ``read_extract_file`` leaves out."""
    return rejected(_extract_file(spark, path, kind)[0])


def _numbered_lines(raw: DataFrame) -> DataFrame:
    """Number the lines of each file read by the text source (see
    ``lines_from_files``)."""
    rows = raw.select(
        F.regexp_extract(F.col("_metadata.file_path"), "([^/]+/[^/]+)$", 1).alias("archivo"),
        F.spark_partition_id().alias("__task"),
        F.monotonically_increasing_id().alias("__pos"),
        F.col("value").cast("binary").alias("contenido"))
    segments = rows.groupBy("archivo", "__task").agg(
        F.min("__pos").alias("__start"), F.count(F.lit(1)).alias("__rows"))
    earlier = Window.partitionBy("archivo").orderBy("__task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = segments.select("archivo", "__task", "__start",
                              F.coalesce(F.sum("__rows").over(earlier), F.lit(0)).alias("__offset"))
    numbered = rows.join(offsets, ["archivo", "__task"])
    linea = F.col("__offset") + (F.col("__pos") - F.col("__start")) + 1
    return numbered.select("archivo", linea.cast("long").alias("linea"), "contenido")


def lines_from_files(spark: SparkSession, root: str,
                     pattern: str = "{EVOLUCION,PAGOS,TELEFONOS}.txt") -> DataFrame:
    """The lines table ``(archivo, linea, contenido)`` of delivered files.

    Reads every ``<root>/<delivery>/<file>`` matching ``pattern``;
    ``archivo`` is ``<delivery>/<file>``. Files are split across tasks like
    any text input: lines are cut at line feeds only, their bytes are kept
    exactly (Latin-1 included; the text reader does not decode them) and
    empty lines stay. Line numbers come from the reading order: within a
    task rows follow the file, and a file's pieces are read by tasks in
    file order, so each (file, task) segment is counted, the counts are
    turned into starting offsets per file (a table of one row per segment)
    and every row gets ``offset + position in segment + 1``.
    """
    raw = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true")
           .option("pathGlobFilter", pattern).text(root))
    return _numbered_lines(raw)
