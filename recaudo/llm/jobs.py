"""Jobs of this subpackage over a folder of Parquet tables.

``documents`` holds ``doc_id, text, source``; ``labels`` marks some of them
with ``quality``; ``benchmark`` holds ``item_id, text``; ``pages`` holds
``page_id, url, html``. Every job reads its whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recaudo.llm import (benchmark_templates, host_rules, line_frequency, main_text, passage_quality, ranked_search,
                         sequence_packing, simhash_groups, source_mixing, surrogates)
from recaudo.llm.token_trees import read_ranks
from recaudo.session import materialize
from recaudo.sources.tables import load_table

#: Labels whose id's CRC-32 leaves this remainder by four are never trained on.
HELD_OUT = 2
#: Stands in for the secret that a deployment passes to ``with_surrogates``.
SURROGATE_KEY = "change me"
#: Token id that ends every document in a packed sequence.
END_ID = 2


def _held_out(doc_id: str) -> Column:
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == HELD_OUT


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, whether it contains benchmark questions and which."""
    docs = load_table(spark, tables_dir, "documents")
    found = materialize(benchmark_templates.contaminations(docs, load_table(spark, tables_dir, "benchmark"))
                        .groupBy(F.col("id").alias("__id"), F.col("text_hash").alias("__hash"))
                        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"),
                             F.max("share").alias("share")), "contaminations")
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"))
    joined = rows.join(found, (F.col("text_hash") == F.col("__hash"))
                       & F.col("doc_id").eqNullSafe(F.col("__id")), "left")
    return joined.select("doc_id", F.col("share").isNotNull().alias("contaminated"), "item_ids", "share")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its SimHash in hexadecimal and its group's smallest id."""
    groups = simhash_groups.simhash_groups(load_table(spark, tables_dir, "documents"))
    return groups.select(F.col("id").alias("doc_id"),
                         F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def site_line_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the lines that their source repeats."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return line_frequency.with_dropped_lines(docs, F.col("source"))


def quality_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> passage_quality.PassageModel:
    """Model trained on the labels that are not held out."""
    labels = load_table(spark, tables_dir, "labels")
    return passage_quality.train(docs, labels.where(~_held_out("doc_id")))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the probability that it is of good quality."""
    docs = load_table(spark, tables_dir, "documents")
    scores = passage_quality.scored(docs, quality_model(spark, docs, tables_dir))
    return scores.select(F.col("id").alias("doc_id"), F.coalesce(_held_out("id"), F.lit(False)).alias("held_out"),
                         "score", (F.col("score") >= passage_quality.THRESHOLD).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many of its words the mix of all sources takes."""
    copies = source_mixing.mixed_copies(load_table(spark, tables_dir, "documents"))
    each = copies.withColumn("row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("n_rows"))))
    # Equal rows share their copies; the first ones take what is left over.
    taken = F.floor(F.col("copies") / F.col("n_rows")) + (F.col("row") <= F.col("copies") % F.col("n_rows")).cast("long")
    return each.select("doc_id", "size", "source_size", "target", (F.col("size") * taken).alias("taken"), "source")


def host_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its text measures and whether its source's rules keep it."""
    docs = load_table(spark, tables_dir, "documents")
    return host_rules.host_rule_verdicts(docs, F.col("source"))


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page, the text of its article."""
    return main_text.extract_main_text(load_table(spark, tables_dir, "pages"))


def private_data_surrogates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with personal data replaced by surrogates."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text")
    return surrogates.with_surrogates(docs, key=SURROGATE_KEY)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per piece of a document, its place in a training sequence and a checksum
    of its token ids."""
    pieces = sequence_packing.token_pieces(load_table(spark, tables_dir, "documents"), read_ranks(), END_ID)
    return sequence_packing.packed(pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids"))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per benchmark question, the documents that share most with it."""
    return ranked_search.ranked_documents(load_table(spark, tables_dir, "documents"),
                                          load_table(spark, tables_dir, "benchmark"))
