"""From raw documents to a training mix, in five stages.

Each stage takes the documents that the one before kept and works on all of
them. ``sf_dir`` is the folder with the ``labels`` and ``benchmark`` tables.

    spark = build_session()
    corpus_pipeline.run(spark, "/data/tables").write.parquet("/data/mix")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recaudo.llm import benchmark_templates, line_frequency, passage_quality, simhash_groups, source_mixing
from recaudo.llm.jobs import quality_model
from recaudo.session import materialize
from recaudo.sources.tables import load_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return passage_quality.accepted(docs, quality_model(spark, docs, sf_dir))


def cut_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that their source repeats."""
    return line_frequency.drop_boilerplate(docs, F.col("source"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash_groups.one_per_group(docs)


def drop_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark question."""
    return benchmark_templates.without_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the weights of their sources ask for."""
    return source_mixing.mix_sources(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", cut_boilerplate),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmarks),
    ("source mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written and read."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
