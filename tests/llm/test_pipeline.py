"""The corpus pipeline over made-up documents, odd rows and clashing columns included."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from recaudo.llm import jobs

QUESTION = ("How many apples does Maria have left after she gives 12 of her 40 apples to Peter and then buys "
            "another 7 apples at the market near the old bridge?")
# Names that the operators use for columns of their own.
CLASHING = """
    id label quality score site pages line repeated n_dropped_lines text_hash fingerprint component_id root node count
    item_id window family slots share size source_size target copies n_rows rank weight turn host kept base_failed
    failure_rate n_words n_symbols mentions key bits parts t a b u v low
""".split()


def prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 9))) for _ in range(words)) + "."


def documents() -> list[tuple]:
    rng = random.Random(9)
    rows = [(i, prose(rng, 120) + "\nAll rights reserved by this site", "en", f"s{i % 3}", 0) for i in range(150)]
    rows += [(i, "BUY!! NOW$$$ " * 60, "en", "s1", 0) for i in range(200, 260)]
    rows += [(300 + i, rows[i][1].replace(".", " indeed."), "en", "s2", 0) for i in range(5)]
    rows += [(400, f"{prose(rng, 80)} {QUESTION} {prose(rng, 80)}", "en", "s0", 0)]
    return rows


ODD = [(None, None, None, None, None), (500, None, "en", "s1", 0), (501, "", "en", None, 0), (502, " \n\t", None, "s2", 0),
       (503, "x" * 300_000, "en", "s1", 0), (None, "no id", "en", "s1", 0), (0, "the same id", "en", "s1", 0)]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Writes a tables folder with the given documents."""
    def write(rows: list[tuple], clashing: bool = False) -> str:
        folder = str(tmp_path_factory.mktemp("tables"))
        docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
        if clashing:
            docs = docs.withColumns({name: F.lit("own") for name in CLASHING})
        docs.write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame([(r[0], int("BUY" not in r[1])) for r in documents()],
                              "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
        spark.createDataFrame([(1, QUESTION), (2, None)], "item_id long, text string").write.parquet(
            f"{folder}/benchmark.parquet")
        return folder
    return write


def test_mix_holds_clean_documents_only(spark, tables):
    folder = tables(documents())
    mix = corpus_pipeline.run(spark, folder)
    assert mix.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    rows = mix.collect()
    found = {r.doc_id for r in rows}
    assert found <= set(range(150)) and len(found) > 60
    assert all("rights reserved" not in r.text for r in rows)


def test_both_texts_of_a_repeated_id_survive(spark):
    rows = [r for r in documents()[::3] + ODD if r[0] == 0]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(r.text for r in kept) == sorted(r[1] for r in rows) and len(rows) == 2


def test_one_full_text_of_a_large_copy_group_survives(spark):
    rng = random.Random(4)
    frame = "\nAll rights reserved by this site"
    text = "\n".join(prose(rng, 80) for _ in range(5))
    near = [text.replace(word, "changed", 1) for word in rng.sample(text.split(), 20)]
    rows = [(i, text + frame, "s0") for i in range(980)] + [(980 + i, t + frame, "s0") for i, t in enumerate(near)]
    rows += [(2000 + i, prose(rng, 60) + frame, "s0") for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    cut = corpus_pipeline.cut_boilerplate(spark, docs, "")
    kept = {r.doc_id: r.text for r in corpus_pipeline.drop_near_duplicates(spark, cut, "").collect()}
    assert kept == {0: text} | {i: t.removesuffix(frame) for i, t, _ in rows if i >= 2000}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_odd_rows_and_clashing_columns(spark, tables, name, stage):
    rows = documents()[::3] + ODD + ODD[:3]
    folder = tables(rows, clashing=True)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = stage(spark, docs, folder)
    assert kept.dtypes == docs.dtypes
    found = kept.collect()
    assert found and {r.doc_id for r in found} <= {r[0] for r in rows} and all(r.label == "own" for r in found)
    assert stage(spark, docs.limit(0), folder).count() == 0


@pytest.mark.parametrize("job", [jobs.benchmark_contamination, jobs.near_duplicate_groups, jobs.site_line_frequency,
                                 jobs.quality_scores, jobs.host_verdicts, jobs.private_data_surrogates])
def test_jobs_return_every_odd_row(spark, tables, job):
    rows = documents()[::10] + ODD + ODD[:3]
    found = job(spark, tables(rows, clashing=True)).select("doc_id").collect()
    assert sorted((r.doc_id for r in found), key=str) == sorted((r[0] for r in rows), key=str)
