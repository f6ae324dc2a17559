"""The corpus pipeline and its stages on small made-up documents with odd rows."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, component_id string, row string, first int"
NOTICE = "This notice stands on very many sites."


def prose(seed, n=60):
    pick = random.Random(seed)
    return " ".join(f"word{pick.randint(0, 4000)}" for _ in range(n)) + "."


GOOD = {k: prose(k) for k in range(100)}
NOISE = {k: prose(k).replace(" ", "### ") for k in range(100, 160)}
PASSAGE = prose(999, 30)
OTHERS = {200: GOOD[3] + " Tail.", 201: GOOD[3], 202: f"{prose(202)} {PASSAGE} {prose(203)}", 203: PASSAGE,
          **{k: f"{prose(k)}\n{NOTICE}" for k in range(210, 218)}}
ODD = {300: None, 301: "", 302: " \n\t ", 303: "word " * 9000}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    texts = {**GOOD, **NOISE, **OTHERS, **ODD}
    rows = [(i, t, None if i % 9 == 0 else "en", f"s{i}", len(t) if t is not None else None, "c", "r", i)
            for i, t in texts.items()]
    spark.createDataFrame(rows + [rows[0]], SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(k, int(k < 100)) for k in range(160)] + [(7, None), (None, 1)],
                          "doc_id bigint, quality int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, PASSAGE), (2, None), (3, "")],
                          "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def ids(df):
    return {r["doc_id"] for r in df.select("doc_id").collect()}


def test_quality_stage_drops_noise_and_keeps_prose(spark, docs, folder):
    kept = corpus_pipeline.keep_good_quality(spark, docs, folder)
    assert kept.columns == docs.columns
    assert not ids(kept) & set(NOISE) and set(GOOD) <= ids(kept)


def test_line_stage_removes_the_notice_from_all_but_the_first(spark, docs, folder):
    cleaned = corpus_pipeline.drop_boilerplate_lines(spark, docs, folder)
    assert cleaned.columns == docs.columns and cleaned.count() == docs.count()
    got = {r["doc_id"]: (r["text"], r["n_chars"]) for r in cleaned.collect()}
    for i, text in {**GOOD, **NOISE, **OTHERS, **ODD}.items():
        want = text.removesuffix("\n" + NOTICE) if i in range(211, 218) else text
        assert got[i] == (want, None if want is None else len(want))


def test_near_duplicate_stage_keeps_one_of_each_group(spark, docs, folder):
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, folder)
    assert kept.columns == docs.columns
    assert ids(docs) - ids(kept) == {200, 201}


def test_benchmark_stage_drops_documents_with_passages(spark, docs, folder):
    kept = corpus_pipeline.drop_contaminated(spark, docs, folder)
    assert kept.columns == docs.columns
    assert ids(docs) - ids(kept) == {202, 203}


def test_stages_on_an_empty_table(spark, docs, folder):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0


def test_whole_pipeline_packs_what_every_stage_keeps(spark, folder):
    packed = ids(corpus_pipeline.run(spark, folder))
    assert set(GOOD) | set(range(210, 218)) <= packed
    assert not packed & ({200, 201, 202, 203} | set(NOISE))
