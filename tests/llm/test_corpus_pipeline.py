"""The corpus pipeline on small tables made up for the test."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, n_dropped string, given int"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents with copies, a benchmark passage, toxic and missing texts, and columns named like helper columns."""
    path, draw = str(tmp_path_factory.mktemp("corpus")), random.Random(2)
    words = [f"word{i}" for i in range(3000)]
    text = lambda n: " ".join(draw.choices(words, k=n))
    item, line = text(30), text(12)
    docs = [(i, text(60)) for i in range(100)] + [(i, f"{text(40)} " + " ".join(draw.choices(["vile", "slur", "scum"], k=12))) for i in range(100, 140)]
    docs += [(200, docs[5][1]), (201, f"{text(50)} {item} {text(50)}"), (202, f"{line}\n{text(40)}"), (203, f"{text(40)}\n{line}"), (204, None), (205, ""), (None, text(50)), (None, None)]
    rows = [(i, t, "en", "web", len(t or ""), "own", "own", 7) for i, t in docs]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i >= 100)) for i in range(140)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_keeps_the_columns_and_decides(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    gone = {"toxicity": set(range(100, 140)), "repeated_lines": set(), "near_copies": {200, 205}, "benchmark": {201}}
    given = {r.doc_id: r for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, folder)
        assert found.columns == docs.columns
        rows = {r.doc_id: r for r in found.collect()}
        assert given.keys() - rows.keys() == gone[name], name
        assert all((r.row, r.n_dropped, r.given) == ("own", "own", 7) and r.n_chars == (len(r.text or "") if r.text is not None else r.n_chars) for r in rows.values())
        changed = {i for i, r in rows.items() if r.text != given[i].text and i is not None}
        assert changed == ({200, 203} if name == "repeated_lines" else set())
        assert stage(spark, docs.where("false"), folder).count() == 0


def test_the_whole_run(spark, folder):
    found = {r.doc_id: r.ids for r in corpus_pipeline.run(spark, folder).collect()}
    # The only line of 200 is a copy, so it ends as the first of the documents without words.
    assert {i for i in found if i is not None} == set(range(100)) | {200, 202, 203}
    assert all(len(found[i]) > 50 for i in range(100)) and found[200] == []
