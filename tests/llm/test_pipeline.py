"""The corpus pipeline: every stage's decisions on invented documents, alone and in a row."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _prose(seed: int, words: int = 160) -> str:
    rng = random.Random(seed)
    return " ".join(f"{rng.choice('bcdfgklm')}{rng.choice('aeiou')}{rng.choice('nrst')}{rng.randrange(90)}" for _ in range(words))


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    shared = _prose(999, 60)
    texts = {i: _prose(i) for i in range(60)}                                         # clean
    texts |= {100 + i: " ".join(f"{w}###" for w in _prose(i).split()) for i in range(40)}  # junk
    texts |= {200: f"{texts[0]} end", 201: texts[1]}                                  # a near and an exact copy
    texts |= {300 + i: f"{_prose(300 + i)}\n{shared}\n{_prose(400 + i, 20)}" for i in range(3)}  # a shared passage
    texts |= {400: None, 401: ""}
    docs = spark.createDataFrame([(i, text, "en", "s", len(text or "")) for i, text in texts.items()], SCHEMA)
    labels = spark.createDataFrame([(i, int(i < 100), 0) for i in texts if i < 200 and i % 2], "doc_id long, quality int, toxic int")
    docs.write.parquet(os.path.join(folder, "documents.parquet"))
    labels.write.parquet(os.path.join(folder, "labels.parquet"))
    return folder, texts, shared


def _documents(spark, data):
    return spark.read.parquet(os.path.join(data[0], "documents.parquet"))


def test_bad_documents_go_and_clean_ones_stay(spark, data):
    kept = pipeline.keep_good_quality(spark, _documents(spark, data), data[0])
    assert kept.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    ids = {r.doc_id for r in kept.collect()}
    assert set(range(60)) | {300, 301, 302} <= ids and not ids & set(range(100, 140))


def test_no_task_fits_and_computes_statistics_at_once(spark, data, monkeypatch, capsys):
    fit = pipeline.quality.fit

    def explained(described, labels):
        described.explain()
        return fit(described, labels)

    monkeypatch.setattr(pipeline.quality, "fit", explained)
    pipeline.keep_good_quality(spark, _documents(spark, data), data[0])
    plan = capsys.readouterr().out
    assert "Physical Plan" in plan and "MapInArrow" not in plan


def test_packing_ships_its_slots_without_python_workers(spark, data, capsys):
    pipeline.pack_sequences(spark, _documents(spark, data), data[0]).explain()
    plan = capsys.readouterr().out
    assert "Physical Plan" in plan and "ExistingRDD" not in plan


def test_a_passage_stays_where_it_comes_first(spark, data):
    kept = pipeline.drop_repeated_lines(spark, _documents(spark, data), data[0])
    assert kept.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    rows = {r.doc_id: r for r in kept.collect()}
    assert [data[2] in rows[i].text for i in (300, 301, 302)] == [True, False, False]
    assert rows[301].n_chars == len(rows[301].text) and 201 not in rows
    assert rows[400].text is None and rows[401].text == ""


def test_one_document_of_each_class_stays(spark, data):
    kept = {r.doc_id for r in pipeline.keep_one_of_each_class(spark, _documents(spark, data), data[0]).collect()}
    assert kept == set(data[1]) - {200, 201}


def test_the_whole_pipeline_packs_what_the_stages_keep(spark, data):
    rows = pipeline.run(spark, data[0]).collect()
    ids = {r.doc_id for r in rows}
    assert set(range(60)) | {300, 301, 302} <= ids and not ids & {*range(100, 140), 200, 201}
    assert all(r.offset + r.length <= 2048 for r in rows)


def test_stages_pass_empty_tables_on(spark, data):
    none = _documents(spark, data).where("false")
    for _, stage in pipeline.STAGES:
        assert stage(spark, none, data[0]).count() == 0
