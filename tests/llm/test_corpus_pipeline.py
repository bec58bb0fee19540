"""The whole pipeline on a small made-up corpus with invented insults and numbers."""

import os
import random

import pytest

import corpus_pipeline
from tests.conftest import write_tables

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def corpus():
    rng = random.Random(12)
    words = {"en": "the river was calm and they walked along with their friends before it opened again this morning".split(),
             "de": "der fluss war ruhig und sie gingen mit ihren freunden entlang bevor er wieder heute öffnete".split()}
    rows = []
    for i in range(400):
        lang = "en" if i % 2 else "de"
        text = [rng.choice(words[lang]) + rng.choice(["", "", "", "er", "ly"]) for _ in range(50)]
        if i % 5 == 0:
            text[10:10] = ["vrokzug", "zwakkel"]
        rows.append((i, " ".join(text), lang, "s", 1))
    clean = rows[1][1]
    return rows + [(1001, clean, "en", "s", 1), (1002, clean + " again", "en", None, None), (1003, rows[2][1] + " ann@example.org", "de", "s", 1),
                   (1004, None, None, None, None), (1005, "12 34 !!", "en", "s", 8)]


def test_stages_and_run(spark, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    rows = corpus()
    folder = write_tables(spark, str(tmp_path), documents=(rows, DOCS), labels=([(i, int(i % 5 == 0)) for i in range(400)], "doc_id long, toxic int"))
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == [c.split()[0] for c in DOCS.split(", ")]
        kept.append({r.doc_id: r for r in docs.collect()})
    toxic, language, unique, redacted = kept
    assert not any(i in toxic for i in range(0, 400, 5)) and len(toxic) == 325
    assert language.keys() == toxic.keys() - {1004, 1005}
    assert unique.keys() == language.keys() - {1001, 1002, 1003}
    assert all(r.text == unique[i].text and r.n_chars == len(r.text) for i, r in redacted.items())
    packed = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in packed} == redacted.keys()
