"""Language spans on made-up sentences, and the Viterbi pass against all paths."""

import itertools
import random

import numpy as np

from quarry.llm import language
from tests.conftest import write_tables

DOCS = "doc_id long, text string, lang string, spans string"
SENTENCES = {
    "en": "the weather was fine and they walked along the river with their friends this morning before the shops opened again",
    "de": "das wetter war schön und sie gingen heute morgen mit ihren freunden am fluss entlang bevor die geschäfte wieder öffneten",
    "ru": "погода была хорошая и они гуляли вдоль реки с друзьями сегодня утром пока магазины были ещё закрыты",
}


def test_viterbi_matches_all_paths():
    rng = random.Random(3)
    for _ in range(200):
        n, k = rng.randrange(1, 7), rng.randrange(1, 4)
        scores = np.array([[rng.uniform(-3, 0) for _ in range(k)] for _ in range(n)])
        spans = language.best_spans(scores, switch=1.0)
        assert [s[0] for s in spans] == [0, *[s[1] for s in spans[:-1]]] and spans[-1][1] == n
        value = lambda path: sum(scores[i, x] for i, x in enumerate(path)) - sum(a != b for a, b in itertools.pairwise(path))
        found = [x for a, b, x in spans for _ in range(a, b)]
        assert abs(value(found) - max(map(value, itertools.product(range(k), repeat=n)))) < 1e-9


def test_two_halves_are_not_labelled_as_a_third_language():
    scores = np.array([[0, -6, -2.9]] * 4 + [[-6, 0, -2.9]] * 4)
    assert language.best_spans(scores, switch=12.0) == [(0, 4, 0), (4, 8, 1)]


def rows():
    rng = random.Random(1)
    made = []
    for i in range(240):
        lang = list(SENTENCES)[i % 3]
        words = SENTENCES[lang].split()
        made.append((i, " ".join(rng.choice(words) for _ in range(30)), lang if i % 5 else None, "x"))
    mixed = SENTENCES["en"] + " " + SENTENCES["de"] + " " + SENTENCES["de"]
    return made + [(300, mixed, "en", None), (301, None, "de", None), (302, " 12 !! ", None, None), (303, "日本語", None, None), (305, "½ ² ①", None, None), (304, "the " * 60_000, None, None)]


def test_document_languages(spark, tmp_path):
    table = rows()
    out = {r.doc_id: r for r in language.document_languages(spark, write_tables(spark, str(tmp_path), documents=(table, DOCS))).collect()}
    assert len(out) == len(table)
    assert all(out[i].lang_pred == list(SENTENCES)[i % 3] for i in range(240))
    assert out[300].lang_pred == "de" and [s.lang for s in out[300].spans] == ["en", "de"] and 0.5 < out[300].score < 0.8
    assert [(out[i].lang_pred, out[i].score) for i in (301, 302, 305)] == [("und", 0.0)] * 3
    assert out[303].lang_pred in SENTENCES and out[304].lang_pred == "en"


def test_empty_table(spark, tmp_path):
    assert language.document_languages(spark, write_tables(spark, str(tmp_path), documents=([], DOCS))).count() == 0
