"""Toxic segments and held-out accuracy on invented words."""

import random
import time

from quarry.llm import toxicity
from tests.conftest import write_tables

DOCS = "doc_id long, text string, score string"
LABELS = "doc_id long, toxic int"


def plain_segments(scores):
    """Maximal scoring segments by definition: take the best, then search both sides."""
    def search(a, b):
        best = max(((sum(scores[i:j]), i - j, i, j) for i in range(a, b) for j in range(i + 1, b + 1)), default=(0, 0, 0, 0))
        if best[0] <= 1e-9:
            return []
        _, _, i, j = best
        return search(a, i) + [(i, j, round(best[0], 6))] + search(j, b)
    return search(0, len(scores))


def test_segments_match_the_definition():
    rng = random.Random(1)
    for _ in range(300):
        odds = [rng.choice([0, 0, 0, 1.37, 2.53, 4.19]) + rng.random() / 1000 for _ in range(rng.randrange(14))]
        odds = [o if o > 1 else 0.0 for o in odds]
        found = toxicity.maximal_segments([(i, o) for i, o in enumerate(odds) if o])
        expected = plain_segments([o - toxicity.DRIFT for o in odds])
        assert [(a, b, round(s, 6)) for a, b, s in found] == expected


def test_long_texts_take_linear_time():
    """Lone, growing and merging segments, in far more places than a quadratic scan could manage."""
    def seconds(n, odds):
        places = [(3 * i, odds(i)) for i in range(n)]
        start = time.perf_counter()
        toxicity.maximal_segments(places)
        return time.perf_counter() - start

    for odds in (lambda i: 2.0, lambda i: 3.5, lambda i: 2.0 + 4 * (i % 100 == 0), lambda i: 3.0 + (i % 2) / 100):
        assert seconds(300_000, odds) < 5


def test_a_passage_counts_though_its_words_stood_alone_before():
    bad = ["vrokzug", "zwakkel", "kwybber", "xulfing"]  # invented insults
    model = toxicity.ToxicityModel(dict.fromkeys(bad, 3.0))
    alone = [w for b in bad for w in [b, *["plain"] * 40]]
    assert model.segments(alone + bad)[-1] == (len(alone), len(alone) + 4, 8.0)
    assert [s for _, _, s in model.segments(["vrokzug"] * 100)] == [2.0] * 4  # repeats make no long segment


def corpus():
    rng = random.Random(2)
    plain = ["".join(rng.choice("aeioubdglmnrst") for _ in range(5)) for _ in range(300)]
    bad = ["vrokzug", "zwakkel", "kwybber", "xulfing"]  # invented insults
    rows, labels = [], []
    for i in range(900):
        words = [rng.choice(plain) for _ in range(60)]
        toxic = i % 5 == 0
        if toxic:
            for w in rng.sample(bad, 2):
                words.insert(rng.randrange(60), w)
        rows.append((i, " ".join(words), None))
        labels.append((i, int(toxic)))
    return rows + [(1000, None, "x"), (1001, "", None), (1002, "vrokzug " * 50_000, None)], labels + [(1000, 1), (5000, 0), (1001, None)]


def test_held_out_accuracy(spark, tmp_path):
    rows, labels = corpus()
    folder = write_tables(spark, str(tmp_path), documents=(rows, DOCS), labels=(labels, LABELS))
    out = {r.doc_id: r for r in toxicity.document_toxicity(spark, folder).collect()}
    assert len(out) == len(rows)
    held = [(out[i].predicted, t) for i, t in labels[:900] if out[i].held_out]
    assert len(held) > 200 and sum(p == t for p, t in held) / len(held) > 0.95
    assert out[1000].score == out[1001].score < 0.5 and out[1000].segments == []


def test_no_labels_and_empty_tables(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path), documents=([(1, "a b", None)], DOCS), labels=([], LABELS))
    assert [r.predicted for r in toxicity.document_toxicity(spark, folder).collect()] == [0]
    folder = write_tables(spark, str(tmp_path), documents=([], DOCS), labels=([], LABELS))
    assert toxicity.document_toxicity(spark, folder).count() == 0
