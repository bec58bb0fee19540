"""Fingerprints against whole shingle sets, and edited texts against plain string work."""

import hashlib
import random

import numpy as np
import pytest

from quarry.llm import fingerprints as fp
from quarry.llm.near_duplicates import shingles
from tests.conftest import write_tables

DOCS = "doc_id long, text string, fingerprint string, run int"


def words(rng, n):
    return " ".join(rng.choice("abcdefgh") * rng.randint(1, 4) + str(rng.randint(0, 99)) for _ in range(n))


def jaccard(a, b):
    a, b = set(shingles(a).tolist()), set(shingles(b).tolist())
    return len(a & b) / len(a | b) if a | b else 1.0


def test_likeness_is_exact_for_short_texts_and_close_for_long_ones():
    rng = random.Random(1)
    short, other = words(rng, 40), words(rng, 30)
    mixed = short[:len(short) // 2] + " " + other
    assert fp.likeness(fp.sketch(short), fp.sketch(mixed)) == jaccard(short, mixed) > 0
    off = []
    for _ in range(20):
        long = words(rng, 3000)
        edited = long[:len(long) * 3 // 4] + " " + words(rng, 700)
        off.append(fp.likeness(fp.sketch(long), fp.sketch(edited)) - jaccard(long, edited))
    assert max(map(abs, off)) < 0.1 and abs(np.mean(off)) < 0.02


def test_containment_between_unequal_texts():
    rng = random.Random(2)
    part, rest = words(rng, 1500), words(rng, 60_000)
    assert fp.containment(fp.sketch(part), fp.sketch(f"{rest} {part}")) > 0.97
    assert fp.containment(fp.sketch(part), fp.sketch(rest)) < 0.02
    assert fp.likeness(fp.sketch(part), fp.sketch(f"{rest} {part}")) < 0.05


@pytest.mark.parametrize("sizes", [(3, 9), (30, 60), (40, 4000), (5000, 6000)])
def test_merged_sketches_equal_the_sketch_of_all_shingles(sizes):
    rng = random.Random(3)
    a, b = (words(rng, n) for n in sizes)
    both = fp.trimmed(np.union1d(shingles(a), shingles(b)))
    assert (fp.merged(fp.sketch(a), fp.sketch(b)) == both).all()
    assert (fp.from_text(fp.as_text(both)) == both).all()


def expected(rows):
    order = sorted(rows, key=lambda r: r[0])
    for (i, text, *_), (_, after, *_) in zip(order, order[1:] + order[:1], strict=True):
        text, after = text or "", after or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        yield (i, len(text), hashlib.sha256(edited.encode()).hexdigest(), fp.as_text(fp.sketch(text)), fp.as_text(fp.sketch(edited)),
               fp.likeness(fp.sketch(text), fp.sketch(edited)), fp.likeness(fp.sketch(text), fp.sketch(after)))


def test_every_text_meets_the_next_one(spark, tmp_path):
    rng = random.Random(4)
    texts = [None, "", " ", "one", "日本語 🎈 text", words(rng, 20_000), *[words(rng, rng.randint(1, 200)) for _ in range(90)], *["the same text again and again"] * 60]
    ids = rng.sample(range(-10 ** 12, 10 ** 12), len(texts))
    rows = [(i, t, "x", 1) for i, t in zip(ids, texts, strict=True)]
    for some in (rows, rows[:1], rows[:2], []):
        folder = write_tables(spark, str(tmp_path), documents=(some, DOCS))
        assert sorted(tuple(r) for r in fp.document_fingerprints(spark, folder).collect()) == sorted(expected(some))


def test_repeated_and_missing_ids_follow_in_order(spark):
    docs = spark.createDataFrame([(1, "b b"), (1, "a a"), (None, "n n"), (2, "c c")], "doc_id long, text string")
    found = {(r.doc_id, r.fingerprint): r.edited_sha256 for r in fp.edit_fingerprints(docs).collect()}
    of = lambda i, text, edited: found[i, fp.as_text(fp.sketch(text))] == hashlib.sha256(edited.encode()).hexdigest()
    assert of(None, "n n", "n a") and of(1, "a a", "a b") and of(1, "b b", "b c") and of(2, "c c", "c n")
    assert fp.fingerprints(docs).where("doc_id = 2").first().fingerprint == fp.as_text(fp.sketch("c c"))
