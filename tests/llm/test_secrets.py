"""Secret scanning on texts and keys made up for these tests."""

import math
import random
import re
import time
from collections import Counter

from quarry.llm import secrets
from tests.conftest import write_tables

DOCS = "doc_id long, text string, base string"
RANDOM = "q7Zr2LmX9vB4nT8kWc3pYd6H"  # made up


def plain_entropy_spans(run):
    """Every window's entropy computed afresh, windows joined where they overlap or touch."""
    w, spans = secrets.WINDOW, []
    for i in range(len(run) - w + 1):
        counts = Counter(run[i:i + w])
        bits = -sum(c / w * math.log2(c / w) for c in counts.values())
        kind = secrets.character_class(counts)
        if kind and bits >= secrets.THRESHOLDS[kind] - 1e-12:
            if spans and i <= spans[-1][1]:
                spans[-1][1] = i + w
            else:
                spans.append([i, i + w])
    return [tuple(s) for s in spans]


def test_incremental_entropy_matches_plain():
    rng = random.Random(4)
    for alphabet in ("0123456789abcdef", "ABCDEF0123456789", "abcXYZ019+/", "aaaaaaaaab1", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"):
        for n in (20, 21, 60, 300):
            run = "".join(rng.choice(alphabet) for _ in range(n)) + "a" * 30 + "".join(rng.choice(alphabet) for _ in range(n))
            assert list(secrets.random_stretches(run)) == plain_entropy_spans(run)


def test_base_formats():
    def spans(text):
        return [(k, text[a:b]) for k, a, b in secrets.base_spans(text)]

    assert spans('Pass PASSWORD = "hunter22x"') == [("assign", 'PASSWORD = "hunter22x')]
    assert spans("secret=token:abcdefgh") == []  # the first match takes "token" and fails
    assert spans("paſſword=abcdefgh token:abc") == []
    assert spans("AKIA" + "A1" * 8) == [("access", "AKIA" + "A1" * 8)] and spans("AKIA" + "A1" * 7) == []
    assert spans("g" + "0a" * 12 + "z") == [("hex", "0a" * 12)] and spans("0a" * 11 + "f") == []


def test_allow_list_and_words():
    def extra(text):
        return [text[a:b] for _, a, b in secrets.entropy_spans(text, secrets.base_spans(text))]

    assert extra(f"key {RANDOM} end") == [RANDOM]
    assert extra(f"sha256 {RANDOM}") == []
    assert extra("123e4567-e89b-12d3-a456-426614174000") == []
    assert extra("Donaudampfschifffahrtsgesellschaft some/path/to-a/long_name/of-things 1234567890123456789012") == []


def test_crowded_texts_take_linear_time():
    text = f"{'0a' * 12} {RANDOM} " * 20_000
    start = time.perf_counter()
    assert len(secrets.entropy_spans(text, secrets.base_spans(text))) == 20_000
    assert time.perf_counter() - start < 20


def test_secrets_joined_to_known_formats():
    def extra(text):
        return [text[a:b] for _, a, b in secrets.entropy_spans(text, secrets.base_spans(text))]

    access, number = "AKIA" + "A1" * 8, "0a" * 12  # made up
    assert extra(f"{access}/{RANDOM}") == extra(f"/files/{number}/{RANDOM}") == ["/" + RANDOM]
    assert extra(f"{RANDOM}_{number}_{RANDOM}") == [RANDOM + "_", "_" + RANDOM]
    assert extra(f"sha1 {number}/{RANDOM}") == ["/" + RANDOM]
    assert extra(f"{number}/some/long/path/to/things {number}/123e4567-e89b-12d3-a456-426614174000 {number}-{RANDOM[:18]}") == []


def test_report(spark, tmp_path):
    rows = [(1, f"a {RANDOM} token: 'abcdef1' " + "0a" * 12, None), (2, None, None), (3, "", "x"), (4, "a" * 300_000, None)]
    out = {r.doc_id: r for r in secrets.document_secrets(spark, write_tables(spark, str(tmp_path), documents=(rows, DOCS))).collect()}
    assert (out[1].n_assign, out[1].n_access, out[1].n_hex) == (1, 0, 1)
    assert [s.split(":")[0] for s in out[1].spans.split(",")] == ["entropy", "assign", "hex"]
    assert out[2].spans == out[3].spans == "" and out[4].n_hex == 1
    assert re.fullmatch("[0-9a-f]{64}", out[2].base_sha256)
    assert secrets.document_secrets(spark, write_tables(spark, str(tmp_path), documents=([], DOCS))).count() == 0
