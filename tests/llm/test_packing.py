"""Packing puts every token into one place, within all limits and without padding."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from quarry.llm import packing
from quarry.llm.tokens import WordTokenizer
from tests.conftest import write_tables

DOCS = "doc_id long, text string, start string"


@pytest.fixture(scope="module")
def tokenizer_file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_word_memory_equals_whole_encoding(tokenizer_file):
    plain, fast = Tokenizer.from_file(tokenizer_file), WordTokenizer(tokenizer_file)
    texts = ["", " ", "The cat's HAT, l'été 12,5%\n\tdon't", "a\x00b \x00 c", "x\x1cy z", "é ́a  　日本 語", "<|endoftext|> a<|startoftext|>b",
             "ΣΑΣ ΟΔΟΣ.", "İstanbul \x85 \U0001f600‍\U0001f600", "the the the", "a퟿�"]
    for _ in range(2):
        assert [np.frombuffer(b, "<u4").tolist() for b in fast.encode(texts)] == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_latin_words_equal_whole_encoding(tokenizer_file):
    plain, fast, rng = Tokenizer.from_file(tokenizer_file), WordTokenizer(tokenizer_file), random.Random(6)
    letters = [chr(c) for c in range(0x21, 0x250) if not chr(c).isspace()]
    texts = ["".join(rng.choice(letters[:93] if i % 2 else letters) for _ in range(rng.randrange(1, 7))) for i in range(20_000)]
    assert [np.frombuffer(b, "<u4").tolist() for b in fast.encode(texts)] == [e.ids for e in plain.encode_batch(texts, add_special_tokens=False)]


def check(rows, totals, limits):
    docs, sequences = defaultdict(list), defaultdict(list)
    for key, start, length, ids, total, sequence, offset in rows:
        assert length > 0 and len(ids) == 4 * length and total == totals[key]
        docs[key].append((start, length))
        sequences[sequence].append((offset, length))
    for places in (*docs.values(), *sequences.values()):
        places.sort()
        assert [a for a, _ in places] == [0, *np.cumsum([n for _, n in places])[:-1]]
    assert {k: sum(n for _, n in v) for k, v in docs.items()} == totals
    lengths = [sum(n for _, n in v) for v in sequences.values()]
    assert all(n == limits.tokens or (n < limits.tokens and n & (n - 1) == 0) for n in lengths)
    assert max(len(v) for v in sequences.values()) <= limits.segments


@pytest.mark.parametrize("limits", [packing.Limits(64, 5, 64), packing.Limits(100, 3, 30), packing.Limits(1, 1, 1), packing.Limits()])
def test_packer(limits):
    rng = random.Random(5)
    packer, rows, totals = packing.Packer(limits), [], {}
    for k in range(300):
        n = rng.choice([1, 1, 7, 30, 64, 300])
        totals[k] = n
        rows += packer.add(packing.Example(k, bytes(4 * n), prompt=rng.randrange(n)))
    check([*rows, *packer.pack()], totals, limits)


def test_loss_limit_holds():
    limits = packing.Limits(50, 10, 20)
    packer, prompts = packing.Packer(limits), {k: 10 + k % 20 for k in range(40)}
    rows = [r for k, p in prompts.items() for r in packer.add(packing.Example(k, bytes(4 * 40), p))] + list(packer.pack())
    loss = defaultdict(int)
    for key, start, length, _, _, sequence, _ in rows:
        loss[sequence] += max(0, start + length - max(start, prompts[key]))
    assert max(loss.values()) <= 20


def test_packed_documents(spark, tmp_path, tokenizer_file):
    rows = [(1, None, None), (2, "", "x"), (3, "a cat sat " * 3000, None), (4, "one two", None), (5, "one two", None)]
    folder = write_tables(spark, str(tmp_path), documents=(rows, DOCS))
    out = packing.packed_documents(spark, folder).collect()
    totals = {1: 1, 2: 1, 3: 9001, 4: 3, 5: 3}
    check([(r.doc_id, r.start, r.length, bytes(4 * r.length), r.doc_tokens, r.sequence_id, r.offset) for r in out], totals, packing.Limits())
    assert packing.packed_documents(spark, write_tables(spark, str(tmp_path), documents=([], DOCS))).count() == 0
