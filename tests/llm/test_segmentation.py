"""Sampled segmentations: exact probabilities, reproducible draws, lossless decoding."""

import math
import os
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quarry.llm import segmentation
from tests.conftest import write_tables

DOCS = "doc_id long, text string, ids string"


@pytest.fixture(scope="module")
def sampler():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return segmentation.Sampler(segmentation.PieceVocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))


def all_segmentations(pieces, word):
    if not word:
        return [((), 1.0)]
    return [((i & 0xFFFF, *rest), w * p) for n in range(1, len(word) + 1) if word[:n] in pieces
            for i, w in [pieces[word[:n]]] for rest, p in all_segmentations(pieces, word[n:])]


@pytest.mark.parametrize("text", ["hat.", "  hat"])
def test_draws_follow_the_exact_distribution(sampler, text):
    n = 40_000
    exact = dict(all_segmentations(sampler.vocabulary.pieces, " " + text))
    total = sum(exact.values())
    drawn = Counter(tuple(x.tolist()) for x in sampler.sample([text] * n, [segmentation.row_seed(i, 0) for i in range(n)]))
    assert drawn.keys() <= exact.keys() and len(drawn) > 3
    for path, weight in exact.items():
        p = weight / total
        assert abs(drawn[path] - n * p) < 5 * math.sqrt(n * p * (1 - p)) + 1


def test_indentation_is_drawn_from_pieces_for_runs_of_spaces(sampler):
    texts = ["if x:\n" + " " * 8 + "return  y  \n"] * 2000
    drawn = sampler.sample(texts, [segmentation.row_seed(i, 0) for i in range(len(texts))])
    assert {b" " * 7, b" " * 8} <= {sampler.vocabulary.texts[i] for ids in drawn for i in ids.tolist()}
    assert {sampler.vocabulary.decode(ids.tolist()) for ids in drawn} == set(texts)


def test_long_words_keep_exact_ratios(sampler):
    """Rescaling far into a long word must not change its last choices."""
    def last_choice(word):
        counts, weights, codes = sampler.vocabulary.lattice(word)
        return codes[-counts[-1]:], [w / sum(weights[-counts[-1]:]) for w in weights[-counts[-1]:]]

    long, short = last_choice(" " + "ab" * 2000), last_choice(" " + "ab" * 50)
    assert long[0] == short[0] and long[1] == pytest.approx(short[1], abs=1e-6)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(alphabet=st.one_of(st.characters(exclude_categories=["Cs"]), st.sampled_from(" \n\t▁.,!ab"))), max_size=5), st.integers(0, 9))
def test_decoding_is_lossless(sampler, texts, seed):
    ids = sampler.sample(texts, [seed] * len(texts))
    assert [sampler.vocabulary.decode(x.tolist()) for x in ids] == texts


def test_a_row_does_not_depend_on_its_neighbours(sampler):
    alone = sampler.sample(["one more unbelievable story"], [7])[0].tolist()
    assert sampler.sample(["x", "one more unbelievable story", ""], [1, 7, 2])[1].tolist() == alone


def test_documents(spark, tmp_path, sampler):
    rows = [(1, "An unbelievable story\n" * 50, None), (2, None, "x"), (3, "", None), (4, " ▁ é\x00", None), (5, "a" * 200_000, None)]
    df = spark.createDataFrame(rows, DOCS)
    first, second = (segmentation.sample_pieces(df.repartition(n), seed=3) for n in (1, 4))
    assert {r.doc_id: r.ids for r in first.collect()} == {r.doc_id: r.ids for r in second.collect()}
    assert {r.doc_id: r.text for r in segmentation.decode_pieces(first).collect()} == {r[0]: r[1] for r in rows}
    folder = write_tables(spark, str(tmp_path), documents=(rows, DOCS))
    assert segmentation.sampled_documents(spark, folder).where("decoded_crc32 <> text_crc32").count() == 0
    assert segmentation.sampled_documents(spark, write_tables(spark, str(tmp_path), documents=([], DOCS))).count() == 0
