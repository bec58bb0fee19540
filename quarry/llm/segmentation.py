"""Sampled subword segmentation, reproducible for each row, and lossless decoding.

The pieces of a SentencePiece vocabulary that match a word form a lattice. Forward
filtering adds up the weight of all ways to reach each place in it; backward
sampling then walks from the end of the word to its start and draws each piece in
proportion to those sums, which draws whole segmentations with their exact
probabilities. No piece has a space behind another character, so a text is sampled
word by word, each with all spaces before it, and the lattice of a repeated word is
built once. Random numbers depend only on the row's key and the place in its text.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator, Sequence
from itertools import pairwise
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from quarry.llm.batches import map_columns
from quarry.sources.tables import load

SPACE = "▁"
MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
#: Digits that pieces treat as marks.
RAISED = "¹²³"
#: Below 1, less likely segmentations are drawn more often; at 0 all are equal.
SHARPNESS = 0.5
#: Lattice edges to keep between batches.
EDGES = 14_000_000
TINY = 1e-150


def _mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit numbers from distinct ones (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PieceVocabulary:
    """Pieces with their weights, and bytes for characters that no piece has.

    The vocabulary orders its pieces by frequency, so a piece's weight is its
    share under Zipf's law, to the power of ``sharpness``.
    """

    def __init__(self, path: str, sharpness: float = SHARPNESS) -> None:
        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.byte_ids, self.pieces, self.texts = {}, {}, [b""] * size
        normaliser = float(np.sum(1 / np.arange(1, size + 1)))
        for i in range(size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.texts[i] = bytes([int(piece[3:5], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                piece = piece.replace(SPACE, " ")
                self.pieces[piece] = (i | len(piece) << 16, (1 / (normaliser * (1 - model.get_score(i)))) ** sharpness)
                self.texts[i] = piece.encode()
        self.longest = max(map(len, self.pieces))
        self.trie: dict = {}
        for piece, value in self.pieces.items():
            node = self.trie
            for c in piece:
                node = node.setdefault(c, {})
            node[""] = value
        # A mark that no piece has behind a letter or digit starts a word of its own there.
        joined = {b for p in self.pieces for a, b in pairwise(p) if a.isalnum() and a not in RAISED and not b.isalnum()}
        marks = re.escape("".join(c for c in MARKS if c not in joined)) or "\n"
        self.words = re.compile(rf" *+(?=[^ \n])(?:[^\w \n]|[_{RAISED}])*[^\W_{RAISED}]*(?:(?![{marks}])(?:[^\w \n]|[_{RAISED}])+[^\W_{RAISED}]*)*| +|\n")
        known = "".join(re.escape(p) for p in self.pieces if len(p) == 1)
        self.unknown = re.compile(f"[^{known}]")

    def decode(self, ids: Sequence[int]) -> str:
        """The text that ``ids`` came from; the first word's space is not part of it."""
        texts = self.texts
        return b"".join([texts[i] for i in ids])[1:].decode(errors="replace")

    def lattice(self, word: str) -> tuple[list[int], list[float], list[int]]:
        """The filtered lattice of a word.

        Places are characters, or single bytes of characters without a piece. For
        every place: how many edges reach it, and for each edge its weight and its
        code, which is the piece's length in places (high 16 bits) and its id.
        """
        if not self.unknown.search(word):
            return self._known_lattice(word)
        made: tuple[list, list, list] = ([], [], [])
        for part, other in zip(self.unknown.split(word), [*self.unknown.findall(word), ""], strict=True):
            single = [1 << 16 | self.byte_ids[b] for b in other.encode()]
            for whole, known, one in zip(made, self._known_lattice(part), ([1] * len(single), [1.0] * len(single), single), strict=True):
                whole += known + one
        return made

    def _known_lattice(self, word: str) -> tuple[list[int], list[float], list[int]]:
        """The lattice of characters that all are pieces themselves."""
        n, trie = len(word), self.trie
        weights: list[list[float]] = [[] for _ in range(n + 1)]
        codes: list[list[int]] = [[] for _ in range(n + 1)]
        reach = 1.0
        for start in range(n):
            if start:
                reach = sum(weights[start])
                if reach < TINY:  # only ratios matter
                    for later in weights[start + 1:start + self.longest]:
                        later[:] = [w / reach for w in later]
                    reach = 1.0
            node = trie
            for end in range(start, n):
                node = node.get(word[end])
                if node is None:
                    break
                if "" in node:
                    code, weight = node[""]
                    weights[end + 1].append(reach * weight)
                    codes[end + 1].append(code)
        return [len(c) for c in codes[1:]], [w for some in weights for w in some], [c for some in codes for c in some]


class Sampler:
    """Draws segmentations of many texts at once over remembered lattices."""

    def __init__(self, vocabulary: PieceVocabulary) -> None:
        self.vocabulary = vocabulary
        self.forget()

    def forget(self) -> None:
        self.words: dict[str, int] = {}
        self.places = np.zeros(0, dtype=np.int64)  # each word's number of places
        self.nodes = np.zeros(0, dtype=np.int64)  # and its last node
        self.first = np.zeros(0, dtype=np.int64)  # each node's first edge
        self.shares = np.zeros(0, dtype=np.float32)  # each edge's cumulative share within its node
        self.lengths, self.ids = np.zeros(0, dtype=np.int8), np.zeros(0, dtype=np.uint16)

    def _learn(self, words: Sequence[str]) -> None:
        counts, weights, codes, places = [], [], [], []
        for w in words:
            c, s, e = self.vocabulary.lattice(w)
            self.words[w] = len(self.words)
            places.append(len(c))
            counts += c
            weights += s
            codes += e
        counts, weights, codes = np.array(counts), np.array(weights), np.array(codes)
        first = np.cumsum(counts) - counts
        share = np.cumsum(weights / np.repeat(np.add.reduceat(weights, first), counts))
        share -= np.repeat(np.arange(len(counts)), counts)  # each node before adds up to 1
        share[first + counts - 1] = 1.0
        self.places = np.concatenate([self.places, np.array(places, dtype=np.int64)])
        self.nodes = np.concatenate([self.nodes, np.cumsum(places) + len(self.first) - 1])
        self.first = np.concatenate([self.first, first + len(self.shares)])
        self.shares = np.concatenate([self.shares, share.astype(np.float32)])
        self.lengths = np.concatenate([self.lengths, (codes >> 16).astype(np.int8)])
        self.ids = np.concatenate([self.ids, (codes & 0xFFFF).astype(np.uint16)])

    def sample(self, texts: Sequence[str], seeds: Sequence[int]) -> list[np.ndarray]:
        """Piece ids of each text, drawn with its seed."""
        if not texts:
            return []
        if len(self.shares) > EDGES:
            self.forget()
        split = [self.vocabulary.words.findall(" " + t) if t else [] for t in texts]
        if new := set().union(*split).difference(self.words):
            self._learn(sorted(new))
        at = np.array([self.words[w] for words in split for w in words], dtype=np.int64)
        places = self.places[at]
        ends = np.cumsum(places)
        per_text = np.array([len(words) for words in split], dtype=np.int64)
        borders = np.concatenate([[0], ends])[np.cumsum(per_text)]  # each text's end among all places
        begin = np.repeat(np.concatenate([[0], borders[:-1]]), per_text)
        seed = np.repeat(np.array(seeds, dtype=np.uint64), per_text)
        drawn = np.full(int(ends[-1]) if len(ends) else 0, -1, dtype=np.int32)
        node, end, left = self.nodes[at], ends, places
        while len(node):
            draw = _mixed(seed + (end - begin).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(11)
            draw = draw * 2.0 ** -53
            edge = self.first[node]
            above = np.flatnonzero(draw >= self.shares[edge])
            while len(above):  # a node's last share is 1, so the search ends there
                edge[above] += 1
                above = above[draw[above] >= self.shares[edge[above]]]
            drawn[end - 1] = self.ids[edge]
            step = self.lengths[edge]
            left = left - step
            more = left > 0
            node, end, begin, seed, left = (x[more] for x in (node - step, end - step, begin, seed, left))
        return [part[part >= 0] for part in np.split(drawn, borders[:-1])]


def row_seed(key: object, seed: int) -> int:
    return int.from_bytes(hashlib.blake2b(f"{seed}:{key}".encode(), digest_size=8).digest(), "little")


_samplers: dict[tuple[str, float], Sampler] = {}


def shared_sampler(path: str, sharpness: float) -> Sampler:
    """One sampler for each Python worker, which keeps its lattices."""
    if (path, sharpness) not in _samplers:
        _samplers[path, sharpness] = Sampler(PieceVocabulary(path, sharpness))
    return _samplers[path, sharpness]


def _model(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def sample_pieces(docs: DataFrame, key: str = "doc_id", text_col: str = "text", seed: int = 0,
                  sharpness: float = SHARPNESS, model: str | None = None) -> DataFrame:
    """``key``, the sampled piece ``ids`` of each text, and two checksums.

    ``text_crc32`` is of the text, ``decoded_crc32`` of what the ids decode to.

    The same key, text and ``seed`` always give the same ids; another seed draws
    anew, as for a second epoch. A null text has null ids, an empty one none.
    """
    path = _model(model)

    def run(keys: list, texts: list) -> Iterator[tuple]:
        sampler = shared_sampler(path, sharpness)
        for i in range(0, len(keys), 200):
            some, of = keys[i:i + 200], texts[i:i + 200]
            ids = sampler.sample([t or "" for t in of], [row_seed(k, seed) for k in some])
            for k, t, x in zip(some, of, ids, strict=True):
                if t is None:
                    yield k, None, None, None
                else:
                    yield k, x, crc32(t.encode()), crc32(sampler.vocabulary.decode(x.tolist()).encode())

    return map_columns(docs.select(key, text_col), run,
                       f"`{key}` {docs.schema[key].dataType.simpleString()}, ids array<int>, text_crc32 long, decoded_crc32 long")


def decode_pieces(encoded: DataFrame, ids_col: str = "ids", model: str | None = None) -> DataFrame:
    """``encoded`` with the ``text`` that its piece ids spell, exactly as it was; null ids give null."""
    path = _model(model)
    columns = [c for c in encoded.columns if c != "text"]
    place = columns.index(ids_col)

    def run(*values: list) -> Iterator[tuple]:
        vocabulary = shared_sampler(path, SHARPNESS).vocabulary
        for row in zip(*values, strict=True):
            yield *row, None if row[place] is None else vocabulary.decode(row[place])

    kept = encoded.select(*columns)
    return map_columns(kept, run, kept.withColumn("text", F.lit(None).cast("string")).schema)


def sampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampled pieces of every document, with checksums of its text and of what the pieces decode to."""
    pieces = sample_pieces(load(spark, data_dir, "documents"))
    return pieces.select("doc_id", "ids", F.size("ids").alias("n_pieces"), "text_crc32", "decoded_crc32")
