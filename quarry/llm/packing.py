"""Packing tokenized examples into training sequences under several limits at once.

A sequence has room for so many tokens, segments and loss-bearing tokens. Every
task packs its own examples: a pool of waiting ones feeds one open sequence, and
the next to enter is the one whose demands point most in the direction of the room
left (their dot product). When none fits whole, one is cut to fill the sequence.
What remains at a task's end goes into sequences of power-of-two lengths, which
need no padding either. No rows move between tasks.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import map_partitions
from quarry.llm.tokens import WordTokenizer
from quarry.sources.tables import load

END_ID = 1
#: The pool is packed when it holds this many tokens or examples.
POOL_TOKENS = 500_000
POOL_EXAMPLES = 1000


@dataclass(frozen=True)
class Limits:
    """The room of one sequence."""

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048


@dataclass
class Example:
    """Token ids (4 bytes each); the first ``prompt`` tokens bear no loss; those before ``start`` are placed."""

    key: object
    ids: bytes
    prompt: int = 0
    start: int = 0

    @property
    def total(self) -> int:
        return len(self.ids) // 4

    def loss(self, start: int, end: int) -> int:
        return max(0, end - max(start, self.prompt))


Piece = tuple[Example, int, int]


class Packer:
    """Packs a stream of examples; yields rows (key, start, length, ids, doc_tokens, sequence_id, offset)."""

    def __init__(self, limits: Limits, first_sequence: int = 0) -> None:
        self.limits, self.sequence = limits, first_sequence
        self.pool: list[Example] = []
        self.waiting = 0

    def add(self, example: Example) -> Iterator[tuple]:
        self.pool.append(example)
        self.waiting += example.total
        if self.waiting > POOL_TOKENS or len(self.pool) > POOL_EXAMPLES:
            yield from self.pack(POOL_TOKENS // 2, POOL_EXAMPLES // 2)

    def pack(self, tokens_left: int = 0, examples_left: int = 0) -> Iterator[tuple]:
        """Fill sequences until no more than this much waits."""
        tokens = np.array([e.total - e.start for e in self.pool], dtype=float)
        loss = np.array([e.loss(e.start, e.total) for e in self.pool], dtype=float)
        count = len(self.pool)
        while count and (self.waiting > tokens_left or count > examples_left):
            pieces = self._fill(tokens, loss)
            self.waiting -= sum(b - a for _, a, b in pieces)
            count = int((tokens > 0).sum())
            yield from self._rows(pieces)
        self.pool = [e for e, n in zip(self.pool, tokens, strict=True) if n > 0]

    def _fill(self, tokens: np.ndarray, loss: np.ndarray) -> list[Piece]:
        """One sequence; placed tokens leave ``tokens`` and ``loss``."""
        room, segments, loss_room = self.limits.tokens, self.limits.segments, self.limits.loss_tokens
        pieces: list[Piece] = []
        while room and segments:
            fits = (tokens > 0) & (tokens <= room) & (loss <= loss_room)
            if fits.any():
                match = tokens * (room / self.limits.tokens ** 2) + loss * (loss_room / self.limits.loss_tokens ** 2)
                i = int(np.where(fits, match, -1.0).argmax())
                taken = int(tokens[i])
            else:
                i = int(tokens.argmax())
                taken = min(room, int(tokens[i] - loss[i]) + loss_room, int(tokens[i]))
                if taken <= 0:
                    break
            e = self.pool[i]
            pieces.append((e, e.start, e.start + taken))
            used = e.loss(e.start, e.start + taken)
            e.start += taken
            tokens[i] -= taken
            loss[i] -= used
            room, segments, loss_room = room - taken, segments - 1, loss_room - used
        return pieces

    def _rows(self, pieces: list[Piece]) -> Iterator[tuple]:
        """A full sequence as it is, any other cut into power-of-two lengths."""
        left = sum(b - a for _, a, b in pieces)
        size = left if left == self.limits.tokens else 1 << max(0, left.bit_length() - 1)
        offset = 0
        for e, a, b in pieces:
            while a < b:
                n = min(b - a, size - offset)
                yield e.key, a, n, e.ids[4 * a:4 * (a + n)], e.total, self.sequence, offset
                a, offset, left = a + n, offset + n, left - n
                if offset == size:
                    self.sequence += 1
                    offset, size = 0, 1 << max(0, left.bit_length() - 1)


PIECES = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def pack_texts(docs: DataFrame, key: str = "doc_id", text_col: str = "text", prompt_col: str | None = None,
               limits: Limits = Limits(), tokenizer: str | None = None) -> DataFrame:
    """The pieces that texts are cut into, each with its place in a sequence.

    A text's tokens are followed by the end id; tokens of ``prompt_col`` come first
    and bear no loss. Null texts count as empty. ``ids`` holds little-endian 32-bit
    token ids. Sequence ids are unique over all tasks, and the same rows in the
    same partitions always give the same result.
    """
    if min(limits.tokens, limits.segments, limits.loss_tokens) < 1:
        raise ValueError("every limit must be at least 1")
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    end = END_ID.to_bytes(4, "little")

    def run(batches: Iterator[list[list]]) -> Iterator[tuple]:
        words = shared_tokenizer(path)
        packer = Packer(limits, TaskContext.get().partitionId() << 40)
        for keys, texts, *prompts in batches:
            before = words.encode([p or "" for p in prompts[0]]) if prompts else [b""] * len(keys)
            for k, p, ids in zip(keys, before, words.encode([t or "" for t in texts]), strict=True):
                yield from packer.add(Example(k, p + ids + end, len(p) // 4))
        words.forget()
        yield from packer.pack()

    columns = [key, text_col] + ([prompt_col] if prompt_col else [])
    return map_partitions(docs.select(*columns), run, f"`{key}` {docs.schema[key].dataType.simpleString()}, {PIECES}")


_tokenizers: dict[str, WordTokenizer] = {}


def shared_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each Python worker."""
    if path not in _tokenizers:
        _tokenizers[path] = WordTokenizer(path)
    return _tokenizers[path]


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens, with a checksum of each piece's ids."""
    pieces = pack_texts(load(spark, data_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
