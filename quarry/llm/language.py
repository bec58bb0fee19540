"""Language identification of mixed texts, span by span.

The script of a word's letters narrows the languages it can belong to; character
trigrams then score it in each of them. A Viterbi pass over the words of a text
finds the best sequence of languages when every switch costs a penalty, which
labels foreign passages and passes over single foreign words. The document's
language is the one whose spans hold most letters.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import map_columns
from quarry.llm.training import bounded_sample, id_part
from quarry.sources.tables import load

WORD = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"
#: Labelled documents to learn from at most.
SAMPLE = 12_000
#: Cost of changing the language, in nats; a passage must gain this much twice.
SWITCH = 12.0
#: No word may speak louder than this for or against a language.
LOUDEST = 6.0
#: A language uses a script when at least this share of its words does.
SCRIPT_SHARE = 0.02
#: Words remembered at most. The common ones come early, and most others never come again.
MEMO = 150_000

#: First code points of Unicode script ranges, in order.
SCRIPTS = (
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0900, "indic"), (0x0E00, "thai"), (0x0E80, "other"), (0x10A0, "georgian"),
    (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"),
    (0x2C60, "latin"), (0x2C80, "other"), (0x3040, "kana"), (0x3100, "han"), (0xA000, "other"),
    (0xA720, "latin"), (0xA800, "other"), (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "other"),
    (0x20000, "han"),
)
_STARTS = [start for start, _ in SCRIPTS]


def words_of(text: str) -> list[str]:
    """The runs of letters of a text, in lower case; signs such as ½ or ² are no letters."""
    words = WORD.findall(text.lower())
    if "".join(words).isalpha():
        return words
    return [w for w in ("".join(filter(str.isalpha, w)) for w in words) if w]


def script(word: str) -> str:
    """The script of a word, by its first letter."""
    return SCRIPTS[bisect_right(_STARTS, ord(word[0])) - 1][1]


def trigrams(word: str) -> Iterator[str]:
    padded = f" {word} "
    return (padded[i:i + 3] for i in range(len(padded) - 2))


@dataclass
class LanguageModel:
    """Trigram log-probabilities of each language and the scripts it is written in."""

    languages: list[str]
    trigram_scores: dict[str, list[float]]
    scripts: dict[str, list[bool]]
    memo: dict[str, int] = field(default_factory=dict, repr=False)
    rows: np.ndarray | None = field(default=None, repr=False)

    def word_scores(self, word: str) -> list[float]:
        """Scores of a word in each language: 0 for the best, less for others."""
        known = [t for t in map(self.trigram_scores.get, trigrams(word)) if t]
        total = [sum(x) for x in zip(*known, strict=True)] or [0.0] * len(self.languages)
        written = self.scripts.get(script(word))
        if written:
            total = [t if w else -math.inf for t, w in zip(total, written, strict=True)]
        best = max(total)
        return [max(t - best, -LOUDEST) for t in total]

    def score_table(self, words: Sequence[str]) -> np.ndarray:
        """One row of language scores for each word; rows of the first ``MEMO`` words are kept."""
        if self.rows is None:
            self.rows = np.zeros((MEMO, len(self.languages)))
        memo, rare = self.memo, {}
        for w in set(words).difference(memo):
            if len(memo) < MEMO:
                self.rows[len(memo)] = self.word_scores(w)
                memo[w] = len(memo)
            else:
                rare[w] = self.word_scores(w)
        if not rare:
            return self.rows[[memo[w] for w in words]]
        table = self.rows[[memo.get(w, 0) for w in words]]
        for i, w in enumerate(words):
            if w in rare:
                table[i] = rare[w]
        return table

    def label(self, words: Sequence[str]) -> list[tuple[int, int, int]]:
        """Spans (first word, end word, language number) of the best sequence."""
        return best_spans(self.score_table(words)) if words and self.languages else []

    def rate(self, text: str | None) -> tuple[str, float, list[tuple[int, int, str]]]:
        """The language of most letters, its share of them, and all spans."""
        words = words_of(text or "")
        letters: Counter = Counter()
        spans = self.label(words)
        for a, b, language in spans:
            letters[language] += sum(map(len, words[a:b]))
        if not letters:
            return UNKNOWN, 0.0, []
        best = max(letters, key=lambda k: (letters[k], -k))
        return self.languages[best], letters[best] / sum(letters.values()), [(a, b, self.languages[k]) for a, b, k in spans]


def best_spans(scores: np.ndarray, switch: float = SWITCH) -> list[tuple[int, int, int]]:
    """Viterbi over rows of language scores with a fixed cost for each switch.

    If no stretch of words gains more than half a switch costs by leaving the
    overall best language, staying with it is optimal and the pass is not needed:
    a path with one switch can gain on both sides of it.
    """
    n, k = scores.shape
    top = int(scores.sum(axis=0).argmax())
    sums = np.vstack([np.zeros(k), np.cumsum(scores - scores[:, [top]], axis=0)])
    if (sums - np.minimum.accumulate(sums, axis=0)).max() <= switch / 2:
        return [(0, n, top)]
    value = [0.0] * k
    came: list[list[int]] = []
    for row in scores.tolist():
        best = max(range(k), key=value.__getitem__)
        switched = value[best] - switch
        came.append([j if value[j] >= switched else best for j in range(k)])
        value = [max(v, switched) + s for v, s in zip(value, row, strict=True)]
    language, spans, end = max(range(k), key=value.__getitem__), [], n
    for i in range(n - 1, -1, -1):
        before = came[i][language]
        if before != language and i:
            spans.append((i, end, language))
            language, end = before, i
    return [(0, end, language), *reversed(spans)]


def train(docs: DataFrame, key: str = "doc_id", lang: str = "lang", sample: int = SAMPLE) -> LanguageModel:
    """A model from the texts of ``docs`` whose ``lang`` is not null.

    At most ``sample`` documents are used, whatever the size of the table, which
    bounds the model.
    """
    known = docs.select(key, F.col(lang).alias("_lang"), "text").where("text is not null and _lang is not null")
    chosen = bounded_sample(known.select(key), key, sample)

    def count(languages: list, texts: list) -> Iterator[tuple]:
        grams, scripts = defaultdict(Counter), defaultdict(Counter)
        for language, text in zip(languages, texts, strict=True):
            for w, n in Counter(words_of(text)).items():
                scripts[language][script(w)] += n
                for t in trigrams(w):
                    grams[language][t] += n
        for kind, counts in (("trigram", grams), ("script", scripts)):
            yield from ((kind, language, f, n) for language, c in counts.items() for f, n in c.items())

    counted = map_columns(known.join(chosen, key).select("_lang", "text"), count, "kind string, lang string, feature string, n long")
    rows = counted.groupBy("kind", "lang", "feature").agg(F.sum("n").alias("n")).collect()
    languages = sorted({r.lang for r in rows})
    totals = {kind: Counter() for kind in ("trigram", "script")}
    counts: dict[str, dict[str, Counter]] = {kind: defaultdict(Counter) for kind in totals}
    for r in rows:
        totals[r.kind][r.lang] += r.n
        counts[r.kind][r.feature][r.lang] += r.n
    half = 0.5
    scores = {t: [math.log((c[x] + half) / (totals["trigram"][x] + half * len(counts["trigram"]))) for x in languages]
              for t, c in counts["trigram"].items() if sum(c.values()) > 1}
    scripts = {s: [c[x] >= SCRIPT_SHARE * totals["script"][x] for x in languages] for s, c in counts["script"].items()}
    return LanguageModel(languages, scores, {s: used for s, used in scripts.items() if any(used)})


SPANS = "array<struct<first_word:int,end_word:int,lang:string>>"


def label_documents(docs: DataFrame, model: LanguageModel, key: str = "doc_id") -> DataFrame:
    """``key``, ``lang_pred``, ``score`` (its share of the letters) and language ``spans`` of each text.

    Null texts and texts without letters are ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rate(keys: list, texts: list) -> Iterator[tuple]:
        for k, text in zip(keys, texts, strict=True):
            language, score, spans = shared.value.rate(text)
            yield k, language, score, [{"first_word": a, "end_word": b, "lang": x} for a, b, x in spans]

    return map_columns(docs.select(key, "text"), rate, f"`{key}` {docs.schema[key].dataType.simpleString()}, lang_pred string, score double, spans {SPANS}")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, from a model that never saw the held-out quarter of them."""
    docs = load(spark, data_dir, "documents")
    model = train(docs.where(id_part(4) != 2))
    return label_documents(docs, model).select("doc_id", (id_part(4) == 2).alias("held_out"), "lang_pred", "score", "spans")
