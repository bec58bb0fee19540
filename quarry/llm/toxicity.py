"""Toxic passages: segments of a text whose words lean most to the toxic side.

Training counts, in labelled documents, how often each word and word beginning
occurs in toxic and in clean texts. Its log-odds use a Dirichlet prior taken from
the next shorter beginning, so a rare word leans as its relatives do and a common
one as its own counts say. Scoring scans a text once for all maximal scoring
segments. A segment's score counts as far as it exceeds what chance gives a text
of that length, which an extreme-value distribution fitted on clean texts says;
the sum over all segments becomes a probability by logistic calibration.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import map_columns
from quarry.llm.training import bounded_sample, id_part
from quarry.sources.tables import load

WORD = re.compile(r"[^\W\d_]+")
#: Lengths of the beginnings that a word's prior comes from, shortest first.
STEMS = (4, 5, 6)
#: Labelled documents to learn from at most; they are the ones with the lowest hash of their key.
SAMPLE = 40_000
#: Weight of the prior, in documents.
PRIOR = 4.0
#: Every word costs this much, so that only dense toxic wording makes a long segment.
DRIFT = 1.0
#: A repeated word counts again after this many words; passing them costs more than one word brings.
REPEAT = 30
LEAST_DOCS = 2
#: Words remembered at most. The common ones come early, and most others never come again.
MEMO = 100_000


def features(words: Iterable[str]) -> set[str]:
    """Distinct words and their beginnings; a beginning is marked by a star."""
    found = set(words)
    return found | {w[:k] + "*" for w in found for k in STEMS if len(w) > k}


def parents(feature: str) -> Iterator[str]:
    """The shorter beginnings of a word or beginning, longest first."""
    stem = feature.rstrip("*")
    return (stem[:k] + "*" for k in reversed(STEMS) if len(stem) > k)


@dataclass
class ToxicityModel:
    """Log-odds of words and beginnings, and the calibration of segment scores."""

    log_odds: dict[str, float]
    scale: float = 1.0
    log_k: float = 0.0
    intercept: float = 0.0
    slope: float = 1.0
    memo: dict[str, float] = field(default_factory=dict, repr=False)

    def word(self, word: str) -> float:
        """Log-odds of ``word``, or of its longest known beginning; 0 if it leans to the clean side."""
        known = self.memo.get(word)
        if known is None:
            table = self.log_odds
            known = max(0.0, next((table[f] for f in (word, *parents(word)) if f in table), 0.0))
            if len(self.memo) < MEMO:
                self.memo[word] = known
        return known

    def segments(self, words: Sequence[str]) -> list[tuple[int, int, float]]:
        """All maximal scoring segments as (first word, end word, score).

        Saying a word again within ``REPEAT`` words is no new evidence, and a
        passage that repeats one word would otherwise outweigh all others. Farther
        on the word counts again, so passages do not depend on the text before them.
        """
        get, slow = self.memo.get, self.word
        scores = [s if (s := get(w)) is not None else slow(w) for w in words]
        counts_from: dict[str, int] = {}
        positive = []
        for i, s in enumerate(scores):
            if s > DRIFT and i >= counts_from.get(words[i], 0):
                counts_from[words[i]] = i + REPEAT
                positive.append((i, s))
        return maximal_segments(positive)

    def excess(self, segment_scores: Iterable[float], n_words: int) -> float:
        """How far the segments of a text of ``n_words`` words exceed chance, in all."""
        chance = self.log_k + math.log(n_words or 1)
        return math.log1p(sum(max(0.0, self.scale * s - chance) for s in segment_scores))

    def rate(self, text: str | None) -> tuple[float, list[tuple[int, int, float]]]:
        """The probability that ``text`` is toxic, and its segments (in words)."""
        words = WORD.findall((text or "").lower())
        segments = self.segments(words)
        x = self.intercept + self.slope * self.excess((s for _, _, s in segments), len(words))
        return 1 / (1 + math.exp(-max(-40.0, min(40.0, x)))), segments


def maximal_segments(positive: Sequence[tuple[int, float]]) -> list[tuple[int, int, float]]:
    """All maximal scoring segments of a sequence given by its positive places.

    ``positive`` holds (place, log-odds) in order; each place costs ``DRIFT``, and
    so do all places between. A new segment joins the nearest earlier one that
    starts from a lower running total, if it also ends on a higher one. Each
    segment remembers that earlier one, so the search passes over those between,
    and time is linear.
    """
    open_segments: list[tuple[int, int, float, float, int]] = []  # first, end, total before, total after, the earlier one's place
    gained = 0.0
    for place, odds in positive:
        before = gained - DRIFT * place
        gained += odds
        first, end, after = place, place + 1, gained - DRIFT * (place + 1)
        earlier = len(open_segments) - 1
        while True:
            while earlier >= 0 and open_segments[earlier][2] >= before:
                earlier = open_segments[earlier][4]
            if earlier < 0 or open_segments[earlier][3] >= after:
                break
            first, _, before, _, next_earlier = open_segments[earlier]
            del open_segments[earlier:]
            earlier = next_earlier
        open_segments.append((first, end, before, after, earlier))
    return [(a, b, after - before) for a, b, before, after, _ in open_segments]


def log_odds(toxic: dict[str, int], clean: dict[str, int], n_toxic: int, n_clean: int) -> dict[str, float]:
    """Log-odds of each feature against the base rate, priors running down from beginnings to words.

    Counts are documents, and clean ones are weighted to the number of toxic ones.
    Features that say nothing beyond their prior are left out.
    """
    weight = n_toxic / n_clean if n_clean else 1.0
    share: dict[str, float] = {}
    table = {}
    for f in sorted(toxic.keys() | clean.keys(), key=lambda f: (not f.endswith("*"), len(f))):
        prior = next((share[p] for p in parents(f) if p in share), 0.5)
        a, b = toxic.get(f, 0), clean.get(f, 0) * weight
        share[f] = (a + PRIOR * prior) / (a + b + PRIOR)
        if abs(share[f] - prior) > 0.02:
            table[f] = math.log(share[f] / (1 - share[f]))
    return table


def calibrate(model: ToxicityModel, texts: Sequence[tuple[Sequence[float], int, int]]) -> None:
    """Fit the extreme-value scale on clean texts, then the logistic curve on all.

    ``texts`` holds (segment scores, number of words, toxic). The median and the
    90% quantile of the best segment of clean texts set the distribution's scale
    and place.
    """
    best = [(max(scores, default=0.0), n) for scores, n, toxic in texts if not toxic and n]
    if best:
        middle, high = np.quantile([s for s, _ in best], [0.5, 0.9])
        place = lambda q: -math.log(-math.log(q))
        model.scale = float(np.clip((place(0.9) - place(0.5)) / max(high - middle, 1e-6), 0.5, 2.0))
        model.log_k = model.scale * float(middle) - place(0.5) - math.log(float(np.median([n for _, n in best])))
    x = np.array([[1.0, model.excess(scores, n)] for scores, n, _ in texts] or [[1.0, 0.0]])
    y = np.array([toxic for _, _, toxic in texts] or [0], dtype=float)
    beta = np.zeros(2)
    for _ in range(30):  # Newton steps on the ridge-penalised likelihood
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), x.T @ (y - p) - 0.1 * beta)
        beta += np.clip(step, -2, 2)
    model.intercept, model.slope = float(beta[0]), max(0.0, float(beta[1]))


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", sample: int = SAMPLE) -> ToxicityModel:
    """A model from the rows of ``labels`` (``key``, ``toxic``) and their texts.

    At most ``sample`` labelled documents are used, whatever the size of the
    tables, which bounds the model. Three quarters of them give word counts, the
    last quarter the calibration. Rows without a label or text are left out.
    """
    chosen = bounded_sample(labels.where("toxic is not null").select(key, "toxic"), key, sample)
    known = (docs.select(key, "text").where("text is not null").join(chosen, key)
             .select("text", "toxic", (F.pmod("_order", F.lit(4)) == 0).alias("held")))

    def count(texts: list, labelled: list) -> Iterator[tuple]:
        counts = (Counter(), Counter())
        for text, toxic in zip(texts, labelled, strict=True):
            counts[toxic != 0].update(features(WORD.findall(text.lower())) | {""})
        for toxic, c in enumerate(counts):
            yield from ((f, toxic, n) for f, n in c.items())

    counted = map_columns(known.where("not held").select("text", "toxic"), count, "feature string, toxic int, n long")
    rows = (counted.groupBy("feature").agg(F.sum(F.expr("if(toxic = 0, n, 0)")).alias("clean"), F.sum(F.expr("if(toxic = 1, n, 0)")).alias("toxic"))
            .where(F.col("clean") + F.col("toxic") >= LEAST_DOCS).toPandas())
    toxic, clean = (dict(zip(rows["feature"], rows[k], strict=True)) for k in ("toxic", "clean"))
    n_toxic, n_clean = toxic.pop("", 0), clean.pop("", 0)
    model = ToxicityModel(log_odds(toxic, clean, n_toxic, n_clean))

    def rate(texts: list, labelled: list) -> Iterator[tuple]:
        for text, t in zip(texts, labelled, strict=True):
            words = WORD.findall(text.lower())
            yield [s for _, _, s in model.segments(words)], len(words), int(t != 0)

    held = map_columns(known.where("held").select("text", "toxic"), rate, "scores array<double>, n_words int, toxic int")
    calibrate(model, [tuple(r) for r in held.collect()])
    return model


SEGMENTS = "array<struct<first_word:int,end_word:int,score:double>>"


def score_documents(docs: DataFrame, model: ToxicityModel, key: str = "doc_id") -> DataFrame:
    """``key``, ``score`` and the toxic ``segments`` of each text; null texts rate as empty ones."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rate(keys: list, texts: list) -> Iterator[tuple]:
        for k, text in zip(keys, texts, strict=True):
            score, segments = shared.value.rate(text)
            yield k, score, [{"first_word": a, "end_word": b, "score": s} for a, b, s in segments]

    return map_columns(docs.select(key, "text"), rate, f"`{key}` {docs.schema[key].dataType.simpleString()}, score double, segments {SEGMENTS}")


TOXIC = 0.7


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, from a model that never saw the held-out third of them."""
    docs = load(spark, data_dir, "documents")
    model = train(docs, load(spark, data_dir, "labels").where(id_part(3) != 1))
    return score_documents(docs, model).select(
        "doc_id", (id_part(3) == 1).alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"), "segments")
