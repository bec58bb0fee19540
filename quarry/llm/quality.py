"""Document quality rules: a threshold table compiled into one Spark projection.

Every measure is a built-in Spark expression over the whole text, so scoring is a
single pass without a shuffle or user function. A rule table is a list of
``Rule(name, measure, low, high)``; ``apply_rules`` turns it into one projection
that says which rules a document breaks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import load

WHITE = " \t\n\x0b\f\r"
WINDOW = 8

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "a", "is", "that", "it", "for", "on", "was", "with", "as", "be",
    "by", "this", "are", "at", "from", "or", "an",
    "der", "die", "das", "und", "ist", "von", "den", "mit", "für", "ein", "eine", "nicht", "sich", "auf",
    "le", "la", "les", "des", "et", "un", "une", "est", "pour", "que", "pas", "du", "de", "en",
    "el", "los", "las", "por", "para", "con", "del", "y", "se", "una", "al",
)


@dataclass(frozen=True)
class Rule:
    """A document breaks the rule when ``measure`` lies outside [low, high]."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None


RULES = (
    Rule("word_length", "mean_word_chars", 2.0, 15.0),
    Rule("symbols", "symbols_per_word", high=0.2),
    Rule("stop_words", "stop_word_share", low=0.03),
    Rule("repeated_lines", "dup_line_share", high=0.5),
    Rule("stutter", "stutter_share", high=0.5),
    Rule("shouting", "exclamations_per_word", high=0.5),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` over ``value``, which is computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The words (runs of anything but ASCII white space) of ``text``, as an array."""
    trimmed = F.btrim(text, F.lit(WHITE))
    return F.when(F.length(trimmed) == 0, F.array().cast("array<string>")).otherwise(
        F.split(trimmed, "[ \\t\\n\\x0B\\f\\r]+"))


def repeated_window_words(words: Column, width: int = WINDOW) -> Column:
    """How many words lie in a ``width``-word window that occurs at least twice.

    Windows are compared by 64-bit hash, built from the word hashes by doubling
    (``width`` is a power of two). The hashes are sorted together with
    their positions, so equal windows meet as neighbours; each repeated window
    then covers the words up to the next repeated one, at most ``width``. Time is
    n log n in the number of words; a text without repeats stops at the distinct
    count.
    """
    def joined(step: int) -> Callable[[Column], Column]:
        return lambda h: F.zip_with(F.slice(h, 1, F.size(h) - step), F.slice(h, 1 + step, F.size(h) - step),
                                    lambda a, b: F.xxhash64(a, b))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    step = 1
    while step < width:
        hashes = _let(hashes, joined(step))
        step *= 2

    def covered(h: Column) -> Column:
        pairs = F.sort_array(F.transform(h, lambda v, i: F.struct(v.alias("h"), i.alias("i"))))

        def marked(s: Column) -> Column:
            n = F.size(s)
            follow = F.zip_with(F.slice(s, 1, n - 1), F.slice(s, 2, n - 1), lambda a, b: F.when(
                a["h"] == b["h"], F.array(a["i"], b["i"])))
            return F.sort_array(F.array_distinct(F.flatten(F.filter(follow, lambda x: x.isNotNull()))))

        def spans(p: Column) -> Column:
            n = F.size(p)
            gaps = F.zip_with(F.slice(p, 1, n - 1), F.slice(p, 2, n - 1), lambda a, b: F.least(b - a, F.lit(width)))
            return F.aggregate(gaps, F.lit(width), lambda total, gap: total + gap)

        return _let(_let(pairs, marked), spans)

    return F.when(F.size(words) < width, F.lit(0)).otherwise(
        _let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h))))


def with_measures(docs: DataFrame, text_col: str = "text", stop_words: Sequence[str] = STOP_WORDS) -> DataFrame:
    """``docs`` with a struct column ``measures`` of counts and ratios of its text.

    A null text counts as empty: all counts and ratios are 0.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.btrim(x, F.lit(WHITE))) > 0)
    stop = F.array(*[F.lit(w) for w in stop_words])

    def counts(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            F.length(F.regexp_replace(text, "[^!]+", "")).cast("long").alias("n_exclamations"),
            _let(lines, lambda x: F.struct(
                F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("dup"))).alias("lines"),
            F.size(F.filter(F.transform(w, F.lower), lambda x: x.isin(*stop_words))).cast("long").alias("n_stop_words"),
            F.size(F.filter(F.zip_with(w, F.slice(w, 2, F.greatest(F.size(w), F.lit(1))), lambda a, b: a == b), lambda x: x))
            .alias("n_stutters"),
            repeated_window_words(w).cast("long").alias("n_repeat_words"))

    def ratios(c: Column) -> Column:
        per_word = lambda x: F.when(c["n_words"] > 0, x / c["n_words"]).otherwise(0.0)
        return F.struct(
            *[c[k].alias(k) for k in ("n_words", "word_chars", "n_symbols", "n_repeat_words")],
            c["lines"]["dup"].cast("long").alias("n_dup_lines"),
            per_word(c["word_chars"]).alias("mean_word_chars"),
            per_word(c["n_symbols"]).alias("symbols_per_word"),
            per_word(c["n_exclamations"]).alias("exclamations_per_word"),
            per_word(c["n_stop_words"]).alias("stop_word_share"),
            per_word(c["n_stutters"]).alias("stutter_share"),
            F.when(c["lines"]["n"] > 0, c["lines"]["dup"] / c["lines"]["n"]).otherwise(0.0).alias("dup_line_share"))

    return docs.withColumn("measures", _let(_let(words_of(text), counts), ratios))


def broken_rules(measures: Column, rules: Sequence[Rule] = RULES) -> Column:
    """The names of the rules that a ``measures`` struct breaks, compiled from the rule table."""
    tests = []
    for rule in rules:
        value = measures[rule.measure]
        outside = F.lit(False)
        if rule.low is not None:
            outside = outside | (value < rule.low)
        if rule.high is not None:
            outside = outside | (value > rule.high)
        tests.append(F.when(outside, F.lit(rule.name)))
    return F.array_compact(F.array(*tests)) if tests else F.array().cast("array<string>")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document.

    A text of under 20 words, or with over 30% of its words in repeated 8-word
    windows, fails outright (``base_failed``); the others are kept when they break
    no rule of ``RULES``. Null and empty texts fail.
    """
    docs = with_measures(load(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
    m = F.col("measures")
    failed = (m["n_words"] < 20) | (100 * m["n_repeat_words"] > 30 * m["n_words"])
    return (docs.select("doc_id", "measures", broken_rules(m).alias("broken_rules"), failed.alias("base_failed"))
            .select("doc_id", *[m[k].alias(k) for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
                    "base_failed", (~F.col("base_failed") & (F.size("broken_rules") == 0)).alias("kept"), "broken_rules"))
