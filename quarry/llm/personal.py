"""Personal data: fixed formats, and identifiers found through the contexts they share.

Mail addresses, IP addresses, payment cards and phone numbers are found by
format. They are then the seeds of a bootstrap: every string with a digit is an
instance, the words around it are its patterns, and Spark scores the graph of
patterns and instances in rounds. A pattern is worth the share of its instances
that are known or believed to be identifiers; an instance is worth its best
pattern. Instances in the shape of an identifier whose score ends high enough are
added as ``identifier`` spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import map_columns
from quarry.llm.spans import SPAN, count_kind, covered, spans_text, uncovered
from quarry.session import bounded_broadcast, checkpointed
from quarry.sources.tables import load

KINDS = ("email", "ip", "card", "phone")
LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: The look-behind only saves starting again inside a run of digits that has failed.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NUMBERED = re.compile(r"[0-9][A-Za-z0-9_/-]*")
NUMBERED_CHARS = LOCAL_CHARS - set(".%+") | set("/")

ROUNDS = 3
#: Least score of an instance to count as an identifier, and evidence a pattern needs before it is trusted.
ACCEPT = 0.9
DOUBT = 1.0
#: Identifiers with fewer digits than this need a higher score, up to 1 for those with none.
SURE_DIGITS = 6
CONTEXT_CHARS = 64


def passes_luhn(digits: str) -> bool:
    doubled = (int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(2 * d - 9 * (d > 4) for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Each @ with the name run before it and the domain after it, left to right without overlap."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_CHARS:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the four fixed formats, leftmost and without overlap within a kind.

    A match that fails its check (range, length or checksum) is dropped whole.
    """
    found = [("email", *span) for span in _emails(text)]
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(digits := _digits(m[0])) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


def context_patterns(text: str, start: int, end: int) -> list[str]:
    """The words next to a span: one before, two before, and one after it."""
    before = text[max(0, start - CONTEXT_CHARS):start].lower().split()[-2:]
    after = text[end:end + CONTEXT_CHARS].lower().split()[:1]
    return ([f"< {before[-1]}"] if before else []) + ([f"<< {' '.join(before)}"] if len(before) == 2 else []) + [f"> {w}" for w in after]


def instances(text: str) -> Iterator[tuple[str, int, int, str, list[str]]]:
    """Base spans, then all other strings with a digit (kind ``number``), with their contexts."""
    base = base_spans(text)
    cover = covered(base)
    for kind, a, b in base:
        yield kind, a, b, text[a:b], context_patterns(text, a, b)
    done = 0
    for m in NUMBERED.finditer(text):
        a, b = m.span()
        while a > done and text[a - 1] in NUMBERED_CHARS:
            a -= 1
        done = b
        if list(uncovered(a, b, cover)) == [(a, b)]:
            yield "number", a, b, text[a:b], context_patterns(text, a, b)


FOUND = "array<struct<kind:string,start:long,end:long,instance:string,patterns:array<string>>>"


def find_instances(docs: DataFrame, key: str, text_col: str) -> DataFrame:
    """``key`` and all ``found`` seeds and numbered strings of each document; null texts have none."""
    def scan(keys: list, texts: list) -> Iterator[tuple]:
        for k, text in zip(keys, texts, strict=True):
            rows = instances(text) if text else ()
            yield k, [dict(zip(("kind", "start", "end", "instance", "patterns"), r, strict=True)) for r in rows]

    return map_columns(docs.select(key, text_col), scan, f"`{key}` {docs.schema[key].dataType.simpleString()}, found {FOUND}")


def learned_identifiers(found: DataFrame, key: str, rounds: int = ROUNDS, accept: float = ACCEPT) -> DataFrame:
    """``key`` and ``extra``: spans of numbered strings that their contexts give away.

    Scores start at 1 for seeds and 0 for the rest. Each round scores a pattern as
    ``sum(instance scores) / (instances + DOUBT)`` over distinct instances, and
    then each unknown instance as its best pattern. Short numbers occur everywhere,
    so the fewer digits a string has, the better its pattern must be. Both scores are
    grouped sums that Spark adds up before the shuffle, and only edges of unknown
    instances meet pattern scores in a join.
    """
    one = found.select(key, F.explode("found").alias("f")).select(key, "f.*")
    digits = F.length(F.regexp_replace("instance", "[^0-9]+", ""))
    needed = 1 - (1 - accept) * F.least(digits, F.lit(SURE_DIGITS)) / SURE_DIGITS
    edges = checkpointed(
        one.select("instance", (F.col("kind") != "number").alias("seed"), F.explode("patterns").alias("pattern"))
        .groupBy("pattern", "instance").agg(F.max("seed").alias("seed")))
    unknown = edges.where("not seed").select("pattern", "instance")
    scores = None
    for _ in range(rounds):
        scored = edges.withColumn("score", F.col("seed").cast("double"))
        if scores is not None:
            scored = scored.join(scores, "instance", "left").withColumn("score", F.coalesce("believed", "score"))
        patterns = scored.groupBy("pattern").agg((F.sum("score") / (F.count(F.lit(1)) + DOUBT)).alias("worth"))
        scores = checkpointed(unknown.join(patterns, "pattern").groupBy("instance").agg(F.max("worth").alias("believed")))
    if scores is None:
        return found.select(key, F.array().cast(f"array<{SPAN}>").alias("extra")).limit(0)
    return (one.where("kind = 'number'").join(scores.where(F.col("believed") >= needed), "instance", "left_semi")
            .groupBy(key).agg(F.collect_list(F.struct(F.lit("identifier").alias("kind"), "start", "end")).alias("extra")))


def find_personal_data(docs: DataFrame, key: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each document: ``key`` (unique), ``base`` spans and learned ``extra`` spans.

    A null text counts as empty and has no spans.
    """
    found = checkpointed(find_instances(docs, key, text_col))
    base = F.transform(F.filter("found", lambda f: f["kind"] != "number"), lambda f: F.struct(f["kind"], f["start"], f["end"]))
    return (found.select(key, base.cast(f"array<{SPAN}>").alias("base"))
            .join(learned_identifiers(found, key), key, "left")
            .withColumn("extra", F.coalesce("extra", F.array().cast(f"array<{SPAN}>"))))


def redacted(docs: DataFrame, key: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` (unique ``key``) with all personal data in ``text_col`` replaced by its kind, as in ``<EMAIL>``.

    Overlapping spans become one replacement, named for the first. The texts are
    read a second time, joined to the few learned spans; texts without personal
    data, and null texts, stay as they are.
    """
    found = checkpointed(find_instances(docs, key, text_col))
    extra = checkpointed(learned_identifiers(found, key))

    def clean(text: str, more: list) -> str:
        spans = sorted([(a, b, k) for k, a, b in base_spans(text)] + [(s["start"], s["end"], s["kind"]) for s in more or ()])
        parts, done = [], 0
        for a, b, kind in spans:
            if a >= done:
                parts += [text[done:a], f"<{kind.upper()}>"]
            done = max(done, b)
        return "".join(parts) + text[done:]

    rest = [c for c in docs.columns if c != text_col]
    learned = "_".join(["extra", *docs.columns])  # a name that docs does not have
    texts = docs.join(bounded_broadcast(extra.withColumnRenamed("extra", learned), 100_000), key, "left").select(*rest, text_col, learned)

    def run(*columns: list) -> Iterator[tuple]:
        for *others, text, more in zip(*columns, strict=True):
            yield *others, text and clean(text, more)

    schema = docs.select(*rest, text_col).schema
    return map_columns(texts, run, schema).select(*docs.columns)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts and a digest of the fixed formats, and all spans."""
    found = find_personal_data(load(spark, data_dir, "documents"))
    return found.select(
        "doc_id", *[count_kind(F.col("base"), k).alias(f"n_{k}") for k in KINDS],
        F.sha2(spans_text(F.col("base"), KINDS), 256).alias("base_sha256"),
        spans_text(F.concat("base", "extra"), (*KINDS, "identifier")).alias("spans"))
