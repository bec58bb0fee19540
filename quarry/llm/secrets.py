"""Secret scanning: fixed key formats plus windows of high character entropy.

Fixed formats find assigned passwords and tokens, access keys and long hex runs.
Beyond them, every long run of key characters is searched with a sliding window:
the Shannon entropy of the window is kept up to date by adding one character and
dropping another, and windows above the threshold of their character class are
joined into spans. An allow list suppresses what looks random but is public.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import map_columns
from quarry.llm.spans import SPAN, count_kind, covered, spans_text, uncovered
from quarry.sources.tables import load

ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
#: An access key has 20 characters or more.
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
WINDOW = 20
#: Characters of a run that can join two values.
JOINTS = "/_=-"

#: Least entropy in bits of a 20-character window for it to look drawn at random, by character class.
THRESHOLDS = {"hex": 3.1, "upper": 3.6, "mixed": 3.8}

#: Words before a candidate, or whole candidates, that name a public value.
ALLOW_BEFORE = re.compile(r"(?:sha-?\d*|md5|checksum|digest|commit|revision|fingerprint|integrity|uuid|etag)\W*$", re.IGNORECASE)
ALLOW_WHOLE = (
    re.compile(r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}"),
    re.compile(r"(?:[A-Za-z]+[/_=-]+)*[A-Za-z]+[/_=-]*"),
    re.compile(r"[0-9/_=-]+"),
)

_WEIGHT = [0.0] + [c * math.log2(c) for c in range(1, WINDOW + 2)]


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the fixed formats, leftmost and without overlap within a kind."""
    found = [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6] if ":" in text or "=" in text else []
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    return found + [("hex", *m.span()) for m in HEX.finditer(text)]


def character_class(window_counts: dict[str, int]) -> str | None:
    """The narrowest class holding all characters of a window; None if words would fit it too."""
    has = lambda low, high: any(low <= c <= high for c in window_counts)
    if not has("0", "9"):
        return "mixed" if has("a", "z") and has("A", "Z") and any(c in "+/=" for c in window_counts) else None
    if all(c in "0123456789abcdef" for c in window_counts) or all(c in "0123456789ABCDEF" for c in window_counts):
        return "hex" if has("a", "f") or has("A", "F") else None
    if has("a", "z"):
        return "mixed"
    return "upper" if has("A", "Z") else None


def random_stretches(run: str) -> Iterator[tuple[int, int]]:
    """Joined windows of ``run`` whose entropy reaches their class's threshold.

    Entropy is ``log2 w - sum(c log2 c) / w`` over the character counts c, so a
    step of the window changes two terms of the sum.
    """
    window = WINDOW
    counts: dict[str, int] = {}
    total, begun, ended = 0.0, -1, -1
    for i, new in enumerate(run):
        c = counts.get(new, 0)
        counts[new] = c + 1
        total += _WEIGHT[c + 1] - _WEIGHT[c]
        if i >= window:
            old = run[i - window]
            c = counts[old]
            total += _WEIGHT[c - 1] - _WEIGHT[c]
            if c == 1:
                del counts[old]
            else:
                counts[old] = c - 1
        if i >= window - 1:
            bits = math.log2(window) - total / window
            if bits >= 3.0 and (kind := character_class(counts)) and bits >= THRESHOLDS[kind]:
                if begun < 0 or i - window + 1 > ended:
                    if begun >= 0:
                        yield begun, ended
                    begun = i - window + 1
                ended = i + 1
    if begun >= 0:
        yield begun, ended


def entropy_spans(text: str, known: Sequence[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Random-looking stretches outside the ``known`` spans and the allow list.

    Key characters also join values, as in ``<id>/<token>``, so what is left of a
    run beside a known span is searched as well. A word before the run names only
    the value that begins it.
    """
    found, cover = [], covered(known)
    for m in CANDIDATE.finditer(text):
        if any(a.fullmatch(m[0]) for a in ALLOW_WHOLE):
            continue
        for start, end in uncovered(*m.span(), cover):
            part = text[start:end]
            if end - start < WINDOW or any(a.fullmatch(part.strip(JOINTS)) for a in ALLOW_WHOLE if part != m[0]):
                continue
            if start > m.start() or not ALLOW_BEFORE.search(text, max(0, start - 24), start):
                found += [("entropy", start + a, start + b) for a, b in random_stretches(part)]
    return found


def find_secrets(docs: DataFrame, key: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each document: ``key``, ``base`` spans and ``extra`` spans found by entropy.

    A null text counts as empty and has no spans.
    """
    def scan(keys: list, texts: list) -> Iterator[tuple]:
        for k, text in zip(keys, texts, strict=True):
            base = base_spans(text or "")
            yield k, base, entropy_spans(text or "", base)

    kind = docs.schema[key].dataType.simpleString()
    as_rows = lambda spans: [{"kind": k, "start": a, "end": b} for k, a, b in spans]
    return map_columns(docs.select(key, text_col),
                       lambda keys, texts: ((k, as_rows(a), as_rows(b)) for k, a, b in scan(keys, texts)),
                       f"`{key}` {kind}, base array<{SPAN}>, extra array<{SPAN}>")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the fixed formats, and all spans."""
    found = find_secrets(load(spark, data_dir, "documents"))
    return found.select(
        "doc_id", *[count_kind(F.col("base"), k).alias(f"n_{k}") for k in KINDS],
        F.sha2(spans_text(F.col("base"), KINDS), 256).alias("base_sha256"),
        spans_text(F.concat("base", "extra"), (*KINDS, "entropy")).alias("spans"))
