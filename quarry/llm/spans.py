"""Marked stretches of a text: ``(kind, start, end)`` in code points, end exclusive."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<kind:string,start:long,end:long>"


def spans_text(spans: Column, kinds: Sequence[str]) -> Column:
    """An array of spans as ``kind:start:end``, comma-joined, by start and then by the order of ``kinds``."""
    order = F.array(*[F.lit(k) for k in kinds])
    by_place = F.sort_array(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(order, s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.array_join(F.transform(by_place, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def covered(spans: Sequence[tuple[str, int, int]]) -> list[tuple[int, int]]:
    """The stretches that ``spans`` cover, in order and apart from each other."""
    joined: list[tuple[int, int]] = []
    for a, b in sorted((a, b) for _, a, b in spans):
        if joined and a <= joined[-1][1]:
            joined[-1] = joined[-1][0], max(b, joined[-1][1])
        else:
            joined.append((a, b))
    return joined


def uncovered(start: int, end: int, cover: Sequence[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """The parts of ``start`` to ``end`` outside ``cover``, in order. Only stretches that touch it are looked at."""
    i = bisect_right(cover, start, key=lambda c: c[1])
    while i < len(cover) and cover[i][0] < end:
        a, b = cover[i]
        if start < a:
            yield start, a
        start, i = max(start, b), i + 1
    if start < end:
        yield start, end
