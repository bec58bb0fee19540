"""Near-duplicate documents: a Jaccard join on word shingles through parity sketches.

Every set of shingles is XOR-hashed into a bit sketch: each shingle flips one bit,
so two sketches differ in at most as many bits as the sets differ in shingles. The
sketch is cut into blocks. Similar sets differ in few shingles, so some of their
blocks agree, and an equi-join on blocks finds them. Sketches are built for bands
of set sizes, as similar sets have similar sizes. What the join finds passes the
sketch distance and then an exact check of the sets.

Small sets are sketched whole. Of larger ones, the blocks cover a share of the
shingles chosen by hash, the same for all sets of a band. A pair at the limit of
similarity agrees in about 16 of its 40 blocks then, and misses all of them less
than once in a billion pairs. Very small sets have too few shingles for that, so
they also get a key for every part that a similar set may share with them.
"""

from __future__ import annotations

import math
from collections.abc import Container, Iterable, Iterator, Sequence
from itertools import combinations, groupby

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import map_columns, map_partitions
from quarry.llm.components import components
from quarry.llm.scratch import Scratch
from quarry.session import checkpointed
from quarry.sources.tables import load

WORDS = 5
#: Sets are linked when 100 * intersection >= SIMILAR * union.
SIMILAR = 75
BLOCKS = 40
#: Sets of up to this size share a key of a common part with every similar set of up to this size.
SMALL = 10
#: Shingles of a middle-sized set of a band that its blocks cover, and its distance sketch.
BLOCK_SHINGLES = 80
SKETCH_SHINGLES = 1200
SKETCH_BITS = 4096
#: Sampled differences stay below their mean plus this many standard deviations.
DEVIATIONS = 6
#: Sketches in a chunk; a group of more than two chunks is dealt into cells of pairs of chunks.
CHUNK = 1500
#: So many doubtful pairs of a set are tried at first, and so many times more in each further round.
PATIENCE = 8


def _mixed(x: np.ndarray, salt: int) -> np.ndarray:
    x = (x ^ np.uint64(salt)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingles(text: str | None) -> np.ndarray:
    """Distinct 64-bit hashes of the 5-word shingles of a text, in order.

    Words are split at ASCII white space and A-Z lowered. Fewer than five words
    make one shingle; no words make none.
    """
    words = (text or "").encode(errors="replace").lower().split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    hashes = np.array(list(map(xxhash.xxh3_64_intdigest, words)), dtype=np.uint64)
    width = min(WORDS, len(words))
    total = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for i in range(width):
        total = _mixed(total + hashes[i:len(words) - width + 1 + i], i)
    return np.unique(total)


def _rate(band: int, wanted: int) -> float:
    return min(1.0, wanted / (1.5 * 2 ** band))


def _share(hashes: np.ndarray, rate: float) -> np.ndarray:
    return hashes if rate == 1 else hashes[_mixed(hashes, 1) < np.uint64(int(rate * 2 ** 64))]


def bands_of(size: int) -> list[int]:
    """The size's own power of two, and the next if a similar set can lie there."""
    own = size.bit_length() - 1
    return [own, own + 1] if 100 * size >= SIMILAR * 2 ** (own + 1) else [own]


def part_keys(hashes: np.ndarray, band: int) -> np.ndarray:
    """One key for each part of a small set that may be its intersection with a similar set.

    The intersection is at least 75% of the union, and so of each set.
    """
    if len(hashes) > SMALL:
        return np.zeros(0, dtype=np.int64)
    mixed = _mixed(hashes, 3)
    most = len(hashes) * (100 - SIMILAR) // 100
    left_out = [np.bitwise_xor.reduce(some) if some else np.uint64(0) for k in range(most + 1) for some in combinations(mixed, k)]
    return _mixed(np.array(left_out, dtype=np.uint64) ^ np.bitwise_xor.reduce(mixed) ^ np.uint64(band), 9).view(np.int64)


def block_keys(hashes: np.ndarray, band: int) -> np.ndarray:
    """One key for each block that holds a shingle: the XOR of its shingles, with band and block."""
    some = _share(hashes, _rate(band, BLOCK_SHINGLES))
    if not len(some):
        return np.zeros(0, dtype=np.int64)
    block = _mixed(some, 2) % np.uint64(BLOCKS)
    order = np.argsort(block, kind="stable")
    starts = np.flatnonzero(np.diff(block[order], prepend=np.uint64(BLOCKS)))
    sums = np.bitwise_xor.reduceat(_mixed(some[order], 3), starts)
    return _mixed(sums ^ _mixed(block[order][starts] + np.uint64(BLOCKS * band), 4), 5).view(np.int64)


def parity_sketch(hashes: np.ndarray, band: int) -> np.ndarray:
    """The parity of the number of shingles at each bit, as longs."""
    bits = _mixed(_share(hashes, _rate(band, SKETCH_SHINGLES)), 6) % np.uint64(SKETCH_BITS)
    return np.packbits(np.bincount(bits.astype(np.int64), minlength=SKETCH_BITS) & 1).view(np.int64)


def farthest(sizes: np.ndarray, band: int) -> np.ndarray:
    """The largest sketch distance that two similar sets can have, given the sum of their sizes."""
    apart = sizes * ((100 - SIMILAR) / (100 + SIMILAR))
    rate = _rate(band, SKETCH_SHINGLES)
    return apart if rate == 1 else apart * rate + (apart * rate) ** 0.5 * DEVIATIONS


def surely_similar(sizes: np.ndarray, band: int) -> np.ndarray:
    """The sketch distance below which a pair is almost surely similar.

    Shingles that flip the same bit cancel out, so a distance is less than the
    number of differences that it stands for.
    """
    expected = sizes * ((100 - SIMILAR) / (100 + SIMILAR)) * _rate(band, SKETCH_SHINGLES)
    return SKETCH_BITS / 2 * (1 - np.exp(-2 / SKETCH_BITS * np.maximum(0, expected - 4 * np.sqrt(expected))))


BANDS = "array<struct<band:int,keys:array<long>,sketch:array<long>>>"


def signatures(docs: DataFrame) -> DataFrame:
    """``id``, set size ``n``, a 128-bit digest of the set, and its keys and sketch in each band."""
    def sign(ids: list, texts: list) -> Iterator[tuple]:
        for i, text in zip(ids, texts, strict=True):
            found = shingles(text)
            a, b = (int(np.bitwise_xor.reduce(_mixed(found, s)).view(np.int64)) if len(found) else 0 for s in (7, 8))
            yield i, len(found), a, b, [{"band": x, "keys": np.concatenate([block_keys(found, x), part_keys(found, x)]), "sketch": parity_sketch(found, x)}
                                        for x in (bands_of(len(found)) if len(found) else ())]

    return map_columns(docs.select("id", "text"), sign, f"id long, n long, digest_a long, digest_b long, bands {BANDS}")


def _distance(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, x: total + x)


def _farthest(sizes: Column, band: Column) -> Column:
    """The same distance as a column expression."""
    choices = F.create_map(*[x for k in range(64) for x in (F.lit(k), F.lit(_rate(k, SKETCH_SHINGLES)))])
    apart, rate = sizes * ((100 - SIMILAR) / (100 + SIMILAR)), choices[band]
    return F.when(rate == 1, apart).otherwise(apart * rate + F.sqrt(apart * rate) * DEVIATIONS)


def nearest_hubs(shared: DataFrame, sketches: DataFrame) -> DataFrame:
    """A first pair (``a``, ``b``) for each set: the closest first member of its keys.

    This links a large group of copies in one step, however many members it has.
    """
    pairs = shared.where("id <> hub").select("id", "hub", "band").distinct()
    other = sketches.select(F.col("id").alias("hub"), "band", F.col("n").alias("hub_n"), F.col("sketch").alias("hub_sketch"))
    measured = (pairs.join(sketches, ["id", "band"]).join(other, ["hub", "band"])
                .withColumn("distance", _distance(F.col("sketch"), F.col("hub_sketch")))
                .where(F.col("distance") <= _farthest(F.col("n") + F.col("hub_n"), F.col("band"))))
    return measured.groupBy("id").agg(F.min(F.struct("distance", "hub")).alias("best")).select(F.col("best.hub").alias("a"), F.col("id").alias("b"))


def close_pairs(ids: Sequence[int], sizes: np.ndarray, groups: np.ndarray, sketches: np.ndarray,
                failed: Sequence[Container[int]], band: int, patience: int = PATIENCE) -> Iterator[tuple[int, int]]:
    """Pairs of one group of sets that may join its parts, closest first for each set.

    ``groups`` says which sets are joined already, and ``failed`` holds for each set
    the smaller ids that it is known not to be similar to. A pair given counts as
    joined from then on, except for ``patience`` doubtful ones of each set, so there
    are at most in proportion as many pairs as sets.
    """
    root = {g: g for g in groups.tolist()}

    def find(g: int) -> int:
        while root[g] != g:
            root[g] = g = root[root[g]]
        return g

    for i in range(len(ids) - 1):
        distance = np.bitwise_count(sketches[i + 1:] ^ sketches[i]).sum(axis=1)
        both = sizes[i + 1:] + sizes[i]
        doubt = distance > surely_similar(both, band)
        near = np.flatnonzero((distance <= farthest(both, band)) & (groups[i + 1:] != groups[i]))
        doubtful = 0
        for k in near[np.argsort(distance[near], kind="stable")]:
            j = k + i + 1
            mine, other = find(int(groups[i])), find(int(groups[j]))
            low, high = (i, j) if ids[i] < ids[j] else (j, i)
            if mine == other or ids[low] in failed[high]:
                continue
            yield ids[low], ids[high]
            doubtful += doubt[k]
            if not doubt[k] or doubtful > patience:
                root[mine] = other


def with_cells(members: DataFrame, tasks: int) -> DataFrame:
    """``members`` (id, and the number of ``members`` of its key) with each cell (``x``, ``y``) of two chunks that it is compared in.

    A cell compares all its rows, so any cell of a chunk covers the pairs within it,
    and up to two chunks need one cell only. There are no more chunks than give each
    task a cell: the copies of a row are limited, however frequent its key is.
    """
    most = 2 + math.isqrt(2 * tasks)
    chunks = F.least(F.ceil(F.col("members") / CHUNK).cast("int"), F.lit(most))
    dealt = members.withColumn("chunks", chunks).withColumn("chunk", F.pmod(F.xxhash64("id"), F.col("chunks")).cast("int"))
    others = F.filter(F.sequence(F.lit(0), F.col("chunks") - 1), lambda other: other != F.col("chunk"))
    return (dealt.withColumn("other", F.explode(F.when(F.col("chunks") > 2, others).otherwise(F.array(F.lit(0)))))
            .withColumn("x", F.when(F.col("chunks") > 2, F.least("chunk", "other")).otherwise(0))
            .withColumn("y", F.when(F.col("chunks") > 2, F.greatest("chunk", "other")).otherwise(0)).drop("members", "chunks", "chunk", "other"))


def unsettled(shared: DataFrame, failed: DataFrame) -> DataFrame:
    """The rows of ``shared`` whose key has both sets of a pair of ``failed``.

    Where all pairs given for a key turned out similar, its near members are connected.
    """
    of = lambda side: shared.select("key", F.col("id").alias(side))
    return shared.join(failed.join(of("a"), "a").join(of("b"), ["key", "b"]).select("key").distinct(), "key", "left_semi")


def remaining_pairs(shared: DataFrame, sketches: DataFrame, labels: DataFrame, failed: DataFrame, patience: int) -> DataFrame:
    """Pairs (``a``, ``b``) of sets that share a key and may be similar, but are not connected yet.

    Keys with the same members are compared once, those of a frequent key in cells
    of two chunks. ``failed`` holds pairs that were checked in vain.
    """
    labelled = shared.select("key", "id", "band").join(labels, "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = (labelled.groupBy("key").agg(F.count(F.lit(1)).alias("members"), F.min("component").alias("low"), F.max("component").alias("high"),
                                         F.bit_xor(F.xxhash64("id")).alias("digest"))
             .where("low <> high").groupBy("members", "digest").agg(F.min("key").alias("key")))
    parts = int(shared.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cells = (with_cells(labelled.join(mixed.drop("digest"), "key"), parts)
             .join(sketches, ["id", "band"])
             .join(failed.groupBy(F.col("b").alias("id")).agg(F.collect_set("a").alias("failed")), "id", "left"))
    ordered = (cells.repartition(parts, "key", "x", "y").sortWithinPartitions("key", "x", "y", "id")
               .select("key", "x", "y", "band", "id", "component", "n", "sketch", "failed"))

    def compare(batches: Iterable[list[list]]) -> Iterator[tuple]:
        rows = (row for columns in batches for row in zip(*columns, strict=True))
        for (_, _, _, band), group in groupby(rows, key=lambda r: r[:4]):
            _, _, _, _, ids, joined, sizes, sketched, apart = zip(*group, strict=True)
            yield from close_pairs(ids, np.array(sizes), np.array(joined), np.array(sketched).view(np.uint64), [set(x or ()) for x in apart], band, patience)

    return map_partitions(ordered, compare, "a long, b long").distinct()


def similar_pairs(pairs: DataFrame, docs: DataFrame, scratch: Scratch) -> DataFrame:
    """Those of ``pairs`` whose texts are similar by their whole shingle sets."""
    ids = scratch.save(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())

    def collect(some: list, texts: list) -> Iterator[tuple]:
        return ((i, shingles(t).tobytes()) for i, t in zip(some, texts, strict=True))

    sets = map_columns(docs.join(ids, "id", "left_semi").select("id", "text"), collect, "id long, hashes binary")

    def verify(a: list, b: list, left: list, right: list) -> Iterator[tuple]:
        for i, j, x, y in zip(a, b, left, right, strict=True):
            x, y = (np.frombuffer(v, dtype=np.uint64) for v in (x, y))
            both = len(np.intersect1d(x, y, assume_unique=True))
            if 100 * both >= SIMILAR * (len(x) + len(y) - both):
                yield i, j

    of = lambda side: sets.select(F.col("id").alias(side), F.col("hashes").alias(f"{side}_hashes"))
    return map_columns(pairs.join(of("b"), "b").join(of("a"), "a").select("a", "b", "a_hashes", "b_hashes"), verify, "a long, b long")


def of_each_copy(signed: DataFrame, grouped: DataFrame, digest: Sequence[str]) -> DataFrame:
    """``signed`` with what ``grouped`` says of its set; ``grouped`` has the number of ``copies`` of each.

    A set with more copies than half a task's share of the rows would fill a task
    of its own. At most two sets for each task are that frequent, so those are
    broadcast, and only the others are joined by a shuffle.
    """
    tasks = int(signed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    limit = signed.count() / (2 * tasks)
    frequent = F.broadcast(grouped.where(F.col("copies") > limit))
    rest = signed.join(frequent.select(*digest), digest, "left_anti").join(grouped.where(F.col("copies") <= limit), digest, "left")
    return signed.join(frequent, digest).unionByName(rest).drop("copies")


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``key``, set size ``n_shingles``, ``component_id`` and ``n_links`` of each document.

    Documents are linked when their sets of 5-word shingles have a Jaccard
    similarity of 0.75 or more; ``component_id`` is the smallest key that links
    lead to, and ``n_links`` counts the checked links of the document's set that
    hold the group together. ``key`` is a whole number. Equal sets stand as one while links are sought. Texts
    without words, and null texts, have no shingles and no links.
    """
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text_col).alias("text"))
    scratch = Scratch(docs.sparkSession)
    signed = scratch.save(signatures(texts))
    digest = ["n", "digest_a", "digest_b"]
    classes = signed.where("n > 0").groupBy(*digest).agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
    banded = (signed.join(classes.select(F.col("first").alias("id")), "id", "left_semi")
              .select("id", "n", F.explode("bands").alias("b")).select("id", "n", "b.*"))
    entries = banded.select("id", "band", F.explode("keys").alias("key"))
    often = entries.groupBy("key").agg(F.count(F.lit(1)).alias("members"), F.min("id").alias("hub")).where("members > 1").select("key", "hub")
    shared = scratch.save(entries.join(often, "key"))
    sketches = scratch.save(banded.join(shared.select("id").distinct(), "id", "left_semi").select("id", "band", "n", "sketch"))

    tested = scratch.save(nearest_hubs(shared, sketches))
    links = scratch.save(similar_pairs(tested, texts, scratch))
    labels, patience, open_keys = components(links, scratch), PATIENCE, shared
    while True:
        pairs = scratch.save(remaining_pairs(open_keys, sketches, labels, tested.join(links, ["a", "b"], "left_anti"), patience))
        if pairs.isEmpty():
            break
        found = scratch.save(similar_pairs(pairs, texts, scratch))
        tested, patience = scratch.save(tested.union(pairs)), patience * PATIENCE
        if not found.isEmpty():
            links = scratch.save(links.union(found))
            labels = components(links, scratch)
        open_keys = scratch.save(unsettled(open_keys, pairs.join(found, ["a", "b"], "left_anti")))
    counts = links.select(F.explode(F.array("a", "b")).alias("first")).groupBy("first").agg(F.count(F.lit(1)).alias("n_links"))
    grouped = scratch.save(
        classes.join(labels.withColumnRenamed("id", "first"), "first", "left").join(counts, "first", "left")
        .select(*digest, "copies", F.coalesce("component", "first").alias("component"), F.coalesce("n_links", F.lit(0)).alias("n_links")))
    wordless = signed.where("n = 0").select("id", *digest, F.lit(None).cast("long").alias("component"), F.lit(0).cast("long").alias("n_links"))
    result = checkpointed(
        of_each_copy(signed.where("n > 0").select("id", *digest), grouped, digest).unionByName(wordless)
        .select(F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"),
                F.coalesce("n_links", F.lit(0)).alias("n_links")))
    scratch.remove()
    return result


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents over the whole table."""
    return near_duplicate_groups(load(spark, data_dir, "documents"))
