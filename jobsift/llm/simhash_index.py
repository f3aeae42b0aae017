"""Near-duplicate documents by SimHash fingerprints, searched with a hierarchical index in Gray order.

Fingerprints sorted by their rank in the Gray code keep neighbours with shared bits together. Each run of neighbours has
a node above it that holds the bits they all share; nodes are grouped again until one is left. Two groups whose shared
bits already differ in more places than the distance allows are dropped whole, so few fingerprints are compared one by
one.

The index is cut into pieces for a cluster: two fingerprints at most ``d`` bits apart agree on at least one of ``d + 1``
blocks of bits. For each block the fingerprints are rotated until that block leads, and those that share it are indexed
together. Where very many distinct fingerprints share a block, their other bits are cut into blocks in the same way, and so on.
Only fingerprints that are still crowded when most of their bits agree are linked through the fingerprints one or zero bits
away from them, which no more than 65 can share; that is exact for a distance of two.

Edge cases: a null or empty text, or one without words, has fingerprint zero and is linked like any other. Repeated ids
are linked row by row and each row gets its component. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.llm.common import map_texts, read_corpus, stored
from jobsift.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
# Children of a node of the index.
FANOUT = 8
# Distinct fingerprints that share a block and are still indexed in one task.
GROUP_SIZE = 2048
# How often crowded groups are cut by further blocks; with blocks of a third, 45 of 64 bits agree after two cuts.
FURTHER_CUTS = 2
# Pairs of nodes compared at once; bounds a task's memory.
PAIRS_AT_ONCE = 1 << 15


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text over its lower-cased word shingles: a bit is set if it is set in over half their hashes."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    last = min(shingle_words, len(words)) - 1
    starts = (ends - sizes)[: len(words) - last].tolist()
    digest = xxhash.xxh64_intdigest
    codes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends[last:].tolist(), strict=True)], np.uint64)
    total = np.zeros(64, np.int64)
    for at in range(0, len(codes), 1 << 16):
        part = codes[at : at + (1 << 16)].astype(">u8")
        total += np.unpackbits(part.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(total * 2 > len(codes)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``id`` and the 64-bit ``fingerprint`` of every document, as a signed long."""

    def make():
        def apply(texts: list[str]) -> list[list]:
            return [np.array([fingerprint(text, shingle_words) for text in texts], np.uint64).view(np.int64)]

        return apply

    return map_texts(docs, id_col, text_col, "fingerprint bigint", make)


def gray_rank(code: Column) -> Column:
    """Position of a 64-bit code in the Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code


def blocks(distance: int) -> list[tuple[int, int]]:
    """First bit (from the top) and width of the ``distance + 1`` blocks a fingerprint is cut into."""
    edges = [round(64 * i / (distance + 1)) for i in range(distance + 2)]
    return [(a, b - a) for a, b in zip(edges, edges[1:], strict=False)]


def masks(free: int, distance: int) -> list[int]:
    """Masks that deal the bits set in ``free`` out to ``distance + 1`` blocks."""
    places = [i for i in range(64) if free >> i & 1]
    edges = [round(len(places) * i / (distance + 1)) for i in range(distance + 2)]
    return [sum(1 << i for i in places[a:b]) for a, b in zip(edges, edges[1:], strict=False)]


def cut_further(crowded: DataFrame, free_bits: list[int], distance: int) -> tuple[DataFrame, list[int]]:
    """Deal each fingerprint of the groups to the ``distance + 1`` groups that also share a block of its free bits.

    ``path`` is the position in ``free_bits`` of the bits on which a group may still differ; the new list is returned too.
    """
    code = F.col("fingerprint")
    signed = lambda mask: F.lit(mask - (1 << 64) if mask >> 63 else mask).cast("bigint")
    dealt = [masks(free, distance) for free in free_bits]
    blocks_of_path = F.element_at(F.array(*[F.array(*map(signed, own)) for own in dealt]), F.col("path") + 1)
    cut = crowded.select("fingerprint", "block", "path", F.posexplode(blocks_of_path).alias("number", "mask"))
    # Two groups whose hashes agree would be indexed together, which finds no pair less.
    block = F.xxhash64("block", "number", code.bitwiseAND(F.col("mask")))
    path = F.col("path") * (distance + 1) + F.col("number")
    left = [free & ~mask for free, own in zip(free_bits, dealt, strict=True) for mask in own]
    return cut.select("fingerprint", block.alias("block"), gray_rank(code).alias("rank"), path.alias("path")), left


def index_levels(codes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Levels of the index over codes in Gray order, from the codes up to one node: shared bits, and which bits are shared."""
    levels = [(codes, np.full(len(codes), ~np.uint64(0)))]
    while len(levels[-1][0]) > 1:
        bits, shared = levels[-1]
        starts = np.arange(0, len(bits), FANOUT)
        sizes = np.diff(np.append(starts, len(bits)))
        differing = np.bitwise_or.reduceat(bits ^ np.repeat(bits[starts], sizes), starts)
        levels.append((bits[starts], np.bitwise_and.reduceat(shared, starts) & ~differing))
    return levels


def close_pairs(codes: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs of ``codes`` (in Gray order) at most ``distance`` bits apart, found from the top node down."""
    levels = index_levels(codes)
    pending = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while pending:
        level, left, right = pending.pop()
        if level == 0:
            yield left[left < right], right[left < right]
            continue
        if len(left) > PAIRS_AT_ONCE:
            half = len(left) // 2
            pending += [(level, left[:half], right[:half]), (level, left[half:], right[half:])]
            continue
        bits, shared = levels[level - 1]
        below = np.arange(FANOUT)
        a = np.repeat((left[:, None] * FANOUT + below), FANOUT, axis=1).ravel()
        b = np.tile((right[:, None] * FANOUT + below), FANOUT).ravel()
        inside = (a < len(bits)) & (b < len(bits)) & (a <= b)
        a, b = a[inside], b[inside]
        differing = np.bitwise_count((bits[a] ^ bits[b]) & shared[a] & shared[b])
        pending.append((level - 1, a[differing <= distance], b[differing <= distance]))


def local_links(codes: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """One link from each code that has a close partner to the first code it is connected to; keeps links linear."""
    root = np.arange(len(codes))
    found = list(close_pairs(codes, distance))
    if not found:
        return codes[:0], codes[:0]
    a, b = (np.concatenate(side) for side in zip(*found, strict=True))
    while True:
        before = root.copy()
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        root = root[root]
        if (root == before).all():
            break
    linked = np.flatnonzero(root != np.arange(len(codes)))
    return codes[linked], codes[root[linked]]


def _index_partition(distance: int):
    """Index the rows of a partition, sorted by group and Gray rank, keeping whole groups together."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def links(codes: np.ndarray) -> pa.RecordBatch:
        a, b = local_links(codes.view(np.uint64), distance)
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, codes = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            groups = np.append(groups, batch.column(0).to_numpy())
            codes = np.append(codes, batch.column(1).to_numpy())
            # The last group may go on in the next batch.
            whole = int(np.searchsorted(groups, groups[-1])) if len(groups) else 0
            if whole:
                yield links(codes[:whole])
                groups, codes = groups[whole:], codes[whole:]
        if len(codes):
            yield links(codes)

    return run


def near_links(codes: DataFrame, distance: int = MAX_BITS, group_size: int = GROUP_SIZE) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints (column ``fingerprint``) at most ``distance`` bits apart."""
    code = F.col("fingerprint")
    turned = [
        F.struct(
            # The block's number and bits name the group; the rank orders it.
            (F.shiftrightunsigned(rotated, 64 - width) * (distance + 1) + number).alias("block"),
            gray_rank(rotated).alias("rank"),
        )
        for number, (first, width) in enumerate(blocks(distance))
        for rotated in [F.shiftleft(code, first).bitwiseOR(F.shiftrightunsigned(code, 64 - first)) if first else code]
    ]
    placed = codes.select("fingerprint", F.explode(F.array(*turned)).alias("at")).select("fingerprint", "at.*")
    placed = placed.withColumn("path", F.pmod("block", F.lit(distance + 1)).cast("int"))
    free_bits = [~(((1 << width) - 1) << (64 - first - width)) & ((1 << 64) - 1) for first, width in blocks(distance)]
    links = []
    for cuts in range(FURTHER_CUTS + 1):
        sizes = placed.groupBy("block").count()
        shared = stored(placed.join(sizes.where("count > 1"), "block"), "blocks")
        indexed = shared.where(F.col("count") <= group_size).repartition("block").sortWithinPartitions("block", "rank")
        links.append(indexed.select("block", "fingerprint").mapInArrow(_index_partition(distance), "a bigint, b bigint"))
        crowded = shared.where(F.col("count") > group_size)
        if crowded.isEmpty():
            break
        if cuts < FURTHER_CUTS:
            placed, free_bits = cut_further(crowded, free_bits, distance)
        else:
            links.append(_links_through_neighbours(crowded.select("fingerprint").distinct(), distance))
    return reduce(DataFrame.union, links)


def _links_through_neighbours(codes: DataFrame, distance: int) -> DataFrame:
    """Links between fingerprints that share a fingerprint at most one bit away: exactly those up to two bits apart."""
    if distance != 2:
        raise ValueError("crowded blocks are linked exactly for a distance of two bits only")
    flips = [F.lit(0).cast("bigint")] + [F.shiftleft(F.lit(1).cast("bigint"), i) for i in range(64)]
    near = codes.select("fingerprint", F.explode(F.array(*flips)).alias("flip")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("near")
    )
    lowest = near.groupBy("near").agg(F.min("fingerprint").alias("b"), F.collect_list("fingerprint").alias("all"))
    return lowest.where(F.size("all") > 1).select(F.explode("all").alias("a"), "b").where("a <> b")


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    distance: int = MAX_BITS,
) -> DataFrame:
    """``id``, ``fingerprint`` and ``component`` (smallest id linked to it, directly or through others) of every document."""
    printed = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = printed.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    groups = connected_components(near_links(distinct.select("fingerprint"), distance))
    joined = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint")
    lowest = joined.groupBy("component").agg(F.min("first_id").alias("lowest"))
    linked = joined.select("fingerprint", "component").join(lowest, "component").select("fingerprint", "lowest")
    firsts = distinct.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("lowest", "first_id").alias("component")
    )
    # Stored first, so that Spark can split the rows of a fingerprint that very many documents share.
    return printed.join(stored(firsts, "components"), "fingerprint").select("id", "fingerprint", "component")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document of the corpus."""
    found = near_duplicates(read_corpus(spark, tables_dir))
    return found.select(
        F.col("id").alias("doc_id"),
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.col("component").alias("component_id"),
    )
