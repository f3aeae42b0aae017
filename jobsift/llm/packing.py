"""Packing tokenised documents into training sequences of a fixed length, by patterns of few documents.

The number of pieces of each length decides the packing, and there are no more lengths than tokens in a sequence, however
large the corpus. All patterns of two or three lengths that fill a sequence exactly are listed; non-negative least squares
finds how often to repeat each so that together they use up the pieces of every length. The counts are rounded, and
pieces left over are packed best-fit, longest first. Pieces of a length are then numbered in parallel and take the places
of their length in that order.

Edge cases: a null or empty text still has its end token. Repeated ids are packed row by row. An empty table gives an
empty result.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsift.llm.common import map_texts, read_corpus, stored
from jobsift.llm.vocabularies import UnitEncoder, byte_encoding, tokenizer_dir

VOCABULARY = "byte_bpe_50k.tiktoken"
SEQUENCE_TOKENS = 2048
END_TOKEN = 0
# Passes of the fit over all patterns.
FIT_PASSES = 15
# Groups in which the pieces of one length are numbered in parallel.
NUMBERING_GROUPS = 256


def cut_pieces(length: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of each piece of a document: whole sequences, with what is over in the first piece."""
    first = (length - 1) % capacity + 1
    return [(0, first)] + [(at, capacity) for at in range(first, length, capacity)]


def token_pieces(docs: DataFrame, id_col: str, text_col: str, vocabulary: str, capacity: int) -> DataFrame:
    """``id``, ``piece``, ``start``, ``length`` and ``ids_crc32`` of every piece of every tokenised document."""

    def make():
        encoder = UnitEncoder(byte_encoding(vocabulary))
        end = np.array([END_TOKEN], "<u4").tobytes()

        def pieces(text: str) -> list[dict]:
            ids = memoryview(encoder.encode(text) + end)
            return [
                {"piece": i, "start": at, "length": size, "ids_crc32": zlib.crc32(ids[4 * at : 4 * (at + size)])}
                for i, (at, size) in enumerate(cut_pieces(len(ids) // 4, capacity))
            ]

        return lambda texts: [[pieces(text) for text in texts]]

    kind = "pieces array<struct<piece: int, start: bigint, length: bigint, ids_crc32: bigint>>"
    return map_texts(docs, id_col, text_col, kind, make).select("id", F.inline("pieces"))


@dataclass
class Plan:
    """Places for pieces: the pieces of a length numbered from ``first`` on go to ``count`` sequences at ``offset``."""

    capacity: int
    sequences: int = 0
    used: dict[int, int] = field(default_factory=dict)
    slots: list[tuple[int, int, int, int]] = field(default_factory=list)

    def place(self, length: int, count: int, sequence: int, offset: int) -> None:
        first = self.used.get(length, 0)
        self.slots.append((length, first, sequence, offset))
        self.used[length] = first + count

    def open(self, count: int) -> int:
        self.sequences += count
        return self.sequences - count


def fit_patterns(counts: np.ndarray, capacity: int, passes: int = FIT_PASSES) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Non-negative least-squares fit of ``counts`` (pieces by length) by all patterns of two or three lengths.

    Returns, for each longest length of a pattern, the middle lengths and how often to repeat each pattern (the last
    length is what remains, zero for pairs). Patterns with the same longest length share only that one, so all their
    repeats are solved for together, exactly, while the others stay as they are.
    """
    left = counts.astype(float)
    left[0] = 0.0
    fits = []
    for longest in range(capacity - 1, (capacity - 1) // 3, -1):
        rest = capacity - longest
        middle = np.arange((rest + 1) // 2, min(rest, longest) + 1)
        fits.append((longest, middle, np.zeros(len(middle))))
    for _ in range(passes):
        for longest, middle, repeats in fits:
            last = capacity - longest - middle
            left[longest] += repeats.sum()
            np.add.at(left, middle, repeats)
            np.add.at(left, last, repeats)
            left[0] = 0.0
            # Pieces each pattern would still use, were the longest length free; pairs have one other piece, not two.
            others = np.where(last > 0, 2.0, 1.0)
            wanted = (left[middle] + left[last]) / others
            # The best repeats are max(0, wanted + t / others), where t is what the longest length has left over.
            order = np.argsort(-wanted * others)
            inverse = np.cumsum(1 / others[order])
            t = (left[longest] - np.cumsum(wanted[order])) / (1 + inverse)
            valid = np.flatnonzero(wanted[order] * others[order] + t > 0)
            repeats[:] = np.maximum(0, wanted + t[valid[-1]] / others) if len(valid) else 0.0
            left[longest] -= repeats.sum()
            np.subtract.at(left, middle, repeats)
            np.subtract.at(left, last, repeats)
            left[0] = 0.0
    return fits


def packing_plan(counts: np.ndarray, capacity: int) -> Plan:
    """Places for ``counts[n]`` pieces of each length ``n``."""
    plan = Plan(capacity)
    left = counts.astype(np.int64).copy()
    if left[capacity]:
        plan.place(capacity, int(left[capacity]), plan.open(int(left[capacity])), 0)
        left[capacity] = 0
    carried = 0.0
    for longest, middle, repeats in fit_patterns(left[:capacity], capacity):
        # Fractions are carried on to the next pattern, so that rounding neither adds nor loses sequences.
        total = np.floor(carried + np.cumsum(repeats) + 1e-9)
        carried += repeats.sum() - total[-1]
        rounded = np.diff(total, prepend=0).astype(np.int64)
        for i in np.flatnonzero(rounded):
            pattern = [n for n in (longest, int(middle[i]), capacity - longest - int(middle[i])) if n]
            count = min(int(rounded[i]), *(int(left[n]) // pattern.count(n) for n in pattern))
            if count > 0:
                sequence, offset = plan.open(count), 0
                for n in pattern:
                    plan.place(n, count, sequence, offset)
                    left[n] -= count
                    offset += n
    pack_best_fit(plan, left)
    return plan


def pack_best_fit(plan: Plan, left: np.ndarray) -> None:
    """Pack what is ``left`` of each length, longest first, each piece into the fullest sequence that has room."""
    room: dict[int, list[tuple[int, int]]] = {}
    has_room = np.zeros(plan.capacity + 1, bool)

    def give(space: int, sequence: int, count: int) -> None:
        if space and count:
            room.setdefault(space, []).append((sequence, count))
            has_room[space] = True

    for length in np.flatnonzero(left)[::-1].tolist():
        count = int(left[length])
        while count:
            fits = int(has_room[length:].argmax()) + length
            if not has_room[fits]:
                opened = -(-count // (plan.capacity // length))
                give(plan.capacity, plan.open(opened), opened)
                continue
            sequence, free = room[fits].pop()
            has_room[fits] = bool(room[fits])
            used = min(free, count)
            plan.place(length, used, sequence, plan.capacity - fits)
            give(fits, sequence + used, free - used)
            give(fits - length, sequence, used)
            count -= used


def numbered_by_length(pieces: DataFrame) -> DataFrame:
    """Add ``number``: 0, 1, 2... within each length, counted in parallel groups so that no length lands in one task."""
    grouped = pieces.withColumn("group", F.pmod(F.xxhash64("id", "piece", "ids_crc32"), F.lit(NUMBERING_GROUPS)))
    sizes = grouped.groupBy("length", "group").count()
    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("length", "group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    inside = Window.partitionBy("length", "group").orderBy("id", "piece", "ids_crc32")
    numbered = grouped.withColumn("inside", F.row_number().over(inside) - 1)
    return numbered.join(offsets, ["length", "group"]).select(*pieces.columns, (F.col("before") + F.col("inside")).alias("number"))


def place_pieces(numbered: DataFrame, plan: Plan) -> DataFrame:
    """Give every numbered piece its ``sequence_id`` and ``offset``; the plan is no larger than its patterns are many."""
    slots = np.array(sorted(plan.slots), np.int64).reshape(-1, 4)
    shift = np.int64(1 << 48)
    keys = slots[:, 0] * shift + slots[:, 1]
    schema = f"{', '.join(f'{name} {kind}' for name, kind in numbered.dtypes if name != 'number')}, sequence_id bigint, offset bigint"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = (batch.column(name).to_numpy() for name in ("length", "number"))
            at = np.searchsorted(keys, length * shift + number, "right") - 1
            columns = [batch.column(i) for i, name in enumerate(batch.schema.names) if name != "number"]
            names = [name for name in batch.schema.names if name != "number"]
            places = [pa.array(slots[at, 2] + number - slots[at, 1]), pa.array(slots[at, 3])]
            yield pa.RecordBatch.from_arrays(columns + places, names + ["sequence_id", "offset"])

    return numbered.mapInArrow(run, schema)


def pack_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    folder: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenise every document and pack it; one row per piece with its sequence and offset."""
    vocabulary = os.path.join(tokenizer_dir(folder), VOCABULARY)
    pieces = stored(token_pieces(docs, id_col, text_col, vocabulary, capacity), "pieces")
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    return place_pieces(numbered_by_length(pieces), packing_plan(counts, capacity))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack every document of the corpus into sequences of 2048 tokens."""
    return pack_documents(read_corpus(spark, tables_dir)).withColumnRenamed("id", "doc_id")
