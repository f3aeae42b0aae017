"""Line deduplication by aligning documents that share lines, and deleting the common blocks from the later one.

Each line names the earliest document that holds it (documents are ordered by id), so a document meets, for each of its
repeated lines, one partner that has it: the work grows with the number of lines, not with pairs of documents. The lines
shared with a partner are aligned as patience diff does it: the n-th occurrence of a line matches the n-th, and the
longest run of matches that are in the same order in both documents counts as aligned. Neighbouring aligned lines form a
block, and blocks with enough words are deleted. A line's earliest holder always keeps it. A passage that only the later
document repeats is matched each time with the one copy that the earlier document has.

Edge cases: null and empty texts, and lines without words, stay as they are. Copies of a document lose their whole text
but keep their row. Rows that repeat both id and text count as one document. A null id comes first in order.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobsift.llm.common import map_texts, read_corpus, stored, text_key

# Shared blocks with fewer words (headings, greetings, bylines) are left alone.
MIN_BLOCK_WORDS = 8


def numbered_lines(text: str) -> list[dict]:
    """Place, hash and word count of every line with a word; the hash also covers how often the line occurred before.

    ``again`` is the hash of the line's first occurrence, for the later ones.
    """
    signed = lambda code: code - (1 << 64) if code >> 63 else code
    code = lambda times, line: signed(xxhash.xxh64_intdigest(f"{times}\n{line}".encode()))
    seen: Counter[str] = Counter()
    rows = []
    for place, line in enumerate(text.split("\n")):
        words = len(line.split())
        if words:
            times = seen[line]
            seen[line] += 1
            rows.append({"place": place, "line": code(times, line), "words": words, "again": code(0, line) if times else None})
    return [row | {"nth": nth} for nth, row in enumerate(rows)]


def document_lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc``, ``place``, ``nth`` (among lines with words), ``line`` and ``again`` (hashes) and ``words`` of every line with a word."""
    keyed = docs.select(text_key(id_col, text_col).alias("doc"), F.col(text_col).alias("text"))
    kind = "lines array<struct<place: int, line: bigint, words: int, again: bigint, nth: int>>"
    found = map_texts(keyed, "doc", "text", kind, lambda: lambda texts: [[numbered_lines(text) for text in texts]])
    return found.select(F.col("id").alias("doc"), F.inline("lines"))


def longest_increasing(places: list[int]) -> list[int]:
    """Indexes of a longest strictly increasing subsequence."""
    tails: list[int] = []
    ends: list[int] = []
    before = [-1] * len(places)
    for i, place in enumerate(places):
        at = bisect_left(ends, place)
        before[i] = tails[at - 1] if at else -1
        ends[at : at + 1] = [place]
        tails[at : at + 1] = [i]
    chain = []
    i = tails[-1] if tails else -1
    while i >= 0:
        chain.append(i)
        i = before[i]
    return chain[::-1]


def blocks(rows: list[tuple[int, int]], words: list[int], least: int) -> list[int]:
    """Of ``(index, place)`` rows in order, the indexes in runs of neighbouring places that hold ``least`` words or more."""
    out: list[int] = []
    run: list[int] = []
    before = None
    for i, place in [*rows, (-1, None)]:
        if run and place != before + 1:
            out += run if sum(words[j] for j in run) >= least else []
            run = []
        run.append(i)
        before = place
    return out


def common_blocks(nth: list[int], partner: list, partner_nth: list[int], words: list[int], least: int) -> list[int]:
    """Indexes of the shared lines to delete, given in document order with the partner and place each is shared with."""
    by_partner: dict = {}
    for i, name in enumerate(partner):
        by_partner.setdefault(name, []).append(i)
    aligned: set[int] = set()
    for shared in by_partner.values():
        chain = {shared[i] for i in longest_increasing([partner_nth[j] for j in shared])}
        # What is out of order but stays together in both documents is a block that moved.
        moved, place, before = [], 0, None
        for i in (i for i in shared if i not in chain):
            together = before is not None and nth[i] == nth[before] + 1 and partner_nth[i] == partner_nth[before] + 1
            place, before = place + (1 if together else 2), i
            moved.append((i, place))
        aligned |= chain | set(blocks(moved, words, least))
    return blocks([(i, nth[i]) for i in sorted(aligned)], words, least)


def repeated_blocks(docs: DataFrame, id_col: str, text_col: str, min_words: int = MIN_BLOCK_WORDS) -> DataFrame:
    """``doc`` and the ``places`` (0-based line numbers) to delete from it, for documents that repeat earlier blocks."""
    lines = stored(document_lines(docs, id_col, text_col).distinct(), "lines")
    holder = F.struct("doc", "nth")
    firsts = lines.groupBy("line").agg(F.min(holder).alias("first"), F.max("doc").alias("last")).where("first.doc < last")
    # Stored apart from the join, so that Spark can split the rows of a very common line over several tasks.
    firsts = stored(firsts.select("line", "first"), "holders")
    repeats = lines.where("again IS NOT NULL").drop("line").withColumnRenamed("again", "line")
    met = lines.drop("again").join(firsts, "line").withColumn("same_time", F.lit(0)).unionByName(repeats.join(firsts, "line").withColumn("same_time", F.lit(1)))
    partner = F.struct("nth", "same_time", "place", "words", F.xxhash64("first.doc").alias("partner"), F.col("first.nth").alias("partner_nth"))
    shared = met.where("doc > first.doc").groupBy("doc").agg(F.sort_array(F.collect_list(partner)).alias("shared"))

    @F.udf(T.ArrayType(T.IntegerType()), useArrow=True)
    def places(rows):
        # A repeated line meets the same occurrence in another document, or else the first one.
        rows = list({row["nth"]: row for row in reversed(rows)}.values())[::-1]
        columns = [[row[name] for row in rows] for name in ("nth", "partner", "partner_nth", "words")]
        return [int(rows[i]["place"]) for i in common_blocks(*columns, min_words)]

    return shared.select("doc", places("shared").alias("places")).where(F.size("places") > 0)


def deduplicate_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_BLOCK_WORDS
) -> DataFrame:
    """``docs`` with repeated blocks deleted from the text, and ``removed_lines`` as the last column."""
    blocks = repeated_blocks(docs, id_col, text_col, min_words)
    keyed = docs.select(F.struct("*").alias("row"), text_key(id_col, text_col).alias("doc")).join(blocks, "doc", "left")
    lines = F.split(F.col("row").getField(text_col), "\n", -1)
    kept = F.array_join(F.filter(lines, lambda _, place: ~F.array_contains("places", place)), "\n")
    text = F.when(F.col("places").isNull(), F.col("row").getField(text_col)).otherwise(kept)
    return keyed.select(
        *[(text if name == text_col else F.col("row").getField(name)).alias(name) for name in docs.columns],
        F.coalesce(F.size("places"), F.lit(0)).alias("removed_lines"),
    )


def deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of the corpus without the blocks it repeats from earlier documents."""
    return deduplicate_lines(read_corpus(spark, tables_dir).select("doc_id", "text"))
