"""Toxicity of texts by two Kneser-Ney language models, one of toxic and one of ordinary texts.

A word's probability in a class comes from the number of different words it follows there, so copied passages count once,
and a text counts for a word pair only once.
A word pair has counts of its own where one class uses it more than its last word explains. Expressions that are rare, or
that both classes use about alike, have no counts of their own: they share the back-off distribution, which is the
share of all documents that hold the word. A text's evidence is the difference of its two log-likelihoods divided by its
number of words, and a logistic curve fitted on labelled texts kept out of the counts turns it into a score.

The models learn from at most ``SAMPLE_PER_CLASS`` labelled documents of each class, taken by a hash of their id; back-off
counts cover every document.

Edge cases: null and empty texts score like a text without evidence. Without labelled texts of both classes every text
scores the share of toxic labels (0 without any). Repeated ids are scored row by row.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsift.llm.common import map_texts, read_corpus, stored

SAMPLE_PER_CLASS = 10_000
# One in so many sampled documents fits the curve instead of the counts.
CALIBRATION_SHARE = 4
DISCOUNT = 0.75
# An expression has counts of its own from this total on, if a log-likelihood ratio test finds its class shares uneven...
MIN_COUNT = 3
MIN_SURPRISE = 11.0
# ...and one class uses it at least this many times as often.
MIN_RATIO = 4.0

words_of = re.compile(r"\w+").findall


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """Rows that never lend a label to the models: one fold in five, by a checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == 0


def sample_labels(labels: DataFrame, id_col: str, label_col: str, per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """``id``, ``toxic`` and ``calibrates`` of at most ``per_class`` labelled rows of each class."""
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).alias("toxic"))
    code = F.xxhash64("id")
    first = Window.partitionBy("toxic").orderBy(code, "id")
    taken = known.withColumn("place", F.row_number().over(first)).where(F.col("place") <= per_class)
    return taken.select("id", "toxic", (F.col("place") % CALIBRATION_SHARE == 0).alias("calibrates"))


def pair_counts(texts: DataFrame) -> DataFrame:
    """In how many toxic and ordinary texts (columns ``toxic``, ``text``) each word occurs after each other word."""
    schema = pa.schema([("before", pa.string()), ("word", pa.string()), ("toxic", pa.int64()), ("ordinary", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for toxic in (0, 1):
                pairs: Counter = Counter()
                for label, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                    if label == toxic:
                        words = words_of((text.as_py() or "").lower())
                        pairs.update(set(zip(["", *words], words, strict=False)))
                if pairs:
                    before, word = zip(*pairs, strict=True)
                    counts, none = list(pairs.values()), [0] * len(pairs)
                    columns = [before, word, counts if toxic else none, none if toxic else counts]
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    counted = texts.select("toxic", "text").mapInArrow(run, "before string, word string, toxic bigint, ordinary bigint")
    return counted.groupBy("before", "word").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))


def stands_out(toxic: str, ordinary: str, share: Column) -> Column:
    """Whether an expression is used so unevenly that chance (or ``share``, the expected toxic part) does not explain it."""
    total = F.col(toxic) + F.col(ordinary)
    surprise = lambda seen, expected: F.when(seen > 0, 2 * seen * F.log(seen / expected)).otherwise(0.0)
    test = surprise(F.col(toxic), total * share) + surprise(F.col(ordinary), total * (1 - share))
    odds = (F.col(toxic) + DISCOUNT) * (1 - share) / ((F.col(ordinary) + DISCOUNT) * share)
    return (total >= MIN_COUNT) & (test >= MIN_SURPRISE) & ((odds >= MIN_RATIO) | (odds <= 1 / MIN_RATIO))


def document_shares(docs: DataFrame, text_col: str, words: frozenset[str]) -> dict[str, float]:
    """Back-off probabilities of ``words``: each word's part of all (document, word) pairs of the corpus."""

    def make():
        def apply(texts: list[str]) -> list[list]:
            held = [set(words_of(text.lower())) for text in texts]
            return [[len(found) for found in held], [list(found & words) for found in held]]

        return apply

    found = map_texts(docs.select(F.lit(0).alias("id"), text_col), "id", text_col, "n bigint, words array<string>", make)
    # The total travels as the count of a word no text has.
    rows = found.select(F.explode(F.concat(F.array(F.struct(F.lit("").alias("word"), F.col("n"))), F.transform("words", lambda w: F.struct(w.alias("word"), F.lit(1).cast("bigint").alias("n"))))).alias("at"))
    counts = {row["word"]: row["n"] for row in rows.groupBy("at.word").agg(F.sum("at.n").alias("n")).collect()}
    total = max(counts.get("", 0), 1)
    return {word: max(counts.get(word, 0), 1) / total for word in words}


class Evidence:
    """Log-likelihood difference per word of a text, from the words and word pairs that have counts of their own."""

    def __init__(self, words: dict[str, float], pairs: dict[tuple[str, str], float], rest: float):
        self.words, self.pairs, self.rest = words, pairs, rest
        self.ends = frozenset(word for _, word in pairs)

    def __call__(self, text: str) -> float:
        words = words_of(text.lower())
        if not words:
            return 0.0
        total = self.rest * len(words)
        for i, word in enumerate(words):
            if word in self.words:
                total += self.words[word] - self.rest
            if word in self.ends:
                pair = (words[i - 1] if i else "", word)
                if pair in self.pairs:
                    total += self.pairs[pair] - self.words.get(word, self.rest)
        return total / len(words)


def learn(docs: DataFrame, text_col: str, counts: DataFrame) -> Evidence:
    """Fit both models to stored pair counts."""
    follows = counts.groupBy("word").agg(
        F.count_if(F.col("toxic") > 0).alias("toxic_before"), F.count_if(F.col("ordinary") > 0).alias("ordinary_before")
    )
    sums = follows.agg(F.sum("toxic_before"), F.sum("ordinary_before")).first()
    totals = np.array([sums[0] or 0, sums[1] or 0], float)
    if not totals.all():
        return Evidence({}, {}, 0.0)
    share = F.lit(float(totals[0] / totals.sum()))
    own = {row["word"]: np.array(row[1:], float) for row in follows.where(stands_out("toxic_before", "ordinary_before", share)).collect()}

    # A pair is expected to be as toxic as its last word.
    expected = (F.col("toxic_before") + share) / (F.col("toxic_before") + F.col("ordinary_before") + 1)
    frequent = counts.where(F.col("toxic") + F.col("ordinary") >= MIN_COUNT)
    telling = frequent.join(follows, "word").where(stands_out("toxic", "ordinary", expected)).select("before", "word", "toxic", "ordinary")
    befores = counts.groupBy("before").agg(F.sum("toxic").alias("all_toxic"), F.sum("ordinary").alias("all_ordinary"))
    rows = telling.join(befores, "before").collect()

    shared = document_shares(docs, text_col, frozenset(own) | {row["word"] for row in rows})
    kept = {word: np.maximum(count - DISCOUNT, 0) for word, count in own.items()}
    free = 1 - sum(kept.values(), np.zeros(2)) / totals
    likelihood = {word: count / totals + free * shared[word] for word, count in kept.items()}
    rest = float(np.log(free[0] / free[1]))
    pairs = {}
    used: dict[str, np.ndarray] = {}
    for row in rows:
        used[row["before"]] = used.get(row["before"], np.zeros(2)) + np.maximum(np.array([row["toxic"], row["ordinary"]], float) - DISCOUNT, 0)
    for row in rows:
        size = np.array([row["all_toxic"], row["all_ordinary"]], float) + 1
        lower = likelihood.get(row["word"], free * shared[row["word"]])
        count = np.maximum(np.array([row["toxic"], row["ordinary"]], float) - DISCOUNT, 0)
        both = (count + (size - used[row["before"]]) * lower) / size
        pairs[row["before"], row["word"]] = float(np.log(both[0] / both[1]))
    return Evidence({word: float(np.log(p[0] / p[1])) for word, p in likelihood.items()}, pairs, rest)


def fit_curve(evidence: np.ndarray, toxic: np.ndarray, toxic_share: float) -> tuple[float, float, float]:
    """Centre, slope and offset of a logistic curve through the evidence, with classes weighted to their true shares."""
    centre, scale = float(np.median(evidence)), float(evidence.std()) or 1.0
    x = np.stack([(evidence - centre) / scale, np.ones(len(evidence))], 1)
    weight = np.where(toxic == 1, toxic_share / max(toxic.mean(), 1e-9), (1 - toxic_share) / max(1 - toxic.mean(), 1e-9))
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        gradient = x.T @ (weight * (toxic - p)) - 0.01 * beta
        hessian = (x * (weight * p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        beta += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return centre, float(beta[0] / scale), float(beta[1])


def with_evidence(docs: DataFrame, id_col: str, text_col: str, evidence: Evidence) -> DataFrame:
    return map_texts(docs, id_col, text_col, "evidence double", lambda: lambda texts: [[evidence(text) for text in texts]])


def toxicity_scores(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic"
) -> DataFrame:
    """``id`` and ``score`` (0 to 1, higher is more likely toxic) of every document, learnt from all rows of ``labels``."""
    # The sample is bounded by its parameter, so every task can hold it.
    sample = stored(sample_labels(labels, id_col, label_col), "labels")
    share = labels.where(F.col(label_col).isin(0, 1)).agg(F.avg(F.col(label_col).cast("double"))).first()[0] or 0.0
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "id")
    evidence = learn(docs, text_col, stored(pair_counts(texts.where("not calibrates")), "pairs"))
    fitted = with_evidence(texts.where("calibrates").select(F.struct("id", "toxic").alias("key"), "text"), "key", "text", evidence)
    known = np.array([(row["evidence"], row["toxic"]) for row in fitted.select("evidence", "id.toxic").collect()], float).reshape(-1, 2)
    if len(set(known[:, 1])) < 2:
        score = F.lit(float(share))
    else:
        centre, slope, offset = fit_curve(known[:, 0], known[:, 1], share)
        score = 1 / (1 + F.exp(-(F.lit(offset) + slope * (F.col("evidence") - centre))))
    return with_evidence(docs, id_col, text_col, evidence).select("id", score.alias("score"))


def toxicity_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document of the corpus with models that never saw the labels of the held-out fold."""
    labels = read_corpus(spark, tables_dir, "labels").where(~held_out(F.col("doc_id")))
    scores = toxicity_scores(read_corpus(spark, tables_dir), labels)
    return scores.select(
        F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
