"""Phrase mining, centroid clustering and token files, against plain computations. All rows are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from jobsift.llm import clustering, phrases, token_files
from jobsift.llm.vocabularies import byte_encoding, tokenizer_dir


def plain_collocations(rows: list[tuple], min_count: int, top: int) -> list[tuple]:
    """What ``collocations`` returns, with every phrase of every text in one dictionary."""
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lowered = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = tuple(re.findall("[^ \t]+", piece))
            totals[lang or "und"] += len(words)
            counts.update((lang or "und", words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    candidates = {key: count for key, count in counts.items() if count >= min_count and len(key[1]) > 1}
    around = defaultdict(int)
    for (lang, words), count in candidates.items():
        for k in range(2, len(words)):
            for i in range(len(words) - k + 1):
                around[lang, words[i : i + k]] = max(around[lang, words[i : i + k]], count)
    ranked = defaultdict(list)
    for (lang, words), a in candidates.items():
        if 100 * around[lang, words] < 80 * a:
            parts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
            score, _, left, right = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(parts, 1))
            ranked[lang].append((-score, -a, " ".join(words).encode(), left, right))
    return sorted(
        (lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
        for lang, found in ranked.items()
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1)
    )


def test_phrases_equal_a_plain_count(spark):
    generator = random.Random(3)
    words = ["New", "york", "CITY", "é", "a b", "of", "the", "Öl", "x" * 300, *[f"w{i}" for i in range(30)]]
    texts = ["".join(generator.choice(words) + generator.choice([" ", " ", " ", "  ", "\t", ", ", ".\n"]) for _ in range(generator.randint(0, 80))) for _ in range(150)]
    texts += ["new york city hall"] * 40 + ["of the people by the people"] * 25 + [None, "", " ,.\n", "w1"]
    rows = [(text, generator.choice(["en", "de", None, "und"])) for text in texts]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "text string, lang string, count int")
    found = phrases.collocations(docs, min_count=4, top=60).collect()
    assert sorted(map(tuple, found)) == plain_collocations(rows, 4, 60)
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_repeated_passages_are_cut_alike():
    passage = " ".join(f"word{i}" for i in range(200))
    alone = set(phrases.parse(passage.encode())[0].to_pylist())
    inside = set(phrases.parse(f"something before {passage} and after".encode())[0].to_pylist())
    assert len(alone) > 5 and len(alone - inside) <= 2


@pytest.mark.parametrize("clusters", [1, 2, 7])
def test_clusters_equal_comparing_with_every_centroid(spark, clusters):
    generator = np.random.default_rng(4)
    centres = generator.normal(size=(5, 8))
    vectors = [centres[i % 5] + generator.normal(scale=0.3, size=8) for i in range(300)] + [centres[0]] * 60 + [np.zeros(8)] * 2
    rows = [(i, vector.tolist()) for i, vector in enumerate(vectors)]
    odd = [(900, None), (901, [1.0]), (902, [math.nan] * 8), (903, [None] * 8), (904, [math.inf] * 8), (905, [1e300] * 8), (7, rows[7][1])]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")
    found, centroids = clustering.cluster_vectors(table, clusters=clusters, components=8)
    kept = spark.createDataFrame(rows + odd[-1:], "vec_id bigint, embedding array<double>")
    whole = np.array([[math.floor(64 * x) for x in vector] for _, vector in rows + odd[-1:]])
    expected = clustering.first_centroids(clustering.quantised(kept, "vec_id", "embedding", 8, 64), clusters, 1)
    for step in range(4):
        squares = ((whole[:, None] - expected[None]) ** 2).sum(2)
        nearest = squares.argmin(1)
        if step < 3:
            expected = np.array([whole[nearest == j].sum(0) // max(1, (nearest == j).sum()) if (nearest == j).any() else expected[j] for j in range(len(expected))])
    assert (centroids == expected).all()
    assert sorted((r["id"], r["cluster"], r["distance"]) for r in found.collect()) == sorted(
        (id_, int(number), int(row[number])) for (id_, _), number, row in zip(rows + odd[-1:], nearest, squares, strict=True)
    )


def test_no_vectors_and_fewer_vectors_than_clusters(spark):
    table = spark.createDataFrame([(1, [0.5, 0.5]), (2, [0.5, 0.5]), (3, [9.0, 9.0])], "vec_id bigint, embedding array<double>")
    found, centroids = clustering.cluster_vectors(table, components=2)
    assert len(centroids) == 3 and {r["distance"] for r in found.collect()} == {0}
    assert clustering.cluster_vectors(table.limit(0), components=2)[0].count() == 0


def test_coded_ids_can_be_read_from_any_place():
    generator = np.random.default_rng(5)
    for size, kinds in [(1, 1), (3, 3), (1024, 9), (700_001, 40_000)]:
        ids = (generator.zipf(1.3, size) % kinds).astype(np.uint32)
        coder = token_files.Coder(token_files.scaled_frequencies(np.bincount(ids)))
        coded = coder.encode(ids)
        assert (coder.decode(*coded, size) == ids).all()
        for first in (0, size // 2, size - 1):
            assert (coder.decode(*coded, size, first, first + 1) == ids[first : first + 1]).all()


def test_token_files_return_every_document_in_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 50)
    texts = [None, "", "one two", "Grüße 😀", "b " * 5000, "same", "same", "<|endoftext|>"]
    ids = [9, 8, 7, 6, 5, 4, 4, -1]
    docs = spark.createDataFrame([(i, text, "x") for i, text in zip(ids, texts, strict=True)], "doc_id bigint, text string, start string")
    token_files.write_token_files(docs, str(tmp_path / "files"))
    found = token_files.read_token_files(spark, str(tmp_path / "files")).orderBy("start").collect()
    assert [row["id"] for row in found] == sorted(ids)
    encoding = byte_encoding(f"{tokenizer_dir()}/{token_files.VOCABULARY}")
    expected = {(i, *encoding.encode_ordinary(text or ""), 0) for i, text in zip(ids, texts, strict=True)}
    at = 0
    for row in found:
        tokens = np.frombuffer(row["token_ids"], "<u4").tolist()
        assert row["start"] == at and (row["id"], *tokens) in expected
        at += len(tokens)
    token_files.write_token_files(docs.limit(0), str(tmp_path / "none"))
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_damaged_blocks_are_noticed(spark, tmp_path):
    docs = spark.createDataFrame([(1, "some text")], "doc_id bigint, text string")
    token_files.write_token_files(docs, str(tmp_path / "files"))
    damaged = spark.read.parquet(str(tmp_path / "files/blocks")).selectExpr("* except (checksum)", "checksum + 1 AS checksum")
    damaged.write.parquet(str(tmp_path / "damaged/blocks"))
    spark.read.parquet(str(tmp_path / "files/frequencies")).write.parquet(str(tmp_path / "damaged/frequencies"))
    with pytest.raises(Exception, match="damaged block"):
        token_files.read_token_files(spark, str(tmp_path / "damaged")).collect()
