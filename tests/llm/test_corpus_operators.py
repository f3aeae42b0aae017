"""Operators that compare documents, vectors or calls with each other, against brute force. All rows are made up."""

from __future__ import annotations

import json
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from jobsift.llm import line_dedup, simhash_index, tool_calls, toxicity, vector_search
from jobsift.llm.components import connected_components
from tests.llm.test_text_operators import table


def components(size: int, pairs) -> list[int]:
    root = list(range(size))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in pairs:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return [find(i) for i in range(size)]


def test_components_of_a_long_chain_and_a_star(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(200, 200)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(pairs, "a bigint, b bigint")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}


@pytest.mark.parametrize("group_size", [simhash_index.GROUP_SIZE, 12, 3])
def test_index_links_all_close_fingerprints(spark, group_size):
    generator = random.Random(1)
    codes = [generator.getrandbits(64) for _ in range(60)] + [0, (1 << 64) - 1]
    for _ in range(200):
        code = generator.choice(codes)
        for _ in range(generator.randint(1, 3)):
            code ^= 1 << generator.randrange(64)
        codes.append(code)
    codes = sorted(set(codes))
    signed = [code - (1 << 64) if code >> 63 else code for code in codes]
    links = simhash_index.near_links(spark.createDataFrame([(c,) for c in signed], "fingerprint bigint"), 2, group_size)
    place = {code: i for i, code in enumerate(signed)}
    found = components(len(codes), [(place[r["a"]], place[r["b"]]) for r in links.collect()])
    close = [(i, j) for i, a in enumerate(codes) for j, b in enumerate(codes[:i]) if (a ^ b).bit_count() <= 2]
    assert found == components(len(codes), close)


def test_near_duplicates_of_odd_rows(spark):
    texts = [None, "", " \n", "A b c d", "a B c d", "x y", "q " * 30_000]
    rows = simhash_index.near_duplicates(table(spark, texts, [0, 1, 2, 3, 4, 5, 5])).collect()
    assert len(rows) == 7
    assert {r["component"] for r in rows if r["id"] < 3} == {0}
    assert {r["component"] for r in rows if r["id"] in (3, 4)} == {3}
    assert simhash_index.near_duplicates(table(spark, [])).count() == 0


def test_shared_blocks_go_from_the_later_document(spark):
    passage = "\n".join(f"shared passage line {i} with a few more words" for i in range(5))
    other = "another block that both of these documents hold word for word"
    texts = [
        f"first own line\n{passage}\nmiddle\n{other}",
        f"second own line\n{other}\nbetween\n{passage}\nHello.",  # the blocks changed places
        f"third\n{passage}",
        "Hello.\nshort shared greeting only",
        None,
        "",
    ]
    found = {r["doc_id"]: r for r in line_dedup.deduplicate_lines(table(spark, texts)).collect()}
    assert found[0]["text"] == texts[0]
    assert found[1]["text"] == "second own line\nbetween\nHello."
    assert found[2]["text"] == "third"
    assert [found[i]["text"] for i in (3, 4, 5)] == texts[3:]


def test_toxicity_on_held_out_texts(spark):
    # Invented words stand for insults.
    generator = random.Random(2)
    words = [f"w{i}" for i in range(300)]
    texts, labels = [], []
    for i in range(600):
        toxic = i % 3 == 0
        text = [generator.choice(words) for _ in range(60)]
        for _ in range(3 * toxic):
            text[generator.randrange(60)] = generator.choice(["grobber", "snarfle"])
        texts.append(" ".join(text))
        labels.append((i, int(toxic)))
    texts += [None, ""]
    known = spark.createDataFrame(labels, "doc_id bigint, toxic int").where(~toxicity.held_out(F.col("doc_id")))
    rows = toxicity.toxicity_scores(table(spark, texts), known).withColumn("held_out", toxicity.held_out(F.col("id"))).collect()
    assert len(rows) == 602 and all(0 <= r["score"] <= 1 for r in rows)
    judged = [(r["score"] >= 0.5) == (r["id"] % 3 == 0) for r in rows if r["held_out"] and r["id"] < 600]
    assert len(judged) > 80 and np.mean(judged) > 0.95
    unlabelled = toxicity.toxicity_scores(table(spark, ["a b"]), known.limit(0)).collect()
    assert [r["score"] for r in unlabelled] == [0.0]


def test_back_off_uses_the_share_of_documents_with_the_word(spark):
    counts = [("then", "be", 12, 0), *[(f"t{i}", "be", 1, 0) for i in range(20)], *[(f"o{i}", "be", 0, 1) for i in range(20)]]
    counts += [("then", f"x{i}", 0, 1) for i in range(30)]
    known = spark.createDataFrame(counts, "before string, word string, toxic bigint, ordinary bigint")
    evidence = toxicity.learn(table(spark, ["be a b c"] * 10), "text", known)
    # A quarter of all words in documents is "be", so ordinary texts are expected to hold "then be" too.
    assert 1 < evidence.pairs["then", "be"] < 1.6


def test_every_pair_of_a_text_counts_once(spark):
    texts = spark.createDataFrame([(1, "a x b x a x")], "toxic int, text string")
    pairs = {(r["before"], r["word"]): r["toxic"] for r in toxicity.pair_counts(texts).collect()}
    assert pairs == {("", "a"): 1, ("a", "x"): 1, ("x", "b"): 1, ("b", "x"): 1, ("x", "a"): 1}


def test_neighbours_against_all_pairs(spark):
    generator = np.random.default_rng(3)
    vectors = generator.normal(size=(1500, 16)) * generator.uniform(0.5, 2, (1500, 1))
    vectors[700:800] = vectors[700]  # a hundred equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    unusable = [(9000, None), (9020, [0.0] * 16), (9040, [float("nan")] * 16), (9060, [None] * 16), (9080, [1.0])]
    table_ = spark.createDataFrame(rows + unusable, "vec_id bigint, embedding array<double>")
    found: dict[int, list] = {}
    for r in vector_search.nearest_neighbours(table_, "id % 20 = 0").orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["id"], r["score"]))
    assert set(found) == set(range(0, 1500, 20))
    hits = 0
    for query, near in found.items():
        scores = (vectors * vectors[query]).sum(1)
        scores[query] = -np.inf
        best = np.lexsort((np.arange(1500), -scores))[:20]
        hits += len(set(best.tolist()) & {i for i, _ in near})
        assert len(near) == 20 and near == sorted(near, key=lambda hit: (-hit[1], hit[0]))
    assert hits >= 0.9 * 20 * len(found)
    assert vector_search.nearest_neighbours(table_.limit(0), "id % 20 = 0").count() == 0


CALLS = "array<struct<id: string, name: string, arguments: string>>"
MESSAGES = f"conversation bigint, turn int, role string, text string, tool_calls {CALLS}, call_id string"


def test_tool_calls_are_linked_checked_and_ordered(spark):
    rows = [
        (1, 0, "assistant", None, [("b", "add", '{"y": {"$ref": "a"}, "x": 1}'), ("a", "add", '{"y":2,  "x":1}')], None),
        (1, 1, "tool", "3", None, "a"),
        (1, 2, "tool", "4", None, "b"),
        (1, 3, "assistant", None, [("c", "add", '{"x": "one", "y": 2}'), ("d", "gone", "{}"), ("e", "add", "[1]"), ("f", "add", '{"x": 1}')], None),
        (1, 4, "assistant", None, [("g", "add", '{"x": {"$ref": "g"}, "y": 1}'), ("h", "add", '{"x": 1, "y": 2}')], None),
        (2, 0, "tool", "no call", None, "a"),
        (2, 1, None, None, None, None),
    ]
    tools = [("add", '{"properties": {"x": {"type": "integer"}, "y": {"type": "integer"}}, "required": ["x", "y"]}')]
    linked = tool_calls.link_tool_calls(spark.createDataFrame(rows, MESSAGES), spark.createDataFrame(tools, "name string, parameters string"))
    found = {r["call_id"]: r for r in linked.collect()}
    assert {name: r["problem"] for name, r in found.items()} == {
        "a": None, "b": None, "c": "arguments break the schema", "d": "unknown tool", "e": "arguments are no object",
        "f": "arguments break the schema", "g": "waits for a missing call", "h": "no result",
    }
    assert (found["a"]["level"], found["b"]["level"]) == (0, 1)
    assert found["a"]["record"] == '{"arguments":{"x":1,"y":2},"id":"a","name":"add","result":"3"}'
    assert list(json.loads(found["b"]["record"])["arguments"]) == ["x", "y"]


def test_arguments_are_checked_at_every_depth(spark):
    schema = {
        "properties": {
            "unit": {"enum": ["km", 1, None]},
            "size": {"type": ["integer", "null"]},
            "place": {"type": "object", "properties": {"zip": {"type": "string"}}, "required": ["zip"], "additionalProperties": False},
            "tags": {"type": "array", "items": {"type": "array", "items": {"type": "string"}}},
        },
        "additionalProperties": {"type": "boolean"},
    }
    good = [
        {}, {"unit": "km"}, {"unit": 1}, {"unit": None}, {"size": None}, {"size": 3}, {"place": {"zip": "1"}}, {"tags": [["a"], []]}, {"more": True},
        {"tags": [[{"$ref": "0"}]]},
    ]
    bad = [
        {"unit": "m"}, {"size": "3"}, {"place": {}}, {"place": {"zip": 1}}, {"place": {"zip": "1", "x": 1}}, {"tags": ["a"]}, {"tags": [["a", 1]]}, {"more": 1},
    ]
    calls = [(str(i), "find", json.dumps(arguments)) for i, arguments in enumerate(good + bad)]
    rows = [(1, 0, "assistant", None, calls, None)] + [(1, i + 1, "tool", "", None, str(i)) for i in range(len(calls))]
    messages = spark.createDataFrame(rows, MESSAGES)
    tools = spark.createDataFrame([("find", json.dumps(schema))], "name string, parameters string")
    found = {int(r["call_id"]): r["problem"] for r in tool_calls.link_tool_calls(messages, tools).collect()}
    assert found == {i: None if i < len(good) else "arguments break the schema" for i in range(len(calls))}


def test_calls_that_repeat_an_id_have_levels_of_their_own(spark):
    arguments = ["{}", '{"x": {"$ref": "a"}}', '{"x": {"$ref": "b"}}', '{"x": {"$ref": "gone"}}']
    calls = [("a", "f", arguments[0]), ("b", "f", arguments[1]), ("a", "f", arguments[2]), ("b", "f", arguments[1]), ("a", "f", arguments[3])]
    rows = [(1, i, "assistant", None, [call], None) for i, call in enumerate(calls)]
    rows += [(1, 10 + i, "tool", "", None, call[0]) for i, call in enumerate(calls)]
    tools = spark.createDataFrame([("f", "{}")], "name string, parameters string")
    found = tool_calls.link_tool_calls(spark.createDataFrame(rows, MESSAGES), tools).orderBy("turn").collect()
    assert [r["level"] for r in found] == [0, 1, 2, 3, None]
    assert [r["problem"] for r in found] == [None] * 4 + ["waits for a missing call"]


def test_a_passage_pasted_twice_goes_both_times(spark):
    passage = "one two three four five\nsix seven eight nine ten"
    texts = [f"first\n{passage}", f"own words here\n{passage}\nmore of its own\n{passage}\nthe end", f"{passage}\n{passage}"]
    found = {r["doc_id"]: r["text"] for r in line_dedup.deduplicate_lines(table(spark, texts)).collect()}
    assert found == {0: texts[0], 1: "own words here\nmore of its own\nthe end", 2: ""}


def test_repeated_rows_take_no_places_among_the_nearest(spark):
    vectors = np.random.default_rng(8).normal(size=(120, 6)).tolist()
    once = [(i, vector) for i, vector in enumerate(vectors)]
    found = [
        sorted(map(tuple, vector_search.nearest_neighbours(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), "id % 20 = 0").collect()))
        for rows in (once, once * 3)
    ]
    assert found[0] == found[1] and len(found[0]) == 6 * 20


def test_crowded_groups_are_cut_until_the_index_takes_them(spark, monkeypatch):
    # Made-up fingerprints that share their first block: all pairs would crowd one group.
    generator = random.Random(4)
    codes = sorted({(7 << 43) | generator.getrandbits(43) for _ in range(400)} | {(7 << 43) | 1 << i for i in range(30)})
    monkeypatch.setattr(simhash_index, "_links_through_neighbours", lambda *_: pytest.fail("the index was left"))
    links = simhash_index.near_links(spark.createDataFrame([(c,) for c in codes], "fingerprint bigint"), 2, 64).collect()
    place = {code: i for i, code in enumerate(codes)}
    close = [(i, j) for i, a in enumerate(codes) for j, b in enumerate(codes[:i]) if (a ^ b).bit_count() <= 2]
    assert close and components(len(codes), [(place[r["a"]], place[r["b"]]) for r in links]) == components(len(codes), close)


def test_long_chains_of_calls_take_few_rounds(spark, monkeypatch):
    # Made-up calls: each uses the one before it; others use two, wait for each other, or for a call that is missing.
    uses = {0: []} | {i: [i - 1] for i in range(1, 500)}
    uses |= {500: [499, 3], 501: [500, 499], 502: [503], 503: [504], 504: [502], 505: [502, 1], 506: [999], 507: [506], 508: [508]}
    levels: dict[int, int | None] = {}
    for call in range(502):
        levels[call] = max((levels[used] + 1 for used in uses[call]), default=0)
    rounds = []
    monkeypatch.setattr(tool_calls, "stored", lambda df, name, store=tool_calls.stored: (rounds.append(name), store(df, name))[1])
    calls = [(1, 0, place, str(call), "f", json.dumps([{"$ref": str(used)} for used in uses[call]]), 1) for place, call in enumerate(uses)]
    schema = "conversation bigint, turn int, place int, call_id string, name string, arguments string, occurrence int"
    found = {int(r["call_id"]): r["level"] for r in tool_calls.dependency_levels(spark.createDataFrame(calls, schema)).collect()}
    assert found == levels
    assert len(rounds) <= 14


def test_queries_beside_tiny_lists_get_all_their_neighbours(spark, monkeypatch):
    # Made-up vectors: a few lie far from all others, so the lists around them are short.
    monkeypatch.setattr(vector_search, "LIST_SIZE", 20)
    generator = np.random.default_rng(5)
    vectors = generator.normal(size=(800, 8)) * 0.1 + np.eye(8)[0]
    vectors[::200] = -5 * np.eye(8)[1] + 0.01 * generator.normal(size=(4, 8))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    counts = {r["query_id"]: r["count"] for r in vector_search.nearest_neighbours(rows, "id % 20 = 0").groupBy("query_id").count().collect()}
    assert counts == dict.fromkeys(range(0, 800, 20), 20)


def test_no_neighbour_is_missed_in_groups_of_very_different_size(spark, monkeypatch):
    # Made-up vectors: a few large groups far apart, and many small ones.
    monkeypatch.setattr(vector_search, "LIST_SIZE", 20)
    generator = np.random.default_rng(6)
    groups = np.minimum(generator.zipf(1.5, 2000) - 1, 300)
    vectors = 5 * generator.normal(size=(301, 12))[groups] + 0.2 * generator.normal(size=(2000, 12))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    found: dict[int, list[int]] = {}
    for r in vector_search.nearest_neighbours(rows, "id % 20 = 0").orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["id"])
    for query in range(0, 2000, 20):
        scores = (vectors * vectors[query]).sum(1)
        scores[query] = -np.inf
        assert found[query] == np.lexsort((np.arange(2000), -scores))[:20].tolist()


def test_single_precision_leaves_out_no_neighbour():
    # Made-up vectors: most differ by less than single precision can tell, and lengths differ widely.
    generator = np.random.default_rng(3)
    near = generator.standard_normal(16) + 1e-9 * generator.standard_normal((3000, 16))
    candidates = np.concatenate([near, 1e-3 * generator.standard_normal((1000, 16)), 0.2 * generator.standard_normal((1000, 16))])
    queries = np.concatenate([near[:5], 1e6 * generator.standard_normal((20, 16))])
    listed = lambda vectors: pa.array(vectors.tolist())
    scores = (candidates[None] * queries[:, None]).sum(2)
    fifth = np.sort(scores, axis=1)[:, -5]
    for bound, count in ((np.full(25, -np.inf), 10), (fifth, 5)):
        asked = pa.table({"id": np.arange(25), "vector": listed(queries), "bound": bound})
        found = vector_search.best_in_block(asked, pa.table({"id": np.arange(5000), "vector": listed(candidates)}), 10)
        expected = [np.lexsort((np.arange(5000), -row))[:count].tolist() for row in scores]
        assert [[hit["id"] for hit in best] for best in found["best"].to_pylist()] == expected
