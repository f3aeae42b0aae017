"""Operators that work text by text, against plain computations. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer, models

from jobsift.llm import byte_bpe, packing, personal_data, quality_rules, token_counts
from jobsift.llm.vocabularies import UnitEncoder, byte_encoding

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.VOCABULARY)
SCHEMA = "doc_id bigint, text string, lang string, key string, id int, row int, part int"
ODD = [None, "", " \n\t ", "a", "a" * 40_000, "x y " * 12_000, " \n" * 9_000, "it's 1, 2  中文😀", "x y " * 3 + "b" * 17_000 + " c d" * 5_000]


def table(spark, texts, ids=None):
    """Documents with columns that are named like internal ones."""
    rows = [(i, text, "en", "k", 1, 2, 3) for i, text in zip(ids or range(len(texts)), texts, strict=True)]
    return spark.createDataFrame(rows, SCHEMA)


def test_quality_counts_match_plain_counts(spark):
    generator = random.Random(5)
    texts = [" ".join(generator.choice("ab") for _ in range(generator.randint(0, 60))) for _ in range(30)]
    texts += ["one two\n\none two\n one two", "# * | <b>", *ODD[:4]]
    found = {r["id"]: r for r in quality_rules.quality_rules(table(spark, texts)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[j : j + 8]) for j in range(len(words) - 7)]
        twice = Counter(windows)
        repeated = {j + k for j, window in enumerate(windows) if twice[window] > 1 for k in range(8)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        row = found[i]
        assert row["n_words"] == len(words) and row["word_chars"] == sum(map(len, words))
        assert row["n_repeat_words"] == len(repeated) and row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert row["base_failed"] == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (row["base_failed"] and row["kept"])


def test_quality_bands_reject_text_that_fits_no_vocabulary(spark):
    generator = random.Random(6)
    common = "the of and to in is that for it was on are as with his they at be this from have or by one had not".split()
    prose = [" ".join(generator.choice(common) for _ in range(80)) for _ in range(150)]
    noise = ["".join(generator.choice("qxzjkvw") + (" " if generator.random() < 0.2 else "") for _ in range(500)) for _ in range(5)]
    kept = {r["id"]: r["kept"] for r in quality_rules.quality_rules(table(spark, prose + noise)).collect()}
    assert all(kept[i] for i in range(150)) and not any(kept[i] for i in range(150, 155))


def test_prose_in_scripts_that_vocabularies_barely_cover_is_kept(spark):
    generator = random.Random(8)
    rows = []
    for language, first in {"hi": 0x0915, "ka": 0x10D0, "km": 0x1780, "am": 0x1208, None: 0x0A95}.items():
        words = ["".join(chr(first + generator.randrange(20)) for _ in range(5)) for _ in range(200)]
        rows += [(len(rows) + i, " ".join(generator.choices(words, k=80)), language) for i in range(6)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    assert [r["id"] for r in quality_rules.quality_rules(docs).where("not kept").collect()] == []


def test_rare_languages_have_bands_too(spark):
    # Made-up German, and the same corrupted by symbols.
    generator = random.Random(9)
    common = "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat".split()
    prose = [" ".join(generator.choices(common, k=80)) for _ in range(20)]
    junk = [re.sub("[ei]", lambda _: generator.choice(["%%%", "$$$"]), text) for text in prose[:2]]
    rows = [(i, text, "de") for i, text in enumerate(prose + junk)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    assert sorted(r["id"] for r in quality_rules.quality_rules(docs).where("not kept").collect()) == [20, 21]


def test_long_and_odd_texts_encode_as_a_whole_and_decode_back(spark):
    encoding = byte_encoding(VOCABULARY)
    ids = [*range(len(ODD) - 1), 3]  # one id repeats
    rows = byte_bpe.encode_texts(table(spark, ODD, ids), "doc_id", "text", VOCABULARY)
    found = sorted((r["id"], bytes(r["token_ids"])) for r in rows.collect())
    expected = [(i, np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()) for i, text in zip(ids, ODD, strict=True)]
    assert found == sorted(expected)
    decoded = sorted((r["id"], bytes(r["decoded"]).decode()) for r in byte_bpe.decode_ids(rows, VOCABULARY).collect())
    assert decoded == sorted((i, text or "") for i, text in zip(ids, ODD, strict=True))


def test_units_encode_like_whole_texts():
    encoding, generator = byte_encoding(VOCABULARY), random.Random(7)
    encoder = UnitEncoder(encoding)
    for _ in range(3000):
        text = "".join(generator.choice([" ", " ", "\n", "a", "'s", "1", ".", "\t", "é", "\x1c", "中"]) for _ in range(12))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == encoding.encode_ordinary(text)


def test_packing_is_gapless_complete_and_tight(spark):
    generator = random.Random(8)
    texts = [*ODD, *[" ".join("word" for _ in range(generator.randint(1, 3000))) for _ in range(300)], *["same text"] * 100]
    rows = packing.pack_documents(table(spark, texts)).collect()
    tokenizer = Tokenizer.from_file(VOCABULARY.replace(".tiktoken", ".json"))
    tokenizer.encode_special_tokens = True
    by_id: dict[int, list] = {}
    for row in rows:
        by_id.setdefault(row["id"], []).append(row)
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for row in sorted(by_id[i], key=lambda r: r["piece"]):
            assert row["start"] == at and (row["piece"] == 0 or row["length"] == 2048)
            assert row["ids_crc32"] == zlib.crc32(ids[at : at + row["length"]].tobytes())
            at += row["length"]
        assert at == len(ids)
    filled: dict[int, int] = {}
    for row in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == filled.get(row["sequence_id"], 0)
        filled[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(filled.values()) <= 2048
    assert len(filled) <= 1.03 * sum(filled.values()) / 2048 + 1


def test_token_counts_follow_the_tokenizer_also_in_ties():
    generator = random.Random(9)
    for _ in range(20):
        names = dict.fromkeys("".join(generator.choice("abé") for _ in range(generator.randint(1, 4))) for _ in range(14))
        pieces = [(name, float(-generator.randint(1, 4))) for name in names] + [("▁", -3.0)]
        bytes_of = [(f"<0x{i:02X}>", 0.0) for i in range(256)]
        reference = Tokenizer(models.Unigram([("<unk>", 0.0), *pieces, *bytes_of], 0, True))
        counter = token_counts.PieceCounter(pieces)
        for _ in range(100):
            word = "".join(generator.choice("abéz") for _ in range(generator.randint(1, 9)))
            assert counter[word][1] == len(reference.encode("▁" + word, add_special_tokens=False).ids)


def test_token_counts_of_odd_rows(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY)
    found = {r["id"]: r for r in token_counts.count_tokens(table(spark, ODD[:4]), "doc_id", "text", path).collect()}
    assert [found[i]["n_tokens"] for i in range(3)] == [0, 0, 0] and found[3]["n_words"] == 1


FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text: str) -> str:
    def valid(kind: str, value: str) -> bool:
        digits = [int(c) for c in value if c.isdigit()]
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits[::-1])]
        return {
            "email": True,
            "ip": kind != "ip" or all(int(part) <= 255 for part in value.split(".")),
            "card": 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0,
            "phone": 9 <= len(digits) <= 15,
        }[kind]

    hits = [(m.start(), k, m.end()) for k, kind in enumerate(FORMS) for m in re.finditer(FORMS[kind], text) if valid(kind, m.group())]
    return ",".join(f"{list(FORMS)[k]}:{start}:{end}" for start, k, end in sorted(hits))


def test_patterned_personal_data_equals_plain_search(spark):
    # Invented addresses and numbers.
    texts = ["", None, "a@b.c_d@e.f 1.2.3.4.5.6.7.8 256.1.1.1", "é 4111 1111 1111 1111 +1 (555) 555-1234", "a" * 30_000 + " x@y.z", "1 " * 9_000, "x@y" + ".a" * 9_000]
    rows = personal_data.find_personal_data(table(spark, texts)).select("doc.id", personal_data.written("base").alias("base"))
    assert {r["id"]: r["base"] for r in rows.collect()} == {i: plain_spans(text or "") for i, text in enumerate(texts)}


def test_texts_of_very_many_numbers_and_addresses(spark):
    # Invented addresses and numbers; the time must not grow with the square of their number.
    texts = ["".join(f"{i + 10_000}, " for i in range(200_000)), "".join(f"a{i}@b.co, +49 30 {i % 900 + 100}4567; " for i in range(20_000))]
    rows = {r["doc_id"]: r["text"] for r in personal_data.redact(table(spark, texts)).collect()}
    assert rows == {0: texts[0], 1: "[EMAIL], [PHONE]; " * 20_000}


def test_cues_of_known_identifiers_find_unseen_ones(spark):
    # Invented addresses and numbers.
    texts = [f"so write my contact u{i}@example.com now" for i in range(8)]
    texts += ["so write my contact user-77-4421 now", "in the year 20245 it rained"]
    found = {r["doc_id"]: r["text"] for r in personal_data.redact(table(spark, texts)).collect()}
    assert found[0] == "so write my contact [EMAIL] now" == found[8]
    assert found[9] == texts[9]


@pytest.mark.parametrize(
    ("lead", "number"), [("Hello\nPhone: ", "0301234567"), ("flat 12 phone ", "0301234567"), ("call me on ", "030 123 4567"), ("call me on ", "(030) 123-4567,")]
)
def test_labels_numbers_and_groups_of_digits_lead_to_identifiers(spark, lead, number):
    # Made-up phone numbers.
    texts = [f"{lead}+49 30 {i}234567" for i in range(1, 9)] + [f"{lead}{number} thanks", f"in the year {number}"]
    found = [r["text"] for r in personal_data.redact(table(spark, texts)).orderBy("doc_id").collect()]
    assert found[-2:] == [f"{lead}[PHONE] thanks", texts[-1]]


@pytest.mark.parametrize("operator", [quality_rules.quality_rules, packing.pack_documents, personal_data.redact, personal_data.find_personal_data])
def test_empty_tables(spark, operator):
    assert operator(table(spark, [])).count() == 0


def test_digests(spark):
    text = "héllo wörld"
    ids = byte_encoding(VOCABULARY).encode_ordinary(text)
    tokens = {i: byte_encoding(VOCABULARY).decode_single_token_bytes(i) for i in ids}
    joined = hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
    assert byte_bpe._digests(ids, tokens) == (len(ids), joined, hashlib.sha256(text.encode()).hexdigest())
