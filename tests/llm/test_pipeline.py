"""The corpus pipeline as a whole, over made-up documents."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline


def made_up_documents(spark):
    """Prose of common words, an exact and a near copy, junk, and an e-mail address."""
    generator = random.Random(9)
    words = "the of and to in is that for it was on are as with his they at be this from have or by one had not but what all".split()
    texts = [" ".join(generator.choices(words, k=60)) for _ in range(40)]
    texts[7] += " write to jane@example.org"
    texts += [texts[3], texts[4] + " the", "too short", None, "#$% " * 40]
    return spark.createDataFrame([(i, text, "en") for i, text in enumerate(texts)], "doc_id bigint, text string, lang string")


def test_a_stopped_run_goes_on_after_its_last_finished_stage(spark, tmp_path, monkeypatch):
    made_up_documents(spark).write.parquet(str(tmp_path / "documents.parquet"))
    work, done = str(tmp_path / "work"), []

    def watched(name, stage, broken):
        def run(spark_, docs, tables_dir):
            done.append(name)
            if name == broken:
                raise RuntimeError("stopped for the test")
            return stage(spark_, docs, tables_dir)

        return name, run

    stages = corpus_pipeline.STAGES
    names = [name for name, _ in stages]
    monkeypatch.setattr(corpus_pipeline, "STAGES", [watched(*stage, names[2]) for stage in stages])
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.run(spark, str(tmp_path), work)
    assert done == names[:3]
    done.clear()
    monkeypatch.setattr(corpus_pipeline, "STAGES", [watched(*stage, None) for stage in stages])
    found = corpus_pipeline.run(spark, str(tmp_path), work).collect()
    assert done == names[2:]

    # Clean documents are all there; of each group of copies one is left, and no junk.
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    afresh = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted((r["doc_id"], r["length"], r["ids_crc32"]) for r in found) == sorted((r["doc_id"], r["length"], r["ids_crc32"]) for r in afresh)
    kept = {r["doc_id"] for r in found}
    assert set(range(40)) - {3, 4} <= kept and not kept & {42, 43, 44}
