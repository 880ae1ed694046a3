"""All stages over a folder of small tables, made up for the test."""

from __future__ import annotations

import random

import pytest

pytest.importorskip("ngramkb.llm")

import corpus_pipeline


def test_documents_pass_all_stages_with_their_own_columns(spark, tmp_path):
    rng = random.Random(6)
    lexicon = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(3, 7))) for _ in range(3000)]
    item = " ".join(rng.choices(lexicon, k=14))
    texts = {i: " ".join(rng.choices(lexicon, k=80)) for i in range(60)}
    texts |= {60: texts[1], 61: texts[2] + " more", 62: f"{texts[3][:200]} {item}", 63: texts[63 - 20][:150] + " password = hunter2hunter2",
              64: None, 65: "", 66: " ".join(w.upper() + "!!" for w in texts[5].split())}
    own = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    clashing = "size string, target string, source_size string, copies string, secrets string, text_key string, row string"
    names = [c.split()[0] for c in clashing.split(", ")]
    rows = [(i, t, "en", f"s{i % 3}", len(t or ""), *(f"{n} {i}" for n in names)) for i, t in texts.items()]
    spark.createDataFrame(rows, f"{own}, {clashing}").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("b", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(i, int(i != 66), 0) for i in texts], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, "https://a.example.com/en/1", "")], "page_id bigint, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")

    found = corpus_pipeline.run(spark, str(tmp_path))
    assert found.columns == [*(c.split()[0] for c in f"{own}, {clashing}".split(", ")), "copies_"]
    left = {r.doc_id: r for r in found.collect()}
    assert all(r[n] == f"{n} {i}" for i, r in left.items() for n in names)
    assert not {60, 61, 62} & set(left) and len(left) > 40
    assert 63 not in left or "hunter2" not in left[63].text
