"""The stages one after the other, on a made-up corpus."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_take_effect(spark, make_docs, tmp_path):
    rng = random.Random(6)
    vocabulary = [a + b for a in "the of and house garden tree".split() for b in ("", "s", "ing", "er", "ed")]
    texts = {i: " ".join(rng.choices(vocabulary, k=120)) for i in range(60)}
    benchmark = " ".join(rng.choices(vocabulary, k=30))
    texts |= {100: texts[7] + " more", 101: texts[9] + " " + benchmark, 102: "12345", 103: None}
    texts[5] += " password=abcdefabcdef123456"
    docs = make_docs(texts).union(make_docs({200 + i: f"das haus und der garten {i}" for i in range(20)}, lang="de"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, benchmark)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, str(tmp_path))
        assert result.columns == docs.columns
        docs = spark.createDataFrame(result.collect(), docs.schema)
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    assert {102, 103} & kept["language_id"].keys() == set()
    assert 100 in kept["language_id"] and 100 not in kept["near_duplicates"]
    assert 101 in kept["near_duplicates"] and 101 not in kept["decontamination"]
    assert set(range(60)) <= kept["secrets"].keys() and kept["secrets"][5].endswith("[secret]")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == kept["secrets"].keys()
