"""The corpus pipeline from documents to packed sequences.  All texts are made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, folder, texts, labels):
    rows = [(i, t, None if i % 7 == 0 else "en", "s", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_every_stage_takes_effect(spark, scratch):
    draw = random.Random(11)
    words = ["".join(draw.choice("aeioulmnrst") for _ in range(draw.randrange(2, 8))) for _ in range(500)]
    prose = lambda n: " ".join(draw.choice(words) for _ in range(n)) + "."
    texts = {i: prose(60) for i in range(120)}
    toxic = {i: f"{prose(20)} you worthless blockhead {prose(20)}" for i in range(200, 280)}
    lines = "\n".join(prose(12) for _ in range(4))
    special = {
        300: texts[3] + " more words",  # a near copy
        301: prose(30) + "\n" + lines,
        302: prose(30) + "\n" + lines,  # repeats the lines of 301
        303: prose(20) + " write to jo@example.org " + prose(20),
        304: None,
        305: "",
        306: prose(6_000),  # longer than a sequence
    }
    labels = [(i, 1, 0) for i in texts] + [(i, 0, 1) for i in toxic] + [(None, None, None), (303, None, None)]
    write_tables(spark, scratch, texts | toxic | special, labels)

    docs, seen = spark.read.parquet(f"{scratch}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        seen[name] = {r.doc_id: r for r in docs.collect()} if name != "packing" else docs.collect()
        if name != "packing":
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    clean = seen["toxicity"]
    assert not set(clean) & set(toxic) and set(texts) | {303, 304, 305, 306} <= set(clean)
    assert lines in seen["line_dedup"][301].text and lines not in seen["line_dedup"][302].text
    assert len({3, 300} & set(seen["near_copies"])) == 1 and 306 in seen["near_copies"]
    masked = seen["personal_data"][303]
    assert "[EMAIL]" in masked.text and "jo@example.org" not in masked.text and masked.n_chars == len(masked.text)
    pieces = seen["packing"]
    assert {r.doc_id for r in pieces} == set(seen["personal_data"])
    assert sum(r.doc_id == 306 for r in pieces) > 1 and max(r.offset + r.length for r in pieces) <= 2048


def test_empty_documents_give_no_sequences(spark, scratch):
    write_tables(spark, scratch, {}, [])
    assert corpus_pipeline.run(spark, scratch).collect() == []
