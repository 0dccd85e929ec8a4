"""The corpus pipeline over documents made up for the test, with odd rows."""

import random

import corpus_pipeline


def test_stages_take_effect_and_keep_clean_documents(spark):
    draw = random.Random(1)
    plain = [" ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(60)) for _ in range(40)]
    texts = plain + [plain[0], plain[1] + " more", None, "", "123", plain[2]]
    docs = spark.createDataFrame(
        [(i, t, "en", f"s{i % 3}", None) for i, t in enumerate(texts)] + [(None, "no id", None, None, None)],
        "doc_id long, text string, lang string, source string, n_chars long")
    kept = []
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "").checkpoint()
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    everything = set(range(40)) | {None}
    assert kept[0] == everything | {40, 41, 45}
    assert kept[1] == everything | {41}
    assert kept[2] == everything
    assert kept[3] <= everything
    assert {r.doc_id: r.decoded for r in docs.where("doc_id < 40").collect()} == {
        i: plain[i] for i in kept[4] if i is not None}


def test_stages_take_an_empty_table(spark):
    docs = spark.createDataFrame(
        [], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
    assert docs.count() == 0
