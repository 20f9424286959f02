"""The corpus pipeline on small texts made up for this test, and on no texts at all."""

import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_good_documents_and_drop_the_rest(spark, tmp_path):
    rng = random.Random(11)
    words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 8))) for _ in range(600)]
    good = [" ".join(rng.choice(words) for _ in range(rng.randrange(30, 90))) for _ in range(160)]
    bad = [" ".join(rng.choice(words).upper() + "###" for _ in range(40)) for _ in range(60)]
    texts = good + bad + [good[0] + " end", None, ""]
    rows = [(i, t, "en", f"s{i % 3}", len(t or ""), "kept") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i < len(good)), 0) for i in range(len(good) + len(bad))]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns, name
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    assert ids <= set(range(len(good))) and len(ids) > 0.7 * len(good)
    encoded = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in encoded.collect()} == ids
    assert encoded.where(F.octet_length("ids") != 4 * F.col("n_tokens")).count() == 0


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_documents_with_null_and_repeated_ids_stay(spark, tmp_path):
    rng = random.Random(4)
    a, b, c, d = (" ".join("".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(60)) for _ in range(4))
    rows = [(None, a, "s"), (None, a, "s"), (None, b, None), (5, c, "s"), (5, d, "s"), (7, c, "s"), (None, d, "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    alone = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    want = [(None, a), (None, b), (5, c), (5, d)]
    assert sorted(((r.doc_id, r.text) for r in alone.collect()), key=str) == sorted(want, key=str)
    one_source = docs.withColumn("source", F.lit("s"))
    mixed = corpus_pipeline.mix_to_weights(spark, one_source, str(tmp_path)).collect()
    assert {(r.doc_id, r.text) for r in mixed} == {(i, t) for i, t, _ in rows}
    assert len(rows) < len(mixed) <= 2 * len(rows)
