"""The whole pipeline on documents made up for the test, and a mixture with leaves filled by whole passes."""

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from churnwise.llm import mixture

WORDS = np.array([a + b for a in "ka lo mi ru te ba no vi".split() for b in "n r s lt mp end ing ow".split()])


def test_pipeline_packs_what_its_stages_keep(spark, tmp_path):
    rng = np.random.default_rng(1)
    texts = [" ".join(rng.choice(WORDS, 200)) for _ in range(60)]
    texts += [texts[0], texts[1] + " more", texts[2] + " words", None, "", "short", "same words " * 100]
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    ids = {r[0] for r in packed.select("doc_id").distinct().collect()}
    assert not ids & {63, 64, 65, 66} and len(ids & {0, 60}) == 1 and 61 not in ids and 62 not in ids
    assert len(ids) > 40
    filled = packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert filled.filter("length > 2048 or length != end").count() == 0


def test_leaves_filled_by_whole_passes_leave_nothing_over(spark):
    rows = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("one two").alias("text"), F.lit("a").alias("source"))
    for epochs, taken in ((1.0, 20_000), (2.0, 40_000)):
        assert mixture.mix_sources(rows, {"source": F.col("source")}, epochs=epochs).count() == taken
    part = mixture.mix_sources(rows, {"source": F.col("source")}, epochs=0.00001)
    assert part.count() == 0
