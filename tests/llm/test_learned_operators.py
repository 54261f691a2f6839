"""Corpus operators that learn, by their accuracy on documents they never saw."""

import os

from pyspark.sql import functions as F

from plumetrace.llm import languages, toxicity
from plumetrace.session import read_table


def test_languages_of_unseen_documents(spark, sf_dir):
    found = languages.document_languages(spark, sf_dir).filter("held_out")
    joined = found.join(read_table(spark, sf_dir, "documents").select("doc_id", "lang"), "doc_id")
    assert joined.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_spans_of_mixed_text(spark):
    # Sentences made up for the test.
    texts = {"en": "the weather is nice today and we walk through the town", "de": "das wetter ist heute schön und wir gehen durch die stadt",
             "ru": "сегодня хорошая погода и мы гуляем по городу"}
    rows = spark.createDataFrame([(i, t, lang) for i in range(9) for lang, t in texts.items()] + [(None, None, "en"), (1, "x", None)],
                                 "key long, text string, lang string")
    model = languages.fit(rows)
    mixed = " ".join([texts["en"], texts["ru"], texts["de"]])
    (spans,) = model.spans([mixed])
    assert [lang for *_, lang in spans] == ["en", "ru", "de"]
    assert mixed.encode()[spans[1][0]:spans[1][1]].decode() == texts["ru"]
    odd = spark.createDataFrame([(t,) for t in (None, "", "12 — €", texts["de"])], "text string")
    got = [r.by for r in odd.select(languages.identify(spark, F.col("text"), model).alias("by")).collect()]
    assert [g.lang for g in got] == ["und", "und", "und", "de"] and [g.score for g in got][:3] == [0, 0, 0]
    empty = languages.fit(rows.limit(0))
    assert odd.select(languages.identify(spark, F.col("text"), empty).alias("by")).filter("by.lang = 'und'").count() == 4


def test_toxicity_of_unseen_documents(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored = toxicity.scored_documents(spark, data_dir).filter("held_out")
    counts = scored.join(read_table(spark, data_dir, "labels"), "doc_id").filter("toxic IS NOT NULL").groupBy("toxic").agg(
        F.avg("predicted").alias("share")).collect()
    shares = {r.toxic: r.share for r in counts}
    assert shares[1] > 0.7 and shares[0] < 0.01  # from about 2,500 labelled texts; more of them find more


def test_toxicity_of_odd_rows(spark):
    rows = spark.createDataFrame([(1, "bad bad words", 1), (2, "good words", 0), (None, None, None), (3, "", 0)], "key long, text string, label int")
    weights = toxicity.fit(rows)
    kept = toxicity.without_toxic(rows.withColumn("slot", F.lit(1)), weights)
    assert kept.columns == ["key", "text", "label", "slot"]
    assert toxicity.without_toxic(rows, toxicity.fit(rows.limit(0))).count() == rows.count()
