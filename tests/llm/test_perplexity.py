import random

import numpy as np
from pyspark.sql import functions as F

from rowmirror.llm.perplexity import gram_chances, judge_quality, keep_well_written, modified_discounts, train
from rowmirror.llm.tables import table


def test_every_context_has_chances_that_sum_to_one(spark):
    draw = random.Random(1)
    texts = [(" ".join(draw.choice(["the", "cat", "Sat", "on", "99", "é,", "мир"]) for _ in range(40)), k % 5) for k in range(60)] + [(None, 0), ("", 1)]
    model = train(spark.createDataFrame(texts, "text string, part int"))
    contexts = [sum(ord(c) << 16 * (3 - k) for k, c in enumerate(context)) for context in ("the", "мир", "zzz")]
    wanted = spark.range(1 << 16).selectExpr(f"explode(array({', '.join(f'{c}L + id' for c in contexts)})) as gram")
    sums = gram_chances(model, wanted).groupBy(F.shiftright("gram", 16)).agg(*(F.sum(f"p{part}") for part in range(5))).collect()
    assert len(sums) == 3
    assert np.allclose([row[1:] for row in sums], 1)


def test_other_scripts_are_told_apart_as_latin_is(spark):
    """Words of Cyrillic letters, made up for the test, against the same letters in disorder."""
    draw = random.Random(2)
    words = ["".join(draw.choice("абвгдежзиклмнопрстуф") for _ in range(5)) for _ in range(30)]
    good = [" ".join(draw.choice(words) for _ in range(80)) for _ in range(60)]
    bad = ["".join(draw.sample(text, len(text))) for text in good[:20]]
    documents = spark.createDataFrame([(k, text, "ru") for k, text in enumerate(good + bad)], "doc_id long, text string, lang string")
    judged = judge_quality(documents, spark.createDataFrame([(k, 1, 0) for k in range(40)], "doc_id long, quality int, toxic int"))
    assert {row["doc_id"] for row in judged.filter("not keep").collect()} >= set(range(60, 80))
    assert judged.filter("keep and doc_id < 60").count() >= 54


def test_one_odd_trusted_document_does_not_raise_the_limit(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    documents, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    junk = labels.filter("quality = 0").join(documents.filter("lang = 'en'"), "doc_id", "left_semi")
    odd = junk.orderBy("doc_id").limit(1).select("doc_id", F.lit(1).cast("int").alias("quality"), F.lit(0).cast("int").alias("toxic"))
    judged = judge_quality(documents, labels.select("doc_id", "quality", "toxic").union(odd))
    assert judged.join(junk, "doc_id", "left_semi").selectExpr("avg(int(keep))").first()[0] < 0.1


def test_languages_with_few_or_no_trusted_documents_keep_theirs(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    documents, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    languages = documents.select("doc_id", "lang").join(labels.filter("quality = 1 and toxic = 0"), "doc_id")
    few = [row["doc_id"] for row in languages.filter("lang = 'fr'").orderBy("doc_id").limit(5).collect()]
    known = languages.filter(~F.col("lang").isin("de", "fr") | F.col("doc_id").isin(few)).select("doc_id", "quality", "toxic")
    clean = judge_quality(documents, known).join(languages.select("doc_id"), "doc_id")
    shares = {row["lang"]: row["kept"] for row in clean.groupBy("lang").agg(F.avg(F.col("keep").cast("int")).alias("kept")).collect()}
    assert shares["de"] == 1
    assert shares["fr"] > 0.9


def test_discounts():
    assert modified_discounts(0, 0, 0, 0) == (0.5, 0.5, 0.5)
    one, two, three = modified_discounts(100, 40, 20, 12)
    assert 0 < one < two < three < 3


def test_junk_is_rejected_and_clean_text_kept(spark, data_dir):
    """Accuracy on labelled documents, a fifth of which the model never saw."""
    folder = f"{data_dir}/sf0.01"
    documents, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    judged = judge_quality(documents, labels).join(labels, "doc_id")
    share = lambda which: judged.filter(which).selectExpr("avg(int(keep))").first()[0]
    assert share("quality = 1 and toxic = 0") > 0.97
    assert share("quality = 0") < 0.1


def test_odd_rows(spark):
    rows = [(1, "plain text", "en"), (2, None, None), (3, "", "en"), (None, "%%% !!! ###", "xx"), (1, "plain text", "en")]
    documents = spark.createDataFrame([(*row, 0.5) for row in rows], "doc_id long, text string, lang string, cost double")
    labels = spark.createDataFrame([(1, 1, None), (None, 1, 0), (2, None, None)], "doc_id long, quality int, toxic int")
    for known in (labels, labels.limit(0)):
        assert judge_quality(documents, known).count() == 5
        assert keep_well_written(documents, known).columns == documents.columns
    assert judge_quality(documents, labels.limit(0)).filter("keep").count() == 5
    assert judge_quality(documents.limit(0), labels).count() == 0
