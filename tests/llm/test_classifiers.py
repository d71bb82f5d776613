"""Language, quality and toxicity: accuracy on documents that were not learned from, and odd texts."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelprep.llm import language, quality, queries, toxicity
from panelprep.llm.tables import table

ODD = [None, "", " \n", "12 34 ...", "a", "x" * 50_000]


def accuracy(frame, wanted, spark, folder, source, label):
    known = table(spark, folder, source).select("doc_id", F.col(label).alias("wanted"))
    return frame.where("held_out").join(known, "doc_id").agg(F.avg((F.col(wanted) == F.col("wanted")).cast("int"))).first()[0]


def test_languages(spark, medium_dir):
    assert accuracy(queries.document_languages(spark, medium_dir), "lang_pred", spark, medium_dir, "documents", "lang") > 0.95


def test_quality(spark, medium_dir):
    assert accuracy(queries.document_quality(spark, medium_dir), "predicted", spark, medium_dir, "labels", "quality") > 0.95


def test_every_labelled_text_counts_for_quality(spark):
    """One bad text among thousands of good ones, and pairs that leave no text out."""
    rows = spark.range(13_000).selectExpr("id AS doc_id", "if(id = 12345, '#### 11 ####', concat('Good words ', id, ' here.')) AS text", "int(id <> 12345) AS quality")
    ranking = quality.learn_quality(rows.drop("quality"), rows.drop("text"), "doc_id")
    found = rows.select("quality", quality.scorer(ranking)("text").alias("score")).groupBy("quality").agg(F.min("score"), F.max("score"))
    (bad, good) = sorted(map(tuple, found.collect()))
    assert bad[2] < 0.5 < good[1]
    table = spark.range(1000).selectExpr("id AS key", "id % 9 > 0 AS good", "array(double(id)) AS x")
    pairs = quality.preference_pairs(table, 112)
    assert pairs.count() == 1000 and pairs.where("good").count() == table.where("good").count()


def test_toxicity(spark, medium_dir):
    assert accuracy(queries.document_toxicity(spark, medium_dir), "predicted", spark, medium_dir, "labels", "toxic") > 0.93


def test_network_gradient():
    net = language.train([b"abcabc", b"xyzxyz"], ["a", "x"], size=3, steps=1)
    codes, target, valid = np.array([[97, 120], [98, 121], [99, 122]], np.uint8), np.array([0, 1]), np.ones((3, 2), np.float32)
    loss = lambda: -np.log(language.position_probabilities(net, codes)[:, [0, 1], target]).mean()
    slopes = language._gradients(net, codes, target, valid)
    for weights, slope, place in ((net.inputs, slopes[0], (1, 121, 4)), (net.state, slopes[1], (0, 1, 5)), (net.output, slopes[2], (1, 2, 0)), (net.bias, slopes[3], (1,))):
        kept = weights[place]
        weights[place] = kept + 0.01
        high = loss()
        weights[place] = kept - 0.01
        assert (high - loss()) / 0.02 == pytest.approx(slope[place], abs=2e-3)
        weights[place] = kept


def test_nearest_examples_are_exact():
    rng = np.random.default_rng(8)
    dense = np.where(rng.random((300, 20)) < 0.2, rng.random((300, 20)), 0)
    dense[50:60] = dense[50]
    dense[:, :6] *= rng.random((300, 6)) < 0.2
    rows, terms = np.nonzero(dense)
    index = toxicity.Index(rows, terms, dense[rows, terms], np.zeros(300), np.arange(300), 20)
    for query in dense[:80]:
        own = np.flatnonzero(query)
        near, scores = index.nearest(own, query[own], 12)
        expected = np.sort((dense @ query)[dense @ query > 0])[::-1][:12]
        assert np.allclose(scores, expected) and np.allclose((dense @ query)[near], scores)


def test_texts_searched_together_find_their_own_nearest():
    """Terms of all frequencies, copies in distant blocks, a text without known terms, and more texts than one group holds."""
    rng = np.random.default_rng(9)
    dense = np.where(rng.random((2000, 90)) < np.linspace(0.005, 0.5, 90), rng.random((2000, 90)), 0).astype(np.float32).astype(float)
    dense[[700, 1300, 1999]] = dense[5]
    rows, terms = np.nonzero(dense)
    index = toxicity.Index(rows, terms, dense[rows, terms], np.zeros(2000), np.arange(2000), 90)
    assert np.diff(index.rare.starts).max() <= 2000 / 16
    queries = dense[:300].copy()
    queries[7] = 0
    text, term = np.nonzero(queries)
    together = list(index.nearest_to_each(np.searchsorted(text, np.arange(301)), term, queries[text, term], 15))
    assert len(together) == 300 and not len(together[7][0])
    for query, (near, scores) in zip(queries, together):
        cosines = dense @ query
        assert np.allclose(scores, np.sort(cosines[cosines > 0])[::-1][:15]) and np.allclose(cosines[near], scores)
        alone = index.nearest(np.flatnonzero(query), query[query > 0], 15)
        assert np.array_equal(alone[0], near) and np.array_equal(alone[1], scores)
    copies = [row for row in together[5][0] if row in (5, 700, 1300, 1999)]
    assert copies == sorted(copies) and len(copies) == 4


def toxic_scores(spark, labelled, texts):
    """Scores of texts after learning from (text, toxic) pairs."""
    rows = spark.createDataFrame([(i, text, toxic) for i, (text, toxic) in enumerate(labelled)], "doc_id long, text string, toxic int")
    examples = toxicity.learn_examples(rows.drop("toxic"), rows.drop("text"), "doc_id")
    new = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [row[0] for row in new.orderBy("doc_id").select(toxicity.scorer(examples)("text")["score"]).collect()]


def test_short_toxic_texts_with_the_same_longest_word(spark):
    """The insult is made up for the test."""
    short = [a + b for a in "bcdfgklm" for b in "aeiou"]
    labelled = [(f"{word} grumblesnout {other}", 1) for word, other in zip(short, short[7:])]
    labelled += [(f"{word} garden {other} flowers", 0) for word in short[:10] for other in short[10:20]]
    bad, good = toxic_scores(spark, labelled, ["zu grumblesnout zo", "zu garden zo flowers"])
    assert bad > 0.5 > good


def test_rare_terms_find_their_example(spark):
    """Two documents hold the insult, which is made up for the test; the second document shares no other term."""
    labelled = [("voll quarzelwicht hier", 1), ("quarzelwicht", 1)] + [(f"garden {a}{b} flowers", 0) for a in "bcdfgklm" for b in "aeiou"]
    assert toxic_scores(spark, labelled, ["so quarzelwicht da"])[0] > 0.5


def test_odd_texts_and_missing_labels(spark, docs):
    rows = docs(ODD)
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int, lang string, text string")
    net = language.learn_languages(none, "doc_id")
    found = rows.select(language.predictor(net)("text")["lang_pred"]).collect()
    assert [row[0] for row in found] == ["und"] * len(ODD)
    examples = toxicity.learn_examples(rows, none, "doc_id")
    ranking = quality.learn_quality(rows, none, "doc_id")
    scores = rows.select(toxicity.scorer(examples)("text")["score"].alias("a"), quality.scorer(ranking)("text").alias("b")).collect()
    assert all(0 <= row.a <= 1 and 0 <= row.b <= 1 for row in scores)
    two = language.train([b"the cat and the dog"] * 3, ["en"] * 3, steps=2)
    assert [row[0] for row in rows.select(language.predictor(two)("text")["lang_pred"]).collect()] == ["und"] * 4 + ["en"] * 2


def test_texts_without_letters_of_any_length(docs):
    net = language.train([b"the cat and the dog"] * 3, ["en"] * 3, steps=2)
    texts = ["\U0001f600" * 9, "\U0001f600" * 10, "\U0001f600 12!" * 5000, "\U0001f600" * 50 + "é", "猫" * 50]
    assert [row[0] for row in docs(texts).select(language.predictor(net)("text")["lang_pred"]).collect()] == ["und"] * 3 + ["en"] * 2
