"""The corpus pipeline on tables with nulls, repeated rows and repeated keys."""

from pyspark.sql import functions as F

import corpus_pipeline
from panelprep.llm.tables import saved, table


def test_stages_keep_columns_and_only_take_rows_away(spark, odd_dir, tokenizer_dir):
    docs = table(spark, odd_dir, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = saved(stage(spark, docs, odd_dir), "stage")
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
        assert kept.exceptAll(docs).count() == 0
        docs = kept
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, odd_dir)
    texts = docs.select("doc_id", F.col("text").alias("before"))
    assert encoded.join(texts, "doc_id").where("text = before").count() == docs.count()


def test_repeated_ids_lose_no_text(spark, docs):
    """Ids 3 and 5 hold the same text, and another row with id 5 holds one of its own."""
    one, other = "Some invented words that stand for a document " * 5, "Quite another text with nothing in common " * 5
    rows = docs([one]).limit(0).union(spark.createDataFrame([(3, one, 0.1, 1, "a"), (5, one, 0.1, 1, "b"), (5, other, 0.1, 1, "c"), (5, other, 0.1, 1, "c"), (None, "third", 0.1, 1, "d")]))
    kept = corpus_pipeline.keep_one_of_each_group(spark, rows, "")
    assert kept.columns[0] == "doc_id" and sorted((row.doc_id or 0, row.text) for row in kept.collect()) == [(0, "third"), (3, one), (5, other)]


def test_the_network_decides_the_language_stage(spark, small_dir, monkeypatch):
    docs = table(spark, small_dir, "documents")
    kept = corpus_pipeline.keep_known_languages(spark, docs, small_dir).count()
    learned = corpus_pipeline.language.learn_languages

    def flat(*args):
        net = learned(*args)
        net.output[:] = 0
        net.bias[:] = 0
        return net

    monkeypatch.setattr(corpus_pipeline.language, "learn_languages", flat)
    assert corpus_pipeline.keep_known_languages(spark, docs, small_dir).count() == 0 < kept
