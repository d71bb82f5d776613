"""Corpus preparation for training: five stages from raw documents to sampled subword segmentations.

Every stage takes the documents that its predecessor kept. The first four return the columns of
``documents`` unchanged and only take rows away; the last returns the encoded documents.
"""

from __future__ import annotations

import os
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelprep.llm import decontaminate, language, pieces, simhash, toxicity
from panelprep.llm.tables import fold, saved, table

FOUND = "__found"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that their nearest labelled examples don't show to be toxic (score below 0.5)."""
    labels = table(spark, sf_dir, "labels").where(fold(F.col("doc_id"), 5) != 0)
    score = toxicity.scorer(toxicity.learn_examples(table(spark, sf_dir, "documents"), labels, "doc_id"))
    return docs.withColumn(FOUND, score(docs["text"])).where(F.col(f"{FOUND}.score") < 0.5).drop(FOUND)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the learned languages.

    Texts that are null or without a letter go, and so do those whose best language has less than half of
    the pooled probability: they are in another language, or in none.
    """
    labelled = table(spark, sf_dir, "documents").where(fold(F.col("doc_id"), 3) != 1)
    predict = language.predictor(language.learn_languages(labelled, "doc_id"))
    sure = (F.col(f"{FOUND}.lang_pred") != language.UNDETERMINED) & (F.col(f"{FOUND}.score") >= 0.5)
    return docs.withColumn(FOUND, predict(docs["text"])).where(sure).drop(FOUND)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each SimHash group: the one with the smallest id, and one row of it if rows repeat.

    Rows with the same id but unlike texts belong to different groups, so each of these texts stays.
    """
    groups = simhash.simhash_groups(docs, shingle=3, distance=3)
    row = lambda doc_id, fingerprint: F.concat_ws(" ", fingerprint, doc_id.cast("string")).alias(FOUND)
    kept = groups.groupBy("group_code").agg(F.min(F.struct("doc_id", "fingerprint")).alias("first"))
    kept = kept.select(row(F.col("first.doc_id"), F.col("first.fingerprint")))
    code = F.lpad(F.lower(F.hex(simhash.fingerprints(3)(docs["text"]))), 16, "0")
    return docs.withColumn(FOUND, row(docs["doc_id"], code)).join(kept, FOUND, "left_semi").dropDuplicates([FOUND]).drop(FOUND)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    items = decontaminate.benchmark_items(docs, table(spark, sf_dir, "benchmark"))
    return docs.withColumn(FOUND, items).where(F.size(FOUND) == 0).drop(FOUND)


def sample_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Two sampled segmentations of each document, with the text that the first decodes to once it is written."""
    model = posixpath.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    drawn = docs.select("doc_id", "lang", "source", pieces.sampler(model, 2)(docs["text"], docs["doc_id"]).alias("segmentations"))
    drawn = saved(drawn, "segmentations")
    return drawn.withColumn("text", pieces.decoder(model)(F.col("segmentations")[0]["ids"]))


STAGES = [
    ("toxicity", drop_toxic),
    ("language ID", keep_known_languages),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("SentencePiece encoding", sample_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each result is written and read back before the next."""
    docs = table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = saved(stage(spark, docs, sf_dir), f"stage-{number}")
    return docs
