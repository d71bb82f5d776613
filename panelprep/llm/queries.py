"""The text operators applied to the tables of one folder, one function per result table."""

from __future__ import annotations

import os
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelprep.llm import decontaminate, divergence, embeddings, language, licenses, pages, pieces, quality, repetition, secret_scan, simhash, token_store, toxicity
from panelprep.llm.tables import fold, saved, table


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document. A third of the documents, ``held_out``, is never learned from."""
    docs = table(spark, base_dir, "documents")
    held_out = fold(F.col("doc_id"), 3) == 1
    net = language.learn_languages(docs.where(~held_out), "doc_id")
    return docs.select("doc_id", held_out.alias("held_out"), language.predictor(net)("text").alias("found")).select(
        "doc_id", "held_out", "found.lang_pred", "found.score", "found.share"
    )


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document. A third of the documents, ``held_out``, is never learned from."""
    docs, labels = table(spark, base_dir, "documents"), table(spark, base_dir, "labels")
    score = quality.scorer(quality.learn_quality(docs, labels.where(fold(F.col("doc_id"), 3) != 1), "doc_id"))
    return (
        docs.select("doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), score("text").alias("score"))
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
    )


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document with its nearest labelled examples. A fifth, ``held_out``, is never learned from."""
    docs, labels = table(spark, base_dir, "documents"), table(spark, base_dir, "labels")
    score = toxicity.scorer(toxicity.learn_examples(docs, labels.where(fold(F.col("doc_id"), 5) != 0), "doc_id"))
    return (
        docs.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), score("text").alias("found"))
        .select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"), "found.evidence")
    )


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.simhash_groups(table(spark, base_dir, "documents"), shingle=3, distance=3)


def license_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """License mentions and notices in every document."""
    found = table(spark, base_dir, "documents").select("doc_id", licenses.license_scanner()("text").alias("found"))
    return found.select("doc_id", "found.*")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every web page."""
    web = table(spark, base_dir, "pages")
    text = pages.extractor(pages.learn_weights(web, "page_id"))
    return web.select("page_id", "url", text("html").alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def embedding_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return embeddings.embedding_groups(table(spark, base_dir, "embeddings"))


def benchmark_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items whose passages stand in each document."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    items = decontaminate.benchmark_items(docs, table(spark, base_dir, "benchmark"))
    return docs.select("doc_id", items.alias("item_ids")).withColumn("contaminated", F.size("item_ids") > 0)


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, read back from the shard files."""
    return token_store.token_digest(table(spark, base_dir, "documents"), posixpath.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two distinct sampled segmentations of every document, and whether each decodes to the document's text.

    The segmentations are written first and decoded from the written table, in a step of its own.
    """
    model = posixpath.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = table(spark, base_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    drawn = docs.select("doc_id", F.xxhash64("text").alias("mark"), F.posexplode(pieces.sampler(model, 2)("text", "doc_id")).alias("draw", "found"))
    drawn = saved(drawn.select("doc_id", "mark", "draw", "found.*"), "pieces")
    return drawn.select(
        "doc_id", "draw", "ids", "log_prob", "inclusion", (F.xxhash64(pieces.decoder(model)("ids")) == F.col("mark")).alias("exact")
    )


def repetition_report(docs: DataFrame) -> DataFrame:
    """Periodic runs in every text of ``docs`` (doc_id, text): their number, the longest, and checksums of all runs and of the text without repeats.

    Of equally long runs the first counts, then the one with the smaller period.
    """
    found = docs.select("doc_id", repetition.run_finder()("text").alias("found")).select("doc_id", "found.*")
    longest = F.array_max(F.transform("runs", lambda run: F.struct(run["length"].alias("length"), (-run["start"]).alias("start"), (-run["period"]).alias("period"))))
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        "longest.length",
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def source_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the sources of each language differ, and the terms that set each source apart."""
    return divergence.source_divergence(table(spark, base_dir, "documents"))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document: how many each pattern finds, and all places as ``kind:start:end``."""
    docs = table(spark, base_dir, "documents")
    find = secret_scan.secret_finder(secret_scan.learn_secrets(docs, "doc_id"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")
    number = lambda kind: F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")
    return docs.select("doc_id", find("text").alias("spans")).select(
        "doc_id", number("assign").alias("n_assign"), number("access").alias("n_access"), number("hex").alias("n_hex"),
        F.sha2(listed(F.filter("spans", lambda span: span["kind"] != "tagged")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
    )
