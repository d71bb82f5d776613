"""Document quality by pairwise ranking (Bradley-Terry).

Each text becomes a vector of how its characters follow each other, by class, and how its words repeat.
The chance that one document is preferred to another is the logistic function of the difference of
their scores; scores are linear and learned from pairs of a good and a bad document, in which every labelled
document takes part. The threshold is the quantile of the scores at which the share of bad documents lies.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelprep.llm.spans import letter_bytes, text_bytes, text_function, word_runs
from panelprep.llm.tables import saved

CLASSES = 12
#: Documents of the rarer class among which those of the other class find their partners.
PARTNERS = 32


def _byte_classes() -> np.ndarray:
    """Class of each byte: control, space, line break, digit, lower and upper case, other characters, marks."""
    table = np.full(256, 11, np.uint8)
    for number, members in enumerate((" ", "\n\r", "0123456789", ".", ",;:", "!?", "'\"()-", "#$%&*+<=>@^_~", "|/\\[]{}`")):
        table[list(members.encode())] = number
    table[97:123], table[65:91] = 9, 10
    table[128:] = 9
    return table


KINDS = _byte_classes()
FEATURES = CLASSES * CLASSES + 3


def features(texts: pa.Array) -> np.ndarray:
    """One row per text: shares of character-class pairs, log length, distinct words and distinct long words."""
    data, offsets = text_bytes(texts)
    sizes = np.diff(offsets)
    owner = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    kinds = KINDS[data].astype(np.int32)
    cells = owner[1:] * np.int32(CLASSES**2) + kinds[:-1] * np.int32(CLASSES) + kinds[1:]
    pairs = np.bincount(cells[owner[1:] == owner[:-1]], minlength=len(sizes) * CLASSES**2).reshape(len(sizes), -1)
    rows = np.zeros((len(sizes), FEATURES))
    rows[:, :-3] = np.sqrt(pairs / np.maximum(1, sizes - 1)[:, None])
    rows[:, -3] = np.log1p(sizes)
    word_of, codes, names = word_runs(texts, letter_bytes())
    words = np.bincount(word_of, minlength=len(sizes))
    distinct = np.bincount(np.unique(word_of * max(1, len(names)) + codes) // max(1, len(names)), minlength=len(sizes))
    rows[:, -2] = distinct / np.maximum(1, words)
    rows[:, -1] = words / np.maximum(1, sizes)
    return rows


@dataclass
class Ranking:
    """Linear score over standardised features; ``cut`` is its threshold, ``spread`` turns it into a chance."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float
    spread: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        raw = np.clip((rows - self.mean) / self.scale, -8, 8) @ self.weights
        return 1 / (1 + np.exp(-np.clip((raw - self.cut) / self.spread, -500, 500)))


def preference_pairs(table: DataFrame, rarer: int) -> DataFrame:
    """Pair every row of ``table`` (key, good, x) with one of the other class; return (good, gap), the row's ``x`` less its partner's.

    Partners meet in groups that hold about ``PARTNERS`` rows of the class with ``rarer`` rows, and take turns there.
    """
    placed = table.withColumn("lot", F.pmod(F.xxhash64("key"), F.lit(max(1, rarer // PARTNERS))))
    lot = Window.partitionBy("lot")
    placed = placed.withColumns({
        "place": F.row_number().over(Window.partitionBy("lot", "good").orderBy("key", "x")) - 1,
        "others": F.count_if(~F.col("good")).over(lot),
        "goods": F.count_if("good").over(lot),
    })
    placed = placed.withColumn("others", F.when(F.col("good"), F.col("others")).otherwise(F.col("goods"))).where("others > 0")
    wanted = placed.select("lot", "good", "x", (~F.col("good")).alias("side"), (F.col("place") % F.col("others")).alias("place"))
    partners = placed.select("lot", F.col("good").alias("side"), F.col("place").cast("bigint").alias("place"), F.col("x").alias("y"))
    return wanted.join(partners, ["lot", "side", "place"]).select("good", F.zip_with("x", "y", lambda x, y: x - y).alias("gap"))


def fit(table: DataFrame) -> Ranking:
    """Learn from all rows of ``table`` (key, good, row): a logistic fit of the differences between paired rows."""
    found = table.agg(F.count("*").alias("n"), F.count_if(~F.col("good")).alias("bad")).first()
    if found.bad in (0, found.n):
        return Ranking(np.zeros(FEATURES), np.ones(FEATURES), np.zeros(FEATURES), 0.0 if not found.n or found.bad else -1.0, 1.0)
    moments = table.agg(Summarizer.metrics("mean", "variance").summary(array_to_vector("row")).alias("all")).first()["all"]
    mean, scale = moments.mean.toArray(), np.sqrt(moments.variance.toArray()) + 1e-3

    def scaled(rows: pa.Array) -> pa.Array:
        values = rows.flatten().to_numpy(zero_copy_only=False).reshape(-1, FEATURES)
        return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * FEATURES, np.clip((values - mean) / scale, -8, 8).ravel())

    table = saved(table.select("key", "good", F.arrow_udf(scaled, "array<double>")("row").alias("x")), "quality-inputs")
    pairs = preference_pairs(table, min(found.bad, found.n - found.bad)).select(F.col("good").cast("double").alias("label"), array_to_vector("gap").alias("features"))
    model = LogisticRegression(fitIntercept=False, standardization=False, regParam=1e-3).fit(pairs)
    raw = vector_to_array("rawPrediction")[1].alias("raw")
    scores = saved(model.transform(table.select("good", array_to_vector("x").alias("features"))).select("good", raw), "quality-scores")
    around = [(found.bad - 0.5) / found.n, (found.bad + 0.5) / found.n]
    cut = sum(scores.agg(F.percentile_approx("raw", around, 100_000)).first()[0]) / 2
    spreads = np.geomspace(0.05, 20, 40).tolist()
    wrong = F.when(F.col("good"), cut - F.col("raw")).otherwise(F.col("raw") - cut)
    loss = lambda z: F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z)))
    losses = scores.agg(*[F.sum(loss(wrong / spread)) for spread in spreads]).first()
    return Ranking(mean, scale, model.coefficients.toArray(), float(cut), min(zip(losses, spreads))[1])


def learn_quality(docs: DataFrame, labels: DataFrame, key: str, text_col: str = "text", label_col: str = "quality") -> Ranking:
    """Fit on all labelled texts. Texts become feature rows before they meet their labels, so no text is shuffled."""
    def run(texts: pa.Array) -> pa.Array:
        found = features(texts).astype(np.float32)
        offsets = np.arange(len(found) + 1, dtype=np.int32) * FEATURES
        return pa.ListArray.from_arrays(offsets, found.reshape(-1))

    known = labels.where(F.col(label_col).isNotNull()).select(F.col(key).alias("key"), (F.col(label_col) == 1).alias("good"))
    rows = docs.where(F.col(text_col).isNotNull()).select(F.col(key).alias("key"), text_function(run, "array<float>")(text_col).alias("row"))
    return fit(saved(rows.join(known, "key"), "quality-features"))


def scorer(ranking: Ranking):
    """Column function: text to the chance that it is good, 0 to 1; null counts as an empty text."""
    return text_function(lambda texts: pa.array(ranking.scores(features(texts))), "double")
