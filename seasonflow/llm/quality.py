"""Fluent text against junk, by the perplexity of an n-gram model of trusted text.

An interpolated modified Kneser-Ney model over character classes (letters, capitals, digits,
marks, bytes of other scripts) learns from documents that were labelled good.  N-grams are
counted where the texts lie and the counts summed by n-gram; their number is bounded by the
alphabet, not by the corpus, so the finished table of log probabilities is small enough for
every worker.  A document is scored whole: its perplexity, and that of its least fluent passage
of about 200 bytes, so that junk inside a long document is not averaged away.

A document is kept when its worst passage is no worse than almost all worst passages of trusted
documents in its language, taken from all trusted documents that the model has not learned from.
Each language has its own share of the documents to learn from, so a rare one is not crowded out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonflow.llm.staging import write_once
from seasonflow.sources.tables import read_table

ORDER = 4
PASSAGE_BYTES = 200
MAX_TRUSTED_DOCS = 20_000  # of a language, to count n-grams
QUANTILE = 0.99
ALLOWANCE = 0.25
MIN_LANGUAGE_DOCS = 50


def character_classes() -> tuple[np.ndarray, int]:
    """Class of each byte, and the number of classes."""
    classes = np.full(256, 32, dtype=np.int32)  # other ASCII characters
    classes[97:123] = np.arange(26)  # a-z
    classes[65:91] = 26  # A-Z
    classes[48:58] = 27  # 0-9
    for i, mark in enumerate(b" \n.,"):
        classes[mark] = 28 + i
    classes[128:] = 33 + np.arange(128) % 15  # bytes of letters beyond ASCII
    return classes, 48


CLASSES, ALPHABET = character_classes()


def grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """N-gram number at every byte of the texts, one after the other, and the texts' sizes.

    A text begins after line breaks, so each byte ends an n-gram, also in texts of one character.
    """
    pad = b"\n" * (ORDER - 1)
    symbols = CLASSES[np.frombuffer(pad + pad.join(texts), dtype=np.uint8)]
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    numbers = np.zeros(len(symbols) - ORDER + 1, dtype=np.int32)
    for i in range(ORDER):
        numbers = numbers * ALPHABET + symbols[i:len(symbols) - ORDER + 1 + i]
    starts = np.cumsum(sizes + ORDER - 1) - sizes - ORDER + 1
    keep = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
    return numbers[keep], sizes


def kneser_ney(counts: np.ndarray) -> np.ndarray:
    """Log probability of each n-gram's last symbol, by interpolated modified Kneser-Ney.

    Lower orders count in how many contexts an n-gram continues.  Three discounts per order come
    from the numbers of n-grams seen once to four times.
    """
    levels = [counts.astype(np.float64)]
    for _ in range(ORDER - 1):
        levels.append((levels[-1].reshape(ALPHABET, -1) > 0).sum(axis=0).astype(np.float64))
    lower = np.full((1, ALPHABET), 1 / ALPHABET)
    for level in reversed(levels):
        seen = [max(1, np.count_nonzero(level == i)) for i in range(1, 5)]
        base = seen[0] / (seen[0] + 2 * seen[1])
        discounts = np.array([0.0] + [np.clip(i - (i + 1) * base * seen[i] / seen[i - 1], 0.05, i) for i in (1, 2, 3)])
        table = level.reshape(-1, ALPHABET)
        taken = np.minimum(discounts[np.minimum(table, 3).astype(np.int64)], table)
        total = table.sum(axis=1, keepdims=True)
        rest = np.where(total > 0, taken.sum(axis=1, keepdims=True) / np.maximum(total, 1), 1.0)
        context = np.tile(lower, (len(table) // len(lower), 1))
        lower = (table - taken) / np.maximum(total, 1) + rest * context
    return np.log(lower).astype(np.float32).ravel()


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(ALPHABET ** ORDER, dtype=np.int64)
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            numbers, _ = grams([t or b"" for t in batch.column(0).slice(start, 500).to_pylist()])
            found, times = np.unique(numbers, return_counts=True)
            counts[found] += times
    found = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(counts[found])], ["gram", "count"])


class QualityModel:
    """Scores texts; made by ``train``."""

    def __init__(self, spark: SparkSession, log_probabilities: np.ndarray, typical: float):
        self.typical = typical  # mean surprise of a byte of trusted text
        self.table = spark.sparkContext.broadcast(log_probabilities)  # ALPHABET ** ORDER numbers

    def scores(self, text: Column) -> Column:
        """Struct of ``perplexity`` and ``worst_passage`` (its perplexity); null for null and blank texts."""
        shared, typical = self.table, self.typical

        def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            table = shared.value
            for texts in batches:
                result = np.full((len(texts), 2), np.nan)
                filled = [i for i, t in enumerate(texts) if t is not None and t.strip()]
                at = 0
                while at < len(filled):
                    end, size = at, 0
                    while end < len(filled) and (end == at or size < 2_000_000):
                        size += len(texts.iloc[filled[end]])
                        end += 1
                    result[filled[at:end]] = measure(table, [texts.iloc[i] for i in filled[at:end]])
                    at = end
                yield pd.DataFrame(result, columns=["perplexity", "worst_passage"])

        def measure(table: np.ndarray, texts: list[bytes]) -> np.ndarray:
            numbers, sizes = grams(texts)
            surprise = -table[numbers].astype(np.float64)
            starts = np.cumsum(sizes) - sizes
            passages = np.maximum(1, sizes // PASSAGE_BYTES)
            owner = np.repeat(np.arange(len(sizes)), passages)
            nth = np.arange(len(owner)) - np.repeat(np.cumsum(passages) - passages, passages)
            cuts = starts[owner] + nth * sizes[owner] // passages[owner]
            length = np.diff(np.append(cuts, len(numbers)))
            # short texts say little: they are filled up with typical text
            missing = np.maximum(0, PASSAGE_BYTES - length)
            mean = (np.add.reduceat(surprise, cuts) + missing * typical) / (length + missing)
            worst = np.maximum.reduceat(mean, np.cumsum(passages) - passages)
            return np.exp(np.stack([np.add.reduceat(surprise, starts) / sizes, worst], axis=1))

        return F.pandas_udf(run, "perplexity double, worst_passage double")(text.cast("string").cast("binary"))


def train(docs: DataFrame, trusted: DataFrame, max_docs: int = MAX_TRUSTED_DOCS, quantile: float = QUANTILE,
          allowance: float = ALLOWANCE) -> tuple[QualityModel, dict[str | None, float]]:
    """Model and thresholds by language, from ``docs`` whose doc_id is in ``trusted``.

    Of each language, half of the trusted documents but about ``max_docs`` at most, picked by a hash of
    their id, count n-grams; all others set thresholds.  A threshold lies ``allowance`` above the
    ``quantile`` of the worst passages' log perplexity.  The entry for null is over all languages and
    serves those with few documents.
    """
    spark = docs.sparkSession
    ids = trusted.select(F.col("doc_id").cast("long").alias("_id")).where("_id IS NOT NULL").distinct()
    known = write_once(
        docs.where("text IS NOT NULL").select("doc_id", "lang").join(ids, F.col("doc_id") == F.col("_id"))
        .groupBy("_id").agg(F.min("lang").alias("_lang")), "trusted-languages",
    )
    shares = known.groupBy(F.col("_lang").alias("_of")).agg(F.least(F.lit(0.5), max_docs / F.count(F.lit(1))).alias("_share"))
    learns = F.pmod(F.xxhash64("_id", F.lit(1)), F.lit(1 << 30)) < F.col("_share") * (1 << 30)
    known = known.join(F.broadcast(shares), F.col("_lang").eqNullSafe(F.col("_of"))).select("_id", learns.alias("_learns"))  # one row per language
    learned = F.broadcast(known.where("_learns"))  # about max_docs ids per language
    counted = (
        docs.join(learned, F.col("doc_id") == F.col("_id")).where("text IS NOT NULL")
        .select(F.col("text").cast("binary")).mapInArrow(_count_grams, "gram int, count long")
        .groupBy("gram").agg(F.sum("count").alias("count")).toPandas()
    )
    counts = np.zeros(ALPHABET ** ORDER, dtype=np.int64)
    counts[counted["gram"].to_numpy(dtype=np.int64)] = counted["count"].to_numpy(dtype=np.int64)
    table = kneser_ney(counts)
    model = QualityModel(spark, table, -float(counts @ table.astype(np.float64)) / max(1, counts.sum()))
    # scored where the texts lie, so that only numbers meet the trusted ids
    worst = docs.select("doc_id", "lang", F.round(F.ln(model.scores(F.col("text"))["worst_passage"]), 4).alias("worst"))
    worst = worst.join(known.where("NOT _learns"), F.col("doc_id") == F.col("_id")).where("worst IS NOT NULL")
    at = F.expr(f"percentile(worst, {quantile}, docs)") + allowance
    rows = worst.groupBy("lang", "worst").agg(F.count(F.lit(1)).alias("docs")).rollup("lang").agg(
        F.grouping("lang").alias("all"), at.alias("limit"), F.sum("docs").alias("docs")
    ).collect()  # one row per language
    limits = {r["lang"]: float(np.exp(r["limit"])) for r in rows if not r["all"] and r["docs"] >= MIN_LANGUAGE_DOCS}
    general = [float(np.exp(r["limit"])) for r in rows if r["all"] and r["limit"] is not None]
    limits[None] = general[0] if general else float("inf")
    return model, limits


def judge(docs: DataFrame, model: QualityModel, limits: dict[str | None, float]) -> DataFrame:
    """Add ``perplexity``, ``worst_passage``, ``threshold`` and ``keep``; null and blank texts are not kept."""
    threshold = F.lit(limits[None])
    known = [x for lang, limit in limits.items() if lang is not None for x in (F.lit(lang), F.lit(limit))]
    if known:
        threshold = F.coalesce(F.element_at(F.create_map(*known), F.coalesce("lang", F.lit(""))), threshold)
    return (
        docs.withColumn("_scores", model.scores(F.col("text")))
        .withColumns({"perplexity": F.col("_scores.perplexity"), "worst_passage": F.col("_scores.worst_passage"),
                      "threshold": threshold})
        .withColumn("keep", F.coalesce((F.col("worst_passage") <= F.col("threshold")) & ~F.isnan("worst_passage"), F.lit(False)))
        .drop("_scores")
    )


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that every label calls good and none toxic."""
    labels = read_table(spark, data_dir, "labels")
    return labels.groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic")).where(
        "quality = 1 AND coalesce(toxic, 0) = 0"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity, threshold and decision for every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    return judge(docs, *train(docs, trusted_documents(spark, data_dir))).drop("text")


def keep_fluent(docs: DataFrame, data_dir: str) -> DataFrame:
    """The rows of ``docs`` that are good enough to learn from."""
    judged = judge(docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "lang", "text"),
                   *train(docs, trusted_documents(docs.sparkSession, data_dir)))
    return judged.where("keep").select("row.*")
