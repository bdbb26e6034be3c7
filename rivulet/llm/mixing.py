"""Mixing documents to target weights of domains they belong to in part.

A classifier learned from a labelled table gives every document a probability for each
domain. Nonnegative document rates are then fitted by projected gradient steps on a
least-squares objective: the expected tokens of each domain, summed over all
documents, shall match their targets. A step needs one sum per domain over the corpus; it is the
only thing that the driver sees. Steps are scaled by the domains' covariance, so a few suffice.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.llm.word_hashes import shingle_sets, text_slices, word_hashes
from rivulet.session import work_path

TELLING = 30.0  # likelihood-ratio statistic from which a word counts as evidence
OVER = 3.0  # and how many times its share of the other domains' documents it must have in some domain


@dataclass
class DomainModel:
    """Words that tell domains apart, as log odds for texts that have them.

    ``prior`` holds the log odds of a text with none of the words: their absence is evidence, too.
    """

    domains: list[str]
    prior: np.ndarray
    words: np.ndarray
    evidence: np.ndarray

    def posteriors(self, texts: pa.Array) -> np.ndarray:
        words, bounds = shingle_sets(texts, 1)
        logits = np.tile(self.prior, (len(texts), 1))
        if len(self.words):
            place = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
            known = self.words[place] == words
            text = np.repeat(np.arange(len(texts)), np.diff(bounds))[known]
            for k in range(len(self.domains)):
                logits[:, k] += np.bincount(text, weights=self.evidence[place[known], k], minlength=len(texts))
        odds = np.exp(logits - logits.max(1, keepdims=True))
        return odds / odds.sum(1, keepdims=True)


def _word_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, 0):
        words, bounds = shingle_sets(batch.column(0), 1)
        domain = np.repeat(batch.column(1).to_numpy(zero_copy_only=False), np.diff(bounds))
        for d in np.unique(domain):
            found, counts = np.unique(words[domain == d], return_counts=True)
            yield pa.record_batch([pa.array(np.full(len(found), d)), pa.array(found.view(np.int64)), pa.array(counts)],
                                  ["domain", "word", "count"])


def learn_domains(labelled: DataFrame, domains: list[str], text_col: str = "text", domain_col: str = "domain",
                  training_rows: int = 20_000) -> DomainModel:
    """Learn from about ``training_rows`` rows at most, drawn by a hash of their text; copies count once.

    Rows with a null text or a domain that is not listed are left out. Without any, all domains are equally likely.
    """
    number = F.array_position(F.array(*map(F.lit, domains)), F.col(domain_col)) - 1
    rows = labelled.select(F.col(text_col).alias("text"), number.alias("domain")).where("text is not null and domain >= 0")
    share = min(1.0, training_rows / max(1, rows.count()))
    drawn = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.lit(int(share * (1 << 20)))).distinct()
    path = work_path(labelled.sparkSession, "domains")
    drawn.write.parquet(path)
    drawn = labelled.sparkSession.read.parquet(path)
    sizes = np.zeros(len(domains))
    for row in drawn.groupBy("domain").count().collect():
        sizes[row["domain"]] = row["count"]
    total = max(sizes.sum(), 1)
    columns = [F.coalesce(F.sum(F.when(F.col("domain") == k, F.col("count"))), F.lit(0)).alias(f"d{k}")
               for k in range(len(domains))]
    counts = drawn.mapInArrow(_word_documents, "domain long, word long, count long").groupBy("word").agg(*columns)
    everywhere = sum((F.col(f"d{k}") for k in range(1, len(domains))), F.col("d0"))
    gain = [F.when(F.col(f"d{k}") > 0, F.col(f"d{k}") * F.log(F.col(f"d{k}") * float(total / max(sizes[k], 1)) / everywhere))
            .otherwise(0.0) for k in range(len(domains))]
    over = F.lit(False)
    for k, size in enumerate(sizes.tolist()):
        over |= (F.col(f"d{k}") > 0) & (F.col(f"d{k}") * float(total - size) >= OVER * (everywhere - F.col(f"d{k}")) * size)
    telling = counts.where(over & (2 * sum(gain[1:], gain[0]) >= TELLING)).toPandas().sort_values("word", key=lambda w: w.astype("uint64"))
    found = telling[[f"d{k}" for k in range(len(domains))]].to_numpy(float)
    share = (found + 0.5) / (sizes + 1)
    return DomainModel(domains, np.log((sizes + 1) / (total + len(domains))) + np.log1p(-share).sum(0),
                       telling["word"].to_numpy(np.int64).view(np.uint64), np.log(share) - np.log1p(-share))


def replay(posteriors: np.ndarray, steps: list[np.ndarray]) -> np.ndarray:
    """A document's rate after the given steps; it never falls below 0."""
    rates = np.ones(len(posteriors))
    for step in steps:
        rates = np.maximum(rates - posteriors @ step, 0)
    return rates


def _posterior_rows(model: DomainModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 0):
            tokens = np.diff(word_hashes(batch.column(0))[1])
            flat = pa.array(model.posteriors(batch.column(0)).ravel())
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(tokens) + 1, dtype=np.int32) * len(model.domains)), flat)
            yield pa.record_batch([pa.array(tokens), lists], ["tokens", "posteriors"])
    return run


def _moments(steps: list[np.ndarray]):
    """Expected tokens by domain at the present rates, and the posteriors' weighted products."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                tokens = batch.column(0).to_numpy().astype(float)
                p = batch.column(1).flatten().to_numpy().reshape(len(tokens), -1)
                flat = [*((tokens * replay(p, steps)) @ p), *((p * tokens[:, None]).T @ p).ravel()]
                yield pa.record_batch([pa.array(range(len(flat))), pa.array(flat)], ["place", "value"])
    return run


def fit_rates(posteriors: DataFrame, weights: list[float], most_steps: int = 60, tolerance: float = 1e-4) -> list[np.ndarray]:
    """Gradient steps whose ``replay`` gives rates with domain totals in proportion to ``weights``.

    The overall total uses each document of the domain with the largest weight once on average.
    """
    aim, shares, steps = None, np.array(weights, float) / sum(weights), []
    for _ in range(most_steps):
        rows = (posteriors.mapInArrow(_moments(steps), "place long, value double").groupBy("place")
                .agg(F.sum("value").alias("value")).collect())
        flat = np.zeros(len(shares) * (len(shares) + 1))
        for row in rows:
            flat[row["place"]] = row["value"]
        now, products = flat[:len(shares)], flat[len(shares):].reshape(len(shares), -1)
        if aim is None:
            main = shares.argmax()
            aim = shares * now[main] / shares[main]
        if np.abs(now - aim).sum() <= tolerance * max(aim.sum(), 1):
            break
        steps.append(np.linalg.pinv(products, rcond=1e-9) @ (now - aim))
    return steps


def mix_documents(documents: DataFrame, model: DomainModel, weights: dict[str, float], text_col: str = "text",
                  id_col: str = "doc_id") -> DataFrame:
    """Add ``tokens``, ``posteriors`` (in the order of the model's domains), ``rate`` and ``copies`` to every row.

    ``copies`` is the rate rounded up or down by a hash of the id, so that it is the rate on average; rates within a
    twentieth below a whole number are that number. Null and empty texts have no tokens and the
    prior's rate. Existing columns of these names are replaced.
    """
    spark = documents.sparkSession
    path = work_path(spark, "posteriors")
    (documents.select(F.col(text_col).cast("string").alias("text"))
     .mapInArrow(_posterior_rows(model), "tokens long, posteriors array<double>").write.parquet(path))
    steps = fit_rates(spark.read.parquet(path), [weights.get(d, 0.0) for d in model.domains])
    others = documents.drop("tokens", "posteriors", "rate", "copies")
    place = others.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, place):
            found = next(_posterior_rows(model)(iter([pa.record_batch([batch.column(place)], ["text"])])))
            p = found.column(1).flatten().to_numpy().reshape(batch.num_rows, -1)
            yield pa.record_batch([*batch.columns, *found.columns, pa.array(replay(p, steps))],
                                  [*batch.schema.names, "tokens", "posteriors", "rate"])

    schema = T.StructType([*others.schema, T.StructField("tokens", T.LongType()),
                           T.StructField("posteriors", T.ArrayType(T.DoubleType())), T.StructField("rate", T.DoubleType())])
    draw = F.pmod(F.xxhash64(F.col(id_col), F.lit("copies")), F.lit(1 << 20)) / F.lit(1 << 20)
    return others.mapInArrow(run, schema).withColumn("copies", F.floor(F.col("rate") + F.greatest(draw, F.lit(0.05))).cast("int"))
