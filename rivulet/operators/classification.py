"""Edge-direction classification: pipeline, scoring and ROC AUC."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.functions.ranking import consecutive_index
from rivulet.operators.indexing import FrequencyIndexer

ID_COLS = ["src", "dst"]
INDEX_COLS = ["src_indexed", "dst_indexed"]


def direction_pipeline(max_iter: int = 500, tol: float = 1e-10) -> Pipeline:
    """Indexer -> assembler -> unpenalised logistic regression, fitted as one unit.

    ``regParam`` is 0 (no penalty) and the tolerance is tight so the fit
    reaches the likelihood optimum; coefficients are reported on the raw
    index values.
    """
    indexer = FrequencyIndexer(inputCols=ID_COLS, outputCols=INDEX_COLS)
    assembler = VectorAssembler(inputCols=INDEX_COLS, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.0,
                            elasticNetParam=0.0, fitIntercept=True, maxIter=max_iter, tol=tol)
    return Pipeline(stages=[indexer, assembler, lr])


def fit_direction_model(train: DataFrame, max_iter: int = 500, tol: float = 1e-10) -> PipelineModel:
    return direction_pipeline(max_iter, tol).fit(train.withColumn("label", F.col("label").cast("double")))


def coefficients(model: PipelineModel, train_rows: int):
    lr = model.stages[-1]
    coef = lr.coefficients.toArray()
    return float(lr.intercept), float(coef[0]), float(coef[1]), int(train_rows)


def score_pairs(model: PipelineModel, pairs: DataFrame) -> DataFrame:
    """src, dst, label, both indexes, raw_score (log-odds), probability, prediction."""
    scored = model.transform(pairs.withColumn("label", F.col("label").cast("double")))
    return scored.select(
        "src", "dst", F.col("label").cast("int").alias("label"), *INDEX_COLS,
        vector_to_array("rawPrediction")[1].alias("raw_score"),
        vector_to_array("probability")[1].alias("probability"),
        F.col("prediction").cast("int").alias("prediction"))


def exact_auc(scored: DataFrame, score: str = "raw_score", label: str = "label") -> DataFrame:
    """One row: auc, positives, negatives.

    AUC is the Mann-Whitney statistic: the chance that a random positive
    outscores a random negative, ties counting half. Rows are numbered in
    score order by a distributed sort; tied scores share their mid-rank. The
    AUC is null unless both labels occur.
    """
    ranked = consecutive_index(scored.select(F.col(score).alias("s"), F.col(label).alias("y")),
                               [F.col("s").asc()], "pos")
    groups = ranked.groupBy("s").agg(F.min("pos").alias("first"), F.count(F.lit(1)).alias("n"),
                                      F.sum("y").alias("p"))
    totals = groups.agg(
        F.sum(F.col("p") * (F.col("first") + (F.col("n") + 1) / 2.0)).alias("rank_sum"),
        F.sum("p").alias("positives"), F.sum("n").alias("rows"))
    pos = F.coalesce(F.col("positives"), F.lit(0)).cast("bigint")
    neg = (F.coalesce(F.col("rows"), F.lit(0)) - pos).cast("bigint")
    auc = F.when((pos > 0) & (neg > 0),
                 (F.col("rank_sum") - pos * (pos + 1) / 2.0) / (pos.cast("double") * neg))
    return totals.select(auc.alias("auc"), pos.alias("positives"), neg.alias("negatives"))


def binned_auc(model: PipelineModel, pairs: DataFrame, bins: int = 1000) -> float | None:
    """AUC from at most ``bins`` score bins (MLlib's evaluator); None unless
    both labels occur."""
    scored = model.transform(pairs.withColumn("label", F.col("label").cast("double")))
    counts = scored.agg(F.sum("label").alias("p"), F.count(F.lit(1)).alias("n")).first()
    p, n = int(counts["p"] or 0), int(counts["n"] or 0)
    if p == 0 or p == n:
        return None
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label",
                                              metricName="areaUnderROC", numBins=bins)
    return float(evaluator.evaluate(scored))
