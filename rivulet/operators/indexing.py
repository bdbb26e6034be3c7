"""Frequency indexing of id columns as a distributed ``pyspark.ml`` stage.

``FrequencyIndexer`` ranks each input column's ids by how many rows hold
them (descending; ties by the id's decimal text, so '10' comes before '9'),
numbering them 0, 1, 2, ... as doubles. Nulls and ids unseen at fit time get
``n``, the number of distinct ids of that column. These are the semantics of
``StringIndexer(handleInvalid="keep")`` on the ids.

Unlike ``StringIndexer`` it never brings the vocabulary to the driver: the
ranking is a distributed sort (``consecutive_index``), the index is a table
written under ``spark.checkpoint.dir``, and ``transform`` is a join, which
Spark broadcasts when the table is small and shuffles (with skew handling)
when it is not. It works on streaming DataFrames too (stream-static join).
"""

from __future__ import annotations

import json

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCols
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.ranking import consecutive_index
from rivulet.session import work_path


def frequency_index(df: DataFrame, column: str) -> DataFrame:
    """id, pairs, idx for the non-null values of ``column``."""
    counts = (df.filter(F.col(column).isNotNull())
              .groupBy(F.col(column).alias("id")).agg(F.count(F.lit(1)).alias("pairs")))
    ranked = consecutive_index(counts, [F.col("pairs").desc(), F.col("id").cast("string").asc()], "idx")
    return ranked.select("id", "pairs", F.col("idx").cast("double").alias("idx"))


class _IndexerParams(HasInputCols, HasOutputCols):
    indexPath = Param(Params._dummy(), "indexPath", "folder of the fitted index table",
                      typeConverter=TypeConverters.toString)
    sizes = Param(Params._dummy(), "sizes", "JSON map: column -> number of indexed ids",
                  typeConverter=TypeConverters.toString)


class FrequencyIndexer(Estimator, _IndexerParams, MLReadable, MLWritable):
    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "FrequencyIndexerModel":
        spark = dataset.sparkSession
        path = work_path(spark, "frequency_index")
        tables = [frequency_index(dataset, c).withColumn("col", F.lit(c))
                  for c in self.getInputCols()]
        union = tables[0]
        for t in tables[1:]:
            union = union.unionByName(t)
        union.write.partitionBy("col").parquet(path)
        written = spark.read.parquet(path)
        sizes = {r["col"]: int(r["n"]) for r in written.groupBy("col").agg(F.count(F.lit(1)).alias("n")).collect()}
        sizes = {c: sizes.get(c, 0) for c in self.getInputCols()}
        model = FrequencyIndexerModel(inputCols=self.getInputCols(), outputCols=self.getOutputCols())
        model._set(indexPath=path, sizes=json.dumps(sizes))
        return model

    def write(self):
        return DefaultParamsWriter(self)

    @classmethod
    def read(cls):
        return DefaultParamsReader(cls)


class FrequencyIndexerModel(Model, _IndexerParams, MLReadable, MLWritable):
    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def index_table(self, spark: SparkSession | None = None) -> DataFrame:
        """col, id, pairs, idx of the fitted index."""
        spark = spark or SparkSession.getActiveSession()
        return spark.read.parquet(self.getOrDefault(self.indexPath))

    def size(self, column: str) -> int:
        return json.loads(self.getOrDefault(self.sizes))[column]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        table = self.index_table(dataset.sparkSession)
        out = dataset
        for c_in, c_out in zip(self.getInputCols(), self.getOutputCols()):
            key = f"_{c_in}_key"
            mapping = table.filter(F.col("col") == F.lit(c_in)).select(
                F.col("id").alias(key), F.col("idx").alias(c_out))
            out = (out.join(mapping, out[c_in] == mapping[key], "left").drop(key)
                   .withColumn(c_out, F.coalesce(F.col(c_out), F.lit(float(self.size(c_in))))))
        return out

    def write(self):
        return _ModelWriter(self)

    @classmethod
    def read(cls):
        return _ModelReader(cls)


class _ModelWriter(MLWriter):
    """Saves the parameters and a copy of the index table inside the model folder."""

    def __init__(self, instance: FrequencyIndexerModel):
        super().__init__()
        self.instance = instance

    def saveImpl(self, path: str) -> None:
        data = f"{path}/index"
        self.instance.index_table(self.sparkSession).write.mode("overwrite").partitionBy("col").parquet(data)
        copy = self.instance.copy()
        copy._set(indexPath=data)
        DefaultParamsWriter.saveMetadata(copy, path, self.sparkSession)


class _ModelReader(MLReader):
    def __init__(self, cls):
        super().__init__()
        self.cls = cls

    def load(self, path: str) -> FrequencyIndexerModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        model = self.cls()
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        model._set(indexPath=f"{path}/index")
        return model
