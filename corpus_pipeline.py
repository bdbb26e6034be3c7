"""From raw documents to packed training sequences.

Each stage takes and returns a table of documents, written between stages, so that a
lost executor repeats part of one stage at most. The last stage returns the pieces of the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.language_id import UNKNOWN, identify, learn_prototypes
from rivulet.llm.mixing import mix_documents
from rivulet.llm.ngram_join import near_duplicates
from rivulet.llm.packing import pack_documents
from rivulet.llm.queries import TARGET_WEIGHTS, quality_domains
from rivulet.llm.secrets import find_secrets, redact
from rivulet.session import work_path
from rivulet.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and name the nearest learned language of the others.

    A text in a language that was not learned stays, under the name of the nearest one.
    """
    told = identify(docs, learn_prototypes(docs), lang_out="_lang", score_out="_score").where(F.col("_lang") != UNKNOWN)
    return told.withColumn("lang", F.col("_lang")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first row of each near-duplicate group.

    Ids may be null or repeat, so rows are told apart by a number of their own, which is written down with them.
    """
    path = work_path(spark, "pipeline/numbered")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    copies = near_duplicates(rows, "_row").where("_row <> component_id").select("_row")
    return rows.join(copies, "_row", "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark."""
    found = find_secrets(docs, out="_secrets").withColumn("text", redact(F.col("text"), F.col("_secrets")))
    return found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Use each document as often as the target shares of good, poor and toxic tokens ask for."""
    mixed = mix_documents(docs, quality_domains(spark, docs, sf_dir), TARGET_WEIGHTS).where("copies > 0")
    return mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut and join the documents into sequences of 1,024 tokens."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("secrets", redact_secrets),
    ("mixing", mix_to_targets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = work_path(spark, f"pipeline/{name.replace(' ', '_')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
