"""Corpus jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.alignment import align_tokenizers
from rivulet.llm.html_text import extract_text
from rivulet.llm.katz import score_texts
from rivulet.llm.language_id import predict_languages
from rivulet.llm.mixing import DomainModel, learn_domains, mix_documents
from rivulet.llm.neighbours import nearest_neighbours
from rivulet.llm.ngram_join import near_duplicates
from rivulet.llm.packing import pack_documents
from rivulet.llm.pieces import decode_pieces, encode_pieces
from rivulet.llm.secrets import KINDS, find_secrets, span_list
from rivulet.sources.tables import read_table

#: Target shares of tokens by domain.
TARGET_WEIGHTS = {"good": 0.95, "poor": 0.05, "toxic": 0.0}


def _fold(id_col: str, folds: int) -> Column:
    """A row's fold, from the checksum of its id as text."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learned from three of four labelled ones; the others are held out."""
    documents = read_table(spark, tables, "documents").select("doc_id", "text", "lang")
    held_out = _fold("doc_id", 4) == 2
    return (predict_languages(documents, ~held_out)
            .select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score"))


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate group of every document: five-word shingles, a Jaccard similarity of 0.75 or more."""
    return near_duplicates(read_table(spark, tables, "documents"))


def _piece_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pieces = batch.column(2)
        bounds = pieces.offsets.to_numpy()
        ids = np.ascontiguousarray(pieces.values.to_numpy(), "<i4")
        sums = [zlib.crc32(ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        yield pa.record_batch([batch.column(0), batch.column(1), pa.array(np.diff(bounds).astype(np.int64)),
                               pa.array(sums, pa.int64()), *batch.columns[3:]],
                              ["doc_id", "start", "length", "ids_crc32", *batch.schema.names[3:]])


def packed_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1,024 tokens, with a checksum of its ids."""
    return pack_documents(read_table(spark, tables, "documents")).mapInArrow(
        _piece_sums, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


def quality_domains(spark: SparkSession, documents: DataFrame, tables: str) -> DomainModel:
    """A model of good, poor and toxic texts from the labelled documents."""
    labels = read_table(spark, tables, "labels").select("doc_id", F.expr(
        "case when toxic = 1 then 'toxic' when quality = 0 then 'poor' when quality = 1 then 'good' end").alias("domain"))
    return learn_domains(documents.select("doc_id", "text").join(labels, "doc_id"), list(TARGET_WEIGHTS))


def document_rates(spark: SparkSession, tables: str) -> DataFrame:
    """How often to use each document so that good, poor and toxic tokens match their target shares."""
    documents = read_table(spark, tables, "documents").select("doc_id", "text")
    return mix_documents(documents, quality_domains(spark, documents, tables), TARGET_WEIGHTS).drop("text")


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest other embeddings of every hundredth one."""
    return nearest_neighbours(read_table(spark, tables, "embeddings"), F.col("vec_id") % 100 == 0)


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Credentials in every document: counts by known form, a digest of their positions, and all positions."""
    found = find_secrets(read_table(spark, tables, "documents").select("doc_id", "text"))
    known = F.filter("secrets", lambda s: s["rank"] < KINDS.index("random"))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["rank"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, KINDS[:KINDS.index("random")]),
        F.sha2(span_list(known).cast("binary"), 256).alias("base_sha256"), span_list(F.col("secrets")).alias("spans"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The visible text of every web page."""
    return extract_text(read_table(spark, tables, "pages"))


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Log probability of every document under a back-off model of four fifths of them."""
    documents = read_table(spark, tables, "documents")
    held_out = _fold("doc_id", 5) == 1
    scores = score_texts(documents, ~held_out)
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), *scores.columns[1:])


def document_alignments(spark: SparkSession, tables: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    return align_tokenizers(read_table(spark, tables, "documents"))


def document_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """SentencePiece ids of every document and the text they decode to, as digests."""
    rows = decode_pieces(encode_pieces(read_table(spark, tables, "documents")))
    return rows.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
                       F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
