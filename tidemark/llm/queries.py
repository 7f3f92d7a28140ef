"""Each corpus operator over its stored table, with production parameters.

Every function takes a SparkSession and the folder of the stored tables.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.ball_codes import compress_vectors
from tidemark.llm.bpe_codec import encode_and_decode
from tidemark.llm.common import stored
from tidemark.llm.fill_in_middle import fill_in_middle, restore
from tidemark.llm.license_scan import scan_licenses
from tidemark.llm.mixing import mix_sources
from tidemark.llm.ngram_join import similar_groups
from tidemark.llm.packing import pack_documents
from tidemark.llm.preference_ranking import fit_preferences, score_documents
from tidemark.llm.quality_rules import judge_documents
from tidemark.llm.tokens import count_tokens
from tidemark.llm.vector_search import nearest_vectors

PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
ROUND_TRIP_TOKENIZER = "word_bpe_49k.json"


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, by id, whose labels no model sees."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length, repetition and distribution of every document, and whether it stays."""
    return judge_documents(_table(spark, tables_dir, "documents"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, exactly."""
    return nearest_vectors(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their four-word shingles."""
    return similar_groups(_table(spark, tables_dir, "documents"), n=4, percent=85)


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learned quality score of every document; the held-out fifth measures its accuracy."""
    docs = _table(spark, tables_dir, "documents")
    model = fit_preferences(docs, _table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id"))))
    scored = score_documents(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= model.cut).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document in training sequences of 2048 tokens."""
    return pack_documents(_table(spark, tables_dir, "documents"), tokenizer_file(PACKING_TOKENIZER))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much the training mix takes of every document."""
    return mix_sources(_table(spark, tables_dir, "documents")).drop("copies")


def document_token_counts(spark: SparkSession, tables_dir: str, limit: int = 4096) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of ``limit``."""
    counts = count_tokens(_table(spark, tables_dir, "documents"), tokenizer_file(COUNTING_TOKENIZER))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice in the documents."""
    return scan_licenses(_table(spark, tables_dir, "documents"))


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four bytes for every vector, and how much they lose, also by label."""
    codes, books = compress_vectors(_table(spark, tables_dir, "embeddings"), carry=("label",))
    codes = stored(codes, "vector-codes")
    losses = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    entries = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codes.join(losses, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.array_join(F.transform("codes", lambda c: F.lpad(F.hex(c), 2, "0")), "")).alias("code"),
        "error", "label_error", F.lit(entries).alias("codebooks_sha256"))


def fill_in_middle_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document rearranged for filling in the middle, and of the text restored from it."""
    made = fill_in_middle(_table(spark, tables_dir, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    coded = encode_and_decode(_table(spark, tables_dir, "documents"), tokenizer_file(ROUND_TRIP_TOKENIZER))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
