"""From raw documents to packed training sequences.

Every stage works on all documents that the stage before it kept. Stages are written as Parquet into
the shared work folder, so a lost executor or a stopped run costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import stored
from tidemark.llm.mixing import mix_sources
from tidemark.llm.ngram_join import similar_groups
from tidemark.llm.packing import pack_documents
from tidemark.llm.preference_ranking import fit_preferences, score_documents
from tidemark.llm.quality_rules import judge_documents
from tidemark.llm.queries import PACKING_TOKENIZER, held_out, tokenizer_file


def unused(docs: DataFrame, name: str) -> str:
    """A column name like ``name`` that the documents don't have."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def row_key(docs: DataFrame) -> Column:
    """A key that only copies of a whole row share, also for rows without an id."""
    return F.xxhash64(*docs.columns)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or don't read like their language.

    Documents without an id get their row key as one, so that later stages and readers can name them.
    """
    key = unused(docs, "row_key")
    keyed = docs.withColumn(key, row_key(docs))
    kept = judge_documents(keyed.withColumn("doc_id", F.col(key))).where("kept").select(F.col("doc_id").alias(key))
    return keyed.join(kept, key, "left_semi").withColumn("doc_id", F.coalesce("doc_id", key)).select(docs.columns)


def apply_quality_ranking(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the learned ranking places below the threshold.

    The ranking learns from all labelled documents, also those that earlier stages dropped, because
    these are most of its bad examples.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out(F.col("doc_id")))
    model = fit_preferences(spark.read.parquet(f"{sf_dir}/documents.parquet"), labels)
    own = unused(docs, "own_quality_score")  # an input column of the score's name comes back unchanged
    scored = score_documents(docs.withColumnRenamed("quality_score", own), model).where(F.col("quality_score") >= model.cut)
    return scored.drop("quality_score").withColumnRenamed(own, "quality_score").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group that shares 80% of its five-word shingles, and one row of it."""
    key = unused(docs, "row_key")
    keyed = docs.withColumn(key, row_key(docs))
    groups = similar_groups(keyed.withColumn("doc_id", F.col(key))).select(F.col("doc_id").alias(key), "component_id")
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", key)
    first = (groups.join(keyed.select(key, "doc_id"), key).groupBy("component_id")
             .agg(F.min(rank)[key].alias(key)).select(key))
    return keyed.join(first, key).dropDuplicates([key]).select(docs.columns)


def apply_source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until the sources stand in their target proportions.

    Copies of a row are taken as often as the mix takes all of them together.
    """
    key, times = unused(docs, "row_key"), unused(docs, "times")
    keyed = docs.withColumn(key, row_key(docs))
    taken = (mix_sources(keyed.withColumn("doc_id", F.col(key))).where(F.col("copies") > 0)
             .groupBy(F.col("doc_id").alias(key)).agg(F.sum("copies").alias(times)))
    return (keyed.join(taken, key).dropDuplicates([key])
            .withColumn(times, F.explode(F.sequence(F.lit(1).cast("long"), F.col(times)))).select(docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document in a training sequence."""
    return pack_documents(docs, tokenizer_file(PACKING_TOKENIZER))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", apply_quality_ranking),
    ("near duplicates", drop_near_duplicates),
    ("source mix", apply_source_mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
