"""A document corpus made ready for training, stage by stage.

Toxic documents go, then junk, then all but one document of each group of near copies; what is left is packed into
training sequences.  Each stage takes the session, the documents its predecessor kept and the folder with the other
tables, and returns a DataFrame.  ``run`` writes every stage's result as Parquet to the cluster's shared folder and
hands the stored table on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from propensity.llm import packing, quality_rules, queries, simhash, toxicity
from propensity.sources.tables import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half."""
    model = queries.toxicity_model(docs, queries.table(spark, sf_dir, "labels"))
    return toxicity.drop_toxic(docs, model)


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, with cutoffs certified on the labelled ones among them."""
    measured = materialize(quality_rules.with_text_statistics(docs).withColumn(
        "stratum", F.coalesce("row.lang", F.lit(""))), "corpus-statistics")
    labelled = queries.labelled_statistics(measured.select("row.doc_id", "stratum", "statistics"),
                                           queries.table(spark, sf_dir, "labels"))
    cutoffs = quality_rules.certify_cutoffs(labelled)
    return measured.where(quality_rules.passes_rules(F.col("statistics"), F.col("stratum"), cutoffs)).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id, null ids last.

    Rows are told apart by a number of their own, so of rows that share an id only true copies go.
    """
    numbered = materialize(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("number")),
                           "corpus-numbered")
    place = F.struct(F.col("row.doc_id").isNull().alias("unnamed"), "row.doc_id", "number")
    groups = simhash.near_copy_groups(numbered.select(place.alias("place"), "row.text"), "place", shingle_words=4,
                                      max_distance=4)
    copies = groups.where("id <> component_id").select("id.number")
    return numbered.join(copies, "number", "left_anti").select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences of at most 2048 tokens."""
    pieces = packing.pack_documents(docs, queries.tokenizer_path(None), queries.SEQUENCE_END)
    return pieces.withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_junk),
    ("near copies", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder and return the packed pieces."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
