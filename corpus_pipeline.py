"""From raw documents to training sequences, in five stages.

Each stage takes the documents that the one before it kept, and its result is
written before the next one starts, so a lost executor costs at most one stage.
Inside a stage rows go by a hash of all their columns, so null and repeated ids
do no harm; rows that are equal in every column are one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabquant.llm import attention_quality, decontaminate, packing, repeats, simhash
from tabquant.llm.words import stored
from tabquant.sources.tables import read_table


def _key(docs: DataFrame) -> Column:
    return F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns])


def _matching(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Rows of ``docs`` whose key is in ``keys`` (``doc_id``), or isn't, by the kind of join."""
    rows = docs.select(_key(docs).alias("key"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    return rows.join(keys.select(F.col("doc_id").alias("key")), "key", how)


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that are more likely poor than good."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = attention_quality.fit(docs, labels)
    rows = docs.select("text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    return attention_quality.score(rows, model).where("score >= 0.5").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    found = simhash.near_duplicates(docs.select(_key(docs).alias("doc_id"), "text"), shingle=3, max_distance=2)
    kept = _matching(docs, found.where("doc_id = component_id"), "left_semi")
    return kept.dropDuplicates(["key"]).select("row.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 200 bytes that an earlier document, or the same one, already has."""
    cut = repeats.remove_repeats(docs, 200, keep_first=True)
    text = F.col("kept").cast("string")
    made = {"text": text, "n_chars": F.length(text).cast("long")}
    return cut.select(*[(made[c] if c in made else F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark item."""
    leaks = decontaminate.benchmark_matches(
        docs.select(_key(docs).alias("doc_id"), "text"), read_table(spark, sf_dir, "benchmark"))
    return _matching(docs, leaks, "left_anti").select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize what is left and pack it into sequences of 1,024 tokens."""
    return packing.pack(stored(packing.token_pieces(docs), "token-pieces"))


STAGES = [
    ("quality_classifier", drop_poor_documents),
    ("near_duplicates", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the packed sequences' pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
