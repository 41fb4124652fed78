"""The text operators applied to the tables of a folder.

Every job is a function of ``(spark, tables_dir)`` over whole tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabquant.llm import (attention_quality, decontaminate, language_model, line_dedup, packing, quality_rules,
                          repeats, sharding, simhash, url_filter, warc, whitening)
from tabquant.llm.words import stored
from tabquant.sources.tables import read_table

#: Hosts and paths that are always taken or always left out.
URL_RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
             ("allow", "com/fr/"), ("block", "com/de/"))


def quality_rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep or reject every document by rules that spare good texts of each language.

    Texts of under ten words, or with over a fifth of their words in repeated
    windows, fail at once.
    """
    documents = read_table(spark, tables_dir, "documents")
    measures = stored(quality_rules.text_measures(documents), "text-measures")
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    measures = measures.withColumn("base_failed", base_failed)
    good = read_table(spark, tables_dir, "labels").where("quality = 1").select("doc_id").distinct()
    strata = measures.select("lang").distinct().count()
    cutoffs = stored(quality_rules.certified_cutoffs(
        measures.where(~base_failed).join(good, "doc_id", "left_semi"), "lang", strata), "rule-cutoffs")
    return quality_rules.judge(measures, cutoffs, "lang").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.size("broken_rules") == 0)).alias("kept"), "broken_rules")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its url, by rules and host reputation.

    A page's outcome is that of the labelled document its article holds, found
    by comparing whole texts without markup and blanks.
    """
    pages = read_table(spark, tables_dir, "pages")
    article = F.regexp_extract("html", r"(?s)</h1>(.*?)</article>", 1)
    bare = lambda text, drop: F.sha2(F.regexp_replace(text, drop, ""), 256)
    texts = pages.select(url_filter.host_of(F.col("url")).alias("host"),
                         bare(article, r"<[^>]*>|&#?\w+;|\s+").alias("body"))
    labelled = (read_table(spark, tables_dir, "documents")
                .select("doc_id", bare(F.col("text"), r"[<>&\"'\s]+").alias("body"))
                .join(read_table(spark, tables_dir, "labels").select("doc_id", "quality"), "doc_id")
                .groupBy("body")
                .agg((F.avg("quality") >= 0.5).alias("good")))
    outcomes = texts.join(labelled, "body").select("host", "good")
    return url_filter.filter_urls(pages, outcomes, URL_RULES)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spread all documents over 24 shards of near equal bytes."""
    text = F.coalesce("text", F.lit(""))
    rows = stored(read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32")), "shard-sizes")
    return sharding.shard_rows(rows, "doc_id", "size", "text_crc32", shards=24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document and name the group of near copies that it is in."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle=3, max_distance=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of 1,024."""
    documents = read_table(spark, tables_dir, "documents")
    return packing.pack(stored(packing.token_pieces(documents), "token-pieces"))


def _set_aside(modulus: int) -> Column:
    """True for the documents that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus == 2


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document by a model of passages learnt from the quality labels."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = attention_quality.fit(documents.where(~_set_aside(4)), labels)
    return attention_quality.score(documents, model).select(
        "doc_id", _set_aside(4).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cut all passages of 200 bytes that occur more than once; tell what is left of every document."""
    cut = repeats.remove_repeats(read_table(spark, tables_dir, "documents"), 200, keep_first=False, whole_characters=False)
    return cut.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the edits between them."""
    return decontaminate.benchmark_matches(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document by a language model of six sevenths of them."""
    return language_model.score_texts(
        read_table(spark, tables_dir, "documents").select("doc_id", "text", _set_aside(7).alias("held_out")))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to web archives and read back what was captured, by url and time."""
    return warc.archive_pages(read_table(spark, tables_dir, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Project all usable embeddings on the eight directions of most variance, scaled to unit variance."""
    found = whitening.whiten(read_table(spark, tables_dir, "embeddings"), components=8)
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop all lines that recur in ten or more documents; tell what is left of every document."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    cut = line_dedup.drop_lines(documents, line_dedup.keep_bitmaps(documents, min_chars=1, min_documents=10))
    return cut.select("row.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
