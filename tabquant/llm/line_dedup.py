"""Boilerplate lines: which lines of a corpus recur in many documents, and texts without them.

Lines are compared by 128-bit hashes of their keys. The hashes are range-partitioned
with the rows of one hash sorted by document and place, so a hash that a third of all
lines share spans many tasks. What comes back is a bitmap for each document that loses
lines; texts never travel with the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabquant.llm.words import lower_ascii, stored

_BLANKS = " \t\n\x0b\x0c\r"


def lines_of(text: Column) -> Column:
    """The lines of ``text``, cut at every line feed; a null or empty text has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """What makes lines equal: ASCII blanks at both ends and the case of A-Z don't count."""
    bare = F.btrim(line, F.lit(_BLANKS))
    # lower() changes nothing but A-Z in pure ASCII, and is far faster there
    return F.when(F.octet_length(bare) == F.char_length(bare), F.lower(bare)).otherwise(lower_ascii(bare))


def _identity(key: str, text: str) -> list[Column]:
    """128 bits that name a document; rows equal in both columns are one document."""
    return [F.xxhash64(F.lit(n), key, text).alias(f"document_{n}") for n in (1, 2)]


def keep_bitmaps(documents: DataFrame, key: str = "doc_id", text: str = "text",
                 min_chars: int = 1, min_documents: int = 10) -> DataFrame:
    """``document_1``, ``document_2`` and ``keep`` for every document that loses lines.

    A line goes, wherever it stands, if its key has at least ``min_chars`` code
    points and occurs in at least ``min_documents`` documents. ``keep`` holds one
    bit for each line, 64 to a number, up to the last number with a line to drop;
    the lines after that all stay. Rows with the same ``key`` and text are one
    document. An empty table gives an empty result.
    """
    document = ["document_1", "document_2"]
    named = documents.select(*_identity(key, text), F.col(text).alias("text"))  # hashed once, not for every line
    lines = named.select(*document, F.posexplode(lines_of(F.col("text"))).alias("place", "line"))
    keyed = lines.select(*document, "place", line_key(F.col("line")).alias("key")).where(
        F.char_length("key") >= min_chars)
    hashes = ["hash_1", "hash_2"]
    hashed = keyed.select(F.xxhash64(F.lit(1), "key").alias("hash_1"), F.xxhash64(F.lit(2), "key").alias("hash_2"),
                          *document, "place")
    # the window finds its rows together and adds the sort by place
    within = Window.partitionBy(*hashes, *document).orderBy("place")
    places = stored(hashed.repartitionByRange(*hashes, *document).withColumn(
        "first", F.row_number().over(within) == 1), "line-places")
    frequent = places.where("first").groupBy(*hashes).count().where(F.col("count") >= min_documents).select(*hashes)
    words = places.join(frequent, hashes, "left_semi").groupBy(
        *document, F.shiftright("place", 6).alias("number")).agg(
        F.bit_or(F.expr("shiftleft(1L, place % 64)")).alias("dropped"))
    sparse = words.groupBy(*document).agg(F.array_sort(F.collect_list(F.struct("number", "dropped"))).alias("dropped"))
    # the numbers between those with dropped lines keep all 64
    gap = lambda word, i: word["number"] - F.when(i == 0, -1).otherwise(F.get("dropped", i - 1)["number"]) - 1
    return sparse.select(*document, F.flatten(F.transform("dropped", lambda word, i: F.concat(
        F.array_repeat(F.lit(-1).cast("long"), gap(word, i)), F.array(F.bitwise_not(word["dropped"]))))).alias("keep"))


def drop_lines(documents: DataFrame, bitmaps: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's ``row`` (all its columns), ``n_lines``, ``n_dropped`` and ``kept``.

    ``kept`` is the text of the lines that stay, joined by line feeds. Every row
    comes back, with the columns of ``documents`` inside ``row``.
    """
    rows = documents.select(F.struct("*").alias("row"), *_identity(key, text))
    found = rows.join(bitmaps, ["document_1", "document_2"], "left").select(
        "row", lines_of(F.col("row")[text]).alias("lines"), "keep")
    stays = lambda line, i: F.coalesce(F.getbit(F.get("keep", F.shiftright(i, 6)), i % 64) == 1, F.lit(True))
    kept = found.withColumn("left", F.when(F.col("keep").isNull(), F.col("lines")).otherwise(F.filter("lines", stays)))
    return kept.select("row", F.size("lines").cast("long").alias("n_lines"),
                       (F.size("lines") - F.size("left")).cast("long").alias("n_dropped"),
                       F.array_join("left", "\n").alias("kept"))
