"""Exact deduplication by content-defined chunk recipes.

A text (NULL counts as empty) is compared after removing white space.  It is cut into
chunks at places that its content alone decides, so a passage shared by two documents
yields the same chunks in both.  The chunks, not the documents, are deduplicated: each
distinct chunk gets an identifier, and identifiers are verified with a SHA-256 digest, so
two different chunks never share one.  Two documents are equal when their ordered lists of
identifiers are equal.  Only digests and identifiers are shuffled; texts are read once and
never move, however long they are or however often a passage is repeated.

Everything runs as DataFrame functions.  Rows with equal text form one group, from which
the row with the most characters stays, then the one with the smallest ``doc_id``.  Empty
and all-blank texts are equal to each other.  Of rows that repeat the same ``doc_id`` and
text exactly one is kept.  A NULL ``doc_id`` comes after all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.tables import read_table, stored

WHITE_SPACE = r"[\x20\x09-\x0D]+"
MIN_CHUNK, MAX_CHUNK = 512, 8192
#: A chunk ends before one of these characters once it has MIN_CHUNK characters, and
#: otherwise at MAX_CHUNK.  About one character in thirty of Latin-script text is one.
BOUNDARY = "[gpkwGPKW0-3]"
CHUNK = f"(?s).{{{MIN_CHUNK},{MAX_CHUNK}}}?(?={BOUNDARY})|.{{1,{MAX_CHUNK}}}"


def _text_key(text: Column) -> list[Column]:
    return [F.length(text).alias("text_chars"),
            F.sha2(F.regexp_replace(text, WHITE_SPACE, ""), 256).alias("text_sha256")]


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_chars``, ``text_sha256`` and the chunks' ``(id, digest)`` in order."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return (docs.select("doc_id", F.length(text).alias("text_chars"),
                        F.regexp_replace(text, WHITE_SPACE, "").alias("bare"))
            .select("doc_id", "text_chars", F.sha2("bare", 256).alias("text_sha256"),
                    F.transform(F.expr(f"regexp_extract_all(bare, r'{CHUNK}', 0)"),
                                lambda c: F.struct(F.xxhash64(c).alias("id"),
                                                   F.unhex(F.sha2(c, 256)).alias("digest"))).alias("chunks")))


def ambiguous_chunks(prints: DataFrame) -> DataFrame:
    """Chunks whose 64-bit identifier another chunk has too, numbered within the identifier.

    Practically always empty; it is what makes the identifiers exact.
    """
    distinct = prints.select(F.explode("chunks").alias("c")).select("c.id", "c.digest").distinct()
    return (distinct.groupBy("id").agg(F.count("*").alias("n"), F.sort_array(F.collect_list("digest")).alias("digests"))
            .filter("n > 1").select("id", F.posexplode("digests").alias("ordinal", "digest")))


def recipes(prints: DataFrame) -> DataFrame:
    """``prints`` with ``recipe``, the verified identifiers in order."""
    clashes = stored(ambiguous_chunks(prints), "chunk-clashes")
    ordinals = (prints.select("text_sha256", F.posexplode("chunks").alias("at", "c"))
                .select("text_sha256", "at", "c.id", "c.digest").join(clashes, ["id", "digest"])
                .groupBy("text_sha256").agg(F.sort_array(F.collect_set(F.struct("at", "ordinal"))).alias("ordinals")))
    return (prints.join(ordinals, "text_sha256", "left")
            .withColumn("recipe", F.struct(F.col("chunks.id").alias("ids"),
                                           F.coalesce("ordinals", F.array().cast(ordinals.schema["ordinals"].dataType))
                                           .alias("ordinals")))
            .drop("chunks", "ordinals"))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, keep_id, group_size, kept, text_sha256, text_chars``."""
    rows = recipes(stored(fingerprints(docs), "chunk-recipes"))
    # Stored, so that the join below deals out its rows by itself and can split a group of very many copies.
    groups = stored(rows.groupBy("recipe").agg(
        F.count("*").alias("group_size"),
        F.min(F.struct(-F.col("text_chars"), F.col("doc_id").isNull(), "doc_id")).alias("best")), "text-groups")
    same_row = Window.partitionBy("doc_id", "text_sha256").orderBy(F.desc("text_chars"))
    return (rows.join(groups, "recipe")
            .withColumn("keep_id", F.col("best.doc_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.row_number().over(same_row) == 1))
            .select("doc_id", "keep_id", "group_size", "kept", "text_sha256", "text_chars"))


def without_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with their own columns."""
    kept = exact_duplicates(docs).filter("kept").select("doc_id", "text_sha256", "text_chars").alias("k")
    row = docs.select(F.struct("*").alias("row"), *_text_key(F.coalesce("text", F.lit("")))).alias("d")
    same = (F.col("row.doc_id").eqNullSafe(F.col("k.doc_id")) & (F.col("d.text_sha256") == F.col("k.text_sha256"))
            & (F.col("d.text_chars") == F.col("k.text_chars")))
    return (row.join(kept, same).select("row", F.col("row.doc_id").alias("id"), "d.text_sha256")
            .dropDuplicates(["id", "text_sha256"]).select("row.*"))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat another one's text, and which of each group stays."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))
