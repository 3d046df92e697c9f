"""Bounded training samples of labelled rows, and the fold of a document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(folds: int) -> Column:
    """The document's fold among ``folds``, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def training_rows(labels: DataFrame, label: str, held_out: Column, most: int) -> DataFrame:
    """``doc_id, label`` of at most ``most`` labelled documents outside the held-out fold, picked by a hash of the id."""
    return (labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out)
            .groupBy("doc_id").agg(F.max(label).alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
