"""Readers for a dataset's corpus tables, and fold assignment for holdout splits."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklytics.sources.dataset import table_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id, text, lang, source, n_chars``."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``doc_id`` and the 0/1 labels ``quality`` and ``toxic`` for a subset of documents."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: ``vec_id, embedding, label``."""
    return spark.read.parquet(table_path(data_dir, "embeddings"))


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pages table: ``page_id, url, html``."""
    return spark.read.parquet(table_path(data_dir, "pages"))


def tokenizer_file(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            f"Pass the folder that holds {filename}, or set TOKENIZER_DIR."
        )
    return os.path.join(tokenizer_dir, filename)


def in_fold(fold: int, n_folds: int, id_col: str = "doc_id") -> Column:
    """Check whether the id string's CRC-32 modulo ``n_folds`` is ``fold``; false for a null id."""
    assigned_fold = F.crc32(F.col(id_col).cast("string").cast("binary")) % n_folds
    return assigned_fold.eqNullSafe(fold)


def is_finite_vector(vector: Column) -> Column:
    """Check whether the array is non-empty and has no null, NaN or infinite elements."""
    all_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return F.coalesce(all_finite & (F.size(vector) > 0), F.lit(False))
