"""Shared helpers for corpus operators: reading tables, preparing text and filtering documents."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.llm.lookups import sparse_left_join

WHITESPACE = r"\x20\x09-\x0D"

# Composite key that distinguishes documents even when ids are duplicated or null.
DOCUMENT_KEY = ["doc_id", "text_hash"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table at ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def null_to_empty(column: str = "text") -> Column:
    """Replace nulls in a text column with empty strings."""
    return F.coalesce(F.col(column), F.lit(""))


def texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and a non-null ``text``, to avoid column name collisions."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), null_to_empty().alias("text")
    )


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Return :func:`texts` with the ``DOCUMENT_KEY`` columns."""
    return texts(docs).withColumn("text_hash", F.xxhash64("text"))


def keyed_rows(docs: DataFrame) -> DataFrame:
    """Return the ``DOCUMENT_KEY`` columns and ``row``, a struct of all the original columns."""
    return docs.select(
        F.struct("*").alias("row"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(null_to_empty()).alias("text_hash"),
    )


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``excluded`` on ``DOCUMENT_KEY``, keeping all original columns."""
    excluded_keys = (
        excluded.select(*DOCUMENT_KEY).distinct().withColumn("unwanted", F.lit(True))
    )
    joined = sparse_left_join(keyed_rows(docs), excluded_keys, DOCUMENT_KEY)
    return joined.filter("unwanted IS NULL").select("row.*")


def words(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty tokens."""
    # Splitting on a single literal character is much faster than splitting on a regex.
    normalised = reduce(
        lambda acc, ch: F.replace(acc, F.lit(ch), F.lit(" ")), "\t\n\v\f\r", text
    )
    return F.array_remove(F.split(normalised, " "), "")


def held_out(n_folds: int) -> Column:
    """Return whether a document is in the one fold of ``n_folds`` held out from training.

    Documents with a null id are always held out.
    """
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == 0, F.lit(True)
    )


def sample_labels(labels: DataFrame, label_col: str, max_docs: int) -> DataFrame:
    """Sample up to ``max_docs`` documents by hash, returning ``doc_id`` and a boolean ``label``.

    Rows with a null id or label are ignored. Conflicting labels resolve to positive.
    """
    valid_labels = labels.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.col(label_col).cast("int") != 0).alias("label"),
    ).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / (1 << 40)
    # Pre-filter so that each partition doesn't send `max_docs` rows to the global limit.
    candidates = valid_labels.filter(
        sample_key * valid_labels.count() < 2 * max_docs + 100
    )
    return candidates.orderBy(sample_key, "doc_id").limit(max_docs)
