"""Five-stage pipeline from raw documents to packed training sequences.

Each stage consumes the full output of the previous one. Results are checkpointed as Parquet in the
shared folder and read back, so losing an executor recomputes at most part of one stage.

Every stage depends only on ``doc_id`` and ``text``, never truncates text, and returns empty output
for empty input. All but the last pass the other columns through, regardless of their names and
including nulls.
"""

from pyspark.sql import DataFrame, SparkSession

from tastemill.llm import decontamination, packing, quality_rules, secrets, simhash
from tastemill.llm.corpus import read_table
from tastemill.llm.tokenizing import vocabulary_path
from tastemill.scratch import new_scratch_path, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the weighted vote of the quality rules.

    Null and empty texts are dropped. A posterior of exactly 0.5 is kept. Each row is scored on its
    own text, so duplicate rows get the same result, and null or duplicate ids have no effect.
    """
    return quality_rules.drop_rejected(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates.

    Null, empty and blank texts form one group. Duplicate rows are reduced to one: ties on id are
    broken by a hash of the text, then by the other columns. Null ids sort last.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table.

    Null and empty texts are kept, and null or empty benchmark items match nothing. Duplicate rows
    get the same result. A clean row is kept even if a contaminated row shares its id, null or not.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every credential with a placeholder, without dropping any documents.

    Overlapping or adjacent secrets share one placeholder, and ``n_chars`` is updated to match. Null
    and empty texts are unchanged. Rows with duplicate or null ids are redacted independently.
    """
    return secrets.redact(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and split them into segments packed into 2,048-token sequences.

    A null or empty text yields only the end token, and a long one spans several sequences. Every
    duplicate row is packed. Ties in curve order are broken by id, with null treated as 0.
    """
    return packing.with_checksums(packing.pack_documents(docs, vocabulary_path()))


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scans", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir`` and return the final output."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(output_path)
        docs = spark.read.parquet(output_path)
    return docs
