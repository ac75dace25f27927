"""Queries that run each corpus operator on its full table in a folder, with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.llm import (
    decontamination,
    packing,
    perspectives,
    quality_rules,
    simhash,
    site_quality,
    toxicity,
)
from tastemill.llm.archives import reader, writer
from tastemill.llm.corpus import held_out, read_table
from tastemill.llm.ngrams import model as ngrams
from tastemill.llm.tokenizing import vocabulary_path
from tastemill.scratch import new_scratch_path


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Render every conversation from each participant's perspective, with loss spans."""
    return perspectives.render_perspectives(read_table(spark, folder, "conversations"))


# Assumes single-segment conversations with unique turn numbers and no nulls or template markers.
CHAT_PERSPECTIVES_SQL = """
WITH messages AS (
    SELECT *, '<|im_start|>' || CASE role WHEN 'system' THEN role WHEN participant THEN 'assistant'
                                ELSE 'user name=' || role END
              || chr(10) || text || '<|im_end|>' || chr(10) AS message
    FROM conversations
    JOIN (SELECT DISTINCT conv_id, role AS participant FROM conversations WHERE role <> 'system')
    USING (conv_id)),
placed AS (
    SELECT *, sum(length(message)) OVER (PARTITION BY conv_id, participant ORDER BY turn) AS after
    FROM messages)
SELECT conv_id, participant, 0 AS segment, count(*) AS n_turns,
       string_agg(message, '' ORDER BY turn) AS text,
       list([after - 1 - length(text || '<|im_end|>'), after - 1] ORDER BY turn)
           FILTER (role = participant) AS loss_spans
FROM placed GROUP BY conv_id, participant"""


def site_aware_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score document quality, using source as the host and language as the path in place of a URL."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels")
    scored = site_quality.classify(
        docs, labels, host=F.col("source"), path=F.col("lang")
    )
    return scored.select(
        "doc_id",
        "quality",
        "kept",
        "own",
        "host",
        "host_quality",
        "path",
        "path_quality",
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, then read the packages back and summarise each record."""
    pages = read_table(spark, folder, "pages")
    packages = writer.write_packages(pages, new_scratch_path(spark, "archives"))
    return reader.summarise_payloads(
        reader.read_records(reader.read_index_entries(packages))
    )


ARCHIVED_PAGES_SQL = """
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
       if(payload_bytes >= 100 AND first_id < page_id, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', first_id, NULL) AS refers_to
FROM (SELECT page_id, coalesce(html, '') AS payload, min(page_id) OVER (PARTITION BY html) first_id
      FROM pages)"""


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum."""
    pieces = packing.pack_documents(
        read_table(spark, folder, "documents"), vocabulary_path()
    )
    columns = [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
    return packing.with_checksums(pieces).select(*columns, "curve_key")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under an n-gram model trained with a 10% holdout."""
    docs = read_table(spark, folder, "documents")
    model = ngrams.train(docs.filter(~held_out(10)), new_scratch_path(spark, "ngrams"))
    return model.score(docs).select(
        "doc_id",
        held_out(10).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.unigrams.total).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the weighted quality rules."""
    scored = quality_rules.evaluate_quality(read_table(spark, folder, "documents"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return scored.select("doc_id", *count_cols, "base_failed", "kept", "quality")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether and where each document contains a benchmark passage."""
    docs = read_table(spark, folder, "documents")
    benchmark = read_table(spark, folder, "benchmark")
    return decontamination.flag_contamination(docs, benchmark)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, holding out 20% of the labels."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels")
    scored = toxicity.score(docs, toxicity.train(docs, labels.filter(~held_out(5))))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out(5).alias("held_out"), "score", predicted, "spans"
    )


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash (3-word shingles) and connected component (Hamming radius 2)."""
    components = simhash.find_near_duplicates(
        read_table(spark, folder, "documents"), shingle_words=3, radius=2
    )
    fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return components.select("doc_id", fingerprint, "component_id")
