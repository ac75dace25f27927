"""Detect documents that contain a benchmark passage, verbatim or lightly edited.

Case, punctuation and whitespace are normalised on both sides, and :mod:`qgrams` does the search.
The benchmark is the query set: it is broadcast in blocks of bounded size, with one full corpus
scan per block. No document text is shuffled for the search.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.llm.batches import text_blocks
from tastemill.llm.corpus import (
    DOCUMENT_KEY,
    keyed_texts,
    null_to_empty,
    exclude_documents,
)
from tastemill.llm.letters import SPACE, character_offsets, code_points, folding_table
from tastemill.llm.lookups import null_safe_join
from tastemill.llm.ordering import running_total
from tastemill.llm.qgrams import ItemIndex, MatchTolerance, summarise
from tastemill.scratch import materialise

BLOCK_CHARS = 1 << 20
_TEXT_BYTES = 1 << 19
_MATCH_SCHEMA = (
    "doc_id long, text_hash long, item_id long, edits long, start long, end long"
)


def normalise(
    texts: pa.Array, folding: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Normalise each text to lowercase words separated by single spaces.

    Returns the normalised code points, the offset of each text within them, and each code point's
    position in the concatenated original texts.
    """
    chars, offsets = code_points(texts)
    chars = folding[chars]
    is_word_char = chars != SPACE
    follows_word_char = np.zeros(len(chars) + 1, bool)
    follows_word_char[1:] = is_word_char
    follows_word_char[offsets] = False
    positions = np.flatnonzero(is_word_char | follows_word_char[:-1])
    last_indices = np.searchsorted(positions, offsets[1:]) - 1
    last_indices = last_indices[last_indices >= 0]
    positions = np.delete(
        positions, last_indices[chars[positions[last_indices]] == SPACE]
    )
    return chars[positions], np.searchsorted(positions, offsets), positions


def _match_batches(
    batches: Iterator[pa.RecordBatch],
    items: Broadcast,
    folding: Broadcast,
    tolerance: MatchTolerance,
) -> Iterator[pa.RecordBatch]:
    item_ids, item_texts = (column.combine_chunks() for column in items.value.columns)
    index = ItemIndex(*normalise(item_texts, folding.value)[:2], tolerance)
    for block in text_blocks(batches, _TEXT_BYTES):
        text, offsets, positions = normalise(block["text"], folding.value)
        doc_indices, item_indices, edits, start, end = summarise(
            index.search(text, offsets)
        ).T
        doc_starts = character_offsets(block["text"])[doc_indices]
        matches = {name: block[name].take(doc_indices) for name in DOCUMENT_KEY}
        matches |= {"item_id": item_ids.take(item_indices), "edits": edits}
        matches |= {
            "start": positions[start] - doc_starts,
            "end": positions[end - 1] + 1 - doc_starts,
        }
        yield pa.record_batch(matches)


def find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return one row per matching pair of ``docs`` row and benchmark item (``item_id``, ``text``).

    ``edits`` is the edit distance of the closest passage. ``start`` and ``end`` span all matched
    passages, in code points of the original text. If a single changed word prevents every passage
    of a fully copied item from matching, they span the whole copy, and ``edits`` is the length of
    the original or the replacement word, whichever is longer. Each benchmark block holds at most
    ``block_chars`` characters plus one item.
    """
    sc = docs.sparkSession.sparkContext
    corpus = keyed_texts(docs).withColumn("text", F.make_valid_utf8("text"))
    items = benchmark.select(
        F.col("item_id").cast("long").alias("item_id"),
        F.make_valid_utf8(null_to_empty()).alias("text"),
    ).distinct()
    items = running_total(
        materialise(items), [F.xxhash64("item_id", "text")], F.length("text") + 1
    )
    items = materialise(items.withColumn("block", F.expr(f"before div {block_chars}")))
    block_ids = sorted(row.block for row in items.select("block").distinct().collect())

    folding = sc.broadcast(folding_table())
    match_dfs = [docs.sparkSession.createDataFrame([], _MATCH_SCHEMA).limit(0)]
    for block_id in block_ids:
        block_items = items.filter(F.col("block") == block_id).select("item_id", "text")
        items_bc = sc.broadcast(block_items.toArrow())
        search = partial(
            _match_batches, items=items_bc, folding=folding, tolerance=tolerance
        )
        match_dfs.append(materialise(corpus.mapInArrow(search, _MATCH_SCHEMA)))
        items_bc.destroy()
    return reduce(DataFrame.union, match_dfs)


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and per-item ``matches`` for each row of ``docs``.

    Null and empty texts, on either side, match nothing. Texts are never truncated. Duplicate rows
    get identical results, duplicate items count once, and ties between alignments resolve to the
    earliest. Null ids are preserved. Other columns are ignored. An empty corpus gives an empty
    result, and an empty benchmark gives no matches.
    """
    match = F.struct("item_id", "edits", "start", "end")
    matches = find_matches(docs, benchmark, tolerance).groupBy(*DOCUMENT_KEY)
    matches = matches.agg(F.sort_array(F.collect_set(match)).alias("matches"))
    joined = null_safe_join(
        keyed_texts(docs).drop("text"), matches, DOCUMENT_KEY, "left"
    )
    return joined.select(
        "doc_id",
        F.col("matches").isNotNull().alias("contaminated"),
        F.coalesce("matches", F.array()).alias("matches"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Drop the rows of ``docs`` that contain a benchmark passage, keeping all columns."""
    return exclude_documents(docs, find_matches(docs, benchmark, tolerance))
