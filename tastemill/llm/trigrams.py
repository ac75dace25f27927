"""A trigram index of a corpus, with translation of regexes into Boolean queries (Cox, 2012).

The index is a table of bitmaps: for each ``trigram`` and ``block`` of 64 consecutive ids,
``postings`` has a bit set for each document containing the trigram. Posting list intersection and
union become bitwise AND and OR per block, and rows stay small even for very frequent trigrams.
"""

import re
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from re import _constants as nodes
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.llm.corpus import texts

# The index ignores case and maps non-ASCII to one placeholder, which only adds false positives.
_NOT_ASCII, _STAND_IN = r"[^\x00-\x7F]", "?"
# Enumerate a subpattern's exact matches only while there are at most this many.
_MAX_SPELLINGS = 16


@dataclass(frozen=True)
class Query:
    """A Boolean AND of ``terms`` (trigrams or subqueries), or an OR if ``any_of`` is set."""

    terms: frozenset["Query | str"] = frozenset()
    any_of: bool = False

    def trigrams(self) -> set[str]:
        """Return all trigrams in the query. A query with none matches every document."""
        nested = (
            term.trigrams() if isinstance(term, Query) else {term}
            for term in self.terms
        )
        return set().union(*nested)

    def evaluate(self, get_postings: Callable[[str], Column]) -> Column:
        """Return the bitmap of matching documents, given a lookup for each trigram's bitmap."""
        bitmaps = (
            t.evaluate(get_postings) if isinstance(t, Query) else get_postings(t)
            for t in self.terms
        )
        combine = (
            (lambda a, b: a.bitwiseOR(b))
            if self.any_of
            else (lambda a, b: a.bitwiseAND(b))
        )
        return reduce(combine, bitmaps, F.lit(0 if self.any_of else -1).cast("long"))


def _all_of(queries: Iterable[Query]) -> Query:
    return Query(frozenset(query for query in queries if query.trigrams()))


def _any_of(queries: list[Query]) -> Query:
    is_selective = all(query.trigrams() for query in queries)
    return Query(frozenset(queries), any_of=True) if is_selective else Query()


def _as_query(match_info: set[str] | Query) -> Query:
    if isinstance(match_info, Query):
        return match_info
    trigram_sets = [
        frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in match_info
    ]
    return _any_of([Query(trigrams) for trigrams in trigram_sets])


def _fold_case(code: int) -> str:
    return chr(code).lower() if code < 128 else _STAND_IN


def _analyse_character_class(members: list) -> set[str] | Query:
    codes: list[int] = []
    for opcode, value in members:
        if opcode is nodes.LITERAL:
            codes.append(value)
        elif opcode is nodes.RANGE and value[1] - value[0] < _MAX_SPELLINGS:
            codes.extend(range(value[0], value[1] + 1))
        else:
            return Query()
    return set(map(_fold_case, codes)) if len(codes) <= _MAX_SPELLINGS // 2 else Query()


def _analyse_node(opcode, value) -> set[str] | Query:
    """Return a regex node's exact match set if small, otherwise a query its matches satisfy."""
    if opcode is nodes.LITERAL:
        return {_fold_case(value)}
    if opcode is nodes.IN:
        return _analyse_character_class(value)
    if opcode in (nodes.AT, nodes.ASSERT, nodes.ASSERT_NOT):
        return {""}
    if opcode is nodes.SUBPATTERN:
        return _analyse_sequence(value[-1])
    if opcode is nodes.ATOMIC_GROUP:
        return _analyse_sequence(value)
    if opcode is nodes.BRANCH:
        branches = [_analyse_sequence(branch) for branch in value[1]]
        if all(isinstance(branch, set) for branch in branches):
            return set().union(*branches)
        return _any_of([_as_query(branch) for branch in branches])
    if opcode in (nodes.MAX_REPEAT, nodes.MIN_REPEAT, nodes.POSSESSIVE_REPEAT):
        min_count, max_count, subpattern = value
        if (min_count, max_count) == (0, 1) and isinstance(
            exact_matches := _analyse_sequence(subpattern), set
        ):
            return exact_matches | {""}
        match_info = _analyse_sequence(list(subpattern) * min(min_count, 3))
        return match_info if min_count == max_count <= 3 else _as_query(match_info)
    return Query()


def _analyse_sequence(sequence: Iterable) -> set[str] | Query:
    required, exact_matches = [], {""}
    for match_info in (_analyse_node(*node) for node in sequence):
        if isinstance(match_info, Query):
            required += [_as_query(exact_matches), match_info]
            exact_matches = {""}
        elif len(exact_matches) * len(match_info) > _MAX_SPELLINGS:
            required.append(_as_query(exact_matches))
            exact_matches = match_info
        else:
            exact_matches = {
                prefix + suffix for prefix in exact_matches for suffix in match_info
            }
    return _all_of([*required, _as_query(exact_matches)]) if required else exact_matches


def regex_to_query(pattern: str) -> Query:
    """Build a trigram query satisfied by every text that contains a match for ``pattern``.

    Syntax that is Java-only, or that Java interprets differently, falls back to a match-all query.
    """
    java_only = r"\[[^\]]*(?:\[|&&)|\\v|\(\?[a-z]*u"
    if re.search(java_only, re.sub(r"\\[^v]", "", pattern)):
        return Query()
    try:
        return _as_query(_analyse_sequence(regex_parser.parse(pattern)))
    except re.error:
        return Query()


def block_of(doc_id: Column) -> Column:
    """Return a document's block number. A null id maps to the same bit as id 0."""
    return F.shiftright(F.coalesce(doc_id, F.lit(0)), 6)


def lane_of(doc_id: Column) -> Column:
    """Return a document's bit position within its block."""
    return F.coalesce(doc_id, F.lit(0)).bitwiseAND(63).cast("int")


def build_index(docs: DataFrame) -> DataFrame:
    """Build the full trigram index, with columns ``trigram``, ``block`` and ``postings``.

    Persist it to try new rules without rescanning the corpus. If it is queried directly, Spark
    pushes the trigram filter below the aggregation and builds only the required postings.
    """
    normalised = F.lower(F.regexp_replace("text", _NOT_ASCII, _STAND_IN)).cast("binary")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), lane_of(F.col("doc_id")))
    prepared = texts(docs).select(
        block_of(F.col("doc_id")).alias("block"),
        bit.alias("bit"),
        normalised.alias("folded"),
    )
    starts = F.sequence(F.lit(1), F.greatest(F.length("folded") - 2, F.lit(1)))
    exploded = prepared.select("*", F.explode_outer(starts).alias("at"))
    trigram = F.substring("folded", F.col("at"), 3).cast("string").alias("trigram")
    return exploded.groupBy(trigram, "block").agg(F.bit_or("bit").alias("postings"))


def candidates(index: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return each ``block`` that has candidates, with a bitmap column named after each query.

    Every query must contain at least one trigram.
    """
    query_trigrams = sorted(
        set().union(*(query.trigrams() for query in queries.values()))
    )
    postings_map = F.map_from_entries(
        F.collect_list(F.struct("trigram", "postings"))
    ).alias("postings")
    blocks = (
        index.filter(F.col("trigram").isin(query_trigrams))
        .groupBy("block")
        .agg(postings_map)
    )

    def get_postings(trigram: str) -> Column:
        return F.coalesce(F.try_element_at("postings", F.lit(trigram)), F.lit(0))

    bitmaps = [
        query.evaluate(get_postings).alias(name) for name, query in queries.items()
    ]
    has_candidate = reduce(
        lambda a, b: a | b, (F.col(name) != 0 for name in queries), F.lit(False)
    )
    return blocks.select("block", *bitmaps).filter(has_candidate)
