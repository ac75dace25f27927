"""Tests for the codecs, trie and n-gram language model, using a dict-based reference model."""

import math
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemill.llm import batches
from tastemill.llm.ngrams import elias_fano, trie, varints
from tastemill.llm.ngrams.model import NgramModel, Settings, train
from tastemill.llm.ngrams.smoothing import CODEBOOK, UNITS, Smoothing, quantise
from tastemill.llm.ngrams.vocabulary import Unigrams
from tests.llm.helpers import make_documents_df, prose, split_words, with_edge_case_rows

END_TOKEN = " "
INTEGER_LISTS = st.lists(st.integers(0, 300) | st.integers(0, 2**55), max_size=40)


@given(INTEGER_LISTS, INTEGER_LISTS)
@settings(deadline=None)
def test_varints_round_trip(first, second):
    numbers = np.array(first + second, np.int64)
    offsets = np.cumsum([0, len(first), len(second)])
    decoded, decoded_offsets = varints.unpack(varints.pack(numbers, offsets))
    assert (
        decoded.tolist() == first + second
        and decoded_offsets.tolist() == offsets.tolist()
    )


@given(INTEGER_LISTS, INTEGER_LISTS)
@settings(deadline=None)
def test_elias_fano_access_and_successor(values, targets):
    values, targets = np.sort(np.array(values, np.int64)), np.array(
        targets + values, np.int64
    )
    sequence = elias_fano.EliasFano(elias_fano.encode(values))
    assert sequence[np.arange(len(values))].tolist() == values.tolist()
    assert (
        sequence.successor(targets).tolist()
        == np.searchsorted(values, targets).tolist()
    )


def test_large_varint_arrays_round_trip_with_bounded_memory():
    numbers = np.random.default_rng(0).integers(0, 300, 1 << 19)
    numbers[[16_383, 40_000, 70_000]] = 2**28 - 1, 2**28, 2**56 - 1
    offsets = np.array([0, 0, 16_384, 16_385, 99_999, len(numbers), len(numbers)])
    tracemalloc.start()
    try:
        decoded, decoded_offsets = varints.unpack(varints.pack(numbers, offsets))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (
        decoded.tolist() == numbers.tolist()
        and decoded_offsets.tolist() == offsets.tolist()
    )
    assert peak_bytes < 2 * numbers.nbytes


@given(
    st.lists(
        st.integers(0, 3)
        | st.integers(2**63 - 4, 2**63 - 1)
        | st.integers(0, 2**63 - 1)
    )
)
@settings(deadline=None)
def test_stable_argsort_matches_numpy_for_any_key_width(keys):
    keys = np.array(keys, np.int64)
    assert (
        batches.stable_argsort(keys).tolist()
        == np.argsort(keys, kind="stable").tolist()
    )


def test_unigram_counts_for_common_and_rare_ids():
    unigrams = Unigrams(
        np.array([0, 1, 5, 1 << 17, 1 << 18]), np.array([0, 9, 4, 2, 1]), 0, 0, 1
    )
    ids = np.array([1 << 18, 0, 4, 5, (1 << 17) - 1, 1 << 17])
    assert unigrams.count(ids).tolist() == [1, 0, 9, 4, 4, 2]


def test_elias_fano_is_compact():
    values = np.sort(np.random.default_rng(0).integers(0, 10_000 << 10, 10_000))
    assert 8 * len(elias_fano.encode(values)) / len(values) < 12.1


def test_trie_level_finds_exactly_the_children_of_each_context():
    rng = np.random.default_rng(0)
    parents, words, _ = trie.build_level(np.arange(400) % 30, rng.integers(0, 50, 400))
    codes = np.arange(len(words)).astype(np.uint8)
    (level,) = trie.open_levels(
        trie.serialise(trie.encode_level(parents, words, codes))
    )
    matched_indices, nodes = level.children(*np.divmod(np.arange(30 * 120), 120))
    assert matched_indices.tolist() == (parents * 120 + words).tolist()
    assert level.codes[nodes, 0].tolist() == codes.tolist()


@pytest.mark.parametrize("universe", [50_000, 1 << 27, 1 << 55])
@pytest.mark.parametrize("n_targets", [50, 50_000])
def test_elias_fano_access_and_successor_on_long_sequences(universe, n_targets):
    rng = np.random.default_rng(0)
    values = np.sort((rng.random(100_003) ** 4 * universe).astype(np.int64))
    targets = rng.choice(values[777:], n_targets) + rng.integers(0, 2, n_targets)
    sequence = elias_fano.EliasFano(elias_fano.encode(values))
    assert sequence[np.arange(len(values))].tolist() == values.tolist()
    assert (
        sequence.successor(targets).tolist()
        == np.searchsorted(values, targets).tolist()
    )


def test_builds_full_shard_with_bounded_memory():
    rng = np.random.default_rng(0)
    ngrams = (50_000 ** rng.random((1 << 20, 4))).astype(np.int64)
    shared = np.array([[1, 2, 10**9], [700, 60_000, 10**9], [60_000, 1, 10**9]])
    unigrams = Unigrams(
        np.array([0, 1, 100]), np.array([0, 10**9, 10**6]), 10**11, 60_000, 3
    )
    smoothing = Smoothing(unigrams, 8.0, 0.7)
    tracemalloc.start()
    try:
        shard = smoothing.build(ngrams, shared)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 2 * ngrams.nbytes

    queries = np.concatenate([ngrams[:, :3], shared])
    scores = smoothing.score(trie.open_levels(shard), queries)
    for word in (1, 2, 30, 700, 9000, 60_000):
        branch = smoothing.build(
            ngrams[ngrams[:, 0] == word], shared[shared[:, 0] == word]
        )
        mask = queries[:, 0] == word
        assert (
            scores[mask].tolist()
            == smoothing.score(trie.open_levels(branch), queries[mask]).tolist()
        )


class ReferenceNgramModel:
    """Reference model that applies the smoothing formula directly, without quantisation."""

    def __init__(self, texts):
        self.counts = Counter()
        for text in texts:
            tokens = [END_TOKEN, *self.tokens(text)]
            ends = range(2, len(tokens) + 1)
            self.counts.update(
                tuple(tokens[end - n : end])
                for end in ends
                for n in (1, 2, 3)
                if n <= end
            )
        self.words = [ngram[0] for ngram in self.counts if len(ngram) == 1]
        self.total = sum(self.counts[word,] for word in self.words)

    @staticmethod
    def tokens(text):
        return [*split_words(text, lower=True), END_TOKEN]

    def probability(self, context: tuple, word: str) -> float:
        if not context:
            return (self.counts[word,] + 0.1) / (
                self.total + 0.1 * (len(self.words) + 1)
            )
        expected = self.total * math.prod(
            self.counts[token,] / self.total for token in context
        )
        prior = 8 * max(expected, 1) ** 0.7
        backoff_prob = self.probability(context[1:], word)
        return (self.counts[*context, word] + prior * backoff_prob) / (
            self.counts[context] + prior
        )

    def score(self, text, order: int) -> float:
        tokens = [END_TOKEN, *self.tokens(text)]
        contexts = (
            tuple(tokens[max(i - order + 1, 0) : i]) for i in range(1, len(tokens))
        )
        return sum(map(math.log10, map(self.probability, contexts, tokens[1:])))


def test_smoothed_probabilities_sum_to_one():
    model = ReferenceNgramModel(["a b a b c", "b a", "", "a"])
    for context in [
        (),
        (END_TOKEN,),
        ("a",),
        (END_TOKEN, "a"),
        ("a", "b"),
        ("c", "c"),
        ("new", "a"),
    ]:
        assert sum(
            model.probability(context, w) for w in [*model.words, "new"]
        ) == pytest.approx(1)


def test_log_quantisation_error_is_below_one_tenth():
    log_values = np.linspace(-14, 3.4, 5000)
    assert np.abs(CODEBOOK[quantise(10**log_values)] / UNITS - log_values).max() < 0.1


def test_scores_match_reference_regardless_of_sharding(spark, tmp_path):
    skewed_text = " ".join(f"{word} of the" for word in prose(9, 4000).split())
    train_rows = with_edge_case_rows([skewed_text, "la " * 3000, *map(prose, range(8))])
    reversed_text = " ".join(prose(3).split()[::-1])
    rows = [
        *train_rows,
        (100, prose(100)),
        (101, reversed_text),
        (102, "new of the new la la"),
    ]
    reference = ReferenceNgramModel(text for _, text in train_rows)
    docs_df = make_documents_df(spark, rows)

    unsharded_model = train(
        make_documents_df(spark, train_rows), str(tmp_path / "whole")
    )
    sharded_settings = Settings(shard_tokens=6000, common_words=50)
    train(
        make_documents_df(spark, train_rows), str(tmp_path / "split"), sharded_settings
    )
    sharded_model = NgramModel(spark, str(tmp_path / "split"))
    assert sharded_model.sharding.shards > 5 and len(sharded_model.sharding.hot) == 2

    actual = sorted(
        unsharded_model.score(docs_df).collect(),
        key=lambda row: (repr(row.doc_id), row.n_tokens),
    )
    assert Counter(actual) == Counter(sharded_model.score(docs_df).collect())
    rows.sort(key=lambda row: (repr(row[0]), len(reference.tokens(row[1]))))
    for row, (doc_id, text) in zip(actual, rows, strict=True):
        tokens = reference.tokens(text)
        assert row[:3] == (
            doc_id,
            len(tokens),
            sum(reference.counts[token,] > 0 for token in tokens),
        )
        assert row.unigram_score == pytest.approx(reference.score(text, 1))
        assert row.score == pytest.approx(
            reference.score(text, 3), abs=0.05 + 0.02 * len(tokens)
        )
    scores = {row.doc_id: row.score for row in actual}
    assert scores[5] > scores[101] + 100


def test_empty_input(spark, tmp_path):
    model = train(make_documents_df(spark, []), str(tmp_path / "model"))
    assert model.score(make_documents_df(spark, [(1, "a b")])).collect() == [
        (1, 3, 0, 0.0, 0.0)
    ]
    assert model.score(make_documents_df(spark, [])).collect() == []
