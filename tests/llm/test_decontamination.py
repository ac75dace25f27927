"""Tests for q-gram filtering and alignment. The benchmark and its edited copies are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from tastemill.llm import qgrams
from tastemill.llm.decontamination import (
    flag_contamination,
    drop_contaminated,
    find_matches,
)
from tastemill.llm.qgrams import PassageIndex, MatchTolerance, summarise
from tastemill.vectors.arrays import lengths_to_offsets
from tests.llm.helpers import (
    make_documents_df,
    sort_rows,
    prose,
    table,
    with_edge_case_rows,
)

BENCHMARK_ITEMS = [
    (10, prose(1000, 40)),
    (11, prose(1001, 60)),
    (12, "Which river runs through Zoëville?"),
]


def make_benchmark_df(spark, rows):
    return table(spark, rows, item_id=pa.int64(), text=pa.string())


def substring_edit_distance(pattern: list[int], text: list[int]) -> int:
    """Return the minimum edit distance from ``pattern`` to any substring of ``text`` by full DP."""
    costs = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        prev, costs = costs, [i]
        for j, text_char in enumerate(text):
            costs.append(
                min(
                    prev[j] + (pattern_char != text_char),
                    prev[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return min(costs)


def apply_random_edits(
    rng: np.random.Generator, chars: list[int], n_edits: int
) -> list[int]:
    for _ in range(n_edits):
        pos = int(rng.integers(len(chars)))
        edit_op = int(rng.integers(3))
        chars = (
            chars[:pos]
            + [int(rng.integers(4))] * (edit_op > 0)
            + chars[pos + (edit_op < 2) :]
        )
    return chars


@pytest.mark.parametrize("seed", range(6))
def test_qgram_search_matches_full_alignment(seed, monkeypatch):
    monkeypatch.setattr(qgrams, "_HITS_AT_ONCE", 50)
    rng = np.random.default_rng(seed)
    tolerance = MatchTolerance(passage=24, edits=3, q=4, stride=5)
    items = [rng.integers(4, size=n).tolist() for n in (24, 37, 5, 17, 0, 30)] + [
        [1] * 26
    ]
    texts = [
        apply_random_edits(rng, items[i], rng.integers(6)) for i in (0, 1, 3, 5, 6) * 4
    ]
    texts = [
        rng.integers(4, size=rng.integers(3) * 9).tolist() + text for text in texts
    ]
    texts += [items[0][:12], [], items[0][12:]]

    expected = []
    for doc_index, text in enumerate(texts):
        for item_index, chars in enumerate(items):
            last_start = max(len(chars) - 24, 0)
            edits = min(
                substring_edit_distance(chars[i : i + 24], text)
                for i in [*range(0, last_start, 5), last_start]
            )
            if edits <= (min(len(chars), 24) - 12) // 4:
                expected.append([doc_index, item_index, edits])

    def flatten_with_offsets(arrays):
        return np.array(sum(arrays, []), np.uint32), lengths_to_offsets(
            [len(array) for array in arrays]
        )

    actual = summarise(
        PassageIndex(*flatten_with_offsets(items), tolerance).search(
            *flatten_with_offsets(texts)
        )
    )
    assert actual[:, :3].tolist() == expected and len(expected) > 8


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    first, second, third = (text for _, text in BENCHMARK_ITEMS)
    misspelt = "".join("q" if i % 20 == 0 else char for i, char in enumerate(first))
    contaminated = [
        f"😀  {first} {prose(0)}",
        prose(1) + " " + first.upper().replace(" ", " ,\n"),
        prose(2, 20_000) + " " + misspelt,
        f"{prose(3)} {second[100:190]} {third}",
    ]
    return with_edge_case_rows(
        [*contaminated, f"{prose(4)} {first[:40]}", " ".join(first.split()[::-1])]
    )


def test_flags_copies_despite_case_punctuation_and_typos(spark, corpus):
    benchmark_df = make_benchmark_df(
        spark,
        [*BENCHMARK_ITEMS, BENCHMARK_ITEMS[0], (13, None), (None, "One"), (14, "")],
    )
    actual = flag_contamination(
        make_documents_df(spark, corpus), benchmark_df
    ).collect()
    flagged = [
        (row.doc_id, [m.item_id for m in row.matches])
        for row in actual
        if row.contaminated
    ]
    assert len(actual) == len(corpus)
    assert sorted(flagged) == [
        (0, [10]),
        (0, [10]),
        (1, [10]),
        (2, [10]),
        (3, [11, 12]),
    ]
    (match,) = next(row.matches for row in actual if row.doc_id == 0)
    assert (
        corpus[0][1][match.start : match.end] + "." == BENCHMARK_ITEMS[0][1]
        and match.edits == 0
    )


def test_matches_full_copy_with_any_single_word_edit(spark):
    # The benchmark items and their edited copies are synthetic.
    items = [
        (n, " ".join(prose(n, n).replace(".", "").split()))
        for n in (11, 14, 17, 20, 40)
    ]
    copies = [
        (item_id, " ".join([*words[:i], *replacement, *words[i + 1 :]]))
        for item_id, words in ((item_id, text.split()) for item_id, text in items)
        for i in range(len(words))
        for replacement in (["q" * 12], ["q" * 300], [], ["q" * 12, words[i]])
    ]
    copies += [
        (item_id, f"{prose(1, 9)} {text} {prose(2, 9)}") for item_id, text in copies
    ]
    fragments = [part for _, text in items[:2] for part in (text[:35], "", text[35:70])]
    rows = enumerate([*(text for _, text in copies), *fragments])
    matches_df = find_matches(
        make_documents_df(spark, rows), make_benchmark_df(spark, items)
    )
    expected = [(doc_id, item_id) for doc_id, (item_id, _) in enumerate(copies)]
    assert (
        sorted(map(tuple, matches_df.select("doc_id", "item_id").collect())) == expected
    )


def test_match_span_covers_full_copy_with_replaced_word(spark):
    # The question and its edited copy are synthetic.
    question = "Which of the seven rivers that cross the northernmost province of Zoëville is longest"
    edited_copy = question.replace("northernmost", "wide")
    docs_df = make_documents_df(spark, [(1, f"😀 Quiz: {edited_copy}? Guess.")])
    flagged_df = flag_contamination(docs_df, make_benchmark_df(spark, [(7, question)]))
    assert flagged_df.first().matches == [(7, 12, 8, 8 + len(edited_copy))]


def test_matches_are_independent_of_benchmark_block_size(spark, corpus):
    docs_df = make_documents_df(spark, corpus)
    benchmark_df = make_benchmark_df(spark, BENCHMARK_ITEMS)
    single_block, multi_block = (
        find_matches(docs_df, benchmark_df, block_chars=n).collect()
        for n in (10_000, 100)
    )
    assert sort_rows(single_block) == sort_rows(multi_block)


def test_drops_only_contaminated_rows_with_duplicate_ids(spark, corpus):
    docs_df = make_documents_df(spark, corpus)
    clean_df = drop_contaminated(docs_df, make_benchmark_df(spark, BENCHMARK_ITEMS))
    expected = [row for row in corpus if row not in corpus[:4]]
    assert clean_df.columns == docs_df.columns
    assert sort_rows(clean_df.select("doc_id", "text").collect()) == sort_rows(expected)


def test_empty_input(spark):
    assert (
        flag_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    for items in ([], [(1, None)]):
        flagged_df = flag_contamination(
            make_documents_df(spark, [(1, "a"), (2, None)]),
            make_benchmark_df(spark, items),
        )
        assert sorted(flagged_df.collect()) == [(1, False, []), (2, False, [])]
