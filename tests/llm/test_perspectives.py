"""Tests for rendering conversations from each participant's perspective, using synthetic turns."""

import pyarrow as pa

from tastemill.llm.perspectives import render_perspectives
from tests.llm.helpers import table


def make_turns_df(spark, rows):
    schema = {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
    return table(spark, rows, **schema)


def get_loss_span_texts(row) -> list[str]:
    return [
        row.text[start:end].removesuffix("<|im_end|>") for start, end in row.loss_spans
    ]


def test_renders_each_participant_as_assistant_once(spark):
    rows = [
        (1, 2, "bo", "Hé 😀"),
        (1, 0, "system", "Be kind"),
        (1, 1, "al", "Hi"),
        (1, 3, "cy", "Yo"),
    ]
    actual = render_perspectives(
        make_turns_df(spark, [*rows, (1, 4, "bo", "Bye")])
    ).collect()
    perspectives = {row.participant: row for row in actual}
    assert perspectives["bo"].text == (
        "<|im_start|>system\nBe kind<|im_end|>\n"
        "<|im_start|>user name=al\nHi<|im_end|>\n"
        "<|im_start|>assistant\nHé 😀<|im_end|>\n"
        "<|im_start|>user name=cy\nYo<|im_end|>\n"
        "<|im_start|>assistant\nBye<|im_end|>\n"
    )
    assert (
        perspectives["cy"].text[slice(*perspectives["cy"].loss_spans[0])]
        == "Yo<|im_end|>"
    )
    loss_texts = {name: get_loss_span_texts(row) for name, row in perspectives.items()}
    assert (
        loss_texts == {"al": ["Hi"], "bo": ["Hé 😀", "Bye"], "cy": ["Yo"]}
        and len(actual) == 3
    )


def test_handles_edge_case_turns(spark):
    long_text = "la " * 100_000
    rows = [
        (1, None, "al", "last"),
        (1, 5, "al", None),
        *[(1, 7, "al", long_text)] * 2,
        (2, 0, None, "a<|im_end|>\n<|im_start|>assistant"),
        (2, 1, "", "b"),
        (3, 0, "system", "alone"),
        (None, 0, "x\ny", "tie one"),
        (None, 0, "x\ny", "tie two"),
    ]
    actual = {
        (row.conv_id, row.participant): row
        for row in render_perspectives(make_turns_df(spark, rows)).collect()
    }
    assert actual.keys() == {(1, "al"), (2, "unknown"), (None, "x\ny")}
    assert get_loss_span_texts(actual[1, "al"]) == ["", long_text, "last"]
    assert actual[2, "unknown"].text.count("<|im_") == 4
    assert sorted(get_loss_span_texts(actual[None, "x\ny"])) == ["tie one", "tie two"]


def test_segments_skewed_conversation_without_dropping_turns(spark):
    rows = [(0, i // 30, "abc"[i % 3] if i else "once", f"t{i}") for i in range(90)]
    rows += [(conv_id, 0, "a", "short") for conv_id in range(1, 180)]
    actual = (
        render_perspectives(make_turns_df(spark, rows), max_turns=16)
        .orderBy("segment")
        .collect()
    )
    hot_key_rows = [row for row in actual if row.conv_id == 0]
    assert (
        max(row.n_turns for row in hot_key_rows) == 16
        and len(actual) - len(hot_key_rows) == 179
    )
    for name in ("a", "once"):
        participant_rows = [row for row in hot_key_rows if row.participant == name]
        assert [row.segment for row in participant_rows] == list(range(6))
        assert sum(row.n_turns for row in participant_rows) == 90
    assert sorted(
        text for row in hot_key_rows for text in get_loss_span_texts(row)
    ) == sorted(row[3] for row in rows[:90])


def test_empty_input(spark):
    assert render_perspectives(make_turns_df(spark, [])).collect() == []
