import random

import pytest

from tastemill import schemas
from tastemill.operators.parsing import (
    ITEM_LINE_FORMAT,
    RATING_LINE_FORMAT,
    TAG_LINE_FORMAT,
    repair_comma_names,
)
from tests import brute_force, odd_tables
from tests.compare import assert_rows_equal, with_settings

# Synthetic field values covering edge cases of the line format, including malformed input.
FIELD_VALUES = [
    *(
        "7",
        "7",
        "7",
        "+7",
        "-0",
        "007",
        "12",
        "",
        "",
        " ",
        " 7",
        "7 ",
        "7.5",
        "1e3",
        "1e",
        "--1",
    ),
    *("NaN", "-Infinity", "5f", "\t8\x00", " 8", "٧", '"7"', "a b", " ", "\x85"),
    *(str(2**31), str(-(2**31)), str(2**63 - 1), str(2**63), "0" * 40 + "1", "9" * 400),
]


def make_lines_df(spark, lines):
    return spark.createDataFrame(list(enumerate(lines)), schemas.LINES)


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "kind, kinds",
    [
        (ITEM_LINE_FORMAT, "ittttt"),
        (RATING_LINE_FORMAT, "iirs"),
        (TAG_LINE_FORMAT, "it"),
    ],
)
def test_random_lines_are_split_between_accepted_and_rejected(spark, kind, kinds, ansi):
    rng = random.Random(len(kinds))
    lines = [
        ",".join(rng.choices(FIELD_VALUES, k=rng.randint(0, 8))) for _ in range(6000)
    ]
    lines += [line for _, line in odd_tables.RATING_LINES + odd_tables.ITEM_LINES]
    outcomes = [
        (i, line, brute_force.parse_line(line, kinds)) for i, line in enumerate(lines)
    ]

    with with_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        inspected_df = kind.inspect(make_lines_df(spark, lines))
        accepted = [
            (i, *parsed) for i, _, parsed in outcomes if isinstance(parsed, tuple)
        ]
        rejected = [
            (kind.file, *outcome) for outcome in outcomes if isinstance(outcome[2], str)
        ]
        assert accepted and rejected
        assert_rows_equal(kind.accepted(inspected_df), accepted)
        assert_rows_equal(kind.rejected(inspected_df), rejected)


def test_trailing_empty_fields_are_ignored(spark):
    parsed_df = TAG_LINE_FORMAT.parse(
        make_lines_df(spark, ["7,", "7, ", "7,,x", "7,,,"])
    )
    assert_rows_equal(parsed_df, [(1, 7, ""), (2, 7, "")])


def test_comma_in_name_shifts_columns_unless_repaired(spark):
    lines_df = make_lines_df(
        spark, ['1,"Yes, ""Sir""",TV,12,8.1,900', "2,A, B,TV,12,8.1,N/A"]
    )
    assert_rows_equal(
        ITEM_LINE_FORMAT.parse(lines_df),
        [
            (0, 1, '"Yes', '""Sir"""', "TV", "12", "8.1"),
            (1, 2, "A", "B", "TV", "12", "8.1"),
        ],
    )
    assert_rows_equal(
        repair_comma_names(lines_df),
        [
            (0, 1, 'Yes, "Sir"', "TV", "12", "8.1", "900", True),
            (1, 2, "A", "B", "TV", "12", "8.1", False),
        ],
    )
