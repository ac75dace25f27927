"""Small synthetic tables covering the edge cases that the jobs must handle.

The data is skewed: one item has a third of the ratings, one user has rated every item, one tag is
on most items, and a third of the item vectors are identical. Some IDs are negative or exceed 32 bits.
"""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tastemill import schemas

_rng = random.Random(7)

VECTOR_DIM = 8
USERS = [-5, 0, *range(100, 760, 10), 2**33 + 1, 2**62]
ITEMS = [-3, 0, *range(7, 399, 7), 2**33 + 7, 2**61]
HOT_ITEM, HOT_USER = 14, 100
MID_2023 = 1_688_169_600

_RATING_VALUES = [
    *map(float, range(1, 11)),
    8.0,
    9.0,
    7.5,
    0.0,
    11.0,
    -1.0,
    -1.0,
    -1.0,
    None,
]
_EDGE_CASE_TIMESTAMPS = [None, None, 0, -1, -86_401, 2**31 - 1, -(2**31)]


def _make_rating(user: int, item: int) -> tuple:
    ts = MID_2023 + _rng.randint(-400, 190) * 86_400 + _rng.randint(0, 2)
    ts = _rng.choice(_EDGE_CASE_TIMESTAMPS) if _rng.random() < 0.08 else ts
    return user, item, _rng.choice(_RATING_VALUES), ts


RATINGS = [
    *(
        _make_rating(_rng.choice(USERS[:-3]), _rng.choice(ITEMS[:-6] + ITEMS[-2:]))
        for _ in range(520)
    ),
    *(_make_rating(_rng.choice(USERS[:-3]), HOT_ITEM) for _ in range(310)),
    *(_make_rating(HOT_USER, item) for item in ITEMS[:-4] + ITEMS[-2:]),
    *((110, item, 10.0, MID_2023 + 5) for item in ITEMS[:12]),
    *((120, item, 9.0, -30) for item in ITEMS[20:31]),
    *[(USERS[-1], ITEMS[-6], -1.0, MID_2023)] * 2,
    (USERS[-2], ITEMS[-5], None, None),
    (USERS[-3], ITEMS[3], 4.0, MID_2023 - 1),
    (USERS[-3], ITEMS[3], 6.0, MID_2023 - 1),
]

GENRES = [
    (name,)
    for name in (
        "Drama",
        "Melodrama",
        "War",
        "Café Life",
        "Westernn",
        "UL",
        "100%",
        "A.B",
    )
]

_TAGS = [
    *(
        "Drama",
        "drama",
        "Melodrama",
        "Dwarves",
        "War",
        "CAFÉ LIFE",
        "Western",
        "100% fun",
        "AxB",
    ),
    *("a|b", "a_b", "Drama　", "ドラマ", "\U0001f600", "～", "x" * 300, "", None),
]
ITEM_TAGS = [
    *(
        (item, tag)
        for item in ITEMS[4:]
        for tag in _rng.choices(_TAGS, k=_rng.randint(1, 5))
    ),
    *((item, tag) for item in ITEMS[10:18] for tag in _rng.sample(_TAGS, 13)),
    *((item, "Action") for item in ITEMS[8:]),
    *((HOT_ITEM, f"label {i % 60}") for i in range(120)),
    (ITEMS[2], None),
    (999, "Drama"),
]

_NUMERIC_FIELD_VALUES = [
    "12",
    "7.20",
    "007",
    "Unknown",
    "N/A",
    "1.2k",
    "",
    " 3",
    "9" * 19,
    "1.",
    "١٢",
    None,
]
_NAMES = ["Plain", 'With "quotes"', "ひらがな", "\U0001f600", "", None]
CATALOGUE = [
    (
        item,
        _rng.choice(_NAMES),
        _rng.choice(["TV", "tv", None]),
        *_rng.choices(_NUMERIC_FIELD_VALUES, k=3),
    )
    for item in [*ITEMS[:20], *ITEMS[23:], *[ITEMS[5]] * 25, ITEMS[9], 5000]
]


def _make_vector(centroid: list[float] | None = None) -> list[float]:
    if centroid is None:
        return [_rng.gauss(0.2, 1) for _ in range(VECTOR_DIM)]
    return [value + _rng.gauss(0, 0.4) for value in centroid]


_COPIED, _SERIES = _make_vector(), _make_vector()
ITEM_VECTORS = [
    *((item, _COPIED) for item in ITEMS[5::3]),
    *((item, _make_vector(_SERIES)) for item in ITEMS[3:30:3]),
    *(
        (item, _make_vector())
        for item in [HOT_ITEM, *ITEMS[30::3], *ITEMS[4:-9:3], 5000]
    ),
    (ITEMS[0], [0.0] * VECTOR_DIM),
]
ITEM_VECTORS = list(dict(ITEM_VECTORS).items())
USER_VECTORS = [
    *((user, _make_vector()) for user in USERS[:40] + USERS[50:-1] + [4242]),
    *((user, [-value for value in _COPIED]) for user in USERS[40:43]),
    (USERS[43], [0.0] * VECTOR_DIM),
]

# Deliberately malformed lines, plus valid lines that only look malformed.
_EDGE_CASE_LINES = [
    "",
    ",",
    ",,,,,,",
    " ",
    "id,name,type,episodes,rating,members",
    "7;8;9",
    "x" * 5000,
]
_EDGE_CASE_ITEM_LINES = [
    *("7,A,TV,1,8.0", "7,A,TV,1,8.0,", "7,A,TV,1,8.0,,x", "7,,,,, ", " 7,A,TV,1,8.0,9"),
    *("+7, A\t,TV,1,8.0,9", "007, A,TV,1,8.0,9,,,", f"{2**63},A,TV,1,8.0,9"),
    *(
        "21,One, two,TV,1,8.0,9",
        '28,"One, ""two""",TV,1,8.0, 9 ',
        "35,One, two,TV,1,8.0,N/A",
    ),
    *(
        '42,",",TV,1,8.0,9',
        '49,",x,TV,1,8.0,9',
        "6000,New,TV,1,8.0,9",
        "٧,A,TV,1,8.0,9",
    ),
]
_EDGE_CASE_RATING_LINES = [
    *(
        "1,2,3",
        "1,2,3,",
        "1,2,3,,5",
        "1,2,,4",
        "1,2,NaN,4",
        "1,2,Infinity,4",
        "1,2,1e999,4",
    ),
    *(
        "1,2, 5 ,4",
        "1,2,5d,4",
        "1,2,0x1p3,4",
        "1,2,.5,4",
        "1,2,5.,4",
        "1,2,-1E+0,4",
        "1,2,.,4",
    ),
    *(
        "1,2,5,2147483647",
        "1,2,5,2147483648",
        "1,2,5,-2147483648",
        "1,2,5,4 ",
        "1,2,5,4.0",
    ),
    *(
        "+1,002,5,4,extra",
        "1, 2,5,4",
        '"1",2,5,4',
        f"{-(2**63)},2,5,4",
        f"1,{2**63},x,y",
    ),
]
_EDGE_CASE_TAG_LINES = [
    "7",
    "7,",
    "7, ",
    "7,,x",
    "7,a,b",
    '7,"a"',
    "+7,\tDrama ",
    "x,Drama",
    "777,Lost",
]


def _make_numbered_lines(
    rows: list[tuple], edge_case_lines: list[str]
) -> list[tuple[int, str]]:
    lines = [
        ",".join("" if field is None else str(field) for field in row) for row in rows
    ]
    lines += _EDGE_CASE_LINES + edge_case_lines
    _rng.shuffle(lines)
    return [(3 * i + 1, line) for i, line in enumerate(lines)]


ITEM_LINES = _make_numbered_lines(CATALOGUE[10:], _EDGE_CASE_ITEM_LINES)
TAG_LINES = _make_numbered_lines(ITEM_TAGS[12:], _EDGE_CASE_TAG_LINES)
RATING_LINES = _make_numbered_lines(
    [
        *RATINGS[::9],
        *((user, item, 2.0, ts) for user, item, _, ts in RATINGS[1::9]),
        *(
            _make_rating(_rng.choice([*USERS, 77]), _rng.choice([*ITEMS, 6000]))
            for _ in range(250)
        ),
    ],
    _EDGE_CASE_RATING_LINES,
)

TABLES = {
    "ratings": (schemas.RATINGS, RATINGS),
    "catalogue": (schemas.CATALOGUE, CATALOGUE),
    "item_tags": (schemas.ITEM_TAGS, ITEM_TAGS),
    "genres": (schemas.GENRES, GENRES),
    "item_lines": (schemas.LINES, ITEM_LINES),
    "rating_lines": (schemas.LINES, RATING_LINES),
    "tag_lines": (schemas.LINES, TAG_LINES),
    "user_vectors": (schemas.USER_VECTORS, USER_VECTORS),
    "item_vectors": (schemas.ITEM_VECTORS, ITEM_VECTORS),
}


def write_table(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file using the named table's schema."""
    schema = to_arrow_schema(TABLES[table_name][0])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write(folder: Path, **overrides: list[tuple]) -> str:
    """Write all tables, applying any per-table row overrides, and return the folder path."""
    for table_name, (_, rows) in TABLES.items():
        write_table(
            folder / f"{table_name}.parquet",
            table_name,
            overrides.get(table_name, rows),
        )
    return str(folder)
