"""Tests for trigram queries, spans and redaction. All credentials in this file are fake."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemill.llm import trigrams
from tastemill.llm.trigrams import Query, regex_to_query

HEX_TOKEN = "0123456789abcdef" * 2
AWS_ACCESS_KEY = "AKIA" + "X7" * 8
SAMPLES = [
    f'😀 é TOKEN = "{HEX_TOKEN}" and {AWS_ACCESS_KEY}',
    "token: token: abcdefg, Api_Key:'12345' apikey=123456",
    f"{AWS_ACCESS_KEY[:-1]} {HEX_TOKEN[:23]} {HEX_TOKEN[:24]}",
    "toKenK=abcdefgh toKen=abcdefgh",
    "-----BEGIN RSA PRIVATE KEY-----\nQUJD\n-----END RSA PRIVATE KEY-----",
    f"ghp_{'Z' * 36} xoxb-{'9' * 12} sk_live_{'Z' * 16} AIza{'Z' * 35}",
    f"Authorization: Bearer eyJ{'Z' * 9}.eyJ{'Z' * 9}.{'Z' * 9} ftp://me:madeup@host.example",
]


def matches_query(query: Query, text: str) -> bool:
    normalized = re.sub(r"[^\x00-\x7f]", "?", text).lower()
    term_matches = (
        matches_query(term, text) if isinstance(term, Query) else term in normalized
        for term in query.terms
    )
    return any(term_matches) if query.any_of else all(term_matches)


@pytest.mark.parametrize(
    "pattern",
    ["ab(cd|e)?fg+h", "(abc|d)ef{2}[xy]z", "(?:abc){2,}é.def", "a[^b]c(def)*"],
)
@given(data=st.data())
@settings(deadline=None, max_examples=25)
def test_trigram_query_has_no_false_negatives(pattern, data):
    assert matches_query(
        regex_to_query(pattern), data.draw(st.from_regex(re.compile(pattern, re.ASCII)))
    )
