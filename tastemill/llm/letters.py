"""Convert texts to code point arrays and normalise case, punctuation and symbols."""

import sys
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastemill.llm.batches import flat_bytes
from tastemill.vectors.arrays import lengths_to_offsets

SPACE = ord(" ")


@cache
def folding_table() -> np.ndarray:
    """Map each code point to its lowercase form if a letter, mark or number, else to a space."""
    folded = (
        (
            ord(character.lower()[0])
            if unicodedata.category(character)[0] in "LMN"
            else SPACE
        )
        for character in map(chr, range(sys.maxunicode + 1))
    )
    return np.fromiter(folded, np.uint32)


def character_offsets(texts: pa.Array) -> np.ndarray:
    """Return each text's code point offset in the concatenated texts, then the total length."""
    return lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and offsets of ``texts``, which must be valid UTF-8."""
    utf8_bytes, _ = flat_bytes(texts)
    chars = np.frombuffer(str(utf8_bytes.data, "utf-8").encode("utf-32-le"), "<u4")
    return chars, character_offsets(texts)
