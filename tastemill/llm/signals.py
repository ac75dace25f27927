"""Counts that tell prose from junk, computed from whole texts by built-in functions only."""

from functools import reduce
from string import ascii_lowercase, whitespace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.llm.corpus import WHITESPACE, words
from tastemill.llm.expressions import let, safe_divide

# A power of two, as the hash of a window is built from those of its halves.
REPEAT_WINDOW = 8
SYMBOLS = "#*$%&|<>"
SENTENCE_ENDS = ".?。？।؟"

# Listed one by one, since Java tests a list of characters by a table and ranges one at a time.
_COMMON_CHARS = ascii_lowercase + whitespace

# Where a word stops being plain, and the rest of it: a capital that follows a letter,
# or anything but letters, digits and the punctuation of prose.
_ODD_WORD_TAIL = (
    rf"""[^{_COMMON_CHARS}](?<=\p{{L}}\p{{Lu}}|[^\p{{L}}\p{{M}}\p{{N}}.,;:?!'"()’“”-])"""
    f"[^{WHITESPACE}]*"
)


def _count_chars(text: Column, characters: str) -> Column:
    """How often any of these ASCII characters occurs; byte searches cost less than a pattern."""
    rest = reduce(lambda left, each: F.replace(left, F.lit(each)), characters, text)
    return F.octet_length(text) - F.octet_length(rest)


def _count_repeated_words(tokens: Column) -> Column:
    """The words inside windows of ``REPEAT_WINDOW`` words that occur twice or more."""

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(window: Column, at: Column) -> Column:
            before = F.get(ordered, at - 1)
            after = F.get(ordered, at + 1)
            return (window["hash"] == before["hash"]) | (
                window["hash"] == after["hash"]
            )

        return F.sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        newly = F.transform(
            starts,
            lambda start, at: F.least(
                start - F.get(starts, at - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(newly, F.lit(0), lambda total, more: total + more)

    def count(hashes: Column) -> Column:
        placed = F.transform(
            hashes, lambda own, at: F.struct(own.alias("hash"), at.alias("start"))
        )
        repeats = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(repeats, let(let(F.sort_array(placed), repeated_starts), covered))

    def doubled(hashes: Column, width: int) -> Column:
        halves = (
            F.slice(hashes, start, F.size(hashes) - width) for start in (1, width + 1)
        )
        return F.zip_with(*halves, lambda left, right: F.xxhash64(left, right))

    hashes = tokens
    for power in range(REPEAT_WINDOW.bit_length() - 1):
        hashes = let(hashes, lambda narrower: doubled(narrower, 1 << power))
    return F.coalesce(
        F.when(F.size(tokens) > REPEAT_WINDOW, let(hashes, count)), F.lit(0)
    )


def compute_text_stats(rows: DataFrame) -> DataFrame:
    """Replace the non-null ``text`` of ``rows`` by its counts; an empty text counts 0 throughout.

    ``word_chars`` are the code points in words, ``n_lines`` the lines that hold a word, and
    ``n_dup_lines`` those of them that equal an earlier one.
    """
    text, tokens, lines, rest = map(F.col, ("text", "_words", "_lines", "_rest"))
    split = rows.withColumns(
        {
            "_words": F.transform(words(text), lambda word: F.xxhash64(word)),
            "_lines": F.filter(
                F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE}]")
            ),
            # One pass leaves the few characters that the other patterns can match at all.
            "_rest": F.regexp_replace(text, f"[{_COMMON_CHARS}]+", ""),
        }
    )
    counts = {
        "n_words": F.size(tokens),
        "word_chars": F.length(text) - _count_chars(text, whitespace),
        "n_symbols": _count_chars(rest, SYMBOLS),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(tokens),
        "n_lines": F.size(lines),
        "n_distinct_words": F.size(F.array_distinct(tokens)),
        "n_capitals": F.regexp_count(rest, F.lit(r"\p{Lu}")),
        "n_marks": F.regexp_count(rest, F.lit(r"[^\p{L}\p{M}\p{N}]")),
        "n_odd_words": F.regexp_count(text, F.lit(_ODD_WORD_TAIL)),
        "n_exclamations": _count_chars(rest, "!"),
        "n_sentences": F.regexp_count(rest, F.lit(f"[{SENTENCE_ENDS}]")),
    }
    kept = [name for name in rows.columns if name != "text"]
    return split.select(
        *kept, *(count.cast("long").alias(name) for name, count in counts.items())
    )


def rate_columns() -> dict[str, Column]:
    """Measures over the columns of :func:`measure` that hardly depend on a text's length."""
    return {
        "word_length": safe_divide("word_chars", "n_words"),
        "symbols_per_word": safe_divide("n_symbols", "n_words"),
        "duplicate_lines": safe_divide("n_dup_lines", "n_lines"),
        "repeated_words": safe_divide("n_repeat_words", "n_words"),
        # Herdan's C: the vocabulary of prose grows as a power of its length.
        "vocabulary_growth": safe_divide(
            F.log1p("n_distinct_words"), F.log1p("n_words")
        ),
        "plain_words": 1 - safe_divide("n_odd_words", "n_words"),
        "alphanumerics": 1 - safe_divide("n_marks", "word_chars"),
        "capitals": safe_divide("n_capitals", "word_chars"),
        "exclamations_per_word": safe_divide("n_exclamations", "n_words"),
        "sentences_per_word": safe_divide("n_sentences", "n_words"),
    }
