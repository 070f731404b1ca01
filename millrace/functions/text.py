"""Regex matching, text normalization and tokenization."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.columns import ColumnOrName, as_column

WORD_PATTERN = r"[\p{L}\p{N}_']+"
ASCII_WORD_PATTERN = r"[A-Za-z$-]+"
SENTENCE_TOKEN_PATTERN = r"[a-z]+|[?.!,¿]"
START_TOKEN, END_TOKEN = "<start>", "<end>"

# Multiline regex flags that make `^`, `$` and `.` treat only LF as a line terminator.
MULTILINE_FLAGS = "(?dm)"


def matches(text: ColumnOrName, pattern: str, group: int = 0) -> Column:
    """Extract all matches of `pattern` in `text`, or the given capture group of each."""
    return F.regexp_extract_all(text, F.lit(pattern), group)


def first_match(text: ColumnOrName, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first match. Unlike `regexp_extract`, return null if there is no match."""
    return F.when(
        as_column(text).rlike(pattern), F.regexp_extract(text, pattern, group)
    )


def split_literal(text: ColumnOrName, delimiter: str) -> Column:
    """Split `text` on a literal delimiter rather than a regex."""
    return F.split(
        text, "".join(char if char.isalnum() else "\\" + char for char in delimiter)
    )


def count_lines(text: ColumnOrName, pattern: str) -> Column:
    """Count the lines that start with a match of `pattern`."""
    return F.regexp_count(text, F.lit(f"{MULTILINE_FLAGS}^(?:{pattern})"))


def strip_whitespace(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.regexp_replace(text, r"(?U)\A\s++|(?<!\s)\s++\z", "")


def dotted_prefixes(name: ColumnOrName) -> Column:
    """Return the non-empty prefixes of a dotted name, such as `[a, a.b, a.b.c]` for `a.b.c`."""
    parts = split_literal(name, ".")
    return F.array_remove(
        F.transform(parts, lambda _, i: F.array_join(F.slice(parts, 1, i + 1), ".")), ""
    )


def strip_accents(text: ColumnOrName) -> Column:
    """Replace accented letters with their base letters and drop non-spacing marks."""
    text = as_column(text)
    stripped = F.regexp_replace(
        F.translate(text, *_build_accent_table()), r"\p{Mn}", ""
    )
    return F.when(F.octet_length(text) == F.length(text), text).otherwise(stripped)


def words(text: ColumnOrName) -> Column:
    """Extract words made of letters, numbers, underscores and apostrophes, preserving case."""
    return matches(text, WORD_PATTERN)


def extract_ascii_words(text: ColumnOrName) -> Column:
    """Extract and lowercase words made of ASCII letters, `$` and `-`."""
    return F.transform(matches(text, ASCII_WORD_PATTERN), lambda word: F.lower(word))


def tokenize_sentence(text: ColumnOrName) -> Column:
    """Tokenize `text` into unaccented lowercase words and punctuation, adding start and end tokens."""
    tokens = matches(strip_accents(F.lower(text)), SENTENCE_TOKEN_PATTERN)
    return F.concat(F.lit([START_TOKEN]), tokens, F.lit([END_TOKEN]))


@cache
def _build_accent_table() -> tuple[str, str]:
    """Build the `translate` source and target strings for characters that decompose into one base plus marks."""
    base_by_char = {}
    for char in map(chr, range(0x80, 0x3100)):
        base = "".join(
            part
            for part in unicodedata.normalize("NFD", char)
            if unicodedata.category(part) != "Mn"
        )
        if len(base) == 1 and base != char:
            base_by_char[char] = base
    return "".join(base_by_char), "".join(base_by_char.values())
