"""Text cleaning of extracted values.

Extracted text is a list of text pieces (the text nodes of an element, in document order).
The cleaning rules are order-sensitive: strip every piece, drop the blank ones, and only then
remove literals one after another, so a piece may end up as ``''`` and still stay in the list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware strip: Python's str.strip() white space, i.e. Java's Unicode \s plus the
# information separators U+001C..U+001F. Removes tabs, U+00A0 and U+3000 at both ends only.
STRIP_PATTERN = r"(?U)\A[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z"

# The literal left by a double-escaped non-breaking space after entity decoding.
ENTITY = "&nbsp;"
SPACE, TAB, NEWLINE = " ", "\t", "\n"
# Removal lists of the extraction rules, in the order they are applied.
WS = (SPACE, TAB, NEWLINE)
ENT_WS = (ENTITY, SPACE, TAB, NEWLINE)
WS_ENT = (SPACE, TAB, NEWLINE, ENTITY)

# Separators of joined values: tokens inside a cell, and blocks of tokens.
SEP = " | "
SEP3 = " ||| "

# A plain decimal number: optional sign, digits with an optional fraction (no exponent,
# no grouping, no nan/inf).
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Strip Unicode white space at both ends of a string."""
    return F.regexp_replace(_col(c), STRIP_PATTERN, "")


def remove_literals(c: Column | str, literals: Sequence[str]) -> Column:
    """Remove each literal in turn (plain text, not a pattern)."""
    out = _col(c)
    for lit in literals:
        out = F.replace(out, F.lit(lit), F.lit(""))
    return out


def strip_tokens(tokens: Column | str) -> Column:
    """Strip every token and drop the blank ones."""
    return F.filter(F.transform(_col(tokens), strip), lambda t: t != F.lit(""))


def clean_tokens(tokens: Column | str, literals: Sequence[str] = ()) -> Column:
    """strip_tokens, then remove the literals from each remaining token, in order."""
    stripped = strip_tokens(tokens)
    if not literals:
        return stripped
    return F.transform(stripped, lambda t: remove_literals(t, literals))


def clean_field(c: Column | str, drop_spaces: bool = False) -> Column:
    """Scalar cleaning of a listing field: drop the entity literal, optionally spaces, strip."""
    out = F.replace(_col(c), F.lit(ENTITY), F.lit(""))
    if drop_spaces:
        out = F.replace(out, F.lit(SPACE), F.lit(""))
    return strip(out)


def join_tokens(tokens: Column | str, sep: str = SEP, prefix: str = "") -> Column:
    """Join tokens with a separator, with an optional prefix."""
    joined = F.array_join(_col(tokens), sep)
    return F.concat(F.lit(prefix), joined) if prefix else joined


def link_query(c: Column | str) -> Column:
    """Text after the first '?' (from the start if none) up to the next quote.

    Without a closing quote the last character is dropped, as a find() of -1 would.
    """
    s = _col(c)
    q = F.instr(s, "?")
    rest = F.when(q > 0, F.substring(s, q + 1, 1 << 30)).otherwise(s)
    quote = F.instr(rest, "'")
    return F.when(quote > 0, F.substring(rest, 1, quote - 1)).otherwise(
        F.substring(rest, 1, F.greatest(F.length(rest) - 1, F.lit(0)))
    )


def query_params(c: Column | str) -> Column:
    """Query-string keys and values of a link query as a map (first value of a key wins)."""
    pairs = F.filter(F.split(_col(c), "&"), lambda p: p != F.lit(""))
    entries = F.transform(
        pairs,
        lambda p: F.struct(
            F.substring_index(p, "=", 1).alias("key"),
            F.when(F.instr(p, "=") > 0, F.substring(p, F.instr(p, "=") + 1, 1 << 30)).alias("value"),
        ),
    )
    keys = F.array_distinct(F.transform(entries, lambda e: e["key"]))
    first = F.transform(keys, lambda k: F.filter(entries, lambda e: e["key"] == k)[0])
    return F.map_from_entries(first)


def digit_runs(c: Column | str) -> Column:
    """Every run of decimal digits, in order."""
    return F.regexp_extract_all(_col(c), F.lit(r"(\d+)"), 1)


def is_plain_decimal(c: Column | str) -> Column:
    return _col(c).rlike(PLAIN_DECIMAL)


def plain_double(c: Column | str) -> Column:
    """The value as a double when it is a plain decimal number, else null."""
    s = _col(c)
    return F.when(s.rlike(PLAIN_DECIMAL), s.try_cast("double"))


def format_one_decimal(c: Column | str) -> Column:
    """A double printed with one decimal, rounded half to even from its exact binary value."""
    return F.call_function("format_number", _col(c), F.lit("0.0"))


def sep_split(c: Column | str, delimiter: str) -> Column:
    """Split on a literal delimiter (quoted, not a pattern); keeps empty fields."""
    return F.split(_col(c), r"\Q" + delimiter + r"\E", -1)


def append_element(arr: Column | str, element: Column) -> Column:
    """A copy of the array with one more element at the end."""
    return F.array_append(_col(arr), element)
