"""Tokenization and key normalization for headlines, phrases and trading desks' asset names."""

import string
from collections.abc import Iterable
from itertools import groupby
from os.path import commonprefix

from pyspark.sql import Column
from pyspark.sql import functions as F

# Listed explicitly because the JVM matches enumerated characters several times faster than ranges.
_LETTERS_AND_DIGITS = string.ascii_lowercase + string.digits
_TOKEN_CHARACTER = f"[{_LETTERS_AND_DIGITS}/]"
_SEPARATOR_CHARACTER = f"[^{_LETTERS_AND_DIGITS}/]"


def tokenize_headline(text: Column | str) -> Column:
    """Split lowercased text into tokens of a-z, 0-9 and /, so that 'EUR/USD' is one token."""
    return F.regexp_extract_all(F.lower(text), F.lit(f"{_TOKEN_CHARACTER}+"), 0)


def match_longest_phrases(text: Column | str, phrases: Iterable[str]) -> Column:
    """Return the longest matching phrase, if any, starting at each token of the text.

    Each phrase must be its ``tokenize_headline`` tokens joined by spaces. All matches are found in a single pass.
    """
    pattern = f"{_SEPARATOR_CHARACTER}(?=({_build_phrase_pattern(sorted(set(phrases), reverse=True))}))"
    raw_matches = F.regexp_extract_all(padded(F.lower(text)), F.lit(pattern), 1)
    return F.transform(
        raw_matches,
        lambda match: F.regexp_replace(match, f"{_SEPARATOR_CHARACTER}+", " "),
    )


def normalize_key(text: Column | str) -> Column:
    """Lowercase the text and keep only a-z and 0-9, so that 'EUR/USD' matches 'EUR_USD'."""
    return F.regexp_replace(F.lower(text), f"[^{_LETTERS_AND_DIGITS}]+", "")


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or only spaces."""
    return F.coalesce(F.trim(text) == "", F.lit(True))


def padded(text: Column | str) -> Column:
    """Pad the text with a space on each side, so the first and last words need no special boundary handling."""
    return F.concat(F.lit(" "), text, F.lit(" "))


def _build_phrase_pattern(phrases: list[str]) -> str:
    """Build a trie-style regex from phrases sorted in descending order, matching common prefixes only once."""
    if not phrases:
        return "(?!)"
    prefix = commonprefix(phrases)
    if len(phrases) == 1:
        suffix_pattern = f"(?!{_TOKEN_CHARACTER})"
    else:
        branches = groupby(
            (phrase.removeprefix(prefix) for phrase in phrases),
            lambda suffix: suffix[:1],
        )
        suffix_pattern = (
            "(?:"
            + "|".join(_build_phrase_pattern(list(branch)) for _, branch in branches)
            + ")"
        )
    return prefix.replace(" ", f"{_SEPARATOR_CHARACTER}++") + suffix_pattern
