"""Company name normalization and matching rules for entity resolution."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from exposurelink.functions.binding import bind_once
from exposurelink.functions.measures import safe_divide
from exposurelink.functions.text import padded

# Legal forms are ignored because they do not help identify a company.
LEGAL_FORMS = ("inc", "llc", "ltd", "plc", "group", "ag", "gmbh", "sa", "corp")

# Words commonly omitted from the short form of a name.
GENERIC_WORDS = ("holdings", "international", "company")

_WORD_CHARACTER = r"[\p{L}\p{Nd}]"
_TOKEN = f"(?<!{_WORD_CHARACTER})(?!(?:{'|'.join(LEGAL_FORMS)})(?!{_WORD_CHARACTER})){_WORD_CHARACTER}+"

MIN_ACRONYM_WORDS = 3

# In shorter words, a single edit indicates a different word ('cold', 'bold') rather than a typo.
MIN_TYPO_WORD_LENGTH = 5

# Explanation for each confidence score returned by ``match_score``.
MATCH_REASONS = {
    5: "The names are equal apart from case and surrounding spaces",
    4: "The names are equal apart from punctuation and legal form",
    3: "One name is an abbreviation or a short form of the other",
    2: "The names differ by at most one typing error in each long word",
    1: "No candidate is the same name, an abbreviation or a spelling variant",
}


def tokenize_name(name: Column | str) -> Column:
    """Split a name into lowercase tokens of Unicode letters and digits, excluding legal forms."""
    return F.regexp_extract_all(F.lower(name), F.lit(_TOKEN), 0)


def norm_name(name: Column | str) -> Column:
    """Normalize a name to its space-separated tokens, or null if it has none."""
    return F.nullif(F.concat_ws(" ", tokenize_name(name)), F.lit(""))


def name_trigrams(normalized_name: Column | str) -> Column:
    """Return the sorted, distinct character trigrams of a space-padded normalized name; empty for null input."""
    trigrams = F.regexp_extract_all(padded(normalized_name), F.lit("(?=(...))."), 1)
    return F.coalesce(F.sort_array(F.array_distinct(trigrams)), F.array())


def gram_similarity(left: Column, right: Column) -> Column:
    """Compute the Jaccard similarity of two n-gram sets."""
    total_size = F.size(left) + F.size(right)
    return bind_once(
        F.size(F.array_intersect(left, right)),
        lambda overlap: safe_divide(overlap, total_size - overlap),
    )


def acronym(tokens: Column) -> Column:
    """Return a name's initials, or null if it has fewer than ``MIN_ACRONYM_WORDS`` tokens."""
    initials = F.array_join(
        F.transform(tokens, lambda token: F.substring(token, 1, 1)), ""
    )
    return F.when(F.size(tokens) >= MIN_ACRONYM_WORDS, initials)


def single_token_or_null(tokens: Column) -> Column:
    """Return the only token of a single-token name, otherwise null."""
    return F.when(F.size(tokens) == 1, F.get(tokens, 0))


def is_acronym(left: Column, right: Column) -> Column:
    """Check whether either token array is the acronym of the other."""
    is_match = (single_token_or_null(left) == acronym(right)) | (
        single_token_or_null(right) == acronym(left)
    )
    return F.coalesce(is_match, F.lit(False))


def is_short_form(left: Column, right: Column) -> Column:
    """Check whether two token arrays are equal and non-empty after removing generic words."""

    def drop_generic_words(tokens: Column) -> Column:
        return F.filter(tokens, lambda token: ~token.isin(*GENERIC_WORDS))

    left_filtered = drop_generic_words(left)
    return (left_filtered == drop_generic_words(right)) & (F.size(left_filtered) > 0)


def is_spelling_variant(left: Column, right: Column) -> Column:
    """Check whether two token arrays match element-wise, allowing an edit distance of 1 for each long token."""

    def tokens_match(a: Column, b: Column) -> Column:
        long_enough = F.least(F.length(a), F.length(b)) >= MIN_TYPO_WORD_LENGTH
        return (a == b) | (long_enough & (F.levenshtein(a, b) == 1))

    return (F.size(left) == F.size(right)) & F.array_min(
        F.zip_with(left, right, tokens_match)
    )


def match_score(
    left: Column, left_tokens: Column, right: Column, right_tokens: Column
) -> Column:
    """Score the confidence, from 1 to 5, that two names refer to the same company; see ``MATCH_REASONS``."""
    best_score = (
        F.when(F.lower(F.trim(left)) == F.lower(F.trim(right)), 5)
        .when(left_tokens == right_tokens, 4)
        .when(
            is_short_form(left_tokens, right_tokens)
            | is_acronym(left_tokens, right_tokens),
            3,
        )
        .when(is_spelling_variant(left_tokens, right_tokens), 2)
        .otherwise(1)
    )
    return F.when(
        (F.size(left_tokens) > 0) & (F.size(right_tokens) > 0), best_score
    ).otherwise(1)
