"""Dense toxicity features: lexicon match rates, second-person pronouns, all-caps words and obfuscated spelling."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from exposurelink.llm.batches import (
    AS_WRITTEN,
    TokenizedBatch,
    count_characters,
    wrap_texts,
)
from exposurelink.llm.text_statistics import stack_features

# Common English insults, obscenities and violent terms. Other languages rely on the learned lexicon.
WORD_LISTS = {
    "insults": "clown creep disgusting dumb fool freak idiot imbecile jerk loser moron pathetic scum stupid trash "
    "ugly useless vermin worthless",
    "obscenities": "asshole bastard bitch bullshit crap damn dick fuck fucking piss shit slut whore",
    "threats": "beat burn destroy die hang hate hurt kill murder punch shoot stab strangle",
}

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = "you your yours yourself youre u ur du dich dir dein deine euch tu toi vous votre tú usted vosotros"

# Maps leetspeak characters to the letters they replace.
LEETSPEAK_TABLE = bytes.maketrans(b"013457@$!", b"oieastasi")

# Matches digits or symbols inside a word, or letters separated by punctuation.
OBFUSCATION_PATTERN = r"^[0-9]?[a-z]+([0-9@$*!]{1,2}[a-z]+)+[0-9]?$|^([a-z][._-]){3}"

# Words longer than this are also counted by stem: a prefix of this length followed by a hyphen.
STEM_LETTERS = 5

# Minimum likelihood-ratio statistic for a learned term to count as abusive rather than merely suspicious.
STRONG_EVIDENCE = 20.0


class Terms:
    """A tokenized batch of texts, with the normalised form and stem of each distinct word."""

    def __init__(self, texts: pa.Array):
        self.words = TokenizedBatch(texts, AS_WRITTEN)
        vocabulary, self.places = self.words.vocabulary()
        self.written = vocabulary.cast(pa.large_string())
        self.trimmed = pc.utf8_trim(
            pc.utf8_lower(self.written), string.punctuation + "¡¿«»“”„‘’…"
        )
        joined = (
            "\n".join(self.trimmed.to_pylist())
            .encode()
            .translate(LEETSPEAK_TABLE, b"._-*'")
        )
        self.plain = pa.array(joined.split(b"\n")[: len(vocabulary)], pa.large_string())
        stems = wrap_texts(
            pc.utf8_slice_codeunits(self.plain, 0, STEM_LETTERS), after=b"-"
        ).cast(pa.large_string())
        self.stems = pc.if_else(
            pc.greater(pc.utf8_length(self.plain), STEM_LETTERS), stems, None
        )

    def each_word(self, values: pa.Array) -> np.ndarray:
        """Expand one value per distinct word to one value per word occurrence."""
        return values.to_numpy(zero_copy_only=False)[self.places]

    def listed(self, word_list: str) -> np.ndarray:
        """Return whether each word's normalised form is in the whitespace-separated ``word_list``."""
        return self.each_word(
            pc.is_in(self.plain, pa.array(word_list.split(), pa.large_string()))
        )

    def evidence(self, terms: pa.Array, lexicon: pa.Table) -> np.ndarray:
        """Look up the ``evidence`` score of each word's term in the lexicon, defaulting to 0."""
        indices = pc.index_in(terms, value_set=lexicon["term"].cast(pa.large_string()))
        return self.each_word(lexicon["evidence"].take(indices).fill_null(0.0))


def extract_toxicity_features(texts: pa.Array, lexicon: pa.Table) -> pa.Array:
    """Return the output of ``extract_named_features`` as one feature array per text."""
    return stack_features(list(extract_named_features(texts, lexicon).values()))


def extract_named_features(texts: pa.Array, lexicon: pa.Table) -> dict[str, np.ndarray]:
    """Compute features, keyed by name, using a learned ``(term, evidence)`` lexicon. Empty texts get all zeros."""
    terms = Terms(texts)
    words = terms.words
    list_matches = {
        name: terms.listed(word_list) for name, word_list in WORD_LISTS.items()
    }
    word_evidence = terms.evidence(terms.plain, lexicon)
    stem_evidence = terms.evidence(terms.stems, lexicon)
    evidence = np.maximum(word_evidence, stem_evidence)
    is_abusive = (
        list_matches["insults"]
        | list_matches["obscenities"]
        | (evidence >= STRONG_EVIDENCE)
    )
    is_second_person = terms.listed(SECOND_PERSON)
    word_features = {
        "abuse": is_abusive,
        **list_matches,
        "learned_words": word_evidence > 0,
        "learned_stems": stem_evidence > 0,
        "evidence": np.minimum(evidence, 2 * STRONG_EVIDENCE),
        "address": is_second_person,
        "abuse_near_address": _pronoun_proximity(
            is_abusive, is_second_person, words.owner
        ),
        "shouted": terms.each_word(pc.utf8_is_upper(terms.written))
        & (words.lengths > 2),
        "disguised": terms.each_word(
            pc.match_substring_regex(terms.trimmed, OBFUSCATION_PATTERN)
        ),
    }
    char_classes = {
        "capitals": string.ascii_uppercase,
        "exclamations": "!?",
        "punctuation": string.punctuation,
    }
    word_counts = np.maximum(words.counts, 1)
    byte_counts = np.maximum(words.total(words.lengths), 1)
    return {
        **{
            name: words.total(values) / word_counts
            for name, values in word_features.items()
        },
        **{
            name: count_characters(texts, chars) / byte_counts
            for name, chars in char_classes.items()
        },
        "abusive_words": words.total(is_abusive),
    }


def _pronoun_proximity(
    is_abusive: np.ndarray, is_second_person: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Return each abusive word's inverse distance to the nearest second-person pronoun in the same text."""
    proximity = np.zeros(len(text_indices))
    abusive_positions = np.flatnonzero(is_abusive)
    pronoun_positions = np.flatnonzero(is_second_person)
    for offset in (-1, 0) if len(pronoun_positions) else ():
        nearest = pronoun_positions.take(
            np.searchsorted(pronoun_positions, abusive_positions) + offset, mode="clip"
        )
        inverse_distance = (
            text_indices[nearest] == text_indices[abusive_positions]
        ) / np.maximum(np.abs(nearest - abusive_positions), 1)
        proximity[abusive_positions] = np.maximum(
            proximity[abusive_positions], inverse_distance
        )
    return proximity
