"""Match token n-grams in texts against a dictionary of any size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exposurelink.operators.joins import DimensionTable
from exposurelink.sources.workspace import materialize

# Broadcast dictionary metadata is hashed into 2**SLOT_BITS slots, regardless of the number of entries.
SLOT_BITS = 19

# Words per Bloom filter slot. An entry sets one bit in each word, chosen by the remaining bits of its 64-bit hash.
FILTER_WORDS = 7


def find_sequences(
    texts: DataFrame, key: str, dictionary: DataFrame, entry_col: str
) -> DataFrame:
    """Join each text to the dictionary rows whose tokens occur in it consecutively, once per pair.

    ``texts`` has a ``key`` column and a ``tokens`` array; ``entry_col`` holds space-separated tokens.
    An n-gram is a candidate only if some entry has the same first token and length, which avoids join fan-out
    between entries that share a prefix and the texts that contain it. The texts are never shuffled: for a large
    dictionary, only the n-grams that pass a Bloom filter are shuffled for the exact join.
    """
    entries = DimensionTable(dictionary)
    entry_tokens = F.split(entry_col, " ")
    lengths_by_slot = entries.rows.groupBy(_slot(F.xxhash64(entry_tokens[0]))).agg(
        F.collect_set(F.size(entry_tokens)).alias("_lengths")
    )
    passthrough_cols = [name for name in texts.columns if name != "tokens"]
    ngrams = (
        texts.select("*", F.posexplode("tokens").alias("_place", "_word"))
        .select("*", _slot(F.xxhash64("_word")))
        .join(F.broadcast(lengths_by_slot), "_slot")
        .withColumn("_length", F.explode("_lengths"))
        .filter(F.col("_place") + F.col("_length") <= F.size("tokens"))
        .select(
            *passthrough_cols,
            F.array_join(
                F.slice("tokens", F.col("_place") + 1, F.col("_length")), " "
            ).alias(entry_col),
        )
    )
    if not entries.is_small:
        ngrams = materialize(_prefilter_ngrams(ngrams, entries.rows, entry_col))
    return entries.join(ngrams, entry_col, [key]).distinct()


def _prefilter_ngrams(
    ngrams: DataFrame, dictionary: DataFrame, entry_col: str
) -> DataFrame:
    """Filter n-grams with a Bloom filter of the dictionary, keeping all matches and a few false positives."""
    entry_hash = F.xxhash64(entry_col).alias("_hash")
    slot = _slot(F.col("_hash"))
    bit_masks = {
        f"_bits{word_index}": F.expr(
            f"shiftleft(1L, int(shiftright(_hash, {SLOT_BITS + 6 * word_index}) & 63))"
        )
        for word_index in range(FILTER_WORDS)
    }
    bloom_filter = (
        dictionary.select(entry_hash)
        .groupBy(slot)
        .agg(*(F.bit_or(mask).alias(name) for name, mask in bit_masks.items()))
    )
    has_all_bits = F.least(
        *(F.col(name).bitwiseAND(mask) != 0 for name, mask in bit_masks.items())
    )
    joined = (
        ngrams.select("*", entry_hash)
        .select("*", slot)
        .join(F.broadcast(bloom_filter), "_slot")
    )
    return joined.filter(has_all_bits).select(*ngrams.columns)


def _slot(hash_value: Column) -> Column:
    return hash_value.bitwiseAND((1 << SLOT_BITS) - 1).alias("_slot")
