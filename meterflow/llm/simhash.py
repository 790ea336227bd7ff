"""SimHash signatures of word sets and their pigeonhole blocking keys, using only built-in DataFrame functions.

Each signature bit is the majority value of that bit across the hashes of a line's distinct words. Counters are packed
into 64-bit integers: batches of seven words are summed in 3-bit counters, which are then aggregated in 21-bit counters.
The four signature parts are computed in separate rows, which keeps the generated code small enough to be compiled.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    expr,
    flatten,
    floor,
    least,
    lit,
    octet_length,
    split,
    transform,
    when,
)

SIGNATURE_COLUMNS = [f"bits_{part}" for part in range(4)]

# The hashed feature space is small enough that no line, however long, can overflow a counter.
_FEATURE_BITS = 20
_COUNTER_BITS = _FEATURE_BITS + 1
_PART_BITS = 3 * _COUNTER_BITS
_COUNTER_LSB_MASK = 1 | 1 << _COUNTER_BITS | 1 << 2 * _COUNTER_BITS
_WORDS_PER_ROW = 7
_SMALL_COUNTER_LSB_MASK = int("001" * _COUNTER_BITS, 2)
SIGNATURE_BITS = len(SIGNATURE_COLUMNS) * _PART_BITS

# Unrelated long lines can share most of their words and are the most expensive to verify, so they use word n-grams.
# Similar lines with different n-gram sizes get unrelated signatures, so a signature must never rule a pair out.
_BYTES_PER_RUN_WORD = 4000
_MAX_NGRAM_WORDS = 8


def compute_signatures(
    lines: DataFrame, keys: Sequence[str], text_col: str
) -> DataFrame:
    """Return the ``keys`` and ``SIGNATURE_COLUMNS`` for each line of space-separated words.

    No shuffle is needed if ``lines`` is partitioned by a subset of the keys.
    """
    mask = (1 << _FEATURE_BITS) - 1
    tokens = split(text_col, " ")
    ngram_size = least(
        1 + floor(octet_length(text_col) / _BYTES_PER_RUN_WORD), lit(_MAX_NGRAM_WORDS)
    ).cast("int")

    def hash_ngrams(line: Column) -> Column:
        return transform(
            line, lambda _, i: F.hash(F.slice(line, i + 1, ngram_size)).bitwiseAND(mask)
        )

    word_hashes = transform(tokens, lambda word: F.hash(word).bitwiseAND(mask))
    features = when(ngram_size == 1, word_hashes).otherwise(
        flatten(transform(array(tokens), hash_ngrams))
    )
    word_cols = [f"word_{i}" for i in range(_WORDS_PER_ROW)]
    word_exprs = (
        f"get(features, first + {i}) AS {word}" for i, word in enumerate(word_cols)
    )
    hash_exprs = (
        f"if({word} IS NULL, 0L, xxhash64(part, {word})) AS {word}"
        for word in word_cols
    )
    count_exprs = (
        " + ".join(
            f"(shiftright({word}, {s}) & {_SMALL_COUNTER_LSB_MASK}L)"
            for word in word_cols
        )
        for s in range(3)
    )
    # explode_outer stops the optimizer from inferring a non-empty filter, which would compute the features twice.
    bit_counts = (
        lines.select(*keys, array_distinct(features).alias("features"))
        .selectExpr(
            "*",
            f"explode_outer(sequence(0, size(features) - 1, {_WORDS_PER_ROW})) AS first",
        )
        .selectExpr(*keys, "size(features) AS voters", *word_exprs)
        .selectExpr("*", f"explode(sequence(0, {len(SIGNATURE_COLUMNS) - 1})) AS part")
        .selectExpr(*keys, "voters", "part", *hash_exprs)
        .selectExpr(
            *keys,
            "voters",
            "part",
            *(f"{total} AS small_{s}" for s, total in enumerate(count_exprs)),
        )
    )
    # Bias each counter so that its top bit is set exactly when more than half of the feature hashes have the bit set.
    bias_expr = f"({(1 << _FEATURE_BITS) - 1} - shiftright(voters, 1)) * {_COUNTER_LSB_MASK}L AS head_start"
    majority_expr = " | ".join(
        f"(shiftright(sum(shiftright(small_{s % 3}, {s - s % 3}) & {7 * _COUNTER_LSB_MASK}L) + head_start, {_FEATURE_BITS - s})"
        f" & {_COUNTER_LSB_MASK << s}L)"
        for s in range(_COUNTER_BITS)
    )
    parts = (
        bit_counts.selectExpr("*", bias_expr)
        .groupBy(*keys, "head_start", "part")
        .agg(expr(majority_expr).alias("bits"))
    )
    columns = (
        F.max(when(col("part") == part, col("bits"))).alias(name)
        for part, name in enumerate(SIGNATURE_COLUMNS)
    )
    return parts.groupBy(*keys).agg(*columns)


def pigeonhole_keys(num_blocks: int) -> Column:
    """Split the signature into blocking keys. Signatures with Hamming distance below ``num_blocks`` share a key."""
    if not 5 <= num_blocks <= 32:
        raise ValueError("blocks must be from 5 to 32")
    keys = []
    for block_id, (start, end) in enumerate(
        pairwise(SIGNATURE_BITS * i // num_blocks for i in range(num_blocks + 1))
    ):
        part, offset = divmod(start, _PART_BITS)
        bits = f"shiftright({SIGNATURE_COLUMNS[part]}, {offset})"
        if end > (part + 1) * _PART_BITS:
            bits = f"({bits} | shiftleft({SIGNATURE_COLUMNS[part + 1]}, {_PART_BITS - offset}))"
        keys.append(f"shiftleft({bits} & {(1 << end - start) - 1}L, 5) | {block_id}L")
    return expr(f"array({', '.join(keys)})")
