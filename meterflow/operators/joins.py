"""Skew-tolerant joins between a large DataFrame and a lookup table."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from meterflow import settings
from meterflow.storage import checkpoint

# Caps the size of the broadcast hot key list, at 12 bytes per key. Any key beyond the cap accounts for
# less than 1/100,000 of the rows and is joined without salting.
MAX_HOT_KEYS = 100_000

# Expected number of sampled rows for a key at the hot key threshold; sets the sampling fraction for key counts.
_SAMPLES_PER_HOT_KEY = 100

# Maximum Bloom filter size in 64-bit words. An overfilled filter passes more false positives to the exact join.
_MAX_BLOOM_WORDS = 1 << 20
_KEYS_PER_BLOOM_WORD = 4
_BLOOM_BITS_PER_KEY = 4

_BYTES_PER_FIELD = 16
_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Estimate the in-memory size of ``rows`` by scanning the data."""
    row_bytes = lit(_BYTES_PER_FIELD * (len(rows.columns) + 1)).cast("long")
    for field in rows.schema:
        if isinstance(field.dataType, _VARIABLE_WIDTH_TYPES):
            row_bytes += coalesce(octet_length(col(field.name).cast("string")), lit(0))
    return rows.agg(F.sum(row_bytes)).first()[0] or 0


def fits_broadcast(lookup: DataFrame) -> bool:
    """Return whether the table's measured size is within the broadcast threshold."""
    return estimate_size_bytes(lookup) <= settings.get_broadcast_threshold(
        lookup.sparkSession
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
    row_count: str | None = None,
    sparse_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Join ``rows`` to a lookup table with few rows per key; ``how`` is inner, left, left_semi or left_anti.

    A small lookup is broadcast. Otherwise both sides are shuffled with their hot keys salted. The size check scans
    the lookup, so checkpoint it first if it is expensive to compute. Hot keys are detected by sampling ``rows``,
    unless ``row_count`` names a lookup column that already holds the row count per key. ``where`` is an additional
    join condition.

    If few rows are expected to match, set ``sparse_by`` to the join keys or to coarser values derived from them.
    A Bloom filter then excludes from the shuffle nearly all rows whose values are missing from the lookup.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat unmatched lookup rows")
    if fits_broadcast(lookup):
        return _join(rows, broadcast(lookup), keys, how, where)
    if not sparse_by:
        return _salted_join(rows, lookup, keys, how, where, row_count)
    candidates, unmatched = _split_by_bloom_filter(rows, lookup, sparse_by)
    joined = _salted_join(candidates, lookup, keys, how, where, row_count)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how in ("left", "left_anti")
        else joined
    )


def _split_by_bloom_filter(
    rows: DataFrame, lookup: DataFrame, key_cols: Sequence[Column | str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches, using a Bloom filter on the lookup's ``key_cols``."""
    key = struct(*key_cols)
    key_hash = xxhash64(key.try_cast(rows.select(key).schema.toNullable()[0].dataType))
    bit_positions = (
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BLOOM_BITS_PER_KEY)
    )
    masks = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    )
    key_mask = reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
    num_words = min(lookup.count() // _KEYS_PER_BLOOM_WORD + 1, _MAX_BLOOM_WORDS)
    word_index = pmod(
        shiftright(key_hash, 6 * _BLOOM_BITS_PER_KEY), lit(num_words)
    ).alias("_word")
    bloom_filter = checkpoint(
        lookup.groupBy(word_index).agg(bit_or(key_mask).alias("_bits"))
    )
    probed = rows.select("*", word_index).join(broadcast(bloom_filter), "_word", "left")
    may_match = col("_bits").bitwiseAND(key_mask).eqNullSafe(key_mask)
    return probed.filter(may_match).drop("_word", "_bits"), probed.filter(
        ~may_match
    ).drop("_word", "_bits")


def _salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    where: Column | None,
    row_count: str | None,
) -> DataFrame:
    # Cast keys to the same type on both sides, because equal values of different types hash differently.
    key_hash = xxhash64(
        *(col(key).try_cast(rows.schema[key].dataType) for key in keys)
    ).alias("_key_hash")
    key_counts = (
        lookup.select(key_hash, col(row_count).alias("count"))
        if row_count
        else _estimate_key_counts(rows, key_hash)
    )
    hot_keys = broadcast(_find_hot_keys(key_counts))

    def add_salt_count(df: DataFrame) -> DataFrame:
        return (
            df.select("*", key_hash)
            .join(hot_keys, "_key_hash", "left")
            .drop("_key_hash")
        )

    # Salt by source partition ID: it distributes even identical rows and, unlike a random salt, is deterministic
    # across task retries. Lookup rows for a hot key are replicated once per salt.
    num_salts = coalesce("_salts", lit(1))
    salted_rows = (
        add_salt_count(rows)
        .withColumn("_salt", spark_partition_id() % num_salts)
        .drop("_salts")
    )
    replicated_lookup = (
        add_salt_count(lookup)
        .withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
        .drop("_salts")
    )
    return _join(salted_rows, replicated_lookup, [*keys, "_salt"], how, where).drop(
        "_salt"
    )


def _join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    where: Column | None,
) -> DataFrame:
    if where is None:
        return rows.join(lookup, list(keys), how)
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    for key, lookup_key in key_aliases.items():
        where &= col(key) == col(lookup_key)
    return rows.join(lookup.withColumnsRenamed(key_aliases), where, how).drop(
        *key_aliases.values()
    )


def _estimate_key_counts(rows: DataFrame, key_hash: Column) -> DataFrame:
    fraction = min(
        1.0, _SAMPLES_PER_HOT_KEY / settings.get_hot_key_threshold(rows.sparkSession)
    )
    sampled_keys = rows.select(key_hash).sample(fraction, seed=0)
    return sampled_keys.groupBy("_key_hash").agg((count("*") / fraction).alias("count"))


def _find_hot_keys(key_counts: DataFrame) -> DataFrame:
    """Return the hash and salt count of each hot key. These affect only partitioning, not the join result."""
    spark = key_counts.sparkSession
    num_salts = least(
        ceil(col("count") / settings.get_hot_key_threshold(spark)),
        lit(4 * settings.get_shuffle_partitions(spark)),
    )
    hot_keys = (
        key_counts.filter(num_salts > 1).orderBy(desc("count")).limit(MAX_HOT_KEYS)
    )
    return checkpoint(
        hot_keys.select("_key_hash", num_salts.cast("int").alias("_salts"))
    )
