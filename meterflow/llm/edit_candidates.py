"""Candidate pair generation for an edit-similarity self-join, using only DataFrame functions.

The longer line of a pair is split into more chunks than its maximum allowed edits. Each edit changes at most one chunk,
and the other chunks appear in the shorter line near their original position. The number of unmatched chunks is
therefore a lower bound on the edit distance, and only pairs whose bound exceeds the limit are pruned.

Lines of similar length are partitioned into tiles of bounded size. Chunks are matched and counted within a tile,
without a shuffle, for a bit-packed group (a pack) of about fifty shorter lines at a time. The number of tiles is
quadratic in the number of lines, so tiles are processed in batches, each about half the size of the input.
"""

import math
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    expr,
    floor,
    format_string,
    least,
    left,
    levenshtein,
    lit,
    log,
    lpad,
    posexplode_outer,
    regexp_extract_all,
    right,
    row_number,
    rpad,
    when,
    xxhash64,
)

_TILE_KEYS = ["longer_block", "shorter_block"]
_CHUNKING_COLUMNS = ["width", "longest", "counter_bits"]
_BAND_GROWTH = 1.25
# A line's weight is its length plus this overhead, which bounds both the text size and the pair count of a tile.
_LINE_WEIGHT = 400
# With more chunks than edits, a pair needs several matching chunks, which unrelated lines rarely have.
_CHUNKS_PER_EDIT = 1.2
# A tile holds two blocks and is shuffled twice, so at this ratio a batch uses as much disk as one copy of the input.
_BLOCKS_PER_BATCH_TILE = 4
# Smaller batches would save little disk and leave cores idle.
_FEWEST_TILES_PER_BATCH = 128
# Mask bits are distributed round-robin across this many sums, so each counter needs at least this many bits.
_NUM_PACKED_SUMS = 8
# Positions in a tile's lines are bucketed into this many zones. More zones widen the rows; fewer prune fewer pairs.
_NUM_ZONES = 20
# Shorter prefixes and suffixes are too often similar by chance.
_MIN_END_CHUNKS = 3


def max_allowed_edits(length: Column, min_similarity: float) -> Column:
    """Return the maximum edit distance that meets ``min_similarity``, given the length of the longer line."""
    return floor(length * (1 - min_similarity) + 1e-9).cast("int")


def generate_candidate_pairs(
    lines: DataFrame, min_similarity: float, block_weight: int
) -> Iterator[DataFrame]:
    """Yield candidate pairs of nodes ``one`` and ``other`` from different components ``a`` and ``b``.

    The candidates include every such pair whose lines are similar. ``lines`` must have a distinct, non-empty ``line``
    and a ``component`` for each ``node``. ``block_weight`` sets the tile size and does not affect the result. The pairs
    include ``one_line`` and ``other_line`` and are yielded in one or more batches, which should be computed
    sequentially within ``settings.co_partitioned_joins``.
    """
    lines = lines.withColumn("length", F.length("line")).withColumn(
        "band", floor(log(_BAND_GROWTH, "length"))
    )
    for tiled_lines, num_partitions in _build_tile_batches(
        lines, min_similarity, block_weight
    ):
        tiled_lines = tiled_lines.repartition(num_partitions, *_TILE_KEYS)
        longer_lines = tiled_lines.filter("is_longer").withColumn(
            "edits", max_allowed_edits(col("length"), min_similarity)
        )
        shorter_lines = _assign_packs(tiled_lines.filter("NOT is_longer"))
        left_df = longer_lines.selectExpr(
            *_TILE_KEYS,
            "width",
            "edits",
            "node AS one",
            "component AS a",
            "line AS one_line",
            "length",
        )
        right_df = shorter_lines.selectExpr(
            *_TILE_KEYS,
            "pack",
            "bit",
            "node AS other",
            "component AS b",
            "line AS other_line",
            "length AS other_length",
        )
        pairs = (
            _filter_by_chunk_count(_match_chunks(longer_lines, shorter_lines))
            .join(right_df.hint("shuffle_hash"), [*_TILE_KEYS, "pack", "bit"])
            .join(left_df.hint("shuffle_hash"), [*_TILE_KEYS, "one"])
        )
        is_eligible = expr(
            "a != b AND length - other_length BETWEEN if(one < other, 0, 1) AND edits"
        )
        yield pairs.filter(is_eligible & _has_similar_prefix_or_suffix())


def _assign_packs(shorter_lines: DataFrame) -> DataFrame:
    """Assign each line in a tile to a ``pack`` of similar-length lines and a unique ``bit`` in that pack's bitmasks."""
    row_index = (
        row_number().over(Window.partitionBy(*_TILE_KEYS).orderBy("length", "node")) - 1
    )
    return (
        shorter_lines.withColumns(
            {
                "number": row_index,
                "pack_size": expr(f"63 DIV counter_bits * {_NUM_PACKED_SUMS}"),
            }
        )
        .selectExpr(
            "*", "int(number DIV pack_size) AS pack", "number % pack_size AS seat"
        )
        .selectExpr(
            "*",
            f"int(seat DIV {_NUM_PACKED_SUMS} * counter_bits + seat % {_NUM_PACKED_SUMS}) AS bit",
        )
    )


def _match_chunks(longer_lines: DataFrame, shorter_lines: DataFrame) -> DataFrame:
    """For each chunk of a longer line and each pack, return a ``mask`` of the lines that contain it in a nearby zone.

    Shifting a chunk by n positions takes n edits before it, and making up the length difference takes more edits after
    it. With both lines centred, a chunk therefore shifts by at most half the allowed edits.
    """

    def explode_ngrams(lines: DataFrame, pattern: str) -> DataFrame:
        ngrams = posexplode_outer(
            regexp_extract_all("line", format_string(pattern, "width"), 1)
        )
        return lines.select("*", ngrams.alias("at", "letters")).withColumn(
            "piece", xxhash64(*_TILE_KEYS, "letters")
        )

    def build_zone_sql(half_char_offset: str) -> str:
        return f"int(({half_char_offset} + longest - length) * {_NUM_ZONES} DIV (2L * longest))"

    chunks = explode_ngrams(longer_lines, "(?s)(.{%d})").selectExpr(
        *_TILE_KEYS,
        "piece",
        "node AS one",
        "length",
        "length - edits AS shortest_partner",
        "length DIV width - edits AS needed",
        "counter_bits",
        f"{build_zone_sql('2L * at * width - edits')} AS first_zone",
        f"{build_zone_sql('2L * at * width + edits')} AS last_zone",
    )
    zone_aggs = (
        expr(f"bit_or(if(zone = {zone}, flag, 0L)) AS zone_{zone}")
        for zone in range(_NUM_ZONES)
    )
    masks = (
        explode_ngrams(shorter_lines, "(?s)(?=(.{%d})).")
        .selectExpr(
            "*", f"{build_zone_sql('2L * at')} AS zone", "shiftleft(1L, bit) AS flag"
        )
        .groupBy("piece", *_TILE_KEYS, "pack")
        .agg(
            F.min("length").alias("from_length"),
            F.max("length").alias("to_length"),
            *zone_aggs,
        )
    )
    in_range_masks = (
        f"if(first_zone <= {n} AND last_zone >= {n}, coalesce(zone_{n}, 0L), 0L)"
        for n in range(_NUM_ZONES)
    )
    return (
        masks.join(chunks.hint("merge"), ["piece", *_TILE_KEYS])
        .filter("from_length <= length AND to_length >= shortest_partner")
        .selectExpr(
            *_TILE_KEYS,
            "one",
            "pack",
            "needed",
            "counter_bits",
            f"{' | '.join(in_range_masks)} AS mask",
        )
    )


def _filter_by_chunk_count(chunk_matches: DataFrame) -> DataFrame:
    """Return the ``pack`` and ``bit`` of lines that match enough chunks of line ``one``, with the surplus as ``spare``.

    Each sum holds the bit-packed counters of several lines, so a single row counts a chunk for a whole pack.
    """
    lowest_bits = "shiftrightunsigned(-1L, 1 + 63 % counter_bits) DIV (shiftleft(1L, counter_bits) - 1) AS lowest_bits"
    packed_sums = (
        expr(f"sum(shiftright(mask, {shift}) & lowest_bits)")
        for shift in range(_NUM_PACKED_SUMS)
    )
    match_count = "shiftright(counters, start) & (shiftleft(1L, counter_bits) - 1)"
    return (
        chunk_matches.selectExpr("*", lowest_bits)
        .groupBy("one", "pack", *_TILE_KEYS, "needed", "counter_bits")
        .agg(array(*packed_sums).alias("sums"))
        .selectExpr("*", "sequence(0, 63 - counter_bits, counter_bits) AS starts")
        .selectExpr("*", "posexplode_outer(sums) AS (number, counters)")
        .selectExpr("*", "explode_outer(starts) AS start")
        .selectExpr(
            *_TILE_KEYS,
            "one",
            "pack",
            "start + number AS bit",
            f"({match_count}) - needed AS spare",
        )
        .filter("spare >= 0")
    )


def _has_similar_prefix_or_suffix() -> Column:
    """Return a predicate that rejects pairs whose prefixes and suffixes both differ too much for the lines to match.

    Unmatched chunks account for all but the ``spare`` edits. The prefix and suffix together can therefore have one edit
    per chunk plus the spare edits, and one of the two has at most half of that. Unrelated lines have few spare edits
    and fail within a few words. A pair passes unchecked if this test would cost more than comparing the full lines.
    """
    num_chunks = expr(f"spare DIV greatest(width - 1, 1) + {_MIN_END_CHUNKS}")
    affix_length = (num_chunks * col("width")).cast("int")
    max_edits = (num_chunks + expr("spare DIV 2")).cast("int")

    def is_affix_similar(
        get_affix: Callable[..., Column], pad: Callable[..., Column]
    ) -> Column:
        # The padding adds its own length to the distance, wherever the matching affix ends in the other line.
        padded = pad(
            get_affix("one_line", affix_length), affix_length + 2 * max_edits, lit("\n")
        )
        return (
            levenshtein(padded, get_affix("other_line", affix_length + max_edits))
            <= 3 * max_edits
        )

    is_cheap = (2 * affix_length <= col("length")) & (
        affix_length + max_edits <= col("edits")
    )
    return when(
        is_cheap, is_affix_similar(left, rpad) | is_affix_similar(right, lpad)
    ).otherwise(True)


def _build_tile_batches(
    lines: DataFrame, min_similarity: float, block_weight: int
) -> Iterator[tuple[DataFrame, int]]:
    """Replicate each line to all its tiles, adding the tile's ``_CHUNKING_COLUMNS`` and an ``is_longer`` flag.

    Yields each batch of tiles with the number of partitions it needs.
    """
    # Length bands grow geometrically, so there are fewer than a hundred to collect.
    bands = sorted(
        lines.groupBy("band")
        .agg(
            F.min("length").alias("shortest"),
            F.max("length").alias("longest"),
            F.min(
                col("length") - max_allowed_edits(col("length"), min_similarity)
            ).alias("shortest_partner"),
            ceil(F.sum(col("length") + _LINE_WEIGHT) / block_weight).alias("blocks"),
            count("*").alias("lines"),
        )
        .withColumn("blocks", least("blocks", "lines"))
        .collect()
    )
    block_offsets, num_blocks = {}, 0
    for band in bands:
        block_offsets[band.band] = num_blocks
        num_blocks += band.blocks
    grids, num_tiles = [], 0
    for band_index, longer in enumerate(bands):
        chunk_width = max(
            1,
            int(
                longer.shortest
                / (_CHUNKS_PER_EDIT * (1 - min_similarity) * longer.shortest + 1)
            ),
        )
        chunking = (
            chunk_width,
            longer.longest,
            max(_NUM_PACKED_SUMS, (longer.longest // chunk_width).bit_length()),
        )
        for shorter in (
            band
            for band in bands[: band_index + 1]
            if band.longest >= longer.shortest_partner
        ):
            grid_size = longer.blocks * shorter.blocks
            grids.append(
                (
                    num_tiles,
                    grid_size,
                    *chunking,
                    block_offsets[longer.band],
                    block_offsets[shorter.band],
                    shorter.blocks,
                )
            )
            num_tiles += grid_size

    def create_literal_df(rows: list[tuple[int, ...]], *column_names: str) -> DataFrame:
        values = ", ".join(map(str, rows or [(1,) * len(column_names)]))
        return lines.sparkSession.sql(f"VALUES {values}").toDF(*column_names)

    layout = create_literal_df(
        grids,
        "first_tile",
        "size",
        *_CHUNKING_COLUMNS,
        "first_longer",
        "first_shorter",
        "partners",
    )
    blocks = create_literal_df(
        [(band.band, block_offsets[band.band], band.blocks) for band in bands],
        "band",
        "first",
        "blocks",
    )
    blocked_lines = lines.join(broadcast(blocks), "band").selectExpr(
        "*", "first + pmod(xxhash64(node), blocks) AS block"
    )
    num_tiles = max(num_tiles, 1)
    num_batches = math.ceil(
        num_tiles / max(num_blocks // _BLOCKS_PER_BATCH_TILE, _FEWEST_TILES_PER_BATCH)
    )
    # Tiles are numbered and assigned round-robin, so batches stay balanced even if line lengths are skewed.
    for batch_index in range(num_batches):
        tile_sides = (
            layout.selectExpr(
                "*",
                f"pmod({batch_index} - first_tile, {num_batches}) AS first_in_batch",
            )
            .filter("first_in_batch < size")
            .selectExpr(
                "*",
                f"explode(sequence(first_in_batch, size - 1, {num_batches})) AS tile",
            )
            .selectExpr(
                *_CHUNKING_COLUMNS,
                "int(first_longer + tile DIV partners) AS longer_block",
                "int(first_shorter + tile % partners) AS shorter_block",
                "explode(array(true, false)) AS is_longer",
            )
            .selectExpr("*", "if(is_longer, longer_block, shorter_block) AS block")
        )
        tiled_lines = blocked_lines.join(broadcast(tile_sides), "block")
        columns = (
            "node",
            "component",
            "line",
            "length",
            "is_longer",
            *_CHUNKING_COLUMNS,
            *_TILE_KEYS,
        )
        yield tiled_lines.select(*columns), math.ceil(num_tiles / num_batches)
