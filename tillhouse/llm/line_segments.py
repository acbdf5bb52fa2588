"""Find candidate line pairs for an edit similarity join, using only built-in Spark functions.

A line that allows k edits is split into k + 1 segments and treated as circular. For any placement
of the edits, some segment has none, and for every n the next n segments have at most n (the
pigeonring principle; Qin and Xiao, 2018). A similar line therefore contains that segment at about
the same position, plus one half of the next. The join key includes both, since a common phrase can
fill a single segment. Pairs are then filtered on the edit distance of the next two and the next
four segments.

The join is partitioned by cell: a length band, a position zone and a tile (a bucket of the band's
lines). Only substrings are shuffled; they are expanded into segments and probes after the shuffle.
There is a probe at every character, so a per-cell Bloom filter drops most before they become rows.
Substrings overlap, so the bands are processed in passes, with only one pass on disk at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillhouse.llm.steps import materialise
from tillhouse.operators.frames import prevent_inlining, union_by_name
from tillhouse.operators.joins import lookup
from tillhouse.session import configured

CELL_SEGMENTS = 400_000
PASS_CHARACTERS = 24_000_000

_TASK_SEGMENTS = 50_000
# The substrings of this fraction of the lines use about as much disk as the full input.
_PASS_SHARE = 1 / 8
# Disk overhead of ids and overlap for each zone of a line, in characters.
_ZONE_CHARACTERS = 40
# Probing one more tile costs about as much as comparing a line with this many near duplicates.
_PROBING_COST = 64
_ROUNDING = 1e-9
_SEGMENTS_PER_WORD = 2
# Number of segments compared after a matching one; enough to extend past most common phrases.
_LOOKAHEAD_LENGTH = 4
_CELL_JOIN_CONF = {
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Whole-stage codegen reads a cell's Bloom filter in place instead of copying it per probe.
    "spark.sql.codegen.wholeStage": "true",
    # Positions within a line cannot overflow, and ANSI checks would slow down every probe.
    "spark.sql.ansi.enabled": "false",
}


def allowed_edits(length: Column, min_similarity: float) -> Column:
    """Return the maximum edit distance between two similar lines, given the longer one's length."""
    return F.floor(length * (1 - min_similarity) + _ROUNDING).cast("int")


def find_candidate_pairs(
    lines: DataFrame,
    min_similarity: float,
    cell_segments: int = CELL_SEGMENTS,
    pass_characters: int = PASS_CHARACTERS,
) -> DataFrame:
    """Return (``line``, ``other``) candidates, including every similar pair with different roots.

    ``lines`` must have ``line``, ``root`` and ``spelling`` columns. Cells are limited to about
    ``cell_segments`` segments to bound task memory. Inputs larger than ``pass_characters`` are
    processed in multiple passes to bound disk usage. Neither setting affects the result. A pair's
    ``likeness`` increases with the fraction of its segments that match.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("the similarity must be above 0 and at most 1")
    lines = materialise(_encode_rings(lines, min_similarity))
    bands = F.inline(
        _length_bands(lines.agg(F.max("size")).first()[0] or 1, min_similarity)
    )
    banded = lines.select("*", bands)
    index_lines = banded.filter("size BETWEEN shortest AND longest AND most_edits > 0")
    index_lines = _with_tile(index_lines, cell_segments)
    num_zones = F.ceil(F.col("size") / F.col("zone_size"))
    band_stats = materialise(
        index_lines.groupBy("shortest", "longest", "most_edits").agg(
            F.collect_set("tile").alias("tiles"),
            F.sum("size").alias("characters"),
            F.sum(F.col("size") + num_zones * _ZONE_CHARACTERS).alias("weight"),
        )
    )
    probe_lines = banded.filter("size BETWEEN shortest - most_edits AND longest")
    probe_lines = lookup(
        probe_lines, band_stats.select("shortest", "tiles"), "shortest", "inner"
    )
    probe_lines = probe_lines.withColumn("tile", F.explode("tiles")).filter(
        "tile != family"
    )
    index_lines = index_lines.withColumn(
        "edits", allowed_edits(F.col("size"), min_similarity)
    )

    results = []
    weighted_bands = band_stats.withColumn(
        "weight", F.col("weight") * F.size("tiles")
    ).drop("tiles")
    for pass_bands in _plan_passes(sorted(weighted_bands.collect()), pass_characters):
        in_pass = F.col("shortest").between(
            pass_bands[0].shortest, pass_bands[-1].shortest
        )
        min_probe_length = min(band.shortest - band.most_edits for band in pass_bands)
        in_pass &= F.col("size").between(min_probe_length, pass_bands[-1].longest)
        num_segments = int(
            sum(band.characters for band in pass_bands) * (1 - min_similarity)
        )
        num_partitions = max(
            num_segments // _TASK_SEGMENTS,
            lines.sparkSession.sparkContext.defaultParallelism,
        )
        with configured(lines.sparkSession, _CELL_JOIN_CONF):
            results.append(
                _join_candidates(
                    index_lines.filter(in_pass),
                    probe_lines.filter(in_pass),
                    num_partitions,
                )
            )
    line_key = F.struct("fingerprint", "hash")
    pair_template = lines.select(
        line_key.alias("line"), line_key.alias("other"), F.lit(0.0).alias("likeness")
    )
    return union_by_name(results or [pair_template.limit(0)])


def _encode_rings(lines: DataFrame, min_similarity: float) -> DataFrame:
    """Encode each line as a ``ring``: one byte per character, with its prefix repeated at the end.

    Bytes can be sliced at any offset without scanning. Characters that map to the same byte only
    increase similarity, so collisions cause no false negatives.
    """
    runs = F.regexp_extract_all("spelling", F.lit(r"\p{ASCII}++|\P{ASCII}"), 0)
    ascii_runs = F.transform(
        runs,
        lambda run: F.when(F.ascii(run) < 128, run).otherwise(
            F.char(F.ascii(run) % 127)
        ),
    )
    is_ascii = F.octet_length("spelling") == F.col("size")
    ascii_text = F.when(is_ascii, F.col("spelling")).otherwise(
        F.array_join(ascii_runs, "")
    )
    max_width = math.ceil(1 / max(1 - min_similarity, _ROUNDING))
    return (
        lines.withColumn("size", F.length("spelling"))
        .withColumn("bytes", prevent_inlining(ascii_text.cast("binary")))
        .selectExpr(
            "line.*",
            "xxhash64(root) AS family",
            "size",
            f"rpad(bytes, size + {_LOOKAHEAD_LENGTH} * least(size, {max_width}), bytes) AS ring",
        )
    )


def _plan_passes(bands: list[Row], pass_characters: int) -> Iterator[list[Row]]:
    """Group adjacent bands into passes under a ``weight`` limit. An oversized band runs alone.

    Weight estimates disk usage, which is highest for short lines and bands with multiple tiles.
    """
    total_characters = max(sum(band.characters for band in bands), 1)
    max_weight = max(pass_characters / total_characters, _PASS_SHARE) * sum(
        band.weight for band in bands
    )
    pass_bands: list[Row] = []
    for band in bands:
        if pass_bands and sum(b.weight for b in pass_bands) + band.weight > max_weight:
            yield pass_bands
            pass_bands = []
        pass_bands.append(band)
    if pass_bands:
        yield pass_bands


def _join_candidates(
    index_lines: DataFrame, probe_lines: DataFrame, num_partitions: int
) -> DataFrame:
    """Join segments to probes per cell, expanding only the probes that pass the Bloom filter.

    A task may receive several full cells, or the cell of a large family. A sort-merge join is used
    because it can spill to disk, whereas a hash table of the segments would have to fit in memory.
    """
    segments = _with_long_keys(_build_segments(index_lines, num_partitions), shifts=[0])
    probes = _build_probes(probe_lines, _build_bloom_filters(segments), num_partitions)
    probes = _with_long_keys(probes, shifts=[-1, 0, 1]).filter(
        _bloom_might_contain("long_key")
    )
    index_side = segments.alias("own").hint("merge")
    probe_side = probes.drop("bloom").alias("its")
    pairs = probe_side.join(index_side, _could_align()).groupBy(
        F.struct("own.fingerprint", "own.hash").alias("line"),
        F.struct("its.fingerprint", "its.hash").alias("other"),
    )
    return materialise(pairs.agg(F.expr("count(*) / (max(own.edits) + 1) AS likeness")))


def _length_bands(max_length: int, min_similarity: float) -> Column:
    """Build an array of length ranges, each with a common segment ``width`` and a ``zone_size``."""

    def max_edits(length: int) -> int:
        return math.floor(length * (1 - min_similarity) + _ROUNDING)

    bands, shortest = [], 1
    while shortest <= max_length:
        longest = shortest + shortest // 9
        width = min(n // (max_edits(n) + 1) for n in range(shortest, longest + 1))
        zone_size = width * (max_edits(longest) // width + 1)
        bands.append(
            f"struct({shortest} AS shortest, {longest} AS longest, {max_edits(longest)} AS most_edits,"
            f" {width} AS width, {zone_size} AS zone_size)"
        )
        shortest = longest + 1
    return F.expr(f"array({', '.join(bands)})")


def _with_tile(index_lines: DataFrame, cell_segments: int) -> DataFrame:
    """Hash each band's lines into tiles. A large family gets its own tile to avoid a self-join.

    ``words`` is the Bloom filter size, in longs, for each of the tile's cells.
    """
    band_counts = materialise(
        index_lines.groupBy("shortest").agg(F.count("*").alias("crowd"))
    )
    family_counts = lookup(
        index_lines.groupBy("shortest", "family").count(), band_counts, "shortest"
    )
    large_families = family_counts.filter(
        F.col("count") * F.col("count") > _PROBING_COST * F.col("crowd")
    )
    large_families = materialise(
        large_families.select(
            "shortest", "family", "count", F.col("family").alias("tile")
        )
    )
    shared_tile = F.expr(
        f"pmod(hash, ceil(crowd * zone_size / width / {cell_segments}))"
    )
    joined = lookup(
        lookup(index_lines, band_counts, "shortest"),
        large_families,
        ["shortest", "family"],
    )
    segments_per_zone = F.col("zone_size") / F.col("width")
    shared_cell_size = F.least(F.col("crowd") * segments_per_zone, F.lit(cell_segments))
    bloom_words = F.ceil(
        F.coalesce(F.col("count") * segments_per_zone, shared_cell_size)
        / _SEGMENTS_PER_WORD
    )
    return joined.withColumns(
        {"tile": F.coalesce("tile", shared_tile), "words": bloom_words.cast("int")}
    )


def _partition_by_cell(
    line_zones: DataFrame, num_partitions: int, *columns: str
) -> DataFrame:
    """Repartition by cell, keeping the substring (``piece``) for positions ``low`` to ``high``."""
    pieces = line_zones.filter("low <= high").selectExpr(
        "hash(shortest, zone, tile) AS cell",
        f"substr(ring, low + 1, high - low + {1 + _LOOKAHEAD_LENGTH} * width) AS piece",
        *["fingerprint", "hash", "family", "size", "width", "low", "high", *columns],
    )
    return pieces.repartition(num_partitions, "cell")


def _build_segments(index_lines: DataFrame, num_partitions: int) -> DataFrame:
    """Return each segment's ``key``, ``start``, edits ``left`` and lookahead text (``sequel``)."""
    line_zones = (
        index_lines.selectExpr(
            "*", "explode(sequence(0, int(edits * width DIV zone_size))) AS zone"
        )
        .selectExpr("*", "zone * zone_size AS low")
        .selectExpr("*", "least(low + zone_size - width, edits * width) AS high")
    )
    segments = _extract_segment_keys(
        _partition_by_cell(line_zones, num_partitions, "edits", "words"),
        step=F.col("width"),
    )
    return segments.selectExpr("*", "edits - start DIV width AS left")


def _build_probes(
    probe_lines: DataFrame, bloom_filters: DataFrame, num_partitions: int
) -> DataFrame:
    """Generate a probe ``key`` at every ``start`` that edits could shift a zone's segment to.

    The edits ``left`` after a segment must cover the difference in suffix lengths, so later zones
    have a narrower probe window. Probes that fail the cell's Bloom filter are dropped.
    """
    max_length_diff = "least(longest - size, most_edits)"
    min_length_diff = "greatest(shortest - size, 0)"
    remaining_edits = "(most_edits - zone * zone_size DIV width)"
    max_left_shift = f"int(least((most_edits + {max_length_diff}) DIV 2, {remaining_edits} + {max_length_diff}))"
    max_right_shift = f"int(least((most_edits - {min_length_diff}) DIV 2, {remaining_edits} - {min_length_diff}))"
    zones = "sequence(0, int(most_edits * width DIV zone_size))"
    line_zones = probe_lines.selectExpr("*", f"explode({zones}) AS zone").selectExpr(
        "*",
        f"greatest(zone * zone_size - {max_left_shift}, 0) AS low",
        f"least((zone + 1) * zone_size + {max_right_shift}, size) - width AS high",
    )
    pieces = _partition_by_cell(line_zones, num_partitions).join(
        bloom_filters.hint("shuffle_hash"), "cell"
    )
    return _extract_segment_keys(pieces, step=F.lit(1)).filter(
        _bloom_might_contain("key")
    )


def _extract_segment_keys(pieces: DataFrame, step: Column) -> DataFrame:
    """Emit a segment's ``start``, ``key`` and lookahead (``sequel``) every ``step`` positions."""
    lookahead = f"substring(piece, start - low + 1 + width, {_LOOKAHEAD_LENGTH} * width) AS sequel"
    return (
        pieces.withColumn("piece", prevent_inlining(F.col("piece")))
        .withColumn("start", F.explode(F.sequence("low", "high", step)))
        .withColumn(
            "key",
            prevent_inlining(F.expr("hash(substring(piece, start - low + 1, width))")),
        )
        .selectExpr("*", lookahead)
    )


def _bloom_slot_sql(key: str) -> tuple[str, str]:
    """Return SQL expressions for a key's Bloom filter word index and two-bit mask."""
    bits = (f"shiftleft(1L, shiftright({key}, {n}))" for n in (20, 26))
    return f"pmod({key}, words)", f"({' | '.join(bits)})"


def _bloom_might_contain(key: str) -> Column:
    word_index, mask = _bloom_slot_sql(key)
    return F.expr(f"({mask} & ~coalesce(get(bloom, {word_index}), 0L)) = 0")


def _build_bloom_filters(segments: DataFrame) -> DataFrame:
    """Build a ``bloom`` filter of each cell's keys and long keys, omitting trailing zero words."""
    word_index, mask = _bloom_slot_sql("any_key")
    gap_size = "entry.word - coalesce(get(used, n - 1).word, -1) - 1"
    padded_words = f"transform(used, (entry, n) -> array_append(array_repeat(0L, {gap_size}), entry.bits))"
    return (
        segments.selectExpr("cell", "words", "explode(array(key, long_key)) AS any_key")
        .groupBy("cell", "words", F.expr(word_index).alias("word"))
        .agg(F.bit_or(F.expr(mask)).alias("bits"))
        .groupBy("cell", "words")
        .agg(F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("used"))
        .withColumn("used", prevent_inlining(F.col("used")))
        .selectExpr("cell", "words", f"flatten({padded_words}) AS bloom")
    )


def _with_long_keys(df: DataFrame, shifts: list[int]) -> DataFrame:
    """Add ``long_key`` join keys that combine a segment with either half of the next one.

    A single edit leaves either the first half intact, or the second, offset by one of ``shifts``.
    """
    half_width = "shiftright(width, 1)"
    first_half_key = f"hash(key, substring(sequel, 1, {half_width}))"
    second_half_keys = [
        f"~hash(key, substring(sequel, {half_width} + {1 + n}, width - {half_width}))"
        for n in shifts
    ]
    return df.selectExpr(
        "*",
        f"explode(array({first_half_key}, {', '.join(second_half_keys)})) AS long_key",
    )


def _could_align() -> Column:
    """Build the join condition for a probe that could be an unedited segment of a longer line.

    The cheapest predicates come first. Each edit in the lookahead counts twice, since it can also
    shift the end by one character. The long key precedes the cell because sorting is fastest when
    the first column resolves most comparisons.
    """

    def within_edit_limit(num_segments: int) -> str:
        operands = (
            f"string(substr({s}.sequel, 1, {num_segments} * own.width))"
            for s in ("own", "its")
        )
        return f"levenshtein({', '.join(operands)}, {2 * num_segments}) >= 0"

    prefix_diff = "abs(own.start - its.start)"
    suffix_diff = "abs((own.size - own.start) - (its.size - its.start))"
    return F.expr(
        "own.long_key = its.long_key AND own.cell = its.cell"
        f" AND {suffix_diff} <= own.left AND {prefix_diff} + {suffix_diff} <= own.edits"
        " AND (its.size < own.size OR its.size = own.size AND its.hash <= own.hash)"
        " AND own.family != its.family"
        f" AND (own.sequel = its.sequel OR {within_edit_limit(2)} AND {within_edit_limit(_LOOKAHEAD_LENGTH)})"
    )
