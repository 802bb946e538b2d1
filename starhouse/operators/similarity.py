"""An exact edit-distance self-join that avoids all-pairs comparison within large blocks.

Candidate pairs come from two filters, neither of which has false negatives:

* Segment filter: if a string is split into ``max_edits + 1`` segments, at least one must appear unchanged
  in any similar string (Li, Deng, Wang and Feng, "Pass-Join"). This generates a few rows per string.
* Symmetric delete: when too many strings share a segment, they are paired only if deleting a few
  characters from each makes them equal. This generates many rows per string, but few false positives.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    levenshtein,
    lit,
    substr,
    xxhash64,
)

from starhouse.functions import all_not_null
from starhouse.functions.arithmetic import integer_divide
from starhouse.operators.joins import (
    flag_matches,
    salt_for_self_join,
    join_lookup,
    repartition_by_keys,
)
from starhouse.sources.scratch import materialize

# A segment or deletion variant shared by more than this many strings is treated as a hot key.
LARGE_BLOCK_THRESHOLD = 256


def find_similar_pairs(
    df: DataFrame,
    key: str,
    block_col: str,
    text_col: str,
    max_edits: int,
    hot_threshold: int = LARGE_BLOCK_THRESHOLD,
) -> DataFrame:
    """Find all key pairs with the same ``block_col`` whose ``text_col`` values are within ``max_edits`` edits.

    Returns the blocking column, ``first`` < ``second`` and ``distance``. Strings are deduplicated before comparison.
    """
    df = materialize(
        df.filter(all_not_null(key, block_col, text_col))
        .select(key, block_col, text_col)
        .distinct()
    )
    df = df.toDF("key", "block", "text")
    texts = materialize(df.groupBy("block", "text").count())
    similar_texts = (
        _generate_candidate_pairs(texts, max_edits, hot_threshold)
        .selectExpr(
            "block", "least(text, other) AS text", "greatest(text, other) AS other"
        )
        .withColumn("distance", levenshtein("text", "other", max_edits))
        .filter("distance >= 0")
        .distinct()
    )
    matches = materialize(
        similar_texts.union(
            texts.filter("count > 1").select("block", "text", "text", lit(0))
        )
    )
    keyed_matches = repartition_by_keys(
        join_lookup(matches, df, ["block", "text"]), "key"
    )
    pairs = join_lookup(
        keyed_matches, df.toDF("other_key", "block", "other"), ["block", "other"]
    )
    return pairs.filter("key < other_key OR (distance > 0 AND key > other_key)").select(
        col("block").alias(block_col),
        least("key", "other_key").alias("first"),
        greatest("key", "other_key").alias("second"),
        "distance",
    )


def _generate_candidate_pairs(
    texts: DataFrame, max_edits: int, hot_threshold: int
) -> DataFrame:
    """Return ``block``, ``text`` and ``other`` for every similar pair. May include false positives and duplicates."""
    segment_indices = range(max_edits + 1)
    segments = _hash_segments(
        texts, max_edits, [(0, segment_index, 0) for segment_index in segment_indices]
    )
    # Enumerate where each segment of a string that is ``length_diff`` characters shorter can appear in this one.
    alignments = [
        (length_diff, segment_index, shift)
        for length_diff in segment_indices
        for segment_index in segment_indices
        for shift in range(-segment_index, segment_index + 1)
        if abs(length_diff - shift) <= max_edits - segment_index
    ]
    probes = _hash_segments(texts, max_edits, alignments)

    def join_on_segment(probe_df: DataFrame, segment_df: DataFrame) -> DataFrame:
        # Force a sort-merge join: both sides are several times larger than Spark estimates and must not be broadcast.
        right = segment_df.selectExpr("segment", "block", "text AS other").hint("merge")
        joined_df = probe_df.join(right, ["segment", "block"])
        return joined_df.filter("text < other OR length(text) > length(other)").select(
            "block", "text", "other"
        )

    hot_segments = materialize(
        segments.groupBy("segment")
        .count()
        .filter(col("count") > hot_threshold)
        .select("segment")
    )
    if hot_segments.isEmpty():
        return join_on_segment(probes, segments)
    probes, segments = (
        flag_matches(side, "segment", hot_segments, "crowded")
        for side in (probes, segments)
    )
    hot_texts = repartition_by_keys(
        probes.filter("crowded").select("block", "text"), "block", "text"
    ).distinct()
    segment_pairs = join_on_segment(
        probes.filter("NOT crowded"), segments.filter("NOT crowded")
    )
    return segment_pairs.union(
        _find_symmetric_delete_pairs(hot_texts, max_edits, hot_threshold)
    )


def _hash_segments(
    texts: DataFrame, max_edits: int, alignments: list[tuple[int, int, int]]
) -> DataFrame:
    """Extract the substring for each alignment and hash it with its block, index and string length as ``segment``."""
    length = F.length("text") - col("shorter")
    start, end = (
        integer_divide(length * (col("part") + offset), max_edits + 1)
        for offset in (0, 1)
    )
    substring = substr("text", start + col("shift") + 1, end - start)
    exploded_df = texts.selectExpr(
        "block",
        "text",
        f"inline(array({', '.join(map(str, alignments))})) AS (shorter, part, shift)",
    )
    return exploded_df.select(
        "block", "text", xxhash64("block", length, "part", substring).alias("segment")
    )


def _find_symmetric_delete_pairs(
    texts: DataFrame, max_edits: int, hot_threshold: int
) -> DataFrame:
    """Find pairs of strings that can be made equal by deleting up to ``max_edits`` characters from each."""
    variants = texts.selectExpr("block", "text", "text AS variant", "1 AS start")
    for _ in range(max_edits):
        # Deleting past the end is a no-op. In a run of repeated characters, only the first position is tried.
        variants = (
            variants.selectExpr(
                "*", "explode(sequence(start, length(variant) + 1)) AS place"
            )
            .filter(
                "place = start OR substr(variant, place, 1) != substr(variant, place - 1, 1)"
            )
            .selectExpr(
                "block",
                "text",
                "overlay(variant, '', place, 1) AS variant",
                "place AS start",
            )
        )
    hashed_df = variants.selectExpr(
        "block", "text", "xxhash64(variant, block) AS variant"
    )
    salted_df = repartition_by_keys(
        salt_for_self_join(hashed_df, "variant", "text", max(hot_threshold, 1)).drop(
            "variant"
        ),
        "tile",
        "block",
    )
    joined_df = salted_df.alias("a").join(
        salted_df.alias("b").hint("merge"), ["tile", "block"]
    )
    return joined_df.filter("a.text < b.text").selectExpr(
        "a.block", "a.text", "b.text AS other"
    )
