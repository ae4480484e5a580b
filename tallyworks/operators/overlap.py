"""Exact set overlap and similarity joins that avoid a full self-join on shared elements.

Sets are given as distinct ``(set_id, element)`` rows and are never collected into arrays. Both
joins use prefix filtering (Chaudhuri, Ganti and Kaushik, 2006): with elements ordered by ascending
frequency, sets with enough overlap must share an element in their prefixes. A frequent element,
such as one in a third of all sets, sorts last in each of them and so generates no candidates.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from tallyworks.operators.joins import lookup
from tallyworks.operators.ordered import with_row_number
from tallyworks.session import task_count
from tallyworks.sources.scratch import materialize

TILE_SIDE = 500


def overlapping_sets(
    memberships_df: DataFrame, min_shared: int = 2, weight: str | None = None
) -> DataFrame:
    """Find the pairs of sets that share at least ``min_shared`` elements.

    Returns ``(set_a < set_b, shared, shared_weight)``. ``weight`` names a column that depends
    only on the element; ``shared_weight`` is its sum over the shared elements.
    """
    if min_shared < 2:
        raise ValueError("min_shared must be at least 2")
    memberships_df = memberships_df.select(
        "set_id", "element", (col(weight) if weight else lit(1)).alias("weight")
    )
    ranked_df = materialize(
        _with_frequency_order(memberships_df).filter("rarity.holders > 1"),
        "shared-elements",
    )
    set_stats_df = (
        ranked_df.groupBy("set_id")
        .agg(F.max("rarity").alias("last"), F.count("*").alias("size"))
        .filter(col("size") >= min_shared)
    )
    prefixes_df = lookup(ranked_df, set_stats_df, "set_id").filter("rarity < last")
    prefixes_df = materialize(
        prefixes_df.select("element", "set_id", "last", "weight"), "prefixes"
    )

    # Each prefix omits its set's last element, and only the rarer of the two can be in both sets.
    candidates_df = (
        _candidate_pairs(prefixes_df, "element")
        .groupBy(
            col("a.set_id").alias("set_a"),
            col("b.set_id").alias("set_b"),
            expr("if(a.last < b.last, b.set_id, a.set_id)").alias("set_id"),
            least("a.last", "b.last")["element"].alias("element"),
        )
        .agg(F.count("*").alias("shared"), F.sum("a.weight").alias("shared_weight"))
    )
    probed_df = candidates_df.join(ranked_df, ["set_id", "element"], "left")
    return probed_df.select(
        "set_a",
        "set_b",
        (col("shared") + isnotnull("rarity").cast("int")).alias("shared"),
        (col("shared_weight") + zeroifnull("weight")).alias("shared_weight"),
    ).filter(col("shared") >= min_shared)


def similar_sets(
    memberships_df: DataFrame, min_similarity: float, min_size: int = 1
) -> DataFrame:
    """Find all pairs of sets with a Jaccard similarity of at least ``min_similarity``.

    Returns ``(set_a < set_b, shared, similarity)``. Identical sets are deduplicated to their
    lowest id before the search, and the matches are then expanded to all duplicates.
    """
    threshold = Fraction(min_similarity).limit_denominator(10**6)
    if not 0 < threshold <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    canonical_map_df = materialize(
        identical_sets(memberships_df, min_size), "identical-sets"
    )
    canonical_df = canonical_map_df.filter("set_id = original").select("set_id", "size")
    ranked_df = materialize(
        _with_frequency_order(lookup(memberships_df, canonical_df, "set_id")),
        "ranked-elements",
    )

    similar_df = _verify_candidates(
        _similarity_candidates(ranked_df, threshold), ranked_df, threshold
    )
    for side in ("a", "b"):
        members_df = canonical_map_df.select(
            col("original").alias(f"set_{side}"), col("set_id").alias(side)
        )
        similar_df = similar_df.join(members_df, f"set_{side}")
    similar_df = similar_df.select(
        least("a", "b").alias("set_a"),
        greatest("a", "b").alias("set_b"),
        "shared",
        "similarity",
    )
    identical_df = _candidate_pairs(canonical_map_df, "original").select(
        "a.set_id", "b.set_id", "a.size", lit(1.0)
    )
    return similar_df.union(identical_df)


def identical_sets(memberships_df: DataFrame, min_size: int = 1) -> DataFrame:
    """Map each set to its canonical id, the lowest id among the sets with the same elements.

    Returns ``(set_id, size, original)``, where ``original`` is the canonical id. Sets are
    compared by their size and an order-independent 128-bit digest.
    """
    digest = [
        bit_xor(xxhash64(lit(half), "element")).alias(half) for half in ("high", "low")
    ]
    fingerprints_df = (
        memberships_df.groupBy("set_id")
        .agg(F.count("*").alias("size"), *digest)
        .filter(col("size") >= min_size)
    )
    fingerprint_cols = ["size", "high", "low"]
    canonical_df = fingerprints_df.groupBy(*fingerprint_cols).agg(
        F.min("set_id").alias("original")
    )
    return lookup(fingerprints_df, canonical_df, fingerprint_cols).select(
        "set_id", "size", "original"
    )


def _with_frequency_order(memberships_df: DataFrame) -> DataFrame:
    """Add ``rarity``, a sort key that totally orders the elements by ascending frequency."""
    frequencies_df = memberships_df.groupBy("element").agg(
        F.count("*").alias("holders")
    )
    joined_df = lookup(memberships_df, frequencies_df, "element")
    return joined_df.withColumn("rarity", struct("holders", "element")).drop("holders")


def _similarity_candidates(ranked_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate candidate pairs, smaller set first, using prefix and positional filtering.

    The smaller set uses a shorter prefix because the other set is at least as large (Xiao et
    al., 2008). Many sets that share too few elements therefore generate no candidates.
    """
    positions_df = with_row_number(ranked_df, ["rarity"], "place", keys=["set_id"])
    size = col("size")
    remaining = col("remaining")
    prefixes_df = (
        positions_df.filter("rarity.holders > 1")
        .selectExpr("element", "set_id", "size", "size - place + 1 AS remaining")
        .filter(_meets_threshold(remaining, size, threshold))
    )
    pairs_df = _candidate_pairs(
        materialize(prefixes_df, "prefixes"),
        "element",
        order=("size", "set_id"),
        may_lead=_meets_threshold(remaining, 2 * size - remaining, threshold),
    )
    total_size = col("a.size") + col("b.size")
    max_overlap = least("a.remaining", "b.remaining")
    return (
        pairs_df.filter(
            _meets_threshold(max_overlap, total_size - max_overlap, threshold)
        )
        .select("a.set_id", "b.set_id", total_size)
        .toDF("set_a", "set_b", "sizes")
        .distinct()
    )


def _verify_candidates(
    candidates_df: DataFrame, memberships_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Compute each candidate pair's Jaccard similarity and keep those that meet the threshold."""
    elements_a_df = memberships_df.selectExpr("set_id AS set_a", "element")
    elements_b_df = memberships_df.selectExpr("set_id AS set_b", "element")
    intersection_df = lookup(candidates_df, elements_a_df, "set_a").join(
        elements_b_df, ["set_b", "element"], "left_semi"
    )
    union_size = col("sizes") - col("shared")
    return (
        intersection_df.groupBy("set_a", "set_b", "sizes")
        .agg(F.count("*").alias("shared"))
        .filter(_meets_threshold(col("shared"), union_size, threshold))
        .select(
            "set_a", "set_b", "shared", (col("shared") / union_size).alias("similarity")
        )
    )


def _meets_threshold(count: Column, total: Column, share: Fraction) -> Column:
    """Test ``count / total >= share`` in integer arithmetic to keep pairs exactly at the threshold."""
    return count * share.denominator >= total * share.numerator


def _candidate_pairs(
    df: DataFrame,
    key: str,
    order: Sequence[str] = ("set_id",),
    may_lead: Column | str = "true",
) -> DataFrame:
    """Self-join prefiltered rows on ``key`` into structs ``a`` and ``b``, in the given ``order``.

    Only rows that satisfy ``may_lead`` can be on the ``a`` side. A key that is still skewed is
    split into square tiles (two-dimensional salting), which run as separate tasks.
    """
    num_tiles = ceil(F.count("*") / TILE_SIDE).alias("tiles")
    skewed_keys_df = df.groupBy(key).agg(num_tiles).filter("tiles > 1")
    tiled_df = lookup(df, skewed_keys_df, key, "left").fillna({"tiles": 1})
    payload = struct(*(name for name in df.columns if name != key))

    salt = pmod(xxhash64("set_id"), col("tiles"))
    all_salts = explode(expr("sequence(0, tiles - 1)"))
    eligible_df = tiled_df.filter(may_lead)
    left_df = eligible_df.select(
        key, payload.alias("a"), salt.alias("row"), all_salts.alias("column")
    )
    right_df = tiled_df.select(
        key, payload.alias("b"), all_salts.alias("row"), salt.alias("column")
    )

    join_keys = [key, "row", "column"]
    # Set the partition count explicitly, because AQE would size this stage by its small input.
    pairs_df = left_df.repartition(task_count(df.sparkSession), *join_keys).join(
        right_df, join_keys
    )
    sort_key_a, sort_key_b = (
        struct(*(f"{side}.{name}" for name in order)) for side in ("a", "b")
    )
    return pairs_df.filter(sort_key_a < sort_key_b).select("a", "b")
