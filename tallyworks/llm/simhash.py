"""Near-duplicate detection with SimHash (Charikar, 2002) and an inverted index of positional bytes.

Fingerprints within Hamming distance d agree in at least 8 - d of their eight bytes. The index has
one posting list per byte position and value. Pairs that share at least 8 - d posting lists become
candidates and are verified by their exact Hamming distance.

A single index for the whole corpus would have only 2,048 lists, so it is sharded: a shard holds the
fingerprints that agree at a few positions, and indexes their remaining bytes. The positions are
chosen so that every candidate pair shares at least one shard. Fingerprints are deduplicated before
indexing, and tasks return spanning trees instead of pairs.

A large cluster of near duplicates skews its shards. Oversized shards are first indexed in short
runs of similar fingerprints, which connects most of the cluster. Only the outliers (fingerprints
outside a shard's largest component) then probe the whole shard, since no other pair could merge
two components.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    floor,
    lit,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from tallyworks.llm.columns import (
    select_id_and_text,
    limit_arrow_batch_size,
    with_text_results,
)
from tallyworks.llm.ragged import RaggedArray, bounded_slices, raw_bytes
from tallyworks.operators.graph import contract_to_stars
from tallyworks.operators.joins import lookup
from tallyworks.operators.ordered import with_row_number
from tallyworks.session import task_count
from tallyworks.sources.scratch import Scratch, materialize

HASH_SEED = 42
POSITIONS = 8
SHARD_POSITIONS = 3
SHARD = ["mask", "shared"]
BLOCK_SIZE = 1024
RUNS_PER_BLOCK = 8
TALLIES_AT_ONCE = 1 << 20


def find_near_copies(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    doc_id: str | Column = "doc_id",
    text: str | Column = "text",
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id, component_size)`` for each row.

    Rows are linked if their fingerprints differ in at most ``max_distance`` bits, and each
    connected component is identified by its smallest id. Texts are never truncated. Texts that are
    null or have no words get fingerprint 0 and are clustered normally. Duplicate rows are counted
    and returned separately. Rows with a null id are clustered but never supply a component id.
    Empty input gives an empty result, and other columns are not read.
    """
    hashed = with_fingerprints(select_id_and_text(docs, doc_id, text), shingle_words)
    fingerprints = materialize(hashed.drop("text"), "fingerprints")
    clustered = with_cluster_roots(fingerprints, max_distance)
    components = clustered.groupBy("root").agg(
        F.min("doc_id").alias("component_id"), count("*").alias("component_size")
    )
    return lookup(clustered, components, "root").select(
        "doc_id", "fingerprint", "component_id", "component_size"
    )


def with_fingerprints(
    docs: DataFrame, shingle_words: int = 4, text: str | Column = "text"
) -> DataFrame:
    """Add ``fingerprint``: the bits that are set in over half the XXH64 hashes of the shingles.

    Text is split on ASCII whitespace, and only A-Z is lowercased. Every occurrence of a shingle
    counts, and a text with fewer than ``shingle_words`` words forms a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")

    def compute_fingerprints(texts: pa.Array) -> list[np.ndarray]:
        return [_majority_bits(_shingle_hashes(texts, shingle_words))]

    return with_text_results(docs, text, compute_fingerprints, "fingerprint bigint")


def with_cluster_roots(
    df: DataFrame, max_distance: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Add ``root``, the smallest ``fingerprint`` in each row's connected component.

    ``df`` should be materialized. ``block_size`` bounds the work per tile and does not affect the
    result.
    """
    if not 0 <= max_distance < POSITIONS:
        raise ValueError(f"max_distance must be from 0 to {POSITIONS - 1}")
    spark = df.sparkSession
    # Use a fixed partition count, because AQE would size this stage by its small input.
    distinct = df.select("fingerprint").distinct()
    distinct = distinct.repartition(task_count(spark), xxhash64("fingerprint"))
    masks = lit(shard_masks(max_distance)).cast("array<bigint>")
    entries = distinct.withColumn("mask", explode(masks)).withColumn(
        "shared", expr("fingerprint & mask")
    )
    with Scratch(spark, "shards") as scratch:
        sizes = entries.groupBy(*SHARD).count()
        skewed_shards, n_skewed = scratch.save_counting(
            sizes.filter(col("count") > block_size)
        )
        unskewed = lookup(entries, skewed_shards, SHARD, "left_anti").withColumn(
            "tile", lit(0)
        )
        if not n_skewed:
            return _join_roots(
                df, contract_to_stars(_spanning_edges(unskewed, max_distance))
            )

        skewed = scratch.save(lookup(entries, skewed_shards, SHARD, "left_semi"))
        # Stagger run boundaries across shards so that the runs overlap and connect.
        shifted = col("place") + pmod(F.hash("mask"), lit(block_size))
        runs = with_row_number(skewed, ["fingerprint"], "place", SHARD).select(
            *entries.columns, floor(shifted * RUNS_PER_BLOCK / block_size).alias("tile")
        )
        stars = contract_to_stars(
            _spanning_edges(unskewed.unionByName(runs), max_distance)
        )
        tiles = _stray_tiles(scratch.save(_join_roots(skewed, stars)), block_size)
        remaining_edges = _spanning_edges(tiles, max_distance, probes=col("probes"))
        return _join_roots(df, contract_to_stars(stars.union(remaining_edges)))


def shard_masks(max_distance: int) -> list[int]:
    """Choose byte masks such that any ``8 - max_distance`` positions contain at least one mask."""
    min_shared = POSITIONS - max_distance
    uncovered = [set(subset) for subset in combinations(range(POSITIONS), min_shared)]
    mask_size = min(SHARD_POSITIONS, min_shared - 1)
    candidates = [set(subset) for subset in combinations(range(POSITIONS), mask_size)]
    masks = []
    while uncovered:
        best = max(
            candidates,
            key=lambda candidate: sum(candidate <= subset for subset in uncovered),
        )
        uncovered = [subset for subset in uncovered if not best <= subset]
        mask = bytes(0xFF * (position in best) for position in range(POSITIONS))
        masks.append(int.from_bytes(mask, "little", signed=True))
    return masks


def _join_roots(df: DataFrame, stars: DataFrame) -> DataFrame:
    joined = lookup(df, stars.toDF("fingerprint", "root"), "fingerprint", "left")
    return joined.withColumn("root", coalesce("root", "fingerprint"))


def _stray_tiles(crowd: DataFrame, block_size: int) -> DataFrame:
    """Build tiles that pair each block of a shard's outliers with each block of the whole shard.

    Outliers are the entries outside the shard's largest component; ``probes`` marks their side.
    """
    components = crowd.groupBy(*SHARD, "root").count()
    shards = components.groupBy(*SHARD).agg(
        F.max(struct("count", "root"))["root"].alias("main_root"),
        ceil((F.sum("count") - F.max("count")) / block_size).alias("rows"),
        ceil(F.sum("count") / block_size).alias("columns"),
    )
    members = lookup(crowd, shards.filter("rows > 0"), SHARD)

    def assign_tiles(
        df: DataFrame, hash_axis: str, copy_axis: str, probes: bool
    ) -> DataFrame:
        bucketed = df.withColumn(
            hash_axis, pmod(xxhash64("fingerprint"), f"{hash_axis}s")
        )
        replicated = bucketed.withColumn(
            copy_axis, explode(expr(f"sequence(0, {copy_axis}s - 1)"))
        )
        tile = expr("row * columns + column")
        return replicated.withColumns({"tile": tile, "probes": lit(probes)})

    outliers = members.filter("root != main_root")
    return assign_tiles(outliers, "row", "column", True).unionByName(
        assign_tiles(members, "column", "row", False)
    )


def _spanning_edges(
    entries: DataFrame, max_distance: int, probes: Column | None = None
) -> DataFrame:
    """Return ``(high, low)`` spanning forest edges for the near duplicates in each shard ``tile``.

    If ``probes`` is given, only search for pairs that include an entry for which it is true.
    """

    def build_spanning_forest(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tiles = RaggedArray.from_lists(batch["members"])
            masks = batch["mask"].to_numpy()
            n_probes = batch["n_probes"].to_numpy()
            nodes, node_ids = np.unique(tiles.values, return_inverse=True)
            roots = np.arange(len(nodes))
            for left, right in _find_near_duplicate_pairs(
                tiles, masks, n_probes, max_distance
            ):
                _union_trees(roots, node_ids[left], node_ids[right])
            is_child = roots != np.arange(len(nodes))
            yield pa.record_batch(
                {"high": nodes[is_child], "low": nodes[roots[is_child]]}
            )

    limit_arrow_batch_size(entries.sparkSession)
    probes = lit(True) if probes is None else probes
    probe_list, rest = (
        collect_list(when(cond, col("fingerprint"))) for cond in (probes, ~probes)
    )
    tiles = entries.groupBy(*SHARD, "tile").agg(
        concat(probe_list, rest).alias("members"), size(probe_list).alias("n_probes")
    )
    candidate_tiles = tiles.filter(size("members") > 1).select(
        "mask", "members", "n_probes"
    )
    return candidate_tiles.mapInArrow(build_spanning_forest, "high bigint, low bigint")


def _find_near_duplicate_pairs(
    tiles: RaggedArray, masks: np.ndarray, n_probes: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the index pairs of near duplicates within each tile, in chunks.

    Each tile is indexed by positional bytes. Pairs are filtered by their number of shared posting
    lists, then verified by Hamming distance.
    """
    tile = tiles.row_numbers()
    member, position = np.nonzero(_to_byte_matrix(masks)[tile] == 0)
    keys = (tile[member] * POSITIONS + position) << 8 | _to_byte_matrix(tiles.values)[
        member, position
    ]
    order = np.argsort(keys, kind="stable")
    postings = member[order]
    # For each member and indexed position, find the range of later entries in its posting list.
    starts = (np.argsort(order) + 1).reshape(len(tile), -1)
    counts = (
        np.searchsorted(keys[order], keys, side="right").reshape(starts.shape) - starts
    )
    counts[tiles.places() >= n_probes[tile]] = 0
    min_shared = starts.shape[1] - max_distance

    n_postings = counts.sum(axis=1)
    for chunk in bounded_slices(n_postings, TALLIES_AT_ONCE):
        right = postings[
            RaggedArray.ranges(starts[chunk].ravel(), counts[chunk].ravel()).values
        ]
        left = np.repeat(np.arange(chunk.start, chunk.stop), n_postings[chunk])
        pairs, n_shared = np.unique(left << 32 | right, return_counts=True)
        left, right = np.divmod(pairs[n_shared >= min_shared], 1 << 32)
        differing_bits = (tiles.values[left] ^ tiles.values[right]).view(np.uint64)
        is_match = np.bitwise_count(differing_bits) <= max_distance
        yield left[is_match], right[is_match]


def _union_trees(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's trees in place. On entry and exit, nodes point to their tree's minimum."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots[:] = grandparents


def _shingle_hashes(texts: pa.Array, shingle_words: int) -> RaggedArray:
    content = raw_bytes(pc.ascii_lower(texts))
    is_space = (content.values == 0x20) | (
        (content.values >= 0x09) & (content.values <= 0x0D)
    )
    words, starts_by_text = content.runs(~is_space)
    normalized = np.insert(words.values, words.offsets[1:], 0x20).tobytes()
    word_starts = words.offsets + np.arange(len(words) + 1)

    widths = np.minimum(starts_by_text.lengths, shingle_words)
    counts = np.where(widths > 0, starts_by_text.lengths - widths + 1, 0)
    shingles = RaggedArray.ranges(starts_by_text.offsets[:-1], counts)
    starts = word_starts[shingles.values].tolist()
    ends = (word_starts[shingles.values + np.repeat(widths, counts)] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = [
        digest(normalized[start:end], HASH_SEED) for start, end in zip(starts, ends)
    ]
    return shingles.holding(np.array(hashes, np.uint64))


def _majority_bits(hashes: RaggedArray) -> np.ndarray:
    fingerprints = np.zeros(len(hashes), np.uint64)
    for bit in np.uint64(1) << np.arange(64, dtype=np.uint64):
        votes = hashes.holding(hashes.values & bit != 0).sums()
        fingerprints[2 * votes > hashes.lengths] |= bit
    return fingerprints.view(np.int64)


def _to_byte_matrix(values: np.ndarray) -> np.ndarray:
    return values.view(np.uint8).reshape(-1, POSITIONS)
