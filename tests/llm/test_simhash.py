import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tallyworks.llm import queries, simhash
from tallyworks.llm.simhash import shard_masks, with_cluster_roots
from tests.llm.corpus import stored
from tests.support import collect_sorted_rows, sort_rows

UINT64_MASK = (1 << 64) - 1


def compute_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def components(nodes, edges):
    clusters = {node: {node} for node in nodes}
    for left, right in edges:
        if clusters[left] is not clusters[right]:
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    return clusters


def find_near_duplicate_pairs(fingerprints, max_distance):
    pairs = combinations(fingerprints, 2)
    return [
        (a, b) for a, b in pairs if ((a ^ b) & UINT64_MASK).bit_count() <= max_distance
    ]


def test_clusters_match_brute_force(spark, corpus_dir):
    texts = stored(corpus_dir, "documents", "doc_id", "text")
    rows = [(doc_id, compute_simhash(text)) for doc_id, text in texts]
    fingerprints = {value for _, value in rows}
    clusters = components(fingerprints, find_near_duplicate_pairs(fingerprints, 4))
    expected = [
        (
            doc_id,
            f"{fingerprint:016x}",
            min(
                n
                for n, other in rows
                if other in clusters[fingerprint] and n is not None
            ),
        )
        for doc_id, fingerprint in rows
    ]
    assert collect_sorted_rows(queries.near_copies(spark, corpus_dir)) == sort_rows(
        expected
    )


@pytest.mark.parametrize(
    "distance, block_size", [(4, 2048), (4, 8), (4, 32), (1, 2048), (7, 64)]
)
def test_cluster_roots_match_hamming_distance_components(frame, distance, block_size):
    rng, fingerprints = random.Random(distance), set()
    for _ in range(6):
        variants = [rng.getrandbits(64)]
        for _ in range(120):
            bits = rng.sample(range(64), rng.randint(1, distance + 1))
            flip_mask = sum(1 << bit for bit in bits)
            variants.append(rng.choice(variants) ^ flip_mask)
        fingerprints.update(value - (1 << 63) for value in variants)
    fingerprints_df = frame("fingerprint bigint", [(value,) for value in fingerprints])
    expected = components(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )
    assert dict(
        collect_sorted_rows(with_cluster_roots(fingerprints_df, distance, block_size))
    ) == {value: min(cluster) for value, cluster in expected.items()}


def test_dense_cluster_is_connected_without_pairwise_comparison(frame, monkeypatch):
    dense_cluster = [
        sum(1 << bit for bit in bits) for bits in combinations(range(63), 3)
    ]
    outlier, probed_fingerprints = 0xFFFF, []

    def record_probes(entries, block_size, original_stray_tiles=simhash._stray_tiles):
        tiles = original_stray_tiles(entries, block_size)
        probed_fingerprints.extend(
            collect_sorted_rows(tiles.filter("probes").select("fingerprint").distinct())
        )
        return tiles

    monkeypatch.setattr(simhash, "_stray_tiles", record_probes)
    clustered_df = with_cluster_roots(
        frame("fingerprint bigint", list(zip([*dense_cluster, outlier]))),
        4,
        block_size=256,
    )
    assert collect_sorted_rows(clustered_df.groupBy("root").count()) == [
        (0b111, len(dense_cluster)),
        (outlier, 1),
    ]
    assert probed_fingerprints == [(outlier,)]


@pytest.mark.parametrize("distance", range(8))
def test_at_least_one_shard_mask_excludes_all_differing_bytes(distance):
    masks = shard_masks(distance)
    for differing_bytes in combinations(range(8), distance):
        assert any(
            mask & sum(0xFF << 8 * position for position in differing_bytes) == 0
            for mask in masks
        )
