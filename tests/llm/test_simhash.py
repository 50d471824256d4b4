import random
import re
from collections import Counter

import pytest
import xxhash

from simrec.llm import simhash
from simrec.llm.components import connected_components
from simrec.llm.simhash import (
    SimHashSettings,
    find_near_duplicate_edges,
    drop_near_duplicates,
    near_duplicate_components,
)
from simrec.operators.joins import BROADCAST_LIMIT_SETTING
from tests.llm.support import count_rows_by, documents, generate_edge_case_texts, prose
from tests.support import create_df


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def compute_reference_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [words[n : n + 4] for n in range(max(len(words) - 3, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return signed(
        sum(1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes))
    )


def brute_force_components(
    fingerprints: set[int], max_distance: int = 4
) -> dict[int, int]:
    """Map each fingerprint to the minimum fingerprint in its connected component."""
    roots = {}
    for root in sorted(fingerprints):
        frontier = [] if root in roots else [root]
        while frontier:
            roots.update(dict.fromkeys(frontier, root))
            frontier = [
                candidate
                for candidate in fingerprints - roots.keys()
                if any(
                    ((candidate ^ node) % 2**64).bit_count() <= max_distance
                    for node in frontier
                )
            ]
    return roots


@pytest.fixture(scope="module")
def corpus():
    """Return (doc_id, text, fingerprint, minimum fingerprint in the component) tuples."""
    texts = generate_edge_case_texts() + [
        (n, prose(n // 4, 600) + f" v{n}" * (n % 4)) for n in range(60)
    ]
    texts += [(1000 + n, "A flood OF exact copies") for n in range(500)]
    fingerprints = {
        text: compute_reference_fingerprint(text)
        for text in {text for _, text in texts}
    }
    roots = brute_force_components(set(fingerprints.values()))
    assert len(set(roots.values())) < len(roots)
    return [
        (doc_id, text, fingerprints[text], roots[fingerprints[text]])
        for doc_id, text in texts
    ]


def get_min_id_per_component(corpus) -> dict[int, int]:
    id_root_pairs = sorted(
        (doc_id, root) for doc_id, _, _, root in corpus if doc_id is not None
    )
    return {root: doc_id for doc_id, root in reversed(id_root_pairs)}


def test_components_match_brute_force(spark, corpus):
    result_df = near_duplicate_components(documents(spark, [row[:2] for row in corpus]))
    min_ids = get_min_id_per_component(corpus)
    assert count_rows_by(result_df) == Counter(
        (doc_id, fingerprint, min_ids[root]) for doc_id, _, fingerprint, root in corpus
    )


def test_keeps_one_row_per_component_with_broadcast_disabled(spark, configure, corpus):
    configure({BROADCAST_LIMIT_SETTING: "0"})
    docs_df = documents(spark, [row[:2] for row in corpus] + [(None, "only here")] * 2)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert count_rows_by(deduplicated_df, "doc_id") == Counter(
        (n,) for n in [*get_min_id_per_component(corpus).values(), None]
    )


@pytest.mark.parametrize("distance, key_blocks, tile_rows", [(4, 2, 2048), (3, 1, 16)])
def test_edges_preserve_connectivity_in_chains_and_skewed_cells(
    spark, distance, key_blocks, tile_rows
):
    rng = random.Random(distance)

    def flip_random_bits(value: int, num_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    fingerprints = [
        flip_random_bits(2**63 + 12345, rng.randint(1, 5)) for _ in range(300)
    ]
    for _ in range(300):
        fingerprints.append(
            flip_random_bits(
                fingerprints[-1], rng.choice([distance] * 9 + [distance + 1])
            )
        )
    fingerprints = set(map(signed, fingerprints))
    settings = SimHashSettings(
        max_distance=distance, key_blocks=key_blocks, tile_rows=tile_rows
    )
    edges_df = find_near_duplicate_edges(
        create_df(spark, zip(fingerprints), "fingerprint long"), settings
    )
    expected = brute_force_components(fingerprints, distance)
    assert dict(connected_components(edges_df).collect()) == {
        fingerprint: root
        for fingerprint, root in expected.items()
        if fingerprint != root
    }


def test_dense_group_has_bounded_tile_size_and_replication(spark):
    dense_df = (
        spark.range(40_000)
        .selectExpr("xxhash64(id) & 1073741823 AS fingerprint")
        .distinct()
    )
    settings = SimHashSettings(max_distance=3, key_blocks=1, tile_rows=16)
    tile_sizes_df = (
        simhash._partition_into_tiles(dense_df, settings).groupBy("tile").count()
    )
    max_tile_size, replication_factor = tile_sizes_df.selectExpr(
        "max(count)", "sum(count) / 40000"
    ).first()
    assert max_tile_size <= 3 * settings.tile_rows and replication_factor < 20


@pytest.mark.parametrize(
    "fingerprints, key_blocks", [(0, 2), (10**7, 2), (10**9, 3), (10**11, 4)]
)
def test_blocking_keys_scale_with_corpus_without_missing_near_duplicates(
    fingerprints, key_blocks
):
    settings = SimHashSettings().sized_for(fingerprints)
    masks = [mask % 2**64 for mask in settings.cell_masks()]
    assert settings.key_blocks == key_blocks
    assert all(fingerprints >> mask.bit_count() < 100 for mask in masks)
    rng = random.Random(0)
    for _ in range(5000):
        differing_bits = sum(
            1 << bit for bit in rng.sample(range(64), settings.max_distance)
        )
        assert not all(mask & differing_bits for mask in masks)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_components(documents(spark, [])).isEmpty()
