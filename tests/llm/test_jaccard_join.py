"""Test that the parity-sketch Jaccard join matches a brute-force all-pairs comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from dwellflow.llm import jaccard_join, parity_sketch
from dwellflow.llm.jaccard_join import (
    drop_near_duplicates,
    link_counts,
    find_similar_pairs,
    cluster_near_duplicates,
)
from dwellflow.llm.ragged import RaggedArray
from dwellflow.llm.words import mix64
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    edited,
    generate_text,
    sorted_rows,
    with_clashing_columns,
)


def shingles(text: str | None, width: int = 5) -> frozenset:
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_pairs(
    sets: list[frozenset], threshold_percent: int = 80
) -> set[tuple[int, int]]:
    pairs = combinations(enumerate(sets), 2)
    return {
        (i, j)
        for (i, left), (j, right) in pairs
        if left and 100 * len(left & right) >= threshold_percent * len(left | right)
    }


def classes(texts: list[str | None]) -> list[tuple]:
    sets = [shingles(text) for text in texts]
    labels = list(range(len(sets)))
    for pair in brute_force_pairs(sets):
        min_label, max_label = sorted(labels[node] for node in pair)
        labels = [min_label if label == max_label else label for label in labels]
    return [
        (
            index,
            len(shingle_set),
            label,
            labels.count(label),
            sets.index(shingle_set) if shingle_set else index,
        )
        for index, (shingle_set, label) in enumerate(zip(sets, labels, strict=True))
    ]


@pytest.fixture(scope="module")
def tricky_texts() -> list[str | None]:
    base_text = generate_text(1, 110)
    shared_prefix = generate_text(2, 90)
    chain_words = generate_text(3, 400).split()
    texts = [edited(base_text, seed % 5, seed) for seed in range(120)]
    texts += [
        f"{shared_prefix} {generate_text(100 + seed, seed)}" for seed in range(0, 60, 2)
    ]
    texts += [" ".join(chain_words[start : start + 94]) for start in range(0, 300, 10)]
    texts += [
        " ".join(generate_text(4, 200).split()[:size])
        for size in (1, 2, 4, 5, 8, 9, 36, 44, 45, 132, 164, 165)
    ]
    return [*texts, None, "", " ", "A b", "a\tB\n", "É b", "é b"]


@pytest.mark.parametrize("percent", [40, 80, 100])
def test_similar_sets_share_join_key_and_sketch_distance_is_lower_bound(percent):
    rng = random.Random(percent)
    bases = [range(1000 * size, 1001 * size) for size in (1, 2, 5, 9, 30, 36, 70, 140)]
    sets = [
        frozenset(rng.sample(base, rng.randint(1 + 2 * len(base) // 3, len(base))))
        for base in bases * 25
    ]
    elements = RaggedArray.of(sets, np.uint64)
    hashed = elements.with_values(mix64(elements.values)).distinct()
    tiers = parity_sketch.FrequencyTiers(
        hashed.values[::40], np.arange(len(hashed.values[::40])) % 9
    )
    set_ids, keys, _ = parity_sketch.pigeonhole_keys(
        hashed, tiers, Fraction(percent, 100)
    )
    sketches = parity_sketch.folded_sketches(hashed)
    for left, right in brute_force_pairs(sets, percent):
        assert set(keys[set_ids == left]) & set(keys[set_ids == right])
        folded = parity_sketch.fold_to_shortest([sketches[left], sketches[right]])
        assert np.bitwise_count(folded[0] ^ folded[1]).sum() <= len(
            sets[left] ^ sets[right]
        )


def test_clusters_match_brute_force(spark, tricky_texts):
    assert sorted_rows(
        cluster_near_duplicates(documents(spark, tricky_texts))
    ) == sorted_rows(classes(tricky_texts))


def test_clusters_match_brute_force_when_groups_exceed_tile_size(
    spark, tricky_texts, monkeypatch, as_if_large
):
    monkeypatch.setattr(jaccard_join, "TILE_SHINGLES", 4000)
    monkeypatch.setattr(jaccard_join, "TIERED_SHINGLES", 50)
    assert sorted_rows(
        cluster_near_duplicates(documents(spark, tricky_texts))
    ) == sorted_rows(classes(tricky_texts))


def test_similar_pairs_of_distinct_sets_match_brute_force(
    spark, tricky_texts, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "TILE_SHINGLES", 12_000)
    sets = [shingles(text, 3) for text in tricky_texts]
    pairs = [
        (i, j)
        for i, j in brute_force_pairs(sets, 70)
        if (sets.index(sets[i]), sets.index(sets[j])) == (i, j)
    ]
    expected = [
        (i, j, len(sets[i] & sets[j]) / len(sets[i] | sets[j])) for i, j in pairs
    ]
    assert sorted_rows(
        find_similar_pairs(documents(spark, tricky_texts), 3, 0.7)
    ) == sorted_rows(expected)


def test_link_counts_match_brute_force(spark, tricky_texts):
    pairs = brute_force_pairs([shingles(text) for text in tricky_texts])
    expected = [
        (index, sum(index in pair for pair in pairs))
        for index in range(len(tricky_texts))
    ]
    assert sorted_rows(link_counts(documents(spark, tricky_texts))) == sorted_rows(
        expected
    )


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TILE_SHINGLES", 10_000)
    tile_row_counts = []
    original_links = jaccard_join._JaccardSelfJoin._links

    def links_spy(join, tiles, spanning):
        tile_row_counts.append(tiles.count())
        return original_links(join, tiles, spanning)

    monkeypatch.setattr(jaccard_join._JaccardSelfJoin, "_links", links_spy)
    near_duplicates_df = documents(
        spark, [edited(generate_text(1, 200), 1, seed) for seed in range(1500)]
    )
    assert cluster_near_duplicates(near_duplicates_df).select(
        "component_id"
    ).distinct().collect() == [(0,)]
    assert sum(tile_row_counts) < 10 * 1500


def test_handles_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (None, generate_text(1, 70), "en", "b"),
        (9, generate_text(1, 71), "en", "b"),
        (None, "x", "", ""),
        (None, "X", "", ""),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    clusters_df = cluster_near_duplicates(docs).select(
        "doc_id", "component_id", "class_size"
    )
    singletons = [
        (doc_id, doc_id, 1) for doc_id in (1, 2, 3, 4, 5, 6, -(2**63), 2**63 - 1)
    ]
    assert sorted_rows(clusters_df) == sorted_rows(
        [*singletons, *[(5, 5, 2), (None, 9, 3), (None, None, 2)] * 2, (9, 9, 3)]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted_rows(deduplicated_df.select("doc_id")) == sorted_rows(
        [row[:1] for row in singletons] + [(5,), (9,), (None,)]
    )


def test_handles_empty_input(spark):
    assert (
        cluster_near_duplicates(documents(spark, [])).collect()
        == link_counts(documents(spark, [])).collect()
        == []
    )
