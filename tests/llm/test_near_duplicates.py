"""Test near-duplicate grouping against brute force, plus MinHash and connected components."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from riskframe.cluster import TASK_ROWS
from riskframe.llm import near_duplicates
from riskframe.llm.components import connected_components
from riskframe.llm.minhash import MinHash
from riskframe.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from riskframe.sources.folders import ScratchSpace
from tests.llm.support import (
    make_df,
    collect_sorted,
    make_documents_df,
    make_text,
    words,
)
from tests.support import settings

SMALL_BLOCKS_CONF = {near_duplicates.BLOCK_DOCUMENTS.setting: 6}


def reference_component_ids(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return [min(components[node]) for node in nodes]


def brute_force_components(texts):
    shingles = [
        set(zip(*(text.split()[offset:] for offset in range(5)))) for text in texts
    ]
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 4 * len(shingles[a] & shingles[b]) >= 3 * len(shingles[a] | shingles[b])
    ]
    return reference_component_ids(range(len(texts)), edges)


def test_handles_threshold_ties_transitive_matches_short_texts_and_null_ids(spark):
    base_words = words(60, 0)
    rows = [
        (1, " ".join(base_words[:34])),
        (2, " ".join(base_words[:44])),
        (3, " ".join(base_words[:57])),
        (4, " ".join(base_words[:26])),
        (5, "Two  Words"),
        (6, "two\nwords"),
        (7, "two words more"),
        (8, "É"),
        (9, "é"),
        (10, ""),
        (11, ""),
        (12, None),
        (None, "two words"),
    ]
    docs = make_df(spark, "documents", rows)
    groups = collect_sorted(group_near_duplicates(docs))
    assert [row.n_shingles for row in groups] == [
        30,
        40,
        53,
        22,
        1,
        1,
        1,
        1,
        1,
        0,
        0,
        0,
        1,
    ]
    assert [row.component_id for row in groups] == [
        1,
        1,
        1,
        4,
        5,
        5,
        7,
        8,
        9,
        10,
        11,
        12,
        None,
    ]
    deduplicated_ids = collect_sorted(
        drop_near_duplicates(docs.union(docs.filter("doc_id IN (1, 2, 10)"))), "doc_id"
    )
    assert deduplicated_ids == [1, 4, 5, 7, 8, 9, 10, 11, 12, None]


def test_groups_match_brute_force_near_similarity_threshold(spark):
    rng = random.Random(1)
    base_words = words(90, "base")
    texts = []
    for doc_id in range(90):
        variant = list(base_words)
        for word in words(rng.choice([1, 2, 2, 2, 2, 3]), doc_id):
            variant[rng.randrange(90)] = word
        texts.append(" ".join(variant))
    texts += [
        f"{make_text(50, 'passage')} {make_text(rng.randint(4, 16), n + 0.5)}"
        for n in range(50)
    ]
    texts += texts[:5] * 3
    expected = brute_force_components(texts)
    assert 10 < len(set(expected)) < 100
    with settings(spark, SMALL_BLOCKS_CONF):
        assert (
            collect_sorted(
                group_near_duplicates(make_documents_df(spark, texts)), "component_id"
            )
            == expected
        )


def test_shared_passage_alone_produces_no_second_pass_tiles(spark, monkeypatch):
    tile_counts = []
    original_links = near_duplicates._NearDuplicateSearch._links

    def spy_on_links(search, tiles):
        tile_counts.append(tiles.count())
        return original_links(search, tiles)

    monkeypatch.setattr(near_duplicates._NearDuplicateSearch, "_links", spy_on_links)
    docs = make_documents_df(
        spark, [f"{make_text(60, 'passage')} {make_text(15, n)}" for n in range(200)]
    )
    with settings(spark, SMALL_BLOCKS_CONF):
        assert all(collect_sorted(group_near_duplicates(docs), "kept"))
    assert tile_counts[0] > 200 and tile_counts[1:] == [0]


@pytest.mark.parametrize("task_rows", [1, 1000])
def test_connected_components_of_path_and_star_graphs_across_partitions(
    spark, task_rows
):
    shuffled_nodes = random.Random(0).sample(range(1000, 1200), 200)
    edges = [(n, n + 1) for n in range(-50, 150)] + [(500, n) for n in range(400, 700)]
    edges += zip(shuffled_nodes, shuffled_nodes[1:])
    nodes = sorted({node for edge in edges for node in edge})
    edges_df = spark.createDataFrame(pa.table(list(np.sort(edges).T), ["low", "high"]))
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": False}
    with settings(
        spark, no_coalesce_conf | {TASK_ROWS.setting: task_rows}
    ), ScratchSpace(spark) as scratch:
        actual = collect_sorted(connected_components(edges_df, scratch), "component")
    assert actual == reference_component_ids(nodes, edges)


@pytest.mark.parametrize(("n_shared", "least", "most"), [(60, 0.95, 1), (35, 0, 0.002)])
def test_minhash_candidate_rate_is_within_expected_bounds(n_shared, least, most):
    minhash = MinHash(miss_probability=0.05)
    n_pairs = 1500
    texts = []
    for pair_id in range(n_pairs):
        pair_words = words(144 - n_shared, pair_id)
        texts += [" ".join(pair_words[:74]), " ".join(pair_words[-74:])]
    shingle_counts, buckets, signatures = minhash.sketch(pa.array(texts))
    pairs = np.arange(2 * n_pairs).reshape(-1, 2)
    candidate_pairs = pairs[(buckets[::2] == buckets[1::2]).any(axis=1)]
    assert set(shingle_counts) == {70}
    assert (
        least <= len(minhash.survivors(signatures, candidate_pairs)) / n_pairs <= most
    )
    match_rates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    jaccard = n_shared / (140 - n_shared)
    assert match_rates.mean() == pytest.approx(jaccard, abs=0.01)
    assert match_rates.var() == pytest.approx(jaccard * (1 - jaccard) / 256, rel=0.15)
