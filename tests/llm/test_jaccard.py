import random
from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyloom.llm import queries
from tallyloom.llm.arrays import lengths_to_offsets
from tallyloom.llm.components import connected_components
from tallyloom.llm.jaccard import JoinSettings, drop_near_duplicates, similarity_groups
from tallyloom.llm.skip_join import OrderedSets, SkipIndex, similar_sets
from tallyloom.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents,
    random_text,
    read_documents,
    split_words,
)
from tests.support import collect_sorted_rows


def brute_force(rows, shingle_size, percent):
    shingles = {}
    for doc_id, text in sorted(rows):
        words = split_words(ascii_lower(text))
        shingles[doc_id] = {
            " ".join(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    components, degrees = {doc_id: doc_id for doc_id in shingles}, dict.fromkeys(
        shingles, 0
    )
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        if 100 * min(len(left), len(right)) >= percent * max(len(left), len(right)) > 0:
            if 100 * (overlap := len(left & right)) >= percent * (
                len(left) + len(right) - overlap
            ):
                degrees[left_id], degrees[right_id] = (
                    degrees[left_id] + 1,
                    degrees[right_id] + 1,
                )
                low, high = sorted((components[left_id], components[right_id]))
                components = {
                    doc_id: low if root == high else root
                    for doc_id, root in components.items()
                }
    return [
        (doc_id, len(shingles[doc_id]), components[doc_id], degrees[doc_id])
        for doc_id in shingles
    ]


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = rng.choices(
            ["x", "y", "z"], k=rng.randint(0, 2)
        )
    return " ".join(words)


def make_ordered_sets(sets, percent):
    sizes = np.array([len(token_set) for token_set in sets])
    tokens = np.concatenate([sorted(token_set) for token_set in sets])
    return OrderedSets(
        sizes, lengths_to_offsets(sizes), tokens, sizes * (100 - percent) // 100 + 1
    )


@pytest.mark.parametrize("percent", [30, 60, 85, 100])
def test_each_similar_pair_is_emitted_once_across_token_partitions(percent):
    rng = random.Random(percent)
    base_sets = [set(rng.sample(range(60), size)) for size in (1, 4, 15, 30, 40)]
    sets = [
        rng.choice(base_sets) ^ set(rng.sample(range(60), rng.randint(0, 4))) or {0}
        for _ in range(120)
    ]
    ordered_sets = make_ordered_sets(sets, percent)
    set_ids = np.arange(len(sets))
    prefixes = np.concatenate(
        [
            sorted(token_set)[:length]
            for token_set, length in zip(sets, ordered_sets.prefix_lengths)
        ]
    )
    actual = [
        tuple(sorted((probe, match_id)))
        for partition in range(3)
        for probe, match_ids in similar_sets(
            ordered_sets, set_ids, set_ids, prefixes % 3 == partition, percent
        )
        for match_id in match_ids
    ]
    pairs = combinations(set_ids, 2)
    expected = [
        (a, b)
        for a, b in pairs
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    assert sorted(actual) == expected


def test_skip_index_prunes_block_entries_by_token_position():
    probe = set(range(2, 12))
    early = {1, *range(2, 11)}
    late = {0, 1, *range(2, 10)}
    candidates, _ = SkipIndex(
        make_ordered_sets([probe, early, late], 80), np.array([1, 2]), 80
    ).candidates(0)
    assert candidates.tolist() == [1]


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 400)),
        (7, 7),
        (900, 900),
    ]
    expected = [(node, 0) for node in range(1, 40)] + [
        (node, 100) for node in [*range(101, 400), 500]
    ]
    assert (
        collect_sorted_rows(
            connected_components(
                create_small_dataframe(spark, edges * 2, "a long, b long")
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    "settings",
    [JoinSettings(), JoinSettings(2, 70, tile_shingles=1500, crowd=8)],
    ids=str,
)
def test_clusters_transitive_chains_and_edge_cases_match_brute_force(spark, settings):
    rng = random.Random(2)
    passage = random_text("passage", 40)
    long_text = random_text("long", 30_000)
    texts = [
        apply_random_edits(random_text(seed, 60), rng.randint(0, 7), rng)
        for seed in (0, 0, 0, 1, 2)
        for _ in range(30)
    ]
    texts += [
        " ".join(random_text("chain", 200).split()[start : start + 60])
        for start in range(0, 40, 5)
    ]
    texts += [f"{passage} {random_text(n, n)}" for n in range(25)] + [
        long_text,
        apply_random_edits(long_text, 50, rng),
        *EDGE_CASE_TEXTS * 2,
    ]
    texts += ["ONE", "a b", "A\tB", "É", "é", "a a a a a a", "a a a a a a a a"]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    groups = similarity_groups(make_documents(spark, rows), settings).drop(
        "text_hash", "is_first"
    )
    assert collect_sorted_rows(groups) == brute_force(
        rows, settings.shingle_words, settings.percent
    )


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(20)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:17])), (3, " ".join(words[4:]))]
    groups = similarity_groups(make_documents(spark, rows), JoinSettings(1, 85))
    assert collect_sorted_rows(groups.select("doc_id", "component_id")) == [
        (1, 1),
        (2, 1),
        (3, 3),
    ]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    first, second, third = (random_text(seed, 100) for seed in range(3))
    rows = [
        (5, first),
        (5, first),
        (9, f"{first} more"),
        (None, first),
        (5, second),
        (None, third),
        (1, ""),
        (2, None),
    ]
    docs = make_documents(spark, rows).withColumns(
        dict.fromkeys(["is_first", "others", "size", "a.b"], F.lit("x"))
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected = [(None, third), (1, ""), (2, None), *sorted([(5, first), (5, second)])]
    assert collect_sorted_rows(deduped_df) == [(*row, *"xxxx") for row in expected]


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert similarity_groups(make_documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        replace(JoinSettings(), percent=0)


def test_report_matches_brute_force(spark, small_dir):
    assert collect_sorted_rows(
        queries.near_duplicate_groups(spark, small_dir)
    ) == brute_force(read_documents(small_dir), 4, 85)
