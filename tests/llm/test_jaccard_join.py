"""Test the trie-based Jaccard join against a brute-force comparison of all pairs."""

from fractions import Fraction
from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm import jaccard_join
from holdfast.llm.jaccard_join import drop_near_duplicates, cluster_similar_documents
from holdfast.llm.set_trie import SetTrie
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_concurrently,
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support.data import assert_same_rows

_BASE_WORDS = generate_text(400, "story").split()
TEXTS = [
    *(
        apply_random_edits(generate_text(60 + n % 6 * 25, n % 6), n % 5, n)
        for n in range(150)
    ),
    *(" ".join(_BASE_WORDS[start : start + 60]) for start in range(0, 200, 5)),
    *(f"{generate_text(40, 'form')} stamp{n}" for n in range(20)),
    *(f"{generate_text(20, 'apart')} own{n} words{n} here{n}" for n in range(5)),
    *(f"{generate_text(20, 'spokes')} own{n} words{n} here{n}" for n in range(5)),
    generate_text(20, "spokes"),
    *(f"{generate_text(30, 'footer')} {generate_text(25, -n)}" for n in range(1, 30)),
    *[generate_text(8, "just enough"), generate_text(9, "just enough")],
    *[generate_text(7, "not quite"), generate_text(8, "not quite")],
    *["a b c", "A  b\nc", "a b c d", "a " * 5, "a " * 50, "a"],
    *[generate_text(50, "common")] * 100,
]
ROWS = [*enumerate(TEXTS), *EDGE_CASE_ROWS]


def brute_force(threshold, shingle_size):
    """Return each row's distinct shingle count, connected component members and link count."""
    shingle_sets = []
    for words in (split_words(text) for _, text in ROWS):
        starts = range(max(len(words) - shingle_size + 1, 1)) if words else ()
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    components = [{n} for n in range(len(ROWS))]
    link_counts = [0] * len(ROWS)
    for a, b in combinations(range(len(ROWS)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and overlap >= threshold * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            link_counts[a] += 1
            link_counts[b] += 1
            for member in (
                (merged := components[a] | components[b])
                if b not in components[a]
                else ()
            ):
                components[member] = merged
    return list(zip(map(len, shingle_sets), components, link_counts))


def expected_rows(threshold, shingle_size):
    for (doc_id, _), (size, component, link_count) in zip(
        ROWS, brute_force(threshold, shingle_size)
    ):
        ids = {ROWS[member][0] for member in component} - {None}
        yield doc_id, size, min(ids, default=None), link_count


@pytest.fixture(scope="module")
def joined(spark, spark_at_scale):
    docs = with_conflicting_columns(documents(spark, ROWS))
    docs_at_scale = documents(spark_at_scale, ROWS)
    return collect_concurrently(
        spark,
        components=lambda: cluster_similar_documents(docs, tile_sets=3),
        usual=lambda: cluster_similar_documents(docs, count_links=True),
        tiled=lambda: cluster_similar_documents(
            docs_at_scale, 0.5, 3, tile_sets=4, count_links=True
        ),
        kept=lambda: drop_near_duplicates(docs, tile_sets=2),
        empty=lambda: drop_near_duplicates(documents(spark, [])),
    )


def test_components_and_link_counts_are_exact(joined):
    assert_same_rows(joined["usual"], expected_rows(Fraction(4, 5), 5))


def test_components_are_exact_without_comparing_all_pairs(joined):
    assert_same_rows(
        joined["components"], [row[:3] for row in expected_rows(Fraction(4, 5), 5)]
    )


def test_shuffle_volume_scales_linearly_with_cluster_size(spark, monkeypatch):
    shuffled_rows = spark.sparkContext.accumulator(0)
    join_tiles = jaccard_join._join_tiles

    def counting_join_tiles(members, least):
        shuffled_rows.add(members.num_rows)
        return join_tiles(members, least)

    def count_shuffled_rows(cluster_size):
        words = generate_text(300, "family").split()
        initial_count = shuffled_rows.value
        near_duplicates = [
            (n, " ".join([*words[:n], f"own{n}", *words[n + 1 :]]))
            for n in range(cluster_size)
        ]
        actual = cluster_similar_documents(
            documents(spark, near_duplicates), tile_sets=8
        ).collect()
        assert {row.component_id for row in actual} == {0}
        return shuffled_rows.value - initial_count

    monkeypatch.setattr(jaccard_join, "_join_tiles", counting_join_tiles)
    assert 0 < count_shuffled_rows(280) < 2.3 * count_shuffled_rows(140)


def test_counts_each_link_once_with_small_tiles_and_custom_settings(joined):
    assert_same_rows(joined["tiled"], expected_rows(Fraction(1, 2), 3))


def test_deduplication_keeps_one_row_per_component(joined):
    def sort_key(member):
        return ROWS[member][0] is None, ROWS[member][0] or 0, member

    representatives = {
        min(component, key=sort_key)
        for _, component, _ in brute_force(Fraction(4, 5), 5)
    }
    assert_same_rows(
        [row[:2] for row in joined["kept"]], [ROWS[index] for index in representatives]
    )
    assert {(row.key, row.node) for row in joined["kept"]} == {("mine", "mine")}


def test_empty_input_returns_no_rows(joined):
    assert joined["empty"] == []


SET_FAMILY_STRATEGY = st.lists(
    st.tuples(
        st.sets(st.integers(0, 79), max_size=12), st.integers(13, 80), st.integers(0, 3)
    ),
    min_size=1,
    max_size=12,
)


@settings(deadline=None, max_examples=150, derandomize=True)
@given(
    SET_FAMILY_STRATEGY,
    SET_FAMILY_STRATEGY,
    st.sets(st.integers(0, 9)),
    st.fractions("1/2", 1, max_denominator=9),
)
def test_trie_pruning_preserves_all_matching_pairs(
    indexed_specs, probe_specs, excluded, threshold
):
    def build_sets(specs):
        sets = [
            np.array(sorted(set(range(length)) - gaps)) for gaps, length, _ in specs
        ]
        return sets, np.array(
            [len(s) + num_unlisted for s, (_, _, num_unlisted) in zip(sets, specs)]
        )

    (left, left_sizes), (right, right_sizes) = build_sets(indexed_specs), build_sets(
        probe_specs
    )
    expected = []
    for a, b in product(range(len(left)), range(len(right))):
        intersection = set(left[a]) & set(right[b])
        if len(intersection) >= threshold * int(
            left_sizes[a] + right_sizes[b] - len(intersection)
        ):
            expected += [(a, b)] * (min(intersection) not in excluded)
    allowed_first_elements = np.array(sorted(set(range(80)) - excluded))
    matches = SetTrie(left, left_sizes).matches(
        right, right_sizes, threshold, allowed_first_elements
    )
    assert (
        sorted((a, b) for a, probe_indices in matches for b in probe_indices)
        == expected
    )
