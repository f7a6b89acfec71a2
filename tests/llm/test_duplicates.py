"""Check MinHash signatures, connected components and duplicate classes against brute force."""

from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from panelkeeper.llm.arrays import lengths_to_offsets
from panelkeeper.llm.bag_minhash import Bags, compute_band_keys, compute_signatures
from panelkeeper.llm.components import connected_components
from panelkeeper.llm.duplicates import (
    DEFAULT_SIMILARITY_CONFIG,
    SimilarityConfig,
    duplicate_classes,
)
from panelkeeper.llm.overlap import find_cross_class_pairs
from panelkeeper.llm.queries import near_duplicates
from tests.llm.corpus import documents, apply_random_edits, prose, table
from tests.market import collect_sorted_rows


def bag(text: str | None) -> Counter:
    words = (text or "").lower().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))


def jaccard(left: Counter, right: Counter) -> float:
    return (left & right).total() / (left | right).total()


def connected_component_labels(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def brute_force_duplicates(rows) -> list[tuple]:
    bags = {doc_id: bag(text) for doc_id, text in rows}
    edges = [
        (a, b) for a, b in combinations(bags, 2) if jaccard(bags[a], bags[b]) >= 0.8
    ]
    class_ids = connected_component_labels(bags, edges)
    return sorted(
        (doc_id, class_ids[doc_id], class_ids[doc_id] != doc_id) for doc_id, _ in rows
    )


def as_bags(*counters: Counter) -> Bags:
    shingles, counts = zip(
        *(item for counter in counters for item in sorted(counter.items()))
    )
    sizes = np.array([len(counter) for counter in counters])
    return Bags(
        np.array(shingles, np.uint64), np.array(counts), lengths_to_offsets(sizes)
    )


@pytest.fixture(scope="module")
def planted() -> list[tuple]:
    """Near-duplicates, a chain of edits, exact duplicates and texts that only share a passage."""
    rng = Random(1)
    base_text = prose(rng, words=100)
    passage = prose(rng)
    edit_chain = [prose(rng, words=100)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    texts = [
        *(apply_random_edits(rng, base_text, rng.randint(0, 4)) for _ in range(90)),
        *edit_chain,
        *[prose(rng)] * 30,
        *(f"{passage} {prose(rng, words=rng.randint(3, 40))}" for _ in range(30)),
        *(prose(rng) for _ in range(20)),
    ]
    rng.shuffle(texts)
    return list(enumerate(texts, -5))


@pytest.fixture(scope="module")
def graded_pairs() -> tuple[list[str], np.ndarray]:
    """Alternating original and edited texts, and the exact Jaccard similarity of each pair."""
    rng, texts = Random(4), []
    for i in range(1500):
        text = prose(rng, words=150) + f" {prose(rng, words=10)}" * (i % 6)
        texts += [text, apply_random_edits(rng, text, 1 + i % 11)]
    pairs = zip(texts[::2], texts[1::2])
    return texts, np.array(
        [jaccard(bag(original), bag(edited)) for original, edited in pairs]
    )


@pytest.mark.parametrize("most", [1, 3, 40, 10**6])
def test_signature_match_rate_approximates_weighted_jaccard(most):
    rng = Random(most)
    left, right = (
        Counter({n: rng.randint(1, most) for n in range(s, s + 12)}) for s in (0, 3)
    )
    left_signature, right_signature = compute_signatures(as_bags(left, right), 4096)
    assert np.mean(left_signature == right_signature) == pytest.approx(
        jaccard(left, right), abs=0.03
    )


def test_union_signature_is_elementwise_minimum_regardless_of_batch():
    left = Counter({1: 5, 2: 1, 3: 900})
    right = Counter({1: 2, 2: 7, 4: 1})
    large_bag = Counter(range(30_000))
    signatures = compute_signatures(as_bags(left, large_bag, right), 64)
    assert (
        compute_signatures(as_bags(left | right), 64)[0]
        == np.minimum(signatures[0], signatures[2])
    ).all()


def test_bags_count_repeated_shingles():
    bags = Bags.of(
        pa.array(["a b a b a B a b", None, "a  b", "a\nb", "b a"]), shingle_words=5
    )
    assert bags.offsets.tolist() == [0, 2, 2, 3, 4, 5] and bags.counts.tolist() == [
        2,
        2,
        1,
        1,
        1,
    ]
    assert bags.shingles[2] == bags.shingles[3] != bags.shingles[4]


def test_connected_components_on_long_chain_and_star_graphs(spark):
    chain = Random(2).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(200, 260)),
        (7, 7),
        (500, 500),
    ]
    labels = connected_component_labels(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(table(spark, "a long, b long", edges * 2))
    assert collect_sorted_rows(components_df) == sorted(
        item for item in labels.items() if item[0] != item[1]
    )


def test_duplicate_classes_match_brute_force(spark, planted):
    assert collect_sorted_rows(
        duplicate_classes(documents(spark, planted))
    ) == brute_force_duplicates(planted)


@pytest.mark.parametrize("least", [0.5, 0.6, 0.7, 0.8, 0.9])
def test_lsh_candidate_rate_matches_theoretical_probability(graded_pairs, least):
    texts, similarities = graded_pairs
    bands = DEFAULT_SIMILARITY_CONFIG.bands
    rows_per_band = DEFAULT_SIMILARITY_CONFIG.rows_per_band
    bags = Bags.of(pa.array(texts), DEFAULT_SIMILARITY_CONFIG.shingle_words)
    band_keys = compute_band_keys(
        compute_signatures(bags, bands * rows_per_band), bands
    )
    is_candidate = (band_keys[::2] == band_keys[1::2]).any(axis=1)
    in_range = (similarities >= least) & (similarities < least + 0.1)
    probabilities = 1 - (1 - similarities[in_range] ** rows_per_band) ** bands
    assert in_range.sum() >= 100
    assert is_candidate[in_range].mean() == pytest.approx(
        probabilities.mean(), abs=0.06
    )


def test_links_exactly_the_pairs_at_or_above_threshold(spark, graded_pairs):
    texts, similarities = graded_pairs
    actual = collect_sorted_rows(
        duplicate_classes(documents(spark, enumerate(texts))), "doc_id class_id"
    )
    class_ids = np.array([class_id for _, class_id in actual])
    assert np.count_nonzero(abs(similarities - 0.8) < 0.02) >= 50
    assert ((class_ids[::2] == class_ids[1::2]) == (similarities >= 0.8)).all()


def test_sample_corpus_matches_inverted_index_reference(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    bags = {doc["doc_id"]: bag(doc["text"]) for doc in docs}
    inverted_index = defaultdict(list)
    for doc_id, shingles in bags.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    pairs = {pair for ids in inverted_index.values() for pair in combinations(ids, 2)}
    class_ids = connected_component_labels(
        bags, [(a, b) for a, b in pairs if jaccard(bags[a], bags[b]) >= 0.8]
    )
    assert collect_sorted_rows(
        near_duplicates(spark, sample_dir), "doc_id class_id"
    ) == sorted(class_ids.items())


def test_oversized_groups_match_brute_force(spark, planted, as_if_large):
    as_if_large()
    classes_df = duplicate_classes(documents(spark, planted), group_shingles=600)
    assert collect_sorted_rows(classes_df) == brute_force_duplicates(planted)


@pytest.mark.parametrize("is_salted", [False, True])
def test_cross_class_similarity_join_matches_brute_force(
    spark, planted, as_if_large, is_salted
):
    if is_salted:
        as_if_large()
    bags = {doc_id: bag(text) for doc_id, text in planted}
    element_ids = {}

    def encode_elements(counts: Counter) -> list[int]:
        return [
            element_ids.setdefault((s, k), len(element_ids))
            for s in counts
            for k in range(counts[s])
        ]

    rows = [
        (doc_id, doc_id % 3, encode_elements(counts)) for doc_id, counts in bags.items()
    ]
    pairs_df = find_cross_class_pairs(
        table(spark, "doc_id long, class_id long, elements array<long>", rows), 0.8
    )
    pairs = [(a, b) for a, b in combinations(bags, 2) if a % 3 != b % 3]
    expected = {(a, b) for a, b in pairs if jaccard(bags[a], bags[b]) >= 0.8}
    assert {tuple(sorted(row)) for row in pairs_df.collect()} == expected


def test_handles_edge_case_rows_repetition_and_threshold_boundary(spark):
    rng = Random(3)
    long_text = prose(rng, words=120_000)
    phrase = "one two three four five six "
    texts = [
        None,
        "",
        " \n",
        "Hi there",
        "hi\tTHERE",
        "there hi",
        long_text,
        apply_random_edits(rng, long_text, 99),
    ]
    texts += [
        "a b c d e f g h",
        "a b c d e f g h i",
        phrase * 3,
        phrase * 30,
        phrase * 33,
    ]
    rows = [*enumerate(texts), (5, texts[5]), (9, texts[9])]
    actual = collect_sorted_rows(
        duplicate_classes(documents(spark, [*rows, (None, "Hi there")]))
    )
    assert actual == [(None, None, False), *brute_force_duplicates(rows)]
    assert [doc_id for doc_id, _, is_duplicate in actual if is_duplicate] == [
        1,
        2,
        4,
        7,
        9,
        9,
        12,
    ]


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert duplicate_classes(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        SimilarityConfig(threshold=0)
