"""Tests for source mixing: target sizes, upsampling and deterministic sampling."""

from collections import Counter
from math import sqrt
from random import Random

import pytest
from xxhash import xxh64_intdigest

from panelkeeper.llm.mixing import mix_sources, plan_mix, add_copy_counts
from tests.llm.corpus import documents
from tests.market import collect_sorted_rows


def corpus(spark, sizes_by_source: dict):
    source_size_pairs = (
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    )
    return documents(
        spark,
        [
            (i, "w " * n, "en", source)
            for i, (source, n) in enumerate(source_size_pairs)
        ],
    )


def get_targets_by_source(plan_df) -> dict:
    return dict(plan_df.select("source", "target").collect())


def test_redistributes_excess_budget_from_capped_sources(spark):
    docs_df = corpus(spark, {"B": [10], "a": [100], "é": [400], None: [290], "z": [0]})
    # In code point order, the weights are B 5, a 2, z 1, é 5 and null 2. The budget is 1,200 words.
    # B and z hit their caps first, then a; é and null split the remaining 980.
    plan_df = plan_mix(docs_df, (5, 2, 1), budget=1.5, max_repeats=2)
    assert get_targets_by_source(plan_df) == pytest.approx(
        {"B": 20, "a": 200, "z": 0, "é": 700, None: 280}
    )


def test_caps_targets_at_max_repeats_and_excludes_unweighted_sources(spark):
    docs_df = corpus(spark, {"a": [10], "": [30], None: [5]})
    plan_df = plan_mix(docs_df, {"a": 1, None: 9}, budget=100, max_repeats=3)
    assert get_targets_by_source(plan_df) == {"a": 30, "": 0, None: 15}
    expected_copies = [(doc_id, copy) for doc_id in (0, 2) for copy in range(3)]
    assert (
        collect_sorted_rows(mix_sources(docs_df, plan_df), "doc_id copy")
        == expected_copies
    )


def test_copy_counts_use_reproducible_stochastic_rounding(spark, as_if_large):
    rng = Random(1)
    docs_df = corpus(
        spark, {name: [rng.randint(1, 30) for _ in range(600)] for name in "ab"}
    )
    plan_df = plan_mix(docs_df, {"a": 1, "b": 4}, budget=1.5)
    rows = add_copy_counts(docs_df, plan_df).collect()
    for source, rate, target in collect_sorted_rows(plan_df, "source rate target"):
        source_rows = [row for row in rows if row.source == source]
        copy_histogram = Counter(row.copies for row in source_rows)
        assert copy_histogram.keys() == {int(rate), int(rate) + 1}
        assert copy_histogram[int(rate) + 1] / 600 == pytest.approx(rate % 1, abs=0.05)
        sizes = [len(row.text.split()) for row in source_rows]
        stddev = sqrt(rate % 1 * (1 - rate % 1) * sum(size**2 for size in sizes))
        sampled_words = sum(row.copies * size for row, size in zip(source_rows, sizes))
        assert sampled_words == pytest.approx(target, abs=3 * stddev)

    as_if_large()
    repartitioned_df = docs_df.repartition(5)
    rerun_df = add_copy_counts(
        repartitioned_df, plan_mix(repartitioned_df, {"a": 1, "b": 4}, budget=1.5)
    )
    assert collect_sorted_rows(rerun_df, "doc_id copies") == sorted(
        (row.doc_id, row.copies) for row in rows
    )


def test_samples_single_document_sources_at_fractional_rate(spark):
    docs_df = corpus(spark, {f"source {i}": [5] for i in range(400)})
    num_copies = mix_sources(docs_df, plan_mix(docs_df, [1], budget=0.3)).count()
    assert num_copies == pytest.approx(120, abs=3 * sqrt(400 * 0.3 * 0.7))


def test_targets_and_copy_counts_match_reference_implementation(spark):
    def hash_to_uniform(seed: int, doc_id: int) -> float:
        state = 42
        for value in seed, doc_id:
            state = xxh64_intdigest(value.to_bytes(8, "little"), state)
        return (state >> 11) / 2**53

    rng = Random(2)
    sizes = {
        name: rng.choices(range(40), k=rng.randint(1, 60)) for name in "abcdefghijk"
    }
    totals = {name: sum(doc_sizes) for name, doc_sizes in sizes.items()}
    weights, capped = dict(zip(sizes, (5, 2, 1) * 4)), {}
    while True:
        words_per_weight = (1.5 * sum(totals.values()) - sum(capped.values())) / sum(
            weights.values()
        )
        newly_capped = {
            n: 2 * totals[n]
            for n, weight in weights.items()
            if words_per_weight * weight > 2 * totals[n]
        }
        if not newly_capped:
            break
        capped, weights = capped | newly_capped, {
            n: weight for n, weight in weights.items() if n not in newly_capped
        }
    expected_targets = capped | {
        name: words_per_weight * weight for name, weight in weights.items()
    }
    rates = [
        expected_targets[name] / totals[name]
        for name, doc_sizes in sizes.items()
        for _ in doc_sizes
    ]

    docs_df = corpus(spark, sizes)
    plan_df = plan_mix(docs_df, (5, 2, 1), budget=1.5, max_repeats=2, seed=7)

    assert capped and get_targets_by_source(plan_df) == pytest.approx(expected_targets)
    expected_copies = [
        (n, int(rate) + (hash_to_uniform(7, n) < rate % 1))
        for n, rate in enumerate(rates)
    ]
    assert (
        collect_sorted_rows(add_copy_counts(docs_df, plan_df), "doc_id copies")
        == expected_copies
    )


def test_preserves_edge_case_rows_and_extra_columns(spark):
    long_text = "a\N{NO-BREAK SPACE}b\x0bc " * 20_000
    docs_df = documents(
        spark, [(1, None), (2, ""), (None, "x y"), (3, long_text), (3, long_text)]
    )
    plan_df = plan_mix(docs_df, [1], budget=2)
    assert collect_sorted_rows(plan_df, "source_size rate") == [(80_002, 2.0)]
    mixed_df = mix_sources(
        docs_df.selectExpr("*", "-1 AS Copies", "-1 AS copy"), plan_df
    )
    assert set(mixed_df.columns) == {
        *docs_df.columns,
        "source_size",
        "target",
        "copies",
        "copy",
    }
    actual = Counter(collect_sorted_rows(mixed_df, "doc_id copies rate"))
    assert actual == {
        (i, 2, "clash"): n for i, n in ((None, 2), (1, 2), (2, 2), (3, 4))
    }


def test_empty_plan_samples_no_rows_and_negative_weight_raises(spark):
    plan_df = plan_mix(documents(spark, []), (5, 2, 1))
    assert collect_sorted_rows(
        add_copy_counts(documents(spark, [(1, "new")]), plan_df), "copies"
    ) == [(0,)]
    assert mix_sources(documents(spark, []), plan_df).isEmpty()
    with pytest.raises(ValueError):
        plan_mix(documents(spark, []), [-1])
