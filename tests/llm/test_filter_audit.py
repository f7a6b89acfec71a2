"""Check the filter audit against applying every filter permutation to every row."""

from collections import Counter
from itertools import permutations
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from panelkeeper.llm.filter_audit import audit_filters, compute_scaled_potentials
from panelkeeper.llm.queries import FILTER_INTERACTIONS_SQL, filter_interactions
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    table,
    with_conflicting_columns,
)
from tests.market import collect_sorted_rows
from tests.sql_check import assert_same_rows


def apply_filter_verdicts(rows: list[tuple], filter_names: str) -> list[tuple]:
    """Compute the expected audit by brute force.

    Each row holds a group label, a flag for whether removing the row counts as a loss, and one
    failure flag for each of ``filter_names``.
    """
    steps, shapley = [], Counter()
    for group in {row[0] or "" for row in rows}:
        group_rows = [
            (
                is_loss,
                {name for name, fails in zip(filter_names, failure_flags) if fails},
            )
            for label, is_loss, *failure_flags in rows
            if (label or "") == group
        ]
        for order in permutations(filter_names):
            remaining = group_rows
            for step, name in enumerate(order, 1):
                removed = [
                    bool(is_loss) for is_loss, failed in remaining if name in failed
                ]
                remaining = [row for row in remaining if name not in row[1]]
                redundant = sum(name in failed for _, failed in group_rows) - len(
                    removed
                )
                unique = sum(failed == {name} for _, failed in group_rows)
                counts = len(remaining), len(removed), redundant, unique, sum(removed)
                steps.append((group, ">".join(order), step, *counts, name))
                shapley[group, name] += len(removed)
    return sorted((*row, shapley[row[0], name], name) for *row, name in steps)


@pytest.mark.parametrize("names", ["x", "zyx", "vwxyz"])
def test_audit_matches_brute_force_over_all_filter_orders(spark, names):
    rng = Random(len(names))
    flag_values = [True, False, False, None]
    groups = rng.choices(["large"] * 8 + ["small", "", None], k=200) + ["alone"]
    rows = [(group, *rng.choices(flag_values, k=1 + len(names))) for group in groups]
    columns_ddl = ", ".join(f"{name} boolean" for name in ("removed", *names))
    docs_df = with_conflicting_columns(
        table(spark, f"failed string, {columns_ddl}", rows * 2)
    )

    filters = {name: col(name) for name in names}
    losses = {"lost": col("removed")}
    audit_df = audit_filters(docs_df, filters, col("failed"), losses, separator=">")

    assert collect_sorted_rows(audit_df) == apply_filter_verdicts(rows * 2, names)


def test_scaled_potentials_match_hand_computed_values(spark):
    # The two filters remove 3 and 5 rows individually and 6 combined, so the pair's potential
    # is (6 + 3 + 5) / 2.
    coalition_values = lit([0, 3, 5, 6]).cast("array<bigint>")
    assert spark.range(1).select(
        compute_scaled_potentials(coalition_values, 2)
    ).first()[0] == [0, 3, 5, 2 * 7]


def test_handles_empty_input_and_rejects_too_many_filters(spark):
    assert audit_filters(spark.range(0), {"odd": col("id") % 2 == 1}).isEmpty()
    with pytest.raises(ValueError, match="from 1 to 7"):
        audit_filters(spark.range(1), dict.fromkeys("abcdefgh", lit(True)))


def test_filter_interactions_match_sql_on_boundary_and_edge_case_rows(spark, tmp_path):
    numbers = list(map(str, range(100_000)))
    boundary_texts = [
        " ".join(numbers[:199]),
        "\x0b".join(numbers[:200]),
        "a a",
        "a a a",
        "a A a",
        "a|",
    ]
    uppercase_texts = ["ABC" + "🙂" * 97, "ABC" + "🙂" * 96, "É" * 9]
    texts = [*EDGE_CASE_TEXTS, *boundary_texts, *uppercase_texts, " ".join(numbers)]
    rows = [(-n, text, "en") for n, text in enumerate(texts)]
    rows += [(100 + n, text, [None, "", "de"][n % 3]) for n, text in enumerate(texts)]
    rows += [rows[10], rows[-1], (None, texts[10], "fr")]
    docs = pa.table(list(map(list, zip(*rows))), ["doc_id", "text", "lang"])
    for name in "words", "A", "is_copy", "quality", "digest", "part":
        docs = docs.append_column(name, docs["lang"])
    ids = [0, 0, -9, 109, None, 999]
    labels = {
        "doc_id": ids,
        "quality": [1, 1, None, 0, 1, 1],
        "toxic": [0, 1, 1, None, 1, 1],
    }
    pq.write_table(docs, tmp_path / "documents.parquet")
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")

    audit = filter_interactions(spark, str(tmp_path)).toArrow()

    assert audit.num_rows == 4 * 600
    assert_same_rows(audit, run_corpus_sql(tmp_path, FILTER_INTERACTIONS_SQL))


def test_filter_interactions_match_sql_on_sample_corpus(spark, sample_dir):
    expected = run_corpus_sql(sample_dir, FILTER_INTERACTIONS_SQL)
    assert_same_rows(filter_interactions(spark, sample_dir).toArrow(), expected)
