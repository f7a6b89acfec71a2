"""Test the corpus pipeline, in which each stage consumes the previous stage's output."""

from collections import Counter
from random import Random

import numpy as np
import pytest

import corpus_pipeline
from corpus_pipeline import DOCUMENT_COLUMNS, STAGES
from panelkeeper.sources import scratch
from panelkeeper.sources.files import list_child_names
from tests.llm.corpus import documents, apply_random_edits, prose, table
from tests.market import collect_sorted_rows

CLEAN_DOC_IDS = set(range(160))
NO_LANGUAGE = {200, 201, 202}
JUNK = {210, 211}
COPIES = {220, 221}
ODD = {230, 231}


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = Random(1)
    languages = ["en", "de", "fr", "es"] * 40
    clean_rows = [
        (n, prose(rng, lang, 150), lang, "abc"[n % 3])
        for n, lang in enumerate(languages)
    ]
    # Deliberately corrupted prose.
    uppercase_text = prose(rng).upper()
    piped_text = prose(rng).replace(" ", " | ")
    return [
        *clean_rows,
        *[
            (200, None),
            (201, ""),
            (202, "12 34 ..."),
            (210, uppercase_text),
            (211, piped_text),
        ],
        *[
            (220, clean_rows[0][1]),
            (221, apply_random_edits(rng, clean_rows[4][1], 1)),
            clean_rows[8],
        ],
        (230, prose(rng, "de"), None, None),
        (231, prose(rng, words=30_000)),
        (None, prose(rng)),
    ]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory, tokenizer_dir) -> str:
    folder = tmp_path_factory.mktemp("corpus")
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    label_rows = [
        *((doc_id, 1) for doc_id in range(120)),
        (210, 0),
        (211, None),
        (None, 1),
    ]
    table(spark, "doc_id long, quality int", label_rows).write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


@pytest.fixture(scope="module")
def outputs(spark, folder) -> dict:
    """Return each stage's output, checking that ``run`` leaves only the final one in scratch."""
    stage_outputs = []

    def write_stage_output(df):
        df.write.parquet(f"{folder}/stage{len(stage_outputs)}")
        stage_outputs.append(spark.read.parquet(f"{folder}/stage{len(stage_outputs)}"))
        return stage_outputs[-1]

    with pytest.MonkeyPatch.context() as patch:
        stages = [
            (name, lambda *inputs, f=stage: write_stage_output(f(*inputs)))
            for name, stage in STAGES
        ]
        patch.setattr(corpus_pipeline, "STAGES", stages)
        patch.setattr(scratch, "shared_folder", lambda spark: f"{folder}/scratch")
        stage_outputs[-1:] = [corpus_pipeline.run(spark, folder)]
    assert len(list_child_names(spark, f"{folder}/scratch")) == 1
    return dict(zip(dict(STAGES), stage_outputs, strict=True))


def count_doc_ids(df) -> Counter:
    return Counter(doc_id for (doc_id,) in collect_sorted_rows(df, "doc_id"))


def test_each_filter_removes_only_expected_documents(outputs):
    assert (
        set(count_doc_ids(outputs["language_id"]))
        == CLEAN_DOC_IDS | JUNK | COPIES | ODD
    )
    assert set(count_doc_ids(outputs["quality"])) == CLEAN_DOC_IDS | COPIES | ODD
    assert count_doc_ids(outputs["near_dedup"]) == Counter(CLEAN_DOC_IDS | ODD)
    assert collect_sorted_rows(
        outputs["near_dedup"].filter("doc_id = 230"), "lang source"
    ) == [("de", None)]
    assert all(
        df.columns == list(DOCUMENT_COLUMNS) for df in list(outputs.values())[:-1]
    )


def test_mixing_upsamples_and_packing_preserves_all_tokens(outputs, encode):
    deduplicated, mixed = (
        collect_sorted_rows(outputs[name], "doc_id text")
        for name in ("near_dedup", "mixing")
    )
    assert set(mixed) <= set(deduplicated) and max(Counter(mixed).values()) == 2
    small_sources_df = outputs["mixing"].filter("source = 'a' OR source IS NULL")
    assert set(count_doc_ids(small_sources_df).values()) == {2}

    packed_tokens = Counter(
        (piece.doc_id, *token)
        for piece in outputs["packing"].collect()
        for token in enumerate(
            np.frombuffer(piece.token_ids, "<u4").tolist(), piece.start
        )
    )
    expected = (
        (i, *token) for i, text in mixed for token in enumerate([*encode(text), 1])
    )
    assert packed_tokens == Counter(expected)


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("language_id", [3, 3]),
        ("quality", [3, 3]),
        ("near_dedup", [1, 3]),
        ("packing", [None, 1, 2, 3, 3]),
    ],
)
def test_stage_handles_edge_case_rows_in_isolation(spark, folder, name, expected):
    edge_cases = [
        (1, None, None, None),
        (2, ""),
        (3, "th er"),
        (3, "th er"),
        (None, "on an"),
    ]
    result_df = dict(STAGES)[name](spark, documents(spark, edge_cases), folder)
    assert count_doc_ids(result_df) == Counter(expected)


def test_mixing_handles_edge_case_rows_in_isolation(spark, folder):
    edge_cases = [
        (1, None, None, None),
        (None, "th", "en", "a"),
        (2, "", "en", "a"),
        (3, "th " * 9),
    ]
    copy_counts = count_doc_ids(
        dict(STAGES)["mixing"](
            spark, documents(spark, [*edge_cases, edge_cases[2]]), folder
        )
    )
    assert copy_counts.pop(3) in (1, 2) and copy_counts == {None: 2, 2: 4}


@pytest.mark.parametrize("name", dict(STAGES))
def test_stage_handles_empty_input(spark, folder, name):
    assert dict(STAGES)[name](spark, documents(spark, []), folder).isEmpty()
