"""Check that sequence packing emits every token exactly once, with bounded memory and padding."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from panelkeeper.llm.packing import (
    BestFitPacker,
    Piece,
    repack_leftovers,
    pack_documents,
    explode_pieces,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose


def pieces(*lengths: int) -> list[Piece]:
    return [
        Piece(doc_id, 0, length, bytes(4 * length))
        for doc_id, length in enumerate(lengths)
    ]


def get_piece_lengths(windows) -> list[list[int]]:
    return [[piece.length for piece in window.pieces] for window in windows]


def test_selects_best_fit_window_and_evicts_fullest():
    packer = BestFitPacker(length=10, open_windows=2, max_padding=10)
    assert get_piece_lengths(packer.pack(pieces(5, 7, 2, 6, 4))) == [[7, 2], [6, 4]]
    assert get_piece_lengths(packer.windows) == [[5]]


def test_breaks_ties_by_oldest_window():
    packer = BestFitPacker(length=10, open_windows=2, max_padding=10)
    (closed_window,) = packer.pack(pieces(6, 6, 4))
    assert [piece.doc_id for piece in closed_window.pieces] == [0, 2]


def test_placement_matches_brute_force_best_fit():
    lengths, open_windows, closed_windows = (
        Random(3).choices(range(1, 50), k=500),
        [],
        [],
    )
    for length in lengths:
        candidates = [window for window in open_windows if sum(window) + length <= 50]
        if not candidates and len(open_windows) == 6:
            closed_windows.append(max(open_windows, key=sum))
            open_windows.remove(closed_windows[-1])
        best_fit = max(candidates, key=sum, default=[])
        open_windows = [window for window in open_windows if window is not best_fit]
        (closed_windows if sum(best_fit) + length == 50 else open_windows).append(
            [*best_fit, length]
        )
    packer = BestFitPacker(length=50, open_windows=6, max_padding=50)
    assert get_piece_lengths(packer.pack(pieces(*lengths))) == closed_windows


def test_splits_piece_to_stay_within_max_padding():
    packer = BestFitPacker(length=10, open_windows=1, max_padding=1)
    assert get_piece_lengths(packer.pack(pieces(9, 6, 7, 23))) == [
        [9],
        [6, 4],
        [10],
        [10],
    ]
    assert get_piece_lengths(packer.windows) == [[3, 3]]


def test_bounds_open_windows_and_repacks_leftovers():
    rng = Random(1)
    packer = BestFitPacker(length=100, open_windows=8, max_padding=3)
    for piece in pieces(*(rng.randint(1, 260) for _ in range(2000))):
        assert all(0 <= window.room <= 3 for window in packer.pack([piece]))
        assert len(packer.windows) <= 8
    repacked = list(
        repack_leftovers(pieces(60, 60, 60, 60, 30, 40), length=100, max_padding=3)
    )
    assert sorted(window.room for window in repacked) == [0, 0, 0, 90]


def test_documents_round_trip_through_packed_sequences(spark, encode):
    rng = Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(rng, words=rng.randint(1, 90)) for _ in range(300)),
    ]
    rows = [
        *enumerate(texts),
        (-1, prose(rng, words=20_000)),
        (None, "no id"),
        (3, texts[3]),
    ]
    docs_df = documents(spark, rows).repartition(3)
    sequences_df = pack_documents(
        docs_df, end_id=1, length=128, open_windows=4, max_padding=2
    )

    packed_tokens, num_underfilled = Counter(), 0
    for row in (packed_rows := sequences_df.collect()):
        ids, offset = np.frombuffer(row.token_ids, "<u4").tolist(), 0
        for piece in row.pieces:
            assert piece.offset == offset
            piece_tokens = enumerate(ids[offset : offset + piece.length], piece.start)
            packed_tokens.update(
                (piece.doc_id, piece.doc_tokens, *token) for token in piece_tokens
            )
            offset += piece.length
        assert offset == len(ids) <= 128
        num_underfilled += offset < 126
    encoded = [(doc_id, [*encode(text), 1]) for doc_id, text in rows]
    assert packed_tokens == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in encoded
        for token in enumerate(ids)
    )
    assert num_underfilled <= 1 and len(
        {row.sequence_id for row in packed_rows}
    ) == len(packed_rows)

    (empty_doc_piece,) = explode_pieces(sequences_df).filter("doc_id = 0").collect()
    assert (
        empty_doc_piece.start,
        empty_doc_piece.length,
        empty_doc_piece.token_ids,
    ) == (0, 1, b"\1\0\0\0")


def test_handles_empty_input_and_rejects_zero_open_windows(spark, tokenizer_dir):
    assert (
        explode_pieces(pack_documents(documents(spark, []), end_id=1)).collect() == []
    )
    with pytest.raises(ValueError):
        pack_documents(documents(spark, []), end_id=1, open_windows=0)
