"""Pack tokenized documents into training sequences using online bin packing in bounded memory."""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import count, islice
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, shiftright
from pyspark.sql.pandas.types import from_arrow_schema

from panelkeeper.llm.arrays import split_batches
from panelkeeper.llm.tables import cast_to_long, null_to_empty, stored
from panelkeeper.llm.tokens import Encoder, load_tokenizer

TOKEN_ID_BYTES = 4

_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "token_ids": pa.binary(),
        "pieces": pa.list_(pa.struct(dict.fromkeys(_PIECE_FIELDS, pa.int64()))),
    }
)
_BATCH_BYTES = 8 * 2**20
# A sequence id is the partition id followed by a counter whose top bit flags leftover sequences.
_COUNTER_BITS = 32
_LEFTOVER_FLAG = 1 << (_COUNTER_BITS - 1)
# Each merge task repacks the leftovers of 2 ** _MERGE_BITS partitions.
_MERGE_BITS = 4


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at token index ``start``."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // TOKEN_ID_BYTES

    def part(self, start: int, end: int) -> "Piece":
        ids = self.ids[start * TOKEN_ID_BYTES : end * TOKEN_ID_BYTES]
        return Piece(self.doc_id, self.start + start, self.doc_tokens, ids)


@dataclass
class SequenceBuffer:
    """A sequence under construction, with ``room`` tokens of remaining capacity."""

    room: int
    pieces: list[Piece] = field(default_factory=list)

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.room -= piece.length


class BestFitPacker:
    """Best-fit bin packer that keeps at most ``open_windows`` windows (sequence buffers) open.

    If the limit is reached and a piece fits in no window, the fullest one is closed. If that would
    leave more than ``max_padding`` tokens unused, it is first filled with the head of the piece.
    """

    def __init__(self, length: int, open_windows: int, max_padding: int):
        self._length = length
        self._open_windows = open_windows
        self._max_padding = max_padding
        self.windows: list[SequenceBuffer] = []

    def pack(self, pieces: Iterable[Piece]) -> Iterator[SequenceBuffer]:
        """Pack the pieces, yielding each window as it is closed."""
        for piece in pieces:
            for start in range(0, piece.length, self._length):
                yield from self._place(piece.part(start, start + self._length))

    def _place(self, piece: Piece) -> Iterator[SequenceBuffer]:
        if piece.length == self._length:
            yield SequenceBuffer(0, [piece])
            return
        get_free_space = attrgetter("room")
        if (
            len(self.windows) == self._open_windows
            and self.windows[-1].room < piece.length
        ):
            fullest = self.windows.pop(0)
            if fullest.room > self._max_padding:
                head = piece.part(0, fullest.room)
                piece = piece.part(fullest.room, piece.length)
                fullest.add(head)
            yield fullest
        best_index = bisect_left(self.windows, piece.length, key=get_free_space)
        window = (
            self.windows.pop(best_index)
            if best_index < len(self.windows)
            else SequenceBuffer(self._length)
        )
        window.add(piece)
        if window.room:
            insort(self.windows, window, key=get_free_space)
        else:
            yield window


def repack_leftovers(
    pieces: list[Piece], length: int, max_padding: int
) -> Iterator[SequenceBuffer]:
    """Repack pieces by best-fit decreasing. Only the last window can exceed ``max_padding``."""
    best_fit = BestFitPacker(length, len(pieces), max_padding)
    yield from best_fit.pack(sorted(pieces, key=attrgetter("length"), reverse=True))
    next_fit = BestFitPacker(length, 1, max_padding)
    for window in best_fit.windows:
        yield from (
            [window] if window.room <= max_padding else next_fit.pack(window.pieces)
        )
    yield from next_fit.windows


def pack_documents(
    docs: DataFrame,
    end_id: int,
    length: int = 2048,
    open_windows: int = 128,
    max_padding: int = 16,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and pack into sequences of up to ``length`` ids.

    Returns ``sequence_id``, ``token_ids`` (unpadded little-endian 32-bit integers) and ``pieces``,
    which maps the tokens back to their documents. Each partition is packed in a streaming pass,
    and only the windows still open at the end are shuffled and merged. A document is split only if
    it exceeds ``length``, or if a sequence would otherwise need over ``max_padding`` padding tokens.

    A null or empty text produces only ``end_id``. Null ids are passed through, and duplicate rows
    are packed separately. Ties between equally full windows go to the least recently updated one.
    Empty input returns no rows, and other columns are ignored.
    """
    if min(length, open_windows) < 1 or max_padding < 0:
        raise ValueError(
            "length and open_windows must be positive, and max_padding not negative"
        )
    tokenizer = docs.sparkSession.sparkContext.broadcast(load_tokenizer(tokenizer_path))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_id = TaskContext.get().partitionId() << _COUNTER_BITS
        packer = BestFitPacker(length, open_windows, max_padding)
        pieces = _encode(batches, Encoder(tokenizer.value, _BATCH_BYTES), end_id)
        yield from _to_sequence_batches(packer.pack(pieces), first_id)
        yield from _to_sequence_batches(packer.windows, first_id | _LEFTOVER_FLAG)

    def merge_leftovers(leftovers: pa.Table) -> pa.Table:
        rows = leftovers.sort_by("sequence_id").to_pylist()
        windows = repack_leftovers(
            [p for row in rows for p in _iter_pieces(row)], length, max_padding
        )
        return pa.Table.from_batches(
            _to_sequence_batches(windows, rows[0]["sequence_id"]), _SEQUENCE_SCHEMA
        )

    schema = from_arrow_schema(_SEQUENCE_SCHEMA)
    texts = docs.select(cast_to_long("doc_id"), null_to_empty("text"))
    packed = stored(texts.mapInArrow(pack_partition, schema))
    is_leftover = col("sequence_id").bitwiseAND(_LEFTOVER_FLAG) != 0
    merged = (
        packed.where(is_leftover)
        .withColumn("task", shiftright("sequence_id", _COUNTER_BITS + _MERGE_BITS))
        .groupBy("task")
        .applyInArrow(merge_leftovers, schema)
    )
    return packed.where(~is_leftover).unionByName(merged)


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed ``sequences`` into one row per piece, with its slice of ``token_ids``."""
    piece_token_ids = col("token_ids").substr(
        col("offset") * TOKEN_ID_BYTES + 1, col("length") * TOKEN_ID_BYTES
    )
    pieces = sequences.select("sequence_id", inline("pieces"), "token_ids")
    return pieces.withColumn("token_ids", piece_token_ids)


def _encode(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, end_id: int
) -> Iterator[Piece]:
    end_id_bytes = end_id.to_bytes(TOKEN_ID_BYTES, "little")
    for batch in split_batches(batches, _BATCH_BYTES):
        ids, offsets = encoder.ids(batch["text"])
        ids = ids.astype("<u4", copy=False)
        offsets = offsets.tolist()
        for doc_id, start, end in zip(
            batch["doc_id"].to_pylist(), offsets, offsets[1:]
        ):
            yield Piece(
                doc_id, 0, end - start + 1, ids[start:end].tobytes() + end_id_bytes
            )


def _to_sequence_batches(
    windows: Iterable[SequenceBuffer], first_id: int
) -> Iterator[pa.RecordBatch]:
    rows = map(_to_sequence_row, count(first_id), windows)
    while batch_rows := list(islice(rows, 512)):
        yield pa.RecordBatch.from_pylist(batch_rows, _SEQUENCE_SCHEMA)


def _to_sequence_row(sequence_id: int, window: SequenceBuffer) -> dict:
    pieces, offset = [], 0
    for piece in window.pieces:
        pieces.append(
            (piece.doc_id, piece.start, piece.length, piece.doc_tokens, offset)
        )
        offset += piece.length
    token_ids = b"".join(piece.ids for piece in window.pieces)
    return {"sequence_id": sequence_id, "token_ids": token_ids, "pieces": pieces}


def _iter_pieces(row: dict) -> Iterator[Piece]:
    for piece in row["pieces"]:
        ids = row["token_ids"][piece["offset"] * TOKEN_ID_BYTES :][
            : piece["length"] * TOKEN_ID_BYTES
        ]
        yield Piece(piece["doc_id"], piece["start"], piece["doc_tokens"], ids)
