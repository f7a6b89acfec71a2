"""Detect and collapse consecutive repetitions in text, from a single word to a whole page."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from panelkeeper.llm.arrays import (
    expand_run_lengths,
    to_list_array,
    split_batches,
    split_words,
)
from panelkeeper.llm.synchronising_sets import MIN_EXPONENT, find_all_runs
from panelkeeper.llm.tables import cast_to_long, null_to_empty

# Small enough for a batch's working arrays to fit in the CPU cache.
_BATCH_BYTES = 2**20
_RUN_TYPE = pa.struct(dict.fromkeys(("start", "length", "period"), pa.int64()))
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "runs": pa.list_(_RUN_TYPE),
        "collapsed": pa.string(),
    }
)


def find_runs(
    docs: DataFrame, min_words: int = 6, min_exponent: float = MIN_EXPONENT
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, the periodic ``runs`` and the ``collapsed`` text of each row.

    A run is a maximal repeating span of words, described by its smallest ``period``. It is reported
    if its ``length`` is at least ``min_words`` and at least ``min_exponent`` periods. Words are
    split on ASCII whitespace, compared exactly and indexed from 0. Runs may overlap or nest, and
    are sorted by ``start``, then period. The collapsed text drops every word that falls after the
    first period of any run, and joins the remaining words with single spaces.

    The result is exact for every period and requires no shuffle. A text of ``n`` words is never
    truncated, and is searched at ``log n`` scales in linear memory. A null, empty or blank text has
    no runs and collapses to the empty string. Null ids are passed through, duplicate rows each
    produce an output row, empty input returns no rows, and other columns are ignored.
    """
    if min_exponent < MIN_EXPONENT:
        raise ValueError(
            f"only runs of at least {MIN_EXPONENT} periods are sure to be found"
        )
    texts = docs.select(cast_to_long("doc_id"), null_to_empty("text"))
    return texts.mapInArrow(
        partial(_find_runs_in_batches, min_words, min_exponent),
        from_arrow_schema(_RESULT_SCHEMA),
    )


def _find_runs_in_batches(
    min_words: int, min_exponent: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _BATCH_BYTES):
        words, offsets = split_words(batch["text"])
        all_runs = find_all_runs(words.dictionary_encode().indices.to_numpy(), offsets)
        is_long_enough = all_runs[3] >= np.maximum(
            min_words, min_exponent * all_runs[2]
        )
        doc_indices, starts, periods, lengths = all_runs[:, is_long_enough]
        runs = pa.StructArray.from_arrays([starts, lengths, periods], type=_RUN_TYPE)

        keep_mask = np.ones(len(words), bool)
        run_indices, positions = expand_run_lengths(lengths - periods)
        keep_mask[
            (offsets[doc_indices] + starts + periods)[run_indices] + positions
        ] = False
        cumulative_dropped = np.searchsorted(np.flatnonzero(~keep_mask), offsets)
        collapsed_words = to_list_array(
            offsets - cumulative_dropped, words.filter(keep_mask)
        )

        runs_by_doc = to_list_array(
            np.searchsorted(doc_indices, np.arange(len(offsets))), runs
        )
        columns = [
            batch["doc_id"],
            np.diff(offsets),
            runs_by_doc,
            pc.binary_join(collapsed_words, " "),
        ]
        yield pa.record_batch(columns, _RESULT_SCHEMA)
