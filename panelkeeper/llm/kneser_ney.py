"""Train trigram models in Spark and score texts by joining them with the sharded counts.

N-grams are counted over the full vocabulary and are never collected to the driver. For both
counting and scoring, each shard receives compressed excerpts around its own trigrams and returns
partial sums. Scoring processes the shards in waves, so that only a subset of the excerpts is on
disk at any time.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    exp,
    explode,
    expr,
    inline,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from panelkeeper.llm.arrays import (
    downcast_ints,
    pack,
    find_run_offsets,
    split_batches,
    split_words,
    unpack,
)
from panelkeeper.llm.smoothing import (
    AFTER_BUSY,
    TALLY_COLUMNS,
    SmoothingParams,
    compute_tallies,
)
from panelkeeper.llm.tables import null_to_empty, releasing_shuffles, stored
from panelkeeper.llm.trigram_shards import (
    Counts,
    TrigramCounts,
    ShardRouting,
    Shard,
    combine_hashes,
)
from panelkeeper.llm.trigrams import END, START, Stream
from panelkeeper.operators.frames import create_literal_df, union_by_name

# These limits bound all collected and broadcast data. Past MAX_SHARDS, shards grow in size instead.
MAX_MODELS, MAX_SHARDS = 1000, 100_000

# Maximum training words per shard. Shards shrink, down to _SMALLEST_SHARD, when there would
# otherwise be too few of them to use all cores in every wave.
_TRAINING_WORDS_PER_SHARD = 1_500_000
_SMALLEST_SHARD = 250_000
_SHARDS_PER_CORE = 4
# A token is hot ("busy") if it would fill this fraction of a shard. Each batch reports its most
# frequent tokens as candidates.
_BUSY_SHARE, _PROPOSED_TOKENS = 1 / 8, 2048
_ROUTING_SAMPLE_WORDS = 100_000
_TOKENS_PER_TASK = 8_000_000
_LOAD_SAMPLE = 16
# Costs are quantized to multiples of this many nats, so their sum is independent of order.
_COST_UNIT = 2.0**-20
_BUNDLE_BYTES = 16 * 2**20
_SUMS_BETWEEN_MERGES = 1_000_000

# Schema of all messages between shards and tasks. ``parts`` holds packed integer arrays.
_MESSAGE_SCHEMA = pa.schema(
    dict.fromkeys(("kind", "model", "shard", "sender"), pa.int64())
    | {"parts": pa.list_(pa.binary()), "tallies": pa.map_(pa.int64(), pa.int64())}
)
# Message kinds. A scoring task reads the first three in this order.
_TOTALS, _COUNTS, _EXCERPT, _SHARE, _COSTS = range(5)
_SCORE_SUMS_SCHEMA = pa.schema(
    dict.fromkeys(("text_id", "tokens", "ends", "cost"), pa.int64())
)

_MessageHandler = Callable[[Iterator[dict]], Iterator[pa.RecordBatch]]


@dataclass(frozen=True)
class TrigramModels:
    """Named trigram models. ``smoothing`` and ``counts`` index them by position in ``routing``."""

    routing: dict[str, ShardRouting]
    smoothing: list[SmoothingParams]
    counts: DataFrame

    @property
    def shards(self) -> dict[str, int]:
        """The number of shards per model."""
        return {name: routing.shards for name, routing in self.routing.items()}


def fit_trigram_models(texts: DataFrame) -> TrigramModels:
    """Train one model per distinct ``model`` value on the full ``text`` of its rows.

    Texts are tokenized on whitespace and the vocabulary is not pruned. Rows with a null model are
    ignored, and models with no words are omitted.
    """
    texts = texts.select("model", null_to_empty("text")).where(col("model").isNotNull())
    with releasing_shuffles(texts.sparkSession):
        routing = _plan_routing(texts)
        routes = list(routing.values())
        counts = stored(
            _process_by_shard(
                _build_excerpt_messages(texts, routing),
                partial(_aggregate_shard_counts, routes),
            )
        )
        shared_counts = _map_to_messages(
            counts.drop("tallies"), partial(_distribute_shared_counts, routes)
        )
        totals = stored(_process_by_shard(shared_counts, partial(_total, routes)))
    messages = counts.union(totals)
    tallies = [
        np.zeros((AFTER_BUSY + len(route.busy), TALLY_COLUMNS), np.int64)
        for route in routes
    ]
    tally_sums = (
        messages.select("model", explode("tallies"))
        .groupBy("model", "key")
        .sum("value")
    )
    for model, flat_index, value in tally_sums.collect():
        tallies[model].flat[flat_index] = value
    return TrigramModels(
        routing, list(map(SmoothingParams, tallies)), messages.drop("tallies")
    )


def compute_perplexities(
    texts: DataFrame, models: TrigramModels, max_waves: int = 4
) -> DataFrame:
    """Return ``tokens`` and ``perplexity`` per ``text_id``, scoring ``text`` under its ``model``.

    The end-of-text marker counts as a token, so empty and null texts also get a perplexity. Rows
    with the same id are averaged. Rows with a null id or an unknown model are dropped.

    Each wave rescans the texts and stores one row of partial sums per text, regardless of the
    number of shards. More waves use less disk and give the same result.
    """
    spark = texts.sparkSession
    texts = texts.select("text_id", "model", null_to_empty("text")).dropna()
    partial_sums = [create_literal_df(spark, [], from_arrow_schema(_SCORE_SUMS_SCHEMA))]
    with releasing_shuffles(spark):
        for wave in _plan_waves(texts, models.routing, max_waves):
            partial_sums.append(stored(_score_wave(texts, models, wave)))
    tokens = (F.sum("tokens") / F.sum("ends")).alias("tokens")
    perplexity = exp(F.sum("cost") * _COST_UNIT / F.sum("tokens")).alias("perplexity")
    return union_by_name(partial_sums).groupBy("text_id").agg(tokens, perplexity)


def _plan_routing(texts: DataFrame) -> dict[str, ShardRouting]:
    """Choose each model's shard count and hot tokens. These only affect where counts are stored."""

    def estimate_top_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for name, batch in _bundle_by_model(batches):
            num_words = split_words(batch["text"])[1][-1]
            stride = int(num_words // _ROUTING_SAMPLE_WORDS + 1)
            stream = Stream.of(batch["text"][::stride])
            frequencies = np.bincount(stream.codes) * stride
            top_codes = np.argsort(-frequencies, kind="stable")[:_PROPOSED_TOKENS]
            row = name, num_words, stream.tokens[top_codes], frequencies[top_codes]
            yield pa.record_batch(
                [[value] for value in row], ["model", "words", "token", "uses"]
            )

    schema = "model string, words long, token array<long>, uses array<long>"
    batch_stats = stored(
        texts.mapInArrow(estimate_top_tokens, schema).where("words > 0")
    )
    word_counts = dict(
        batch_stats.groupBy("model").sum("words").orderBy("model").take(MAX_MODELS + 1)
    )
    if len(word_counts) > MAX_MODELS:
        raise ValueError(f"at most {MAX_MODELS} models can be trained together")
    total_words = sum(word_counts.values())
    target_shards = _SHARDS_PER_CORE * _get_default_parallelism(texts)
    shard_size = min(
        max(total_words / target_shards, _SMALLEST_SHARD), _TRAINING_WORDS_PER_SHARD
    )
    shard_size = max(shard_size, total_words / MAX_SHARDS)
    token_counts = batch_stats.select("model", inline(arrays_zip("token", "uses")))
    token_counts = token_counts.groupBy("model", "token").agg(
        F.sum("uses").alias("uses")
    )
    hot_tokens = {name: [START, END] for name in word_counts}
    for name, token, _ in token_counts.where(
        col("uses") > shard_size * _BUSY_SHARE
    ).collect():
        hot_tokens[name].append(token)
    return {
        name: ShardRouting(
            math.ceil(word_counts[name] / shard_size), np.unique(hot_tokens[name])
        )
        for name in word_counts
    }


def _plan_waves(
    texts: DataFrame, routing: dict[str, ShardRouting], max_waves: int
) -> list[list[Row]]:
    """Assign shards to waves and choose the number of ``salts`` that split each shard's load.

    The load is estimated from a sample, which does not affect the results.
    """

    def count_shard_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for name, batch in _bundle_by_model(batches):
            stream = Stream.of(batch["text"])
            keys = routing[name].trigram_keys(stream, stream.middles())
            rows = [
                (name, shard, len(indices))
                for shard, indices in routing[name].deal(keys)
            ]
            yield pa.record_batch(
                list(map(list, zip(*rows))), ["model", "shard", "tokens"]
            )

    is_sampled = pmod(xxhash64("text_id"), lit(_LOAD_SAMPLE)) == 0
    sample = texts.where(col("model").isin(*routing) & is_sampled)
    sampled_loads = sample.mapInArrow(
        count_shard_tokens, "model string, shard long, tokens long"
    )
    loads = {name: np.ones(route.shards, np.int64) for name, route in routing.items()}
    for name, shard, tokens in (
        sampled_loads.groupBy("model", "shard").sum("tokens").collect()
    ):
        loads[name][shard] = tokens * _LOAD_SAMPLE
    total_load = sum(model_loads.sum() for model_loads in loads.values())
    num_waves = min(max_waves, math.ceil(total_load / _TOKENS_PER_TASK))
    # Spread each model over few waves, because every wave tokenizes the model's texts again.
    shard_groups = [
        (
            model_loads[shards].sum(),
            model,
            shards.tolist(),
            model_loads[shards].tolist(),
        )
        for model, model_loads in enumerate(loads.values())
        for shards in np.array_split(
            np.arange(len(model_loads)),
            max(round(num_waves * model_loads.sum() / total_load), 1),
        )
    ]
    waves = [[] for _ in range(num_waves)]
    wave_loads = np.zeros(num_waves)
    for tokens, model, shards, shard_loads in sorted(shard_groups, reverse=True):
        salts = (math.ceil(load / _TOKENS_PER_TASK) for load in shard_loads)
        waves[wave_loads.argmin()] += (
            Row(model=model, shard=s, salts=n) for s, n in zip(shards, salts)
        )
        wave_loads[wave_loads.argmin()] += tokens
    return [wave for wave in waves if wave]


def _score_wave(
    texts: DataFrame, models: TrigramModels, wave: Sequence[Row]
) -> DataFrame:
    """Return per-text partial sums for one wave. A task loads one bounded-size shard at a time."""
    spark, plan, num_slots = texts.sparkSession, [], 0
    for shard in wave:
        plan.append({**shard.asDict(), "first_slot": num_slots})
        num_slots += shard.salts
    plan_schema = "model long, shard long, salts long, first_slot long"
    plan = broadcast(create_literal_df(spark, plan, plan_schema))
    excerpts = _build_excerpt_messages(
        texts, models.routing, {shard[:2] for shard in wave}
    ).drop("tallies")
    all_salts = explode(sequence(lit(0), col("salts") - 1))
    salted_dfs = (
        df.join(plan, ["model", "shard"]).withColumn("salt", salt)
        for df, salt in ((excerpts, expr("sender % salts")), (models.counts, all_salts))
    )
    # Only lightly loaded shards share a task.
    num_tasks = min(
        num_slots,
        num_slots - len(wave) + _SHARDS_PER_CORE * _get_default_parallelism(texts),
    )
    partitioned = union_by_name(salted_dfs).repartitionById(
        num_tasks, expr(f"INT((first_slot + salt) % {num_tasks})")
    )
    score_fn = partial(_score_excerpts, list(models.routing.values()), models.smoothing)
    costs = _map_to_messages(
        partitioned.sortWithinPartitions("model", "shard", "salt", "kind"), score_fn
    )
    by_sender = costs.repartition("sender").sortWithinPartitions("sender")
    return by_sender.mapInArrow(
        _sum_scores_by_text, from_arrow_schema(_SCORE_SUMS_SCHEMA)
    )


def _bundle_by_model(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Yield ``(model name, batch)`` pairs, splitting the input by size and then by model."""
    for batch in split_batches(batches, _BUNDLE_BYTES, max_rows=2**16):
        for name in batch["model"].unique().to_pylist():
            yield name, batch.filter(pc.equal(batch["model"], name))
    pa.default_memory_pool().release_unused()


def _build_excerpt_messages(
    texts: DataFrame,
    routing: dict[str, ShardRouting],
    shards_to_score: set[tuple[int, int]] | None = None,
) -> DataFrame:
    """Build one message per batch and shard, containing the words around that shard's trigrams.

    For counting, trigrams are deduplicated within each batch and sent with their counts. For
    ``shards_to_score``, every occurrence is sent, followed by the text ids and the number of
    trigrams per text.
    """
    model_ids = _numbers(routing)

    def pack_for_counting(
        name: str, rows: pa.RecordBatch
    ) -> Iterator[tuple[int, list[bytes]]]:
        stream = Stream.of(rows["text"])
        middles, route = stream.middles(), routing[name]
        first, middle, last = stream.tokens[stream.trigrams(middles)]
        hashes = combine_hashes(combine_hashes(first, middle), last)
        order = np.argsort(hashes)
        counts = np.zeros(len(middles), np.int64)
        run_offsets = find_run_offsets(hashes[order])
        counts[order[run_offsets[:-1]]] = np.diff(run_offsets)
        middles = middles[counts > 0]
        counts = counts[counts > 0]
        for shard, indices in route.deal(route.trigram_keys(stream, middles)):
            yield shard, stream.packed_around(middles[indices], counts[indices])

    def pack_for_scoring(
        name: str, rows: pa.RecordBatch
    ) -> Iterator[tuple[int, list[bytes]]]:
        stream = Stream.of(rows["text"])
        middles, route = stream.middles(), routing[name]
        text_ids = rows["text_id"].to_numpy()
        ends = np.flatnonzero(stream.codes == END)
        for shard, indices in route.deal(route.trigram_keys(stream, middles)):
            if (model_ids[name], shard) in shards_to_score:
                lengths = np.diff(
                    np.searchsorted(middles[indices], ends, "right"), prepend=0
                )
                text_parts = [
                    pack(values[lengths > 0]) for values in (text_ids, lengths)
                ]
                yield shard, stream.packed_around(middles[indices], 1) + text_parts

    def emit_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A retried task routes every text to the same partitions, even if its rows are reordered.
        sender = TaskContext.get().partitionId()
        for named_batch in _bundle_by_model(batches):
            for shard, parts in (
                pack_for_scoring if shards_to_score else pack_for_counting
            )(*named_batch):
                yield _build_message(
                    _EXCERPT, model_ids[named_batch[0]], shard, sender, parts
                )

    selected_ids = (
        {model for model, _ in shards_to_score}
        if shards_to_score
        else model_ids.values()
    )
    names = [name for name, model_id in model_ids.items() if model_id in selected_ids]
    return texts.where(col("model").isin(names)).mapInArrow(
        emit_excerpts, from_arrow_schema(_MESSAGE_SCHEMA)
    )


def _aggregate_shard_counts(
    routes: list[ShardRouting], excerpts: Iterator[dict]
) -> Iterator[pa.RecordBatch]:
    """Aggregate each shard's excerpts into a single counts message."""

    def unpack_trigram_counts(row: dict) -> TrigramCounts:
        stream, middles, counts = Stream.unpacked(row["parts"])
        is_used = np.bincount(stream.codes, minlength=len(stream.tokens)) > 0
        trigrams = (np.cumsum(is_used, dtype=np.int32) - 1)[stream.trigrams(middles)]
        return TrigramCounts(
            stream.tokens[is_used],
            stream.shapes()[is_used],
            trigrams,
            downcast_ints(counts),
        )

    for (model, shard), rows in groupby(excerpts, itemgetter("model", "shard")):
        counts = Counts.of(routes[model], map(unpack_trigram_counts, rows))
        yield _build_message(
            _COUNTS, model, shard, shard, counts.packed(), counts.tallies()
        )


def _distribute_shared_counts(
    routes: list[ShardRouting], counts: Iterator[dict]
) -> Iterator[pa.RecordBatch]:
    """Send each shard's partial counts of shared n-grams to the shards that own their hashes."""
    for row in counts:
        route = routes[row["model"]]
        hashes, *columns = Counts.unpacked(route, row["parts"]).shared()
        for owner, indices in _partition_by_owner(route, hashes):
            parts = [
                pack(np.diff(hashes[indices], prepend=0)),
                *(pack(column[indices]) for column in columns),
            ]
            yield _build_message(_SHARE, row["model"], owner, row["shard"], parts)


def _total(
    routes: list[ShardRouting], shares: Iterator[dict]
) -> Iterator[pa.RecordBatch]:
    """Sum the shared counts and return the totals to each sender in request order.

    Each shard sends an n-gram at most once, so even the most frequent word has no more than one
    entry per shard.
    """
    for (model, owner), rows in groupby(shares, itemgetter("model", "shard")):
        senders, hash_deltas, counts, kinds = zip(
            *((row["sender"], *row["parts"]) for row in rows)
        )
        hashes = [np.cumsum(unpack(deltas)) for deltas in hash_deltas]
        unique_hashes, inverse = np.unique(np.concatenate(hashes), return_inverse=True)
        totals, merged_kinds = np.zeros((2, len(unique_hashes)), np.int64)
        np.add.at(totals, inverse, np.concatenate(list(map(unpack, counts))))
        np.maximum.at(merged_kinds, inverse, np.concatenate(list(map(unpack, kinds))))
        tallies = compute_tallies(merged_kinds, totals, len(routes[model].busy))
        for sender, indices in zip(
            senders, np.split(inverse, np.cumsum(list(map(len, hashes))))
        ):
            yield _build_message(
                _TOTALS, model, sender, owner, [pack(totals[indices])], tallies
            )
            tallies = None


def _score_excerpts(
    routes: list[ShardRouting],
    smoothing: list[SmoothingParams],
    messages: Iterator[dict],
) -> Iterator[pa.RecordBatch]:
    """Score excerpts by merge join. A shard's counts, if any, must sort before its excerpts."""
    for (model, shard_id, _), rows in groupby(
        messages, itemgetter("model", "shard", "salt")
    ):
        count_messages, shard = [], None
        for row in rows:
            if row["kind"] != _EXCERPT:
                count_messages.append(row)
                continue
            count_messages, shard = [], shard or _load_shard(
                routes[model], smoothing[model], count_messages
            )
            stream, middles, _ = Stream.unpacked(row["parts"][:-2])
            packed_ids = row["parts"][-2]
            lengths = unpack(row["parts"][-1])
            costs = np.rint(shard.costs(stream, middles) / _COST_UNIT)
            starts = np.cumsum(lengths) - lengths
            is_end = stream.codes[middles] == END
            sums = np.add.reduceat(
                np.array([~is_end, is_end, costs], np.int64), starts, axis=1
            )
            yield _build_message(
                _COSTS, model, shard_id, row["sender"], [packed_ids, *map(pack, sums)]
            )


def _load_shard(
    route: ShardRouting, smoothing: SmoothingParams, messages: list[dict]
) -> Shard:
    counts = (
        Counts.unpacked(route, messages.pop()["parts"])
        if messages
        else Counts.of(route, [])
    )
    hashes = counts.shared()[0]
    indices_by_owner = dict(_partition_by_owner(route, hashes))
    totals = np.zeros(len(hashes), np.int64)
    for row in messages:
        totals[indices_by_owner[row["sender"]]] = unpack(row["parts"][0])
    return Shard(smoothing, counts, totals)


def _sum_scores_by_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce the partial scores from all shards to one row per sender task and text."""

    def merge_sums(parts: list[np.ndarray]) -> np.ndarray:
        sums = np.hstack(parts)
        sums = sums[:, np.argsort(sums[0])]
        starts = find_run_offsets(sums[0])[:-1]
        return np.vstack([sums[0, starts], np.add.reduceat(sums[1:], starts, axis=1)])

    for _, rows in groupby(_rows(batches), itemgetter("sender")):
        buffer, num_unmerged = [], 0
        for row in rows:
            buffer.append(np.stack(list(map(unpack, row["parts"]))))
            num_unmerged += buffer[-1].shape[1]
            if num_unmerged > _SUMS_BETWEEN_MERGES:
                buffer, num_unmerged = [merge_sums(buffer)], 0
        yield pa.record_batch(
            [*map(np.ascontiguousarray, merge_sums(buffer))], _SCORE_SUMS_SCHEMA
        )


def _partition_by_owner(
    route: ShardRouting, hashes: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each owner shard with the indices of its hashes, sorted by hash to compress well."""
    order = np.argsort(hashes)
    return ((owner, order[indices]) for owner, indices in route.deal(hashes[order]))


def _process_by_shard(messages: DataFrame, handler: _MessageHandler) -> DataFrame:
    """Shuffle ``messages`` by model and shard, then apply ``handler``.

    The explicit partition count prevents coalescing: packed messages are small relative to the
    work they require.
    """
    num_partitions = int(messages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = messages.repartition(
        num_partitions, "model", "shard"
    ).sortWithinPartitions("model", "shard")
    return _map_to_messages(partitioned, handler)


def _map_to_messages(rows: DataFrame, handler: _MessageHandler) -> DataFrame:
    return rows.mapInArrow(
        lambda batches: handler(_rows(batches)), from_arrow_schema(_MESSAGE_SCHEMA)
    )


def _build_message(
    kind: int,
    model: int,
    shard: int,
    sender: int,
    parts: list,
    tallies: np.ndarray | None = None,
) -> pa.RecordBatch:
    sparse_tallies = (
        []
        if tallies is None
        else [(i, tallies.flat[i]) for i in np.flatnonzero(tallies)]
    )
    return pa.record_batch(
        [[kind], [model], [shard], [sender], [parts], [sparse_tallies]], _MESSAGE_SCHEMA
    )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )


def _get_default_parallelism(rows: DataFrame) -> int:
    return rows.sparkSession.sparkContext.defaultParallelism


def _numbers(names: Iterable[str]) -> dict[str, int]:
    return {name: index for index, name in enumerate(names)}
