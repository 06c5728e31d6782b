"""Interleave sources so that every prefix of the mix matches the target weights.

Implements Pfair scheduling (Baruah, Cohen, Plaxton and Varvel, "Proportionate progress", 1996).
Block j (zero-based) of a source with weight w is released at slot floor(j / w) and is due before
slot ceil((j + 1) / w). Each slot is assigned the released block with the earliest deadline. This
meets every deadline, so after any t slots a source's block count is less than one away from w * t.

With integer weights, the schedule repeats with a period equal to their sum. The schedule for one
period depends only on the weights, and a document's slot is computed from its rank in its source.
The weights and schedule are DataFrames, so neither the number of sources nor the period is limited.
Rows are processed only with Spark's built-in functions.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence
from heapq import heappop, heappush
from math import gcd

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tellerlake.llm.batches import unique_column_name
from tellerlake.llm.groups import join_skewed_groups
from tellerlake.sources.scratch import Workspace, stash, workspace

# Catch-all weights key for documents whose source is null or has no entry of its own.
OTHERS = None

_MIN_BUCKETS = 1024
_ROWS_PER_BUCKET = 100_000
_MIN_SLOTS_PER_STRETCH = 1024

# Add each wave to a queue sorted by deadline, then fill the slots before `until` from its head.
# A run assigns the slots [`start`, `stop`) to consecutive members of a wave, starting at `member`.
_TAKEN = "least(head.members - head.member, wave.until - now.slot)"
_RUNS = f"""aggregate(
    waves,
    named_struct(
        'slot', settled,
        'queue', cast(array() AS array<struct<
            deadline: long, weight: long, turn: long, members: long, member: long>>),
        'runs', cast(array() AS array<struct<
            weight: long, turn: long, member: long, start: long, stop: long>>)),
    (state, wave) -> transform(
        array(sort_array(array_append(state.queue, wave.entry))),
        ready -> aggregate(
            slice(ready, 1, int(least(greatest(wave.until - state.slot, 0), size(ready)))),
            named_struct('slot', state.slot, 'queue', ready, 'runs', state.runs),
            (now, head) -> if(now.slot >= wave.until, now, named_struct(
                'slot', now.slot + {_TAKEN},
                'queue', concat(
                    filter(
                        array(named_struct(
                            'deadline', head.deadline, 'weight', head.weight, 'turn', head.turn,
                            'members', head.members, 'member', head.member + {_TAKEN})),
                        rest -> rest.member < rest.members),
                    slice(now.queue, 2, size(now.queue))),
                'runs', array_append(now.runs, named_struct(
                    'weight', head.weight, 'turn', head.turn, 'member', head.member,
                    'start', now.slot, 'stop', now.slot + {_TAKEN}))))))[0],
    state -> state.runs)"""

Weights = Mapping[str | None, int] | DataFrame


def earliest_deadline_first(weights: Sequence[int]) -> list[list[int]]:
    """Return the slots assigned to each positive weight within one period of sum(weights) slots.

    Deadline ties are broken by position in `weights`.
    """
    period = sum(weights)
    releases = defaultdict(list)
    for source, weight in enumerate(weights):
        for block in range(weight):
            deadline = -(-(block + 1) * period // weight)
            releases[block * period // weight].append((deadline, source))

    slots: list[list[int]] = [[] for _ in weights]
    ready_queue: list[tuple[int, int]] = []
    for slot in range(period):
        for entry in releases[slot]:
            heappush(ready_queue, entry)
        slots[heappop(ready_queue)[1]].append(slot)
    return slots


def tempered_weights(docs: DataFrame, exponent: float = 0.5) -> DataFrame:
    """Compute a temperature-scaled `weight` for each `source`, without oversampling.

    Each source gets a quota of the corpus proportional to its size raised to `exponent`, capped at
    its document count. The weight is that quota rounded to an integer, with a minimum of one.
    Documents with a null source are treated as a single source.
    """
    source_counts = stash(
        docs.groupBy(F.col("source").cast("string").alias("source")).count()
    )
    tempered = F.pow("count", F.lit(exponent))
    # Sum as decimals so that the result does not depend on row order.
    total, normalizer = source_counts.select(
        F.sum("count"), F.sum(tempered.cast("decimal(38, 12)"))
    ).first()
    quota = F.bround(tempered * (total / float(normalizer) if total else 0)).cast(
        "long"
    )
    return source_counts.select(
        "source", F.least("count", F.greatest(quota, F.lit(1))).alias("weight")
    )


def mix_sources(
    docs: DataFrame, weights: Weights, block_size: int = 1, seed: int = 0
) -> DataFrame:
    """Assign each document a `position` in a mix that matches the integer target `weights`.

    `weights` is a mapping, or a DataFrame with one row per `source` and its `weight`. Scheduling
    cost is proportional to their sum. Deadline ties are broken by lower weight, then source name.

    Each `source` is shuffled by a hash of `seed` and `doc_id`, and split into blocks of
    `block_size` documents. The mix ends before the first slot whose source has no full block left,
    so positions are contiguous from 0. Documents past that point, or without a positive weight,
    are kept with a null `position`. Also adds `target_weight` and the block's `release`,
    `deadline` and `slot`, overwriting any existing columns with those names.

    Rows with a null id are hashed on all columns, and duplicate rows each get their own position.
    Text is otherwise ignored. An empty input, or an empty source with a positive weight, yields
    few or no positions.
    """
    if block_size < 1:
        raise ValueError("blocks must not be empty")
    if not isinstance(weights, DataFrame):
        weights = _normalize_weights(docs.sparkSession, weights)

    hash_keys = F.col("doc_id").cast("string"), F.struct("*").cast("string")
    rows = docs.select(
        F.struct("*").alias("doc"),
        _source_key(F.col("source")).alias("key"),
        F.xxhash64(F.lit(seed), F.coalesce(*hash_keys)).alias("draw"),
    )
    with workspace(docs.sparkSession) as scratch:
        streams = _build_streams(weights, scratch)
        source_counts = rows.groupBy("key").agg(F.count("*").alias("members"))
        sources = stash(_with_stream(source_counts, streams))
        schedule, period = _build_period_table(streams, scratch)
        stream_sizes = sources.groupBy("stream").agg(F.sum("members").alias("size"))
        first_missing_blocks = streams.join(stream_sizes, "stream", "left").withColumn(
            "block", F.expr(f"nvl(size, 0) div {block_size}")
        )
        stream_ends = _with_slot(first_missing_blocks, schedule, period)
        end_slot, total_docs = stream_ends.selectExpr(
            "nvl(min(slot), 0)", "nvl(sum(size), 0)"
        ).first()

    bucket = F.pmod("draw", F.lit(max(_MIN_BUCKETS, total_docs // _ROWS_PER_BUCKET)))
    bucketed = join_skewed_groups(rows, sources, "key", ["draw"]).withColumn(
        "bucket", bucket
    )
    ranked = _with_rank(bucketed, "stream", "draw")
    blocks = ranked.withColumn("block", F.expr(f"rank div {block_size}"))
    slot = F.col("slot")
    mix_columns = {
        "target_weight": F.try_divide(F.nullifzero("weight"), F.lit(period)),
        **_scheduling_window("block", period),
        "slot": slot,
        "position": F.when(
            slot < end_slot, slot * block_size + F.col("rank") % block_size
        ),
    }
    mix_struct = F.struct(*(column.alias(name) for name, column in mix_columns.items()))
    temp_col = unique_column_name(docs, "mix")
    scheduled = _with_slot(blocks, schedule, period).select(
        "doc.*", mix_struct.alias(temp_col)
    )
    return scheduled.withColumns(
        {name: F.col(temp_col)[name] for name in mix_columns}
    ).drop(temp_col)


def _normalize_weights(
    spark: SparkSession, weights: Mapping[str | None, int]
) -> DataFrame:
    """Divide the weights by their GCD and build a DataFrame, passing them in one JVM call."""
    if any(weight < 0 or weight != int(weight) for weight in weights.values()):
        raise ValueError("weights must be whole and not negative")
    divisor = gcd(*map(int, weights.values())) or 1
    rows = [
        {"source": name, "weight": int(weight) // divisor}
        for name, weight in weights.items()
    ]
    weights_array = F.from_json(
        F.lit(json.dumps(rows)), "array<struct<source string, weight long>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(weights_array))


def _source_key(source: Column) -> Column:
    """Build a non-null join key that sorts by source name, with `OTHERS` last."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit("others"))


def _build_streams(weights: DataFrame, scratch: Workspace) -> DataFrame:
    """Return each `stream`, its validated `weight` and its `member` index within that weight."""
    keyed_weights = weights.select(
        _source_key(F.col("source")).alias("stream"), "weight"
    )
    is_valid = (
        "count(*) = 1 AND every(nvl(weight >= 0 AND weight = bigint(weight), false))"
    )
    checked = keyed_weights.groupBy("stream").agg(
        F.max("weight").cast("long").alias("weight"),
        F.expr(is_valid).alias("is_usable"),
    )
    partitioned = checked.repartitionByRange("weight", "stream")
    bucketed, invalid_count = scratch.keep_counted(
        partitioned.withColumn("bucket", F.spark_partition_id()), "NOT is_usable"
    )
    if invalid_count:
        raise ValueError("weights must be whole and not negative, and one per source")
    ranked = _with_rank(bucketed, "weight", "stream")
    return scratch.keep(ranked.selectExpr("stream", "weight", "rank AS member"))


def _with_stream(sources: DataFrame, streams: DataFrame) -> DataFrame:
    """Join each source to its stream, falling back to `OTHERS`, then to a zero-weight stream."""
    others_row = streams.filter(F.col("stream") == _source_key(F.lit(OTHERS))).first()
    fallback = (
        others_row.asDict() if others_row else {"stream": "", "weight": 0, "member": 0}
    )
    return sources.join(streams, F.col("key") == F.col("stream"), "left").fillna(
        fallback
    )


def _scheduling_window(block_col: str, period: int) -> dict[str, Column]:
    """Build a block's `release` and `deadline` columns, using decimals to avoid overflow."""
    numerator = f"cast({block_col} AS decimal(19, 0)) * {period}"
    return {
        "release": F.expr(f"({numerator}) div nullifzero(weight)"),
        "deadline": F.expr(
            f"({numerator} + {period} + weight - 1) div nullifzero(weight)"
        ),
    }


def _with_slot(blocks: DataFrame, schedule: DataFrame, period: int) -> DataFrame:
    """Add the `slot` of each `block` of a stream; null for zero-weight streams."""
    with_turn = blocks.withColumn("turn", F.expr("nvl(try_mod(block, weight), block)"))
    slot = F.expr(f"(block div nullifzero(weight)) * {period} + slot_in_period")
    return with_turn.join(schedule, ["weight", "member", "turn"], "left").withColumn(
        "slot", slot
    )


def _build_period_table(
    streams: DataFrame, scratch: Workspace
) -> tuple[DataFrame, int]:
    """Return one period's schedule, keyed by `weight`, `member` and `turn`, and the period length.

    This is the distributed equivalent of `earliest_deadline_first`. Streams of equal weight release
    their blocks together as a "wave", and there are fewer than sqrt(2 * period) distinct weights.
    The period is split into slot ranges, each scheduled independently from the waves whose
    scheduling windows overlap it.
    """
    active_streams = streams.filter("weight > 0")
    weight_groups = scratch.keep(
        active_streams.groupBy("weight").agg(F.count("*").alias("members"))
    )
    period, num_groups = weight_groups.selectExpr(
        "nvl(sum(weight * members), 0)", "count(*)"
    ).first()
    range_size = max(_MIN_SLOTS_PER_STRETCH, 4 * num_groups)

    entry = "struct(deadline, weight, turn, members, 0L AS member) AS entry"
    waves = F.expr(
        f"sort_array(collect_list(struct(release, weight, until, {entry}))) AS waves"
    )
    slot_ranges = (
        _build_waves(weight_groups, period, range_size)
        .groupBy("opens", "settled")
        .agg(waves)
    )
    runs = slot_ranges.selectExpr("opens", f"inline_outer({_RUNS})").filter(
        "stop > opens"
    )
    slots = runs.withColumn(
        "slot", F.expr("explode(sequence(greatest(start, opens), stop - 1))")
    )
    columns = (
        "weight",
        "member + slot - start AS member",
        "turn",
        "slot AS slot_in_period",
    )
    return stash(slots.selectExpr(*columns)), period


def _build_waves(weight_groups: DataFrame, period: int, range_size: int) -> DataFrame:
    """Return the waves that overlap each slot range.

    `until` is the slot up to which the queue is processed after a wave. `settled` counts the blocks
    due before the range starts at `opens`. The queue length alone determines which other earlier
    blocks are still pending: of those released up to a given slot, the number pending cannot exceed
    the minimum queue length since then, and they are the ones with the latest deadlines. Earlier
    waves are therefore replayed, draining the queue to that length after each one.
    """
    spark = weight_groups.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism, period // _ROWS_PER_BUCKET
    )
    slot_ranges = spark.range(0, period, range_size, num_partitions).selectExpr(
        "id AS opens", f"least(id + {range_size}, {period}) AS closes"
    )
    first_turn = f"(cast(opens AS decimal(19, 0)) * weight) div {period}"
    last_turn = f"(cast(closes AS decimal(19, 0)) * weight - 1) div {period}"
    range_window = Window.partitionBy("opens")
    by_release_asc = range_window.orderBy("release", "weight")
    by_release_desc = range_window.orderBy(F.desc("release"), F.desc("weight"))
    wave_window = Window.partitionBy("weight", "turn").orderBy("opens")
    preceding_ranges = wave_window.rowsBetween(Window.unboundedPreceding, -1)
    due_before_range = F.expr(f"if(turn = {first_turn}, turn * members, 0)")
    queue_length = F.expr("if(following >= opens, released - following, NULL)")
    return (
        slot_ranges.crossJoin(F.broadcast(weight_groups))
        .withColumn("turn", F.expr(f"explode(sequence({first_turn}, {last_turn}))"))
        .withColumns(_scheduling_window("turn", period))
        .withColumn("settled", F.sum(due_before_range).over(range_window))
        .withColumn(
            "released", F.col("settled") + F.sum("members").over(by_release_asc)
        )
        .withColumn(
            "following", F.coalesce(F.lead("release").over(by_release_asc), "closes")
        )
        .withColumn("shortest", F.min(queue_length).over(by_release_desc))
        .withColumn("carried", F.min("shortest").over(preceding_ranges))
        .withColumn(
            "until", F.expr("if(following >= opens, following, released - carried)")
        )
        .repartition(num_partitions, "opens")
    )


def _with_rank(rows: DataFrame, group_col: str, order: str) -> DataFrame:
    """Add a zero-based `rank` within each group, ordered by `bucket` and `order`.

    Rows are numbered within each bucket and offset by the group's cumulative bucket counts, which
    avoids shuffling a whole group into one partition.
    """
    running_total = F.sum("count").over(Window.partitionBy(group_col).orderBy("bucket"))
    bucket_counts = rows.groupBy(group_col, "bucket").count()
    offsets = bucket_counts.select(
        group_col, "bucket", (running_total - F.col("count")).alias("offset")
    )
    rank_in_bucket = (
        F.row_number().over(Window.partitionBy(group_col, "bucket").orderBy(order)) - 1
    )
    numbered = rows.withColumn("within", rank_in_bucket).join(
        offsets, [group_col, "bucket"]
    )
    return numbered.withColumn("rank", F.col("offset") + F.col("within"))
