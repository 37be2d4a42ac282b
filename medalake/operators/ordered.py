"""Skew-resistant window operations that avoid sending all rows of a key to one task.

Each key's rows are split into chunks by ordering value. Windows run within each chunk, then a
second window over one or two boundary rows per chunk propagates results across chunks. Chunking by
time scans the input twice, so materialize inputs that are expensive to compute.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medalake.functions.times import period_no, shifted
from medalake.operators.skew import with_time_chunks

NUMBERS_PER_CHUNK = 2**14

_RUNNING_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


def running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    chunk: Column,
    order_by: Sequence[Column | str],
    value: str,
    fold: Callable[[str], Column],
) -> DataFrame:
    """Compute a running associative aggregate per key, adding three result columns.

    ``_in_chunk`` covers the chunk through the current row, ``_before`` all earlier chunks and
    ``_overall`` the whole key. ``order_by`` must have no ties, and ``chunk`` must be non-decreasing
    in that order.
    """
    chunk_window = Window.partitionBy(*keys, "_chunk").orderBy(*order_by)
    df = df.withColumn("_chunk", chunk).withColumns(
        {
            "_in_chunk": fold(value).over(chunk_window.rowsBetween(*_RUNNING_FRAME)),
            "_ends_chunk": F.lead(F.lit(False), default=True).over(chunk_window),
        }
    )

    # The last rows of a key's chunks share one partition; other rows stay partitioned by chunk.
    is_chunk_end = F.col("_ends_chunk")
    boundary_window = Window.partitionBy(
        *keys, is_chunk_end, F.when(~is_chunk_end, F.col("_chunk"))
    )
    cross_chunk_aggs = {
        name: fold("_in_chunk").over(
            boundary_window.orderBy("_chunk").rowsBetween(*frame)
        )
        for name, frame in (
            ("_before", _PRECEDING_FRAME),
            ("_overall", _UNBOUNDED_FRAME),
        )
    }
    df = df.withColumns(
        {
            name: F.when(is_chunk_end, cross_chunk_aggs[name])
            for name in cross_chunk_aggs
        }
    )

    # Propagate the cross-chunk aggregates from each chunk's last row to the rest of the chunk.
    fill_window = (
        Window.partitionBy(*keys, "_chunk")
        .orderBy(is_chunk_end.desc())
        .rowsBetween(*_RUNNING_FRAME)
    )
    df = df.withColumns(
        {name: F.first(name).over(fill_window) for name in cross_chunk_aggs}
    )
    return df.drop("_chunk", "_ends_chunk")


def running_sum(
    df: DataFrame, keys: Sequence[str], time_col: str, value: str, output_col: str
) -> DataFrame:
    """Add the per-key cumulative sum as ``output_col``. Timestamps must be unique per key."""
    chunked = with_time_chunks(df, time_col, "_period")
    sums = running_aggregate(chunked, keys, F.col("_period"), [time_col], value, F.sum)
    return sums.select(
        *df.columns, (F.col("_in_chunk") + F.zeroifnull("_before")).alias(output_col)
    )


def asof_join(
    probes: DataFrame,
    events: DataFrame,
    key: str,
    probe_time: str,
    event_time: str,
    forward: bool = False,
) -> DataFrame:
    """Left-join each probe row to the latest event for its key at or before its timestamp.

    With ``forward``, match the earliest event at or after it instead. Event timestamps must be
    unique per key. Both inputs are sorted into one timeline to avoid pairwise comparisons.
    """
    probe_cols = [name for name in probes.columns if name not in (key, probe_time)]
    event = F.struct(*(name for name in events.columns if name != key))
    timeline = probes.unionByName(
        events.select(key, F.col(event_time).alias(probe_time), event.alias("_event")),
        allowMissingColumns=True,
    )
    chunk = F.col("_period")
    is_probe = F.col("_event").isNull()
    timeline = running_aggregate(
        with_time_chunks(timeline, probe_time, "_period"),
        [key],
        chunk=-chunk if forward else chunk,
        order_by=[F.desc(probe_time) if forward else probe_time, is_probe, *probe_cols],
        value="_event",
        fold=lambda name: F.last(name, ignorenulls=True),
    )
    matched = timeline.filter(is_probe).withColumn(
        "_match", F.coalesce("_in_chunk", "_before")
    )
    return matched.select(*probes.columns, "_match.*")


def _merge_adjacent_runs(
    runs: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Within each key and ``_part``, merge each open run with the next if their values match.

    A run is open if its ``valid_to`` is null. After merging, only the last run in each ``_part``
    can be open, and ``_first`` flags the first run.
    """
    window = Window.partitionBy(*keys, "_part").orderBy("valid_from")
    state = F.struct(*value_cols)
    prev_open_state = F.lag(F.when(F.col("valid_to").isNull(), state)).over(window)
    window_cols = {
        "_starts_at": F.when(~prev_open_state.eqNullSafe(state), F.col("valid_from")),
        "valid_to": F.coalesce("valid_to", F.lead("valid_from").over(window)),
        "_first": F.row_number().over(window) == 1,
    }
    return (
        runs.withColumns(window_cols)
        .withColumn("valid_from", F.max("_starts_at").over(window))
        .groupBy(*keys, "_part", "valid_from", *value_cols)
        .agg(
            F.when(F.count("valid_to") == F.count("*"), F.max("valid_to")).alias(
                "valid_to"
            ),
            F.sum("run_length").alias("run_length"),
            F.max("_first").alias("_first"),
        )
    )


def collapse_runs(
    df: DataFrame, keys: Sequence[str], time_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Collapse each key's consecutive rows with equal values (null-safe) into validity intervals.

    Timestamps must be unique per key. ``valid_from`` is the run's first timestamp, ``valid_to`` is
    the start of the next run (null for the last), and ``run_length`` is the run's row count.
    """
    initial_runs = with_time_chunks(df, time_col, "_part").select(
        *keys,
        *value_cols,
        "_part",
        F.col(time_col).alias("valid_from"),
        F.lit(None).cast(df.schema[time_col].dataType).alias("valid_to"),
        F.lit(1).alias("run_length"),
    )
    chunk_runs = _merge_adjacent_runs(initial_runs, keys, value_cols)
    # Only a chunk's first and last runs can span chunks, so merge those under a null `_part`.
    is_interior = ~F.col("_first") & F.col("valid_to").isNotNull()
    regrouped = chunk_runs.withColumn("_part", F.when(is_interior, F.col("_part")))
    runs = _merge_adjacent_runs(regrouped, keys, value_cols)
    return runs.select(*keys, "valid_from", "valid_to", *value_cols, "run_length")


def find_sequence_gaps(
    df: DataFrame,
    keys: Sequence[str],
    sequence_col: str,
    chunk_size: int = NUMBERS_PER_CHUNK,
) -> DataFrame:
    """Find sequence gaps per key, returning the adjacent rows as ``before`` and ``after`` structs.

    Sequence numbers must be unique per key.
    """
    current_row = F.struct(*(name for name in df.columns if name not in keys))
    chunk_window = Window.partitionBy(*keys, "_chunk").orderBy(sequence_col)
    chunked = df.withColumn(
        "_chunk", F.call_function("div", sequence_col, F.lit(chunk_size))
    )
    adjacent_rows = chunked.select(
        *keys,
        "_chunk",
        F.lag(current_row).over(chunk_window).alias("before"),
        current_row.alias("after"),
        F.lead(F.lit(False), default=True).over(chunk_window).alias("_ends_chunk"),
    )

    # Look up the predecessor of each chunk's first row among the boundary rows of all chunks.
    is_boundary = F.col("before").isNull() | F.col("_ends_chunk")
    boundary_window = Window.partitionBy(*keys, F.when(~is_boundary, F.col("_chunk")))
    prev_boundary = F.lag("after").over(
        boundary_window.orderBy(F.col("after")[sequence_col])
    )
    is_gap = F.col("after")[sequence_col] - 1 > F.col("before")[sequence_col]
    return (
        adjacent_rows.filter(is_boundary | is_gap)
        .withColumn("before", F.coalesce("before", prev_boundary))
        .filter(is_gap)
        .select(*keys, "before", "after")
    )


def merge_sessions(
    intervals: DataFrame, key: str, gap: timedelta, sum_cols: Sequence[str]
) -> DataFrame:
    """Merge each key's ``first_ts`` to ``last_ts`` intervals that are at most ``gap`` apart.

    Intervals starting in the same time bucket of length ``gap`` always share a session. They are
    pre-aggregated so that the window sees one row per key and bucket, even for hot keys.
    """

    def merge_intervals(df: DataFrame, group_col: Column | str) -> DataFrame:
        merged = df.groupBy(key, group_col).agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            *(F.sum(name).alias(name) for name in sum_cols),
        )
        return merged.select(key, "first_ts", "last_ts", *sum_cols)

    window = Window.partitionBy(key).orderBy("first_ts")
    session_expiry = shifted(
        F.max("last_ts").over(window.rowsBetween(*_PRECEDING_FRAME)), gap
    )
    sessionized = (
        merge_intervals(intervals, period_no("first_ts", gap))
        .withColumn("_starts", F.col("first_ts") > session_expiry)
        .withColumn("_session", F.count_if("_starts").over(window))
    )
    return merge_intervals(sessionized, "_session")
