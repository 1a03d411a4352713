"""Voyage segmentation that divides one track among many tasks.

The plain plan (:mod:`wakeline.operators.segmentation`) gives every track to one task. A
track that holds a large share of all rows (a default ship id shared by many devices, a
busy day of a fast reporter) would then be sorted and windowed by a single task.

Legs count whole seconds, so a leg within one second has no duration and is never
stopped. All reports of a second therefore belong to one voyage, and one row per track
and second tells where voyages begin and end: its first and last report and their number.
That table has at most 86,400 rows a day for a ship, however often it reports. It is
scanned in time order for stops, voyages and the next kept report, and each of its rows
is then handed to the reports of its second. These are dealt out by time spans, so the
reports themselves are never gathered by track. Both steps read the input once.

Results are identical to the plain plan.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.arith import div
from wakeline.functions.geo import leg_distance
from wakeline.operators import segmentation as seg
from wakeline.operators.voyage_features import circular_points, circular_rates, known_heading

# Time span whose reports one task takes together.
CHUNK_SECONDS = 60


def _timed(reports: DataFrame, chunk_seconds: int) -> DataFrame:
    df = seg.prepare_reports(reports).withColumn("_sec", F.unix_seconds("BaseDateTime"))
    return df.withColumn("_c", F.floor(F.col("_sec") / F.lit(chunk_seconds)).cast("long"))


def _measured(df: DataFrame, params: seg.SegmentationParams) -> DataFrame:
    """Leg length, speed and stop flag from a row's position and the next one's."""
    return (
        df.withColumn("dist", leg_distance(F.col("LAT"), F.col("LON"), F.col("next_LAT"), F.col("next_LON"), params.wrap_longitude))
        .withColumn("speed_knots", div(F.col("dist"), F.col("delta_sec")) * F.lit(3600.0))
        .withColumn("is_stopped", F.when(F.col("speed_knots") <= params.stopped_speed, 1).otherwise(0))
        .withColumn("stopped_secs", F.col("is_stopped").cast("long") * F.col("delta_sec"))
    )


def seconds_table(df: DataFrame, params: seg.SegmentationParams) -> DataFrame:
    """One row per track and second with reports: its leg to the next one, stopped time and voyage.

    ``stopped_before`` sums the stopped seconds of all earlier rows and ``stopped_gone`` of
    those that the rolling window has left when the second begins; ``edge`` has the row
    that it leaves within the second.
    """
    keys = params.track_keys()
    end = F.struct(*seg.ORDER_COLUMNS)
    steps = df.groupBy(*keys, "_c", "_sec").agg(F.count(F.lit(1)).alias("n"), F.min(end).alias("first"), F.max(end).alias("last"))
    order = Window.partitionBy(*keys).orderBy("_sec")
    steps = (
        steps.withColumn("next", F.lead("first").over(order))
        .withColumn("before", F.lag("last._us").over(order))
        .withColumn("delta_sec", F.lead("_sec").over(order) - F.col("_sec"))
        .select("*", "last.LAT", "last.LON", F.col("next.LAT").alias("next_LAT"), F.col("next.LON").alias("next_LON"))
    )
    steps = _measured(steps, params)
    past = lambda seconds: order.rangeBetween(Window.unboundedPreceding, -seconds)
    at_edge = order.rangeBetween(-params.window, -params.window)
    steps = (
        steps.withColumn("stopped_before", F.coalesce(F.sum("stopped_secs").over(past(1)), F.lit(0)))
        .withColumn("stopped_gone", F.coalesce(F.sum("stopped_secs").over(past(params.window + 1)), F.lit(0)))
        .withColumn("edge", F.first(F.struct("last._us", "stopped_secs")).over(at_edge))
    )
    rolling = _rolling(F.col("last._us"), steps, params.window)
    closes = ((F.col("is_stopped") == 1) & (rolling >= params.window)).cast("int")
    return (
        steps.withColumn("_closes", closes)
        .withColumn("increment_voyage", F.coalesce(F.lag("_closes").over(order), F.lit(0)))
        .withColumn("voyage_seq", F.sum("increment_voyage").over(order).cast("long"))
        .drop("_closes", "LAT", "LON", "next_LAT", "next_LON", "dist", "speed_knots", "is_stopped")
    )


def _rolling(us, step, window: int):
    """Stopped seconds of legs that start in the ``window`` seconds up to time ``us`` of the second ``step``."""
    own = F.when(us >= step["last"]["_us"], F.coalesce(step["stopped_secs"], F.lit(0))).otherwise(0)
    left = F.when(step["edge"]["_us"] <= us - window * 1_000_000, step["edge"]["stopped_secs"]).otherwise(0)
    return step["stopped_before"] + own - step["stopped_gone"] - left


def kept_seconds(steps: DataFrame, params: seg.SegmentationParams) -> DataFrame:
    """The seconds of voyages with enough points, with the voyage's id and the next kept report (``following``)."""
    keys = params.track_keys()
    voyage = Window.partitionBy(*keys, "voyage_seq")
    first_ms = F.floor(F.min("first._us").over(voyage) / F.lit(1000)).cast("string")
    kept = (
        steps.withColumn("_points", F.sum("n").over(voyage))
        .withColumn("voyage_id", F.concat(F.col("MMSI").cast("string"), F.lit("#"), first_ms))
        .where(F.col("_points") >= params.min_points)
        .drop("_points")
    )
    reach = keys + (["voyage_seq"] if params.rates == "voyage" else [])
    return kept.withColumn("following", F.lead("first").over(Window.partitionBy(*reach).orderBy("_sec")))


def _handed_out(df: DataFrame, steps: DataFrame, params: seg.SegmentationParams) -> DataFrame:
    """Reports of the seconds in ``steps``, each with its second as ``_step`` and the next report as ``_next``.

    Seconds travel as one more row each, before their reports. ``_next`` is null on a second's last report.
    """
    place = ["_c", "_sec"] + params.track_keys()
    marks = steps.select(*place, F.struct(*[c for c in steps.columns if c not in place]).alias("_step"))
    there = df.columns
    order = seg.ORDER_COLUMNS + [c for c in seg.TIE_COLUMNS if c in there]
    second = Window.partitionBy(*params.track_keys(), "_c", "_sec").orderBy(
        F.col("_step").isNull(), *[F.col(c).asc_nulls_first() for c in order]
    )
    both = df.unionByName(marks, allowMissingColumns=True)
    both = seg.dealt_out(both, params, *params.track_keys(), "_c")
    return (
        both.withColumn("_pos", F.row_number().over(second) - 1)
        .withColumn("_next", F.lead(F.struct("BaseDateTime", "LAT", "LON", "SOG", "Heading")).over(second))
        .withColumn("_mark", F.first("_step").over(second))
        .where(F.col("_step").isNull() & F.col("_mark").isNotNull())
        .drop("_step")
        .withColumnRenamed("_mark", "_step")
    )


def _segmented(rows: DataFrame, params: seg.SegmentationParams) -> DataFrame:
    """Legs, stops and voyages of reports that know their second; if kept, also ``voyage_id``."""
    ends, step = F.col("_next").isNull(), F.col("_step")
    rows = (
        rows.withColumn("next_time", F.when(ends, F.timestamp_micros(step["next"]["_us"])).otherwise(F.col("_next.BaseDateTime")))
        .withColumn("next_LAT", F.when(ends, step["next"]["LAT"]).otherwise(F.col("_next.LAT")))
        .withColumn("next_LON", F.when(ends, step["next"]["LON"]).otherwise(F.col("_next.LON")))
        .withColumn("delta_sec", F.unix_seconds("next_time") - F.col("_sec"))
    )
    alone = F.col("next_time").isNull() & (F.col("_pos") == 1)
    reach = F.coalesce(step["before"] > F.col("_us") - params.window * 1_000_000, F.lit(False))
    return (
        _measured(rows, params)
        .withColumn("rolling", F.when(~alone | reach, _rolling(F.col("_us"), step, params.window)))
        .withColumn("increment_voyage", F.when(F.col("_pos") == 1, step["increment_voyage"]).otherwise(0))
        .withColumn("voyage_seq", step["voyage_seq"])
    )


def legs_chunked(reports: DataFrame, params: seg.SegmentationParams = seg.DEFAULT,
                 chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Next row, ``delta_sec``, ``dist`` and ``speed_knots`` of every report."""
    return segment_chunked(reports, params, chunk_seconds)


def segment_chunked(reports: DataFrame, params: seg.SegmentationParams = seg.DEFAULT,
                    chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Segmented rows with working columns (stop flags, rolling time, counter)."""
    df = _timed(reports, chunk_seconds)
    return _segmented(_handed_out(df, seconds_table(df, params), params), params).drop("_next", "_step")


def kept_chunked(reports: DataFrame, params: seg.SegmentationParams = seg.DEFAULT,
                 chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Segmented rows of voyages with enough points, named; ``_after`` is the next kept report (values not filled)."""
    df = _timed(reports, chunk_seconds)
    rows = _handed_out(df, kept_seconds(seconds_table(df, params), params), params)
    after = lambda c: F.when(F.col("_next").isNull(), F.col("_step.following")[c]).otherwise(F.col("_next")[c]).alias(c)
    there = F.col("_next").isNotNull() | F.col("_step.following").isNotNull()
    rows = rows.withColumn("_after", F.when(there, F.struct(after("SOG"), after("Heading"))))
    return _segmented(rows, params).withColumn("voyage_id", F.col("_step.voyage_id")).drop("_next", "_step")


def voyage_points_chunked(reports: DataFrame, params: seg.SegmentationParams = seg.DEFAULT,
                          chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Voyage points: same rows and columns as the plain plan."""
    out = kept_chunked(reports, params, chunk_seconds)
    for value, rate in (("SOG", "acceleration"), ("Heading", "bearing_rate")):
        following = F.when(F.col("_after").isNotNull(), F.coalesce(F.col("_after")[value], F.lit(0.0)))
        out = out.withColumn(value, F.coalesce(F.col(value), F.lit(0.0)))
        out = out.withColumn(rate, div(following - F.col(value), F.col("delta_sec")))
    return out.drop(
        "_after", "_c", "_sec", "_us", "_pos", "next_time", "next_LAT", "next_LON", "is_stopped", "stopped_secs",
        "rolling", "increment_voyage", "voyage_seq",
    )


# Tracks with more rows than this are divided among tasks. A task sorts its rows several
# times over and holds them in memory, about a kilobyte for each report.
HOT_TRACK_ROWS = 200_000
# Reports of whole tracks that one task takes on average.
ROWS_PER_TASK = 200_000
# Upper bound on hot track keys broadcast to split the input.
MAX_HOT_TRACKS = 100_000


def drop_repeated_positions_chunked(reports: DataFrame, params: seg.SegmentationParams = seg.DEFAULT,
                                    chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Reports without those whose next track report has the same position, chunk by chunk."""
    legs = legs_chunked(reports, params, chunk_seconds)
    same = (F.col("next_LAT") == F.col("LAT")) & (F.col("next_LON") == F.col("LON"))
    return legs.withColumn("_repeats", F.coalesce(same, F.lit(False))).where(~F.col("_repeats")).select(*reports.columns)


def split_hot_tracks(reports: DataFrame, params: seg.SegmentationParams = seg.DEFAULT,
                     hot_track_rows: int = HOT_TRACK_ROWS) -> tuple[DataFrame, DataFrame] | None:
    """(ordinary rows, rows of hot tracks), or None when no track exceeds ``hot_track_rows``.

    A partial-then-final count per track finds the hot ones, whose keys are
    broadcast when few (they number at most rows / ``hot_track_rows``).
    """
    keys = params.track_keys()
    keyed = reports.withColumn("day", seg.utc_day(F.col("BaseDateTime")))
    hot = (
        keyed.where(F.col("MMSI").isNotNull() & F.col("BaseDateTime").isNotNull())
        .groupBy(*keys).count().where(F.col("count") > hot_track_rows).select(*keys)
    )
    n_hot = hot.count()
    if n_hot == 0:
        return None
    hot_side = F.broadcast(hot) if n_hot <= MAX_HOT_TRACKS else hot
    cold_rows = keyed.join(hot_side, keys, "left_anti").select(*reports.columns)
    hot_rows = keyed.join(hot_side, keys, "left_semi").select(*reports.columns)
    return cold_rows, hot_rows


def _route(reports, params, hot_track_rows, plain, chunked):
    """Rows of ``plain(reports, params)``, with hot tracks done by ``chunked`` and tasks that grow in number, not size."""
    rows = reports.count()
    if rows > ROWS_PER_TASK:
        cores = reports.sparkSession.sparkContext.defaultParallelism
        params = replace(params, tasks=max(cores, -(-rows // ROWS_PER_TASK)))
    # No track can be hot when the whole input is not: a count without a shuffle.
    parts = split_hot_tracks(reports, params, hot_track_rows) if rows > hot_track_rows else None
    if parts is None:
        return plain(reports, params)
    cold = plain(parts[0], params)
    return cold.unionByName(chunked(parts[1], params).select(*cold.columns))


def legs_balanced(reports: DataFrame, params: seg.SegmentationParams = seg.DEFAULT,
                  hot_track_rows: int = HOT_TRACK_ROWS) -> DataFrame:
    """Legs of every report, with hot tracks split into chunks."""
    return _route(reports, params, hot_track_rows,
                  lambda r, p: seg.add_legs(seg.prepare_reports(r), p), legs_chunked)


def segment_balanced(reports: DataFrame, params: seg.SegmentationParams = seg.DEFAULT,
                     hot_track_rows: int = HOT_TRACK_ROWS) -> DataFrame:
    """Segmented rows with working columns, with hot tracks split into chunks."""
    return _route(reports, params, hot_track_rows, seg.segment, segment_chunked)


def drop_repeated_positions_balanced(reports: DataFrame, params: seg.SegmentationParams = seg.DEFAULT,
                                     hot_track_rows: int = HOT_TRACK_ROWS) -> DataFrame:
    """Repeated positions removed, with hot tracks split into chunks."""
    return _route(reports, params, hot_track_rows, seg.drop_repeated_positions, drop_repeated_positions_chunked)


def voyage_points_balanced(reports: DataFrame, params: seg.SegmentationParams = seg.DEFAULT,
                           hot_track_rows: int = HOT_TRACK_ROWS) -> DataFrame:
    """Voyage points with hot tracks segmented in chunks and all others in one pass.

    When no track is hot this is exactly the plain plan.
    """
    return _route(reports, params, hot_track_rows, seg.voyage_points, voyage_points_chunked)


def circular_points_chunked(reports: DataFrame, params: seg.SegmentationParams = seg.DEFAULT,
                            chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Circular-heading rates per kept row."""
    there = F.col("_after").isNotNull()
    kept = (
        kept_chunked(reports, params, chunk_seconds)
        .withColumn("_h", known_heading())
        .withColumn("_next_h", F.when(there, known_heading(F.col("_after.Heading"))))
        .withColumn("_next_sog", F.when(there, F.coalesce(F.col("_after.SOG"), F.lit(0.0))))
    )
    return circular_rates(kept.drop("_after"))


def circular_points_balanced(reports: DataFrame, params: seg.SegmentationParams = seg.DEFAULT,
                             hot_track_rows: int = HOT_TRACK_ROWS) -> DataFrame:
    """Circular-heading rates per kept row, with hot tracks split into chunks."""
    return _route(
        reports, params, hot_track_rows,
        lambda r, p: circular_points(seg.prune_and_identify(seg.segment(r, p), p), p),
        circular_points_chunked,
    )
