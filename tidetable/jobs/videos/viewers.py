"""Viewer analytics jobs: sessions, watch intervals, activity trees, distinct viewers and recommendations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    struct,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
    unix_millis,
    when,
)

from tidetable.functions.measures import (
    Measures,
    approx_distinct,
    count,
    distinct_values,
    mean,
    total,
)
from tidetable.functions.time import DAY_MS, floor_to, timestamp_literal, utc_date
from tidetable.functions.values import clamp_non_negative
from tidetable.jobs.datasets import VIDEO_PLAYS
from tidetable.jobs.videos.plays import SESSION_GAP, VIEWING_KEY, filter_valid_plays
from tidetable.operators.recommend import GroupRecommender
from tidetable.operators.sessions import merge_intervals, sessions, timestamp_bounds
from tidetable.operators.trees import resolve_trees
from tidetable.options import RunOptions
from tidetable.streaming.arrivals import BATCH_MS, arrival_batches
from tidetable.streaming.dedupe import deduplicate_deliveries
from tidetable.streaming.job import MicroBatch, StreamJob
from tidetable.streaming.trees import emit_tree_changes
from tidetable.streaming.views import AggregateView
from tidetable.tables.loading import load_in_order
from tidetable.tables.table import Layout, Table


def video_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize plays per user and video, aggregating watch time and the ads shown."""
    plays = filter_valid_plays(
        VIDEO_PLAYS.read(spark, data_dir), "watch_ms", "ad_id"
    ).distinct()
    measures = Measures(
        n_plays=count(),
        watched_ms=total(clamp_non_negative("watch_ms")),
        ad_ids=distinct_values("ad_id"),
    )
    sessionized = sessions(plays, VIEWING_KEY, col("start_ts"), SESSION_GAP, measures)
    return sessionized.select(
        *VIEWING_KEY, *timestamp_bounds("session"), *measures.names
    )


def viewer_merged_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each viewer's overlapping or adjacent plays into continuous watch intervals."""
    plays = VIDEO_PLAYS.read(spark, data_dir).select(
        "play_id", "user_id", "start_ts", "watch_ms"
    )
    valid_plays = plays.dropna().filter("watch_ms > 0").distinct()
    end = timestamp_micros(
        unix_micros("start_ts") + col("watch_ms").cast("long") * 1000
    )
    intervals = array(struct(col("start_ts").alias("start"), end.alias("end")))
    measures = Measures(n_plays=count(), watched_ms=total("watch_ms"))
    merged = merge_intervals(valid_plays, ["user_id"], intervals, measures)
    return merged.select("user_id", *timestamp_bounds("window"), *measures.names)


def activity_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each play to the root play of its activity tree, at any depth."""
    plays = VIDEO_PLAYS.read(spark, data_dir)
    trees = resolve_trees(
        plays, "play_id", "from_play_id", near=["user_id", "arrival_ts"]
    )
    return trees.withColumnRenamed("root", "root_play_id")


def activity_tree_updates_job(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RunOptions(),
    *,
    period: str = "1 hour",
) -> DataFrame:
    """Emit partial activity trees after each ``period`` of arrival time, retracting outdated results."""

    def process_batch(batch: MicroBatch) -> DataFrame:
        deduplicated = deduplicate_deliveries(
            batch.state, batch.rows, ["play_id"], "arrival_ts"
        )
        plays = arrival_batches(batch.state, deduplicated, "arrival_ts", period)
        sums = {"watched_ms": clamp_non_negative("watch_ms")}
        return emit_tree_changes(
            batch.state, plays, "play_id", "from_play_id", sums
        ).selectExpr(
            f"timestamp_millis({BATCH_MS}) AS batch_ts",
            "root AS root_play_id",
            "tree_size",
            "max_depth",
            *sums,
            "sign",
        )

    job = StreamJob(spark, options)
    plays = job.stream(VIDEO_PLAYS, data_dir).select(
        "play_id", "from_play_id", "watch_ms", "arrival_ts"
    )
    return job.stepwise_result("changes", plays, process_batch)


def video_daily_view_job(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RunOptions(),
    *,
    partition_by: str = "play_date",
    sort_by: Sequence[str] = ("video_id",),
) -> DataFrame:
    """Incrementally maintain per-video metrics in a view partitioned by day.

    Late data updates only its own day's partition. Viewers are counted once per day and video.
    """
    job = StreamJob(spark, options)
    is_play = col("play_id").isNotNull()
    watch_ms = when(col("watch_ms") >= 0, col("watch_ms"))
    measures = Measures(
        n_plays=count(is_play),
        n_viewers=count(~is_play),
        watched_ms=total(watch_ms),
        avg_watch_ms=mean(watch_ms),
    )
    view = AggregateView(job, "figures", sort_by, measures, partition_by)
    user_key = list(dict.fromkeys([*sort_by, partition_by, "user_id"]))

    def process_batch(batch: MicroBatch) -> None:
        day_ms = floor_to(unix_millis("start_ts"), DAY_MS)
        deduplicated = deduplicate_deliveries(
            batch.state, batch.rows, ["play_id"], "start_ts"
        )
        plays = deduplicated.withColumns(
            {"play_date": utc_date(day_ms), "day_ts": timestamp_millis(day_ms)}
        )
        new_users = deduplicate_deliveries(
            batch.state, plays.select(*user_key, "day_ts").dropna(), user_key, "day_ts"
        )
        view.add(batch, plays.unionByName(new_users, allowMissingColumns=True))

    plays = job.stream(VIDEO_PLAYS, data_dir).dropna(subset=["video_id", "start_ts"])
    job.for_each_batch(
        plays.select("play_id", *VIEWING_KEY, "start_ts", "watch_ms"),
        process_batch,
        ends=False,
    ).run()
    return view.read()


def approx_video_viewers(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RunOptions(),
    *,
    first_day: str | None = None,
    last_day: str | None = None,
) -> DataFrame:
    """Estimate distinct viewers per video over a date range from stored daily sketches.

    Sketches are built incrementally: each run processes only new plays.
    """
    measures = Measures(approx_viewers=approx_distinct("user_id"))
    day = col("play_date")
    layout = Layout(sort_by=["play_date", "video_id"], merge=measures.merge)
    sketches = Table(spark, f"{options.output_folder(spark)}/sketches", layout)
    plays = VIDEO_PLAYS.read(spark, data_dir).withColumn(
        "play_date", utc_date(unix_millis("start_ts"))
    )

    def build_sketches(new_plays: DataFrame) -> DataFrame:
        return measures.start(filter_valid_plays(new_plays, "play_date"), layout.keys)

    load_in_order(
        sketches,
        plays,
        "play_id",
        prepare=build_sketches,
        is_merged=True,
        whole_files=True,
    )
    sketches.compact_small_parts()

    sketches_in_range = sketches.read_merged().filter(
        day.between(first_day or day, last_day or day)
    )
    return measures.finish(
        sketches_in_range.groupBy("video_id").agg(
            F.count(day).alias("n_days"), *measures.merged()
        )
    )


def video_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    learn_before: str = "2024-03-01",
    n_videos: int = 10,
) -> DataFrame:
    """Train on plays before ``learn_before`` and recommend unwatched videos to each viewer."""
    plays = filter_valid_plays(VIDEO_PLAYS.read(spark, data_dir)).filter(
        col("start_ts") < timestamp_literal(learn_before)
    )
    return GroupRecommender().recommend(plays, "user_id", "video_id", n_videos)
