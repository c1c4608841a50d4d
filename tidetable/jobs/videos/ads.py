"""Ad billing and performance reporting for advertisers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, unix_millis, when

from tidetable.functions.measures import Measures, count, total
from tidetable.functions.time import utc_date
from tidetable.functions.values import clamp_non_negative
from tidetable.jobs.datasets import AD_RATES, USER_DIRECTORY, VIDEO_PLAYS
from tidetable.jobs.videos.plays import SESSION_GAP, VIEWING_KEY, filter_valid_plays
from tidetable.operators.joins import lookup_join
from tidetable.operators.sessions import build_session_fragments
from tidetable.options import RunOptions
from tidetable.plans.salting import HotKeys
from tidetable.streaming.dedupe import deduplicate_deliveries
from tidetable.streaming.job import MicroBatch, StreamJob
from tidetable.streaming.sessions import emit_session_revisions
from tidetable.streaming.views import AggregateView

REJECTION_REASON_SQL = """
    CASE
        WHEN advertiser_id IS NULL THEN 'unknown ad'
        WHEN start_ts IS NULL THEN 'no start time'
        WHEN ad_watch_ms IS NULL OR ad_watch_ms < 0 THEN 'no valid viewing time'
    END
"""
COST_SQL = "coalesce(price_per_view, 0) + coalesce(price_per_second, 0) * int(ad_watch_ms div 1000)"


def ad_billing_daily_job(
    spark: SparkSession, data_dir: str, options: RunOptions = RunOptions()
) -> DataFrame:
    """Bill advertisers per UTC day for views and whole seconds watched, counting each play exactly once.

    A late-arriving play updates the bill for the day it started. Ad impressions that cannot be
    billed go to the ``quarantine`` table with a ``reason``.
    """
    job = StreamJob(spark, options)
    measures = Measures(
        n_views=count(), ad_ms=total("ad_watch_ms"), charge=total(expr(COST_SQL))
    )
    bills_view = AggregateView(
        job, "bills", ["advertiser_id"], measures, partition_by="bill_date"
    )
    quarantine_table = job.table("quarantine")

    def process_batch(batch: MicroBatch) -> None:
        plays = deduplicate_deliveries(
            batch.state, batch.rows, ["play_id"], "arrival_ts"
        )
        plays_with_rates = plays.join(AD_RATES.read(spark, data_dir), "ad_id", "left")
        checked_plays = plays_with_rates.withColumn(
            "reason", expr(REJECTION_REASON_SQL)
        )
        batch.emit(
            quarantine_table,
            checked_plays.filter("reason IS NOT NULL").select(*plays.columns, "reason"),
        )
        bill_date = utc_date(unix_millis("start_ts"))
        bills_view.add(
            batch,
            checked_plays.filter("reason IS NULL").withColumn("bill_date", bill_date),
        )

    plays = job.stream(VIDEO_PLAYS, data_dir).filter("ad_id IS NOT NULL")
    impressions = plays.select(
        "play_id", "ad_id", "start_ts", "ad_watch_ms", "arrival_ts"
    )
    job.for_each_batch(impressions, process_batch, ends=False).run()
    charge = col("charge").cast("decimal(24,4)")
    return bills_view.read().select(
        "advertiser_id", "bill_date", "n_views", "ad_ms", charge
    )


def unpopular_ads(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RunOptions(),
    *,
    short_ms: int = 5000,
) -> DataFrame:
    """Flag ads that were watched for at most ``short_ms`` in more than half of their sessions.

    When a late play extends or merges sessions, their previous contributions are retracted.
    """
    job = StreamJob(spark, options)
    session_measures = Measures(ad_ms=total(clamp_non_negative("ad_watch_ms")))
    short_session_sign = when(col("ad_ms") <= short_ms, col("sign"))
    ads_view = AggregateView(
        job,
        "ads",
        ["ad_id"],
        Measures(n_sessions=total("sign"), n_short=total(short_session_sign)),
    )

    def process_batch(batch: MicroBatch) -> None:
        plays = deduplicate_deliveries(batch.state, batch.rows, ["play_id"], "start_ts")
        fragments = build_session_fragments(
            plays,
            [*VIEWING_KEY, "ad_id"],
            col("start_ts"),
            SESSION_GAP,
            session_measures,
        )
        revisions = emit_session_revisions(
            batch.state, fragments, VIEWING_KEY, session_measures, per=["ad_id"]
        )
        ads_view.add(batch, revisions.filter("ad_id IS NOT NULL"))

    plays = filter_valid_plays(
        job.stream(VIDEO_PLAYS, data_dir), "ad_id", "ad_watch_ms"
    )
    job.for_each_batch(plays, process_batch, ends=False).run()
    return ads_view.read().withColumn(
        "unpopular", col("n_short") * 2 > col("n_sessions")
    )


def video_ad_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report plays, viewers and watch time by video, ad and age band."""
    plays = VIDEO_PLAYS.read(spark, data_dir).filter("video_id IS NOT NULL")
    measures = Measures(
        n_plays=count(),
        watched_ms=total(clamp_non_negative("watch_ms")),
        ad_ms=total(clamp_non_negative("ad_watch_ms")),
    )
    distinct_plays = plays.select(
        "play_id", *VIEWING_KEY, "ad_id", "watch_ms", "ad_watch_ms"
    ).distinct()
    viewer_aggregates = measures.start(distinct_plays, [*VIEWING_KEY, "ad_id"])
    age_bands = USER_DIRECTORY.read(spark, data_dir).select("user_id", "age_band")
    audiences = (
        lookup_join(
            viewer_aggregates, age_bands, HotKeys.find(plays, "user_id"), "is_listed"
        )
        .groupBy(
            "video_id", "ad_id", coalesce("age_band", lit("unknown")).alias("age_band")
        )
        .agg(F.count("user_id").alias("n_viewers"), *measures.merged())
    )
    return measures.finish(audiences).select(
        "video_id", "ad_id", "age_band", "n_plays", "n_viewers", "watched_ms", "ad_ms"
    )
