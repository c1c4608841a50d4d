"""Shared helpers for video jobs. Rows with the same ``play_id`` are duplicates and are counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame

VIEWING_KEY = ("user_id", "video_id")

SESSION_GAP = "30 minutes"
"""Maximum gap between consecutive start times of a video within one session."""


def filter_valid_plays(plays: DataFrame, *columns: str) -> DataFrame:
    """Drop plays with a null user, video or start time, and select ``play_id``, those fields and ``columns``."""
    return plays.dropna(subset=[*VIEWING_KEY, "start_ts"]).select(
        "play_id", *VIEWING_KEY, "start_ts", *columns
    )
