"""Validate jobs that have no exact SQL equivalent against ground-truth values and held-out data."""

from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import islice

import pytest

from tests.support.compare import assert_matches_sql, assert_rows, collect_rows, run_sql
from tests.support.rows import group_by_key
from tests.support.settings import sample_dir
from tidetable.jobs.employees.upkeep import emp_partition_profile
from tidetable.jobs.users.monitoring import approx_lag_quantiles
from tidetable.jobs.users.records import user_sample
from tidetable.jobs.videos.viewers import approx_video_viewers, video_recommendations
from tidetable.options import RunOptions

PLAYS_SQL = """
    SELECT DISTINCT play_id, user_id, video_id, start_ts AT TIME ZONE 'UTC' AS start_ts FROM video_plays
    WHERE user_id IS NOT NULL AND video_id IS NOT NULL AND start_ts IS NOT NULL
"""


@pytest.fixture(params=["odd", "large"])
def data_dir(request, odd_dir):
    if request.param == "large":
        return sample_dir("sf0.1")
    request.getfixturevalue("hot_groups")
    return odd_dir


def test_lag_quantile_rank_error_is_within_one_percent(spark, data_dir):
    sql = """
        SELECT date_trunc('hour', arrival_ts AT TIME ZONE 'UTC'),
            list_sort(list(epoch_ms(arrival_ts) - event_ms))
        FROM user_events WHERE event_ms IS NOT NULL GROUP BY 1
    """
    exact = dict(collect_rows(run_sql(data_dir, sql)))
    estimated = collect_rows(approx_lag_quantiles(spark, data_dir))
    assert_rows(
        [row[:2] for row in estimated],
        [(hour, len(lags)) for hour, lags in exact.items()],
    )
    for hour, n_rows, *estimates in estimated:
        assert estimates == sorted(estimates) and set(estimates) <= set(exact[hour])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert bisect_right(exact[hour], estimate) / n_rows >= quantile - 0.01
            assert bisect_left(exact[hour], estimate) / n_rows <= quantile + 0.01


def test_approx_viewer_counts_stay_within_five_percent_on_rerun(
    spark, data_dir, tmp_path
):
    counts_expr = "[count(DISTINCT start_ts::DATE), count(DISTINCT user_id)]"
    sql = f"SELECT video_id, {counts_expr} FROM ({PLAYS_SQL}) GROUP BY 1"
    exact = dict(collect_rows(run_sql(data_dir, sql)))
    for _ in range(2):
        estimated = collect_rows(
            approx_video_viewers(spark, data_dir, RunOptions(str(tmp_path)))
        )
        assert_rows(
            [row[:2] for row in estimated],
            [(video, n_days) for video, (n_days, _) in exact.items()],
        )
        assert all(
            abs(n - exact[video][1]) <= max(2, 0.05 * exact[video][1])
            for video, _, n in estimated
        )


def test_user_samples_keep_all_events_per_user_and_are_nested(spark, data_dir):
    sql = "SELECT seq, user_id, event_ms, event_count FROM user_events WHERE user_id IS NOT NULL"
    events = collect_rows(run_sql(data_dir, sql))
    sample = collect_rows(user_sample(spark, data_dir))
    sampled_users = {row[1] for row in sample}
    n_users = len({row[1] for row in events})
    assert abs(len(sampled_users) - n_users / 10) <= 1.5 * n_users**0.5 + 1
    assert_rows(sample, [row for row in events if row[1] in sampled_users])
    assert {
        row[1] for row in collect_rows(user_sample(spark, data_dir, fraction=0.03))
    } <= sampled_users


def test_partition_profile_matches_files_on_disk(spark, odd_dir, tmp_path):
    sql = """
        SELECT strftime(ts, '%Y%m')::INTEGER AS insert_month, count(*) AS n_rows, min(ts) AS min_inserted_ts,
            max(ts) AS max_inserted_ts, min(emp_id) AS min_emp_id, max(emp_id) AS max_emp_id
        FROM (SELECT *, inserted_ts AT TIME ZONE 'UTC' AS ts FROM emp_inserts) GROUP BY 1
    """
    profile = emp_partition_profile(spark, odd_dir, RunOptions(str(tmp_path)))
    assert_matches_sql(profile.drop("n_files"), odd_dir, sql)
    file_counts = Counter(
        int(path.parent.name.partition("=")[2])
        for path in tmp_path.rglob("data/**/*.parquet")
    )
    assert_rows(profile.select("insert_month", "n_files"), file_counts.items())


def test_recommendations_are_unseen_deterministic_and_beat_popularity_baseline(
    spark, data_dir
):
    plays = collect_rows(
        run_sql(
            data_dir,
            f"SELECT user_id, video_id, start_ts < '2024-03-01' FROM ({PLAYS_SQL})",
        )
    )
    train = [play[:2] for play in plays if play[2]]
    holdout = {play[:2] for play in plays if not play[2]}
    seen_by_user = {
        user: {video for _, video in user_plays}
        for user, user_plays in group_by_key(train).items()
    }
    play_counts = Counter(video for _, video in train)
    popular_videos = sorted(play_counts, key=lambda video: (-play_counts[video], video))

    recommendations = collect_rows(video_recommendations(spark, data_dir))
    assert_rows(video_recommendations(spark, data_dir), recommendations)
    recs_by_user = group_by_key(sorted(recommendations))
    assert set(recs_by_user) <= set(seen_by_user)
    hits = baseline_hits = 0
    for user, seen in seen_by_user.items():
        videos = {video for _, _, video in recs_by_user[user]}
        baseline = list(
            islice((video for video in popular_videos if video not in seen), 10)
        )
        assert [rank for _, rank, _ in recs_by_user[user]] == list(
            range(1, len(baseline) + 1)
        )
        assert (
            len(videos) == len(baseline)
            and not videos & seen
            and videos <= play_counts.keys()
        )
        hits += any((user, video) in holdout for video in videos)
        baseline_hits += any((user, video) in holdout for video in baseline)
    if len(seen_by_user) >= 1_000:
        assert hits > 1.4 * baseline_hits
