"""Input dataset definitions for the jobs.

``seq`` is a unique sequence number in arrival order, ``event_ms`` is the event time from the
producer's clock in epoch milliseconds, and ``arrival_ts`` is the ingestion time at the collector.
"""

from tidetable.sources.datasets import Dataset

_EMPLOYEE_DDL = (
    "emp_id bigint, emp_name string, work_place string, age smallint, depart string, "
    "salary decimal(9,2)"
)

USER_EVENTS = Dataset(
    "user_events",
    "seq bigint, user_id bigint, event_ms bigint, event_count int, event_kind string, "
    "detail string, arrival_ts timestamp",
)
USER_DIRECTORY = Dataset(
    "user_directory", "user_id bigint, user_name string, age_band string"
)
TOPIC_MESSAGES = Dataset(
    "topic_messages",
    "offset_no bigint, topic string, partition_no bigint, broker_ts timestamp, payload string",
)
ORDER_AMOUNTS = Dataset(
    "order_amount_log",
    "order_id bigint, amount double, event_ms bigint, arrival_ts timestamp",
)
ORDER_ITEMS = Dataset(
    "order_item_log",
    "order_id bigint, item_id bigint, event_ms bigint, arrival_ts timestamp",
)
SENSOR_READINGS = Dataset(
    "sensor_readings",
    "seq bigint, sensor_id string, event_ms bigint, temperature double, arrival_ts timestamp",
)
VEHICLE_REPORTS = Dataset(
    "vehicle_reports",
    "seq bigint, vehicle_id bigint, report_time string, distance_m double, speed double, "
    "arrival_ts timestamp",
)
EMPLOYEE_INSERTS = Dataset(
    "emp_inserts", f"seq bigint, {_EMPLOYEE_DDL}, ver int, inserted_ts timestamp"
)
EMPLOYEE_CHANGES = Dataset(
    "emp_changes", f"seq bigint, {_EMPLOYEE_DDL}, sign tinyint, ver int"
)
EMPLOYEE_FILE_LINES = Dataset(
    "emp_file_lines", "file_name string, line_no bigint, line_text string"
)
VIDEO_PLAYS = Dataset(
    "video_plays",
    "play_id bigint, user_id bigint, video_id bigint, from_play_id bigint, start_ts timestamp, "
    "watch_ms int, ad_id bigint, ad_watch_ms int, arrival_ts timestamp",
)
AD_RATES = Dataset(
    "ad_rates",
    "ad_id bigint, advertiser_id bigint, price_per_view decimal(9,4), price_per_second decimal(9,4)",
)
