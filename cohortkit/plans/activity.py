"""Jobs over the raw event log ``user_events``.

The SQL constants state the same results in portable SQL over a view named
``user_events``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import activity as act
from ..sources.tables import load_table, table_path
from ..streaming.ingest import ingest_events as start_ingest
from ..streaming.ingest import read_clean_events
from .workspace import run_dir

RECENCY_END = "2026-05-29"
WINDOW_DAY = "2026-05-29"
WINDOW_DAYS = 7
MONTHLY_END = "2026-07-10"


def _events(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "user_events")


def calendar_columns(spark: SparkSession, root: str) -> DataFrame:
    """Every event's device-clock time, month key, hour key, day start and previous day, in UTC."""
    return act.calendar_columns(_events(spark, root), zone="UTC")


def recency_tenure(spark: SparkSession, root: str) -> DataFrame:
    """Per user and activity type: days since first and latest event and the active-day span."""
    return act.recency_tenure(_events(spark, root), RECENCY_END)


def trailing_window(spark: SparkSession, root: str) -> DataFrame:
    """Event rows that arrived in the seven days before the run day."""
    return act.trailing_window(_events(spark, root), WINDOW_DAY, WINDOW_DAYS)


def monthly_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per user, zero-filled event counts for every month up to the end month."""
    return act.monthly_activity(_events(spark, root), MONTHLY_END)


def hourly_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Per user, a 24-slot count of events by UTC hour of day."""
    return act.hourly_histogram(_events(spark, root))


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def ingest_events(spark: SparkSession, root: str) -> DataFrame:
    """Stream the whole event log into a fresh clean table and return the table."""
    out = run_dir(spark, "ingest_events")
    src = table_path(root, "user_events", spark)
    if _is_file(spark, src):
        folder, name = src.rsplit("/", 1)
        start_ingest(spark, folder, f"{out}/events", f"{out}/checkpoint", file_pattern=name)
    else:
        start_ingest(spark, src, f"{out}/events", f"{out}/checkpoint")
    return read_clean_events(spark, f"{out}/events")


# ---- portable SQL statements of the same results --------------------------------

_TRIM = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
_CLEAN = f"""clean AS (
  SELECT * REPLACE (nullif({_TRIM.format(c='uid')}, '') AS uid, lower({_TRIM.format(c='event_type')}) AS event_type)
  FROM user_events QUALIFY row_number() OVER (PARTITION BY event_id) = 1
), ev AS (SELECT * FROM clean WHERE uid IS NOT NULL)"""

_SECS = "(CASE WHEN abs(client_ts) >= 100000000000 THEN floor(client_ts / 1000) ELSE client_ts END)::BIGINT"
_LOCAL = f"(TIMESTAMP '1970-01-01 00:00:00' + to_seconds({_SECS}))"

CALENDAR_COLUMNS_SQL = f"""SELECT event_id,
  strftime({_LOCAL}, '%Y-%m-%d %H:%M:%S') AS client_time,
  strftime({_LOCAL}, '%Y-%m') AS month_key,
  strftime({_LOCAL}, '%H') AS hour_key,
  (floor({_SECS} / 86400) * 86400)::BIGINT AS day_start,
  strftime(CAST({_LOCAL} AS DATE) - 1, '%Y-%m-%d') AS prev_day
FROM user_events"""

RECENCY_TENURE_SQL = f"""WITH {_CLEAN},
g AS (SELECT uid, event_type, min(epoch_us(event_time)) AS f, max(epoch_us(event_time)) AS l
      FROM ev WHERE event_type IN ('visit', 'login', 'pay') GROUP BY uid, event_type)
SELECT uid, event_type,
  (floor((epoch_us(TIMESTAMPTZ '{RECENCY_END} 00:00:00+00') - f) / 86400000000) + 1)::BIGINT AS first_days,
  (floor((epoch_us(TIMESTAMPTZ '{RECENCY_END} 00:00:00+00') - l) / 86400000000) + 1)::BIGINT AS latest_days,
  (floor(l / 86400000000) - floor(f / 86400000000) + 1)::INTEGER AS span_days
FROM g"""

TRAILING_WINDOW_SQL = "SELECT * FROM user_events WHERE ds BETWEEN '2026-05-22' AND '2026-05-28'"

MONTHLY_ACTIVITY_SQL = f"""WITH {_CLEAN},
m AS (SELECT uid, date_trunc('month', timezone('UTC', event_time))::DATE AS month FROM ev),
c AS (SELECT uid, month, count(*) AS n FROM m GROUP BY ALL),
f AS (SELECT uid, least(min(month), DATE '{MONTHLY_END[:7]}-01') AS first FROM c GROUP BY uid),
grid AS (SELECT uid, unnest(generate_series(first, DATE '{MONTHLY_END[:7]}-01', INTERVAL 1 MONTH))::DATE AS month FROM f)
SELECT g.uid, strftime(g.month, '%Y-%m') AS month, coalesce(c.n, 0)::BIGINT AS events
FROM grid g LEFT JOIN c ON c.uid = g.uid AND c.month = g.month"""

HOURLY_HISTOGRAM_SQL = f"""WITH {_CLEAN}
SELECT uid, [{", ".join(f"count(*) FILTER (WHERE hour(timezone('UTC', event_time)) = {h})" for h in range(24))}]::BIGINT[] AS hours
FROM ev GROUP BY uid"""

INGEST_EVENTS_SQL = f"""WITH {_CLEAN} SELECT * FROM clean"""


def build_profile(spark: SparkSession, root: str) -> DataFrame:
    """The nested behaviour profile of the last event day, rolled up from the event log."""
    from ..operators.profile_builder import build_profile as roll_up

    return roll_up(_events(spark, root), PROFILE_DAY)


PROFILE_DAY = "2026-05-28"
