"""Building blocks of the result SQL (DuckDB dialect) kept beside the queries.

Each query module states what its queries return as plain SQL over the input
tables registered as views (``taxi_trips``, ``taxi_zones``, ``trip_feed``,
``external_forecasts``); the tests run that SQL in DuckDB and compare it
with the Spark result. These fragments are the common table expressions the
statements share.
"""

from __future__ import annotations

MONTH = "2025-04"

ZONES = """zones AS (
  SELECT DISTINCT LocationID AS zone_id, NULLIF(Borough, 'N/A') AS borough,
         NULLIF(Zone, 'N/A') AS zone_name, NULLIF(service_zone, 'N/A') AS service_zone
  FROM taxi_zones)"""

# NaN tests are written as text comparisons: DuckDB prunes Parquet row groups
# on ``isnan`` filters by their statistics, which leave NaN out.
DURATION = "((epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime))::DOUBLE / 1000000.0 / 60.0)"

CLEAN_RULE = f"""tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
  AND PULocationID IS NOT NULL AND {DURATION} > 0 AND {DURATION} < 240
  AND trip_distance > 0 AND trip_distance::VARCHAR <> 'nan'"""

TIME_TEXT = r"'^\s*\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?\s*$'"


def parse_text(col: str) -> str:
    return f"CASE WHEN regexp_matches({col}, {TIME_TEXT}) THEN TRY_CAST(trim({col}) AS TIMESTAMP) END"


def hourly(month: str | None = MONTH) -> str:
    """``hourly``: (month, zone_id, datetime_hour, pickups, borough, zone_name)."""
    where = f"source_month = '{month}' AND " if month else ""
    return f"""{ZONES},
hourly AS (
  SELECT t.month, t.zone_id, t.datetime_hour, t.pickups, z.borough, z.zone_name
  FROM (SELECT source_month AS month, PULocationID::INT AS zone_id,
               date_trunc('hour', tpep_pickup_datetime) AS datetime_hour, count(*)::BIGINT AS pickups
        FROM taxi_trips WHERE {where}{CLEAN_RULE}
        GROUP BY 1, 2, 3) t
  LEFT JOIN zones z USING (zone_id))"""


def _trailing_mean(k: int) -> str:
    frame = f"(PARTITION BY month, zone_id ORDER BY datetime_hour ROWS BETWEEN {k} PRECEDING AND 1 PRECEDING)"
    return f"CASE WHEN count(pickups) OVER {frame} = {k} THEN avg(pickups) OVER {frame} END AS roll_mean_{k}"


CALENDAR = """hour(datetime_hour)::INT AS hour, (isodow(datetime_hour) - 1)::INT AS day_of_week,
    (CASE WHEN isodow(datetime_hour) >= 6 THEN 1 ELSE 0 END)::INT AS is_weekend,
    ((isodow(datetime_hour) - 1) * 24 + hour(datetime_hour))::INT AS hour_of_week"""

FEATURE_CTES = f"""widened AS (
  SELECT month, zone_id, datetime_hour, pickups, borough, zone_name,
    {CALENDAR},
    (lag(pickups, 1) OVER w)::DOUBLE AS lag_1, (lag(pickups, 2) OVER w)::DOUBLE AS lag_2,
    (lag(pickups, 24) OVER w)::DOUBLE AS lag_24, (lag(pickups, 168) OVER w)::DOUBLE AS lag_168,
    {_trailing_mean(3)}, {_trailing_mean(6)}, {_trailing_mean(24)}, {_trailing_mean(168)}
  FROM hourly WINDOW w AS (PARTITION BY month, zone_id ORDER BY datetime_hour)),
features AS (
  SELECT *, (lag_168 IS NOT NULL)::INT AS has_lag_168, (roll_mean_168 IS NOT NULL)::INT AS has_roll_168
  FROM widened
  WHERE lag_1 IS NOT NULL AND lag_2 IS NOT NULL AND lag_24 IS NOT NULL AND roll_mean_24 IS NOT NULL)"""

FEATURE_COLUMNS = """month, zone_id, datetime_hour, pickups, borough, zone_name, hour, day_of_week, is_weekend,
  hour_of_week, lag_1, lag_2, lag_24, lag_168, roll_mean_3, roll_mean_6, roll_mean_24, roll_mean_168,
  has_lag_168, has_roll_168"""

HOLDOUT_CTE = """holdout AS (
  SELECT f.*, CASE WHEN f.datetime_hour < m.latest - INTERVAL 7 DAY THEN 'train' ELSE 'test' END AS side
  FROM features f JOIN (SELECT month, max(datetime_hour) AS latest FROM features GROUP BY month) m USING (month))"""

BASELINE_CTES = """ordered AS (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY datetime_hour, zone_id) AS pos,
         count(*) OVER (PARTITION BY month) AS n
  FROM hourly),
split AS (
  SELECT *, CASE WHEN pos <= floor(0.75 * n) THEN 'train' ELSE 'test' END AS side,
         ((isodow(datetime_hour) - 1) * 24 + hour(datetime_hour))::INT AS hour_of_week
  FROM ordered),
seasonal AS (
  SELECT month, zone_id, hour_of_week, avg(pickups) AS seasonal_pred
  FROM split WHERE side = 'train' GROUP BY ALL),
zone_mean AS (
  SELECT month, zone_id, avg(pickups) AS zone_mean FROM split WHERE side = 'train' GROUP BY ALL),
scored AS (
  SELECT s.month, s.zone_id, s.datetime_hour, s.pickups, coalesce(se.seasonal_pred, zm.zone_mean) AS pred,
         (se.seasonal_pred IS NULL AND zm.zone_mean IS NOT NULL) AS is_fallback
  FROM split s
  LEFT JOIN seasonal se USING (month, zone_id, hour_of_week)
  LEFT JOIN zone_mean zm USING (month, zone_id)
  WHERE s.side = 'test')"""


def zone_errors(source: str, keys: str = "") -> str:
    """``by_zone`` over ``source`` (zone_id, pickups, pred and the ``keys``)."""
    k = f"{keys}, " if keys else ""
    return f"""by_zone_raw AS (
  SELECT {k}zone_id, count(*)::BIGINT AS n, avg(abs(pickups - pred)) AS mae,
         sqrt(avg((pickups - pred) * (pickups - pred))) AS rmse, avg(pickups) AS avg_pickups,
         quantile_cont(pickups, 0.95)::DOUBLE AS p95_pickups
  FROM {source} GROUP BY ALL),
by_zone AS (
  SELECT {k}b.zone_id, n, mae, rmse, avg_pickups, p95_pickups, z.borough, z.zone_name, z.service_zone,
         CASE WHEN avg_pickups = 0 THEN 'inf'::DOUBLE ELSE mae / avg_pickups END AS mae_perc_of_avg
  FROM by_zone_raw b LEFT JOIN zones z USING (zone_id))"""


def hour_errors(source: str, keys: str = "") -> str:
    k = f"{keys}, " if keys else ""
    return f"""by_hour AS (
  SELECT {k}(isodow(datetime_hour) - 1)::INT AS day_of_week, hour(datetime_hour)::INT AS hour,
         count(*)::BIGINT AS n, avg(abs(pickups - pred)) AS mae,
         sqrt(avg((pickups - pred) * (pickups - pred))) AS rmse
  FROM {source} WHERE datetime_hour IS NOT NULL GROUP BY ALL)"""


NORMALIZED_CTE = f"""norm AS (
  SELECT run_id, PULocationID::INT AS zone_id, {parse_text('datetime_hour')} AS datetime_hour,
         y_true::BIGINT AS pickups, y_pred::DOUBLE AS pred
  FROM external_forecasts
  WHERE PULocationID IS NOT NULL AND y_true IS NOT NULL AND y_pred IS NOT NULL AND y_pred::VARCHAR <> 'nan')"""

FEED_CTES = f"""first AS (
  SELECT record_id, received_at, tpep_pickup_datetime AS pickup_text, tpep_dropoff_datetime AS dropoff_text,
         PULocationID, trip_distance
  FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY received_at) AS delivery FROM trip_feed)
  WHERE delivery = 1),
parsed AS (
  SELECT *, {parse_text('pickup_text')} AS pickup_ts, {parse_text('dropoff_text')} AS dropoff_ts
  FROM first),
checked AS (
  SELECT *, (epoch_us(dropoff_ts) - epoch_us(pickup_ts))::DOUBLE / 1000000.0 / 60.0 AS duration_min,
    CASE
      WHEN (pickup_text IS NOT NULL AND pickup_ts IS NULL) OR (dropoff_text IS NOT NULL AND dropoff_ts IS NULL)
        THEN 'unparseable_time'
      WHEN pickup_text IS NULL OR dropoff_text IS NULL OR PULocationID IS NULL THEN 'missing_field'
      WHEN NOT ((epoch_us(dropoff_ts) - epoch_us(pickup_ts))::DOUBLE / 1000000.0 / 60.0 > 0
                AND (epoch_us(dropoff_ts) - epoch_us(pickup_ts))::DOUBLE / 1000000.0 / 60.0 < 240)
        THEN 'bad_duration'
      WHEN trip_distance IS NULL OR trip_distance::VARCHAR = 'nan' OR NOT trip_distance > 0 THEN 'bad_distance'
    END AS reason
  FROM parsed),
clean AS (
  SELECT record_id, received_at, pickup_ts AS tpep_pickup_datetime, dropoff_ts AS tpep_dropoff_datetime,
         PULocationID::INT AS zone_id, trip_distance, duration_min,
         date_trunc('hour', pickup_ts) AS datetime_hour
  FROM checked WHERE reason IS NULL)"""
