"""Expected results of the queries as plain SQL, written for DuckDB over the input tables.

Each constant states, in plain SQL over the views ``pings``, ``zones``,
``demand_grid``, ``signal_mean`` and ``signal_weighted``, what one query
returns. The SQL is deliberately naive (cross joins, global windows) since it
only runs on small test data; it shares no code with the Spark plans, and the
polygon test uses the classic intersection-abscissa form of the ray test.
"""

from __future__ import annotations

# Valid pings, with local time parts; every valid row, repeats included.
VALID_CTE = r"""
trimmed AS (
  SELECT *, regexp_replace(date_time, '^\s+|\s+$', '', 'g') AS s FROM pings
),
parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(s, '%Y-%m-%d %H:%M:%S') END AS event_time
  FROM trimmed
),
valid AS (
  SELECT ping_id, subscriber_id, event_time,
         CAST(event_time AS DATE) AS local_date,
         CAST(hour(event_time) AS INTEGER) AS hour,
         date_trunc('hour', event_time) AS hour_start,
         x, y, received_at
  FROM parsed
  WHERE subscriber_id IS NOT NULL AND event_time IS NOT NULL
)"""

def location_cte(source: str = "valid") -> str:
    """CTEs ``dwelled``, ``hour_sums`` and ``location`` over the valid-ping relation ``source``."""
    return f""",
dwelled AS (
  SELECT *,
    COALESCE(datediff('second', event_time,
      lead(event_time) OVER (PARTITION BY subscriber_id, hour_start ORDER BY event_time, ping_id)), 0) AS dwell
  FROM {source}
),
hour_sums AS (
  SELECT subscriber_id, hour_start, min(local_date) AS local_date, min(hour) AS hour,
    count(*) AS ping_count,
    count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS n_loc,
    sum(dwell) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS w,
    sum(dwell * x) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS swx,
    sum(dwell * y) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS swy,
    sum(x) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS sx,
    sum(y) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS sy
  FROM dwelled GROUP BY subscriber_id, hour_start
),
location AS (
  SELECT subscriber_id, local_date, hour, hour_start,
    CASE WHEN w > 0 THEN swx / w WHEN n_loc > 0 THEN sx / n_loc END AS x,
    CASE WHEN w > 0 THEN swy / w WHEN n_loc > 0 THEN sy / n_loc END AS y,
    CAST(ping_count AS BIGINT) AS ping_count,
    CAST(COALESCE(w, 0) AS BIGINT) AS total_dwell
  FROM hour_sums
)"""


# Location CTEs over all valid pings (the dwell CTE is its first part).
LOCATION_CTE = VALID_CTE + location_cte("valid")
DWELL_CTE = LOCATION_CTE

# Zone edges and boxes; a NULL geometry gives no row.
ZONE_EDGES_CTE = r"""
zone_edges AS (
  SELECT grid_id,
    flatten(list_transform(geometry, lambda r: list_transform(range(1, len(r)),
      lambda i: {'ax': r[i].x, 'ay': r[i].y, 'bx': r[i + 1].x, 'by': r[i + 1].y}))) AS edges,
    list_min(list_transform(flatten(geometry), lambda p: p.x)) AS xmin,
    list_max(list_transform(flatten(geometry), lambda p: p.x)) AS xmax,
    list_min(list_transform(flatten(geometry), lambda p: p.y)) AS ymin,
    list_max(list_transform(flatten(geometry), lambda p: p.y)) AS ymax
  FROM zones WHERE geometry IS NOT NULL
)"""


def contains_sql(px: str, py: str, edges: str = "z.edges") -> str:
    """SQL predicate: point inside an odd number of rings or on an edge."""
    on_edge = (
        f"len(list_filter({edges}, lambda e: (e.bx - e.ax) * ({py} - e.ay) = (e.by - e.ay) * ({px} - e.ax)"
        f" AND {px} BETWEEN least(e.ax, e.bx) AND greatest(e.ax, e.bx)"
        f" AND {py} BETWEEN least(e.ay, e.by) AND greatest(e.ay, e.by))) > 0"
    )
    crossing = (
        f"len(list_filter({edges}, lambda e: ((e.ay > {py}) <> (e.by > {py}))"
        f" AND {px} < e.ax + ({py} - e.ay) * (e.bx - e.ax) / (e.by - e.ay))) % 2 = 1"
    )
    return f"(({on_edge}) OR ({crossing}))"


BANDS_CTE = r"""
bands(hour_class, datetime_class, first_hour, last_hour) AS (
  VALUES ('Home_1', 'Time: 00.00 - 06.00', 0, 5),
         ('Commute_1', 'Time: 06.00 - 08.00', 6, 7),
         ('Working', 'Time: 08.00 - 18.00', 8, 17),
         ('Commute_2', 'Time: 18.00 - 21.00', 18, 20),
         ('Home_2', 'Time: 21.00 - 24.00', 21, 23)
)"""

MOBILITY_CTE = (
    LOCATION_CTE
    + ","
    + ZONE_EDGES_CTE
    + ","
    + BANDS_CTE
    + f""",
matches AS (
  SELECT l.*, z.grid_id FROM location l JOIN zone_edges z
    ON l.x BETWEEN z.xmin AND z.xmax AND l.y BETWEEN z.ymin AND z.ymax
  WHERE {contains_sql('l.x', 'l.y')}
),
mobility AS (
  SELECT m.grid_id, m.local_date, b.hour_class, b.datetime_class,
    CAST(m.local_date AS TIMESTAMP) + to_hours(b.first_hour - 7) AS start_date_time_utc,
    CAST(m.local_date AS TIMESTAMP) + to_hours(b.last_hour - 7) AS end_date_time_utc,
    CAST(count(*) AS BIGINT) AS device_hours,
    CAST(rank() OVER (PARTITION BY m.grid_id, m.local_date ORDER BY count(*)) AS INTEGER) AS relative_value
  FROM matches m JOIN bands b ON m.hour BETWEEN b.first_hour AND b.last_hour
  GROUP BY m.grid_id, m.local_date, b.hour_class, b.datetime_class, b.first_hour, b.last_hour
)"""
)

INDEX_CTE = (
    MOBILITY_CTE
    + r""",
joined AS (
  SELECT d.admin_1, d.admin_2, d.admin_3, d.admin_4, m.*, d.poi_norm, d.builtup_norm, d.road_norm,
         d.poi_category, d.area, d.perimeter, d.geometry
  FROM mobility m JOIN demand_grid d ON m.grid_id = d.grid_id
),
bounds AS (SELECT min(device_hours) AS lo, max(device_hours) AS hi FROM joined),
normed AS (
  SELECT j.*, CASE WHEN b.hi <> b.lo THEN CAST(j.device_hours - b.lo AS DOUBLE) / CAST(b.hi - b.lo AS DOUBLE) END
    AS norm_devices
  FROM joined j CROSS JOIN bounds b
),
scored AS (
  SELECT *, CAST(round(TRY_CAST(norm_devices * 0.5 + poi_norm * 0.45 + builtup_norm * 0.03 + road_norm * 0.02
    AS DECIMAL(18, 9)), 3) AS DOUBLE) AS attractiveness
  FROM normed
),
attractiveness_index AS (
  SELECT admin_1, admin_2, admin_3, admin_4, grid_id, local_date, hour_class, datetime_class,
    start_date_time_utc, end_date_time_utc, device_hours, relative_value, poi_category, norm_devices,
    attractiveness,
    CASE WHEN attractiveness < 0.25 THEN 'Low' WHEN attractiveness < 0.5 THEN 'Moderate'
         WHEN attractiveness < 0.75 THEN 'High' WHEN attractiveness IS NOT NULL THEN 'Very High' END
      AS attractiveness_class,
    area, perimeter, geometry
  FROM scored
)"""
)

COVERAGE_CTE = r"""
coverage AS (
  SELECT feature_id, grid_id, admin_1, admin_2, admin_3, admin_4, operator, source,
         weighted_dbm AS signal_dbm, weighted_category AS signal_category, weighted_label AS signal_label, geometry
  FROM signal_weighted
  UNION ALL
  SELECT feature_id, grid_id, admin_1, admin_2, admin_3, admin_4, 'OP_HOME' AS operator, source,
         mean_dbm, mean_category, mean_label, geometry
  FROM signal_mean
)"""

BLANK_CTE = (
    COVERAGE_CTE
    + r""",
blank AS (
  SELECT c.*, d.demand_cluster,
    CASE WHEN c.signal_category = 'P4'
          AND d.demand_cluster IN ('High-High', 'High-Low', 'Low-High', 'Low-Low', 'Insignificant')
         THEN 'Blank Spot in ' || d.demand_cluster END AS blank_spot_status
  FROM coverage c JOIN demand_grid d ON c.grid_id = d.grid_id
)"""
)

PING_QUARANTINE = (
    "WITH "
    + VALID_CTE
    + r"""
SELECT ping_id, subscriber_id, date_time, received_at,
  CASE WHEN subscriber_id IS NULL THEN 'null_id' WHEN date_time IS NULL THEN 'null_time' ELSE 'bad_time' END AS reason
FROM parsed WHERE subscriber_id IS NULL OR event_time IS NULL"""
)

PING_INGEST = (
    "WITH "
    + VALID_CTE
    + r"""
SELECT ping_id, min(subscriber_id) AS subscriber_id, min(event_time) AS event_time, min(local_date) AS local_date,
       min(hour) AS hour, min(x) AS x, min(y) AS y, min(received_at) AS received_at
FROM valid GROUP BY ping_id"""
)

SUBSCRIBER_LOCATION = "WITH " + LOCATION_CTE + "\nSELECT * FROM location"

SUBSCRIBER_MOBILITY = "WITH " + MOBILITY_CTE + "\nSELECT * FROM mobility"

ATTRACTIVENESS_INDEX = "WITH " + INDEX_CTE + "\nSELECT * FROM attractiveness_index"

SIGNAL_COVERAGE = "WITH " + COVERAGE_CTE + "\nSELECT * FROM coverage"

BLANK_SPOT_STATUS = "WITH " + BLANK_CTE + "\nSELECT * FROM blank"

DWELL_TIME = (
    "WITH " + DWELL_CTE + "\nSELECT ping_id, subscriber_id, event_time, hour_start, CAST(dwell AS BIGINT) AS dwell FROM dwelled"
)

MEAN_CENTER_DROP_ZERO = (
    "WITH "
    + LOCATION_CTE
    + r"""
SELECT subscriber_id, hour_start, swx / w AS x, swy / w AS y, CAST(w AS BIGINT) AS total_dwell
FROM hour_sums WHERE w > 0"""
)

PING_ZONE_JOIN = (
    "WITH "
    + VALID_CTE
    + ","
    + ZONE_EDGES_CTE
    + f"""
SELECT v.ping_id, v.subscriber_id, v.event_time, v.x, v.y, z.grid_id
FROM valid v JOIN zone_edges z ON v.x BETWEEN z.xmin AND z.xmax AND v.y BETWEEN z.ymin AND z.ymax
WHERE {contains_sql('v.x', 'v.y')}"""
)

LOCATIONS_OUTSIDE_ZONES = (
    "WITH "
    + LOCATION_CTE
    + ","
    + ZONE_EDGES_CTE
    + f"""
SELECT l.subscriber_id, l.hour_start, l.x, l.y FROM location l
WHERE l.x IS NOT NULL AND l.y IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM zone_edges z
  WHERE l.x BETWEEN z.xmin AND z.xmax AND l.y BETWEEN z.ymin AND z.ymax AND {contains_sql('l.x', 'l.y')})"""
)

STAGE_ROW_COUNTS = (
    "WITH "
    + INDEX_CTE
    + r"""
SELECT 'raw_pings' AS stage, CAST(count(*) AS BIGINT) AS row_count FROM pings
UNION ALL SELECT 'valid_pings', CAST(count(*) AS BIGINT) FROM valid
UNION ALL SELECT 'subscriber_hours', CAST(count(*) AS BIGINT) FROM location
UNION ALL SELECT 'zone_matches', CAST(count(*) AS BIGINT) FROM matches
UNION ALL SELECT 'mobility_rows', CAST(count(*) AS BIGINT) FROM mobility
UNION ALL SELECT 'index_rows', CAST(count(*) AS BIGINT) FROM attractiveness_index"""
)

BLANK_SPOT_ADMIN_SUMMARY = (
    "WITH "
    + BLANK_CTE
    + r"""
SELECT admin_2, operator, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(blank_spot_status) AS BIGINT) AS blank_rows,
  CAST(count(DISTINCT CASE WHEN blank_spot_status IS NOT NULL THEN grid_id END) AS BIGINT) AS blank_cells
FROM blank GROUP BY admin_2, operator"""
)

COVERAGE_CATEGORY_PIVOT = (
    "WITH "
    + COVERAGE_CTE
    + r"""
SELECT admin_2, operator,
  CAST(count(*) FILTER (WHERE signal_category = 'P1') AS BIGINT) AS p1,
  CAST(count(*) FILTER (WHERE signal_category = 'P2') AS BIGINT) AS p2,
  CAST(count(*) FILTER (WHERE signal_category = 'P3') AS BIGINT) AS p3,
  CAST(count(*) FILTER (WHERE signal_category = 'P4') AS BIGINT) AS p4,
  CAST(count(*) FILTER (WHERE signal_category IS NULL OR signal_category NOT IN ('P1', 'P2', 'P3', 'P4')) AS BIGINT) AS other
FROM coverage GROUP BY admin_2, operator"""
)

CLUSTER_CATEGORY_CROSSTAB = (
    "WITH "
    + BLANK_CTE
    + r"""
SELECT operator, demand_cluster, signal_category, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(DISTINCT grid_id) AS BIGINT) AS cells
FROM blank GROUP BY operator, demand_cluster, signal_category"""
)

OPERATOR_SIGNAL_GAP = r"""
WITH m AS (
  SELECT * FROM signal_weighted WHERE grid_id IS NOT NULL AND weighted_dbm IS NOT NULL AND NOT isnan(weighted_dbm)
),
home AS (SELECT grid_id, max(weighted_dbm) AS home_dbm FROM m WHERE operator = 'OP_HOME' GROUP BY grid_id),
other AS (
  SELECT grid_id, operator, weighted_dbm,
    row_number() OVER (PARTITION BY grid_id ORDER BY weighted_dbm DESC, operator) AS rn
  FROM m WHERE operator <> 'OP_HOME'
)
SELECT h.grid_id, h.home_dbm, o.operator AS best_other_operator, o.weighted_dbm AS best_other_dbm,
  h.home_dbm - o.weighted_dbm AS gap
FROM home h JOIN other o ON h.grid_id = o.grid_id AND o.rn = 1"""

BEST_OPERATOR_PER_CELL = r"""
WITH m AS (
  SELECT * FROM signal_weighted WHERE grid_id IS NOT NULL AND weighted_dbm IS NOT NULL AND NOT isnan(weighted_dbm)
),
ranked AS (
  SELECT grid_id, operator, weighted_dbm,
    row_number() OVER (PARTITION BY grid_id ORDER BY weighted_dbm DESC, operator) AS rn,
    count(DISTINCT operator) OVER (PARTITION BY grid_id) AS ops
  FROM m
)
SELECT grid_id, operator, weighted_dbm AS best_dbm, CAST(ops AS BIGINT) AS operators_measured FROM ranked WHERE rn = 1"""

CELLS_MISSING_SIGNAL = r"""
SELECT grid_id, CAST(count(*) AS BIGINT) AS demand_rows FROM demand_grid d
WHERE grid_id NOT IN (SELECT grid_id FROM signal_mean WHERE grid_id IS NOT NULL)
  AND grid_id NOT IN (SELECT grid_id FROM signal_weighted WHERE grid_id IS NOT NULL)
GROUP BY grid_id"""

ZONES_MISSING_DEMAND = r"""
SELECT grid_id, geometry IS NOT NULL AS has_geometry FROM zones
WHERE grid_id NOT IN (SELECT grid_id FROM demand_grid)"""

COVERAGE_LATEST = r"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY grid_id, operator, source ORDER BY feature_id DESC) AS rn,
    count(*) OVER (PARTITION BY grid_id, operator, source) AS n
  FROM signal_weighted WHERE grid_id IS NOT NULL
)
SELECT grid_id, operator, source, feature_id, weighted_dbm, weighted_category, weighted_label,
  CAST(n - 1 AS BIGINT) AS superseded
FROM r WHERE rn = 1"""

ADMIN_NAME_MISMATCH = (
    "WITH "
    + COVERAGE_CTE
    + r"""
SELECT c.feature_id, c.grid_id, c.operator, c.source, c.admin_1, c.admin_2, c.admin_3, c.admin_4
FROM coverage c
WHERE c.grid_id IN (SELECT grid_id FROM demand_grid)
  AND NOT EXISTS (
    SELECT 1 FROM demand_grid d WHERE d.grid_id = c.grid_id
      AND d.admin_1 IS NOT DISTINCT FROM c.admin_1 AND d.admin_2 IS NOT DISTINCT FROM c.admin_2
      AND d.admin_3 IS NOT DISTINCT FROM c.admin_3 AND d.admin_4 IS NOT DISTINCT FROM c.admin_4)"""
)

MODEL_MEASUREMENT_AGREEMENT = r"""
WITH m AS (
  SELECT grid_id, mean_category, row_number() OVER (PARTITION BY grid_id ORDER BY feature_id DESC) AS rn
  FROM signal_mean
),
w AS (
  SELECT grid_id, weighted_category, row_number() OVER (PARTITION BY grid_id ORDER BY feature_id DESC) AS rn
  FROM signal_weighted WHERE operator = 'OP_HOME' AND grid_id IS NOT NULL
)
SELECT m.grid_id, m.mean_category AS model_category, w.weighted_category AS measured_category,
  COALESCE(m.mean_category = w.weighted_category, false) AS agree
FROM m JOIN w ON m.grid_id = w.grid_id AND m.rn = 1 AND w.rn = 1"""

DEMAND_GRID_VALIDATION = r"""
WITH issues AS (
  SELECT grid_id, 'null_factor' AS issue FROM demand_grid
    WHERE poi_norm IS NULL OR builtup_norm IS NULL OR road_norm IS NULL
  UNION ALL SELECT grid_id, 'factor_out_of_range' FROM demand_grid
    WHERE isnan(poi_norm) OR poi_norm < 0 OR poi_norm > 1 OR isnan(builtup_norm) OR builtup_norm < 0
       OR builtup_norm > 1 OR isnan(road_norm) OR road_norm < 0 OR road_norm > 1
  UNION ALL SELECT grid_id, 'null_cluster' FROM demand_grid WHERE demand_cluster IS NULL
  UNION ALL SELECT grid_id, 'unknown_cluster' FROM demand_grid
    WHERE demand_cluster NOT IN ('High-High', 'High-Low', 'Low-High', 'Low-Low', 'Insignificant')
  UNION ALL SELECT grid_id, 'null_admin' FROM demand_grid
    WHERE admin_1 IS NULL OR admin_2 IS NULL OR admin_3 IS NULL OR admin_4 IS NULL
  UNION ALL SELECT d.grid_id, 'duplicate_grid_id' FROM demand_grid d
    WHERE (SELECT count(*) FROM demand_grid e WHERE e.grid_id = d.grid_id) > 1
)
SELECT grid_id, issue, CAST(count(*) AS BIGINT) AS rows FROM issues GROUP BY grid_id, issue"""

PING_QUALITY_DAILY = (
    "WITH "
    + VALID_CTE
    + r""",
classified AS (
  SELECT *, CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS arrival_date,
    CASE WHEN subscriber_id IS NULL THEN 'null_id' WHEN date_time IS NULL THEN 'null_time'
         WHEN event_time IS NULL THEN 'bad_time' END AS reason
  FROM parsed
)
SELECT arrival_date, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS valid,
  CAST(count(*) FILTER (WHERE reason = 'null_id') AS BIGINT) AS null_id,
  CAST(count(*) FILTER (WHERE reason = 'null_time') AS BIGINT) AS null_time,
  CAST(count(*) FILTER (WHERE reason = 'bad_time') AS BIGINT) AS bad_time,
  CAST(count(*) FILTER (WHERE x IS NULL OR y IS NULL) AS BIGINT) AS null_position,
  CAST(count(*) - count(DISTINCT ping_id) AS BIGINT) AS repeats
FROM classified GROUP BY arrival_date"""
)

DUPLICATE_PINGS = r"""
SELECT ping_id, CAST(count(*) AS BIGINT) AS copies, count(DISTINCT (subscriber_id, date_time, x, y, received_at)) = 1 AS identical
FROM pings GROUP BY ping_id HAVING count(*) > 1"""

HOURLY_PING_VOLUME = (
    "WITH "
    + VALID_CTE
    + r"""
SELECT hour_start, CAST(count(*) AS BIGINT) AS ping_rows, CAST(count(DISTINCT ping_id) AS BIGINT) AS distinct_pings,
  CAST(count(DISTINCT subscriber_id) AS BIGINT) AS subscribers,
  CAST(count(*) FILTER (WHERE epoch(received_at) > epoch(hour_start) - 7 * 3600 + 3600 + 3600) AS BIGINT) AS late_rows
FROM valid GROUP BY hour_start"""
)

LATE_PING_REPORT = (
    "WITH "
    + VALID_CTE
    + r""",
lat AS (SELECT local_date, epoch(received_at) - (epoch(event_time) - 7 * 3600) AS lateness FROM valid)
SELECT local_date, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE lateness > 3600) AS BIGINT) AS late_rows,
  max(lateness) AS max_lateness, CAST(count(*) FILTER (WHERE lateness < 0) AS BIGINT) AS early_rows
FROM lat GROUP BY local_date"""
)

SUBSCRIBER_ACTIVITY_SUMMARY = (
    "WITH "
    + VALID_CTE
    + r"""
SELECT subscriber_id, CAST(count(*) AS BIGINT) AS ping_rows, CAST(count(DISTINCT ping_id) AS BIGINT) AS distinct_pings,
  CAST(count(DISTINCT hour_start) AS BIGINT) AS active_hours, CAST(count(DISTINCT local_date) AS BIGINT) AS active_dates,
  min(event_time) AS first_seen, max(event_time) AS last_seen,
  CAST(count(*) FILTER (WHERE x IS NULL OR y IS NULL) AS BIGINT) AS unlocated_rows
FROM valid GROUP BY subscriber_id"""
)

HEAVY_SUBSCRIBERS = (
    "WITH "
    + VALID_CTE
    + r""",
per AS (SELECT subscriber_id, count(*) AS n FROM valid GROUP BY subscriber_id),
ranked AS (
  SELECT subscriber_id, n, n / (SELECT sum(n) FROM per) AS share, rank() OVER (ORDER BY n DESC) AS rnk FROM per
)
SELECT subscriber_id, CAST(n AS BIGINT) AS ping_rows, CAST(share AS DOUBLE) AS share, CAST(rnk AS INTEGER) AS rank
FROM ranked WHERE rnk <= 20"""
)

BAND_RATE_PER_HOUR = (
    "WITH "
    + MOBILITY_CTE
    + r"""
SELECT m.grid_id, m.local_date, m.hour_class, m.device_hours, CAST(b.last_hour - b.first_hour + 1 AS INTEGER) AS band_hours,
  m.device_hours / (b.last_hour - b.first_hour + 1) AS rate
FROM mobility m JOIN bands b USING (hour_class)"""
)

CELL_BAND_PIVOT = (
    "WITH "
    + MOBILITY_CTE
    + r""",
p AS (
  SELECT grid_id, local_date,
    COALESCE(sum(device_hours) FILTER (WHERE hour_class = 'Home_1'), 0) AS home_1,
    COALESCE(sum(device_hours) FILTER (WHERE hour_class = 'Commute_1'), 0) AS commute_1,
    COALESCE(sum(device_hours) FILTER (WHERE hour_class = 'Working'), 0) AS working,
    COALESCE(sum(device_hours) FILTER (WHERE hour_class = 'Commute_2'), 0) AS commute_2,
    COALESCE(sum(device_hours) FILTER (WHERE hour_class = 'Home_2'), 0) AS home_2
  FROM mobility GROUP BY grid_id, local_date
)
SELECT grid_id, local_date, CAST(home_1 AS BIGINT) AS home_1, CAST(commute_1 AS BIGINT) AS commute_1,
  CAST(working AS BIGINT) AS working, CAST(commute_2 AS BIGINT) AS commute_2, CAST(home_2 AS BIGINT) AS home_2,
  CAST(home_1 + commute_1 + working + commute_2 + home_2 AS BIGINT) AS total
FROM p"""
)

BUSIEST_BAND_PER_CELL = (
    "WITH "
    + MOBILITY_CTE
    + r"""
SELECT grid_id, local_date, hour_class, device_hours FROM mobility m
WHERE device_hours = (SELECT max(device_hours) FROM mobility n WHERE n.grid_id = m.grid_id AND n.local_date = m.local_date)"""
)

BAND_SHARE_PER_CELL = (
    "WITH "
    + MOBILITY_CTE
    + r""",
s AS (SELECT grid_id, hour_class, sum(device_hours) AS dh FROM mobility GROUP BY grid_id, hour_class)
SELECT grid_id, hour_class, CAST(dh AS BIGINT) AS device_hours, dh / sum(dh) OVER (PARTITION BY grid_id) AS share FROM s"""
)

PRESENCE_DAY_CHANGE = (
    "WITH "
    + MOBILITY_CTE
    + r""",
l AS (
  SELECT grid_id, local_date, hour_class, device_hours,
    lag(local_date) OVER (PARTITION BY grid_id, hour_class ORDER BY local_date) AS previous_date,
    lag(device_hours) OVER (PARTITION BY grid_id, hour_class ORDER BY local_date) AS previous_device_hours
  FROM mobility
)
SELECT *, device_hours - previous_device_hours AS change FROM l"""
)

WEEKDAY_WEEKEND_PRESENCE = (
    "WITH "
    + MOBILITY_CTE
    + r""",
t AS (SELECT *, CASE WHEN dayofweek(local_date) IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS day_type FROM mobility)
SELECT grid_id, day_type, CAST(sum(device_hours) AS BIGINT) AS device_hours,
  CAST(count(DISTINCT local_date) AS BIGINT) AS dates, sum(device_hours) / count(DISTINCT local_date) AS per_date
FROM t GROUP BY grid_id, day_type"""
)

ZONE_HOUR_OF_DAY_PROFILE = (
    "WITH "
    + MOBILITY_CTE
    + r"""
SELECT grid_id, hour, CAST(count(*) AS BIGINT) AS device_hours, CAST(count(DISTINCT local_date) AS BIGINT) AS active_dates
FROM matches GROUP BY grid_id, hour"""
)

SUBSCRIBER_ZONE_VISITS = (
    "WITH "
    + MOBILITY_CTE
    + r"""
SELECT subscriber_id, grid_id, CAST(count(*) AS BIGINT) AS hours, min(hour_start) AS first_hour, max(hour_start) AS last_hour
FROM matches GROUP BY subscriber_id, grid_id"""
)

ATTRACTIVENESS_BY_POI_CATEGORY = (
    "WITH "
    + INDEX_CTE
    + r"""
SELECT poi_category, hour_class, CAST(count(*) AS BIGINT) AS index_rows, avg(attractiveness) AS mean_score,
  CAST(sum(device_hours) AS BIGINT) AS device_hours
FROM attractiveness_index GROUP BY poi_category, hour_class"""
)

ATTRACTIVENESS_CLASS_COUNTS = (
    "WITH "
    + INDEX_CTE
    + r"""
SELECT admin_2, hour_class,
  CAST(count(*) FILTER (WHERE attractiveness_class = 'Low') AS BIGINT) AS low,
  CAST(count(*) FILTER (WHERE attractiveness_class = 'Moderate') AS BIGINT) AS moderate,
  CAST(count(*) FILTER (WHERE attractiveness_class = 'High') AS BIGINT) AS high,
  CAST(count(*) FILTER (WHERE attractiveness_class = 'Very High') AS BIGINT) AS very_high,
  CAST(count(*) FILTER (WHERE attractiveness_class IS NULL) AS BIGINT) AS unscored
FROM attractiveness_index GROUP BY admin_2, hour_class"""
)

ADMIN_ATTRACTIVENESS_ROLLUP = (
    "WITH "
    + INDEX_CTE
    + r"""
SELECT CAST(3 - (grouping(admin_1) + grouping(admin_2) + grouping(admin_3)) AS INTEGER) AS level,
  admin_1, admin_2, admin_3, CAST(count(*) AS BIGINT) AS index_rows, avg(attractiveness) AS mean_score,
  max(attractiveness) AS max_score,
  CAST(count(*) FILTER (WHERE attractiveness_class = 'Very High') AS BIGINT) AS very_high_rows
FROM attractiveness_index GROUP BY ROLLUP (admin_1, admin_2, admin_3)"""
)

TOP_ATTRACTIVE_CELLS = (
    "WITH "
    + INDEX_CTE
    + r""",
r AS (
  SELECT admin_1, hour_class, grid_id, local_date, admin_4, attractiveness,
    CAST(rank() OVER (PARTITION BY admin_1, hour_class ORDER BY attractiveness DESC) AS INTEGER) AS rank
  FROM attractiveness_index WHERE attractiveness IS NOT NULL
)
SELECT * FROM r WHERE rank <= 10"""
)

ZONE_HOURLY_DISTINCT_SUBSCRIBERS = (
    "WITH "
    + VALID_CTE
    + ","
    + ZONE_EDGES_CTE
    + f""",
m AS (
  SELECT v.subscriber_id, v.hour_start, z.grid_id
  FROM valid v JOIN zone_edges z ON v.x BETWEEN z.xmin AND z.xmax AND v.y BETWEEN z.ymin AND z.ymax
  WHERE {contains_sql('v.x', 'v.y')}
)
SELECT grid_id, hour_start, CAST(count(DISTINCT subscriber_id) AS BIGINT) AS subscribers,
  CAST(count(*) AS BIGINT) AS ping_rows
FROM m GROUP BY grid_id, hour_start"""
)

ZONE_BAND_DWELL_SECONDS = (
    "WITH "
    + DWELL_CTE
    + ","
    + ZONE_EDGES_CTE
    + ","
    + BANDS_CTE
    + f""",
m AS (
  SELECT d.subscriber_id, d.local_date, d.hour, d.dwell, z.grid_id
  FROM dwelled d JOIN zone_edges z ON d.x BETWEEN z.xmin AND z.xmax AND d.y BETWEEN z.ymin AND z.ymax
  WHERE {contains_sql('d.x', 'd.y')}
)
SELECT m.grid_id, m.local_date, b.hour_class, CAST(sum(m.dwell) AS BIGINT) AS dwell_seconds,
  CAST(count(DISTINCT m.subscriber_id) AS BIGINT) AS subscribers
FROM m JOIN bands b ON m.hour BETWEEN b.first_hour AND b.last_hour
GROUP BY m.grid_id, m.local_date, b.hour_class"""
)

SUBSCRIBER_DAILY_PATH_LENGTH = (
    "WITH "
    + LOCATION_CTE
    + r""",
s AS (
  SELECT subscriber_id, local_date,
    sqrt(pow(x - lag(x) OVER w, 2) + pow(y - lag(y) OVER w, 2)) AS step
  FROM location WHERE x IS NOT NULL AND y IS NOT NULL
  WINDOW w AS (PARTITION BY subscriber_id, local_date ORDER BY hour_start)
)
SELECT subscriber_id, local_date, CAST(count(*) AS BIGINT) AS n_points, COALESCE(sum(step), 0.0) AS path_length
FROM s GROUP BY subscriber_id, local_date"""
)

SUBSCRIBER_SESSIONS = (
    "WITH "
    + VALID_CTE
    + r""",
g AS (
  SELECT *, CASE WHEN datediff('second', lag(event_time) OVER w, event_time) <= 1800 THEN 0 ELSE 1 END AS brk
  FROM valid WINDOW w AS (PARTITION BY subscriber_id ORDER BY event_time)
),
s AS (SELECT *, sum(brk) OVER (PARTITION BY subscriber_id ORDER BY event_time RANGE UNBOUNDED PRECEDING) AS sid FROM g)
SELECT subscriber_id, min(event_time) AS session_start, max(event_time) AS session_end,
  CAST(count(*) AS BIGINT) AS ping_rows, CAST(count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS BIGINT) AS located_rows
FROM s GROUP BY subscriber_id, sid"""
)

# Query name -> SQL of its expected result.
BY_QUERY = {
    "ping_quarantine": PING_QUARANTINE,
    "ping_ingest": PING_INGEST,
    "subscriber_location": SUBSCRIBER_LOCATION,
    "subscriber_mobility": SUBSCRIBER_MOBILITY,
    "attractiveness_index": ATTRACTIVENESS_INDEX,
    "mobility_attractiveness_job": ATTRACTIVENESS_INDEX,
    "locations_outside_zones": LOCATIONS_OUTSIDE_ZONES,
    "stage_row_counts": STAGE_ROW_COUNTS,
    "blank_spot_admin_summary": BLANK_SPOT_ADMIN_SUMMARY,
    "coverage_category_pivot": COVERAGE_CATEGORY_PIVOT,
    "cluster_category_crosstab": CLUSTER_CATEGORY_CROSSTAB,
    "operator_signal_gap": OPERATOR_SIGNAL_GAP,
    "best_operator_per_cell": BEST_OPERATOR_PER_CELL,
    "cells_missing_signal": CELLS_MISSING_SIGNAL,
    "zones_missing_demand": ZONES_MISSING_DEMAND,
    "coverage_latest": COVERAGE_LATEST,
    "admin_name_mismatch": ADMIN_NAME_MISMATCH,
    "model_measurement_agreement": MODEL_MEASUREMENT_AGREEMENT,
    "ping_quality_daily": PING_QUALITY_DAILY,
    "duplicate_pings": DUPLICATE_PINGS,
    "hourly_ping_volume": HOURLY_PING_VOLUME,
    "late_ping_report": LATE_PING_REPORT,
    "subscriber_activity_summary": SUBSCRIBER_ACTIVITY_SUMMARY,
    "heavy_subscribers": HEAVY_SUBSCRIBERS,
    "band_rate_per_hour": BAND_RATE_PER_HOUR,
    "cell_band_pivot": CELL_BAND_PIVOT,
    "busiest_band_per_cell": BUSIEST_BAND_PER_CELL,
    "band_share_per_cell": BAND_SHARE_PER_CELL,
    "presence_day_change": PRESENCE_DAY_CHANGE,
    "weekday_weekend_presence": WEEKDAY_WEEKEND_PRESENCE,
    "zone_hour_of_day_profile": ZONE_HOUR_OF_DAY_PROFILE,
    "subscriber_zone_visits": SUBSCRIBER_ZONE_VISITS,
    "attractiveness_by_poi_category": ATTRACTIVENESS_BY_POI_CATEGORY,
    "attractiveness_class_counts": ATTRACTIVENESS_CLASS_COUNTS,
    "admin_attractiveness_rollup": ADMIN_ATTRACTIVENESS_ROLLUP,
    "top_attractive_cells": TOP_ATTRACTIVE_CELLS,
    "subscriber_daily_path_length": SUBSCRIBER_DAILY_PATH_LENGTH,
}


# ---------------------------------------------------------------- more queries

FLAGGED_CTE = (
    BLANK_CTE
    + r""",
flagged AS (
  SELECT grid_id, count(*) AS flag_rows FROM blank
  WHERE operator = 'OP_HOME' AND blank_spot_status IS NOT NULL GROUP BY grid_id
)"""
)

BLANK_SPOT_EXPOSURE = (
    "WITH "
    + MOBILITY_CTE
    + ","
    + FLAGGED_CTE
    + r"""
SELECT f.grid_id, CAST(COALESCE((SELECT sum(device_hours) FROM mobility m WHERE m.grid_id = f.grid_id), 0) AS BIGINT)
    AS device_hours, CAST(f.flag_rows AS BIGINT) AS flag_rows
FROM flagged f"""
)

BLANK_SPOT_PRIORITY = (
    "WITH "
    + INDEX_CTE
    + ","
    + FLAGGED_CTE
    + r""",
scores AS (SELECT grid_id, avg(attractiveness) AS mean_score FROM attractiveness_index GROUP BY grid_id),
cells AS (
  SELECT DISTINCT d.admin_1, f.grid_id, s.mean_score
  FROM flagged f JOIN scores s ON f.grid_id = s.grid_id JOIN demand_grid d ON d.grid_id = f.grid_id
  WHERE s.mean_score IS NOT NULL
),
ranked AS (
  SELECT admin_1, grid_id, mean_score,
    CAST(rank() OVER (PARTITION BY admin_1 ORDER BY mean_score DESC) AS INTEGER) AS rank FROM cells
)
SELECT * FROM ranked WHERE rank <= 20"""
)


def _favourite_zone_sql(hours: str, zone: str, count: str, total: str) -> str:
    return (
        "WITH "
        + MOBILITY_CTE
        + f""",
sel AS (SELECT * FROM location WHERE x IS NOT NULL AND y IS NOT NULL AND hour IN ({hours})),
per_zone AS (
  SELECT m.subscriber_id, m.grid_id, count(*) AS n FROM matches m WHERE m.hour IN ({hours})
  GROUP BY m.subscriber_id, m.grid_id
),
best AS (
  SELECT subscriber_id, grid_id, n, row_number() OVER (PARTITION BY subscriber_id ORDER BY n DESC, grid_id) AS rn
  FROM per_zone
)
SELECT b.subscriber_id, b.grid_id AS {zone}, CAST(b.n AS BIGINT) AS {count},
  CAST((SELECT count(*) FROM sel s WHERE s.subscriber_id = b.subscriber_id) AS BIGINT) AS {total}
FROM best b WHERE rn = 1"""
    )


SUBSCRIBER_HOME_ZONE = _favourite_zone_sql("0, 1, 2, 3, 4, 5, 21, 22, 23", "home_grid_id", "home_hours", "night_hours")
SUBSCRIBER_WORK_ZONE = _favourite_zone_sql("8, 9, 10, 11, 12, 13, 14, 15, 16, 17", "work_grid_id", "work_hours", "day_hours")

HOME_WORK_FLOWS = (
    "WITH home AS ("
    + SUBSCRIBER_HOME_ZONE.replace("WITH ", "WITH ", 1)
    + "), work AS ("
    + SUBSCRIBER_WORK_ZONE
    + r""")
SELECT h.home_grid_id, w.work_grid_id, CAST(count(*) AS BIGINT) AS subscribers
FROM home h JOIN work w ON h.subscriber_id = w.subscriber_id
GROUP BY h.home_grid_id, w.work_grid_id"""
)

SUBSCRIBER_DAILY_GYRATION = (
    "WITH "
    + LOCATION_CTE
    + r""",
l AS (SELECT * FROM location WHERE x IS NOT NULL AND y IS NOT NULL),
c AS (SELECT subscriber_id, local_date, count(*) AS n, avg(x) AS cx, avg(y) AS cy FROM l GROUP BY subscriber_id, local_date)
SELECT c.subscriber_id, c.local_date, CAST(c.n AS BIGINT) AS n_hours, c.cx, c.cy,
  sqrt(avg((l.x - c.cx) * (l.x - c.cx) + (l.y - c.cy) * (l.y - c.cy))) AS radius
FROM c JOIN l ON c.subscriber_id = l.subscriber_id AND c.local_date = l.local_date
GROUP BY c.subscriber_id, c.local_date, c.n, c.cx, c.cy"""
)

ZONE_TRANSITIONS = (
    "WITH "
    + MOBILITY_CTE
    + r""",
z AS (SELECT subscriber_id, hour_start, min(grid_id) AS grid_id FROM matches GROUP BY subscriber_id, hour_start)
SELECT a.grid_id AS from_grid_id, b.grid_id AS to_grid_id, CAST(count(*) AS BIGINT) AS moves,
  CAST(count(DISTINCT a.subscriber_id) AS BIGINT) AS subscribers
FROM z a JOIN z b ON a.subscriber_id = b.subscriber_id AND b.hour_start = a.hour_start + INTERVAL 1 HOUR
WHERE a.grid_id <> b.grid_id
GROUP BY a.grid_id, b.grid_id"""
)

ZONE_ROLLING_PRESENCE = (
    "WITH "
    + VALID_CTE
    + ","
    + ZONE_EDGES_CTE
    + f""",
m AS (
  SELECT v.subscriber_id, v.hour_start, z.grid_id
  FROM valid v JOIN zone_edges z ON v.x BETWEEN z.xmin AND z.xmax AND v.y BETWEEN z.ymin AND z.ymax
  WHERE {contains_sql('v.x', 'v.y')}
),
w AS (SELECT m.*, m.hour_start - to_hours(k) AS window_start FROM m CROSS JOIN range(0, 3) t(k))
SELECT grid_id, window_start, CAST(count(DISTINCT subscriber_id) AS BIGINT) AS subscribers,
  CAST(count(*) AS BIGINT) AS ping_rows
FROM w GROUP BY grid_id, window_start"""
)

SUBSCRIBER_HOUR_KEY = (
    "WITH "
    + VALID_CTE
    + r""",
h AS (SELECT DISTINCT subscriber_id, hour_start FROM valid)
SELECT subscriber_id, hour_start, subscriber_id || '_' || strftime(hour_start, '%Y-%m-%d %H:%M:%S') AS location_key,
  subscriber_id AS key_subscriber, hour_start AS key_hour
FROM h"""
)

SUBSCRIBER_HOUR_DISPERSION = (
    "WITH "
    + LOCATION_CTE
    + r"""
SELECT l.subscriber_id, l.hour_start, l.x, l.y,
  CASE WHEN h.n_loc = 0 THEN NULL
       WHEN h.w > 0 THEN sqrt(sum(d.dwell * ((d.x - l.x) * (d.x - l.x) + (d.y - l.y) * (d.y - l.y))) / h.w)
       ELSE sqrt(sum((d.x - l.x) * (d.x - l.x) + (d.y - l.y) * (d.y - l.y)) / h.n_loc) END AS standard_distance
FROM location l
JOIN hour_sums h ON h.subscriber_id = l.subscriber_id AND h.hour_start = l.hour_start
LEFT JOIN dwelled d ON d.subscriber_id = l.subscriber_id AND d.hour_start = l.hour_start
  AND d.x IS NOT NULL AND d.y IS NOT NULL
GROUP BY l.subscriber_id, l.hour_start, l.x, l.y, h.n_loc, h.w"""
)

NEAREST_ZONE_FOR_OUTSIDE = (
    "WITH "
    + LOCATION_CTE
    + ","
    + ZONE_EDGES_CTE
    + f""",
outside AS (
  SELECT l.subscriber_id, l.hour_start, l.x, l.y FROM location l
  WHERE l.x IS NOT NULL AND l.y IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM zone_edges z
    WHERE l.x BETWEEN z.xmin AND z.xmax AND l.y BETWEEN z.ymin AND z.ymax AND {contains_sql('l.x', 'l.y')})
),
dist AS (
  SELECT o.subscriber_id, o.hour_start, z.grid_id,
    list_min(list_transform(z.edges, lambda e: sqrt(
      pow(o.x - (e.ax + greatest(0.0, least(1.0, CASE WHEN (e.bx - e.ax) * (e.bx - e.ax) + (e.by - e.ay) * (e.by - e.ay) > 0
        THEN ((o.x - e.ax) * (e.bx - e.ax) + (o.y - e.ay) * (e.by - e.ay))
             / ((e.bx - e.ax) * (e.bx - e.ax) + (e.by - e.ay) * (e.by - e.ay)) ELSE 0.0 END)) * (e.bx - e.ax)), 2)
    + pow(o.y - (e.ay + greatest(0.0, least(1.0, CASE WHEN (e.bx - e.ax) * (e.bx - e.ax) + (e.by - e.ay) * (e.by - e.ay) > 0
        THEN ((o.x - e.ax) * (e.bx - e.ax) + (o.y - e.ay) * (e.by - e.ay))
             / ((e.bx - e.ax) * (e.bx - e.ax) + (e.by - e.ay) * (e.by - e.ay)) ELSE 0.0 END)) * (e.by - e.ay)), 2)))) AS d
  FROM outside o CROSS JOIN zone_edges z
),
best AS (
  SELECT subscriber_id, hour_start, grid_id, d,
    row_number() OVER (PARTITION BY subscriber_id, hour_start ORDER BY d, grid_id) AS rn
  FROM dist WHERE d <= 2000
)
SELECT o.subscriber_id, o.hour_start, b.grid_id, b.d AS distance
FROM outside o LEFT JOIN best b ON o.subscriber_id = b.subscriber_id AND o.hour_start = b.hour_start AND b.rn = 1"""
)

COVERAGE_GAP_FILL = r"""
WITH boxes AS (
  SELECT *, list_min(list_transform(flatten(geometry), lambda p: p.x)) AS xmin,
    list_max(list_transform(flatten(geometry), lambda p: p.x)) AS xmax,
    list_min(list_transform(flatten(geometry), lambda p: p.y)) AS ymin,
    list_max(list_transform(flatten(geometry), lambda p: p.y)) AS ymax
  FROM signal_mean
),
measured AS (
  SELECT grid_id, mean_dbm, (xmin + xmax) / 2 AS mx, (ymin + ymax) / 2 AS my FROM boxes
  WHERE mean_dbm IS NOT NULL AND NOT isnan(mean_dbm) AND geometry IS NOT NULL
),
targets AS (
  SELECT grid_id,
    (min(list_min(list_transform(flatten(geometry), lambda p: p.x))) + max(list_max(list_transform(flatten(geometry), lambda p: p.x)))) / 2 AS tx,
    (min(list_min(list_transform(flatten(geometry), lambda p: p.y))) + max(list_max(list_transform(flatten(geometry), lambda p: p.y)))) / 2 AS ty
  FROM demand_grid WHERE grid_id NOT IN (SELECT grid_id FROM measured) GROUP BY grid_id
),
pairs AS (
  SELECT t.grid_id, m.mean_dbm, (m.mx - t.tx) * (m.mx - t.tx) + (m.my - t.ty) * (m.my - t.ty) AS d2
  FROM targets t JOIN measured m ON (m.mx - t.tx) * (m.mx - t.tx) + (m.my - t.ty) * (m.my - t.ty) <= 1500.0 * 1500.0
)
SELECT t.grid_id, CAST(count(p.grid_id) AS BIGINT) AS neighbours,
  sum(p.mean_dbm / p.d2) / sum(1.0 / p.d2) AS estimate
FROM targets t LEFT JOIN pairs p ON t.grid_id = p.grid_id
GROUP BY t.grid_id"""

SUBSCRIBER_LOCATION_DAILY_RERUN = (
    "WITH "
    + LOCATION_CTE
    + "\nSELECT * FROM location WHERE local_date = (SELECT max(local_date) FROM valid)"
)

ON_TIME_CTE = r""",
on_time AS (
  SELECT * FROM valid
  WHERE epoch(received_at) <= epoch(hour_start) - 7 * 3600 + 3600 + 2 * 3600
)"""

SUBSCRIBER_LOCATION_STREAM = "WITH " + VALID_CTE + ON_TIME_CTE + location_cte("on_time") + "\nSELECT * FROM location"

LATE_PING_STREAM_AUDIT = (
    "WITH "
    + VALID_CTE
    + r"""
SELECT hour_start, CAST(count(*) AS BIGINT) AS late_rows,
  max(epoch(received_at) - (epoch(hour_start) - 7 * 3600 + 3600)) AS max_delay
FROM valid WHERE epoch(received_at) > epoch(hour_start) - 7 * 3600 + 3600 + 2 * 3600
GROUP BY hour_start"""
)

ZONE_PRESENCE_STREAM = ZONE_HOURLY_DISTINCT_SUBSCRIBERS.replace(
    "FROM valid v JOIN zone_edges z",
    "FROM valid v JOIN zone_edges z",
).replace(
    "WHERE subscriber_id IS NOT NULL AND event_time IS NOT NULL\n)",
    "WHERE subscriber_id IS NOT NULL AND event_time IS NOT NULL\n"
    "  AND epoch(received_at) <= epoch(date_trunc('hour', event_time)) - 7 * 3600 + 3600 + 2 * 3600\n)",
)

ATTRACTIVENESS_WEEKLY = (
    "WITH "
    + INDEX_CTE
    + r""",
w AS (
  SELECT grid_id, hour_class, CAST(count(DISTINCT local_date) AS BIGINT) AS dates,
    CAST(sum(device_hours) AS BIGINT) AS device_hours, avg(attractiveness) AS mean_score, max(attractiveness) AS max_score
  FROM attractiveness_index GROUP BY grid_id, hour_class
)
SELECT *, CASE WHEN mean_score < 0.25 THEN 'Low' WHEN mean_score < 0.5 THEN 'Moderate'
               WHEN mean_score < 0.75 THEN 'High' WHEN mean_score IS NOT NULL THEN 'Very High' END AS weekly_class
FROM w"""
)

SUBSCRIBER_LOCATION_QUALITY = (
    "WITH "
    + LOCATION_CTE
    + r""",
spread AS (
  SELECT l.subscriber_id, l.hour_start,
    CASE WHEN h.n_loc = 0 THEN NULL
         WHEN h.w > 0 THEN sqrt(sum(d.dwell * ((d.x - l.x) * (d.x - l.x) + (d.y - l.y) * (d.y - l.y))) / h.w)
         ELSE sqrt(sum((d.x - l.x) * (d.x - l.x) + (d.y - l.y) * (d.y - l.y)) / h.n_loc) END AS standard_distance
  FROM location l
  JOIN hour_sums h ON h.subscriber_id = l.subscriber_id AND h.hour_start = l.hour_start
  LEFT JOIN dwelled d ON d.subscriber_id = l.subscriber_id AND d.hour_start = l.hour_start
    AND d.x IS NOT NULL AND d.y IS NOT NULL
  GROUP BY l.subscriber_id, l.hour_start, h.n_loc, h.w
)
SELECT h.subscriber_id, h.hour_start, CAST(h.ping_count AS BIGINT) AS ping_count,
  CAST(h.n_loc AS BIGINT) AS located_pings, h.n_loc / h.ping_count AS located_share,
  CAST(COALESCE(h.w, 0) AS BIGINT) AS total_dwell, s.standard_distance
FROM hour_sums h JOIN spread s ON h.subscriber_id = s.subscriber_id AND h.hour_start = s.hour_start"""
)

BY_QUERY.update(
    {
        "attractiveness_weekly": ATTRACTIVENESS_WEEKLY,
        "blank_spot_exposure": BLANK_SPOT_EXPOSURE,
        "blank_spot_priority": BLANK_SPOT_PRIORITY,
        "subscriber_home_zone": SUBSCRIBER_HOME_ZONE,
        "subscriber_work_zone": SUBSCRIBER_WORK_ZONE,
        "home_work_flows": HOME_WORK_FLOWS,
        "subscriber_daily_gyration": SUBSCRIBER_DAILY_GYRATION,
        "zone_transitions": ZONE_TRANSITIONS,
        "nearest_zone_for_outside": NEAREST_ZONE_FOR_OUTSIDE,
        "coverage_gap_fill": COVERAGE_GAP_FILL,
        "subscriber_location_daily_rerun": SUBSCRIBER_LOCATION_DAILY_RERUN,
        "subscriber_location_stream": SUBSCRIBER_LOCATION_STREAM,
        "late_ping_stream_audit": LATE_PING_STREAM_AUDIT,
        "zone_presence_stream": ZONE_PRESENCE_STREAM,
        "ping_ingest_stream": PING_INGEST,
    }
)

PRESENCE_PUBLIC_RELEASE = (
    "WITH "
    + MOBILITY_CTE
    + r""",
members AS (
  SELECT m.grid_id, m.local_date, b.hour_class, m.subscriber_id
  FROM matches m JOIN bands b ON m.hour BETWEEN b.first_hour AND b.last_hour
),
counted AS (
  SELECT grid_id, local_date, hour_class, count(*) AS device_hours, count(DISTINCT subscriber_id) AS subscribers
  FROM members GROUP BY ALL
),
shown AS (
  SELECT *, CAST(0 AS BIGINT) AS pooled_zones FROM counted WHERE subscribers >= 5
  UNION ALL
  SELECT NULL, m.local_date, m.hour_class, count(*), count(DISTINCT m.subscriber_id), count(DISTINCT m.grid_id)
  FROM members m JOIN counted c ON m.grid_id = c.grid_id AND m.local_date = c.local_date AND m.hour_class = c.hour_class
  WHERE c.subscribers < 5 GROUP BY m.local_date, m.hour_class
)
SELECT * FROM shown WHERE subscribers >= 5"""
)

COVERAGE_SAMPLE_WEIGHTED = r"""
SELECT published_on, grid_id, operator, sum(sample_count * signal_dbm) / sum(sample_count) AS signal_dbm,
  CAST(sum(sample_count) AS BIGINT) AS samples, count(*) AS measurements, count(DISTINCT source) AS sources
FROM coverage_history
WHERE grid_id IS NOT NULL AND signal_dbm IS NOT NULL AND NOT isnan(signal_dbm) AND sample_count >= 1
GROUP BY published_on, grid_id, operator"""

BY_QUERY.update(
    {"presence_public_release": PRESENCE_PUBLIC_RELEASE, "coverage_sample_weighted": COVERAGE_SAMPLE_WEIGHTED}
)
