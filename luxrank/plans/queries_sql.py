"""Reference SQL for the queries in ``queries``, as an independent check.

Each constant is one DuckDB query over the survey tables registered as views
under their own names (``lux_readings``, ``streetlight_layer``,
``traffic_light_layer``, ``stored_asset_stats``, ``upstream_expectations``).
The nearest asset is found by brute force: every asset in a latitude band
just wider than the tolerance is scored, so the grid of cells used by the
Spark plan is checked rather than repeated.
"""

# White space around values, as a regular-expression class.
_WS = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]"
_NUMBER = rf"^{_WS}*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?){_WS}*$"
_BOOLEAN = rf"^{_WS}*((?i)true|false){_WS}*$"


def _num(column: str) -> str:
    return f"TRY_CAST(regexp_extract({column}, '{_NUMBER}', 1) AS DOUBLE)"


_FLAG = (
    f"COALESCE({_num('low_performance')}, "
    f"CASE lower(regexp_extract(low_performance, '{_BOOLEAN}', 1)) "
    "WHEN 'true' THEN 1.0 WHEN 'false' THEN 0.0 END)"
)

# Every reading with its parsed values and eligibility.
_PARSED = f"""
parsed0 AS (
  SELECT *,
         {_num('Latitude')} AS p_lat, {_num('Longitude')} AS p_lon,
         {_num('Lux_mean')} AS p_lux, {_num('Lux_mean_capped')} AS p_cap,
         {_FLAG} AS p_flag_d
  FROM lux_readings
),
parsed AS (
  SELECT *,
         CASE WHEN isfinite(p_flag_d) THEN TRY_CAST(trunc(p_flag_d) AS BIGINT) END AS p_flag,
         COALESCE(isfinite(p_lat) AND isfinite(p_lon) AND isfinite(p_lux) AND isfinite(p_cap)
                  AND isfinite(p_flag_d) AND TRY_CAST(trunc(p_flag_d) AS BIGINT) IS NOT NULL
                  AND abs(p_lat) <= 90 AND abs(p_lon) <= 180, false) AS eligible
  FROM parsed0
),
clean AS (
  SELECT p_lat AS Latitude, p_lon AS Longitude, p_lux AS Lux_mean, p_cap AS Lux_mean_capped,
         p_flag AS low_performance, device_id, captured_at, received_at, upload_batch, sensor_note
  FROM parsed WHERE eligible
)"""

_STRIP = rf"regexp_replace(SUBTYPE, '^{_WS}+|{_WS}+$', '', 'g')"

# Both layers in standard columns with the reason a row leaves the registry.
_REGISTRY = f"""
layers AS (
  SELECT 'city_streetlight' AS asset_source, COALESCE(CAST(FACILITYID AS VARCHAR), 'nan') AS asset_id,
         lat_, long_, 1 AS layer_no, source_file, source_row,
         CAST(FIXTUREWAT AS VARCHAR) AS FIXTUREWAT, LASTUPDATE,
         NULL::VARCHAR AS pole_id, NULL::VARCHAR AS Roadway, NULL::VARCHAR AS fixture_type,
         NULL::DOUBLE AS power_wattage, NULL::VARCHAR AS life_cycle, NULL::VARCHAR AS SUBTYPE,
         false AS service_meter
  FROM streetlight_layer
  UNION ALL
  SELECT 'traffic_roadway_light', COALESCE(CAST(ASSETID AS VARCHAR), 'nan'),
         lat_, long_, 2, source_file, source_row, NULL, NULL,
         pole_id, Roadway, fixture_type, power_wattage, life_cycle, {_STRIP},
         COALESCE(contains(lower({_STRIP}), 'service meter'), false)
  FROM traffic_light_layer
),
tagged AS (
  SELECT *,
         CASE WHEN service_meter THEN 'service_meter'
              WHEN lat_ IS NULL OR long_ IS NULL OR NOT (isfinite(lat_) OR isinf(lat_))
                   OR NOT (isfinite(long_) OR isinf(long_)) THEN 'missing_coordinate'
              WHEN abs(lat_) > 90 OR abs(long_) > 180 THEN 'coordinate_out_of_range' END AS reason
  FROM layers
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY asset_source, asset_id
                               ORDER BY layer_no, source_file, source_row) AS rn
  FROM tagged WHERE reason IS NULL
),
registry AS (
  SELECT asset_source, asset_id, lat_ AS asset_latitude, long_ AS asset_longitude, layer_no,
         source_file, source_row, FIXTUREWAT, LASTUPDATE, pole_id, Roadway, fixture_type,
         power_wattage, life_cycle, SUBTYPE
  FROM numbered WHERE rn = 1
)"""


def _distance(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Great-circle distance in feet."""
    return (
        f"(2 * 6371000.0 * asin(least(1.0, sqrt("
        f"pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + "
        f"cos(radians({lat1})) * cos(radians({lat2})) * "
        f"pow(sin((radians({lon2}) - radians({lon1})) / 2), 2)))) / 0.3048)"
    )


def _matches(tolerance_ft: float, source: str = "clean") -> str:
    """Nearest registry asset of every reading of ``source`` within the tolerance."""
    band = tolerance_ft * 0.3048 / 6371000.0 * 57.29577951308232 * 1.001
    return f"""
readings_numbered AS (SELECT row_number() OVER () AS rid, * FROM {source}),
pairs AS (
  SELECT r.rid, a.asset_source, a.asset_id, a.layer_no, a.source_file, a.source_row,
         {_distance('r.Latitude', 'r.Longitude', 'a.asset_latitude', 'a.asset_longitude')} AS d
  FROM readings_numbered r JOIN registry a
    ON a.asset_latitude BETWEEN r.Latitude - {band!r} AND r.Latitude + {band!r}
),
best AS (
  SELECT * FROM pairs WHERE d <= {float(tolerance_ft)!r}
  QUALIFY row_number() OVER (PARTITION BY rid ORDER BY d, layer_no, source_file, source_row) = 1
),
matches AS (
  SELECT b.asset_source, b.asset_id, r.Latitude, r.Longitude, r.Lux_mean, r.Lux_mean_capped,
         r.low_performance, b.d AS matched_distance_ft, r.upload_batch, r.received_at, r.rid
  FROM best b JOIN readings_numbered r USING (rid)
)"""


_STATS = """
stats AS (
  SELECT asset_source, asset_id, count(*) AS observation_count,
         CAST(sum(low_performance) AS BIGINT) AS low_performance_count,
         sum(Lux_mean) AS lux_mean_sum, sum(Lux_mean_capped) AS lux_mean_capped_sum,
         sum(matched_distance_ft) AS distance_ft_sum
  FROM matches GROUP BY ALL
),
metrics AS (
  SELECT s.asset_source, s.asset_id, g.asset_latitude, g.asset_longitude, s.observation_count,
         s.low_performance_count,
         s.low_performance_count / s.observation_count AS pct_low_performance,
         s.lux_mean_sum / s.observation_count AS mean_lux_mean,
         s.lux_mean_capped_sum / s.observation_count AS mean_lux_mean_capped,
         s.distance_ft_sum / s.observation_count AS mean_matched_distance_ft,
         g.FIXTUREWAT, g.LASTUPDATE, g.pole_id, g.Roadway, g.fixture_type, g.power_wattage,
         g.life_cycle, g.SUBTYPE, g.layer_no, g.source_file, g.source_row
  FROM stats s JOIN registry g USING (asset_source, asset_id)
)"""


def _scored(min_obs: int = 20, threshold: float = 0.30, metrics: str = "metrics", prefix: str = "") -> str:
    return f"""
{prefix}scored AS (
  SELECT *,
         COALESCE(observation_count >= {min_obs} AND pct_low_performance >= {threshold!r}, false) AS asset_flag,
         CASE WHEN observation_count < {min_obs} THEN 'Insufficient data'
              WHEN pct_low_performance >= 0.5 THEN 'Critical'
              WHEN pct_low_performance >= {threshold!r} THEN 'High'
              WHEN pct_low_performance >= 0.15 THEN 'Moderate'
              ELSE 'Low' END AS severity_tier
  FROM {metrics}
),
{prefix}scored2 AS (
  SELECT *, CAST(CASE severity_tier WHEN 'Critical' THEN 1 WHEN 'High' THEN 2 WHEN 'Moderate' THEN 3
                     WHEN 'Low' THEN 4 ELSE 5 END AS INTEGER) AS severity_rank
  FROM {prefix}scored
),
{prefix}ranked AS (
  SELECT row_number() OVER (ORDER BY severity_rank, pct_low_performance DESC,
                            mean_lux_mean_capped, observation_count DESC,
                            layer_no, source_file, source_row) AS rank_overall, *
  FROM {prefix}scored2
)"""


_RANKED_COLUMNS = """rank_overall, asset_id, asset_source, asset_latitude, asset_longitude,
  observation_count, low_performance_count, pct_low_performance, mean_lux_mean,
  mean_lux_mean_capped, mean_matched_distance_ft, asset_flag, severity_tier,
  FIXTUREWAT, LASTUPDATE, pole_id, Roadway, fixture_type, power_wattage, life_cycle, SUBTYPE"""


def _round(x: str, d: int) -> str:
    """Half-to-even rounding of x * 10^d, divided back, in double."""
    return f"(round_even(({x}) * {10**d}.0, 0) / {10**d}.0)"


_PRESENT = f"""rank_overall AS rank, asset_id, asset_source, severity_tier,
  asset_latitude AS latitude, asset_longitude AS longitude, observation_count, low_performance_count,
  {_round('pct_low_performance * 100', 2)} AS pct_ws1_underperforming_pct,
  {_round('mean_lux_mean', 3)} AS mean_lux, {_round('mean_lux_mean_capped', 3)} AS mean_lux_capped,
  {_round('mean_matched_distance_ft', 2)} AS mean_match_distance_ft,
  FIXTUREWAT AS fixture_wattage_type, LASTUPDATE AS last_update, pole_id, Roadway AS roadway,
  fixture_type, power_wattage, life_cycle, SUBTYPE AS subtype"""

_FULL = f"WITH {_PARSED}, {_REGISTRY}, {_matches(100.0)}, {_STATS}, {_scored()}"

CLEAN_READINGS_SQL = f"WITH {_PARSED} SELECT * FROM clean"

REJECTED_READINGS_SQL = f"""WITH {_PARSED}
SELECT Latitude, Longitude, Lux_mean, Lux_mean_capped, low_performance, received_at, upload_batch,
       CASE WHEN NOT COALESCE(isfinite(p_lat), false) THEN 'missing_latitude'
            WHEN NOT COALESCE(isfinite(p_lon), false) THEN 'missing_longitude'
            WHEN NOT COALESCE(isfinite(p_lux), false) THEN 'missing_lux_mean'
            WHEN NOT COALESCE(isfinite(p_cap), false) THEN 'missing_lux_mean_capped'
            WHEN p_flag IS NULL THEN 'missing_low_performance'
            WHEN abs(p_lat) > 90 THEN 'latitude_out_of_range'
            ELSE 'longitude_out_of_range' END AS reason
FROM parsed WHERE NOT eligible"""

FLAG_VALUE_PROFILE_SQL = f"""WITH {_PARSED}
SELECT low_performance, count(*) AS row_count FROM clean GROUP BY 1"""

READING_PROFILE_SQL = f"""WITH {_PARSED},
c AS (
  SELECT count(*) AS total_rows,
         count(*) FILTER (WHERE eligible AND p_cap = 0) AS zero_readings_count,
         COALESCE(sum(p_flag) FILTER (WHERE eligible), 0) AS low_performance_count,
         max(p_cap) FILTER (WHERE eligible) AS observed_cap_lux,
         max(p_cap) FILTER (WHERE eligible AND p_flag = 1 AND p_cap > 0) AS observed_cutoff_lux
  FROM parsed
)
SELECT total_rows, zero_readings_count,
       CASE WHEN total_rows > 0 THEN zero_readings_count / total_rows * 100 END AS zero_readings_pct,
       CAST(low_performance_count AS BIGINT) AS low_performance_count,
       CASE WHEN total_rows > 0 THEN low_performance_count / total_rows * 100 END AS low_performance_share_pct,
       observed_cap_lux, observed_cutoff_lux
FROM c"""

EXCLUDE_SERVICE_METERS_SQL = f"""
SELECT OBJECTID, ASSETID, lat_, long_, pole_id, Roadway, fixture_type, power_wattage, life_cycle,
       {_STRIP} AS SUBTYPE, source_file, source_row
FROM traffic_light_layer
WHERE NOT COALESCE(contains(lower({_STRIP}), 'service meter'), false)"""

STANDARDIZE_LAYERS_SQL = f"""WITH {_REGISTRY}
SELECT asset_source, asset_id, lat_ AS asset_latitude, long_ AS asset_longitude, layer_no,
       source_file, source_row, FIXTUREWAT, LASTUPDATE, pole_id, Roadway, fixture_type,
       power_wattage, life_cycle, SUBTYPE
FROM tagged WHERE reason IS DISTINCT FROM 'service_meter'"""

ASSET_REGISTRY_SQL = f"WITH {_REGISTRY} SELECT * FROM registry"

REGISTRY_REJECTS_SQL = f"""WITH {_REGISTRY}
SELECT asset_source, asset_id, lat_, long_, source_file, source_row, reason FROM tagged WHERE reason IS NOT NULL
UNION ALL
SELECT asset_source, asset_id, lat_, long_, source_file, source_row, 'duplicate_id' FROM numbered WHERE rn > 1"""

REGISTRY_FUNNEL_SQL = f"""WITH {_REGISTRY},
sources AS (SELECT * FROM (VALUES ('city_streetlight'), ('traffic_roadway_light')) t(asset_source)),
t AS (
  SELECT asset_source, count(*) AS rows_read,
         count(*) FILTER (WHERE reason = 'service_meter') AS service_meter_rows,
         count(*) FILTER (WHERE reason = 'missing_coordinate') AS missing_coordinate_rows,
         count(*) FILTER (WHERE reason = 'coordinate_out_of_range') AS out_of_range_rows
  FROM tagged GROUP BY 1
),
n AS (
  SELECT asset_source, count(*) FILTER (WHERE rn > 1) AS duplicate_rows,
         count(*) FILTER (WHERE rn = 1) AS kept_rows
  FROM numbered GROUP BY 1
)
SELECT s.asset_source, COALESCE(rows_read, 0) AS rows_read, COALESCE(service_meter_rows, 0) AS service_meter_rows,
       COALESCE(missing_coordinate_rows, 0) AS missing_coordinate_rows, COALESCE(out_of_range_rows, 0) AS out_of_range_rows,
       COALESCE(duplicate_rows, 0) AS duplicate_rows, COALESCE(kept_rows, 0) AS kept_rows
FROM sources s LEFT JOIN t USING (asset_source) LEFT JOIN n USING (asset_source)"""

SHARED_ASSET_IDS_SQL = f"""WITH {_REGISTRY}
SELECT s.asset_id, s.asset_latitude AS streetlight_latitude, s.asset_longitude AS streetlight_longitude,
       t.asset_latitude AS traffic_latitude, t.asset_longitude AS traffic_longitude,
       {_distance('s.asset_latitude', 's.asset_longitude', 't.asset_latitude', 't.asset_longitude')} AS separation_ft
FROM registry s JOIN registry t ON s.asset_id = t.asset_id
WHERE s.asset_source = 'city_streetlight' AND t.asset_source = 'traffic_roadway_light'"""

CO_LOCATED_ASSETS_SQL = f"""WITH {_REGISTRY},
o AS (
  SELECT *, first_value(asset_source) OVER w AS first_source, first_value(asset_id) OVER w AS first_id,
         row_number() OVER w AS k
  FROM registry
  WINDOW w AS (PARTITION BY asset_latitude, asset_longitude ORDER BY layer_no, source_file, source_row)
)
SELECT asset_source AS shadowed_source, asset_id AS shadowed_id, first_source, first_id,
       asset_latitude AS latitude, asset_longitude AS longitude
FROM o WHERE k > 1"""

NEAREST_JOIN_SQL = f"""{_FULL}
SELECT asset_source, asset_id, Latitude, Longitude, Lux_mean, Lux_mean_capped, low_performance,
       matched_distance_ft, upload_batch, received_at
FROM matches"""

UNMATCHED_READINGS_SQL = f"""{_FULL}
SELECT Latitude, Longitude, Lux_mean, Lux_mean_capped, low_performance, device_id, captured_at,
       received_at, upload_batch, sensor_note
FROM readings_numbered WHERE rid NOT IN (SELECT rid FROM matches)"""

UNSURVEYED_ASSETS_SQL = f"""{_FULL}
SELECT asset_source, asset_id, asset_latitude, asset_longitude, source_file, source_row
FROM registry ANTI JOIN stats USING (asset_source, asset_id)"""

ASSET_STATS_SQL = f"{_FULL} SELECT * FROM stats"

ASSET_METRICS_SQL = f"""{_FULL}
SELECT * EXCLUDE (layer_no, source_file, source_row) FROM metrics"""

MATCH_FUNNEL_SQL = f"""{_FULL},
c AS (SELECT (SELECT count(*) FROM parsed) AS total_rows, (SELECT count(*) FROM clean) AS eligible_rows,
             (SELECT count(*) FROM matches) AS matched_rows)
SELECT total_rows, eligible_rows, matched_rows, eligible_rows - matched_rows AS unmatched_rows,
       CASE WHEN eligible_rows > 0 THEN matched_rows / eligible_rows END AS match_rate_of_eligible,
       CASE WHEN total_rows > 0 THEN matched_rows / total_rows * 100 END AS matched_pct_of_total
FROM c"""

UPLOAD_BATCH_PROFILE_SQL = f"""{_FULL},
m AS (SELECT upload_batch, count(*) AS matched_rows FROM matches GROUP BY 1)
SELECT p.upload_batch, count(*) AS total_rows, count(*) FILTER (WHERE eligible) AS eligible_rows,
       COALESCE(any_value(m.matched_rows), 0) AS matched_rows,
       count(*) FILTER (WHERE eligible AND p_cap = 0) AS zero_readings_count,
       CAST(COALESCE(sum(p_flag) FILTER (WHERE eligible), 0) AS BIGINT) AS low_performance_sum,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM parsed p LEFT JOIN m USING (upload_batch) GROUP BY p.upload_batch"""

ASSET_FLAGS_SQL = f"""{_FULL}
SELECT asset_source, asset_id, observation_count, pct_low_performance, asset_flag FROM scored2"""

SEVERITY_TIERS_SQL = f"""{_FULL}
SELECT asset_source, asset_id, observation_count, pct_low_performance, severity_tier, severity_rank FROM scored2"""

RANKED_ASSETS_SQL = f"{_FULL} SELECT {_RANKED_COLUMNS} FROM ranked"

PRIORITY_ASSETS_SQL = f"""{_FULL}
SELECT {_RANKED_COLUMNS} FROM ranked WHERE asset_flag AND severity_tier IN ('Critical', 'High')"""

TOP_ASSETS_SQL = f"""{_FULL}
SELECT {_PRESENT} FROM ranked WHERE asset_flag ORDER BY rank_overall LIMIT 20"""

TOP_ASSETS_PER_SOURCE_SQL = f"""{_FULL},
f AS (SELECT row_number() OVER (PARTITION BY asset_source ORDER BY rank_overall) AS source_rank, *
      FROM ranked WHERE asset_flag)
SELECT source_rank, {_PRESENT} FROM f WHERE source_rank <= 20"""

EXAMPLE_ASSET_SQL = f"""{_FULL}
SELECT rank_overall AS rank, asset_id, asset_source, severity_tier, observation_count, low_performance_count,
       {_round('pct_low_performance * 100', 2)} AS pct_ws1_underperforming_pct,
       {_round('mean_lux_mean', 3)} AS mean_lux, {_round('mean_lux_mean_capped', 3)} AS mean_lux_capped,
       {_round('mean_matched_distance_ft', 2)} AS mean_match_distance_ft, asset_flag
FROM ranked ORDER BY asset_flag DESC, rank_overall LIMIT 1"""

RISK_COUNTS_SQL = f"""{_FULL}
SELECT count(DISTINCT asset_id) AS total_assets_with_matches,
       count(*) FILTER (WHERE observation_count >= 20) AS assets_meeting_min_observations,
       count(*) FILTER (WHERE asset_flag) AS flagged_assets_count,
       CASE WHEN count(DISTINCT asset_id) > 0
            THEN count(*) FILTER (WHERE asset_flag) / count(DISTINCT asset_id) * 100 END AS flagged_assets_pct,
       count(*) FILTER (WHERE severity_tier = 'Critical') AS critical_assets_count,
       count(*) FILTER (WHERE severity_tier = 'High') AS high_assets_count,
       count(*) FILTER (WHERE severity_tier = 'Moderate') AS moderate_assets_count,
       count(*) FILTER (WHERE severity_tier = 'Low') AS low_assets_count,
       count(*) FILTER (WHERE severity_tier = 'Insufficient data') AS insufficient_data_assets_count,
       count(*) FILTER (WHERE asset_flag AND severity_tier IN ('Critical', 'High')) AS critical_high_assets_shown_on_map
FROM ranked"""

TIER_SUMMARY_SQL = f"""{_FULL}
SELECT severity_tier, count(*) AS asset_count FROM ranked GROUP BY 1 ORDER BY 1"""

SOURCE_SUMMARY_SQL = f"""{_FULL}
SELECT asset_source, count(*) AS assets_with_matches, count(*) FILTER (WHERE asset_flag) AS flagged_assets,
       count(*) FILTER (WHERE severity_tier = 'Critical') AS critical_assets,
       count(*) FILTER (WHERE severity_tier = 'High') AS high_assets,
       count(*) FILTER (WHERE severity_tier = 'Moderate') AS moderate_assets,
       count(*) FILTER (WHERE severity_tier = 'Low') AS low_assets,
       count(*) FILTER (WHERE severity_tier = 'Insufficient data') AS insufficient_data_assets,
       {_round('avg(pct_low_performance * 100)', 2)} AS avg_pct_low_performance,
       {_round('median(observation_count)', 1)} AS median_observation_count,
       {_round('count(*) FILTER (WHERE asset_flag) / count(*) * 100', 2)} AS flag_rate_pct
FROM ranked GROUP BY 1 ORDER BY 1"""

CHART_SERIES_SQL = f"""{_FULL},
t AS (SELECT * FROM ranked WHERE asset_flag ORDER BY rank_overall LIMIT 20)
SELECT row_number() OVER (ORDER BY rank_overall DESC) AS bar_position, rank_overall,
       asset_id || ' (' || asset_source || ')' AS label, pct_low_performance * 100 AS pct_low_performance_pct
FROM t"""

MAP_POINTS_SQL = f"""{_FULL}
SELECT asset_source, asset_id, severity_tier, asset_latitude, asset_longitude,
       CASE severity_tier WHEN 'Critical' THEN 'red' WHEN 'High' THEN 'orange' ELSE 'black' END AS colour,
       'Asset ID: ' || asset_id || '<br>Source: ' || asset_source || '<br>Severity: ' || severity_tier
       || '<br>Observation count: ' || observation_count
       || '<br>WS1 underperforming count: ' || low_performance_count
       || '<br>% WS1 underperforming: ' || format('{{:.2f}}', pct_low_performance * 100) || '%'
       || '<br>Mean lux capped: ' || format('{{:.3f}}', mean_lux_mean_capped)
       || '<br>Mean match distance ft: ' || format('{{:.2f}}', mean_matched_distance_ft) AS popup
FROM ranked WHERE asset_flag AND severity_tier IN ('Critical', 'High')"""

MAP_CENTER_SQL = f"""{_FULL}
SELECT avg(asset_latitude) AS center_latitude, avg(asset_longitude) AS center_longitude, count(*) AS asset_count
FROM ranked WHERE asset_flag AND severity_tier IN ('Critical', 'High')"""

FLAGGED_ASSET_READINGS_SQL = f"""{_FULL}
SELECT k.rank_overall, k.severity_tier, m.asset_source, m.asset_id, m.Latitude, m.Longitude, m.Lux_mean,
       m.Lux_mean_capped, m.low_performance, m.matched_distance_ft, m.upload_batch, m.received_at
FROM matches m JOIN ranked k USING (asset_source, asset_id)
WHERE k.asset_flag AND k.severity_tier IN ('Critical', 'High')"""

THRESHOLD_SENSITIVITY_SQL = f"""{_FULL},
grid AS (SELECT t AS asset_flag_threshold, CAST(m AS BIGINT) AS min_observations
         FROM (VALUES (0.20), (0.25), (0.30), (0.35), (0.40), (0.50)) a(t),
              (VALUES (10), (20), (30)) b(m)),
g AS (
  SELECT g.asset_flag_threshold, g.min_observations,
         CASE WHEN observation_count < g.min_observations THEN 'Insufficient data'
              WHEN pct_low_performance >= 0.5 THEN 'Critical'
              WHEN pct_low_performance >= g.asset_flag_threshold THEN 'High'
              WHEN pct_low_performance >= 0.15 THEN 'Moderate' ELSE 'Low' END AS tier,
         observation_count >= g.min_observations AND pct_low_performance >= g.asset_flag_threshold AS flag
  FROM metrics, grid g
)
SELECT CAST(asset_flag_threshold AS DOUBLE) AS asset_flag_threshold, min_observations,
       count(*) FILTER (WHERE flag) AS flagged_assets,
       count(*) FILTER (WHERE tier = 'Critical') AS critical_assets,
       count(*) FILTER (WHERE tier = 'High') AS high_assets,
       count(*) FILTER (WHERE tier = 'Moderate') AS moderate_assets,
       count(*) FILTER (WHERE tier = 'Low') AS low_assets,
       count(*) FILTER (WHERE tier = 'Insufficient data') AS insufficient_data_assets
FROM g GROUP BY ALL"""


def _tolerance_row(t: float) -> str:
    return f"""(WITH {_PARSED}, {_REGISTRY}, {_matches(t)}, {_STATS}
SELECT CAST({float(t)!r} AS DOUBLE) AS max_distance_ft, count(*) AS matched_rows,
       (SELECT count(*) FROM stats) AS assets_with_matches,
       (SELECT count(*) FROM metrics WHERE observation_count >= 20 AND pct_low_performance >= 0.3) AS flagged_assets,
       avg(matched_distance_ft) AS mean_matched_distance_ft
FROM matches)"""


TOLERANCE_SENSITIVITY_SQL = "\nUNION ALL\n".join(_tolerance_row(t) for t in (25.0, 50.0, 75.0, 100.0, 150.0))

DEVICE_QUALITY_PROFILE_SQL = f"""{_FULL},
m AS (SELECT r.device_id, m.asset_source, m.asset_id FROM matches m JOIN readings_numbered r USING (rid)),
per_asset AS (SELECT device_id, asset_source, asset_id, count(*) AS n FROM m GROUP BY ALL),
top AS (SELECT device_id, asset_source, asset_id, n FROM per_asset
        QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY n DESC, asset_source, asset_id) = 1),
d AS (SELECT device_id, count(*) AS total_rows, count(*) FILTER (WHERE eligible) AS eligible_rows
      FROM parsed GROUP BY 1),
dm AS (SELECT device_id, sum(n) AS matched_rows, count(*) AS matched_assets FROM per_asset GROUP BY 1)
SELECT d.device_id, d.total_rows, d.eligible_rows, CAST(COALESCE(dm.matched_rows, 0) AS BIGINT) AS matched_rows,
       COALESCE(dm.matched_assets, 0) AS matched_assets,
       CASE WHEN d.eligible_rows > 0 THEN COALESCE(dm.matched_rows, 0) / d.eligible_rows END AS match_rate_of_eligible,
       top.asset_source AS top_asset_source, top.asset_id AS top_asset_id,
       top.n / dm.matched_rows AS top_asset_share
FROM d LEFT JOIN dm ON d.device_id IS NOT DISTINCT FROM dm.device_id
       LEFT JOIN top ON d.device_id IS NOT DISTINCT FROM top.device_id"""

def _stored_metrics(name: str, stats: str) -> str:
    """Metrics of registry assets from a table of stored sums."""
    return f"""
{name} AS (
  SELECT s.asset_source, s.asset_id, g.asset_latitude, g.asset_longitude, s.observation_count,
         s.low_performance_count,
         s.low_performance_count / s.observation_count AS pct_low_performance,
         s.lux_mean_sum / s.observation_count AS mean_lux_mean,
         s.lux_mean_capped_sum / s.observation_count AS mean_lux_mean_capped,
         s.distance_ft_sum / s.observation_count AS mean_matched_distance_ft,
         g.FIXTUREWAT, g.LASTUPDATE, g.pole_id, g.Roadway, g.fixture_type, g.power_wattage,
         g.life_cycle, g.SUBTYPE, g.layer_no, g.source_file, g.source_row
  FROM (SELECT DISTINCT * FROM {stats}) s JOIN registry g USING (asset_source, asset_id)
  WHERE s.observation_count > 0
)"""


_MERGED = f"""WITH {_PARSED}, {_REGISTRY},
bound AS (SELECT max(as_of) AS as_of FROM stored_asset_stats),
new_rows AS (SELECT * FROM parsed WHERE received_at > (SELECT as_of FROM bound)),
new_clean AS (SELECT * FROM clean WHERE received_at > (SELECT as_of FROM bound)),
{_matches(100.0, "new_clean")}, {_STATS},
stored AS (SELECT DISTINCT * FROM stored_asset_stats),
merged AS (
  SELECT asset_source, asset_id, CAST(sum(observation_count) AS BIGINT) AS observation_count,
         CAST(sum(low_performance_count) AS BIGINT) AS low_performance_count,
         sum(lux_mean_sum) AS lux_mean_sum, sum(lux_mean_capped_sum) AS lux_mean_capped_sum,
         sum(distance_ft_sum) AS distance_ft_sum
  FROM (SELECT asset_source, asset_id, observation_count, low_performance_count, lux_mean_sum,
               lux_mean_capped_sum, distance_ft_sum FROM stored
        UNION ALL
        SELECT asset_source, asset_id, observation_count, low_performance_count, lux_mean_sum,
               lux_mean_capped_sum, distance_ft_sum FROM stats)
  GROUP BY ALL
),
merged_full AS (
  SELECT m.*, COALESCE((SELECT max(received_at) FROM new_rows), s.as_of) AS as_of
  FROM merged m LEFT JOIN stored s USING (asset_source, asset_id)
)"""

MERGE_STORED_STATS_SQL = f"{_MERGED} SELECT * FROM merged_full"

RESCORE_FROM_STATS_SQL = f"""WITH {_REGISTRY}, {_stored_metrics('metrics', 'stored_asset_stats')}, {_scored()}
SELECT {_RANKED_COLUMNS} FROM ranked"""

TIER_CHANGES_SQL = f"""{_MERGED},
{_stored_metrics('before_metrics', 'stored_asset_stats')},
{_stored_metrics('after_metrics', 'merged')},
{_scored(metrics='before_metrics', prefix='b_')},
{_scored(metrics='after_metrics', prefix='a_')}
SELECT COALESCE(b.asset_source, a.asset_source) AS asset_source, COALESCE(b.asset_id, a.asset_id) AS asset_id,
       b.severity_tier AS previous_tier, a.severity_tier AS current_tier,
       b.severity_tier IS DISTINCT FROM a.severity_tier AS changed
FROM b_scored2 b FULL OUTER JOIN a_scored2 a USING (asset_source, asset_id)"""

READING_COUNTERS_SQL = f"""{_FULL},
c AS (
  SELECT count(*) AS total_rows, count(*) FILTER (WHERE eligible) AS eligible_rows,
         (SELECT count(*) FROM matches) AS matched_rows,
         count(*) FILTER (WHERE eligible AND p_cap = 0) AS zero_readings_count,
         CAST(COALESCE(sum(p_flag) FILTER (WHERE eligible), 0) AS BIGINT) AS low_performance_count,
         max(p_cap) FILTER (WHERE eligible) AS observed_cap_lux,
         max(p_cap) FILTER (WHERE eligible AND p_flag = 1 AND p_cap > 0) AS observed_cutoff_lux
  FROM parsed
)
SELECT total_rows, eligible_rows, matched_rows, eligible_rows - matched_rows AS unmatched_rows,
       CASE WHEN eligible_rows > 0 THEN matched_rows / eligible_rows END AS match_rate_of_eligible,
       CASE WHEN total_rows > 0 THEN matched_rows / total_rows * 100 END AS matched_pct_of_total,
       zero_readings_count,
       CASE WHEN total_rows > 0 THEN zero_readings_count / total_rows * 100 END AS zero_readings_pct,
       low_performance_count,
       CASE WHEN total_rows > 0 THEN low_performance_count / total_rows * 100 END AS low_performance_share_pct,
       observed_cap_lux, observed_cutoff_lux
FROM c"""

def _metric_rows(pairs: list[tuple[str, str]], first: int, source: str) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT CAST({first + i} AS BIGINT) AS position, '{name}' AS metric, CAST({expr} AS VARCHAR) AS value FROM {source}"
        for i, (name, expr) in enumerate(pairs)
    )


def _expected(pairs: list[tuple[str, str]], first: int) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT CAST({first + i} AS BIGINT) AS position, '{label}' AS metric, CAST(value AS VARCHAR) AS value "
        f"FROM upstream_expectations WHERE metric = '{name}'"
        for i, (name, label) in enumerate(pairs)
    )


def _settings(first: int, source: str) -> str:
    return _metric_rows(
        [("join_method", "'nearest_neighbor_haversine_cell_grid'"), ("distance_tolerance_ft", "100.0"),
         ("min_observations", "20"), ("asset_flag_threshold", "0.3")],
        first,
        source,
    )


RISK_SUMMARY_SQL = f"""{_FULL},
f AS (SELECT (SELECT count(*) FROM parsed) AS total_rows, (SELECT count(*) FROM clean) AS eligible_rows,
             (SELECT count(*) FROM matches) AS matched_rows),
k AS (SELECT count(DISTINCT asset_id) AS distinct_ids, count(*) FILTER (WHERE observation_count >= 20) AS meeting,
             count(*) FILTER (WHERE asset_flag) AS flagged,
             count(*) FILTER (WHERE severity_tier = 'Critical') AS critical,
             count(*) FILTER (WHERE severity_tier = 'High') AS high,
             count(*) FILTER (WHERE severity_tier = 'Moderate') AS moderate,
             count(*) FILTER (WHERE severity_tier = 'Low') AS low,
             count(*) FILTER (WHERE severity_tier = 'Insufficient data') AS insufficient,
             count(*) FILTER (WHERE asset_flag AND severity_tier IN ('Critical', 'High')) AS shown
      FROM ranked)
SELECT * FROM (
{_expected([(m, m) for m in ("ws1_final_csv_total_rows", "ws1_final_csv_zero_readings_pct", "ws1_cutoff_lux",
                              "ws1_cap_lux", "ws1_baseline_non_zero_underperforming_pct",
                              "ws1_final_csv_low_performance_pct")], 1)}
UNION ALL
{_metric_rows([("total_input_rows", "total_rows"), ("eligible_rows_for_join", "eligible_rows"),
               ("matched_rows_within_tolerance", "matched_rows"),
               ("unmatched_rows_beyond_tolerance", "eligible_rows - matched_rows"),
               ("match_rate_of_eligible_rows", _round("matched_rows / eligible_rows", 6)),
               ("matched_rows_pct_of_total_input", _round("matched_rows / total_rows * 100", 4))], 7, "f")}
UNION ALL
{_metric_rows([("total_assets_with_matches", "distinct_ids"), ("assets_meeting_min_observations", "meeting"),
               ("flagged_assets_count", "flagged"),
               ("flagged_assets_pct_of_assets_with_matches", _round("flagged / distinct_ids * 100", 4)),
               ("critical_assets_count", "critical"), ("high_assets_count", "high"),
               ("moderate_assets_count", "moderate"), ("low_assets_count", "low"),
               ("insufficient_data_assets_count", "insufficient"),
               ("critical_high_assets_shown_on_map", "shown")], 13, "k")}
UNION ALL
{_settings(23, "f")}
) ORDER BY position"""

VALIDATION_REPORT_SQL = f"""WITH {_PARSED},
p AS (
  SELECT count(*) AS total_rows,
         count(*) FILTER (WHERE eligible AND p_cap = 0) AS zero,
         COALESCE(sum(p_flag) FILTER (WHERE eligible), 0) AS low,
         max(p_cap) FILTER (WHERE eligible) AS cap,
         max(p_cap) FILTER (WHERE eligible AND p_flag = 1 AND p_cap > 0) AS cutoff
  FROM parsed
)
SELECT * FROM (
{_metric_rows([("observed_total_rows_in_input", "total_rows"), ("observed_zero_readings_count", "zero"),
               ("observed_zero_readings_pct", _round("zero / total_rows * 100", 4)),
               ("observed_cap_value_used_lux", _round("cap", 6)),
               ("observed_cutoff_value_used_lux", _round("cutoff", 6)),
               ("observed_low_performance_count", "low"),
               ("observed_low_performance_share_pct", _round("low / total_rows * 100", 4))], 1, "p")}
UNION ALL
{_expected([("ws1_final_csv_total_rows", "ws1_final_csv_expected_total_rows"),
            ("ws1_final_csv_zero_readings_pct", "ws1_final_csv_expected_zero_readings_pct"),
            ("ws1_cap_lux", "ws1_expected_cap_lux"), ("ws1_cutoff_lux", "ws1_expected_cutoff_lux"),
            ("ws1_baseline_non_zero_underperforming_pct", "ws1_baseline_non_zero_underperforming_pct"),
            ("ws1_final_csv_low_performance_pct", "ws1_final_csv_expected_low_performance_pct")], 8)}
UNION ALL
{_settings(14, "p")}
) ORDER BY position"""

ASSET_TREND_SQL = f"""{_FULL}
SELECT m.asset_source, m.asset_id,
       CAST(date_trunc('month', COALESCE(r.captured_at, r.received_at)) AS DATE) AS survey_month,
       count(*) AS observation_count, CAST(sum(m.low_performance) AS BIGINT) AS low_performance_count,
       sum(m.low_performance) / count(*) AS pct_low_performance
FROM matches m JOIN readings_numbered r USING (rid)
GROUP BY ALL"""

OUTAGE_EPISODES_SQL = f"""{_FULL},
nights AS (
  SELECT m.asset_source, m.asset_id, CAST(r.captured_at - INTERVAL 12 HOUR AS DATE) AS night,
         count(*) AS n, sum(m.low_performance) / count(*) >= 0.5 AS dark
  FROM matches m JOIN readings_numbered r USING (rid)
  WHERE r.captured_at IS NOT NULL
  GROUP BY ALL
),
followed AS (
  SELECT d.asset_source, d.asset_id, d.night, any_value(d.n) AS n, min(l.night) AS next_lit_night
  FROM nights d LEFT JOIN nights l
    ON l.asset_source = d.asset_source AND l.asset_id = d.asset_id AND NOT l.dark AND l.night > d.night
  WHERE d.dark
  GROUP BY d.asset_source, d.asset_id, d.night
)
SELECT asset_source, asset_id, min(night) AS first_night, max(night) AS last_night,
       count(*) AS dark_nights, CAST(sum(n) AS BIGINT) AS reading_count, next_lit_night
FROM followed GROUP BY asset_source, asset_id, next_lit_night"""

LIGHT_LEVEL_TILES_SQL = f"""WITH {_PARSED},
levels AS (SELECT CAST(unnest(range(10, 19)) AS INTEGER) AS zoom),
placed AS (
  SELECT zoom, low_performance, Lux_mean_capped,
         CAST(floor((CASE WHEN Longitude = 180 THEN -180 ELSE Longitude END + 180) / 360 * pow(2, zoom)) AS BIGINT) AS tile_x,
         CAST(floor((1 - asinh(tan(radians(Latitude))) / pi()) / 2 * pow(2, zoom)) AS BIGINT) AS tile_y
  FROM clean, levels WHERE Latitude BETWEEN -85.05 AND 85.05
)
SELECT zoom, tile_x, tile_y, count(*) AS reading_count,
       CAST(sum(low_performance) AS BIGINT) AS low_performance_count,
       sum(low_performance) / count(*) AS pct_low_performance, avg(Lux_mean_capped) AS mean_lux_mean_capped
FROM placed GROUP BY zoom, tile_x, tile_y"""

STREAM_FLAG_ALERTS_SQL = f"""{_FULL},
uploads AS (
  SELECT asset_source, asset_id, received_at, count(*) AS n, sum(low_performance) AS low FROM matches GROUP BY ALL
),
running AS (
  SELECT asset_source, asset_id, received_at AS alert_at, CAST(sum(n) OVER so_far AS BIGINT) AS observation_count,
         CAST(sum(low) OVER so_far AS BIGINT) AS low_performance_count
  FROM uploads WINDOW so_far AS (PARTITION BY asset_source, asset_id ORDER BY received_at)
)
SELECT *, low_performance_count / observation_count AS pct_low_performance FROM running
WHERE observation_count >= 20 AND low_performance_count / observation_count >= 0.3
QUALIFY row_number() OVER (PARTITION BY asset_source, asset_id ORDER BY alert_at) = 1"""

FAULT_GROUPS_SQL = f"""WITH RECURSIVE {_FULL.removeprefix("WITH ")},
priority AS (SELECT * FROM ranked WHERE asset_flag AND severity_tier IN ('Critical', 'High')),
links AS (
  SELECT a.rank_overall AS a, b.rank_overall AS b FROM priority a JOIN priority b
    ON {_distance('a.asset_latitude', 'a.asset_longitude', 'b.asset_latitude', 'b.asset_longitude')} <= 300
),
reached AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a)
SELECT p.asset_source, p.asset_id, p.severity_tier,
       first(m.asset_source ORDER BY m.layer_no, m.source_file, m.source_row) AS group_source,
       first(m.asset_id ORDER BY m.layer_no, m.source_file, m.source_row) AS group_asset_id,
       count(*) AS group_size, count(*) FILTER (m.severity_tier = 'Critical') AS group_critical_assets
FROM priority p JOIN reached r ON r.a = p.rank_overall JOIN priority m ON m.rank_overall = r.b
GROUP BY p.asset_source, p.asset_id, p.severity_tier"""

REBUILD_GOVERNED_READINGS_SQL = f"""WITH typed AS (
  SELECT {_num('Latitude')} AS Latitude, {_num('Longitude')} AS Longitude, {_num('Lux_mean')} AS Lux_mean,
         device_id, captured_at, received_at, upload_batch
  FROM lux_readings
),
kept AS (
  SELECT * FROM typed WHERE abs(Latitude) <= 90 AND abs(Longitude) <= 180 AND isfinite(Lux_mean)
  QUALIFY device_id IS NULL OR captured_at IS NULL OR row_number() OVER (
    PARTITION BY device_id, captured_at, Latitude, Longitude, Lux_mean ORDER BY received_at, upload_batch) = 1
),
cap AS (SELECT min(Lux_mean) AS lux FROM (FROM kept SELECT Lux_mean, cume_dist() OVER (ORDER BY Lux_mean) AS p) WHERE p >= 0.995),
capped AS (SELECT kept.*, least(Lux_mean, cap.lux) AS Lux_mean_capped FROM kept, cap),
cutoff AS (
  SELECT COALESCE(min(Lux_mean_capped), 0) AS lux
  FROM (FROM capped SELECT Lux_mean_capped, cume_dist() OVER (ORDER BY Lux_mean_capped) AS p WHERE Lux_mean_capped > 0)
  WHERE p >= 0.15
)
SELECT Latitude, Longitude, Lux_mean, Lux_mean_capped, CAST(Lux_mean_capped <= cutoff.lux AS BIGINT) AS low_performance,
       device_id, captured_at, received_at, upload_batch
FROM capped, cutoff"""

# Query name to reference SQL. Jobs whose returned rows equal a batch query's
# rows share its SQL.
SURVEY_PASSES_SQL = f"""{_FULL},
read AS (
  SELECT r.device_id, m.asset_source, m.asset_id, r.captured_at, m.low_performance, m.Lux_mean_capped
  FROM matches m JOIN readings_numbered r USING (rid)
  WHERE r.device_id IS NOT NULL AND r.captured_at IS NOT NULL
),
followed AS (
  SELECT *, captured_at - lag(captured_at) OVER w <= INTERVAL 300 SECOND AS goes_on
  FROM read WINDOW w AS (PARTITION BY device_id, asset_source, asset_id ORDER BY captured_at)
),
in_passes AS (
  SELECT *, count(*) FILTER (goes_on IS NOT TRUE) OVER w AS pass
  FROM followed WINDOW w AS (PARTITION BY device_id, asset_source, asset_id ORDER BY captured_at)
)
SELECT device_id, asset_source, asset_id, min(captured_at) AS started_at, max(captured_at) AS ended_at,
       count(*) AS reading_count, CAST(sum(low_performance) AS BIGINT) AS low_performance_count,
       avg(Lux_mean_capped) AS mean_lux_mean_capped
FROM in_passes GROUP BY device_id, asset_source, asset_id, pass"""

LOW_LIGHT_HOT_SPOTS_SQL = f"""{_FULL},
seen AS (SELECT *, pct_low_performance AS x FROM metrics WHERE observation_count >= 20),
area AS (SELECT count(*) AS n, avg(x) AS m, stddev_pop(x) AS s, min(x) < max(x) AS differ FROM seen),
near AS (
  SELECT a.asset_source, a.asset_id, a.x, count(*) AS k, avg(b.x) AS mean
  FROM seen a JOIN seen b
    ON {_distance('a.asset_latitude', 'a.asset_longitude', 'b.asset_latitude', 'b.asset_longitude')} <= 1000
  GROUP BY ALL
)
SELECT asset_source, asset_id, x AS pct_low_performance, k AS neighbour_count, mean AS neighbour_mean_pct_low,
       CASE WHEN k < n AND differ THEN k * (mean - m) / (s * sqrt((n * k - k * k) / (n - 1))) END AS z_score
FROM near, area"""

REFERENCE_SQL = {
    "clean_readings": CLEAN_READINGS_SQL,
    "rejected_readings": REJECTED_READINGS_SQL,
    "flag_value_profile": FLAG_VALUE_PROFILE_SQL,
    "reading_profile": READING_PROFILE_SQL,
    "exclude_service_meters": EXCLUDE_SERVICE_METERS_SQL,
    "standardize_layers": STANDARDIZE_LAYERS_SQL,
    "asset_registry": ASSET_REGISTRY_SQL,
    "registry_rejects": REGISTRY_REJECTS_SQL,
    "registry_funnel": REGISTRY_FUNNEL_SQL,
    "shared_asset_ids": SHARED_ASSET_IDS_SQL,
    "co_located_assets": CO_LOCATED_ASSETS_SQL,
    "nearest_join": NEAREST_JOIN_SQL,
    "unmatched_readings": UNMATCHED_READINGS_SQL,
    "unsurveyed_assets": UNSURVEYED_ASSETS_SQL,
    "asset_stats": ASSET_STATS_SQL,
    "asset_metrics": ASSET_METRICS_SQL,
    "match_funnel": MATCH_FUNNEL_SQL,
    "upload_batch_profile": UPLOAD_BATCH_PROFILE_SQL,
    "asset_flags": ASSET_FLAGS_SQL,
    "severity_tiers": SEVERITY_TIERS_SQL,
    "ranked_assets": RANKED_ASSETS_SQL,
    "priority_assets": PRIORITY_ASSETS_SQL,
    "top_assets": TOP_ASSETS_SQL,
    "top_assets_per_source": TOP_ASSETS_PER_SOURCE_SQL,
    "example_asset": EXAMPLE_ASSET_SQL,
    "risk_counts": RISK_COUNTS_SQL,
    "tier_summary": TIER_SUMMARY_SQL,
    "source_summary": SOURCE_SUMMARY_SQL,
    "chart_series": CHART_SERIES_SQL,
    "map_points": MAP_POINTS_SQL,
    "map_center": MAP_CENTER_SQL,
    "flagged_asset_readings": FLAGGED_ASSET_READINGS_SQL,
    "threshold_sensitivity": THRESHOLD_SENSITIVITY_SQL,
    "tolerance_sensitivity": TOLERANCE_SENSITIVITY_SQL,
    "device_quality_profile": DEVICE_QUALITY_PROFILE_SQL,
    "merge_stored_stats": MERGE_STORED_STATS_SQL,
    "rescore_from_stats": RESCORE_FROM_STATS_SQL,
    "tier_changes": TIER_CHANGES_SQL,
    "ingest_readings": CLEAN_READINGS_SQL,
    "ingest_asset_layers": ASSET_REGISTRY_SQL,
    "prioritize_assets": RANKED_ASSETS_SQL,
    "stream_asset_stats": ASSET_STATS_SQL,
    "stream_reading_counters": READING_COUNTERS_SQL,
    "stream_ranked_assets": RANKED_ASSETS_SQL,
    "stream_upload_batch_profile": UPLOAD_BATCH_PROFILE_SQL,
    "risk_summary": RISK_SUMMARY_SQL,
    "validation_report": VALIDATION_REPORT_SQL,
    "asset_trend": ASSET_TREND_SQL,
    "outage_episodes": OUTAGE_EPISODES_SQL,
    "stream_flag_alerts": STREAM_FLAG_ALERTS_SQL,
    "fault_groups": FAULT_GROUPS_SQL,
    "rebuild_governed_readings": REBUILD_GOVERNED_READINGS_SQL,
    "light_level_tiles": LIGHT_LEVEL_TILES_SQL,
    "survey_passes": SURVEY_PASSES_SQL,
    "low_light_hot_spots": LOW_LIGHT_HOT_SPOTS_SQL,
}
