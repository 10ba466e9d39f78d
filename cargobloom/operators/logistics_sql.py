"""DuckDB statements of the shipment, calendar, filter, alert and logistics reports under the
standard settings, over the raw tables. The tests compare the Spark reports with them.
"""

import datetime as dt

from cargobloom.functions.isoweek import monday_of, shift_week
from cargobloom.operators.commercial_sql import (
    LOAD_TARGETS_CTE, RESOLVED_CTE, pct_sql, top_share_sql, week_label_sql, week_start_sql,
)
from cargobloom.operators.logistics import horizon_weeks
from cargobloom.plans.settings import STANDARD as S
from cargobloom.sources.order_lines_sql import NORMALIZED_LINES_CTES, strip_sql

_EXCL = ", ".join(f"'{c}'" for c in S.excluded)
_KEY_OK = ("customer_name IS NOT NULL AND delivery_year IS NOT NULL AND delivery_week IS NOT NULL "
           "AND supply_source_name IS NOT NULL AND iata_code IS NOT NULL")
_KEY = f"(CASE WHEN {_KEY_OK} THEN (customer_name, delivery_year, delivery_week, supply_source_name, iata_code) END)"


def _q(body: str, *ctes: str) -> str:
    extra = "".join(f",\n{c}" for c in ctes)
    return f"WITH {NORMALIZED_LINES_CTES}{extra}\n{body}"


_MEASURES = f"""CAST(COUNT(DISTINCT {_KEY}) AS BIGINT) AS ships, CAST(COUNT(*) AS BIGINT) AS lines,
  CAST(COALESCE(SUM(total_quantity), 0) AS DECIMAL(28,4)) AS units,
  CAST(COALESCE(SUM(total_price), 0) AS DECIMAL(28,4)) AS fob"""

# Shipments and calendar

SHIPMENT_IDS_SQL = _q("""
SELECT customer_name, delivery_year, delivery_week, supply_source_name, iata_code,
       any_value(shipment_id) AS shipment_id, CAST(COUNT(*) AS BIGINT) AS n_lines
FROM lines GROUP BY ALL""")

SHIPMENT_SUMMARY_SQL = _q(f"""
SELECT shipment_id, customer_name, delivery_year, delivery_week, supply_source_name, iata_code, country,
  CAST(COUNT(*) AS BIGINT) AS lines, CAST(SUM(total_quantity) AS DECIMAL(28,4)) AS units,
  CAST(SUM(total_price) AS DECIMAL(28,4)) AS fob, {_KEY_OK} AS complete
FROM lines GROUP BY shipment_id, customer_name, delivery_year, delivery_week, supply_source_name, iata_code, country""")

SHIPMENT_COUNT_SQL = _q(f"""
SELECT CAST(COUNT(DISTINCT {_KEY}) AS BIGINT) AS ships, CAST(COUNT(DISTINCT shipment_id) AS BIGINT) AS shipment_ids,
       CAST(COUNT(*) AS BIGINT) AS lines FROM lines""")

ISO_WEEK_CALENDAR_SQL = _q(f"""
SELECT delivery_year, delivery_week, {week_start_sql('delivery_year', 'delivery_week')} AS week_start,
       {week_label_sql('delivery_year', 'delivery_week')} AS week_label
FROM (SELECT DISTINCT delivery_year, delivery_week FROM lines)""")

SHIFT_ISO_WEEK_SQL = _q(f"""
SELECT delivery_year, delivery_week, CAST(delta AS INTEGER) AS delta,
  CAST(isoyear(ws + INTERVAL (7 * delta) DAY) AS INTEGER) AS shifted_year,
  CAST(week(ws + INTERVAL (7 * delta) DAY) AS INTEGER) AS shifted_week
FROM (SELECT delivery_year, delivery_week, {week_start_sql('delivery_year', 'delivery_week')} AS ws
      FROM (SELECT DISTINCT delivery_year, delivery_week FROM lines)) c,
     (SELECT unnest([-1, 0, 1, 2, 3]) AS delta) d
WHERE ws IS NOT NULL""")

DIMENSION_VALUES_SQL = _q(f"""
SELECT dimension, value, CAST(row_number() OVER (PARTITION BY dimension ORDER BY value) AS INTEGER) AS rank
FROM (
  SELECT DISTINCT 'year' AS dimension, CAST(delivery_year AS VARCHAR) AS value FROM lines WHERE delivery_year IS NOT NULL
  UNION SELECT 'customer', customer_name FROM lines WHERE customer_name IS NOT NULL
  UNION SELECT 'country', country FROM lines WHERE country NOT IN ({_EXCL})
  UNION SELECT 'crop', {strip_sql('crop_name')} FROM lines WHERE {strip_sql('crop_name')} <> ''
  UNION SELECT 'origin', supply_source_name FROM lines WHERE supply_source_name IS NOT NULL)""")

# Filters

WEEK_LINES_SQL = _q(f"SELECT * FROM lines WHERE delivery_year = {S.alert_year} AND delivery_week = {S.alert_week}")
YTD_LINES_SQL = _q(f"SELECT * FROM lines WHERE delivery_year = {S.alert_year} AND delivery_week <= {S.alert_week}")
ORIGIN_CUSTOMER_LINES_SQL = _q("SELECT * FROM lines WHERE supply_source_name IN ('Finca Altavista', 'El Trébol')")

# Alerts

AY, AW = S.alert_year, S.alert_week
_DET = f"det AS (SELECT * FROM lines WHERE country NOT IN ({_EXCL}))"

ALERT_CUSTOMER_DECLINE_SQL = _q(f"""
SELECT customer_name AS customer, countries, fob_cur, fob_prev, {pct_sql('fob_cur', 'fob_prev')} AS change_pct,
  CAST(fob_prev - fob_cur AS DECIMAL(28,4)) AS gap,
  CASE WHEN (fob_cur - fob_prev) * 100 <= -50 * fob_prev THEN 'critical' ELSE 'warning' END AS severity
FROM (
  SELECT customer_name,
    CAST(COALESCE(SUM(CASE WHEN delivery_year = {AY} THEN total_price END), 0) AS DECIMAL(28,4)) AS fob_cur,
    CAST(COALESCE(SUM(CASE WHEN delivery_year = {AY - 1} THEN total_price END), 0) AS DECIMAL(28,4)) AS fob_prev,
    array_to_string(list_sort(list_distinct(list(CASE WHEN delivery_year = {AY} THEN country END))), ', ') AS countries
  FROM det WHERE customer_name IS NOT NULL AND delivery_year IN ({AY}, {AY - 1}) AND delivery_week <= {AW}
  GROUP BY customer_name HAVING COUNT(*) FILTER (WHERE delivery_year = {AY}) > 0
  ORDER BY fob_cur DESC, customer_name LIMIT 20)
WHERE fob_prev > 0 AND (fob_cur - fob_prev) * 100 <= -20 * fob_prev""", _DET)

_BEHIND = f"""behind AS (
  SELECT country, target_pct, full_year_target, required_by_now, fob_cur,
    CAST(fob_cur AS DOUBLE) / full_year_target * 100 AS pct_done, pace_ratio,
    required_by_now - CAST(fob_cur AS DOUBLE) AS gap,
    CASE WHEN pace_ratio < 0.7 THEN 'critical' ELSE 'warning' END AS severity
  FROM (SELECT *, CAST(fob_cur AS DOUBLE) / required_by_now AS pace_ratio FROM (
    SELECT *, full_year_target * {AW} / 52.0 AS required_by_now FROM (
      SELECT r.country, r.target_pct, CAST(COALESCE(p.prev_full, 0) AS DECIMAL(28,4)) AS prev_full,
        CAST(COALESCE(p.fob_cur, 0) AS DECIMAL(28,4)) AS fob_cur,
        CAST(COALESCE(p.prev_full, 0) AS DOUBLE) * (1 + r.target_pct / 100) AS full_year_target
      FROM resolved r LEFT JOIN (
        SELECT country, SUM(CASE WHEN delivery_year = {AY} AND delivery_week <= {AW} THEN total_price END) AS fob_cur,
               SUM(CASE WHEN delivery_year = {AY - 1} THEN total_price END) AS prev_full
        FROM det GROUP BY country) p USING (country)
      WHERE r.target_pct <> 0)))
  WHERE prev_full > 0 AND required_by_now > 0 AND pace_ratio < 0.9
    AND EXISTS (SELECT 1 FROM lines WHERE delivery_year = {AY} AND delivery_week <= {AW}))"""

ALERT_BEHIND_TARGET_SQL = _q("SELECT * FROM behind", _DET, LOAD_TARGETS_CTE, RESOLVED_CTE, _BEHIND)

_MISSING = f"""missing AS (
  SELECT country, CAST(CASE WHEN f1 > 0 THEN {AY - 1} ELSE {AY - 2} END AS INTEGER) AS year_referenced,
    CAST(CASE WHEN f1 > 0 THEN f1 ELSE f2 END AS DECIMAL(28,4)) AS prev_fob,
    CAST(CASE WHEN f1 > 0 THEN s1 ELSE s2 END AS BIGINT) AS prev_ships, {AW} AS iso_week
  FROM (SELECT country,
          COUNT(*) FILTER (WHERE delivery_year = {AY}) AS now_lines,
          COALESCE(SUM(total_price) FILTER (WHERE delivery_year = {AY - 1}), 0) AS f1,
          COUNT(DISTINCT shipment_id) FILTER (WHERE delivery_year = {AY - 1}) AS s1,
          COALESCE(SUM(total_price) FILTER (WHERE delivery_year = {AY - 2}), 0) AS f2,
          COUNT(DISTINCT shipment_id) FILTER (WHERE delivery_year = {AY - 2}) AS s2
        FROM det WHERE delivery_week = {AW} AND delivery_year IN ({AY}, {AY - 1}, {AY - 2}) GROUP BY country)
  WHERE now_lines = 0 AND (f1 > 0 OR f2 > 0))"""

ALERT_MISSING_WEEK_SQL = _q("SELECT * FROM missing", _DET, _MISSING)

_NEWREP = f"""newrep AS (
  SELECT customer_name AS customer, first_week, last_week, {AW} - last_week AS weeks_since_last, fob, countries
  FROM (SELECT customer_name, min(delivery_week) AS first_week, max(delivery_week) AS last_week,
          COUNT(DISTINCT delivery_week) AS nweeks, CAST(SUM(total_price) AS DECIMAL(28,4)) AS fob,
          array_to_string(list_sort(list_distinct(list(country))), ', ') AS countries
        FROM det d WHERE customer_name IS NOT NULL AND delivery_year = {AY} AND delivery_week <= {AW}
          AND NOT EXISTS (SELECT 1 FROM lines l WHERE l.customer_name = d.customer_name AND l.delivery_year < {AY})
        GROUP BY customer_name)
  WHERE nweeks = 1 AND first_week >= {max(1, AW - 8)} AND {AW} - last_week >= 2)"""

ALERT_NEW_NO_REPEAT_SQL = _q("SELECT * FROM newrep", _DET, _NEWREP)

_CONC = f"""ytdw AS (SELECT * FROM det WHERE delivery_year IN ({AY}, {AY - 1}) AND delivery_week <= {AW}),
shares AS ({top_share_sql('ytdw')}),
conc AS (
  SELECT c.share_pct AS current_share, p.share_pct AS previous_share, c.share_pct - p.share_pct AS delta_pp,
    c.top_customers, {AY} AS year_cur, {AY - 1} AS year_prev, 5 AS top_n
  FROM (SELECT * FROM shares WHERE delivery_year = {AY}) c, (SELECT * FROM shares WHERE delivery_year = {AY - 1}) p
  WHERE c.share_pct - p.share_pct >= 5)"""

ALERT_CONCENTRATION_SQL = _q("SELECT * FROM conc", _DET, _CONC)

_DECLINE = "decline AS (" + ALERT_CUSTOMER_DECLINE_SQL.split(_DET, 1)[1].strip() + ")"

_FEED = f"""feed AS (
  SELECT 1 AS seq, 'customer_decline' AS category, severity, customer AS subject, change_pct AS metric FROM decline
  UNION ALL SELECT 2, 'behind_target', severity, country, pace_ratio FROM behind
  UNION ALL SELECT 3, 'missing_week', 'info', country, CAST(prev_fob AS DOUBLE) FROM missing
  UNION ALL SELECT 4, 'new_no_repeat', 'warning', customer, CAST(fob AS DOUBLE) FROM newrep
  UNION ALL SELECT 5, 'concentration', 'warning', array_to_string(top_customers, ', '), delta_pp FROM conc)"""

_ALL = (_DET, LOAD_TARGETS_CTE, RESOLVED_CTE, _BEHIND, _MISSING, _NEWREP, _CONC, _DECLINE, _FEED)

ALERT_FEED_SQL = _q("SELECT CAST(seq AS INTEGER) AS seq, category, severity, subject, CAST(metric AS DOUBLE) AS metric FROM feed", *_ALL)

ALERT_SUMMARY_SQL = _q("""
SELECT CAST(COUNT(*) FILTER (WHERE category = 'customer_decline') AS BIGINT) AS customer_decline,
  CAST(COUNT(*) FILTER (WHERE category = 'behind_target') AS BIGINT) AS behind_target,
  CAST(COUNT(*) FILTER (WHERE category = 'missing_week') AS BIGINT) AS missing_week,
  CAST(COUNT(*) FILTER (WHERE category = 'new_no_repeat') AS BIGINT) AS new_no_repeat,
  CAST(COUNT(*) FILTER (WHERE category = 'concentration') AS BIGINT) AS concentration,
  CAST(COUNT(*) AS BIGINT) AS total,
  CASE WHEN COUNT(*) FILTER (WHERE category = 'concentration') > 0 THEN 'RISE' ELSE 'OK' END AS concentration_status,
  max(metric) FILTER (WHERE category = 'concentration') AS concentration_delta
FROM feed""", *_ALL)

# Logistics

LY, LW = S.logistics_year, S.logistics_week
_STAGES = " UNION ALL ".join(
    f"SELECT {d} AS week_offset, '{stage}' AS stage, {y} AS delivery_year, {w} AS delivery_week"
    for d, stage, y, w in horizon_weeks(LY, LW)
)
_HZ = f"""stages AS ({_STAGES}),
hz AS (SELECT l.*, CAST(s.week_offset AS INTEGER) AS week_offset, s.stage FROM lines l
       JOIN stages s ON l.delivery_year = s.delivery_year AND l.delivery_week = s.delivery_week)"""

HORIZON_LINES_SQL = _q("SELECT * FROM hz", _HZ)

HORIZON_KPIS_SQL = _q(f"SELECT {_MEASURES}, CAST(COUNT(DISTINCT country) AS BIGINT) AS countries FROM hz", _HZ)

HORIZON_WEEKLY_BREAKDOWN_SQL = _q(f"""
SELECT CAST(s.week_offset AS INTEGER) AS week_offset, s.stage, CAST(s.delivery_year AS INTEGER) AS delivery_year,
  CAST(s.delivery_week AS INTEGER) AS delivery_week, {week_label_sql('s.delivery_year', 's.delivery_week')} AS week_label,
  COALESCE(m.ships, 0) AS ships, COALESCE(m.lines, 0) AS lines,
  COALESCE(m.units, 0) AS units, COALESCE(m.fob, 0) AS fob, COALESCE(m.countries, 0) AS countries
FROM stages s LEFT JOIN (SELECT week_offset, {_MEASURES}, CAST(COUNT(DISTINCT country) AS BIGINT) AS countries
                         FROM hz GROUP BY week_offset) m USING (week_offset)""", _HZ)

DESTINATION_BREAKDOWN_SQL = _q("""
SELECT country, iata_code, CAST(COUNT(DISTINCT shipment_id) AS BIGINT) AS ships, CAST(COUNT(*) AS BIGINT) AS lines,
  CAST(SUM(total_quantity) AS DECIMAL(28,4)) AS units, CAST(SUM(total_price) AS DECIMAL(28,4)) AS fob
FROM hz GROUP BY country, iata_code""", _HZ)

def destination_drilldown_sql(offset: int) -> str:
    """Country -> airport -> shipment drill-down of the horizon week at `offset`."""
    return _q(f"""
SELECT 'country' AS level, country, NULL AS iata_code, NULL AS shipment_id, {_MEASURES} FROM wk GROUP BY country
UNION ALL SELECT 'airport', country, iata_code, NULL, {_MEASURES} FROM wk GROUP BY country, iata_code
UNION ALL SELECT 'shipment', country, iata_code, shipment_id, {_MEASURES} FROM wk GROUP BY country, iata_code, shipment_id""",
              _HZ, f"wk AS (SELECT * FROM hz WHERE week_offset = {offset})")


DESTINATION_DRILLDOWN_SQL = destination_drilldown_sql(0)

SHIPMENT_LINE_DETAIL_SQL = _q("""
SELECT shipment_id, country, iata_code, crop_name, variety_name, product, total_quantity, total_price, order_type
FROM hz WHERE week_offset = 0""", _HZ)

_oy, _ow = shift_week(LY, LW, -1)
_HCUT = monday_of(_oy, _ow)
_ly, _lw = shift_week(LY, LW, 3)
_FCUT = monday_of(_ly, _lw) + dt.timedelta(days=6)
_HIST = f"""hist AS (SELECT * FROM (SELECT *, {week_start_sql('delivery_year', 'delivery_week')} AS week_start FROM lines
         WHERE delivery_year IN ({LY}, {LY - 1})) WHERE week_start < DATE '{_HCUT}')"""
_FUT = f"""fut AS (SELECT * FROM (SELECT *, {week_start_sql('delivery_year', 'delivery_week')} AS week_start FROM lines)
        WHERE week_start > DATE '{_FCUT}')"""

HISTORY_LINES_SQL = _q("SELECT * FROM hist", _HIST)

HISTORY_KPIS_SQL = _q(f"""
SELECT delivery_year, {_MEASURES}, CAST(COUNT(DISTINCT delivery_week) AS BIGINT) AS weeks FROM hist GROUP BY delivery_year""",
    _HIST)

_W = "CAST(COUNT(DISTINCT delivery_week) AS BIGINT) AS weeks"


def history_drilldown_sql(year: int) -> str:
    """Country -> airport -> week -> shipment drill-down of one history year."""
    return _q(f"""
SELECT 'country' AS level, country, NULL AS iata_code, CAST(NULL AS INTEGER) AS delivery_week, NULL AS shipment_id, {_MEASURES}, {_W} FROM h GROUP BY country
UNION ALL SELECT 'airport', country, iata_code, NULL, NULL, {_MEASURES}, {_W} FROM h GROUP BY country, iata_code
UNION ALL SELECT 'week', country, iata_code, delivery_week, NULL, {_MEASURES}, {_W} FROM h GROUP BY country, iata_code, delivery_week
UNION ALL SELECT 'shipment', country, iata_code, delivery_week, shipment_id, {_MEASURES}, {_W} FROM h
  GROUP BY country, iata_code, delivery_week, shipment_id""",
              _HIST, f"h AS (SELECT * FROM hist WHERE delivery_year = {year})")


HISTORY_DRILLDOWN_SQL = history_drilldown_sql(S.history_year)

FUTURE_LINES_SQL = _q("SELECT * FROM fut", _FUT)

FUTURE_KPIS_SQL = _q(f"SELECT {_MEASURES}, CAST(COUNT(DISTINCT delivery_week) AS BIGINT) AS weeks_ahead FROM fut", _FUT)

FUTURE_DRILLDOWN_SQL = _q(f"""
SELECT 'country' AS level, country, CAST(NULL AS INTEGER) AS delivery_year, CAST(NULL AS INTEGER) AS delivery_week,
  NULL AS shipment_id, NULL AS iata_code, {_MEASURES} FROM fut GROUP BY country
UNION ALL SELECT 'week', country, delivery_year, delivery_week, NULL, NULL, {_MEASURES} FROM fut
  GROUP BY country, delivery_year, delivery_week
UNION ALL SELECT 'shipment', country, delivery_year, delivery_week, shipment_id, any_value(iata_code), {_MEASURES} FROM fut
  GROUP BY country, delivery_year, delivery_week, shipment_id""", _FUT)

# Alert counts for every as-of week: each detector written once with the as-of week W as a column.

_WEEKS = "ws AS (SELECT CAST(range AS INTEGER) AS W FROM range(1, 53))"

_BF = f"""bf1 AS (
  SELECT W, COUNT(*) AS alerts, COUNT(*) FILTER (WHERE (cur - prev) * 100 <= -50 * prev) AS critical FROM (
    SELECT *, row_number() OVER (PARTITION BY W ORDER BY cur DESC, customer_name) AS r FROM (
      SELECT W, customer_name,
        COALESCE(SUM(total_price) FILTER (WHERE delivery_year = {AY}), 0) AS cur,
        COALESCE(SUM(total_price) FILTER (WHERE delivery_year = {AY - 1}), 0) AS prev,
        COUNT(*) FILTER (WHERE delivery_year = {AY}) AS n_cur
      FROM det JOIN ws ON delivery_week <= W
      WHERE customer_name IS NOT NULL AND delivery_year IN ({AY}, {AY - 1})
      GROUP BY W, customer_name) WHERE n_cur > 0)
  WHERE r <= 20 AND prev > 0 AND (cur - prev) * 100 <= -20 * prev GROUP BY W),
bf2 AS (
  SELECT W, COUNT(*) AS alerts, COUNT(*) FILTER (WHERE ratio < 0.7) AS critical FROM (
    SELECT ws.W, r.country, CAST(COALESCE(c.fob, 0) AS DOUBLE) / (CAST(p.prev_full AS DOUBLE)
             * (1 + r.target_pct / 100) * ws.W / 52.0) AS ratio,
           CAST(p.prev_full AS DOUBLE) * (1 + r.target_pct / 100) * ws.W / 52.0 AS req
    FROM resolved r CROSS JOIN ws
    JOIN (SELECT country, SUM(total_price) AS prev_full FROM det WHERE delivery_year = {AY - 1} GROUP BY 1) p
      USING (country)
    LEFT JOIN (SELECT ws.W, country, SUM(total_price) AS fob FROM det JOIN ws ON delivery_week <= ws.W
               WHERE delivery_year = {AY} GROUP BY 1, 2) c ON c.W = ws.W AND c.country = r.country
    WHERE r.target_pct <> 0 AND p.prev_full > 0
      AND EXISTS (SELECT 1 FROM lines WHERE delivery_year = {AY} AND delivery_week <= ws.W))
  WHERE req > 0 AND ratio < 0.9 GROUP BY W),
bf3 AS (
  SELECT W, COUNT(*) AS alerts, 0 AS critical FROM (
    SELECT delivery_week AS W, country FROM det WHERE delivery_year IN ({AY}, {AY - 1}, {AY - 2})
      AND delivery_week BETWEEN 1 AND 52
    GROUP BY delivery_week, country
    HAVING COUNT(*) FILTER (WHERE delivery_year = {AY}) = 0
       AND (COALESCE(SUM(total_price) FILTER (WHERE delivery_year = {AY - 1}), 0) > 0
            OR COALESCE(SUM(total_price) FILTER (WHERE delivery_year = {AY - 2}), 0) > 0))
  GROUP BY W),
bf4 AS (
  SELECT W, COUNT(*) AS alerts, 0 AS critical FROM (
    SELECT W, customer_name, min(delivery_week) AS f, max(delivery_week) AS l
    FROM det d JOIN ws ON delivery_week <= W
    WHERE customer_name IS NOT NULL AND delivery_year = {AY}
      AND NOT EXISTS (SELECT 1 FROM lines o WHERE o.customer_name = d.customer_name AND o.delivery_year < {AY})
    GROUP BY W, customer_name)
  WHERE f = l AND f >= greatest(1, W - 8) AND W - l >= 2 GROUP BY W),
bfy AS (
  SELECT W, delivery_year, SUM(total_price) AS total FROM det JOIN ws ON delivery_week <= W
  WHERE delivery_year IN ({AY}, {AY - 1}) GROUP BY 1, 2),
bfc AS (
  SELECT W, delivery_year, SUM(fob) AS top_fob FROM (
    SELECT *, row_number() OVER (PARTITION BY W, delivery_year ORDER BY fob DESC, customer_name) AS r FROM (
      SELECT W, delivery_year, customer_name, SUM(total_price) AS fob FROM det JOIN ws ON delivery_week <= W
      WHERE delivery_year IN ({AY}, {AY - 1}) AND customer_name IS NOT NULL GROUP BY 1, 2, 3))
  WHERE r <= 5 GROUP BY 1, 2),
bfs AS (
  SELECT y.W, y.delivery_year, CAST(COALESCE(c.top_fob, 0) AS DOUBLE) / CAST(y.total AS DOUBLE) * 100 AS share
  FROM bfy y LEFT JOIN bfc c USING (W, delivery_year) WHERE y.total > 0),
bf5 AS (
  SELECT a.W, COUNT(*) AS alerts, 0 AS critical FROM bfs a JOIN bfs b ON a.W = b.W
  WHERE a.delivery_year = {AY} AND b.delivery_year = {AY - 1} AND a.share - b.share >= 5 GROUP BY a.W)"""

ALERT_BACKFILL_SQL = _q(f"""
SELECT ws.W AS as_of_week, c.category, CAST(COALESCE(n.alerts, 0) AS BIGINT) AS alerts,
       CAST(COALESCE(n.critical, 0) AS BIGINT) AS critical
FROM ws CROSS JOIN (SELECT unnest(['customer_decline', 'behind_target', 'missing_week', 'new_no_repeat',
                                   'concentration']) AS category) c
LEFT JOIN (SELECT W, 'customer_decline' AS category, alerts, critical FROM bf1
           UNION ALL SELECT W, 'behind_target', alerts, critical FROM bf2
           UNION ALL SELECT W, 'missing_week', alerts, critical FROM bf3
           UNION ALL SELECT W, 'new_no_repeat', alerts, critical FROM bf4
           UNION ALL SELECT W, 'concentration', alerts, critical FROM bf5) n
  ON n.W = ws.W AND n.category = c.category""", _DET, LOAD_TARGETS_CTE, RESOLVED_CTE, _WEEKS, _BF)
