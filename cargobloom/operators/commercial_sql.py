"""DuckDB statements of the commercial, customer, target, product and seasonality reports
under the standard settings, over the raw tables. The tests compare the Spark
reports with them.
"""

from cargobloom.plans.settings import STANDARD as S
from cargobloom.sources.order_lines_sql import NORMALIZED_LINES_CTES, strip_sql

Y = max(S.commercial_years)
W = S.commercial_week
_YEARS = ", ".join(str(y) for y in S.commercial_years)
_EXCL = ", ".join(f"'{c}'" for c in S.excluded)

SCOPE_CTE = f"""scoped AS (
  SELECT * FROM lines
  WHERE delivery_year IN ({_YEARS}) AND country NOT IN ({_EXCL}) AND delivery_week <= {W}
)"""


def _q(body: str, *ctes: str) -> str:
    extra = "".join(f",\n{c}" for c in ctes)
    return f"WITH {NORMALIZED_LINES_CTES},\n{SCOPE_CTE}{extra}\n{body}"


def pct_sql(cur: str, prev: str) -> str:
    return f"(CASE WHEN {prev} <> 0 THEN CAST({cur} - {prev} AS DOUBLE) / CAST({prev} AS DOUBLE) * 100 END)"


def status_sql(pct: str, cur: str) -> str:
    return (f"(CASE WHEN {pct} IS NULL THEN 'New' WHEN {cur} = 0 THEN 'Lost' "
            f"WHEN {pct} >= 15 THEN 'Strong growth' WHEN {pct} >= 3 THEN 'Growing' "
            f"WHEN {pct} >= -5 THEN 'Stable' WHEN {pct} >= -20 THEN 'Declining' ELSE 'At risk' END)")


def _sum(cond: str, col: str = "total_price") -> str:
    return f"CAST(COALESCE(SUM(CASE WHEN {cond} THEN {col} END), 0) AS DECIMAL(28,4))"


COMMERCIAL_SCOPE_SQL = _q("SELECT * FROM scoped")

EXCLUDE_MARKETS_SQL = f"WITH {NORMALIZED_LINES_CTES} SELECT * FROM lines WHERE country NOT IN ({_EXCL})"

CROP_LINES_SQL = _q(f"""
SELECT * REPLACE ({strip_sql('crop_name')} AS crop_name) FROM scoped
WHERE {strip_sql('crop_name')} <> ''""")

YOY_KPIS_SQL = _q(f"""
SELECT
  CAST(COUNT(DISTINCT CASE WHEN delivery_year = {Y} THEN k END) AS BIGINT) AS ships_cur,
  CAST(COUNT(DISTINCT CASE WHEN delivery_year = {Y - 1} THEN k END) AS BIGINT) AS ships_prev,
  {pct_sql(f"COUNT(DISTINCT CASE WHEN delivery_year = {Y} THEN k END)", f"COUNT(DISTINCT CASE WHEN delivery_year = {Y - 1} THEN k END)")} AS ships_pct,
  {_sum(f"delivery_year = {Y}")} AS fob_cur,
  {_sum(f"delivery_year = {Y - 1}")} AS fob_prev,
  {pct_sql(_sum(f"delivery_year = {Y}"), _sum(f"delivery_year = {Y - 1}"))} AS fob_pct,
  {_sum(f"delivery_year = {Y}", "total_quantity")} AS units_cur,
  {_sum(f"delivery_year = {Y - 1}", "total_quantity")} AS units_prev,
  {pct_sql(_sum(f"delivery_year = {Y}", "total_quantity"), _sum(f"delivery_year = {Y - 1}", "total_quantity"))} AS units_pct,
  CAST(COUNT(DISTINCT CASE WHEN delivery_year = {Y} THEN customer_name END) AS BIGINT) AS customers_cur
FROM (SELECT *, CASE WHEN customer_name IS NOT NULL AND delivery_year IS NOT NULL AND delivery_week IS NOT NULL
                      AND supply_source_name IS NOT NULL AND iata_code IS NOT NULL
                 THEN (customer_name, delivery_year, delivery_week, supply_source_name, iata_code) END AS k
      FROM scoped)""")

WEEKLY_TREND_SQL = _q("""
SELECT delivery_year, delivery_week, CAST(SUM(total_price) AS DECIMAL(28,4)) AS fob
FROM scoped WHERE delivery_week IS NOT NULL GROUP BY 1, 2""")

COUNTRY_YEAR_TOTALS_SQL = _q(f"""
SELECT p.country, p.delivery_year, p.fob, p.ships, CAST(COALESCE(r.rank0, 999) AS INTEGER) AS sort_key
FROM per p LEFT JOIN ranked r USING (country)""",
    """per AS (SELECT country, delivery_year, CAST(SUM(total_price) AS DECIMAL(28,4)) AS fob,
                 CAST(COUNT(DISTINCT shipment_id) AS BIGINT) AS ships FROM scoped GROUP BY 1, 2)""",
    f"""ranked AS (SELECT country, row_number() OVER (ORDER BY fob DESC, country) - 1 AS rank0
                  FROM per WHERE delivery_year = {Y})""")

YEAR_PIVOT_SQL = _q("SELECT country, " + ", ".join(
    f"{_sum(f'delivery_year = {y}')} AS fob_{y}" for y in sorted(S.commercial_years)
) + " FROM scoped GROUP BY country")


def _three_year(keys: str, where: str = "TRUE") -> str:
    return f"""
SELECT {keys},
  CAST(COUNT(DISTINCT CASE WHEN delivery_year = {Y} THEN shipment_id END) AS BIGINT) AS ships_cur,
  CAST(COUNT(DISTINCT CASE WHEN delivery_year = {Y - 1} THEN shipment_id END) AS BIGINT) AS ships_prev,
  CAST(COUNT(DISTINCT CASE WHEN delivery_year = {Y - 2} THEN shipment_id END) AS BIGINT) AS ships_prev2,
  {_sum(f"delivery_year = {Y}")} AS fob_cur,
  {_sum(f"delivery_year = {Y - 1}")} AS fob_prev,
  {_sum(f"delivery_year = {Y - 2}")} AS fob_prev2,
  {_sum(f"delivery_year = {Y}", "total_quantity")} AS units_cur
FROM scoped WHERE {where} GROUP BY {keys}"""


COUNTRY_STATUS_SQL = _q(f"""
SELECT country, ships_cur, ships_prev, ships_prev2, fob_cur, fob_prev, fob_prev2,
  {pct_sql('fob_cur', 'fob_prev')} AS pct_vs_prev, {pct_sql('fob_cur', 'fob_prev2')} AS pct_vs_prev2,
  {status_sql(pct_sql('fob_cur', 'fob_prev'), 'fob_cur')} AS status
FROM ({_three_year('country')})""")

CUSTOMER_COUNTRY_STATUS_SQL = _q(f"""
SELECT country, customer_name, fob_cur, fob_prev, fob_prev2,
  {pct_sql('fob_cur', 'fob_prev')} AS pct_vs_prev, {pct_sql('fob_cur', 'fob_prev2')} AS pct_vs_prev2,
  ships_cur, ships_prev, units_cur,
  {status_sql(pct_sql('fob_cur', 'fob_prev'), 'fob_cur')} AS status
FROM ({_three_year('country, customer_name', 'customer_name IS NOT NULL')})""")

COUNTRY_PANEL_TOTALS_SQL = _q(f"""
SELECT country,
  CAST(COUNT(DISTINCT CASE WHEN delivery_year = {Y} AND customer_name IS NOT NULL THEN shipment_id END) AS BIGINT) AS ships,
  {_sum(f"delivery_year = {Y} AND customer_name IS NOT NULL")} AS fob
FROM scoped GROUP BY country""")

GROWTH_FOCUS_SQL = _q(f"""
SELECT country,
  CASE WHEN status IN ('Declining', 'At risk', 'Lost') THEN 'Needs attention'
       WHEN status IN ('Growing', 'Strong growth') THEN 'Growing markets'
       WHEN status = 'New' THEN 'New markets' END AS bucket,
  status, pct_vs_prev
FROM (SELECT country, {pct_sql('fob_cur', 'fob_prev')} AS pct_vs_prev,
             {status_sql(pct_sql('fob_cur', 'fob_prev'), 'fob_cur')} AS status
      FROM ({_three_year('country')}))
WHERE status <> 'Stable'""")

TOP_CUSTOMERS_PER_COUNTRY_SQL = _q(f"""
SELECT country, customer_name, fob, CAST(rank AS INTEGER) AS rank FROM (
  SELECT country, customer_name, fob,
         row_number() OVER (PARTITION BY country ORDER BY fob DESC, customer_name) AS rank
  FROM (SELECT country, customer_name, CAST(SUM(total_price) AS DECIMAL(28,4)) AS fob FROM scoped
        WHERE delivery_year = {Y} AND customer_name IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 12""")

PERIOD_COMPARE_SQL = _q(f"""
SELECT customer_name, {_sum(f"delivery_year = {Y}")} AS fob_cur, {_sum(f"delivery_year = {Y - 1}")} AS fob_prev
FROM scoped WHERE customer_name IS NOT NULL AND delivery_year IN ({Y}, {Y - 1}) GROUP BY customer_name""")

WEEKLY_RUN_RATE_SQL = _q(f"""
SELECT delivery_week, fob_cur, fob_prev, CAST(fob_cur - fob_prev AS DECIMAL(28,4)) AS diff FROM (
  SELECT delivery_week, {_sum(f"delivery_year = {Y}")} AS fob_cur, {_sum(f"delivery_year = {Y - 1}")} AS fob_prev
  FROM scoped WHERE delivery_year IN ({Y}, {Y - 1}) AND delivery_week IS NOT NULL GROUP BY delivery_week)
WHERE EXISTS (SELECT 1 FROM scoped WHERE delivery_year = {Y - 1})""")


def top_share_sql(source: str, n: int = 5) -> str:
    """Per year of `source`: share of the n largest customers and their names in rank order."""
    return f"""
SELECT t.delivery_year,
       CAST(COALESCE(c.top_fob, 0) AS DOUBLE) / CAST(t.total AS DOUBLE) * 100 AS share_pct,
       COALESCE(c.names, []::VARCHAR[]) AS top_customers
FROM (SELECT delivery_year, SUM(total_price) AS total FROM {source}
      WHERE delivery_year IS NOT NULL GROUP BY 1) t
LEFT JOIN (
  SELECT delivery_year, SUM(fob) AS top_fob, list(customer_name ORDER BY rn) AS names FROM (
    SELECT delivery_year, customer_name, fob,
           row_number() OVER (PARTITION BY delivery_year ORDER BY fob DESC, customer_name) AS rn
    FROM (SELECT delivery_year, customer_name, SUM(total_price) AS fob FROM {source}
          WHERE delivery_year IS NOT NULL AND customer_name IS NOT NULL GROUP BY 1, 2))
  WHERE rn <= {n} GROUP BY delivery_year) c USING (delivery_year)
WHERE t.total > 0"""


TOP_N_SHARE_SQL = _q(top_share_sql("scoped"))

_CUSTOMERS_CTE = f"""cust AS (
  SELECT customer_name, CAST(SUM(total_price) AS DECIMAL(28,4)) AS fob,
         CAST(COUNT(DISTINCT shipment_id) AS BIGINT) AS ships,
         CAST(SUM(total_quantity) AS DECIMAL(28,4)) AS units,
         CAST(COUNT(DISTINCT country) AS BIGINT) AS countries
  FROM scoped WHERE delivery_year = {Y} AND customer_name IS NOT NULL GROUP BY 1),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY fob DESC, customer_name) AS rank,
         SUM(fob) OVER (ORDER BY fob DESC, customer_name ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
         SUM(fob) OVER () AS total
  FROM cust)"""

CUSTOMER_PARETO_SQL = _q("""
SELECT customer_name, CAST(rank AS BIGINT) AS rank, fob, ships, units, countries,
  CASE WHEN total <> 0 THEN CAST(fob AS DOUBLE) / CAST(total AS DOUBLE) * 100 ELSE 0 END AS share_pct,
  CASE WHEN total <> 0 THEN CAST(running AS DOUBLE) / CAST(total AS DOUBLE) * 100 ELSE 0 END AS cum_pct
FROM ranked""", _CUSTOMERS_CTE)

PARETO_COUNT_SQL = _q("""
SELECT CAST(COUNT(*) FILTER (WHERE running * 100 <= 80 * total) + 1 AS BIGINT) AS customers_to_cutoff,
       CAST(COUNT(*) AS BIGINT) AS customers
FROM ranked""", _CUSTOMERS_CTE)

TOP_CUSTOMERS_SQL = _q("""
SELECT customer_name, CAST(rank AS BIGINT) AS rank, fob,
  CASE WHEN total <> 0 THEN CAST(fob AS DOUBLE) / CAST(total AS DOUBLE) * 100 ELSE 0 END AS share_pct
FROM ranked WHERE rank <= 20""", _CUSTOMERS_CTE)

TOP_MOVERS_SQL = _q(f"""
SELECT side, CAST(rank AS INTEGER) AS rank, customer_name, fob_cur, fob_prev, pct_change FROM (
  SELECT 'top' AS side, row_number() OVER (ORDER BY pct_change DESC, customer_name) AS rank, * FROM cand
  UNION ALL
  SELECT 'bottom', row_number() OVER (ORDER BY pct_change ASC, customer_name), * FROM cand)
WHERE rank <= 5""",
    f"""cand AS (
  SELECT customer_name, fob_cur, fob_prev, {pct_sql('fob_cur', 'fob_prev')} AS pct_change FROM (
    SELECT customer_name, {_sum(f"delivery_year = {Y}")} AS fob_cur, {_sum(f"delivery_year = {Y - 1}")} AS fob_prev
    FROM scoped WHERE customer_name IS NOT NULL AND delivery_year IN ({Y}, {Y - 1}) GROUP BY 1)
  WHERE fob_cur > 0 AND fob_prev <> 0)""")

_NEW_CTE = f"""new_lines AS (
  SELECT * FROM scoped s WHERE delivery_year = {Y} AND customer_name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM scoped e WHERE e.delivery_year < {Y} AND e.customer_name = s.customer_name))"""

NEW_CUSTOMER_LINES_SQL = _q("SELECT * FROM new_lines", _NEW_CTE)

NEW_CUSTOMER_SUMMARY_SQL = _q("""
SELECT customer_name, min(delivery_week) AS first_week, max(delivery_week) AS last_week,
  CAST(COUNT(DISTINCT delivery_week) AS BIGINT) AS weeks_active,
  CAST(COUNT(DISTINCT shipment_id) AS BIGINT) AS ships,
  CAST(SUM(total_price) AS DECIMAL(28,4)) AS fob,
  CAST(SUM(total_price) AS DOUBLE) / CAST(greatest(COUNT(DISTINCT delivery_week), 1) AS DOUBLE) AS avg_fob_per_week,
  array_to_string(list_sort(list_distinct(list(country))), ', ') AS countries
FROM new_lines GROUP BY customer_name""", _NEW_CTE)

NEW_CUSTOMER_TRAJECTORY_SQL = _q("""
SELECT n.customer_name, n.delivery_week, CAST(SUM(n.total_price) AS DECIMAL(28,4)) AS fob, t.total_fob
FROM new_lines n JOIN (
  SELECT customer_name, CAST(SUM(total_price) AS DECIMAL(28,4)) AS total_fob FROM new_lines
  GROUP BY 1 ORDER BY total_fob DESC, customer_name LIMIT 8) t USING (customer_name)
WHERE n.delivery_week IS NOT NULL GROUP BY n.customer_name, n.delivery_week, t.total_fob""", _NEW_CTE)

TOP_MEMBER_LINES_SQL = _q(f"""
SELECT * FROM scoped WHERE delivery_year = {Y} AND customer_name IN (
  SELECT customer_name FROM scoped WHERE delivery_year = {Y} AND customer_name IS NOT NULL
  GROUP BY 1 ORDER BY SUM(total_price) DESC, customer_name LIMIT 8)""")

# Targets

LOAD_TARGETS_CTE = rf"""stored AS (
  SELECT year, country, target_pct, save_id FROM (
    SELECT s.year, e.key AS country, s.save_id,
      CASE WHEN e.type IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(e.value AS DOUBLE)
           WHEN e.type = 'VARCHAR' AND regexp_matches({strip_sql('json_extract_string(e.value, \'$\')')},
                '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
             THEN COALESCE(TRY_CAST({strip_sql('json_extract_string(e.value, \'$\')')} AS DOUBLE), 0)
           ELSE 0 END AS target_pct,
      row_number() OVER (PARTITION BY s.year, e.key ORDER BY e.id DESC) AS rn
    FROM (SELECT * FROM (
            SELECT *, row_number() OVER (PARTITION BY year ORDER BY saved_at DESC, save_id DESC) AS r
            FROM target_saves WHERE json_valid(targets) AND json_type(targets) = 'OBJECT') WHERE r = 1) s,
         json_each(s.targets) e)
  WHERE rn = 1)"""

LOAD_TARGETS_SQL = f"WITH {LOAD_TARGETS_CTE} SELECT CAST(year AS INTEGER) AS year, country, target_pct, save_id FROM stored"

_TY = S.year
RESOLVED_CTE = f"""resolved AS (
  SELECT c.country, COALESCE(st.target_pct, pr.target_pct, 0.0) AS target_pct,
         CASE WHEN st.target_pct IS NOT NULL THEN 'stored' WHEN pr.target_pct IS NOT NULL THEN 'preset'
              ELSE 'none' END AS source
  FROM (SELECT DISTINCT country FROM lines WHERE delivery_year IN ({_TY}, {_TY - 1})
        AND country NOT IN ({_EXCL})) c
  LEFT JOIN (SELECT country, target_pct FROM stored WHERE year = {_TY}) st USING (country)
  LEFT JOIN (SELECT country, any_value(target_pct) AS target_pct FROM target_presets
             WHERE year = {_TY} GROUP BY country) pr USING (country))"""

RESOLVE_TARGETS_SQL = _q("SELECT * FROM resolved", LOAD_TARGETS_CTE, RESOLVED_CTE)

BASE_CTE = f"""base AS (
  SELECT country, {_sum(f"delivery_year = {Y}")} AS fob_cur,
         CAST(COUNT(DISTINCT CASE WHEN delivery_year = {Y} THEN shipment_id END) AS BIGINT) AS ships_cur,
         {_sum(f"delivery_year = {Y - 1}")} AS fob_prev
  FROM scoped WHERE delivery_year IN ({Y}, {Y - 1}) GROUP BY country)"""

TARGET_BASE_SQL = _q("SELECT * FROM base", BASE_CTE)

_SHARE = 1.0 if S.ytd else W / 52.0
ATTAIN_CTE = f"""attain AS (
  SELECT country, target_pct, fob_cur, fob_prev, ships_cur, target_fob,
    target_fob - CAST(fob_cur AS DOUBLE) AS gap,
    CASE WHEN target_fob > 0 THEN CAST(fob_cur AS DOUBLE) / target_fob * 100
         WHEN fob_cur > 0 THEN 100.0 ELSE 0.0 END AS pct_done,
    CAST(fob_cur AS DOUBLE) >= target_fob * {_SHARE} AS on_track
  FROM (SELECT b.*, COALESCE(r.target_pct, 0.0) AS target_pct,
          CASE WHEN b.fob_prev > 0 THEN CAST(b.fob_prev AS DOUBLE) * (1 + COALESCE(r.target_pct, 0.0) / 100)
               ELSE 0.0 END AS target_fob
        FROM base b LEFT JOIN resolved r USING (country))
  WHERE NOT (target_pct = 0 AND fob_prev = 0))"""

TARGET_ATTAINMENT_SQL = _q("SELECT * FROM attain", LOAD_TARGETS_CTE, RESOLVED_CTE, BASE_CTE, ATTAIN_CTE)

TARGET_SUMMARY_SQL = _q("""
SELECT CAST(COUNT(*) AS BIGINT) AS tracked, CAST(COUNT(*) FILTER (WHERE on_track) AS BIGINT) AS on_track,
  CAST(COUNT(*) FILTER (WHERE NOT on_track) AS BIGINT) AS behind,
  COALESCE(SUM(gap) FILTER (WHERE gap > 0), 0.0) AS total_gap,
  abs(COALESCE(SUM(gap) FILTER (WHERE gap <= 0), 0.0)) AS total_ahead
FROM attain""", LOAD_TARGETS_CTE, RESOLVED_CTE, BASE_CTE, ATTAIN_CTE)

_M = W if S.ytd else 52
CUMULATIVE_PACE_SQL = _q(f"""
SELECT g.country, CAST(g.week AS INTEGER) AS delivery_week, CAST(wk.fob AS DECIMAL(28,4)) AS fob,
  CAST(COALESCE(SUM(wk.fob) OVER (PARTITION BY g.country ORDER BY g.week
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS DECIMAL(28,4)) AS cum_fob,
  CASE WHEN g.week <= {_M} THEN CAST(g.fob_prev AS DOUBLE) * (1 + g.target_pct / 100) * g.week / {float(_M)} END AS pace_fob
FROM (SELECT c.country, c.fob_prev, c.target_pct, unnest(range(1, greatest({_M}, COALESCE(l.last, {_M})) + 1)) AS week
      FROM chosen c LEFT JOIN (SELECT country, max(delivery_week) AS last FROM scoped
                               WHERE delivery_year = {Y} GROUP BY 1) l USING (country)) g
LEFT JOIN (SELECT country, delivery_week, SUM(total_price) AS fob FROM scoped
           WHERE delivery_year = {Y} AND delivery_week IS NOT NULL GROUP BY 1, 2) wk
  ON wk.country = g.country AND wk.delivery_week = g.week""",
    LOAD_TARGETS_CTE, RESOLVED_CTE, BASE_CTE, ATTAIN_CTE,
    f"""chosen AS (SELECT country, fob_prev, target_pct FROM attain WHERE target_pct <> 0
                   AND EXISTS (SELECT 1 FROM scoped WHERE delivery_year = {Y - 1})
                   ORDER BY fob_cur DESC, country LIMIT 12)""")

# Products

_TREND_YEARS = sorted(S.commercial_years)
_PRIOR = [y for y in _TREND_YEARS if y < Y]
_S = " + ".join(f"(CASE WHEN fob_{y} > 0 THEN fob_{y} ELSE 0 END)" for y in _PRIOR) or "0"
_N = " + ".join(f"(CASE WHEN fob_{y} > 0 THEN 1 ELSE 0 END)" for y in _PRIOR) or "0"
TREND_CTE = f"""trend AS (SELECT * FROM (
  SELECT customer_name, country, crop_name, {", ".join(f"fob_{y}" for y in _TREND_YEARS)},
    CASE WHEN n > 0 THEN CAST(s AS DOUBLE) / n ELSE 0.0 END AS baseline, fob_cur,
    CASE WHEN n = 0 THEN NULL WHEN fob_cur = 0 THEN -100.0
         ELSE CAST(fob_cur * n - s AS DOUBLE) / CAST(s AS DOUBLE) * 100 END AS deviation,
    CASE WHEN n = 0 THEN (CASE WHEN fob_cur > 0 THEN 'New activity' END)
         WHEN fob_cur = 0 THEN 'Lost activity'
         WHEN (fob_cur * n - s) * 100 >= 25 * s THEN 'Strong gain'
         WHEN (fob_cur * n - s) * 100 <= -25 * s THEN 'Strong drop'
         ELSE 'On trend' END AS flag
  FROM (SELECT *, fob_{Y} AS fob_cur, {_S} AS s, {_N} AS n FROM (
          SELECT customer_name, {strip_sql('crop_name')} AS crop_name, country,
                 {", ".join(_sum(f"delivery_year = {y}") + f" AS fob_{y}" for y in _TREND_YEARS)}
          FROM scoped WHERE customer_name IS NOT NULL AND {strip_sql('crop_name')} <> ''
          GROUP BY customer_name, country, {strip_sql('crop_name')})))
  WHERE flag IS NOT NULL)"""

PRODUCT_TREND_SQL = _q("SELECT * FROM trend", TREND_CTE)

PRODUCT_TREND_SUMMARY_SQL = _q("""
SELECT CAST(COUNT(*) AS BIGINT) AS total,
  CAST(COUNT(*) FILTER (WHERE flag = 'Strong drop') AS BIGINT) AS drops,
  CAST(COUNT(*) FILTER (WHERE flag = 'Strong gain') AS BIGINT) AS gains,
  CAST(COUNT(*) FILTER (WHERE flag = 'Lost activity') AS BIGINT) AS lost,
  CAST(COUNT(*) FILTER (WHERE flag = 'New activity') AS BIGINT) AS new,
  CAST(COUNT(*) FILTER (WHERE flag = 'On trend') AS BIGINT) AS on_trend
FROM trend""", TREND_CTE)

PRODUCT_TREND_VIEW_SQL = _q("""
SELECT CAST(row_number() OVER (ORDER BY abs(COALESCE(deviation, 0)) DESC, customer_name, country, crop_name) AS INTEGER) AS rank, *
FROM trend WHERE flag IN ('Strong drop', 'Strong gain', 'Lost activity')
ORDER BY rank LIMIT 500""", TREND_CTE)

# Seasonality

_TOP15 = f"""top15 AS (SELECT country FROM scoped WHERE delivery_year = {Y} GROUP BY 1
                      ORDER BY SUM(total_price) DESC, country LIMIT 15)"""

SEASONALITY_MATRIX_SQL = _q(f"""
SELECT t.country, w.delivery_week, CAST(COALESCE(c.fob, 0) AS DECIMAL(28,4)) AS fob
FROM top15 t CROSS JOIN (SELECT DISTINCT delivery_week FROM scoped
                         WHERE delivery_year = {Y} AND delivery_week IS NOT NULL) w
LEFT JOIN (SELECT country, delivery_week, SUM(total_price) AS fob FROM scoped
           WHERE delivery_year = {Y} GROUP BY 1, 2) c
  ON c.country = t.country AND c.delivery_week = w.delivery_week""", _TOP15)

SEASONALITY_SHIFT_SQL = _q(f"""
SELECT t.country, w.delivery_week,
  CAST(COALESCE(a.fob, 0) - COALESCE(b.fob, 0) AS DECIMAL(28,4)) AS fob_delta
FROM (SELECT country FROM top15 WHERE country IN (SELECT country FROM scoped WHERE delivery_year = {Y - 1})) t
CROSS JOIN (SELECT delivery_week FROM scoped WHERE delivery_year = {Y} AND delivery_week IS NOT NULL
            INTERSECT SELECT delivery_week FROM scoped WHERE delivery_year = {Y - 1} AND delivery_week IS NOT NULL) w
LEFT JOIN (SELECT country, delivery_week, SUM(total_price) AS fob FROM scoped WHERE delivery_year = {Y} GROUP BY 1, 2) a
  ON a.country = t.country AND a.delivery_week = w.delivery_week
LEFT JOIN (SELECT country, delivery_week, SUM(total_price) AS fob FROM scoped WHERE delivery_year = {Y - 1} GROUP BY 1, 2) b
  ON b.country = t.country AND b.delivery_week = w.delivery_week""", _TOP15)


def week_label_sql(y: str, w: str) -> str:
    """ISO week label in DuckDB: Monday from 4 January, checked against the ISO year."""
    jan4 = f"make_date(CASE WHEN {y} BETWEEN 1 AND 9999 AND {w} BETWEEN 1 AND 53 THEN {y} END, 1, 4)"
    monday = f"({jan4} + INTERVAL (7 * ({w} - 1) - (isodow({jan4}) - 1)) DAY)::DATE"
    start = f"(CASE WHEN isoyear({monday}) = {y} THEN {monday} END)"
    return (f"(CASE WHEN {start} IS NOT NULL THEN 'Week ' || {w} || '  ·  ' || strftime({start}, '%b %d') "
            f"|| ', ' || {y} ELSE 'Week ' || COALESCE(CAST({w} AS VARCHAR), 'nan') || ' / ' "
            f"|| COALESCE(CAST({y} AS VARCHAR), 'nan') END)")


def week_start_sql(y: str, w: str) -> str:
    jan4 = f"make_date(CASE WHEN {y} BETWEEN 1 AND 9999 AND {w} BETWEEN 1 AND 53 THEN {y} END, 1, 4)"
    monday = f"({jan4} + INTERVAL (7 * ({w} - 1) - (isodow({jan4}) - 1)) DAY)::DATE"
    return f"(CASE WHEN isoyear({monday}) = {y} THEN {monday} END)"


STRONGEST_WEEKS_SQL = _q(f"""
SELECT CAST(row_number() OVER (ORDER BY fob DESC, delivery_week) AS INTEGER) AS rank, delivery_week,
  {week_label_sql(str(Y), 'delivery_week')} AS week_label, fob, ships, customers
FROM (SELECT delivery_week, CAST(SUM(total_price) AS DECIMAL(28,4)) AS fob,
        CAST(COUNT(DISTINCT shipment_id) AS BIGINT) AS ships,
        CAST(COUNT(DISTINCT customer_name) AS BIGINT) AS customers
      FROM scoped WHERE delivery_year = {Y} AND delivery_week IS NOT NULL GROUP BY 1)
ORDER BY rank LIMIT 10""")

FOB_CHANGE_DRIVERS_SQL = _q(f"""
SELECT country, CAST(sum(v1) AS DECIMAL(28,4)) AS fob_cur, CAST(sum(v0) AS DECIMAL(28,4)) AS fob_prev,
       round(COALESCE(sum(v1 - q1 * p0) FILTER (both_years), 0), 2) AS price_effect,
       round(COALESCE((sum(q1) FILTER (both_years) - sum(q0) FILTER (both_years)) * any_value(average), 0), 2) AS volume_effect,
       round(COALESCE(sum(q1 * (p0 - average)) FILTER (both_years), 0), 2) AS mix_effect,
       round(CAST(COALESCE(sum(v1 - v0) FILTER (NOT both_years), 0) AS DOUBLE), 2) AS range_effect
FROM (
  SELECT *, CASE WHEN both_years THEN CAST(v0 AS DOUBLE) / CAST(q0 AS DOUBLE) END AS p0,
         CAST(sum(v0) FILTER (both_years) OVER (PARTITION BY country) AS DOUBLE)
         / CAST(sum(q0) FILTER (both_years) OVER (PARTITION BY country) AS DOUBLE) AS average
  FROM (SELECT *, q1 > 0 AND q0 > 0 AS both_years FROM crops)
) GROUP BY country""", f"""crops AS (
  SELECT country, {strip_sql('crop_name')} AS crop, {_sum(f'delivery_year = {Y}')} AS v1, {_sum(f'delivery_year = {Y - 1}')} AS v0,
         {_sum(f'delivery_year = {Y}', 'total_quantity')} AS q1, {_sum(f'delivery_year = {Y - 1}', 'total_quantity')} AS q0
  FROM scoped WHERE delivery_year IN ({Y}, {Y - 1}) GROUP BY ALL
)""")
