"""DuckDB statements of the reports on customers by all their spellings, over the raw tables. The tests compare the reports with them."""

from cargobloom.operators.customer_names import PERIOD_WEEKS
from cargobloom.plans.settings import STANDARD as S
from cargobloom.sources.order_lines_sql import NORMALIZED_LINES_CTES, monday_sql, strip_sql

_AS_OF = monday_sql(str(S.logistics_year), str(S.logistics_week))
_CLEAN = f"array_to_string(list_filter(regexp_split_to_array({strip_sql('customer_name')}, '[\\s\\x{{0B}}\\x{{1C}}-\\x{{1F}}\\x{{85}}\\p{{Z}}]'), lambda w: w <> ''), ' ')"

_DIRECTORY_CTES = f"""{NORMALIZED_LINES_CTES},
named AS (SELECT customer_name, {_CLEAN} AS form, total_price FROM lines),
forms AS (
  SELECT lower(form) AS k, form, row_number() OVER (PARTITION BY lower(form) ORDER BY count(*) DESC, encode(form)) AS place
  FROM named WHERE form <> '' GROUP BY form
),
directory AS (
  SELECT n.customer_name, f.form AS customer, count(*) AS lines, sum(total_price) AS fob
  FROM named n JOIN forms f ON f.k = lower(n.form) AND f.place = 1 GROUP BY ALL
)"""

CUSTOMER_DIRECTORY_SQL = f"""
WITH {_DIRECTORY_CTES}
SELECT customer_name, customer, s.spellings, lines, fob
FROM directory JOIN (SELECT customer, count(*) AS spellings FROM directory GROUP BY ALL) s USING (customer)
"""

_WEEK_CTES = f"""{_DIRECTORY_CTES},
dated AS (
  SELECT d.customer, {monday_sql('delivery_year', 'delivery_week')} AS monday, l.total_price
  FROM lines l JOIN directory d USING (customer_name)
),
bought AS (SELECT customer, monday, sum(total_price) AS fob FROM dated WHERE monday IS NOT NULL GROUP BY ALL)"""

LAPSED_CUSTOMERS_SQL = f"""
WITH {_WEEK_CTES},
gaps AS (
  SELECT a.customer, a.monday, min(b.monday - a.monday) // 7 AS gap
  FROM bought a JOIN bought b ON a.customer = b.customer AND b.monday > a.monday GROUP BY ALL
),
longest AS (SELECT customer, max(gap) AS longest_gap FROM gaps GROUP BY ALL),
lasts AS (SELECT customer, count(*) AS order_weeks, max(monday) AS last FROM bought GROUP BY ALL)
SELECT l.customer, order_weeks, CAST(isoyear(last) AS INTEGER) AS last_year, CAST(weekofyear(last) AS INTEGER) AS last_week,
       CAST(({_AS_OF} - last) // 7 AS INTEGER) AS weeks_since_last, CAST(longest_gap AS INTEGER) AS longest_gap,
       (SELECT sum(fob) FROM bought b WHERE b.customer = l.customer AND b.monday > l.last - 364) AS fob_last_52
FROM lasts l JOIN longest g ON g.customer = l.customer
WHERE ({_AS_OF} - last) // 7 > longest_gap
"""

CUSTOMER_RETENTION_SQL = f"""
WITH {_WEEK_CTES},
firsts AS (SELECT customer, min(monday) AS first FROM bought WHERE monday <= {_AS_OF} GROUP BY ALL),
over AS (
  SELECT customer, first, CAST(p AS INTEGER) AS period
  FROM firsts, range(0, 1000) r(p) WHERE first + CAST(7 * ({PERIOD_WEEKS} * (p + 1) - 1) AS INTEGER) <= {_AS_OF}
)
SELECT CAST(isoyear(first) AS INTEGER) AS cohort, period, count(DISTINCT o.customer) AS customers, count(DISTINCT b.customer) AS active,
       count(DISTINCT b.customer) / count(DISTINCT o.customer) * 100 AS retention_pct, COALESCE(sum(fob), 0) AS fob
FROM over o LEFT JOIN bought b
  ON b.customer = o.customer AND b.monday >= first + 7 * {PERIOD_WEEKS} * period AND b.monday < first + 7 * {PERIOD_WEEKS} * (period + 1)
GROUP BY 1, 2
"""
