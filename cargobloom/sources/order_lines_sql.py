"""DuckDB statements that state the normalized order lines over the raw tables.

They are an independent statement of the same rules as the Spark code, used by
the tests to check the Spark results. `NORMALIZED_LINES_CTES` defines the
common table expressions up to `lines`, the normalized order-line table.
"""

# White space and number patterns, identical in meaning to cargobloom.functions.text.
_WS = r"[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]"
_NUM = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_CODE = r"(^|[^\p{L}\p{N}_])([A-Z]{3})($|[^\p{L}\p{N}_])"


def strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def _num_text(expr: str) -> str:
    s = strip_sql(expr)
    return f"(CASE WHEN regexp_matches({s}, '{_NUM}') THEN {s} END)"


def int_cell_sql(expr: str) -> str:
    t = _num_text(expr)
    d = f"TRY_CAST({t} AS DECIMAL(38,18))"
    ip = f"regexp_extract({t}, '^[+-]?([0-9]*)', 1)"
    fr = f"regexp_replace(regexp_extract({t}, '^[+-]?[0-9]*\\.([0-9]*)', 1), '0+$', '')"
    fr_raw = f"regexp_extract({t}, '^[+-]?[0-9]*\\.([0-9]*)', 1)"
    et = f"regexp_extract({t}, '[eE]([+-]?[0-9]+)$', 1)"
    e = f"(CASE WHEN {et} = '' THEN 0 ELSE TRY_CAST({et} AS BIGINT) END)"
    iz = f"(length({ip}) - length(regexp_replace({ip}, '0+$', '')))"
    fits = f"(CASE WHEN {fr} <> '' THEN {e} >= length({fr}) ELSE {e} + {iz} >= 0 END)"
    integral = f"COALESCE({fits}, NOT starts_with({et}, '-'))"
    return (f"(CASE WHEN {t} IS NOT NULL AND regexp_matches({ip} || {fr_raw}, '^0*$') THEN 0 "
            f"WHEN {integral} AND {d} BETWEEN -2147483648 AND 2147483647 THEN CAST({d} AS INTEGER) END)")


def dec_cell_sql(expr: str) -> str:
    return f"COALESCE(TRY_CAST({_num_text(expr)} AS DECIMAL(18,4)), CAST(0 AS DECIMAL(18,4)))"


def airport_code_sql(expr: str) -> str:
    s = strip_sql(f"upper(COALESCE({expr}, 'nan'))")
    found = f"regexp_extract({s}, '{_CODE}', 2)"
    return f"(CASE WHEN {found} <> '' THEN {found} ELSE substring({s}, 1, 3) END)"


def monday_sql(year: str, week: str) -> str:
    """Monday of an ISO week, null where the year has no such week. 28 December always lies in the last one."""
    ok = f"{year} BETWEEN 1 AND 9999 AND {week} BETWEEN 1 AND weekofyear(make_date({year}, 12, 28))"
    jan4 = f"make_date({year}, 1, 4)"
    return f"(CASE WHEN {ok} THEN {jan4} - CAST(isodow({jan4}) - 1 - 7 * ({week} - 1) AS INTEGER) END)"


_REQUIRED = "['delivery_year','delivery_week','customer_name','supply_source_name','destination','total_quantity','total_price']"
_OPTIONAL = "['secondary_customer_name','crop_name','variety_name','order_type','product']"

UPLOAD_CHECK_CTES = f"""
header_cells AS (
  SELECT file_id, file_name, uploaded_at,
         list_transform(header, lambda c: {strip_sql('c')}) AS cells
  FROM upload_files
),
header_check AS (
  SELECT file_id, file_name, uploaded_at, cells,
         list_filter({_REQUIRED}, lambda r: NOT list_contains(cells, r)) AS missing,
         list_filter({_OPTIONAL}, lambda r: NOT list_contains(cells, r)) AS absent
  FROM header_cells
),
current_file AS (
  SELECT file_id FROM (
    SELECT file_id, row_number() OVER (PARTITION BY file_name ORDER BY uploaded_at DESC, file_id DESC) AS rn
    FROM header_check WHERE len(missing) = 0
  ) WHERE rn = 1
)"""

VALIDATE_UPLOAD_HEADERS_SQL = f"""
WITH {UPLOAD_CHECK_CTES}
SELECT file_id, file_name, len(missing) = 0 AS valid,
       array_to_string(missing, ', ') AS missing_columns,
       array_to_string(absent, ', ') AS absent_optional,
       CAST(len(list_filter(list_distinct(list_filter(cells, lambda c: c IS NOT NULL)),
            lambda c: NOT list_contains({_REQUIRED} || {_OPTIONAL}, c))) AS INTEGER) AS extra_columns
FROM header_check
"""

def _line_ctes(files: str) -> str:
    """Normalized lines of the uploads that the expression `files` lists."""
    return f"""
typed AS (
  SELECT file_id,
         {int_cell_sql('delivery_year')} AS delivery_year,
         {int_cell_sql('delivery_week')} AS delivery_week,
         customer_name, supply_source_name, destination,
         {dec_cell_sql('total_quantity')} AS total_quantity,
         {dec_cell_sql('total_price')} AS total_price,
         COALESCE(secondary_customer_name, '') AS secondary_customer_name,
         COALESCE(crop_name, '') AS crop_name,
         COALESCE(variety_name, '') AS variety_name,
         COALESCE(order_type, '') AS order_type,
         COALESCE(product, '') AS product,
         awb_number, notes,
         {airport_code_sql('destination')} AS iata_code
  FROM order_lines WHERE file_id IN (SELECT file_id FROM {files})
),
lines AS (
  SELECT t.*, COALESCE(a.country, 'Unknown') AS country,
         COALESCE(t.customer_name, 'nan') || '|' || COALESCE(CAST(t.delivery_year AS VARCHAR), 'nan')
         || '-W' || COALESCE(printf('%02d', t.delivery_week), 'nan') || '|'
         || COALESCE(t.supply_source_name, 'nan') || '→' || t.iata_code AS shipment_id
  FROM typed t LEFT JOIN airports a ON a.iata_code = t.iata_code
)"""


NORMALIZED_LINES_CTES = f"{UPLOAD_CHECK_CTES}, {_line_ctes('current_file')}"

LOAD_ORDER_LINES_SQL = f"WITH {NORMALIZED_LINES_CTES} SELECT * FROM lines"

COERCE_ORDER_VALUES_SQL = f"""
SELECT file_id, delivery_year AS delivery_year_raw, delivery_week AS delivery_week_raw,
       total_quantity AS total_quantity_raw, total_price AS total_price_raw,
       {int_cell_sql('delivery_year')} AS delivery_year,
       {int_cell_sql('delivery_week')} AS delivery_week,
       {dec_cell_sql('total_quantity')} AS total_quantity,
       {dec_cell_sql('total_price')} AS total_price
FROM order_lines
"""

DATASET_PROFILE_SQL = f"""
WITH {UPLOAD_CHECK_CTES},
counts AS (SELECT file_id, count(*) AS records FROM order_lines GROUP BY file_id)
SELECT h.file_id, h.file_name AS source_file, COALESCE(c.records, 0) AS records,
       h.uploaded_at AS loaded_at,
       CASE WHEN len(h.missing) > 0 THEN 'invalid'
            WHEN h.file_id IN (SELECT file_id FROM current_file) THEN 'current'
            ELSE 'replaced' END AS status
FROM header_check h LEFT JOIN counts c USING (file_id)
"""

AIRPORT_COUNTRY_SQL = f"""
WITH d AS (SELECT DISTINCT destination FROM order_lines),
c AS (SELECT destination, {airport_code_sql('destination')} AS iata_code FROM d)
SELECT c.destination, c.iata_code, COALESCE(a.country, 'Unknown') AS country,
       COALESCE(f.flag, '\U0001F30D') AS flag
FROM c LEFT JOIN airports a ON a.iata_code = c.iata_code
LEFT JOIN country_flags f ON f.country = COALESCE(a.country, 'Unknown')
"""

QUARANTINED_ORDER_LINES_SQL = f"""
WITH {UPLOAD_CHECK_CTES}
SELECT o.*, array_to_string(h.missing, ', ') AS missing_columns
FROM order_lines o JOIN header_check h USING (file_id) WHERE len(h.missing) > 0
"""

# All valid uploads' lines, each with the Monday of its week; books(t) states which uploads counted at a time by looking
# for the last one of each name until then.
_ALL_LINES_CTES = f"""{UPLOAD_CHECK_CTES},
valid_file AS (SELECT file_id, file_name, uploaded_at FROM header_check WHERE len(missing) = 0), {_line_ctes('valid_file')},
weeks AS (
  SELECT isoyear(d) AS delivery_year, weekofyear(d) AS delivery_week, CAST(d AS TIMESTAMP) AS monday
  FROM (SELECT unnest(generate_series(DATE '1990-01-01', DATE '2060-12-27', INTERVAL 7 DAY)) AS d)
),
latest AS (SELECT max(uploaded_at) AS t FROM upload_files),
dated AS (SELECT l.*, w.monday FROM lines l JOIN weeks w USING (delivery_year, delivery_week))"""

WEEK_RESTATEMENT_SQL = f"""
WITH {_ALL_LINES_CTES},
ended AS (SELECT *, monday + INTERVAL 7 DAY AS week_end FROM weeks WHERE monday + INTERVAL 7 DAY <= (SELECT t FROM latest)),
book AS (
  SELECT week_end, arg_max(file_id, (uploaded_at, file_id)) AS file_id
  FROM ended JOIN valid_file ON uploaded_at < week_end GROUP BY week_end, file_name
),
known AS (
  SELECT d.delivery_year, d.delivery_week, d.country, count(*) AS n, sum(d.total_price) AS fob
  FROM dated d JOIN book b ON b.file_id = d.file_id AND b.week_end = d.monday + INTERVAL 7 DAY GROUP BY ALL
),
present AS (
  SELECT d.delivery_year, d.delivery_week, d.country, count(*) AS n, sum(d.total_price) AS fob
  FROM dated d JOIN ended e USING (delivery_year, delivery_week) WHERE d.file_id IN (SELECT file_id FROM current_file) GROUP BY ALL
)
SELECT CAST(delivery_year AS INTEGER) AS delivery_year, CAST(delivery_week AS INTEGER) AS delivery_week, country,
       COALESCE(k.n, 0) AS lines_then, COALESCE(p.n, 0) AS lines_now,
       COALESCE(k.fob, 0) AS fob_then, COALESCE(p.fob, 0) AS fob_now,
       COALESCE(p.fob, 0) - COALESCE(k.fob, 0) AS fob_change, k.n IS NULL AS unseen
FROM known k FULL JOIN present p USING (delivery_year, delivery_week, country)
"""

BOOKING_PACE_SQL = f"""
WITH {_ALL_LINES_CTES},
book_then AS (
  SELECT arg_max(file_id, (uploaded_at, file_id)) AS file_id FROM valid_file
  WHERE uploaded_at <= (SELECT t - INTERVAL 364 DAY FROM latest) GROUP BY file_name
),
ahead AS (
  SELECT monday, country, sum(total_price) AS fob FROM dated
  WHERE file_id IN (SELECT file_id FROM current_file) GROUP BY ALL
),
before AS (
  SELECT monday + INTERVAL 364 DAY AS monday, country, sum(total_price) AS fob FROM dated
  WHERE file_id IN (SELECT file_id FROM book_then) GROUP BY ALL
),
listed AS (SELECT monday, country FROM ahead UNION SELECT monday, country FROM before)
SELECT CAST(isoyear(l.monday) AS INTEGER) AS delivery_year, CAST(weekofyear(l.monday) AS INTEGER) AS delivery_week, l.country,
       COALESCE(a.fob, 0) AS fob_booked, COALESCE(b.fob, 0) AS fob_booked_year_ago, COALESCE(f.fob, 0) AS fob_final_year_ago,
       CASE WHEN b.fob <> 0 THEN CAST(COALESCE(a.fob, 0) - b.fob AS DOUBLE) / CAST(b.fob AS DOUBLE) * 100 END AS pct_change
FROM listed l
LEFT JOIN ahead a ON a.monday = l.monday AND a.country = l.country
LEFT JOIN before b ON b.monday = l.monday AND b.country = l.country
LEFT JOIN ahead f ON f.monday = l.monday - INTERVAL 364 DAY AND f.country = l.country
WHERE l.monday > (SELECT t FROM latest)
"""

_UNUSABLE = {
    "delivery_year": "NOT COALESCE(y BETWEEN 1 AND 9999, false)",
    "delivery_week": f"CASE WHEN y BETWEEN 1 AND 9999 THEN {monday_sql('y', 'w')} IS NULL ELSE NOT COALESCE(w BETWEEN 1 AND 53, false) END",
    "total_quantity": f"TRY_CAST({_num_text('total_quantity')} AS DECIMAL(18,4)) IS NULL",
    "total_price": f"TRY_CAST({_num_text('total_price')} AS DECIMAL(18,4)) IS NULL",
    "destination": f"{airport_code_sql('destination')} NOT IN (SELECT iata_code FROM airports)",
    "customer_name": f"COALESCE({strip_sql('customer_name')}, '') = ''",
    "supply_source_name": f"COALESCE({strip_sql('supply_source_name')}, '') = ''",
}

UNUSABLE_CELLS_SQL = f"""
WITH {UPLOAD_CHECK_CTES},
typed AS (
  SELECT o.*, f.file_name, {int_cell_sql('delivery_year')} AS y, {int_cell_sql('delivery_week')} AS w
  FROM order_lines o JOIN upload_files f USING (file_id) WHERE file_id IN (SELECT file_id FROM current_file)
)
""" + "UNION ALL".join(
    f"""
SELECT file_id, file_name, '{name}' AS column_name, {name} AS cell, count(*) AS lines FROM typed WHERE {wrong} GROUP BY ALL
""" for name, wrong in _UNUSABLE.items()
)

_BLANK = {c: f"COALESCE({strip_sql(c)}, '') = ''" for c in ("customer_name", "supply_source_name")}


def _shared(columns: str, known: str) -> str:
    """The one value that the waybill's lines with this fact have."""
    return f"(SELECT min(v) FROM (SELECT DISTINCT waybill, {columns} AS v FROM flown WHERE {known}) GROUP BY waybill HAVING count(*) = 1 AND waybill = f.waybill)"


WAYBILL_REPAIR_SQL = f"""
WITH {NORMALIZED_LINES_CTES},
flown AS (SELECT *, nullif({strip_sql('awb_number')}, '') AS waybill, {monday_sql('delivery_year', 'delivery_week')} AS monday FROM lines),
found AS (
  SELECT *,
         CASE WHEN country = 'Unknown' THEN {_shared("{'a': iata_code, 'b': country}", "country <> 'Unknown'")} END AS market,
         CASE WHEN monday IS NULL THEN {_shared("{'a': delivery_year, 'b': delivery_week}", "monday IS NOT NULL")} END AS week,
         CASE WHEN {_BLANK["customer_name"]} THEN {_shared("customer_name", f"NOT {_BLANK['customer_name']}")} END AS customer,
         CASE WHEN {_BLANK["supply_source_name"]} THEN {_shared("supply_source_name", f"NOT {_BLANK['supply_source_name']}")} END AS origin
  FROM flown f
),
repaired AS (
  SELECT * REPLACE (
    CASE WHEN market IS NULL THEN iata_code ELSE market.a END AS iata_code, CASE WHEN market IS NULL THEN country ELSE market.b END AS country,
    CASE WHEN week IS NULL THEN delivery_year ELSE week.a END AS delivery_year, CASE WHEN week IS NULL THEN delivery_week ELSE week.b END AS delivery_week,
    COALESCE(customer, customer_name) AS customer_name, COALESCE(origin, supply_source_name) AS supply_source_name)
  FROM found
)
SELECT file_id, delivery_year, delivery_week, customer_name, supply_source_name, destination, total_quantity, total_price,
       secondary_customer_name, crop_name, variety_name, order_type, product, awb_number, notes, iata_code, country,
       COALESCE(customer_name, 'nan') || '|' || COALESCE(CAST(delivery_year AS VARCHAR), 'nan') || '-W' || COALESCE(printf('%02d', delivery_week), 'nan')
       || '|' || COALESCE(supply_source_name, 'nan') || '→' || iata_code AS shipment_id,
       concat_ws(', ', CASE WHEN market IS NOT NULL THEN 'market' END, CASE WHEN week IS NOT NULL THEN 'week' END,
                 CASE WHEN customer IS NOT NULL THEN 'customer' END, CASE WHEN origin IS NOT NULL THEN 'origin' END) AS filled
FROM repaired
"""
