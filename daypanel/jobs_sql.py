"""The jobs' results stated in plain SQL (DuckDB dialect), as an independent check.

Each constant computes the same rows as the job of the same name in ``jobs``, with
the same defaults (every non-null entity, today as the reference day, tolerance
180 days), over tables registered as views under their own names. The SQL is a
deliberately direct, single-machine formulation of each definition (global
windows, row numbers, explicit sums), so it shares no code with the Spark plans
it checks. Seven-row sums and means are written as explicit left-to-right sums so
that the floating-point result does not depend on the engine's summation order.
"""

from __future__ import annotations

_WS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
_DAY_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?"
_NUM_RE = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_TOKENS = (
    "'', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', "
    "'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'"
)
_AS_OF = "current_date"


def _trim(col: str) -> str:
    return f"trim({col}, {_WS})"


def _day(col: str) -> str:
    t = _trim(col)
    return f"(CASE WHEN regexp_full_match({t}, '{_DAY_RE}') THEN TRY_CAST(substr({t}, 1, 10) AS DATE) END)"


def _num(col: str) -> str:
    t = _trim(col)
    return (
        f"(CASE WHEN regexp_full_match({t}, '{_NUM_RE}') THEN TRY_CAST({t} AS DOUBLE) "
        f"WHEN lower({t}) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('inf' AS DOUBLE) "
        f"WHEN lower({t}) IN ('-inf', '-infinity') THEN CAST('-inf' AS DOUBLE) END)"
    )


def _missing(col: str) -> str:
    return f"({col} IS NULL OR {col} IN ({_TOKENS}))"


def _finite(expr: str) -> str:
    return f"(CASE WHEN abs({expr}) < CAST('inf' AS DOUBLE) THEN {expr} END)"


def _sum7(col: str) -> str:
    terms = [f"lag({col}, {k}) OVER w" for k in range(6, 0, -1)] + [col]
    return "(" + " + ".join(terms) + ")"


_NUMERIC = (
    "new_cases", "new_deaths", "total_cases", "total_deaths", "people_vaccinated",
    "people_fully_vaccinated", "new_tests", "hosp_patients", "reproduction_rate",
    "stringency_index", "population",
)
_TEXT = (
    "iso_code", "continent", "country", "new_cases", "new_deaths", "total_cases", "total_deaths",
    "people_vaccinated", "people_fully_vaccinated", "new_tests", "hosp_patients",
    "reproduction_rate", "stringency_index", "population", "note",
)
_ALL = (
    "seq", "batch_id", "iso_code", "continent", "country", "date", "new_cases", "new_deaths",
    "total_cases", "total_deaths", "people_vaccinated", "people_fully_vaccinated", "new_tests",
    "hosp_patients", "reproduction_rate", "stringency_index", "population", "note",
)

TYPED_ROWS = f"""typed AS (
  SELECT seq, batch_id, country, date AS date_text, {_day('date')} AS date,
         {_num('new_cases')} AS new_cases, {_num('people_vaccinated')} AS people_vaccinated,
         {_num('population')} AS population
  FROM observations)"""

CLEAN_PANEL = f"""{TYPED_ROWS},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY country, date ORDER BY seq DESC) AS rn
  FROM typed WHERE date <= {_AS_OF}),
clean AS (
  SELECT country, date, new_cases, people_vaccinated, population FROM ranked
  WHERE rn = 1 AND new_cases IS NOT NULL AND people_vaccinated IS NOT NULL AND country IS NOT NULL)"""

_CLIPPED = "(CASE WHEN new_cases < 0 THEN 0.0 ELSE new_cases END)"

RATES = f"""{CLEAN_PANEL},
rates AS (
  SELECT country, date, {_finite(f'({_CLIPPED} / population) * 100000')} AS r FROM clean)"""

INCIDENCE = f"""{RATES},
incidence AS (
  SELECT date, country, inc AS incidence_7d FROM (
    SELECT date, country, {_sum7('r')} / 7 AS inc FROM rates
    WINDOW w AS (PARTITION BY country ORDER BY date))
  WHERE inc IS NOT NULL)"""

WEEKLY = f"""{CLEAN_PANEL},
clipped AS (SELECT country, date, {_finite(_CLIPPED)} AS c FROM clean),
weekly AS (
  SELECT country, date, {_sum7('c')} AS weekly_cases FROM clipped
  WINDOW w AS (PARTITION BY country ORDER BY date)),
lagged AS (
  SELECT country, date, weekly_cases,
         lag(weekly_cases, 7) OVER (PARTITION BY country ORDER BY date) AS prev
  FROM weekly)"""

GROWTH = f"""{WEEKLY},
growth AS (
  SELECT date AS week_end, country, weekly_cases, weekly_cases / prev AS growth_factor_7d
  FROM lagged WHERE weekly_cases IS NOT NULL AND prev IS NOT NULL AND prev <> 0)"""

LOAD_OBSERVATIONS_SQL = "SELECT " + ", ".join(
    "seq" if c == "seq" else "batch_id" if c == "batch_id" else
    f"{_day('date')} AS date" if c == "date" else
    f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS {c}"
    for c in _ALL
) + " FROM observations"

CLEAN_OBSERVATIONS_SQL = f"WITH {CLEAN_PANEL} SELECT * FROM clean ORDER BY country, date"

CLEANING_AUDIT_SQL = f"""WITH {TYPED_ROWS},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY country, date ORDER BY seq DESC) AS rn
  FROM typed WHERE date <= {_AS_OF})
SELECT
  (SELECT count(*) FROM typed WHERE date IS NULL OR date > {_AS_OF}) AS future_removed,
  (SELECT count(*) FROM ranked WHERE rn > 1) AS duplicates_removed,
  (SELECT count(*) FROM ranked WHERE rn = 1 AND (new_cases IS NULL OR people_vaccinated IS NULL)) AS missing_removed,
  (SELECT count(*) FROM ranked WHERE rn = 1 AND new_cases IS NOT NULL AND people_vaccinated IS NOT NULL
     AND country IS NOT NULL) AS final_rows"""

OBSERVATION_REJECTS_SQL = f"""WITH {TYPED_ROWS},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY country, date ORDER BY seq DESC) AS rn
  FROM typed WHERE date <= {_AS_OF})
SELECT seq, batch_id, country, date_text AS date, 'bad_or_future_date' AS reason
FROM typed WHERE date IS NULL OR date > {_AS_OF}
UNION ALL
SELECT seq, batch_id, country, date_text AS date,
  CASE WHEN rn > 1 THEN 'duplicate'
       WHEN new_cases IS NULL OR people_vaccinated IS NULL THEN 'missing_value'
       ELSE 'not_selected' END AS reason
FROM ranked
WHERE rn > 1 OR new_cases IS NULL OR people_vaccinated IS NULL OR country IS NULL"""

INCIDENCE_7D_SQL = f"WITH {INCIDENCE} SELECT * FROM incidence"

GROWTH_FACTOR_7D_SQL = f"WITH {GROWTH} SELECT * FROM growth"

GROWTH_FACTOR_7D_CROSS_ENTITY_SQL = f"""WITH {WEEKLY},
global_lag AS (
  SELECT country, date, weekly_cases,
         lag(weekly_cases, 7) OVER (ORDER BY country, date) AS prev
  FROM weekly)
SELECT date AS week_end, country, weekly_cases, weekly_cases / prev AS growth_factor_7d
FROM global_lag WHERE weekly_cases IS NOT NULL AND prev IS NOT NULL AND prev <> 0"""

REPORT_OBSERVATIONS_SQL = CLEAN_OBSERVATIONS_SQL

REPORT_INCIDENCE_SQL = f"""WITH {INCIDENCE}
SELECT date, country, round_even(incidence_7d * 1000, 0) / 1000 AS incidence_7d
FROM incidence ORDER BY country, date"""

REPORT_GROWTH_SQL = f"""WITH {GROWTH}
SELECT week_end, country,
  CAST(round_even({_finite('weekly_cases')}, 0) AS BIGINT) AS weekly_cases,
  round_even({_finite('growth_factor_7d')} * 1000, 0) / 1000 AS growth_factor_7d
FROM growth ORDER BY country, week_end"""

CHECK_FUTURE_DATES_SQL = f"""WITH sel AS (
  SELECT {_day('date')} AS d FROM observations WHERE country IS NOT NULL),
agg AS (SELECT max(d) AS max_date, count(*) FILTER (WHERE d > {_AS_OF}) AS future_rows FROM sel)
SELECT coalesce(CAST(max_date - {_AS_OF} AS INTEGER) <= 180, false) AS passed,
  CASE WHEN max_date IS NULL THEN 'no valid date among the selected rows' END AS error,
  max_date, {_AS_OF} AS as_of, CAST(max_date - {_AS_OF} AS INTEGER) AS delta_days,
  future_rows, CAST(180 AS INTEGER) AS tolerance_days
FROM agg"""

CHECK_KEYS_SQL = f"""WITH sel AS (
  SELECT country, {_day('date')} AS d, {_num('population')} AS p FROM observations WHERE country IS NOT NULL),
agg AS (
  SELECT count(*) FILTER (WHERE d IS NULL OR p IS NULL) AS null_key_rows,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT country, d FROM sel)) AS duplicate_rows,
         count(*) FILTER (WHERE p <= 0) AS nonpositive_population,
         count(*) AS evaluated_rows
  FROM sel)
SELECT null_key_rows = 0 AND duplicate_rows = 0 AND nonpositive_population = 0 AS passed,
  CAST(NULL AS VARCHAR) AS error, null_key_rows, CAST(duplicate_rows AS BIGINT) AS duplicate_rows,
  nonpositive_population, evaluated_rows
FROM agg"""

CHECK_INCIDENCE_RANGE_SQL = f"""WITH {INCIDENCE},
agg AS (
  SELECT count(*) FILTER (WHERE incidence_7d < 0 OR (incidence_7d > 2000 AND NOT isnan(incidence_7d))) AS o,
         count(*) AS n FROM incidence)
SELECT o = 0 AS passed, CAST(NULL AS VARCHAR) AS error, o AS out_of_range_rows, n AS evaluated_rows FROM agg"""

OUT_OF_RANGE_INCIDENCE_ROWS_SQL = f"""WITH {INCIDENCE}
SELECT * FROM incidence WHERE incidence_7d < 0 OR (incidence_7d > 2000 AND NOT isnan(incidence_7d))"""

_COLUMNS_TEXT = ", ".join(_ALL)
_DTYPES_TEXT = ", ".join(
    f"{c}:{'bigint' if c in ('seq', 'batch_id') else 'date' if c == 'date' else 'string'}" for c in _ALL
)
_SHAPE_TYPES_TEXT = ", ".join(f"{c}:{'bigint' if c in ('seq', 'batch_id') else 'string'}" for c in _ALL)

PROFILE_OBSERVATIONS_SQL = f"""SELECT count(*) AS n_rows, CAST(18 AS INTEGER) AS n_columns,
  '{_COLUMNS_TEXT}' AS columns, '{_DTYPES_TEXT}' AS dtypes,
  min({_num('new_cases')}) AS min_new_cases, max({_num('new_cases')}) AS max_new_cases,
  avg(CASE WHEN {_missing('new_cases')} THEN 1.0 ELSE 0.0 END) AS pct_na_new_cases,
  avg(CASE WHEN {_missing('people_vaccinated')} THEN 1.0 ELSE 0.0 END) AS pct_na_people_vaccinated,
  min({_day('date')}) AS min_date, max({_day('date')}) AS max_date
FROM observations"""

PROFILE_EXPORT_SQL = PROFILE_OBSERVATIONS_SQL

TABLE_SHAPE_SQL = f"""SELECT count(*) AS n_rows, CAST(18 AS INTEGER) AS n_columns,
  '{_COLUMNS_TEXT}' AS columns, '{_SHAPE_TYPES_TEXT}' AS dtypes FROM observations"""

BATCH_MANIFEST_RECONCILIATION_SQL = """WITH per_seq AS (
  SELECT batch_id, seq, count(*) AS n FROM observations GROUP BY batch_id, seq),
landed AS (SELECT batch_id, count(*) AS landed_rows, max(n) AS copies FROM per_seq GROUP BY batch_id)
SELECT b.batch_id, b.status, b.declared_rows,
  CAST(coalesce(l.landed_rows, 0) AS BIGINT) AS landed_rows, CAST(coalesce(l.copies, 0) AS BIGINT) AS copies,
  coalesce(l.landed_rows, 0) = b.declared_rows AS matches
FROM batches b LEFT JOIN landed l ON b.batch_id = l.batch_id"""

UNKNOWN_REPORT_ENTITIES_SQL = """WITH names AS (
  SELECT DISTINCT report_id, name FROM (SELECT report_id, unnest(countries) AS name FROM report_settings)
  WHERE name IS NOT NULL)
SELECT report_id, name,
  EXISTS (SELECT 1 FROM observations o WHERE o.country = names.name) AS seen_in_observations
FROM names WHERE name NOT IN (SELECT country FROM locations)"""

LATE_ROWS_PER_BATCH_SQL = f"""WITH rows AS (
  SELECT o.batch_id, {_day('o.date')} AS d, b.published_on FROM observations o
  LEFT JOIN batches b ON o.batch_id = b.batch_id)
SELECT batch_id, count(*) AS landed_rows,
  count(*) FILTER (WHERE d IS NULL) AS bad_date_rows,
  count(*) FILTER (WHERE d < published_on - INTERVAL 7 DAY) AS late_rows,
  count(*) FILTER (WHERE d > published_on) AS future_rows
FROM rows GROUP BY batch_id"""

EXACT_DUPLICATE_ROWS_SQL = f"""SELECT seq, batch_id, count(*) AS copies FROM observations
GROUP BY {_COLUMNS_TEXT} HAVING count(*) > 1"""

REVISION_HISTORY_SQL = f"""WITH r AS (
  SELECT country, {_day('date')} AS date, seq, batch_id, {_num('new_cases')} AS nc FROM observations),
k AS (
  SELECT country, date, count(*) AS versions, count(DISTINCT seq) AS distinct_seq,
         count(DISTINCT nc) AS distinct_new_cases, max(seq) AS last_seq, arg_max(batch_id, seq) AS last_batch_id
  FROM r WHERE date IS NOT NULL GROUP BY country, date)
SELECT *, distinct_new_cases > 1 AS changed FROM k WHERE versions > 1"""

POPULATION_CHANGES_SQL = f"""WITH r AS (
  SELECT country, {_num('population')} AS p FROM observations),
k AS (
  SELECT country, count(DISTINCT p) AS distinct_values, min(p) AS min_population, max(p) AS max_population,
         count(*) FILTER (WHERE p <= 0) AS nonpositive_rows
  FROM r WHERE country IS NOT NULL AND p IS NOT NULL GROUP BY country)
SELECT * FROM k WHERE distinct_values > 1 OR nonpositive_rows > 0"""

REPORTING_GAPS_SQL = f"""WITH {CLEAN_PANEL},
pairs AS (
  SELECT country, date AS gap_start, lead(date) OVER (PARTITION BY country ORDER BY date) AS gap_end FROM clean)
SELECT country, gap_start, gap_end, CAST(gap_end - gap_start - 1 AS INTEGER) AS missing_days
FROM pairs WHERE gap_end IS NOT NULL AND gap_end - gap_start > 1"""

PROFILE_PER_BATCH_SQL = f"""SELECT batch_id, count(*) AS n_rows,
  min({_num('new_cases')}) AS min_new_cases, max({_num('new_cases')}) AS max_new_cases,
  avg(CASE WHEN {_missing('new_cases')} THEN 1.0 ELSE 0.0 END) AS pct_na_new_cases,
  avg(CASE WHEN {_missing('people_vaccinated')} THEN 1.0 ELSE 0.0 END) AS pct_na_people_vaccinated,
  min({_day('date')}) AS min_date, max({_day('date')}) AS max_date
FROM observations GROUP BY batch_id"""

_TYPED_SELECT = "SELECT seq, country, date, new_cases, people_vaccinated, population FROM typed"

FILTER_ENTITIES_SQL = f"WITH {TYPED_ROWS} {_TYPED_SELECT} WHERE country IN (SELECT country FROM locations)"

FILTER_NOT_FUTURE_SQL = f"WITH {TYPED_ROWS} {_TYPED_SELECT} WHERE date <= {_AS_OF}"

DROP_INCOMPLETE_ROWS_SQL = (
    f"WITH {TYPED_ROWS} {_TYPED_SELECT} WHERE new_cases IS NOT NULL AND people_vaccinated IS NOT NULL"
)

DEDUPE_KEEP_LAST_SQL = f"""WITH {TYPED_ROWS},
ranked AS (SELECT *, row_number() OVER (PARTITION BY country, date ORDER BY seq DESC) AS rn FROM typed)
SELECT seq, country, date, new_cases, people_vaccinated, population FROM ranked WHERE rn = 1"""

ALIGN_WEEKS_SQL = f"""WITH {WEEKLY}
SELECT date AS week_end, country, weekly_cases, prev AS previous_weekly_cases
FROM lagged WHERE weekly_cases IS NOT NULL AND prev IS NOT NULL"""

COLUMN_EXTENT_SQL = f"""SELECT min({_num('new_cases')}) AS min_new_cases, max({_num('new_cases')}) AS max_new_cases,
  min({_num('people_vaccinated')}) AS min_people_vaccinated, max({_num('people_vaccinated')}) AS max_people_vaccinated,
  min({_num('population')}) AS min_population, max({_num('population')}) AS max_population,
  min({_day('date')}) AS min_date, max({_day('date')}) AS max_date
FROM observations"""

NULL_FRACTION_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, avg(CASE WHEN "
    f"{_missing(c) if c in _TEXT else f'({c} IS NULL)'} THEN 1.0 ELSE 0.0 END) AS null_fraction FROM observations"
    for c in _ALL
)

COUNT_FUTURE_ROWS_SQL = f"""SELECT count(*) FILTER (WHERE {_day('date')} > {_AS_OF}) AS future_rows,
  count(*) FILTER (WHERE {_day('date')} IS NULL) AS undated_rows FROM observations"""

COUNT_INCOMPLETE_ROWS_SQL = f"""SELECT count(*) FILTER (
  WHERE country IS NULL OR {_day('date')} IS NULL OR {_num('population')} IS NULL) AS incomplete_rows
FROM observations"""

COUNT_DUPLICATE_KEYS_SQL = f"""WITH k AS (SELECT DISTINCT country, {_day('date')} AS d FROM observations)
SELECT CAST((SELECT count(*) FROM observations) - (SELECT count(*) FROM k) AS BIGINT) AS duplicate_rows,
  (SELECT count(*) FROM k) AS distinct_keys"""

ROLLING_MEAN_7_SQL = f"""WITH {CLEAN_PANEL},
clipped AS (SELECT country, date, {_finite(_CLIPPED)} AS c FROM clean)
SELECT country, date, {_sum7('c')} / 7 AS mean_cases_7 FROM clipped
WINDOW w AS (PARTITION BY country ORDER BY date)"""

ROLLING_SUM_7_SQL = f"WITH {WEEKLY} SELECT country, date, weekly_cases FROM weekly"

LAG_WEEKLY_SUM_SQL = f"WITH {WEEKLY} SELECT country, date, weekly_cases, prev AS lagged_weekly_cases FROM lagged"

SORT_PANEL_SQL = CLEAN_OBSERVATIONS_SQL

COERCE_DATES_SQL = f"SELECT seq, date AS date_text, {_day('date')} AS day FROM observations"

COERCE_NUMBERS_SQL = "SELECT seq, " + ", ".join(f"{_num(c)} AS {c}" for c in _NUMERIC) + " FROM observations"

DAYS_AHEAD_SQL = f"""SELECT seq, {_day('date')} AS day, CAST({_day('date')} - {_AS_OF} AS INTEGER) AS days_ahead
FROM observations"""

DAILY_INCIDENCE_RATE_SQL = f"WITH {RATES} SELECT country, date, r AS daily_rate FROM rates"

LATEST_METRICS_PER_ENTITY_SQL = f"""WITH {INCIDENCE},
clipped AS (SELECT country, date, {_finite(_CLIPPED)} AS c FROM clean),
weekly AS (
  SELECT country, date, {_sum7('c')} AS weekly_cases FROM clipped
  WINDOW w AS (PARTITION BY country ORDER BY date)),
lagged AS (
  SELECT country, date, weekly_cases, lag(weekly_cases, 7) OVER (PARTITION BY country ORDER BY date) AS prev
  FROM weekly),
growth AS (
  SELECT date AS week_end, country, weekly_cases, weekly_cases / prev AS growth_factor_7d
  FROM lagged WHERE weekly_cases IS NOT NULL AND prev IS NOT NULL AND prev <> 0),
last AS (SELECT country, max(date) AS last_date FROM clean GROUP BY country),
inc AS (SELECT country, max(date) AS incidence_date, arg_max(incidence_7d, date) AS incidence_7d
        FROM incidence GROUP BY country),
gro AS (SELECT country, max(week_end) AS growth_week_end, arg_max(weekly_cases, week_end) AS weekly_cases,
               arg_max(growth_factor_7d, week_end) AS growth_factor_7d FROM growth GROUP BY country)
SELECT last.country, last_date, incidence_date, incidence_7d, growth_week_end, weekly_cases, growth_factor_7d
FROM last LEFT JOIN inc ON last.country = inc.country LEFT JOIN gro ON last.country = gro.country"""

APPROX_INCIDENCE_QUANTILES_SQL = f"""WITH {INCIDENCE},
ordered AS (
  SELECT country, incidence_7d, row_number() OVER (PARTITION BY country ORDER BY incidence_7d) AS pos,
         count(*) OVER (PARTITION BY country) AS n FROM incidence)
SELECT country, max(n) AS n_rows,
  max(incidence_7d) FILTER (WHERE pos = greatest(CAST(ceil(0.5 * n) AS BIGINT), 1)) AS p50_incidence,
  max(incidence_7d) FILTER (WHERE pos = greatest(CAST(ceil(0.9 * n) AS BIGINT), 1)) AS p90_incidence
FROM ordered GROUP BY country"""

INCREMENTAL_BATCH_LOAD_SQL = CLEAN_OBSERVATIONS_SQL

UPSERT_CLEAN_PANEL_SQL = f"""WITH {CLEAN_PANEL.replace("FROM observations)", "FROM observations WHERE batch_id <= (SELECT max(batch_id) FROM observations))", 1)}
SELECT * FROM clean"""

REPORT_PER_SETTING_SQL = f"""WITH {INCIDENCE},
{GROWTH.split(f"{CLEAN_PANEL},", 1)[1]},
picks AS (
  SELECT DISTINCT report_id, name AS country, as_of FROM (
    SELECT report_id, unnest(countries) AS name, coalesce(as_of, {_AS_OF}) AS as_of FROM report_settings)
  WHERE name IS NOT NULL),
counts AS (
  SELECT p.report_id, 'observations' AS dataset, count(*) AS n FROM picks p JOIN clean c
    ON c.country = p.country AND c.date <= p.as_of GROUP BY p.report_id
  UNION ALL
  SELECT p.report_id, 'incidence_7d', count(*) FROM picks p JOIN incidence i
    ON i.country = p.country AND i.date <= p.as_of GROUP BY p.report_id
  UNION ALL
  SELECT p.report_id, 'growth_factor_7d', count(*) FROM picks p JOIN growth g
    ON g.country = p.country AND g.week_end <= p.as_of GROUP BY p.report_id),
grid AS (
  SELECT report_id, unnest(['observations', 'incidence_7d', 'growth_factor_7d']) AS dataset FROM report_settings)
SELECT grid.report_id, grid.dataset, CAST(coalesce(counts.n, 0) AS BIGINT) AS rows
FROM grid LEFT JOIN counts ON grid.report_id = counts.report_id AND grid.dataset = counts.dataset"""

STREAMING_CLEAN_PANEL_SQL = CLEAN_OBSERVATIONS_SQL

STREAMING_CLEANING_AUDIT_SQL = CLEANING_AUDIT_SQL

STREAMING_INCIDENCE_7D_SQL = INCIDENCE_7D_SQL

STREAMING_GROWTH_FACTOR_7D_SQL = GROWTH_FACTOR_7D_SQL

STREAMING_KEY_CHECK_SQL = CHECK_KEYS_SQL

STREAMING_PROFILE_SQL = PROFILE_OBSERVATIONS_SQL


def _details(fields: list[tuple[str, str]]) -> str:
    entries = ", ".join(f"{{'key': '{k}', 'value': CAST({v} AS VARCHAR)}}" for k, v in fields)
    return f"map_from_entries(list_filter([{entries}], lambda e: e.value IS NOT NULL))"


_FUTURE_DETAILS = _details(
    [
        ("max_date", "strftime(max_date, '%Y-%m-%d')"),
        ("as_of", "strftime(as_of, '%Y-%m-%d')"),
        ("delta_days", "delta_days"),
        ("future_rows", "future_rows"),
        ("tolerance_days", "tolerance_days"),
    ]
)
_KEYS_DETAILS = _details(
    [
        ("null_key_rows", "null_key_rows"),
        ("duplicate_rows", "duplicate_rows"),
        ("nonpositive_population", "nonpositive_population"),
        ("evaluated_rows", "evaluated_rows"),
    ]
)
_RANGE_DETAILS = _details([("out_of_range_rows", "out_of_range_rows"), ("evaluated_rows", "evaluated_rows")])

QUALITY_REPORT_SQL = f"""WITH f AS ({CHECK_FUTURE_DATES_SQL}),
k AS ({CHECK_KEYS_SQL}),
r AS ({CHECK_INCIDENCE_RANGE_SQL})
SELECT 'future_dates' AS "check", 'raw' AS dataset, passed, error, {_FUTURE_DETAILS} AS details FROM f
UNION ALL
SELECT 'keys', 'raw', passed, error, {_KEYS_DETAILS} FROM k
UNION ALL
SELECT 'incidence_range', 'incidence_7d', passed, error, {_RANGE_DETAILS} FROM r"""

DAILY_MATERIALIZATION_SQL = QUALITY_REPORT_SQL

_ALL_DAYS_INCIDENCE = INCIDENCE.replace(f"WHERE date <= {_AS_OF}),", "WHERE date <= DATE '9999-12-31'),", 1)

CHECKS_PER_SETTING_SQL = f"""WITH {_ALL_DAYS_INCIDENCE},
conf AS (
  SELECT report_id, coalesce(as_of, {_AS_OF}) AS as_of, CAST(coalesce(tolerance_days, 0) AS INTEGER) AS tol
  FROM report_settings),
picks AS (
  SELECT DISTINCT report_id, name AS country FROM (
    SELECT report_id, unnest(countries) AS name FROM report_settings) WHERE name IS NOT NULL),
sel AS (
  SELECT p.report_id, o.country, {_day('o.date')} AS d, {_num('o.population')} AS p
  FROM picks p JOIN observations o ON o.country = p.country),
fut AS (
  SELECT c.report_id, max(s.d) AS max_date, c.as_of, c.tol,
         count(s.d) FILTER (WHERE s.d > c.as_of) AS future_rows
  FROM conf c LEFT JOIN sel s ON s.report_id = c.report_id GROUP BY c.report_id, c.as_of, c.tol),
keyagg AS (
  SELECT c.report_id,
         count(s.report_id) FILTER (WHERE s.d IS NULL OR s.p IS NULL) AS null_key_rows,
         count(s.report_id) AS evaluated_rows,
         count(s.report_id) FILTER (WHERE s.p <= 0) AS nonpositive_population
  FROM conf c LEFT JOIN sel s ON s.report_id = c.report_id GROUP BY c.report_id),
keycount AS (
  SELECT report_id, count(*) AS n_keys FROM (SELECT DISTINCT report_id, country, d FROM sel) GROUP BY report_id),
keys AS (
  SELECT a.report_id, a.null_key_rows, CAST(a.evaluated_rows - coalesce(kc.n_keys, 0) AS BIGINT) AS duplicate_rows,
         a.nonpositive_population, a.evaluated_rows
  FROM keyagg a LEFT JOIN keycount kc ON kc.report_id = a.report_id),
rng AS (
  SELECT c.report_id,
         count(i.country) FILTER (WHERE i.incidence_7d < 0 OR (i.incidence_7d > 2000 AND NOT isnan(i.incidence_7d))) AS out_of_range_rows,
         count(i.country) AS evaluated_rows
  FROM conf c LEFT JOIN (
    SELECT p.report_id, inc.country, inc.incidence_7d FROM picks p
    JOIN incidence inc ON inc.country = p.country
    JOIN conf c2 ON c2.report_id = p.report_id AND inc.date <= c2.as_of) i
  ON i.report_id = c.report_id GROUP BY c.report_id)
SELECT report_id, 'future_dates' AS "check", 'raw' AS dataset,
  coalesce(CAST(max_date - as_of AS INTEGER) <= tol, false) AS passed,
  CASE WHEN max_date IS NULL THEN 'no valid date among the selected rows' END AS error,
  {_details([("max_date", "strftime(max_date, '%Y-%m-%d')"), ("as_of", "strftime(as_of, '%Y-%m-%d')"),
             ("delta_days", "CAST(max_date - as_of AS INTEGER)"), ("future_rows", "future_rows"),
             ("tolerance_days", "tol")])} AS details
FROM fut
UNION ALL
SELECT report_id, 'keys', 'raw',
  null_key_rows = 0 AND duplicate_rows = 0 AND nonpositive_population = 0, CAST(NULL AS VARCHAR), {_KEYS_DETAILS}
FROM keys
UNION ALL
SELECT report_id, 'incidence_range', 'incidence_7d', out_of_range_rows = 0, CAST(NULL AS VARCHAR), {_RANGE_DETAILS}
FROM rng"""

VINTAGE_INCIDENCE_SQL = f"""WITH {TYPED_ROWS},
drops AS (
  SELECT batch_id, published_on, row_number() OVER (ORDER BY landed_at, batch_id) AS v
  FROM batches WHERE status <> 'failed'),
rows AS (
  SELECT t.*, d.v FROM typed t JOIN drops d ON t.batch_id = d.batch_id WHERE t.date <= {_AS_OF}),
touched AS (SELECT DISTINCT v, country FROM rows WHERE country IS NOT NULL),
seen AS (
  SELECT tc.v, r.country, r.date, r.seq, r.new_cases, r.people_vaccinated, r.population
  FROM touched tc JOIN rows r ON r.country = tc.country AND r.v <= tc.v),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY v, country, date ORDER BY seq DESC) AS rn FROM seen),
panel AS (
  SELECT v, country, date, population,
         {_finite(f"({_CLIPPED} / population) * 100000")} AS r
  FROM ranked WHERE rn = 1 AND new_cases IS NOT NULL AND people_vaccinated IS NOT NULL),
inc AS (
  SELECT v, country, date, {_sum7('r')} / 7 AS incidence_7d FROM panel
  WINDOW w AS (PARTITION BY v, country ORDER BY date)),
vint AS (SELECT * FROM inc WHERE incidence_7d IS NOT NULL),
last_touch AS (SELECT country, max(v) AS v FROM touched GROUP BY country),
final AS (
  SELECT vint.country, vint.date, vint.incidence_7d AS final_incidence_7d
  FROM vint JOIN last_touch lt ON vint.country = lt.country AND vint.v = lt.v),
published AS (
  SELECT t.v, k.country, k.date, vint.incidence_7d,
         lag(vint.incidence_7d) OVER (PARTITION BY k.country, k.date ORDER BY t.v) AS before
  FROM (SELECT DISTINCT country, date FROM vint) k JOIN touched t ON t.country = k.country
  LEFT JOIN vint ON vint.v = t.v AND vint.country = k.country AND vint.date = k.date)
SELECT d.batch_id, d.published_on, p.country, p.date, p.incidence_7d, f.final_incidence_7d,
       p.incidence_7d - f.final_incidence_7d AS revision
FROM published p JOIN drops d ON p.v = d.v
LEFT JOIN final f ON f.country = p.country AND f.date = p.date
WHERE p.incidence_7d IS DISTINCT FROM p.before"""

# The next two add up whole groups in no fixed order, so results agree within rounding only.
CONTINENT_INCIDENCE_7D_SQL = f"""WITH {INCIDENCE},
places AS (SELECT country, arg_min_null(continent, location_id) AS continent FROM locations GROUP BY country)
SELECT continent, date, count(*) AS countries, sum(population) AS population,
  sum(incidence_7d * population) / sum(population) AS incidence_7d
FROM incidence JOIN clean USING (country, date) JOIN places USING (country)
WHERE continent IS NOT NULL AND population >= 0 AND population < CAST('inf' AS DOUBLE)
GROUP BY continent, date"""

INCIDENCE_BY_VACCINATION_COVERAGE_SQL = f"""WITH {INCIDENCE}
SELECT CAST(least(floor(people_vaccinated * 100 / population / 10) * 10, 100) AS INTEGER) AS coverage_from,
  count(DISTINCT country) AS countries, count(*) AS country_days, avg(incidence_7d) AS mean_incidence_7d
FROM incidence JOIN clean USING (country, date)
WHERE population >= 0 AND population < CAST('inf' AS DOUBLE)
  AND people_vaccinated >= 0 AND people_vaccinated < CAST('inf' AS DOUBLE)
GROUP BY 1"""

HOME_COUNTRY_COMPARISON_SQL = f"""WITH {INCIDENCE},
{GROWTH.split(f"{CLEAN_PANEL},", 1)[1]},
both_metrics AS (
  SELECT i.country, i.date, i.incidence_7d, g.growth_factor_7d
  FROM incidence i LEFT JOIN growth g ON g.country = i.country AND g.week_end = i.date)
SELECT b.country, b.date, b.incidence_7d, h.incidence_7d AS home_incidence_7d,
  CASE WHEN h.incidence_7d <> 0 THEN b.incidence_7d / h.incidence_7d END AS incidence_ratio,
  b.growth_factor_7d, h.growth_factor_7d AS home_growth_factor_7d
FROM both_metrics b JOIN both_metrics h ON b.date = h.date
WHERE h.country = 'Quelmar Isles' AND b.country <> 'Quelmar Isles'"""

WEEKLY_INCIDENCE_ROLLUP_SQL = f"""WITH {RATES},
days AS (
  SELECT country, date, r, {_sum7('r')} / 7 AS inc, lag(date, 6) OVER w AS first_date,
         CAST(date_trunc('week', date) AS DATE) AS week_start
  FROM rates WINDOW w AS (PARTITION BY country ORDER BY date))
SELECT country, week_start, count(*) AS clean_days, sum(r ORDER BY date) / count(r) AS calendar_incidence,
  arg_max_null(inc, date) AS incidence_7d,
  arg_max_null(CASE WHEN inc IS NOT NULL THEN CAST(date - first_date + 1 AS INTEGER) END, date) AS window_days
FROM days GROUP BY country, week_start"""

LATEST_PANEL_QUALITY_BY_COUNTRY_SQL = f"""WITH {CLEAN_PANEL},
faults AS (
  SELECT country, new_cases IS NULL OR people_vaccinated IS NULL AS incomplete, coalesce(population <= 0, false) AS nonpositive
  FROM ranked WHERE rn = 1 AND country IS NOT NULL),
shares AS (
  SELECT country, count(*) AS days, count(*) FILTER (WHERE incomplete) AS incomplete_days,
         count(*) FILTER (WHERE nonpositive) AS nonpositive_population_days,
         count(*) FILTER (WHERE incomplete OR nonpositive) AS unreliable_days
  FROM faults GROUP BY country)
SELECT *, unreliable_days / days AS unreliable_share, rank() OVER (ORDER BY unreliable_days / days DESC) AS rank FROM shares"""

OBSERVED_NAME_REPAIRS_SQL = """WITH observed AS (
  SELECT country AS observed_name, count(*) AS raw_rows FROM observations
  WHERE country IS NOT NULL AND country NOT IN (SELECT country FROM locations) GROUP BY country)
SELECT observed_name, raw_rows,
  (SELECT CASE WHEN count(DISTINCT l.country) = 1 THEN min(l.country) END FROM locations l
   WHERE lower(trim(l.country, ' ')) = lower(trim(observed_name, ' '))) AS country
FROM observed"""

RUNNING_TOTAL_BREAKS_SQL = f"""WITH days AS (
  SELECT country, {_day('date')} AS date, {_num('total_cases')} AS total_cases, {_num('new_cases')} AS new_cases, seq
  FROM observations WHERE country IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY country, date ORDER BY seq DESC) AS rn FROM days WHERE date <= {_AS_OF}),
latest AS (SELECT * FROM ranked WHERE rn = 1)
SELECT a.country, a.date, b.total_cases AS previous_total_cases, a.total_cases, a.new_cases,
  a.total_cases - b.total_cases - a.new_cases AS unexplained_cases
FROM latest a JOIN latest b ON a.country = b.country AND b.date = a.date - 1
WHERE abs(a.total_cases) < CAST('inf' AS DOUBLE) AND abs(b.total_cases) < CAST('inf' AS DOUBLE)
  AND abs(a.new_cases) < CAST('inf' AS DOUBLE) AND a.total_cases - b.total_cases - a.new_cases <> 0"""


# ---- trends. Growth, forecasts and similarities use logarithms, roots or long sums, so they agree within rounding only.
LATEST_DAYS = f"""typed_days AS (
  SELECT seq, country, {_day('date')} AS date, {_num('new_cases')} AS new_cases, {_num('people_vaccinated')} AS people_vaccinated,
         {_num('population')} AS population, {_num('reproduction_rate')} AS published_rate
  FROM observations),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY country, date ORDER BY seq DESC) AS rn
    FROM typed_days WHERE date <= {_AS_OF} AND country IS NOT NULL)
  WHERE rn = 1),
case_days AS (SELECT *, {_CLIPPED} AS cases FROM latest WHERE abs(new_cases) < CAST('inf' AS DOUBLE))"""

RECOVERED_INCIDENCE_7D_SQL = f"""WITH {LATEST_DAYS},
known AS (SELECT country, date, people_vaccinated FROM latest WHERE people_vaccinated IS NOT NULL),
usable AS (
  SELECT l.country, l.date, l.new_cases, k.people_vaccinated, k.date AS vaccinated_on, l.population
  FROM latest l ASOF JOIN known k ON l.country = k.country AND l.date >= k.date
  WHERE l.new_cases IS NOT NULL AND l.date - k.date <= 14),
rates AS (SELECT *, {_finite(f'({_CLIPPED} / population) * 100000')} AS r FROM usable)
SELECT country, date, new_cases, people_vaccinated, vaccinated_on, population, {_sum7('r')} / 7 AS incidence_7d
FROM rates WINDOW w AS (PARTITION BY country ORDER BY date)"""

EPIDEMIC_WAVES_SQL = f"""WITH {GROWTH},
placed AS (
  SELECT *, growth_factor_7d > 1 AS grows, max(week_end) OVER (PARTITION BY country) AS last_row,
         row_number() OVER (PARTITION BY country ORDER BY week_end)
         - row_number() OVER (PARTITION BY country, growth_factor_7d > 1 ORDER BY week_end) AS wave
  FROM growth)
SELECT country, min(week_end) AS wave_start, max(week_end) AS wave_end, count(*) AS growth_rows, max(weekly_cases) AS peak_weekly_cases,
  (array_agg(week_end ORDER BY weekly_cases DESC, week_end))[1] AS peak_week_end, max(week_end) = any_value(last_row) AS ongoing
FROM placed WHERE grows GROUP BY country, wave"""

_PRESSURE = "0e0 + " + " + ".join(f"{weight}e0 * lag(cases, {k}) OVER w" for k, weight in enumerate((0.1, 0.15, 0.2, 0.2, 0.15, 0.1, 0.1), 1))
REPRODUCTION_NUMBER_SQL = f"""WITH {LATEST_DAYS},
pressures AS (
  SELECT *, {_PRESSURE} AS pressure, lag(date, 13) OVER w AS first_date
  FROM case_days WINDOW w AS (PARTITION BY country ORDER BY date)),
sums AS (
  SELECT country, date, published_rate, first_date, {_sum7('cases')} AS cases, {_sum7('pressure')} AS pressure
  FROM pressures WINDOW w AS (PARTITION BY country ORDER BY date))
SELECT country, date, cases / pressure AS reproduction_number, published_rate FROM sums WHERE date - first_date = 13 AND pressure > 0"""

WEEKDAY_CASE_OUTLIERS_SQL = f"""WITH {LATEST_DAYS},
near AS (
  SELECT d.country, d.date, d.new_cases, list(n.new_cases) AS near
  FROM case_days d JOIN case_days n ON n.country = d.country AND abs(n.date - d.date) IN (7, 14, 21, 28)
  GROUP BY ALL HAVING count(*) >= 4),
expected AS (SELECT *, list_median(near) AS expected_cases FROM near),
spreads AS (SELECT *, list_median([abs(x - expected_cases) FOR x IN near]) AS spread FROM expected)
SELECT country, date, new_cases, expected_cases, spread FROM spreads WHERE abs(new_cases - expected_cases) > 10 * greatest(spread, 1)"""

CASE_TOTALS_BY_LEVEL_SQL = f"""WITH {LATEST_DAYS},
days AS (
  SELECT country, (SELECT arg_min_null(continent, location_id) FROM locations l WHERE l.country = d.country) AS continent,
         CAST(date_trunc('month', date) AS DATE) AS month, new_cases FROM case_days d)
SELECT 'country_month' AS level, continent, country, month, count(*) AS country_days, sum(new_cases) AS new_cases FROM days GROUP BY ALL
UNION ALL SELECT 'country', continent, country, NULL, count(*), sum(new_cases) FROM days GROUP BY ALL
UNION ALL SELECT 'continent_month', continent, NULL, month, count(*), sum(new_cases) FROM days GROUP BY ALL
UNION ALL SELECT 'continent', continent, NULL, NULL, count(*), sum(new_cases) FROM days GROUP BY ALL
UNION ALL SELECT 'month', NULL, NULL, month, count(*), sum(new_cases) FROM days GROUP BY ALL
UNION ALL SELECT 'total', NULL, NULL, NULL, count(*), sum(new_cases) FROM days HAVING count(*) > 0"""

REPORTING_COMPLETENESS_BY_DELAY_SQL = f"""WITH {TYPED_ROWS},
reports AS (
  SELECT country, date, seq, {_CLIPPED} AS cases, CAST(published_on - date AS INTEGER) AS delay
  FROM typed JOIN batches USING (batch_id)
  WHERE country IS NOT NULL AND abs(new_cases) < CAST('inf' AS DOUBLE) AND published_on >= date),
finals AS (SELECT country, date, arg_max(cases, seq) AS final FROM reports GROUP BY ALL),
delays AS (SELECT CAST(unnest(range(0, (SELECT max(delay) + 1 FROM reports))) AS INTEGER) AS delay_days),
known AS (
  SELECT delay_days, country, date, arg_max(cases, seq) AS known FROM delays JOIN reports ON delay <= delay_days GROUP BY ALL)
SELECT delay_days, count(*) AS days, count(known) AS known_days, coalesce(sum(known), 0e0) AS known_cases, sum(final) AS final_cases,
  CASE WHEN sum(final) <> 0 THEN coalesce(sum(known), 0e0) / sum(final) END AS completeness
FROM delays JOIN finals ON date <= (SELECT max(published_on) FROM batches) - delay_days
LEFT JOIN known USING (delay_days, country, date) GROUP BY delay_days"""

WEEKLY_CASE_FORECAST_SQL = f"""WITH {LATEST_DAYS},
weeks AS (
  SELECT country, CAST(date_trunc('week', date) AS DATE) AS week, sum(cases) AS cases, ln(1 + sum(cases)) AS level
  FROM case_days GROUP BY ALL HAVING count(*) = 7),
growths AS (SELECT a.country, a.week, a.level - b.level AS growth FROM weeks a JOIN weeks b ON b.country = a.country AND b.week = a.week - 7)
SELECT w.country, w.week + 7 AS week_start, w.cases AS previous_cases,
  greatest(exp(w.level + 0.8e0 * coalesce((
    SELECT avg(growth) FROM growths g WHERE g.country = w.country AND g.week BETWEEN w.week - 14 AND w.week), 0)) - 1, 0) AS forecast_cases,
  n.cases AS actual_cases
FROM weeks w LEFT JOIN weeks n ON n.country = w.country AND n.week = w.week + 7"""

SIMILAR_COUNTRY_CURVES_SQL = f"""WITH curves AS (
  SELECT country, week_start, calendar_incidence AS v FROM ({WEEKLY_INCIDENCE_ROLLUP_SQL}) WHERE calendar_incidence > 0),
sizes AS (SELECT country, sqrt(sum(v * v)) AS size FROM curves GROUP BY country),
pairs AS (
  SELECT a.country, b.country AS similar_country, sum(a.v * b.v) / (any_value(s.size) * any_value(t.size)) AS similarity
  FROM curves a JOIN curves b ON a.week_start = b.week_start AND a.country <> b.country
  JOIN sizes s ON s.country = a.country JOIN sizes t ON t.country = b.country GROUP BY a.country, b.country)
SELECT *, row_number() OVER (PARTITION BY country ORDER BY round(similarity, 12) DESC, similar_country) AS rank FROM pairs QUALIFY rank <= 5"""

CASES_BY_POPULATION_PERIOD_SQL = f"""WITH {LATEST_DAYS},
spans AS (SELECT country, min(date) AS first_day, max(date) AS last_day FROM latest GROUP BY country),
figures AS (
  SELECT country, date, population, lag(population) OVER (PARTITION BY country ORDER BY date) AS before
  FROM latest WHERE population > 0 AND population < CAST('inf' AS DOUBLE)),
periods AS (
  SELECT country, CASE WHEN before IS NULL THEN first_day ELSE date END AS valid_from,
    CAST(coalesce(lead(date) OVER (PARTITION BY country ORDER BY date) - 1, last_day) AS DATE) AS valid_until, population
  FROM figures JOIN spans USING (country) WHERE before IS DISTINCT FROM population)
SELECT p.country, valid_from, valid_until, p.population, count(c.date) AS case_days, coalesce(sum(c.cases), 0) AS cases,
  sum(c.cases) / count(c.date) / p.population * 100000 AS daily_rate
FROM periods p LEFT JOIN case_days c ON c.country = p.country AND c.date BETWEEN valid_from AND valid_until
GROUP BY p.country, valid_from, valid_until, p.population"""
