"""DuckDB SQL fragments stating the cleaning and windowing rules.

The query modules build the SQL of their expected results from these pieces; each piece
restates one rule of the Spark code independently (regular expressions and
``try_strptime`` instead of ``try_make_timestamp_ntz``, window functions
instead of grouped struct minimums), so a test that compares the two checks
the rule, not the code.
"""

from __future__ import annotations

from datetime import datetime, timedelta

TS_T = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{3})?"
TS_SPACE = r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}"
NUMERAL = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"

BACKFILL_AS_OF = datetime(2024, 5, 31, 6, 0, 0)


def ts(col: str) -> str:
    return (f"(CASE WHEN regexp_full_match({col}, '{TS_T}') OR regexp_full_match({col}, "
            f"'{TS_SPACE}') THEN try_strptime({col}, ['%Y-%m-%dT%H:%M:%S.%g', "
            f"'%Y-%m-%dT%H:%M:%S', '%Y-%m-%d %H:%M:%S']) END)")


def dbl(col: str) -> str:
    return (f"(CASE WHEN regexp_full_match(trim({col}), '{NUMERAL}') "
            f"THEN TRY_CAST(trim({col}) AS DOUBLE) END)")


def bigint(col: str) -> str:
    return f"CAST({dbl(col)} AS BIGINT)"


INCIDENT_COLS = ("id, case_number, date, iucr, primary_type, description, fbi_code, block, "
                 "location_description, community_area, district, ward, beat, x_coordinate, "
                 "y_coordinate, latitude, longitude, arrest, domestic, year, updated_on")


def typed_feed(source: str = "crime_feed") -> str:
    """Every landed row with the eleven columns typed."""
    return f"""SELECT batch, _seq, id, case_number, {ts('date')} AS date, iucr, primary_type,
  description, fbi_code, block, location_description,
  {bigint('community_area')} AS community_area, {bigint('district')} AS district,
  {bigint('ward')} AS ward, {bigint('beat')} AS beat,
  {dbl('x_coordinate')} AS x_coordinate, {dbl('y_coordinate')} AS y_coordinate,
  {dbl('latitude')} AS latitude, {dbl('longitude')} AS longitude,
  arrest, domestic, {bigint('year')} AS year, {ts('updated_on')} AS updated_on
FROM {source}"""


def cleaned(source: str = "crime_feed") -> str:
    """Rows of ``source`` cleaned per batch: first delivery per id, then complete."""
    return f"""SELECT batch, _seq, {INCIDENT_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY batch, id ORDER BY _seq) AS rn
  FROM ({typed_feed(source)}))
WHERE rn = 1 AND date IS NOT NULL AND primary_type IS NOT NULL AND community_area IS NOT NULL"""


def backfill_window(limit: int | None = 50_000, days: int = 150) -> str:
    start = (BACKFILL_AS_OF - timedelta(days=days)).isoformat(" ")
    cap = f"LIMIT {limit}" if limit is not None else ""
    return f"""SELECT * FROM crime_feed
WHERE batch = 'initial' AND {ts('date')} >= TIMESTAMP '{start}'
ORDER BY {ts('date')} DESC, id, _seq {cap}"""


def daily_windows(limit: int = 10_000) -> str:
    """Every daily batch's 24-hour window before 06:00 of its day, newest ``limit``."""
    run = "(strptime(batch, '%Y%m%d') + INTERVAL 6 HOUR)"
    return f"""SELECT * EXCLUDE (rk) FROM (
  SELECT *, row_number() OVER (PARTITION BY batch ORDER BY {ts('date')} DESC, id, _seq) AS rk
  FROM crime_feed
  WHERE regexp_full_match(batch, '\\d{{8}}')
    AND {ts('date')} >= {run} - INTERVAL 24 HOUR AND {ts('date')} < {run})
WHERE rk <= {limit}"""


def daily_window(batch: str, limit: int = 10_000) -> str:
    return f"SELECT * FROM ({daily_windows(limit)}) WHERE batch = '{batch}'"


def run_rows(include_backfill: bool = True, capped: bool = True) -> str:
    """Cleaned rows of every run with the run's order (backfill first, then
    daily batches by name)."""
    initial, daily = (backfill_window(), daily_windows()) if capped else (
        backfill_window(None), daily_windows(2**62))
    parts = []
    if include_backfill:
        parts.append(f"SELECT *, '0' AS run_key FROM ({cleaned('(' + initial + ')')})")
    parts.append(f"SELECT *, batch AS run_key FROM ({cleaned('(' + daily + ')')})")
    return " UNION ALL ".join(parts)


def replay_store(include_backfill: bool = True, capped: bool = True) -> str:
    """The store after the runs: stored rows, then each new id's row from its
    first run."""
    return f"""SELECT {INCIDENT_COLS} FROM raw_crimes
UNION ALL
SELECT {INCIDENT_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY run_key) AS first_run
  FROM ({run_rows(include_backfill, capped)}) WHERE id NOT IN (SELECT id FROM raw_crimes))
WHERE first_run = 1"""


def replay_daily_insert(include_backfill: bool = True) -> str:
    """Daily counts under first write wins: each key's count in the first run
    whose cleaned rows hold it."""
    return f"""SELECT date, community_area, crime_count FROM (
  SELECT *, row_number() OVER (PARTITION BY date, community_area ORDER BY run_key) AS k
  FROM (SELECT CAST(date AS DATE) AS date, community_area, run_key, COUNT(*) AS crime_count
        FROM ({run_rows(include_backfill)}) GROUP BY ALL))
WHERE k = 1"""


def daily_counts(source: str) -> str:
    return f"""SELECT CAST(date AS DATE) AS date, community_area, COUNT(*) AS crime_count
FROM {source} WHERE date IS NOT NULL AND community_area IS NOT NULL GROUP BY 1, 2"""


def rate(flag: str) -> str:
    hits = f"sum(CASE WHEN {flag} THEN 1 ELSE 0 END)"
    return f"CAST((20000 * {hits} + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 10000.0"


def panel(source: str = "raw_crimes") -> str:
    return f"""SELECT CAST(date AS DATE) AS date, community_area, COUNT(*) AS crime_count,
  {rate('arrest')} AS arrest_rate, {rate('domestic')} AS domestic_rate
FROM {source} WHERE date IS NOT NULL AND community_area IS NOT NULL GROUP BY 1, 2"""


def features(source: str = "raw_crimes", rate_lag: bool = False) -> str:
    """The training table over the panel of ``source``."""
    w = "OVER (PARTITION BY community_area ORDER BY date"
    def roll(k):
        frame = f"{w} ROWS BETWEEN {k} PRECEDING AND 1 PRECEDING)"
        return f"CASE WHEN count(crime_count) {frame} = {k} THEN avg(crime_count) {frame} END"
    rates = (f"lag(arrest_rate, 1) {w}) AS arrest_rate, lag(domestic_rate, 1) {w}) AS domestic_rate"
             if rate_lag else "arrest_rate, domestic_rate")
    return f"""SELECT * FROM (
  SELECT date, community_area,
    CAST(isodow(date) - 1 AS INTEGER) AS day_of_week, CAST(month(date) AS INTEGER) AS month,
    CAST(day(date) AS INTEGER) AS day, CAST(quarter(date) AS INTEGER) AS quarter,
    CAST(weekofyear(date) AS INTEGER) AS week_of_year,
    CAST(isodow(date) >= 6 AS INTEGER) AS is_weekend,
    CAST((month(date) % 12) // 3 + 1 AS INTEGER) AS season,
    lag(crime_count, 1) {w}) AS lag_1, lag(crime_count, 7) {w}) AS lag_7,
    lag(crime_count, 30) {w}) AS lag_30,
    {roll(7)} AS rolling_avg_7, {roll(30)} AS rolling_avg_30,
    {rates}, crime_count
  FROM ({panel(source)}))
WHERE lag_30 IS NOT NULL AND rolling_avg_30 IS NOT NULL"""


def holdout(order: str, source: str = "raw_crimes") -> str:
    """Training rows with ``is_test``: the last ceil(n / 5) in ``order``."""
    return f"""SELECT *, row_number() OVER (ORDER BY {order}) >
  COUNT(*) OVER () - CAST(ceil(0.2 * COUNT(*) OVER ()) AS BIGINT) AS is_test
FROM ({features(source)})"""


def history(source: str = "raw_crimes", rows: int = 60) -> str:
    return f"""SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY community_area ORDER BY date DESC) AS rn
  FROM ({panel(source)})) WHERE rn <= {rows}"""
