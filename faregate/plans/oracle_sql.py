"""Expected-result SQL (DuckDB dialect) stating what each query returns.

These are test oracles, not the implementation: they express staging the
direct way, with ``MAX() OVER (PARTITION BY ...)`` window imputation and
``ROW_NUMBER()`` deduplication over the raw ``taps`` table, while the Spark
jobs use donor aggregates, broadcast lookups and partial aggregates. Tables
are referenced by name (``taps``, ``tap_lines``, ``check_rules``).

Dialect notes: DuckDB's ``dayofweek`` is 0 on Sunday and 6 on Saturday;
``CAST(double AS INTEGER)`` rounds, so fares use ``trunc`` first; sums of
integers are HUGEINT and are cast to BIGINT.
"""

from __future__ import annotations

# Raw columns in table order.
RAW = (
    "transID, payCardID, payCardBank, payCardName, payCardSex, payCardBirthdate, corridorID, "
    "corridorName, direction, tapInStops, tapInStopsName, tapInStopsLat, tapInStopsLon, stopStartSeq, "
    "tapInTime, tapOutStops, tapOutStopsName, tapOutStopsLat, tapOutStopsLon, stopEndSeq, tapOutTime, payAmount"
).split(", ")


def _order(first: list[str]) -> str:
    return ", ".join(f"{c} ASC NULLS LAST" for c in first + [c for c in RAW if c not in first])


def _donor(target: str, partner: str, null_group: bool) -> str:
    window = f"MAX({target}) OVER (PARTITION BY {partner})"
    if not null_group:
        window = f"CASE WHEN {partner} IS NOT NULL THEN {window} END"
    return f"COALESCE({target}, {window}) AS r_{target}"


def _staging_ctes(dedup: str, null_group: bool) -> str:
    """CTEs ``kept``, ``repaired``, ``survivors`` and ``staging``."""
    pairs = [("corridorID", "corridorName"), ("tapInStops", "tapInStopsName"), ("tapOutStops", "tapOutStopsName")]
    donors = ",\n    ".join(
        d for code, name in pairs for d in (_donor(name, code, null_group), _donor(code, name, null_group))
    )
    key, first = {"card": ("payCardID", ["tapInTime", "transID"]), "transaction": ("transID", ["tapInTime", "payCardID"])}[dedup]
    return f"""kept AS (
  SELECT * FROM taps WHERE payCardID IS NOT NULL
),
repaired AS (
  SELECT *,
    {donors}
  FROM kept
),
survivors AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY {key} ORDER BY {_order(first)}) AS rn FROM repaired
  ) WHERE rn = 1
),
staging AS (
  SELECT
    transID AS transaction_id,
    payCardID AS card_id,
    payCardBank AS card_bank_name,
    payCardName AS card_holder_name,
    payCardSex AS customer_gender,
    payCardBirthdate AS customer_birthdate,
    COALESCE(CAST(trunc(payAmount) AS INTEGER), 0) AS payment_amount,
    tapInStopsLat AS tap_in_latitude,
    tapInStopsLon AS tap_in_longitude,
    tapOutStopsLat AS tap_out_latitude,
    tapOutStopsLon AS tap_out_longitude,
    COALESCE(r_corridorName, 'Unknown Route') AS corridor_name,
    COALESCE(r_corridorID, '-1') AS corridor_id,
    direction,
    COALESCE(r_tapInStopsName, 'Unknown Tap In Name') AS tap_in_name,
    COALESCE(r_tapInStops, '-1') AS tap_in_id,
    stopStartSeq AS tap_in_sequence,
    stopEndSeq AS tap_out_sequence,
    COALESCE(r_tapOutStopsName, 'Unknown Tap out Name') AS tap_out_name,
    COALESCE(r_tapOutStops, '-1') AS tap_out_id,
    tapInTime AS tap_in_timestamp,
    tapOutTime AS tap_out_timestamp
  FROM survivors
)"""


STAGING_CTES = _staging_ctes("card", True)
STAGING_CORRECTED_CTES = _staging_ctes("transaction", False)

# Gold models over ``staging``.
GOLD_CTES = """fct AS (
  SELECT transaction_id, card_id, customer_gender, payment_amount,
         CAST(tap_in_timestamp AS DATE) AS date_key, tap_in_id, tap_out_id
  FROM staging WHERE transaction_id IS NOT NULL
),
fct_corridor AS (
  SELECT transaction_id, card_id, CAST(tap_in_timestamp AS DATE) AS date_key, corridor_id,
         tap_in_id, tap_out_id, customer_gender, payment_amount
  FROM staging WHERE transaction_id IS NOT NULL
),
cards AS (
  SELECT card_id, MAX(card_bank_name) AS card_bank_name, MAX(customer_birthdate) AS customer_birthdate
  FROM staging WHERE card_id IS NOT NULL GROUP BY card_id
),
sightings AS (
  SELECT card_id, 'tap_in' AS role, transaction_id, tap_in_id AS station_id, tap_in_name AS station_name,
         tap_in_latitude AS station_latitude, tap_in_longitude AS station_longitude, corridor_id, corridor_name
  FROM staging WHERE tap_in_id IS NOT NULL
  UNION ALL
  SELECT card_id, 'tap_out', transaction_id, tap_out_id, tap_out_name,
         tap_out_latitude, tap_out_longitude, corridor_id, corridor_name
  FROM staging WHERE tap_out_id IS NOT NULL
),
station AS (
  SELECT station_id,
         CASE WHEN station_id = '-1' THEN 'Unknown/Glitch Station' ELSE MAX(station_name) END AS station_name,
         MAX(corridor_id) AS corridor_id, MAX(corridor_name) AS corridor_name,
         MAX(station_latitude) AS station_latitude, MAX(station_longitude) AS station_longitude
  FROM sightings GROUP BY station_id
),
calendar AS (
  SELECT d AS date_key, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
         CAST(day(d) AS INTEGER) AS day, dayname(d) AS day_name, dayofweek(d) IN (0, 6) AS is_weekend
  FROM (
    SELECT CAST(tap_in_timestamp AS DATE) AS d FROM staging WHERE tap_in_timestamp IS NOT NULL
    UNION
    SELECT CAST(tap_out_timestamp AS DATE) FROM staging WHERE tap_out_timestamp IS NOT NULL
  )
),
corridor AS (
  SELECT corridor_id, MAX(corridor_name) AS corridor_name FROM staging
  WHERE corridor_id IS NOT NULL GROUP BY corridor_id
)"""


def _with(ctes: str, body: str) -> str:
    return f"WITH {ctes}\n{body}"


def _star(body: str) -> str:
    return _with(f"{STAGING_CTES},\n{GOLD_CTES}", body)


STAGING_COLUMNS = (
    "transaction_id, card_id, card_bank_name, card_holder_name, customer_gender, customer_birthdate, "
    "payment_amount, tap_in_latitude, tap_in_longitude, tap_out_latitude, tap_out_longitude, corridor_name, "
    "corridor_id, direction, tap_in_name, tap_in_id, tap_in_sequence, tap_out_sequence, tap_out_name, "
    "tap_out_id, tap_in_timestamp, tap_out_timestamp"
)

STAGE_TRIPS_SQL = _with(STAGING_CTES, f"SELECT {STAGING_COLUMNS} FROM staging")
STAGE_TRIPS_CORRECTED_SQL = _with(STAGING_CORRECTED_CTES, f"SELECT {STAGING_COLUMNS} FROM staging")

RENAME_COLUMNS_SQL = """SELECT transID AS transaction_id, payCardID AS card_id, payCardBank AS card_bank_name,
  payCardName AS card_holder_name, payCardSex AS customer_gender, payCardBirthdate AS customer_birthdate,
  payAmount AS payment_amount, tapInStopsLat AS tap_in_latitude, tapInStopsLon AS tap_in_longitude,
  tapOutStopsLat AS tap_out_latitude, tapOutStopsLon AS tap_out_longitude, corridorName AS corridor_name,
  corridorID AS corridor_id, direction, tapInStopsName AS tap_in_name, tapInStops AS tap_in_id,
  stopStartSeq AS tap_in_sequence, stopEndSeq AS tap_out_sequence, tapOutStopsName AS tap_out_name,
  tapOutStops AS tap_out_id, tapInTime AS tap_in_timestamp, tapOutTime AS tap_out_timestamp
FROM taps"""

CAST_FARE_SQL = """SELECT transID AS transaction_id, payAmount AS raw_amount,
  COALESCE(CAST(trunc(payAmount) AS INTEGER), 0) AS payment_amount
FROM taps"""

REQUIRE_CARD_SQL = "SELECT * FROM taps WHERE payCardID IS NOT NULL"

IMPUTE_CORRIDOR_NAME_SQL = """SELECT transID AS transaction_id, corridorID AS corridor_id,
  COALESCE(corridorName, MAX(corridorName) OVER (PARTITION BY corridorID)) AS corridor_name
FROM taps WHERE payCardID IS NOT NULL"""

REPAIR_PAIRS_SQL = _with(
    STAGING_CTES,
    """SELECT transID AS transaction_id, r_corridorID AS corridor_id, r_corridorName AS corridor_name,
  r_tapInStops AS tap_in_id, r_tapInStopsName AS tap_in_name, r_tapOutStops AS tap_out_id,
  r_tapOutStopsName AS tap_out_name
FROM repaired""",
)

FILL_UNKNOWN_SQL = _with(
    STAGING_CTES,
    """SELECT transID AS transaction_id, COALESCE(r_corridorID, '-1') AS corridor_id,
  COALESCE(r_corridorName, 'Unknown Route') AS corridor_name, COALESCE(r_tapInStops, '-1') AS tap_in_id,
  COALESCE(r_tapInStopsName, 'Unknown Tap In Name') AS tap_in_name, COALESCE(r_tapOutStops, '-1') AS tap_out_id,
  COALESCE(r_tapOutStopsName, 'Unknown Tap out Name') AS tap_out_name
FROM repaired""",
)

DEDUPLICATE_BY_CARD_SQL = f"""SELECT {", ".join(RAW)} FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY payCardID ORDER BY {_order(["tapInTime", "transID"])}) AS rn
  FROM taps WHERE payCardID IS NOT NULL
) WHERE rn = 1"""

DEDUPLICATE_BY_TRANSACTION_SQL = f"""SELECT {", ".join(RAW)} FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY transID ORDER BY {_order(["tapInTime", "payCardID"])}) AS rn
  FROM taps
) WHERE rn = 1"""

DIM_CARDS_SQL = _star("SELECT * FROM cards")
DIM_STATION_SQL = _star("SELECT * FROM station")
DIM_STATION_GEO_SQL = _star("SELECT station_id, station_name, station_latitude, station_longitude FROM station")
DIM_DATE_SQL = _star("SELECT * FROM calendar ORDER BY date_key")
DIM_CORRIDOR_SQL = _star("SELECT * FROM corridor")
FCT_TRANSACTION_SQL = _star("SELECT * FROM fct")
FCT_TRANSACTION_CORRIDOR_SQL = _star("SELECT * FROM fct_corridor")
STACK_STATION_ROLES_SQL = _star("SELECT * FROM sightings")

DAILY_REVENUE_SQL = _star(
    "SELECT date_key, CAST(SUM(payment_amount) AS BIGINT) AS revenue, COUNT(*) AS trips FROM fct GROUP BY date_key"
)
DAILY_REVENUE_CORRECTED_SQL = _with(
    STAGING_CORRECTED_CTES,
    """SELECT CAST(tap_in_timestamp AS DATE) AS date_key, CAST(SUM(payment_amount) AS BIGINT) AS revenue,
  COUNT(*) AS trips
FROM staging WHERE transaction_id IS NOT NULL GROUP BY 1""",
)
WEEKEND_VS_WEEKDAY_SQL = _star(
    """SELECT c.is_weekend, CAST(SUM(f.payment_amount) AS BIGINT) AS revenue, COUNT(*) AS trips
FROM fct f LEFT JOIN calendar c ON f.date_key = c.date_key GROUP BY c.is_weekend"""
)
BUSIEST_CORRIDORS_SQL = _star(
    """SELECT t.corridor_id, c.corridor_name, t.trips FROM (
  SELECT corridor_id, COUNT(*) AS trips FROM fct_corridor GROUP BY corridor_id
  ORDER BY trips DESC, corridor_id ASC LIMIT 10
) t LEFT JOIN corridor c ON t.corridor_id = c.corridor_id"""
)
REVENUE_BY_CORRIDOR_SQL = _star(
    """SELECT t.corridor_id, c.corridor_name, t.revenue, t.trips FROM (
  SELECT corridor_id, CAST(SUM(payment_amount) AS BIGINT) AS revenue, COUNT(*) AS trips
  FROM fct_corridor GROUP BY corridor_id
) t LEFT JOIN corridor c ON t.corridor_id = c.corridor_id"""
)


def _busiest_stops(keys: str) -> str:
    return _star(
        f"""SELECT t.station_id, s.station_name, t.taps FROM (
  SELECT station_id, COUNT(*) AS taps FROM ({keys}) GROUP BY station_id
  ORDER BY taps DESC, station_id ASC LIMIT 10
) t LEFT JOIN station s ON t.station_id = s.station_id"""
    )


BUSIEST_STOPS_TAP_IN_SQL = _busiest_stops("SELECT tap_in_id AS station_id FROM fct")
BUSIEST_STOPS_TAP_OUT_SQL = _busiest_stops("SELECT tap_out_id AS station_id FROM fct")
BUSIEST_STOPS_BOTH_SQL = _busiest_stops(
    "SELECT tap_in_id AS station_id FROM fct UNION ALL SELECT tap_out_id FROM fct"
)
ORIGIN_DESTINATION_TRIPS_SQL = _star(
    """SELECT tap_in_id, tap_out_id, COUNT(*) AS trips, CAST(SUM(payment_amount) AS BIGINT) AS revenue
FROM fct GROUP BY tap_in_id, tap_out_id"""
)
TRIPS_WITH_STATIONS_SQL = _star(
    """SELECT f.transaction_id, f.card_id, f.date_key, f.payment_amount,
  f.tap_in_id, o.station_name AS origin_name, o.station_latitude AS origin_latitude,
  o.station_longitude AS origin_longitude,
  f.tap_out_id, d.station_name AS destination_name, d.station_latitude AS destination_latitude,
  d.station_longitude AS destination_longitude
FROM fct f LEFT JOIN station o ON f.tap_in_id = o.station_id LEFT JOIN station d ON f.tap_out_id = d.station_id"""
)
TRIPS_WITH_DIMENSIONS_SQL = _star(
    """SELECT f.transaction_id, f.card_id, k.card_bank_name, k.customer_birthdate, f.date_key, c.day_name,
  c.is_weekend, f.corridor_id, r.corridor_name, f.payment_amount
FROM fct_corridor f
LEFT JOIN cards k ON f.card_id = k.card_id
LEFT JOIN calendar c ON f.date_key = c.date_key
LEFT JOIN corridor r ON f.corridor_id = r.corridor_id"""
)

CHECK_UNIQUE_TRANSACTION_SQL = _star(
    """SELECT transaction_id, COUNT(*) AS n FROM staging WHERE transaction_id IS NOT NULL
GROUP BY transaction_id HAVING COUNT(*) > 1"""
)
CHECK_UNIQUE_RAW_TRANSID_SQL = """SELECT transID, CAST(SUM(c) AS BIGINT) AS n, COUNT(*) AS distinct_rows FROM (
  SELECT *, COUNT(*) AS c FROM taps WHERE transID IS NOT NULL GROUP BY ALL
) GROUP BY transID HAVING SUM(c) > 1"""
CHECK_NOT_NULL_STAGING_SQL = _star(
    """SELECT 'transaction_id' AS column_name, COUNT(*) FILTER (WHERE transaction_id IS NULL) AS null_rows,
  'error' AS severity FROM staging
UNION ALL SELECT 'card_id', COUNT(*) FILTER (WHERE card_id IS NULL), 'error' FROM staging
UNION ALL SELECT 'payment_amount', COUNT(*) FILTER (WHERE payment_amount IS NULL), 'error' FROM staging
UNION ALL SELECT 'card_bank_name', COUNT(*) FILTER (WHERE card_bank_name IS NULL), 'warn' FROM staging"""
)
CHECK_ACCEPTED_GENDER_SQL = _star(
    """SELECT customer_gender, COUNT(*) AS n FROM staging
WHERE customer_gender IS NOT NULL AND customer_gender NOT IN ('M', 'F') GROUP BY customer_gender"""
)
CHECK_STATION_ORPHANS_SQL = _star(
    """SELECT card_id, role, station_id FROM (
  SELECT card_id, 'tap_in' AS role, tap_in_id AS station_id FROM fct
  UNION ALL SELECT card_id, 'tap_out', tap_out_id FROM fct
) k WHERE station_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM station s WHERE s.station_id = k.station_id)"""
)
CHECK_DATE_RELATIONSHIP_SQL = _star(
    """SELECT card_id, date_key FROM fct f WHERE date_key IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM calendar c WHERE c.date_key = f.date_key)"""
)
CHECK_CARD_RELATIONSHIP_SQL = _star(
    """SELECT card_id, transaction_id FROM fct f WHERE card_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM cards c WHERE c.card_id = f.card_id)"""
)
CHECK_CORRIDOR_RELATIONSHIP_SQL = _star(
    """SELECT card_id, corridor_id, 'null' AS problem FROM fct_corridor WHERE corridor_id IS NULL
UNION ALL
SELECT card_id, corridor_id, 'orphan' FROM fct_corridor f WHERE corridor_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM corridor c WHERE c.corridor_id = f.corridor_id)"""
)


def _key_health(name: str, table: str, key: str) -> str:
    return f"""SELECT '{name}' AS dimension, COUNT(*) AS rows,
  (SELECT COUNT(*) FROM (SELECT {key} FROM {table} WHERE {key} IS NOT NULL GROUP BY {key} HAVING COUNT(*) > 1))
    AS duplicate_keys,
  COUNT(*) FILTER (WHERE {key} IS NULL) AS null_keys
FROM {table}"""


CHECK_DIMENSION_KEYS_SQL = _star(
    "\nUNION ALL\n".join(
        [
            _key_health("dim_cards", "cards", "card_id"),
            _key_health("dim_station", "station", "station_id"),
            _key_health("dim_date", "calendar", "date_key"),
            _key_health("dim_corridor", "corridor", "corridor_id"),
        ]
    )
)
CHECK_RAW_QUALITY_SQL = """SELECT COUNT(*) AS rows,
  COUNT(*) FILTER (WHERE transID IS NULL) AS null_trans_id,
  COUNT(*) FILTER (WHERE payCardID IS NULL) AS null_card,
  COUNT(*) FILTER (WHERE payAmount IS NULL) AS null_fare,
  COUNT(*) FILTER (WHERE payCardBank IS NULL) AS null_bank,
  (SELECT COUNT(*) FROM (SELECT transID FROM taps WHERE transID IS NOT NULL GROUP BY transID HAVING COUNT(*) > 1))
    AS repeated_trans_ids,
  COUNT(*) FILTER (WHERE payCardSex IS NOT NULL AND payCardSex NOT IN ('M', 'F')) AS bad_gender_rows
FROM taps"""
OBSERVED_DATES_RAW_SQL = """SELECT d AS date_key, COUNT(*) FILTER (WHERE role = 'in') AS taps_in,
  COUNT(*) FILTER (WHERE role = 'out') AS taps_out
FROM (
  SELECT CAST(tapInTime AS DATE) AS d, 'in' AS role FROM taps WHERE tapInTime IS NOT NULL
  UNION ALL SELECT CAST(tapOutTime AS DATE), 'out' FROM taps WHERE tapOutTime IS NOT NULL
) GROUP BY d"""
LAYER_RECONCILIATION_SQL = _star(
    """SELECT 'bronze' AS layer, COUNT(*) AS rows,
  CAST(COALESCE(SUM(COALESCE(CAST(trunc(payAmount) AS INTEGER), 0)), 0) AS BIGINT) AS revenue,
  COUNT(DISTINCT payCardID) AS cards FROM taps
UNION ALL SELECT 'staging', COUNT(*), CAST(COALESCE(SUM(payment_amount), 0) AS BIGINT), COUNT(DISTINCT card_id)
  FROM staging
UNION ALL SELECT 'fact', COUNT(*), CAST(COALESCE(SUM(payment_amount), 0) AS BIGINT), COUNT(DISTINCT card_id)
  FROM fct"""
)


def _imputed(column: str, raw: str, sentinel: str) -> str:
    staged = f"COALESCE(r_{raw}, '{sentinel}')"
    return f"""SELECT '{column}' AS column_name, COUNT(*) FILTER (WHERE {raw} IS NULL) AS raw_nulls,
  COUNT(*) FILTER (WHERE {raw} IS NULL AND {staged} <> '{sentinel}') AS donor_filled,
  COUNT(*) FILTER (WHERE {raw} IS NULL AND {staged} = '{sentinel}') AS sentinel_filled
FROM survivors"""


IMPUTATION_REPORT_SQL = _with(
    STAGING_CTES,
    "\nUNION ALL\n".join(
        [
            _imputed("corridor_id", "corridorID", "-1"),
            _imputed("corridor_name", "corridorName", "Unknown Route"),
            _imputed("tap_in_id", "tapInStops", "-1"),
            _imputed("tap_in_name", "tapInStopsName", "Unknown Tap In Name"),
            _imputed("tap_out_id", "tapOutStops", "-1"),
            _imputed("tap_out_name", "tapOutStopsName", "Unknown Tap out Name"),
        ]
    ),
)
CARD_TRIP_LOSS_SQL = f"""SELECT payCardID AS card_id, COUNT(*) AS raw_rows,
  COUNT(DISTINCT transID) + MAX(CASE WHEN transID IS NULL THEN 1 ELSE 0 END) AS distinct_trips,
  COUNT(DISTINCT transID) + MAX(CASE WHEN transID IS NULL THEN 1 ELSE 0 END) - 1 AS lost_trips,
  CAST(SUM(CASE WHEN rn > 1 THEN COALESCE(CAST(trunc(payAmount) AS INTEGER), 0) ELSE 0 END) AS BIGINT)
    AS lost_revenue
FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY payCardID ORDER BY {_order(["tapInTime", "transID"])}) AS rn
  FROM taps WHERE payCardID IS NOT NULL
) GROUP BY payCardID
HAVING COUNT(DISTINCT transID) + MAX(CASE WHEN transID IS NULL THEN 1 ELSE 0 END) > 1"""

BRONZE_OVERWRITE_SQL = "SELECT * FROM taps"

STATION_GEO_CTE = """station_geo AS (
  SELECT station_id, station_name, station_latitude, station_longitude FROM station
)"""

# (model, column, test) of every declared check, with the relation that
# holds the model in each shape and, for relationships, the parent.
CHECKS = [
    ("staging", "transaction_id", "unique"),
    ("staging", "transaction_id", "not_null"),
    ("staging", "card_id", "not_null"),
    ("staging", "payment_amount", "not_null"),
    ("staging", "card_bank_name", "not_null"),
    ("staging", "customer_gender", "accepted_values"),
    ("dim_cards", "card_id", "unique"),
    ("dim_cards", "card_id", "not_null"),
    ("dim_station", "station_id", "unique"),
    ("dim_station", "station_id", "not_null"),
    ("dim_date", "date_key", "unique"),
    ("dim_date", "date_key", "not_null"),
    ("fct_transaction", "transaction_id", "unique"),
    ("fct_transaction", "transaction_id", "not_null"),
    ("fct_transaction", "customer_gender", "accepted_values"),
    ("fct_transaction", "tap_in_id", "not_null"),
    ("fct_transaction", "tap_in_id", "relationships_not_null_safe"),
    ("fct_transaction", "tap_out_id", "not_null"),
    ("fct_transaction", "tap_out_id", "relationships_not_null_safe"),
    ("fct_transaction", "date_key", "not_null"),
    ("fct_transaction", "date_key", "relationships"),
    ("fct_transaction", "payment_amount", "not_null"),
]
# Checks only the normalized shape has.
NORMALIZED_ONLY_CHECKS = [
    ("dim_corridor", "corridor_id", "unique"),
    ("dim_corridor", "corridor_id", "not_null"),
    ("fct_transaction", "corridor_id", "not_null"),
    ("fct_transaction", "corridor_id", "relationships"),
    ("fct_transaction", "card_id", "relationships"),
]
PARENTS = {
    "tap_in_id": ("dim_station", "station_id"),
    "tap_out_id": ("dim_station", "station_id"),
    "date_key": ("dim_date", "date_key"),
    "corridor_id": ("dim_corridor", "corridor_id"),
    "card_id": ("dim_cards", "card_id"),
}
STAR_RELATIONS = {
    "staging": "staging", "dim_cards": "cards", "dim_station": "station", "dim_date": "calendar",
    "fct_transaction": "fct", "dim_corridor": "corridor",
}
NORMALIZED_RELATIONS = {**STAR_RELATIONS, "dim_station": "station_geo", "fct_transaction": "fct_corridor"}


def _failures(relations: dict[str, str], model: str, col: str, test: str) -> str:
    t = relations[model]
    if test == "unique":
        return f"(SELECT COUNT(*) FROM (SELECT {col} FROM {t} WHERE {col} IS NOT NULL GROUP BY {col} HAVING COUNT(*) > 1))"
    if test == "not_null":
        return f"(SELECT COUNT(*) FROM {t} WHERE {col} IS NULL)"
    if test == "accepted_values":
        return (f"(SELECT COUNT(DISTINCT {col}) FROM {t} WHERE {col} IS NOT NULL "
                f"AND {col} NOT IN ('M', 'F'))")
    parent, field = PARENTS[col]
    p = relations[parent]
    return (f"(SELECT COUNT(*) FROM {t} f WHERE f.{col} IS NOT NULL "
            f"AND NOT EXISTS (SELECT 1 FROM {p} p WHERE p.{field} = f.{col}))")


def _failing_values(relations: dict[str, str], model: str, col: str, test: str) -> str:
    t = relations[model]
    key = f"'{model}' AS model, '{col}' AS column_name, '{test}' AS test"
    if test == "unique":
        return (f"SELECT {key}, CAST({col} AS VARCHAR) AS offending_value, COUNT(*) AS failing_rows FROM {t} "
                f"WHERE {col} IS NOT NULL GROUP BY {col} HAVING COUNT(*) > 1")
    if test == "not_null":
        return (f"SELECT {key}, CAST(NULL AS VARCHAR), COUNT(*) FROM {t} WHERE {col} IS NULL "
                f"HAVING COUNT(*) > 0")
    return (f"SELECT {key}, CAST({col} AS VARCHAR), COUNT(*) FROM {t} WHERE {col} IS NOT NULL "
            f"AND {col} NOT IN ('M', 'F') GROUP BY {col}")


def _refresh_sql(staging_ctes: str, relations: dict[str, str], suite: str) -> str:
    """The refresh report: every rule of the suite with its failures and status."""
    checks = CHECKS + (NORMALIZED_ONLY_CHECKS if suite == "normalized" else [])
    counts = "\n  UNION ALL ".join(
        f"SELECT '{m}' AS model, '{c}' AS column_name, '{t}' AS test, {_failures(relations, m, c, t)} AS failures"
        for m, c, t in checks
    )
    return f"""WITH {staging_ctes},
{GOLD_CTES},
{STATION_GEO_CTE},
counts AS (
  {counts}
),
checked AS (
  SELECT r.rule_id, r.model, r.column_name, r.test, r.severity, CAST(c.failures AS BIGINT) AS failures
  FROM check_rules r JOIN counts c USING (model, column_name, test)
  WHERE list_contains(r.suites, '{suite}')
),
gate AS (
  SELECT COALESCE(bool_or(model = 'staging' AND severity = 'error' AND failures > 0), false) AS closed FROM checked
)
SELECT rule_id, model, column_name, test, severity,
  CASE WHEN model <> 'staging' AND (SELECT closed FROM gate) THEN NULL ELSE failures END AS failures,
  CASE WHEN model <> 'staging' AND (SELECT closed FROM gate) THEN 'skipped'
       WHEN failures = 0 THEN 'pass' ELSE severity END AS status
FROM checked"""


DAILY_REFRESH_SQL = _refresh_sql(STAGING_CTES, STAR_RELATIONS, "star")
DAILY_REFRESH_CORRECTED_SQL = _refresh_sql(STAGING_CORRECTED_CTES, STAR_RELATIONS, "star")
DAILY_REFRESH_NORMALIZED_SQL = _refresh_sql(STAGING_CTES, NORMALIZED_RELATIONS, "normalized")

CHECK_FAILURE_AUDIT_SQL = _with(
    f"{STAGING_CTES},\n{GOLD_CTES},\nfailing AS (\n  "
    + "\n  UNION ALL ".join(
        _failing_values(STAR_RELATIONS, m, c, t) for m, c, t in CHECKS
        if t not in ("relationships", "relationships_not_null_safe")
    )
    + "\n)",
    """SELECT r.rule_id, f.offending_value, CAST(f.failing_rows AS BIGINT) AS failing_rows
FROM check_rules r JOIN failing f USING (model, column_name, test)
WHERE list_contains(r.suites, 'star') AND r.store_failures""",
)


def _profile_column(name: str, kind: str) -> str:
    numeric = kind in ("bigint", "int", "double")
    if kind == "timestamp_ntz":
        lo, hi = f"strftime(MIN({name}), '%Y-%m-%d %H:%M:%S')", f"strftime(MAX({name}), '%Y-%m-%d %H:%M:%S')"
    else:
        lo, hi = f"CAST(MIN({name}) AS VARCHAR)", f"CAST(MAX({name}) AS VARCHAR)"
    x = f"CAST({name} AS DOUBLE)"
    parts = [f"AVG({x})", f"CAST(MEDIAN({x}) AS DOUBLE)", f"STDDEV_POP({x})", f"STDDEV_SAMP({x})"]
    if not numeric:
        parts = ["CAST(NULL AS DOUBLE)"] * 4
    names = ["avg", "median", "std_dev_population", "std_dev_sample"]
    stats = ", ".join(f"{e} AS {n}" for e, n in zip(parts, names))
    return (f"SELECT '{name}' AS column_name, '{kind}' AS data_type, COUNT(*) AS row_count, "
            f"COUNT({name}) / COUNT(*) AS not_null_proportion, COUNT(DISTINCT {name}) AS distinct_count, "
            f"COUNT(DISTINCT {name}) / COUNT(*) AS distinct_proportion, COUNT(DISTINCT {name}) = COUNT(*) AS is_unique, "
            f"{lo} AS min, {hi} AS max, {stats} FROM taps")


RAW_TYPES = [
    "string", "bigint", "string", "string", "string", "int", "string", "string", "int", "string", "string",
    "double", "double", "int", "timestamp_ntz", "string", "string", "double", "double", "int", "timestamp_ntz",
    "double",
]
PROFILE_BRONZE_SQL = "\nUNION ALL\n".join(_profile_column(n, k) for n, k in zip(RAW, RAW_TYPES))

STREAM_DAILY_REVENUE_SQL = """SELECT CAST(tapInTime AS DATE) AS date_key,
  CAST(SUM(COALESCE(CAST(trunc(payAmount) AS INTEGER), 0)) AS BIGINT) AS revenue, COUNT(*) AS trips
FROM (SELECT DISTINCT * FROM taps WHERE payCardID IS NOT NULL AND tapInTime IS NOT NULL)
GROUP BY 1"""

GENDER_BY_CORRIDOR_SQL = _star(
    """SELECT t.corridor_id, c.corridor_name, t.trips, t.female_trips, t.male_trips, t.other_trips,
  t.unrecorded_trips, t.female_trips / t.trips AS female_share
FROM (
  SELECT corridor_id, COUNT(*) AS trips,
    COUNT(*) FILTER (WHERE customer_gender = 'F') AS female_trips,
    COUNT(*) FILTER (WHERE customer_gender = 'M') AS male_trips,
    COUNT(*) FILTER (WHERE customer_gender IS NOT NULL AND customer_gender NOT IN ('F', 'M')) AS other_trips,
    COUNT(*) FILTER (WHERE customer_gender IS NULL) AS unrecorded_trips
  FROM fct_corridor GROUP BY corridor_id
) t LEFT JOIN corridor c ON t.corridor_id = c.corridor_id"""
)
HOURLY_TAP_PROFILE_SQL = _star(
    """SELECT c.is_weekend, CAST(hour(s.tap_in_timestamp) AS INTEGER) AS hour, COUNT(*) AS trips,
  CAST(SUM(s.payment_amount) AS BIGINT) AS revenue,
  COUNT(DISTINCT CAST(s.tap_in_timestamp AS DATE)) AS days
FROM staging s LEFT JOIN calendar c ON CAST(s.tap_in_timestamp AS DATE) = c.date_key
WHERE s.transaction_id IS NOT NULL AND s.tap_in_timestamp IS NOT NULL
GROUP BY 1, 2"""
)

CARD_BANK_SHARE_SQL = _star(
    """SELECT date_key, card_bank_name, trips, revenue,
  trips / SUM(trips) OVER (PARTITION BY date_key) AS trip_share
FROM (
  SELECT f.date_key, k.card_bank_name, COUNT(*) AS trips, CAST(SUM(f.payment_amount) AS BIGINT) AS revenue
  FROM fct f LEFT JOIN cards k ON f.card_id = k.card_id
  GROUP BY 1, 2
)"""
)

CORRIDOR_PEAK_LOAD_SQL = f"""WITH rides AS (
  SELECT *, CAST(tap_in_timestamp AS DATE) AS date_key FROM ({STAGE_TRIPS_CORRECTED_SQL}) WHERE tap_in_timestamp < tap_out_timestamp
),
moments AS (
  SELECT a.corridor_id, a.direction, a.date_key, a.tap_in_timestamp AS moment, COUNT(DISTINCT b.transaction_id) + COUNT(DISTINCT CASE WHEN b.transaction_id IS NULL THEN 1 END) AS riders
  FROM rides a JOIN rides b
    ON a.corridor_id = b.corridor_id AND a.direction IS NOT DISTINCT FROM b.direction AND a.date_key = b.date_key
    AND b.tap_in_timestamp <= a.tap_in_timestamp AND a.tap_in_timestamp < b.tap_out_timestamp
  GROUP BY 1, 2, 3, 4
),
peaks AS (
  SELECT corridor_id, direction, date_key, MAX(riders) AS peak_riders, arg_max(moment, (riders, -epoch_us(moment))) AS peak_start
  FROM moments GROUP BY 1, 2, 3
)
SELECT p.corridor_id, p.direction, p.date_key, COUNT(*) AS trips, p.peak_riders, p.peak_start
FROM peaks p JOIN rides r ON p.corridor_id = r.corridor_id AND p.direction IS NOT DISTINCT FROM r.direction AND p.date_key = r.date_key
GROUP BY ALL"""

INFER_MISSING_TAP_OUTS_SQL = f"""WITH trips AS (
  SELECT *, CAST(tap_in_timestamp AS DATE) AS day,
    row_number() OVER (PARTITION BY card_id, CAST(tap_in_timestamp AS DATE) ORDER BY tap_in_timestamp, transaction_id NULLS LAST) AS place
  FROM ({STAGE_TRIPS_CORRECTED_SQL}) WHERE tap_in_timestamp IS NOT NULL
),
stops AS (
  SELECT t.*, coalesce(n.tap_in_id, f.tap_in_id) AS stop, n.tap_in_id IS NULL AS is_last
  FROM trips t
  LEFT JOIN trips n ON t.card_id = n.card_id AND t.day = n.day AND n.place = t.place + 1
  JOIN trips f ON t.card_id = f.card_id AND t.day = f.day AND f.place = 1
  WHERE t.tap_out_id = '-1'
)
SELECT transaction_id, card_id, tap_in_id, tap_in_timestamp, CASE WHEN stop NOT IN ('-1', tap_in_id) THEN stop END AS inferred_tap_out_id,
  CASE WHEN stop IN ('-1', tap_in_id) THEN 'none' WHEN is_last THEN 'return' ELSE 'next_trip' END AS basis
FROM stops"""

LINKED_JOURNEYS_SQL = f"""WITH RECURSIVE trips AS (
  SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY tap_in_timestamp, transaction_id NULLS LAST) AS place
  FROM ({STAGE_TRIPS_CORRECTED_SQL}) WHERE tap_in_timestamp IS NOT NULL
),
linked AS (
  SELECT *, place AS first_place FROM trips WHERE place = 1
  UNION ALL
  SELECT t.*, CASE WHEN t.tap_in_timestamp >= l.tap_out_timestamp AND t.tap_in_timestamp <= l.tap_out_timestamp + INTERVAL 60 MINUTE THEN l.first_place ELSE t.place END
  FROM linked l JOIN trips t ON t.card_id = l.card_id AND t.place = l.place + 1
)
SELECT arg_min(struct_pack(x := transaction_id), place).x AS first_transaction_id, card_id, min(tap_in_timestamp) AS started_at,
  arg_min(tap_in_id, place) AS origin_id, arg_max(tap_out_id, place) AS destination_id, count(*) AS trips, CAST(sum(payment_amount) AS BIGINT) AS revenue
FROM linked GROUP BY card_id, first_place"""

BRIDGE_CORRIDOR_STATION_SQL = f"""WITH staged AS ({STAGE_TRIPS_CORRECTED_SQL}),
seen AS (
  SELECT corridor_id, direction, tap_in_id AS station_id, tap_in_sequence AS place, 1 AS boards FROM staged
  UNION ALL
  SELECT corridor_id, direction, tap_out_id, tap_out_sequence, 0 FROM staged
),
places AS (
  SELECT corridor_id, direction, station_id, place,
    row_number() OVER (PARTITION BY corridor_id, direction, station_id ORDER BY n DESC, place) AS choice
  FROM (SELECT corridor_id, direction, station_id, place, count(*) AS n FROM seen WHERE place IS NOT NULL AND station_id <> '-1' GROUP BY ALL)
)
SELECT s.corridor_id, s.direction, s.station_id, any_value(p.place) AS position,
  CAST(sum(boards) AS BIGINT) AS boardings, CAST(sum(1 - boards) AS BIGINT) AS alightings
FROM seen s LEFT JOIN places p
  ON s.corridor_id = p.corridor_id AND s.direction IS NOT DISTINCT FROM p.direction AND s.station_id = p.station_id AND choice = 1
GROUP BY ALL"""

SNAPSHOT_TRIPS_SQL = f"""WITH states AS (
  SELECT *, row({", ".join(RAW)}) IS DISTINCT FROM lag(row({", ".join(RAW)})) OVER trip AS changed
  FROM tap_deliveries WHERE transID IS NOT NULL WINDOW trip AS (PARTITION BY transID ORDER BY arrival_no)
)
SELECT transID, row_number() OVER trip AS version_no, delivered_at AS valid_from, lead(delivered_at) OVER trip AS valid_to,
  {", ".join(RAW[1:])}
FROM states WHERE changed WINDOW trip AS (PARTITION BY transID ORDER BY arrival_no)"""

REVENUE_RESTATEMENTS_SQL = """WITH versions AS (
  SELECT transID, delivery_id, row_number() OVER (PARTITION BY transID ORDER BY arrival_no) AS version,
    CASE WHEN payCardID IS NOT NULL THEN CAST(tapInTime AS DATE) END AS day, CAST(coalesce(trunc(payAmount), 0) AS BIGINT) AS fare
  FROM tap_deliveries WHERE transID IS NOT NULL
),
changes AS (
  SELECT delivery_id, day AS date_key, version = 1 AS is_new, 1 AS trips, fare FROM versions
  UNION ALL
  SELECT b.delivery_id, a.day, false, -1, -a.fare FROM versions a JOIN versions b ON a.transID = b.transID AND b.version = a.version + 1
)
SELECT delivery_id, date_key,
  CAST(coalesce(sum(trips) FILTER (is_new), 0) AS BIGINT) AS new_trips, CAST(coalesce(sum(fare) FILTER (is_new), 0) AS BIGINT) AS new_revenue,
  CAST(coalesce(sum(trips) FILTER (NOT is_new), 0) AS BIGINT) AS trips_change, CAST(coalesce(sum(fare) FILTER (NOT is_new), 0) AS BIGINT) AS revenue_change
FROM changes WHERE date_key IS NOT NULL GROUP BY ALL
HAVING new_trips <> 0 OR new_revenue <> 0 OR trips_change <> 0 OR revenue_change <> 0"""

# Query name -> oracle SQL.
ORACLE_SQL = {
    "bridge_corridor_station": BRIDGE_CORRIDOR_STATION_SQL,
    "snapshot_trips": SNAPSHOT_TRIPS_SQL,
    "corridor_peak_load": CORRIDOR_PEAK_LOAD_SQL,
    "infer_missing_tap_outs": INFER_MISSING_TAP_OUTS_SQL,
    "linked_journeys": LINKED_JOURNEYS_SQL,
    "revenue_restatements": REVENUE_RESTATEMENTS_SQL,
    "stage_trips": STAGE_TRIPS_SQL,
    "stage_trips_corrected": STAGE_TRIPS_CORRECTED_SQL,
    "rename_columns": RENAME_COLUMNS_SQL,
    "cast_fare": CAST_FARE_SQL,
    "require_card": REQUIRE_CARD_SQL,
    "impute_corridor_name": IMPUTE_CORRIDOR_NAME_SQL,
    "repair_pairs": REPAIR_PAIRS_SQL,
    "fill_unknown": FILL_UNKNOWN_SQL,
    "deduplicate_by_card": DEDUPLICATE_BY_CARD_SQL,
    "deduplicate_by_transaction": DEDUPLICATE_BY_TRANSACTION_SQL,
    "dim_cards": DIM_CARDS_SQL,
    "dim_station": DIM_STATION_SQL,
    "dim_station_geo": DIM_STATION_GEO_SQL,
    "dim_date": DIM_DATE_SQL,
    "dim_corridor": DIM_CORRIDOR_SQL,
    "fct_transaction": FCT_TRANSACTION_SQL,
    "fct_transaction_corridor": FCT_TRANSACTION_CORRIDOR_SQL,
    "stack_station_roles": STACK_STATION_ROLES_SQL,
    "daily_revenue": DAILY_REVENUE_SQL,
    "daily_revenue_corrected": DAILY_REVENUE_CORRECTED_SQL,
    "weekend_vs_weekday": WEEKEND_VS_WEEKDAY_SQL,
    "busiest_corridors": BUSIEST_CORRIDORS_SQL,
    "revenue_by_corridor": REVENUE_BY_CORRIDOR_SQL,
    "busiest_stops_tap_in": BUSIEST_STOPS_TAP_IN_SQL,
    "busiest_stops_tap_out": BUSIEST_STOPS_TAP_OUT_SQL,
    "busiest_stops_both": BUSIEST_STOPS_BOTH_SQL,
    "origin_destination_trips": ORIGIN_DESTINATION_TRIPS_SQL,
    "gender_by_corridor": GENDER_BY_CORRIDOR_SQL,
    "hourly_tap_profile": HOURLY_TAP_PROFILE_SQL,
    "card_bank_share": CARD_BANK_SHARE_SQL,
    "trips_with_stations": TRIPS_WITH_STATIONS_SQL,
    "trips_with_dimensions": TRIPS_WITH_DIMENSIONS_SQL,
    "check_unique_transaction": CHECK_UNIQUE_TRANSACTION_SQL,
    "check_unique_raw_transid": CHECK_UNIQUE_RAW_TRANSID_SQL,
    "check_not_null_staging": CHECK_NOT_NULL_STAGING_SQL,
    "check_accepted_gender": CHECK_ACCEPTED_GENDER_SQL,
    "check_station_orphans": CHECK_STATION_ORPHANS_SQL,
    "check_date_relationship": CHECK_DATE_RELATIONSHIP_SQL,
    "check_card_relationship": CHECK_CARD_RELATIONSHIP_SQL,
    "check_corridor_relationship": CHECK_CORRIDOR_RELATIONSHIP_SQL,
    "check_dimension_keys": CHECK_DIMENSION_KEYS_SQL,
    "check_raw_quality": CHECK_RAW_QUALITY_SQL,
    "observed_dates_raw": OBSERVED_DATES_RAW_SQL,
    "layer_reconciliation": LAYER_RECONCILIATION_SQL,
    "imputation_report": IMPUTATION_REPORT_SQL,
    "card_trip_loss": CARD_TRIP_LOSS_SQL,
    "bronze_overwrite": BRONZE_OVERWRITE_SQL,
    "daily_refresh": DAILY_REFRESH_SQL,
    "daily_refresh_corrected": DAILY_REFRESH_CORRECTED_SQL,
    "daily_refresh_normalized": DAILY_REFRESH_NORMALIZED_SQL,
    "check_failure_audit": CHECK_FAILURE_AUDIT_SQL,
    "profile_bronze": PROFILE_BRONZE_SQL,
    "stream_daily_revenue": STREAM_DAILY_REVENUE_SQL,
}
