"""Staging as a view in the catalog: any session can query it, and it follows the bronze table.

A view is stored as SQL text, so this states the default staging rules in SQL,
from the same column lists as ``transit``. Each query of the view stages bronze
anew; jobs that read staging often are better served by a stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faregate.plans import transit
from faregate.sources.tables import publish_view


def literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def staging_query(bronze: str) -> str:
    """The SQL of ``transit.stage_trips`` over the table ``bronze``."""
    columns = ", ".join(transit.RAW_COLUMNS)
    entries = ", ".join(f"named_struct('pair', {i}, 'code', {code}, 'name', {name})" for i, (code, name) in enumerate(transit.REPAIR_PAIRS))
    key, first = transit.DEDUP_ORDER[transit.DEFAULT.dedup_key]
    order = ", ".join(f"{c} ASC NULLS LAST" for c in [*first, *(c for c in transit.RAW_COLUMNS if c not in first)])

    repaired, joins = {}, []
    for i, (code, name) in enumerate(transit.REPAIR_PAIRS):
        joins.append(f"LEFT JOIN names n{i} ON n{i}.pair = {i} AND n{i}.code <=> s.{code}")
        joins.append(f"LEFT JOIN codes c{i} ON c{i}.pair = {i} AND c{i}.name <=> s.{name}")
        repaired[name], repaired[code] = f"s.{name}, n{i}.donor", f"s.{code}, c{i}.donor"
    values = []
    for raw, staged in transit.STAGING_NAMES:
        if raw in repaired:
            value = f"coalesce({repaired[raw]}, {literal(transit.SENTINELS[staged])})"
        elif staged == "payment_amount":
            value = f"coalesce(CAST(s.{raw} AS INT), 0)"
        elif staged in transit.STAGING_TYPES:
            value = f"CAST(s.{raw} AS {transit.STAGING_TYPES[staged]})"
        else:
            value = f"s.{raw}"
        values.append(f"{value} AS {staged}")

    return f"""
WITH kept AS (SELECT {columns} FROM {bronze} WHERE payCardID IS NOT NULL),
seen AS (SELECT DISTINCT e.pair, e.code, e.name FROM kept LATERAL VIEW explode(array({entries})) AS e),
names AS (SELECT pair, code, max(name) AS donor FROM seen WHERE name IS NOT NULL GROUP BY pair, code),
codes AS (SELECT pair, name, max(code) AS donor FROM seen WHERE code IS NOT NULL GROUP BY pair, name),
survivors AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order}) AS choice FROM kept) WHERE choice = 1
)
SELECT {", ".join(values)}
FROM survivors s {" ".join(joins)}"""


def publish_staging(spark: SparkSession, bronze: str, name: str) -> DataFrame:
    """Publish staging of the table ``bronze`` as the view ``name``, in place of an earlier one.

    When bronze is replaced, the view gives the staging of its new rows. A session that has read
    the view before needs ``REFRESH TABLE`` for bronze, as Spark remembers the files of tables.
    """
    return publish_view(spark, name, staging_query(bronze))
