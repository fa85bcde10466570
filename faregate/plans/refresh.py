"""The daily refresh: stage bronze, gate on the staging checks, rebuild gold,
check gold, and report every check.

Order matters and is fixed:

1. Staging is built once and stored as a table, so no later query reaches back
   to bronze. A view in the catalog shows it. Without a target it is a copy in the
   shared checkpoint folder.
2. Staging checks run before any gold write. Failing rows of checks with
   ``store_failures`` replace their audit tables first; then, if any staging
   check has status ``error``, gold is left untouched and every gold check is
   reported as ``skipped``.
3. Gold tables are fully rebuilt (overwritten), up to four writes at a time.
4. Gold checks run on the written tables, so the relationship checks see
   table statistics and Spark can broadcast small parents by itself.

A rerun over the same bronze rows gives identical tables: staging picks its
survivors by a total order and every write replaces the whole table.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregate.operators.joins import intermediate_copies, materialize
from faregate.operators.quality import (
    REPORT_SCHEMA,
    Rule,
    count_failures,
    failing_rows,
    failing_values,
    load_rules,
    report_row,
)
from faregate.plans import transit
from faregate.sources.tables import publish_table, publish_view, store_failures, table_location

Builder = Callable[[DataFrame], DataFrame]

# Gold models of the star schema and of the normalized shape, by model name.
STAR_MODELS: dict[str, Builder] = {
    "dim_cards": transit.dim_cards,
    "dim_station": transit.dim_station,
    "dim_date": transit.dim_date,
    "fct_transaction": transit.fct_transaction,
}
NORMALIZED_MODELS: dict[str, Builder] = {
    "dim_cards": transit.dim_cards,
    "dim_date": transit.dim_date,
    "dim_corridor": transit.dim_corridor,
    "dim_station": transit.dim_station_geo,
    "fct_transaction": transit.fct_transaction_corridor,
}

# Gold tables keyed by card grow with the data; they are bucketed alike so
# joins between them on the card need no shuffle.
CARD_BUCKETED = ("dim_cards", "fct_transaction")

STAGING = "staging"
AUDIT_SCHEMA = "rule_id bigint, offending_value string, failing_rows bigint"
FAILING_TRIPS_SCHEMA = "rule_id bigint, model string, column_name string, card_id bigint, transaction_id string, offending_value string"
PARALLEL_WRITES = 4


@dataclass(frozen=True)
class Target:
    """Where a refresh writes: a database name and the root folder of its tables."""

    database: str
    root: str | None = None

    def table(self, name: str) -> str:
        return f"{self.database}.{name}"

    def location(self, spark, name: str) -> str:
        return table_location(spark, self.table(name), self.root)


def card_buckets(spark) -> int:
    """Bucket count for card-keyed gold tables: the session's shuffle partition count."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def audit_table_name(rule: Rule) -> str:
    return f"audit_{rule.rule_id:02d}_{rule.model}_{rule.test}_{rule.column_name}"


def audit_failures(rules: Sequence[Rule], models: Mapping[str, DataFrame]) -> DataFrame:
    """Failing values of all given rules in one relation, tagged by rule id."""
    spark = next(iter(models.values())).sparkSession
    parts = [
        failing_values(rule, models).select(F.lit(rule.rule_id).cast("bigint").alias("rule_id"), "*")
        for rule in rules
    ]
    return union_of(parts, spark, AUDIT_SCHEMA)


def in_parallel(tasks: Sequence[Callable[[], object]]) -> list:
    """Run independent Spark actions from a few driver threads at once."""
    with ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
        return [f.result() for f in [pool.submit(t) for t in tasks]]


def store_audits(
    rules: Sequence[Rule], models: Mapping[str, DataFrame], target: Target, failures: DataFrame
) -> dict[int, DataFrame]:
    """Replace the audit table of each rule by the whole rows that fail it; returns the tables by rule id.

    ``failures`` holds the failing values of all rules. A rule without any gets an empty table without another search.
    """
    failed = {r.rule_id for r in failures.select("rule_id").distinct().collect()}  # as many as rules at most

    def write(rule: Rule) -> Callable[[], DataFrame]:
        if rule.rule_id in failed:
            rows = failing_rows(rule, models, failures.where(F.col("rule_id") == rule.rule_id))
        else:
            rows = models[rule.model].limit(0)
        name = audit_table_name(rule)
        return lambda: store_failures(rows, target.table(name), target.location(failures.sparkSession, name))

    return dict(zip([r.rule_id for r in rules], in_parallel([write(r) for r in rules]), strict=True))


def check_models(
    rules: Sequence[Rule], models: Mapping[str, DataFrame], target: Target | None
) -> dict[int, int]:
    """Store audit tables for stored rules, then count the failures of every rule.

    Failing values of all stored rules are computed in one job and
    checkpointed; the failing rows are found by them, and their counts are
    read from them too.
    """
    stored = [r for r in rules if r.store_failures]
    failures: dict[int, DataFrame] = {}
    if stored and target is not None:
        audit = materialize(audit_failures(stored, models))
        store_audits(stored, models, target, audit)
        failures = {r.rule_id: audit.where(F.col("rule_id") == r.rule_id).drop("rule_id") for r in stored}
    return count_failures(rules, models, failures)


def refresh(
    bronze: DataFrame,
    rules: DataFrame,
    target: Target | None,
    options: transit.StagingOptions = transit.DEFAULT,
    normalized: bool = False,
    suite: str | None = None,
) -> DataFrame:
    """Run the refresh and return one report row per check of the suite.

    ``normalized=False`` builds the star schema (suite ``star``);
    ``normalized=True`` the corridor dimension, the geographic station
    dimension and the corridor-keyed fact (suite ``normalized``). With
    ``target=None`` nothing is written and checks run on lazy models.
    """
    spark = bronze.sparkSession
    suite = suite or ("normalized" if normalized else "star")
    builders = NORMALIZED_MODELS if normalized else STAR_MODELS
    selected = load_rules(rules, suite)
    with intermediate_copies(spark):
        staging = transit.stage_trips(bronze, options)
        if target is None:
            staging = materialize(staging)
        else:
            # Staging is computed once; the view and the models read the stored table.
            staging = publish_table(staging, target.table(STAGING), target.location(spark, STAGING))
            publish_view(spark, f"{target.database}_staging", f"SELECT * FROM {target.table(STAGING)}")
        counts = _refresh_counts(staging, selected, builders, target)
    rows = [report_row(r, counts[r.rule_id]) for r in selected]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def _refresh_counts(
    staging: DataFrame,
    selected: Sequence[Rule],
    builders: Mapping[str, Builder],
    target: Target | None,
) -> dict[int, int | None]:
    spark = staging.sparkSession
    staging_rules = [r for r in selected if r.model == STAGING]
    gold_rules = [r for r in selected if r.model != STAGING]
    counts: dict[int, int | None] = dict(check_models(staging_rules, {STAGING: staging}, target))
    gate_open = all(report_row(r, counts[r.rule_id])["status"] != "error" for r in staging_rules)

    if gate_open:
        if target is None:
            gold = {name: build(staging) for name, build in builders.items()}
        else:
            names = list(builders)
            buckets = card_buckets(spark)

            def rebuild(n: str) -> Callable[[], DataFrame]:
                bucket_by = (buckets, "card_id") if n in CARD_BUCKETED else None
                return lambda: publish_table(
                    builders[n](staging), target.table(n), target.location(spark, n), bucket_by=bucket_by
                )

            written = in_parallel([rebuild(n) for n in names])
            gold = dict(zip(names, written))
        counts.update(check_models(gold_rules, {STAGING: staging, **gold}, target))
    else:
        counts.update({r.rule_id: None for r in gold_rules})
    return counts


def audit(
    bronze: DataFrame,
    rules: DataFrame,
    target: Target,
    options: transit.StagingOptions = transit.DEFAULT,
    suite: str = "star",
) -> list[tuple[Rule, DataFrame]]:
    """Replace the audit table of every stored check of the suite, gate or no gate; returns rules and tables.

    Gold models are built lazily from staging; no gold table is written.
    """
    builders = NORMALIZED_MODELS if suite == "normalized" else STAR_MODELS
    stored = [r for r in load_rules(rules, suite) if r.store_failures]
    with intermediate_copies(bronze.sparkSession):
        staging = materialize(transit.stage_trips(bronze, options))
        models = {STAGING: staging, **{name: build(staging) for name, build in builders.items()}}
        tables = store_audits(stored, models, target, materialize(audit_failures(stored, models)))
    return [(r, tables[r.rule_id]) for r in stored]


def union_of(parts: Sequence[DataFrame], spark: SparkSession, schema: str) -> DataFrame:
    out = parts[0] if parts else spark.createDataFrame([], schema)
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def failing_trips(audits: Sequence[tuple[Rule, DataFrame]], spark: SparkSession) -> DataFrame:
    """Every stored failing row with its check and the trip it belongs to; dimension rows belong to none."""
    def listed(rule: Rule, rows: DataFrame) -> DataFrame:
        own = lambda name, kind: (F.col(name) if name in rows.columns else F.lit(None)).cast(kind).alias(name)
        return rows.select(
            F.lit(rule.rule_id).cast("bigint").alias("rule_id"), F.lit(rule.model).alias("model"), F.lit(rule.column_name).alias("column_name"),
            own("card_id", "bigint"), own("transaction_id", "string"), F.col(rule.column_name).cast("string").alias("offending_value"),
        )

    return union_of([listed(*a) for a in audits], spark, FAILING_TRIPS_SCHEMA)


def audit_report(audits: Sequence[tuple[Rule, DataFrame]], spark: SparkSession) -> DataFrame:
    """The stored failing rows counted by check and offending value; passing checks give no rows."""
    value = lambda rule: F.col(rule.column_name).cast("string").alias("offending_value")
    counted = [
        rows.groupBy(value(rule)).agg(F.count(F.lit(1)).alias("failing_rows")).select(F.lit(rule.rule_id).cast("bigint").alias("rule_id"), "*")
        for rule, rows in audits
    ]
    return union_of(counted, spark, AUDIT_SCHEMA)
