"""Data-quality checks. Each check returns the rows that fail it; empty means pass.

Checks are declared as rules (model, column, test, severity, ...). A suite
counts every rule's failures in one Spark job: the per-rule counts are
unioned and collected together, so only one number per rule reaches the
driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregate.operators.joins import bounded_lookup, lookup_side


def scoped(df: DataFrame, where: str | None) -> DataFrame:
    """Restrict the rows a check sees with a SQL predicate (NULL predicate: row dropped)."""
    return df.where(F.expr(where)) if where else df


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """One row per non-null value that occurs on more than one row, with its count ``n``."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Every row whose column is NULL."""
    return df.where(F.col(col).isNull())


def check_accepted_values(
    df: DataFrame, col: str, values: Sequence, where: str | None = None
) -> DataFrame:
    """One row per distinct non-null value outside ``values``, with its count ``n``.

    Comparison is exact: case and white space matter.
    """
    rows = scoped(df, where)
    return (
        rows.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def orphans(
    child: DataFrame,
    col: str,
    parent: DataFrame,
    field_name: str,
    small: bool | None = False,
) -> DataFrame:
    """Child rows whose non-null ``col`` matches no non-null parent ``field_name``.

    Written as a left anti join, not ``NOT IN``: a NULL parent key neither
    matches nor blocks a match, an empty parent makes every non-null child an
    orphan, and repeated child rows stay repeated. ``small=None`` writes the
    parent's keys to the checkpoint folder so the planner sizes them before
    choosing a broadcast; ``False`` leaves the choice to Spark as it is
    (table statistics and AQE).
    """
    keys = parent.where(F.col(field_name).isNotNull()).select(F.col(field_name).alias("__parent_key"))
    if small is None:
        keys, small = bounded_lookup(keys.distinct())
    return child.where(F.col(col).isNotNull()).join(
        lookup_side(keys, small), F.col(col) == F.col("__parent_key"), "left_anti"
    )


def check_relationship(
    df: DataFrame, col: str, to: DataFrame, field_name: str, small: bool | None = False
) -> DataFrame:
    """Foreign-key check: one row per child row with a non-null key absent from the parent."""
    return orphans(df, col, to, field_name, small)


def relationships_not_null_safe(
    model: DataFrame, column_name: str, to: DataFrame, field_name: str, small: bool | None = False
) -> DataFrame:
    """The null-safe relationship test: the orphan key values only."""
    return orphans(model, column_name, to, field_name, small).select(column_name)


@dataclass(frozen=True)
class Rule:
    """One declared check."""

    rule_id: int
    model: str
    column_name: str
    test: str
    severity: str = "error"
    accepted_values: tuple[str, ...] | None = None
    where_clause: str | None = None
    to_model: str | None = None
    to_field: str | None = None
    store_failures: bool = False
    suites: tuple[str, ...] = field(default_factory=tuple)

    @staticmethod
    def from_row(row: Mapping) -> "Rule":
        values = row.get("accepted_values")
        suites = row.get("suites")
        return Rule(
            rule_id=int(row["rule_id"]),
            model=row["model"],
            column_name=row["column_name"],
            test=row["test"],
            severity=row.get("severity") or "error",
            accepted_values=tuple(values) if values is not None else None,
            where_clause=row.get("where_clause"),
            to_model=row.get("to_model"),
            to_field=row.get("to_field"),
            store_failures=bool(row.get("store_failures")),
            suites=tuple(suites or ()),
        )


RELATIONSHIP_TESTS = ("relationships", "relationships_not_null_safe")
TESTS = ("unique", "not_null", "accepted_values", *RELATIONSHIP_TESTS)


def load_rules(rules: DataFrame, suite: str | None = None) -> list[Rule]:
    """Read a rules table (a few dozen rows of configuration) into ``Rule`` objects."""
    selected = rules.where(F.array_contains("suites", suite)) if suite else rules
    out = [Rule.from_row(r.asDict()) for r in selected.orderBy("rule_id").collect()]
    unknown = sorted({r.test for r in out} - set(TESTS))
    if unknown:
        raise ValueError(f"unsupported check tests: {unknown}")
    return out


def failing_values(rule: Rule, models: Mapping[str, DataFrame]) -> DataFrame:
    """What a rule returns, in one shape for every test: ``offending_value`` (as
    text; dates as yyyy-MM-dd) and ``failing_rows``.

    unique: one row per repeated non-null value; not_null: one row with a NULL
    value holding the number of NULL rows (none if there are none);
    accepted_values: one row per distinct value outside the list; relationship
    tests: one row per orphan value with its number of child rows.
    """
    df = scoped(models[rule.model], rule.where_clause)
    col = rule.column_name
    if rule.test == "unique":
        bad = check_unique(df, col)
    elif rule.test == "not_null":
        nulls = df.agg(F.count_if(F.col(col).isNull()).alias("n"))
        return nulls.where(F.col("n") > 0).select(
            F.lit(None).cast("string").alias("offending_value"), F.col("n").alias("failing_rows")
        )
    elif rule.test == "accepted_values":
        bad = check_accepted_values(df, col, rule.accepted_values or ())
    else:
        parent = models[rule.to_model]
        bad = (
            check_relationship(df, col, parent, rule.to_field)
            .groupBy(col)
            .agg(F.count(F.lit(1)).alias("n"))
        )
    return bad.select(F.col(col).cast("string").alias("offending_value"), F.col("n").alias("failing_rows"))


def failing_rows(rule: Rule, models: Mapping[str, DataFrame], values: DataFrame) -> DataFrame:
    """The whole rows of its model that fail a rule, given the ``offending_value`` of ``failing_values``.

    unique: every row with a repeated value; relationship tests: every orphan.
    The values are few as a rule, so the join can broadcast them.
    """
    rows = scoped(models[rule.model], rule.where_clause)
    if rule.test == "not_null":
        return check_not_null(rows, rule.column_name)
    found = values.select(F.col("offending_value").alias("__offending_value"))
    return rows.join(found, F.col(rule.column_name).cast("string") == F.col("__offending_value"), "left_semi")


def failure_count(rule: Rule, failures: DataFrame) -> DataFrame:
    """One row: how many failures the rule reports.

    unique and accepted_values count distinct offending values; not_null and
    relationship tests count offending rows.
    """
    if rule.test in ("unique", "accepted_values"):
        n = F.count(F.lit(1))
    else:
        n = F.coalesce(F.sum("failing_rows"), F.lit(0))
    return failures.agg(n.cast("bigint").alias("failures")).select(
        F.lit(rule.rule_id).cast("bigint").alias("rule_id"), "failures"
    )


def count_failures(
    rules: Sequence[Rule],
    models: Mapping[str, DataFrame],
    failures: Mapping[int, DataFrame] | None = None,
) -> dict[int, int]:
    """Failure counts of all rules, computed in one job.

    ``failures`` may hold already materialized failure tables (for example
    stored audit tables) by rule id; other rules are evaluated from the models.
    """
    if not rules:
        return {}
    failures = failures or {}
    parts = [
        failure_count(rule, failures[rule.rule_id] if rule.rule_id in failures else failing_values(rule, models))
        for rule in rules
    ]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return {int(r["rule_id"]): int(r["failures"]) for r in union.collect()}


def status_of(rule: Rule, failures: int | None) -> str:
    if failures is None:
        return "skipped"
    return "pass" if failures == 0 else rule.severity


def run_checks(rules: Sequence[Rule], models: Mapping[str, DataFrame]) -> list[dict]:
    """Count each rule's failures and grade it pass, warn or error."""
    counts = count_failures(rules, models)
    return [report_row(rule, counts[rule.rule_id]) for rule in rules]


def report_row(rule: Rule, failures: int | None) -> dict:
    return {
        "rule_id": rule.rule_id,
        "model": rule.model,
        "column_name": rule.column_name,
        "test": rule.test,
        "severity": rule.severity,
        "failures": failures,
        "status": status_of(rule, failures),
    }


REPORT_SCHEMA = (
    "rule_id bigint, model string, column_name string, test string, severity string, "
    "failures bigint, status string"
)
