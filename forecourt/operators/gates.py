"""Data quality rules, violation reports, and the quality gates that enforce them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, lit

from forecourt.operators.frames import explode_records

PASSED = "PASSED"


class GateError(ValueError):
    """Raised when data fails a quality rule and the downstream step must not run."""

    def __init__(self, subject: str, rule: str) -> None:
        super().__init__(f"{subject} failed {rule}")
        self.subject = subject
        self.rule = rule


@dataclass(frozen=True)
class Rule:
    """A named SQL aggregate that counts violations over rows weighted by their `copies`."""

    name: str
    violations: str
    groups_equal_rows: bool = False


NOT_EMPTY = Rule("not_empty", "int(count(*) = 0)")
NO_DUPLICATE_ROWS = Rule("no_duplicate_rows", "sum(copies - 1)", groups_equal_rows=True)


def no_rows_match_rule(name: str, condition: str) -> Rule:
    return Rule(name, f"sum(copies) FILTER (WHERE {condition})")


def not_all_rows_match_rule(name: str, condition: str) -> Rule:
    return Rule(name, f"int(bool_and(({condition}) IS TRUE))")


def has_column_rule(df: DataFrame, column: str) -> Rule:
    return Rule(f"has_{column}_column", "0" if column in df.columns else "1")


def check_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Evaluate all rules in one scan of `df`. Returns one report row per rule, even for empty input."""
    if any(rule.groups_equal_rows for rule in rules):
        weighted = df.groupBy(*df.columns).agg(count("*").alias("copies"))
    else:
        weighted = df.withColumn("copies", lit(1))
    totals = weighted.selectExpr(
        "coalesce(sum(copies), 0) AS rows_checked",
        *(f"bigint(coalesce({rule.violations}, 0)) AS {rule.name}" for rule in rules),
    )
    results = explode_records(
        {"rule_no": rule_no, "rule": rule.name, "violations": col(rule.name)}
        for rule_no, rule in enumerate(rules, start=1)
    )
    return totals.select("rows_checked", results).selectExpr(
        "rule_no", "rule", "rows_checked", "violations", "violations = 0 AS passed"
    )


def enforce_rules(report: DataFrame, subject: str) -> None:
    """Raise `GateError` for the first failed rule in a `check_rules` report."""
    first_failure = report.filter("NOT passed").orderBy("rule_no").first()
    if first_failure:
        raise GateError(subject, first_failure.rule)


def verdict(**failures: str) -> Column:
    """Return a column with the name of the first true SQL failure condition, or PASSED if there is none."""
    cases = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in failures.items()
    )
    return expr(f"CASE {cases} ELSE '{PASSED}' END")


def enforce_verdict(totals: DataFrame, verdict_expr: Column, subject: str) -> None:
    """Raise `GateError` unless the `verdict` expression evaluates to PASSED on the single row of `totals`."""
    (result,) = totals.select(verdict_expr).first()
    if result != PASSED:
        raise GateError(subject, result)


def require_columns(df: DataFrame, columns: Sequence[str], subject: str) -> DataFrame:
    """Return `df` unchanged, or raise `GateError` if a required column is missing."""
    for column in columns:
        if column not in df.columns:
            raise GateError(subject, has_column_rule(df, column).name)
    return df
