"""Data quality rules, defined as a mapping from rule name to a SQL condition that valid rows satisfy.

A rule passes only when its condition is true, so a null result counts as a failure.
"""

import operator
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

Rules = Mapping[str, str]


@dataclass(frozen=True)
class QualityReport:
    """Counts of rows checked, rows rejected, and failures per rule."""

    rows_read: int = 0
    rows_rejected: int = 0
    failures: Mapping[str, int] = field(default_factory=dict)

    @classmethod
    def from_measures(cls, metrics: Row, rules: Rules) -> "QualityReport":
        """Build a report from the results of `quality_aggregates(rules)`."""
        failures = {
            name: metrics[f"failed_{index}"] for index, name in enumerate(rules)
        }
        return cls(metrics["rows_read"], metrics["rows_rejected"], failures)

    def __add__(self, other: "QualityReport") -> "QualityReport":
        """Combine the reports for two disjoint sets of rows."""
        failures = Counter(self.failures)
        failures.update(other.failures)
        return QualityReport(
            self.rows_read + other.rows_read,
            self.rows_rejected + other.rows_rejected,
            dict(failures),
        )

    def then(self, downstream: "QualityReport") -> "QualityReport":
        """Combine the reports of sequential checks, where `downstream` saw only the rows that passed this one."""
        return self + QualityReport(0, downstream.rows_rejected, downstream.failures)


def all_rules_pass(rules: Rules) -> Column:
    """Return a predicate that is true for rows that satisfy every rule, and false or null otherwise."""
    return reduce(operator.and_, map(expr, rules.values()), lit(True))


def expect_all_or_drop(df: DataFrame, rules: Rules) -> DataFrame:
    """Filter a batch or streaming DataFrame to the rows that satisfy every rule."""
    return df.filter(all_rules_pass(rules))


def find_violations(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that `expect_all_or_drop` drops, with comma-separated rule names in `failed_rules`."""
    failed_rule_names = (
        when(failed, name) for name, failed in zip(rules, _failure_flags(rules))
    )
    return df.filter(_is_false_or_null(all_rules_pass(rules))).withColumn(
        "failed_rules", concat_ws(",", *failed_rule_names)
    )


def quality_aggregates(rules: Rules) -> list[Column]:
    """Return the aggregate expressions for a `QualityReport`, to pass to `DataFrame.agg` or `DataFrame.observe`."""
    return [
        count("*").alias("rows_read"),
        count_if(_is_false_or_null(all_rules_pass(rules))).alias("rows_rejected"),
        *(
            count_if(failed).alias(f"failed_{index}")
            for index, failed in enumerate(_failure_flags(rules))
        ),
    ]


def check(df: DataFrame, rules: Rules) -> QualityReport:
    """Count the rule failures in a batch DataFrame in a single pass."""
    return QualityReport.from_measures(
        df.agg(*quality_aggregates(rules)).first(), rules
    )


def compute_rule_metrics(df: DataFrame, rules: Rules, group_col: str) -> DataFrame:
    """Compute one row of metrics per `group_col` value and rule, in a single pass over `df`.

    `passed` and `failed` evaluate each rule independently, `failed_alone` counts the rows that fail only
    that rule, and `dropped` counts the group's rows that fail any rule.
    """
    failure_flags = _failure_flags(rules)
    failed_rule_count = sum(failed.cast("int") for failed in failure_flags)
    rule_metrics = (
        struct(
            lit(name).alias("rule_name"),
            count_if(~failed).alias("passed"),
            count_if(failed).alias("failed"),
            count_if(failed & (failed_rule_count == 1)).alias("failed_alone"),
        )
        for name, failed in zip(rules, failure_flags)
    )
    totals = df.groupBy(group_col).agg(
        array(*rule_metrics).alias("rules"),
        count_if(failed_rule_count > 0).alias("dropped"),
    )
    return totals.select(group_col, inline("rules"), "dropped")


def _failure_flags(rules: Rules) -> list[Column]:
    return [_is_false_or_null(expr(condition)) for condition in rules.values()]


def _is_false_or_null(condition: Column) -> Column:
    return ~coalesce(condition, lit(False))
