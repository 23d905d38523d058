"""A staging table for rows that pass the data quality rules, and a quarantine table for rows that fail."""

import logging

from pyspark.sql import DataFrame

from playlake.lakehouse import Table
from playlake.operators.expectations import (
    QualityReport,
    Rules,
    expect_all_or_drop,
    quality_aggregates,
    find_violations,
)
from playlake.streaming.runner import append_to_table

logger = logging.getLogger(__name__)

_OBSERVATION_NAME = "quality"


def stage(stream: DataFrame, rules: Rules, table: Table) -> QualityReport:
    """Append the pending rows that pass every rule, and count each rule's failures in the same pass."""
    observed_df = stream.observe(_OBSERVATION_NAME, *quality_aggregates(rules))
    report = QualityReport(failures=dict.fromkeys(rules, 0))
    for progress in append_to_table(expect_all_or_drop(observed_df, rules), table):
        if _OBSERVATION_NAME in progress.observedMetrics:
            report += QualityReport.from_measures(
                progress.observedMetrics[_OBSERVATION_NAME], rules
            )
    logger.info("%s: %s", table.name, report)
    return report


def quarantine(stream: DataFrame, rules: Rules, table: Table) -> None:
    """Append the pending rows that `stage` drops, along with their rule violations, so they can be corrected."""
    append_to_table(find_violations(stream, rules), table)
