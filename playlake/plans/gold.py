"""Gold layer: incrementally merge silver tables into SCD Type 1 or Type 2 tables."""

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from playlake.concurrency import run_concurrently
from playlake.files import JobState
from playlake.lakehouse import Lakehouse
from playlake.operators.expectations import (
    QualityReport,
    Rules,
    check,
    expect_all_or_drop,
)
from playlake.operators.scd import ChangeSpec
from playlake.sinks.keyed_table import ScdTable
from playlake.streaming.runner import for_each_batch
from playlake.tables import DATES, PLAYS, TRACKS, USERS, SourceTable

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Flow:
    """Configuration for merging the silver table `source` into the gold table `target`.

    `staging_rules` filter the input rows and `target_rules` filter the rows written. See `ScdTable` for
    `scd_type`, `untracked` and `deletes`.

    Multiple flows can share a target if each has a unique `name`, which determines its checkpoint location. If
    `name_column` is set, the flow name is written to that column. A flow with `once=True` processes the data
    available at its first refresh and is skipped afterwards, which is useful for backfills.
    """

    source: str
    target: str
    versioning: ChangeSpec
    scd_type: int = 1
    untracked: Collection[str] | None = None
    staging_rules: Rules = field(default_factory=dict)
    target_rules: Rules = field(default_factory=dict)
    deletes: str | None = None
    name: str = ""
    once: bool = False
    name_column: str | None = None

    @classmethod
    def of(cls, table: SourceTable, **options) -> "Flow":
        return cls(table.name, table.name, table.versioning, **options)

    def target_in(self, spark: SparkSession, lake: Lakehouse) -> ScdTable:
        table = lake.gold(self.target)
        return ScdTable(
            spark,
            table,
            self.versioning,
            self.scd_type,
            self.untracked,
            self.target_rules,
            self.deletes,
        )


USER_RULES = {"has_user": "user_id IS NOT NULL"}

USER_FLOW = Flow.of(
    USERS, scd_type=2, staging_rules=USER_RULES, target_rules=USER_RULES
)
TRACK_FLOW = Flow.of(TRACKS, scd_type=2)
DATE_FLOW = Flow.of(DATES, scd_type=2)
PLAY_FLOW = Flow.of(PLAYS, scd_type=1)
FLOWS = (USER_FLOW, TRACK_FLOW, DATE_FLOW, PLAY_FLOW)


def refresh_flow(spark: SparkSession, lake: Lakehouse, flow: Flow) -> QualityReport:
    """Stage the rows added to silver since the last run and merge them into the target."""
    target = flow.target_in(spark, lake)
    flow_dir = (
        f"{target.table.folder}/flows/{flow.name}" if flow.name else target.table.folder
    )
    completion_state = JobState(spark, f"{flow_dir}/finished")
    if flow.once and completion_state.read():
        target.storage.register(StructType())
        return QualityReport()
    silver_stream = spark.readStream.table(lake.silver(flow.source).name)
    if flow.name_column:
        silver_stream = silver_stream.withColumn(flow.name_column, lit(flow.name))

    def stage_and_merge(batch_df: DataFrame, _: int) -> QualityReport:
        merge_report = target.merge(expect_all_or_drop(batch_df, flow.staging_rules))
        return (
            check(batch_df, flow.staging_rules).then(merge_report)
            if flow.staging_rules
            else merge_report
        )

    batch_reports = for_each_batch(
        silver_stream, f"{flow_dir}/checkpoint", stage_and_merge
    )
    if not batch_reports:
        target.register(silver_stream)
    if flow.once:
        completion_state.write({"finished": True})
    report = sum(batch_reports, QualityReport())
    logger.info("%s: %s", target.table.name, report)
    return report


def refresh_gold(
    spark: SparkSession, lake: Lakehouse, flows: Sequence[Flow] = FLOWS
) -> dict[str, QualityReport]:
    """Refresh targets concurrently, running each target's flows sequentially, and return a report per target."""
    flows_by_target: dict[str, list[Flow]] = {}
    for flow in flows:
        flows_by_target.setdefault(flow.target, []).append(flow)
    for target, target_flows in flows_by_target.items():
        if len({flow.name for flow in target_flows}) < len(target_flows):
            raise ValueError(f"{target} may have only one flow of each name")
        if (
            len(
                {
                    (
                        *f.versioning.keys,
                        *f.versioning.order,
                        f.scd_type,
                        str(f.untracked),
                    )
                    for f in target_flows
                }
            )
            > 1
        ):
            raise ValueError(
                f"the flows of {target} must agree on keys, order, type and untracked columns"
            )

    def refresh_target(target_flows: list[Flow]) -> QualityReport:
        return sum(
            (refresh_flow(spark, lake, flow) for flow in target_flows), QualityReport()
        )

    return dict(
        zip(
            flows_by_target,
            run_concurrently(spark, refresh_target, flows_by_target.values()),
        )
    )
