"""Block anomalous deliveries from reaching gold until their alerts are acknowledged.

In this module, a delivery is the set of rows added to a silver table between two runs. Each delivery is counted
once and only the counts are compared, so the cost scales with the new rows rather than the table size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from playlake.audits.anomalies import detect_load_anomalies, compute_value_counts
from playlake.concurrency import run_concurrently
from playlake.files import JobState
from playlake.lakehouse import Lakehouse
from playlake.sinks.batch_table import BatchTable
from playlake.streaming.runner import for_each_batch
from playlake.tables import LOAD_COLUMN


class DeliveryAnomalyError(Exception):
    """Raised for unacknowledged anomalies. `alerts` holds the corresponding rows from `detect_load_anomalies`."""

    def __init__(self, alerts: Sequence[Row]) -> None:
        super().__init__(
            "\n".join(["gold is held back by these alerts:", *map(str, alerts)])
        )
        self.alerts = alerts


def check_delivery_anomalies(
    spark: SparkSession, lake: Lakehouse, table_names: Sequence[str]
) -> None:
    """Check new rows in the given silver tables and raise `DeliveryAnomalyError` if any alert is open."""
    alerts_per_table = run_concurrently(
        spark, lambda name: _get_open_alerts(spark, lake, name), table_names
    )
    if alerts := [alert for table_alerts in alerts_per_table for alert in table_alerts]:
        raise DeliveryAnomalyError(alerts)


def acknowledge_delivery_alerts(
    spark: SparkSession, lake: Lakehouse, table_name: str
) -> None:
    """Acknowledge the table's alerts for all deliveries checked so far."""
    counts_table = _delivery_counts_table(spark, lake, table_name)
    _acknowledgement_state(counts_table).write({"up_to": counts_table.last_batch})


def _get_open_alerts(
    spark: SparkSession, lake: Lakehouse, table_name: str
) -> list[Row]:
    """Update the delivery counts and return unacknowledged alerts, at most one per check and delivery."""
    counts_table = _delivery_counts_table(spark, lake, table_name)

    def append_counts(df: DataFrame, batch_id: int) -> None:
        counts_table.append(
            compute_value_counts(table_name, df.withColumn(LOAD_COLUMN, lit(batch_id))),
            batch_id,
        )

    for_each_batch(
        spark.readStream.table(lake.silver(table_name).name),
        counts_table.table.checkpoint,
        append_counts,
    )
    if not counts_table.folders:
        return []
    counts_table.register(StructType())
    is_open = col("is_alert") & (
        col(LOAD_COLUMN) > _acknowledgement_state(counts_table).read().get("up_to", -1)
    )
    return (
        detect_load_anomalies(counts_table.rows(), [table_name])
        .filter(is_open)
        .collect()
    )


def _delivery_counts_table(
    spark: SparkSession, lake: Lakehouse, table_name: str
) -> BatchTable:
    return BatchTable(spark, lake.gold(f"{table_name}_delivery_counts"))


def _acknowledgement_state(counts_table: BatchTable) -> JobState:
    return JobState(counts_table.spark, f"{counts_table.table.folder}/accepted")
