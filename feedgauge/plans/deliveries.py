"""Plans for tracking the delivery of published notifications to the chat."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feedgauge.operators import receipts
from feedgauge.plans.dates import ALERT_TIME
from feedgauge.sources.tables import Warehouse


def outbox_delivery_backlog(
    spark: SparkSession, data_dir: str, as_of: datetime = ALERT_TIME
) -> DataFrame:
    """Return notifications without a successful delivery receipt, with the backlog size per channel and age."""
    warehouse = Warehouse(spark, data_dir)
    return receipts.compute_delivery_backlog(
        warehouse.outbox, warehouse.receipts, as_of
    )


def schedule_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each scheduled run started, how many of its notifications were delivered, and when."""
    warehouse = Warehouse(spark, data_dir)
    return receipts.audit_schedule(
        warehouse.job_runs, warehouse.outbox, warehouse.receipts
    )
