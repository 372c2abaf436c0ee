"""Tracked task templates and validation rules for task events."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimlake.functions.expressions import first_match, is_true
from claimlake.plans.quarantine import missing_field_rules

CABINET_TEMPLATES = ("27019", "1234")
MITIGATION_TEMPLATES = ("25367", "24454")

COMPLETED = "COMPLETED"
STATUSES = ("ASSIGNED", "IN_PROGRESS", COMPLETED)
REQUIRED_FIELDS = (
    "event_id",
    "event_type",
    "event_timestamp",
    "assignment_id",
    "project_id",
    "task_name",
)


def task_rejection_reason(templates: Sequence[str], statuses: Sequence[str]) -> Column:
    """Return an event's rejection reason for the given templates and statuses; null if valid."""
    return first_match(
        *missing_field_rules(REQUIRED_FIELDS),
        (~is_true(F.col("task_id").isin(*templates)), "other_template"),
        (~is_true(F.col("task_status").isin(*statuses)), "status_not_tracked"),
    )
