"""Platform review task requests for incoming estimate packages."""

import json
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.conditions import ConfigError
from claimlake.functions.expressions import first_match, build_struct
from claimlake.functions.json_text import to_json
from claimlake.functions.text import clean
from claimlake.operators.joins import lookup
from claimlake.plans.estimates.ingest import read_tasks
from claimlake.plans.platform.api import get_project_claims
from claimlake.sources.inputs import POSITION, PROJECT_DOCUMENTS

PACKAGE_RECEIVED = "estimatePackageReceived"


@dataclass(frozen=True)
class TaskRequest:
    """A task to request and its sender: a user, the project's primary contact, or both."""

    task_type: str
    data: Mapping[str, Any]
    sender: str | None = None
    primary_contact_sends: bool = True

    def __post_init__(self) -> None:
        if not (self.task_type and self.data):
            raise ConfigError("A task request needs a type and data.")

    def body(self, project_id_col: str) -> Column:
        return to_json(
            build_struct(
                projectId=project_id_col,
                usePrimaryContactAsSender=F.lit(self.primary_contact_sends),
                type=F.lit(self.task_type),
                data=F.parse_json(F.lit(json.dumps(self.data))),
                senderUserName=F.lit(self.sender or None).cast("string"),
            )
        )


REVIEW = TaskRequest(
    "CUSTOM_TASK_ASSIGN_EXTERNAL_LINK",
    {"customTaskId": 789, "customTaskName": "Review Estimate"},
)


def select_project_per_claim(project_documents: DataFrame) -> DataFrame:
    """Select the project that receives each claim's tasks, using the lowest id if several match."""
    projects = get_project_claims(project_documents)
    return projects.groupBy("claim_number").agg(F.min("project_id").alias("project_id"))


def build_review_requests(
    tasks: DataFrame, project_documents: DataFrame, request: TaskRequest = REVIEW
) -> DataFrame:
    """Build a ``request`` for each received package whose claim matches a project."""
    packages = tasks.filter(F.col("status_subtype") == PACKAGE_RECEIVED).select(
        *POSITION, "trace_id", clean("claim_number").alias("claim_number")
    )
    has_project = F.col("project_id").isNotNull()
    outcome = first_match(
        (has_project, "requested"),
        (F.col("claim_number").isNull(), "no_claim_number"),
        default="project_not_found",
    )
    joined_df = lookup(
        packages, select_project_per_claim(project_documents), ["claim_number"]
    )
    body = F.when(has_project, request.body("project_id"))
    return joined_df.withColumns({"outcome": outcome, "request": body})


def follow_up_task_requests(
    spark: SparkSession, data_dir: str, request: TaskRequest = REVIEW
) -> DataFrame:
    """Build a review task request for the platform project of each received estimate package.

    Returns one row per package retained by ingestion. If the claim number is missing or matches
    no project, the request is null and ``outcome`` gives the reason.
    """
    tasks = read_tasks(spark, data_dir, "claim_number")
    return build_review_requests(
        tasks, PROJECT_DOCUMENTS.read(spark, data_dir), request
    )
