"""Rate-limited delivery of triggered actions to external systems."""

import math
from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimlake.functions.error_classes import TRANSIENT, http_class
from claimlake.functions.expressions import coalesce_zero, build_struct
from claimlake.functions.json_text import to_json
from claimlake.functions.redaction import redact_text
from claimlake.functions.retries import route_failure, retry_due_at
from claimlake.functions.text import coalesce_text, render_template
from claimlake.operators.conform import conform_to_schema
from claimlake.operators.frames import checkpoint, union_by_name
from claimlake.operators.keyed import deduplicate_by_key
from claimlake.operators.merge import MergeRule
from claimlake.plans.actions.follow_ups import build_review_requests
from claimlake.plans.actions.rules import EMAIL, TASK_RULES, apply_rules
from claimlake.plans.actions.triggers import (
    STATUS_FIELDS,
    WEBHOOK,
    build_status_actions,
)
from claimlake.plans.estimates.ingest import enrichment_tasks
from claimlake.plans.forms.cabinet_exports import (
    get_vendor_forms,
    build_vendor_requests,
)
from claimlake.settings import DEFAULTS, Settings
from claimlake.site import Site
from claimlake.sources.inputs import (
    ESTIMATE_MESSAGES,
    PROJECT_DOCUMENTS,
    PROJECT_LISTINGS,
    TASK_DOCUMENTS,
    TASK_EVENTS,
)
from claimlake.sources.remote import Client, https_post, send_paced
from claimlake.sources.tables import TableSpec

DELIVERIES = TableSpec("actions/deliveries", merge=MergeRule(("delivery_id",)))

# Endpoint for each channel. Webhooks use the URL configured on their trigger.
ENDPOINTS = {
    "email": "https://mail.example/send",
    "task_request": "https://api.platform.example/tasks",
    "vendor_submission": "https://vendor.example/cabinet-requests",
}
DELIVERED = "delivered"
# Outcomes are committed at roughly this interval, which limits redelivery after a crash.
INSTALMENT_SECONDS = 60

_LEDGER_COLUMNS = """
    delivery_id string, channel string, endpoint string, attempts int, http_status int,
    error string, outcome string, attempted_at timestamp, retry_at timestamp
"""


def _build_requests(
    df: DataFrame, channel: str, key_template: str, payload: Column
) -> DataFrame:
    """Build a request to each row's ``target``, deriving ``delivery_id`` from ``key_template``."""
    return df.select(
        F.sha2(render_template(f"{channel}|{key_template}"), 256).alias("delivery_id"),
        F.lit(channel).alias("channel"),
        F.col("target").alias("endpoint"),
        payload.alias("payload"),
    )


def _build_webhook_requests(estimates: DataFrame) -> DataFrame:
    webhooks = build_status_actions(estimates).filter(F.col("action_type") == WEBHOOK)
    payload = to_json(F.struct(*STATUS_FIELDS))
    return _build_requests(
        webhooks, "webhook", "{partition_id}|{msg_offset}|{target}", payload
    )


def _build_task_requests(site: Site, estimates: DataFrame, endpoint: str) -> DataFrame:
    reviews = build_review_requests(estimates, site.read(PROJECT_DOCUMENTS)).dropna(
        subset=["request"]
    )
    with_target_df = reviews.withColumn("target", F.lit(endpoint))
    return _build_requests(
        with_target_df, "task_request", "{partition_id}|{msg_offset}", F.col("request")
    )


def _build_email_requests(site: Site, endpoint: str) -> DataFrame:
    actions = apply_rules(site.read(TASK_EVENTS), TASK_RULES).filter(
        F.col("action_type") == EMAIL
    )
    emails = deduplicate_by_key(actions, ["message_id", "rule_name"]).withColumn(
        "target", F.lit(endpoint)
    )
    subject = render_template("{task_name} is {task_status}")
    payload = to_json(
        build_struct("rule_name", "project_id", "assignment_id", subject=subject)
    )
    return _build_requests(emails, "email", "{message_id}|{rule_name}", payload)


def _build_vendor_requests(site: Site, endpoint: str) -> DataFrame:
    forms = checkpoint(
        get_vendor_forms(site.read(TASK_DOCUMENTS)).dropna(subset=["project_id"])
    )
    orders = build_vendor_requests(forms, site.read(PROJECT_LISTINGS))
    with_target_df = orders.withColumn("target", F.lit(endpoint))
    payload = F.struct(*orders.columns)
    return _build_requests(
        with_target_df, "vendor_submission", "{assignment_id}", to_json(payload)
    )


def build_outgoing_requests(
    site: Site, endpoints: Mapping[str, str] = ENDPOINTS
) -> DataFrame:
    """Build all webhooks, emails, task requests and vendor submissions triggered by the inputs.

    ``delivery_id`` is derived from the triggering record, so it is stable across runs.
    """
    estimates = enrichment_tasks(site.read(ESTIMATE_MESSAGES), "claim_number")
    channel_requests = [
        _build_webhook_requests(estimates),
        _build_task_requests(site, estimates, endpoints["task_request"]),
        _build_email_requests(site, endpoints["email"]),
        _build_vendor_requests(site, endpoints["vendor_submission"]),
    ]
    return union_by_name(channel_requests)


def _to_ledger_rows(df: DataFrame) -> DataFrame:
    return conform_to_schema(df, StructType.fromDDL(_LEDGER_COLUMNS))


def _send_requests(
    requests: DataFrame,
    now: Column,
    client: Client,
    per_second: float,
    parallelism: int,
) -> DataFrame:
    """Send the requests eagerly and return their ledger entries."""
    send_partition = partial(send_paced, client, per_second / parallelism)
    response_schema = f"{requests.schema.toDDL()}, http_status int, error string"
    responses = requests.repartition(parallelism, "delivery_id").mapInArrow(
        send_partition, response_schema
    )
    # Checkpoint so that downstream reads of the outcomes do not resend the requests.
    responses = checkpoint(responses.drop("payload"))

    prior_attempts = coalesce_zero("attempts")
    error_class = coalesce_text(http_class("http_status"), TRANSIENT)
    succeeded = F.col("http_status").between(200, 299)
    outcome = F.when(succeeded, DELIVERED).otherwise(
        route_failure(error_class, prior_attempts)
    )
    ledger_cols = {
        "attempts": prior_attempts + 1,
        "error": redact_text("error"),
        "outcome": outcome,
        "attempted_at": now,
        "retry_at": F.when(outcome == "retry", retry_due_at(now, prior_attempts)),
    }
    return _to_ledger_rows(responses.withColumns(ledger_cols))


def deliver_requests(
    site: Site,
    requests: DataFrame,
    client: Client = https_post,
    per_second: float = 10,
    parallelism: int = 4,
) -> DataFrame:
    """Send requests that are new or due for retry, and return the full delivery ledger.

    ``per_second`` is split evenly across ``parallelism`` concurrent tasks, so the rate limit holds
    for any cluster size. Failures follow the retry backoff schedule across runs. A crash or lost
    executor resends part of one batch, so receivers should treat ``delivery_id`` as an
    idempotency key.
    """
    ledger = site.table(DELIVERIES)
    now = F.lit(site.settings.now())
    due_df = requests.withColumn("attempts", F.lit(0))
    if ledger.exists():
        with_attempts_df = requests.join(
            ledger.read().select("delivery_id", "attempts", "retry_at"),
            "delivery_id",
            "left",
        )
        due_df = with_attempts_df.filter(
            F.col("attempts").isNull() | (F.col("retry_at") <= now)
        ).drop("retry_at")

    due_df = checkpoint(due_df)
    num_batches = max(math.ceil(due_df.count() / (per_second * INSTALMENT_SECONDS)), 1)
    for batch_index in range(num_batches):
        batch_df = due_df.filter(
            F.pmod(F.xxhash64("delivery_id"), F.lit(num_batches)) == batch_index
        )
        ledger.write(
            _send_requests(
                batch_df, F.lit(site.settings.now()), client, per_second, parallelism
            )
        )
    return ledger.read()


def action_delivery(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    endpoints: Mapping[str, str] = ENDPOINTS,
    per_second: float = 10,
    client: Client | None = None,
) -> DataFrame:
    """Return the delivery status of every webhook, email, task request and vendor submission.

    With a ``client``, due requests are sent first, subject to the rate limit. Without one, nothing
    is sent and requests missing from the lake's delivery ledger are reported as pending.
    """
    site = Site(spark, data_dir, settings)
    requests = build_outgoing_requests(site, endpoints)
    if client is not None:
        return deliver_requests(site, requests, client, per_second)
    pending_cols = {"attempts": F.lit(0), "outcome": F.lit("pending")}
    pending_df = _to_ledger_rows(requests.withColumns(pending_cols))
    ledger = site.stored_or(DELIVERIES, lambda: pending_df.limit(0))
    return ledger.unionByName(pending_df.join(ledger, "delivery_id", "left_anti"))


def send_actions(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    endpoints: Mapping[str, str] = ENDPOINTS,
    per_second: float = 10,
) -> DataFrame:
    """POST all due webhooks, emails, task requests and vendor submissions over HTTPS.

    Schedule this against the same lake: its ledger prevents delivered requests from being resent.
    """
    return action_delivery(spark, data_dir, settings, endpoints, per_second, https_post)
