"""Flatten API documents into entity rows: one row per response, before any merge."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.functions.expressions import first_item, is_true, let, alias_columns
from claimlake.functions.text import (
    as_flag,
    as_integer,
    as_number,
    clean,
    null_if_empty,
    extract_decimal_text,
)
from claimlake.operators.conform import rename_to_snake_case
from claimlake.operators.frames import with_columns_evaluated_once, union_by_name
from claimlake.plans.platform.api import (
    filter_successful_listings,
    filter_successful_responses,
    parse_listing_items,
)
from claimlake.sources.inputs import FETCH_ORDER

Columns = dict[str, Column]

CONTACT_COLUMNS = (
    "origin fetch_id position fetched_at project_id contact_email contact_type first_name "
    "last_name phone_number phone_country_code is_primary_contact master_file_name "
    "task_assignment_id"
).split()
# The fields of a video session in a listing.
VIDEO_FIELDS = (
    "videoCollaborationId id claimId claimNumber claimRepFirstName claimRepLastName "
    "claimRepFullName numberOfVideos numberOfPhotos sessionCount totalTimeSeconds createdDate"
).split()


def _string_columns(struct_path: str, *field_names: str) -> Columns:
    return {name: clean(f"{struct_path}.{name}") for name in field_names}


def _integer_columns(struct_path: str, *field_names: str) -> Columns:
    return {name: as_integer(f"{struct_path}.{name}") for name in field_names}


def _normalize_timestamp_string(timestamp_col: str) -> Column:
    """Replace ``Z`` with ``+00:00``; tables store timestamps as strings with an explicit offset."""
    return F.replace(clean(timestamp_col), F.lit("Z"), F.lit("+00:00"))


def _primary_email() -> Column:
    """Return the primary email address, falling back to the first if it is missing or blank."""
    emails = F.col("project.customer.emails")
    primary = first_item(emails, lambda email: email["is_primary"])
    return F.coalesce(
        let(primary["email_address"], clean), clean(F.get(emails, 0)["email_address"])
    )


def _first_phone() -> Column:
    return F.get("project.customer.phones", 0)


def project_columns() -> Columns:
    """Return a project document's flattened columns; the table schema determines which are kept."""
    return {
        "project_id": F.col("project_id"),
        "project_number": clean("project.project_number"),
        "master_file_name": clean("project.mfn"),
        **_string_columns("project", "secondary_number", "status"),
        "created_date": _normalize_timestamp_string("project.created_date"),
        "date_of_loss": _normalize_timestamp_string("project.date_of_loss"),
        **_string_columns(
            "project", "type_of_loss", "cause_of_loss", "loss_description"
        ),
        "customer_first_name": clean("project.customer.first_name"),
        "customer_last_name": clean("project.customer.last_name"),
        **_string_columns(
            "project.address", "street1", "city", "state_province", "zip_postcode"
        ),
        "primary_email": _primary_email(),
        "primary_phone": clean(_first_phone()["phone_number"]),
        "company_name": clean("company_name"),
        "country": clean("project.address.country"),
        "year_built": as_integer("project.year_built"),
        "square_footage": as_number("project.square_footage"),
    }


def task_columns() -> Columns:
    """Return column expressions for the assignment in a task document."""
    return {
        "assignment_id": as_integer("assignment_id"),
        **_integer_columns("task", "task_id"),
        **_string_columns(
            "task", "task_name", "project_id", "form_id", "form_response_id", "status"
        ),
        **_integer_columns("task", "assignee_id", "assignor_id"),
        **_string_columns("task", "assignor_email"),
        "date_assigned": _normalize_timestamp_string("task.date_assigned"),
        "date_completed": _normalize_timestamp_string("task.date_completed"),
        "stp_enabled": as_flag("task.stp_enabled"),
        **_string_columns("task", "mfn"),
    }


def template_columns() -> Columns:
    """Return column expressions for the template in a task document."""
    return {
        **_integer_columns("custom_task", "task_id", "comp_id"),
        **_string_columns("custom_task", "name", "description", "form_id", "form_name"),
        "enabled": as_flag("custom_task.enabled"),
        "allow_resubmit": as_flag("custom_task.allow_resubmit"),
        **_string_columns("custom_task", "modified_by"),
        "modified_date": _normalize_timestamp_string("custom_task.modified_date"),
    }


def link_columns() -> Columns:
    """Return column expressions for the external link in a task document.

    ``accessed_count`` is always 0 because the API does not report it.
    """
    return {
        **_integer_columns("external_link", "link_id"),
        "assignment_id": as_integer("assignment_id"),
        **_string_columns("task", "project_id"),
        **_string_columns(
            "external_link", "link_code", "url", "notification_access_method"
        ),
        **_integer_columns("external_link", "country_id", "state_id"),
        "accessed_count": F.lit(0),
    }


def document_rows(responses: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Select the fetch order columns and the given columns from each successful response."""
    return filter_successful_responses(responses).select(
        *FETCH_ORDER, *alias_columns(columns)
    )


def video_rows(listings: DataFrame) -> DataFrame:
    """Return each video listing's first session matching its project, else its first session."""

    def select_session(sessions: Column) -> Column:
        project_session = first_item(
            sessions, lambda item: item["claimId"] == F.col("project_id")
        )
        return F.coalesce(project_session, F.get(sessions, 0))

    selected_sessions = with_columns_evaluated_once(
        filter_successful_listings(listings, "video"),
        item=let(parse_listing_items("video", VIDEO_FIELDS), select_session),
    )
    first_name = clean("item.claim_rep_first_name")
    last_name = clean("item.claim_rep_last_name")
    fallback_name = null_if_empty(F.concat_ws(" ", first_name, last_name))
    columns = {
        "video_collaboration_id": as_integer(
            F.coalesce("item.video_collaboration_id", "item.id")
        ),
        "claim_id": as_integer("item.claim_id"),
        "claim_number": clean("item.claim_number"),
        "claim_rep_first_name": first_name,
        "claim_rep_last_name": last_name,
        "claim_rep_full_name": F.coalesce(
            clean("item.claim_rep_full_name"), fallback_name
        ),
        "number_of_videos": as_integer("item.number_of_videos"),
        "number_of_photos": as_integer("item.number_of_photos"),
        "session_count": as_integer("item.session_count"),
        "total_time_seconds": extract_decimal_text("item.total_time_seconds"),
        "created_date": _normalize_timestamp_string("item.created_date"),
    }
    return document_rows(rename_to_snake_case(selected_sessions), columns)


def project_contacts(projects: DataFrame) -> DataFrame:
    """Extract the policyholder and claim representatives from each project document."""
    customers = document_rows(
        projects,
        {
            "origin": F.lit("customer"),
            "position": F.lit(0),
            "project_id": F.col("project_id"),
            "contact_email": _primary_email(),
            "contact_type": F.lit("POLICYHOLDER"),
            **_string_columns("project.customer", "first_name", "last_name"),
            "phone_number": clean(_first_phone()["phone_number"]),
            "phone_country_code": as_integer(_first_phone()["phone_country_code"]),
            "is_primary_contact": F.lit(True),
        },
    )
    team_members = document_rows(
        projects.select("*", F.posexplode("team_members").alias("index", "member")),
        {
            "origin": F.lit("team"),
            "position": F.col("index") + 1,
            "project_id": F.col("project_id"),
            "contact_email": clean("member.user_name"),
            "contact_type": F.lit("CLAIM_REP"),
            "is_primary_contact": is_true(as_flag("member.primary_contact")),
            "master_file_name": clean("member.mfn"),
        },
    )
    return union_by_name([customers, team_members])


def link_contacts(tasks: DataFrame) -> DataFrame:
    """Extract the external link recipient from each task document."""
    return document_rows(
        tasks,
        {
            "origin": F.lit("link"),
            "position": F.lit(0),
            **_string_columns("task", "project_id"),
            "contact_email": clean("external_link.email"),
            "contact_type": F.lit("POLICYHOLDER"),
            **_string_columns("external_link", "first_name", "last_name"),
            "phone_number": clean("external_link.phone"),
            **_integer_columns("external_link", "phone_country_code"),
            "is_primary_contact": F.lit(False),
            "task_assignment_id": F.col("assignment_id"),
        },
    )


def contact_rows(projects: DataFrame, tasks: DataFrame) -> DataFrame:
    """Union customer, team and link contacts, dropping those missing an email or project ID."""
    contacts = union_by_name([project_contacts(projects), link_contacts(tasks)])
    return contacts.dropna(subset=["project_id", "contact_email"]).select(
        *CONTACT_COLUMNS
    )
