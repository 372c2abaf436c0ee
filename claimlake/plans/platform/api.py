"""Lookup tables built from recorded platform API responses."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.functions.expressions import let, alias_columns
from claimlake.functions.json_text import (
    parse_json_elements,
    parse_json_members,
    parse_json_strict,
    parse_json_variant,
    preserve_number_literals,
)
from claimlake.functions.text import clean
from claimlake.operators.keyed import last_per_key
from claimlake.sources.inputs import FETCH_ORDER

HTTP_OK = 200
HTTP_NOT_FOUND = 404

# JSON keys that may wrap a listing's items, in order of precedence.
WRAPPER_KEYS = {
    "media": ("data", "media"),
    "video": ("data", "collaborations", "videoCollaboration"),
}
# Maps each media column to its JSON field in a listing.
MEDIA_FIELDS = {
    "task_assignment_id": "taskAssignmentId",
    "file_type": "mediaType",
    "file_name": "mediaName",
    "media_description": "mediaDescription",
    "media_comment": "mediaComment",
    "latitude": "latitude",
    "longitude": "longitude",
    "gps_source": "gpsSource",
    "taken_date": "takenDate",
    "full_download_link": "fullDownloadLink",
    "expires_at": "expiresAt",
}
MEDIA_KEY = ("project_id", "media_id")


def filter_successful_responses(responses: DataFrame) -> DataFrame:
    return responses.filter(F.col("http_status") == HTTP_OK)


def get_latest_documents(
    responses: DataFrame,
    key: str,
    columns: Mapping[str, Column | str],
    only_if: Column | None = None,
) -> DataFrame:
    """Select ``columns`` from each key's latest successful response if it satisfies ``only_if``."""
    condition = F.lit(True) if only_if is None else only_if
    documents = filter_successful_responses(responses).select(
        key, *FETCH_ORDER, *alias_columns({**columns, "_wanted": condition})
    )
    return last_per_key(documents, [key], FETCH_ORDER, only_if=F.col("_wanted")).select(
        key, *columns
    )


def get_project_claims(project_documents: DataFrame) -> DataFrame:
    """Return each project's current ``claim_number``, the only join key between the two domains."""
    columns = {"claim_number": clean("project.project_number")}
    return get_latest_documents(project_documents, "project_id", columns)


def get_latest_statuses(responses: DataFrame, key: str) -> DataFrame:
    """Return the HTTP status of the latest response per key, including failures."""
    return responses.groupBy(key).agg(
        F.max_by("http_status", F.struct(*FETCH_ORDER)).alias("http_status")
    )


def filter_successful_listings(listings: DataFrame, kind: str) -> DataFrame:
    return filter_successful_responses(listings).filter(F.col("listing_kind") == kind)


def parse_listing_items(kind: str, fields: Sequence[str]) -> Column:
    """Parse the items in a listing ``body``: a JSON array or single object, optionally wrapped."""
    item_schema = "struct<" + ",".join(f"{name}:string" for name in fields) + ">"

    def extract_items(body: Column) -> Column:
        candidates = (
            F.try_variant_get(body, f"$.{name}", "variant")
            for name in WRAPPER_KEYS[kind]
        )
        payload = F.coalesce(*candidates, body)
        return F.coalesce(
            payload.try_cast(f"array<{item_schema}>"),
            F.array(payload.try_cast(item_schema)),
        )

    def parse_with_duplicate_keys(body: Column) -> Column:
        def unwrap(members: Column) -> Column:
            return F.coalesce(
                *(F.try_element_at(members, F.lit(name)) for name in WRAPPER_KEYS[kind])
            )

        payload = F.coalesce(let(parse_json_members(body), unwrap), body)
        raw_items = let(
            payload, lambda text: F.coalesce(parse_json_elements(text), F.array(text))
        )
        return F.transform(raw_items, lambda text: parse_json_strict(text, item_schema))

    def parse_body(body: Column) -> Column:
        return F.coalesce(
            parse_json_variant(body, extract_items), parse_with_duplicate_keys(body)
        )

    return F.array_compact(let(preserve_number_literals("body"), parse_body))


def get_latest_media(listings: DataFrame, *columns: str) -> DataFrame:
    """Return the raw ``columns`` of the latest listed item per project and media id.

    A listing rarely contains all of a project's files, so all listings are read, not just the
    latest. ``fetch_id`` identifies the listing an item came from.
    """
    fields = {"media_id": "mediaID"} | {
        c: MEDIA_FIELDS[c] for c in columns if c != "fetch_id"
    }
    exploded = filter_successful_listings(listings, "media").select(
        "project_id",
        *FETCH_ORDER,
        F.posexplode(parse_listing_items("media", list(fields.values()))).alias(
            "place", "item"
        ),
    )
    order_by = (*FETCH_ORDER, "place")
    items = exploded.select(
        "project_id",
        *order_by,
        *alias_columns({c: f"item.{f}" for c, f in fields.items()}),
    )
    latest = last_per_key(
        items.filter(F.col("media_id").isNotNull()), MEDIA_KEY, order_by
    )
    return latest.select(*MEDIA_KEY, *columns)


def get_latest_links(listings: DataFrame, output_col: str) -> DataFrame:
    """Return the latest download link per project and media id as ``output_col``."""
    items = get_latest_media(listings, "full_download_link")
    return items.select(*MEDIA_KEY, clean("full_download_link").alias(output_col))
