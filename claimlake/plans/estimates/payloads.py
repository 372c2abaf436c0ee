"""Decode estimate payloads into typed, nested structs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from claimlake.functions.json_text import parse_json_strict, preserve_number_literals
from claimlake.operators.decoding import decode_json
from claimlake.operators.frames import with_columns_evaluated_once
from claimlake.plans.estimates.events import PAYLOAD
from claimlake.sources.inputs import ESTIMATE_MESSAGES, POSITION

PAYLOAD_SCHEMA = """
    assignment_id string, estimate_version string, date_time timestamp, branch_id bigint,
    xml_export_flag boolean, attachments array<string>,
    adm struct<coverage_loss struct<claim_number string>>,
    contact struct<
        type string, name string,
        contact_methods struct<
            phone struct<type string, number string, extension string>,
            email struct<address string>>>,
    site_visit struct<crew_size bigint, gate2_code string>
"""


def nested_payload_decode(
    spark: SparkSession, data_dir: str, record: str = PAYLOAD_SCHEMA
) -> DataFrame:
    """Decode each estimate payload into the given schema, regardless of field naming style.

    ``record`` is a DDL schema in snake_case, so adding a field needs no code change. Messages
    whose payload is not a JSON object are dropped.
    """
    envelope = parse_json_strict(
        preserve_number_literals("body"), f"struct<{PAYLOAD}:string>"
    )
    payloads = with_columns_evaluated_once(
        ESTIMATE_MESSAGES.read(spark, data_dir), payload=envelope[PAYLOAD]
    )
    decoded = with_columns_evaluated_once(
        payloads, decoded=decode_json("payload", StructType.fromDDL(record))
    )
    return decoded.dropna(subset=["decoded"]).select(*POSITION, "decoded.*")
