"""Classify errors to determine whether they are retryable.

Each subsystem has its own error messages, and the classifiers differ intentionally: a 403 from
the file host is permanent, while a 403 during a table write usually means an expired token.
In every marker table, the first group with a substring match takes precedence.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimlake.functions.expressions import column, first_match, let
from claimlake.functions.text import contains_any

TRANSIENT = "transient"
AUTH = "auth"
PERMANENT = "permanent"
THROTTLING = "throttling"
CIRCUIT_OPEN = "circuit_open"
UNKNOWN = "unknown"

MarkerGroups = Sequence[tuple[str, Sequence[str]]]

# Markers in the type or message of any logged exception.
EXCEPTION_MARKERS: MarkerGroups = (
    (
        TRANSIENT,
        (
            "commitfailederror",
            "failed to commit transaction",
            "transaction conflict",
            "version conflict",
            "concurrent modification",
            "connectionerror",
            "connection refused",
            "connection reset",
            "connection aborted",
            "no route to host",
            "network unreachable",
            "name resolution",
            "dns",
            "socket",
            "broken pipe",
            "timeout",
        ),
    ),
    (
        AUTH,
        (
            "302",
            "401",
            "unauthorized",
            "authentication",
            "token expired",
            "invalid token",
        ),
    ),
    (TRANSIENT, ("429", "throttl", "rate limit", "502", "503", "504")),
    (PERMANENT, ("403", "forbidden", "access denied", "404", "not found")),
)
# Markers in an exception message that identify the specific cause.
CAUSE_MARKERS: MarkerGroups = (
    ("timeout", ("timeout",)),
    (THROTTLING, ("429", "throttl")),
    ("service_unavailable", ("503",)),
    ("not_found", ("404", "not found")),
    ("forbidden", ("403", "forbidden")),
    ("token_expired", ("expired",)),
)
# Markers in the error message of a failed table write.
TABLE_WRITE_MARKERS: MarkerGroups = (
    (
        PERMANENT,
        (
            "schema mismatch",
            "schema incompatible",
            "type mismatch",
            "type error",
            "cannot cast",
            "invalid type",
            "datatype",
            "column not found",
            "unknown column",
            "constraint",
            "primary key",
            "not null",
            "foreign key",
            "permission denied",
            "access denied",
            "forbidden",
            "403",
            "insufficient permissions",
            "authorization failed",
            "table not found",
            "invalid path",
            "invalid uri",
            "malformed",
            "does not exist",
            "no such file",
            "validation error",
            "invalid argument",
            "invalid parameter",
        ),
    ),
    (
        TRANSIENT,
        (
            "timeout",
            "timed out",
            "time out",
            "deadline exceeded",
            "connection",
            "network",
            "dns",
            "unreachable",
            "broken pipe",
            "429",
            "throttl",
            "rate limit",
            "too many requests",
            "server busy",
            "serverbusy",
            "502",
            "503",
            "504",
            "service unavailable",
            "bad gateway",
            "internal error",
            "temporary error",
            "lock",
            "conflict",
            "concurrent",
        ),
    ),
)
# Markers in the last error of an event batch awaiting a write retry.
EVENT_BATCH_MARKERS: MarkerGroups = (
    (PERMANENT, ("schema", "validation", "not found", "404")),
    (AUTH, ("401", "403", "unauthorized")),
)
# Kafka and Event Hubs client exception names, by error class.
BROKER_ERROR_NAMES = {
    TRANSIENT: (
        "BrokerNotAvailableError",
        "KafkaConnectionError",
        "NodeNotReadyError",
        "LeaderNotAvailableError",
        "NotLeaderForPartitionError",
        "RequestTimedOutError",
        "KafkaTimeoutError",
        "NetworkException",
        "CorrelationIdError",
        "BrokerResponseError",
        "EventHubError",
        "ConnectionLostError",
        "ConnectError",
        "OperationTimeoutError",
        "AMQPConnectionError",
    ),
    AUTH: (
        "TopicAuthorizationFailedError",
        "GroupAuthorizationFailedError",
        "ClusterAuthorizationFailedError",
        "SaslAuthenticationError",
        "AuthenticationError",
        "ClientAuthenticationError",
    ),
    PERMANENT: (
        "UnknownTopicOrPartitionError",
        "MessageSizeTooLargeError",
        "RecordTooLargeError",
        "InvalidTopicError",
        "InvalidConfigurationError",
        "UnsupportedVersionError",
        "IllegalStateError",
        "OffsetOutOfRangeError",
        "InvalidReplicationFactorError",
        "InvalidPartitionsError",
        "RecordBatchTooLargeError",
        "EventDataSendError",
        "EventDataError",
        "SchemaError",
        "JSONDecodeError",
        "UnicodeDecodeError",
    ),
    THROTTLING: (
        "KafkaThrottlingError",
        "ProducerFencedException",
        "ServerBusyError",
    ),
}
# Fallback message markers for broker errors not listed in BROKER_ERROR_NAMES.
CONSUMER_MARKERS: MarkerGroups = (
    (AUTH, ("unauthorized", "authentication", "authorization")),
    (TRANSIENT, ("timeout", "connection", "broker", "network", "node not ready")),
)
PRODUCER_MARKERS: MarkerGroups = (
    (AUTH, ("unauthorized", "authentication", "authorization")),
    (TRANSIENT, ("timeout", "connection", "broker", "network", "leader")),
)


def classify_by_markers(
    text: Column | str, groups: MarkerGroups, default: str | None
) -> Column:
    """Return the error class of the first group with a marker in the text, else ``default``."""
    return let(
        F.lower(text),
        lambda lower_text: first_match(
            *(
                (contains_any(lower_text, markers), category)
                for category, markers in groups
            ),
            default=default,
        ),
    )


def classify_broker_error(error_name: Column | str) -> Column:
    """Classify a broker exception by name; return null if the name is unknown."""
    error_name = column(error_name)
    return first_match(
        *(
            (error_name.isin(*names), category)
            for category, names in BROKER_ERROR_NAMES.items()
        )
    )


def http_class(status: Column | str) -> Column:
    """Classify an HTTP status code. A 302 indicates a login redirect, so it maps to ``auth``."""
    status = column(status)
    return first_match(
        (status.isin(302, 401), AUTH),
        ((status == 429) | (status >= 500), TRANSIENT),
        (status.between(400, 499), PERMANENT),
        (status.isNotNull(), UNKNOWN),
    )


def classify_api_status(status: Column | str) -> Column:
    """Classify a failed platform API request by its status code."""
    status = column(status)
    return first_match(
        (status == 401, AUTH),
        (status.between(400, 499) & (status != 429), PERMANENT),
        default=TRANSIENT,
    )


def describe_api_status(status: Column | str) -> Column:
    """Return a short, human-readable description of a failed request's status code."""
    status = column(status)
    return first_match(
        (status == 401, "Unauthorized"),
        (status == 403, "Forbidden"),
        (status == 404, "Not found"),
        (status == 429, "Rate limited"),
        (status.isin(500, 502, 503, 504), "Server error"),
        (status.between(400, 499), "Client error"),
        default="HTTP error",
    )
