WITH known AS (
    SELECT 'transient' AS named_class, unnest([
        'BrokerNotAvailableError', 'KafkaConnectionError', 'NodeNotReadyError',
        'LeaderNotAvailableError', 'NotLeaderForPartitionError', 'RequestTimedOutError',
        'KafkaTimeoutError', 'NetworkException', 'CorrelationIdError', 'BrokerResponseError',
        'EventHubError', 'ConnectionLostError', 'ConnectError', 'OperationTimeoutError',
        'AMQPConnectionError'
    ]) AS error_name
    UNION ALL
    SELECT 'auth', unnest([
        'TopicAuthorizationFailedError', 'GroupAuthorizationFailedError',
        'ClusterAuthorizationFailedError', 'SaslAuthenticationError', 'AuthenticationError',
        'ClientAuthenticationError'
    ])
    UNION ALL
    SELECT 'permanent', unnest([
        'UnknownTopicOrPartitionError', 'MessageSizeTooLargeError', 'RecordTooLargeError',
        'InvalidTopicError', 'InvalidConfigurationError', 'UnsupportedVersionError',
        'IllegalStateError', 'OffsetOutOfRangeError', 'InvalidReplicationFactorError',
        'InvalidPartitionsError', 'RecordBatchTooLargeError', 'EventDataSendError',
        'EventDataError', 'SchemaError', 'JSONDecodeError', 'UnicodeDecodeError'
    ])
    UNION ALL
    SELECT 'throttling',
    unnest(['KafkaThrottlingError', 'ProducerFencedException', 'ServerBusyError'])
)
SELECT
    file_path, line_no,
    CASE
        WHEN named_class IS NOT NULL THEN named_class
        WHEN regexp_matches(error_text, 'unauthorized|authentication|authorization') THEN 'auth'
        WHEN regexp_matches(error_text, 'timeout|connection|broker|network')
            OR contains(error_text, if(logger = 'transport.consumer', 'node not ready', 'leader'))
            THEN 'transient'
        ELSE 'unknown'
    END AS category,
    if(named_class IS NULL, 'text', 'name') AS decided_by
FROM logged_exceptions LEFT JOIN known USING (error_name)
WHERE logger IN ('transport.consumer', 'transport.producer') AND error_name IS NOT NULL
