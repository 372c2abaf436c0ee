SELECT file_path, line_no, CASE
    WHEN regexp_matches(
        error_text,
        'schema mismatch|schema incompatible|type mismatch|type error|cannot cast|invalid type'
        || '|datatype|column not found|unknown column|constraint|primary key|not null|foreign key'
        || '|permission denied|access denied|forbidden|403|insufficient permissions'
        || '|authorization failed|table not found|invalid path|invalid uri|malformed'
        || '|does not exist|no such file|validation error|invalid argument|invalid parameter'
    ) THEN 'permanent'
    WHEN regexp_matches(
        error_text,
        'timeout|timed out|time out|deadline exceeded|connection|network|dns|unreachable'
        || '|broken pipe|429|throttl|rate limit|too many requests|server busy|serverbusy|50[234]'
        || '|service unavailable|bad gateway|internal error|temporary error'
        || '|lock|conflict|concurrent'
    ) THEN 'transient'
    ELSE 'unknown'
END AS category
FROM logged_exceptions
WHERE logger = 'storage.writer' AND error_text IS NOT NULL
