-- One row per log record.
SELECT DISTINCT log_id, source_file, line, request_ts FROM access_log
