SELECT raw.*, error_reason, TIMESTAMP '2026-07-02' AS quarantined_at
FROM parsed_rows
WHERE error_reason <> ''
