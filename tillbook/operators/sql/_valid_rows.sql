-- The typed rows that pass the gate.
SELECT * FROM ranked_rows WHERE error_reason = ''
