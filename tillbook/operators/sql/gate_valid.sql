SELECT raw.* FROM parsed_rows WHERE error_reason = ''
