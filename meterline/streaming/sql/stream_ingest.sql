SELECT * EXCLUDE (well_formed, payload_bytes, reason) FROM $gated_messages WHERE reason IS NULL
