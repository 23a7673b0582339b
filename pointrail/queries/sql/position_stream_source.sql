SELECT seq, source_id, make_timestamp(epoch_us(received_at)) AS received_at,
       hex(payload) AS payload_hex, error_code
FROM position_messages
