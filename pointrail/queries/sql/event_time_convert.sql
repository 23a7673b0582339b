SELECT id, coalesce(epoch_us(p.ts), epoch_us(TIMESTAMP '2024-06-01')) // 1000 AS ts_ms,
       epoch_ms(ts_ms) AS ts, p.ts IS NULL AS was_defaulted
FROM pointer_positions p
