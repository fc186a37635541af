-- List and object columns of card_payments with missing counts and a note.
SELECT 'device' AS column_name, 'nested_object' AS logical_type, count(*) FILTER (WHERE device IS NULL) AS missing_count,
       round(100.0 * count(*) FILTER (WHERE device IS NULL) / count(*), 2) AS missing_pct, CAST(0 AS BIGINT) AS unique_count,
       'Nested object column — consider json_normalize before profiling.' AS note
FROM card_payments
UNION ALL
SELECT 'risk_flags', 'array', count(*) FILTER (WHERE risk_flags IS NULL),
       round(100.0 * count(*) FILTER (WHERE risk_flags IS NULL) / count(*), 2), CAST(0 AS BIGINT),
       'Nested array column — consider exploding or aggregating before profiling.'
FROM card_payments
