-- Earliest, latest and whole-day span of each timestamp column.
SELECT 'card_payments' AS table_name, 'txn_time' AS column_name, min(txn_time) AS min_ts, max(txn_time) AS max_ts,
       CAST(floor(date_diff('microsecond', min(txn_time), max(txn_time)) / 86400000000.0) AS BIGINT) AS span_days,
       count(*) - count(txn_time) AS null_count
FROM card_payments
UNION ALL
SELECT 'card_payments', 'ingest_ts', min(ingest_ts), max(ingest_ts),
       CAST(floor(date_diff('microsecond', min(ingest_ts), max(ingest_ts)) / 86400000000.0) AS BIGINT),
       count(*) - count(ingest_ts)
FROM card_payments
UNION ALL
SELECT 'home_listings', 'listed_at', min(listed_at), max(listed_at),
       CAST(floor(date_diff('microsecond', min(listed_at), max(listed_at)) / 86400000000.0) AS BIGINT),
       count(*) - count(listed_at)
FROM home_listings
