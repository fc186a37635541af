-- channel as class codes in code-point order, null channels dropped.
WITH t AS (SELECT txn_ref, ingest_ts, channel FROM card_payments WHERE channel IS NOT NULL),
codes AS (SELECT channel, CAST(row_number() OVER (ORDER BY channel) - 1 AS INTEGER) AS label
          FROM (SELECT DISTINCT channel FROM t))
SELECT txn_ref, ingest_ts, channel AS class_text, label FROM t JOIN codes USING (channel)
