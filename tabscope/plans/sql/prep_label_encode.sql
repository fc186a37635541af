-- currency as integer codes in code-point order of its texts, null read as 'nan'.
WITH t AS (SELECT txn_ref, ingest_ts, coalesce(currency, 'nan') AS v FROM card_payments),
codes AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code
          FROM (SELECT DISTINCT v FROM t))
SELECT txn_ref, ingest_ts, code AS currency FROM t JOIN codes USING (v)
