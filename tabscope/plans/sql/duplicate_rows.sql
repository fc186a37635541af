-- Whole-row duplicates of each raw data set.
SELECT 'card_payments' AS table_name, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM card_payments)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM card_payments)) AS duplicate_rows,
       round(100.0 * (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM card_payments))) / count(*), 2)
         AS duplicate_pct
FROM card_payments
UNION ALL
SELECT 'home_listings', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM home_listings)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM home_listings)),
       round(100.0 * (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM home_listings))) / count(*), 2)
FROM home_listings
