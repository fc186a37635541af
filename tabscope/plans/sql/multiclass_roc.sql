WITH counts AS (
    SELECT year_built, energy_label AS label, count(*) AS n
    FROM home_listings WHERE energy_label IS NOT NULL GROUP BY ALL
), years AS (
    SELECT year_built, sum(n) AS n FROM counts GROUP BY ALL
), classes AS (
    SELECT DISTINCT label FROM counts
), scored AS (
    SELECT k.label, coalesce(c.n, 0) / y.n AS score, sum(coalesce(c.n, 0)) AS pos, sum(y.n - coalesce(c.n, 0)) AS neg
    FROM classes k CROSS JOIN years y
    LEFT JOIN counts c ON c.label = k.label AND c.year_built IS NOT DISTINCT FROM y.year_built
    GROUP BY ALL
), curve AS (
    SELECT *, row_number() OVER up AS point, sum(pos) OVER up AS tp, sum(neg) OVER up AS fp,
           sum(pos) OVER (PARTITION BY label) AS p, sum(neg) OVER (PARTITION BY label) AS n
    FROM scored WINDOW up AS (PARTITION BY label ORDER BY score DESC)
), areas AS (
    SELECT label, sum(pos * (n - fp + neg / 2)) / nullif(max(p) * max(n), 0) AS area FROM curve GROUP BY label
)
SELECT label AS class_text, point::INTEGER AS point, score AS threshold, tp / p AS tpr, fp / nullif(n, 0) AS fpr,
       round(area, 4) AS auc, round((SELECT avg(area) FROM areas), 4) AS macro_auc
FROM curve JOIN areas USING (label)
