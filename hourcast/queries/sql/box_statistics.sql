-- Box statistics of a relation named samples, with a struct box that names the group and a value v.
WITH quartiles AS (
    SELECT box, count(*) AS n, favg(v) AS mean,
        quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
    FROM samples GROUP BY box
), judged AS (
    SELECT *, v BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS is_inside
    FROM samples JOIN quartiles USING (box)
)
SELECT box.*, n, mean, q1, median, q3,
    least(q1, min(v) FILTER (is_inside)) AS whisker_low,
    greatest(q3, max(v) FILTER (is_inside)) AS whisker_high,
    count(*) FILTER (NOT is_inside) AS n_outliers
FROM judged GROUP BY box, n, mean, q1, median, q3
