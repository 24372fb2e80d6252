WITH lines AS (
    SELECT city_id, user_type, measure, daypart, count(*) AS n, min(x) AS lo, max(x) AS hi, avg(x) AS centre,
        regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, regr_sxx(y, x) AS sxx,
        greatest(regr_syy(y, x) - slope * regr_sxy(y, x), 0) / nullif(n - 2, 0) AS noise
    FROM {trend_points} GROUP BY city_id, user_type, measure, daypart HAVING lo < hi
), steps AS (
    SELECT *, lo + (hi - lo) * point / 20 AS x, intercept + slope * x AS fitted,
        CASE WHEN n > 12
            THEN 1.959964 + 2.372271 / (n - 2) + 2.822499 / (n - 2) ** 2 + 2.555850 / (n - 2) ** 3
                + 1.589534 / (n - 2) ** 4
            ELSE [12.706205, 4.302653, 3.182446, 2.776445, 2.570582,
                2.446912, 2.364624, 2.306004, 2.262157, 2.228139][n - 2]
        END AS student_t,
        student_t * sqrt(noise * (1 / n + pow(x - centre, 2) / sxx)) AS margin
    FROM (SELECT *, unnest(range(21))::INT AS point FROM lines)
)
SELECT city_id, user_type, measure, daypart, point, x, fitted, fitted - margin AS ci_low, fitted + margin AS ci_high
FROM steps
