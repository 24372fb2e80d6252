-- Means with 95% intervals of a relation named samples, per combination of its columns other than users.
SELECT * EXCLUDE (users), count(*) AS n, avg(users) AS mean,
    avg(users) - 1.96 * stddev_samp(users) / sqrt(count(*)) AS ci_low,
    avg(users) + 1.96 * stddev_samp(users) / sqrt(count(*)) AS ci_high
FROM samples GROUP BY ALL
