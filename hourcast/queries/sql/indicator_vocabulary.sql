WITH levels AS (
    SELECT variable, level, variable || '_' || level AS indicator,
        count(*) FILTER (split = 'train') AS train_rows, count(*) FILTER (split = 'test') AS test_rows
    FROM {row_levels} GROUP BY ALL
)
SELECT *, CASE
    WHEN train_rows = 0 THEN 'unseen'
    WHEN row_number() OVER (
        PARTITION BY variable ORDER BY train_rows = 0, if(variable = 'weather', NULL, try_cast(level AS INT)), level
    ) = 1 THEN 'baseline'
    ELSE 'kept'
END AS status
FROM levels
