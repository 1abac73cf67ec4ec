-- Each arm's per-mille quantiles beside those of its geometric scores.
WITH ranked AS (
    SELECT experiment_group AS arm, delivery_time AS x, count(*) OVER (PARTITION BY arm) AS n,
           row_number() OVER (PARTITION BY arm ORDER BY x) AS i
    FROM deliveries
    WHERE isfinite(delivery_time) AND experiment_group IN ('control', 'test')
), scored AS (
    SELECT *, list_min([k FOR k IN range(1, 41) IF (n + 1 - i) * 2 ** k >= n + 1]) AS score FROM ranked
), places AS (
    SELECT arm, per_mille, (n - 1) * per_mille / 1000 + 1 AS place
    FROM (SELECT arm, n, unnest(range(1001))::INT AS per_mille FROM ranked WHERE i = 1)
)
SELECT places.arm, per_mille,
       below.x + (above.x - below.x) * (place - below.i) AS sample_quantile,
       below.score + (above.score - below.score) * (place - below.i) AS theoretical_quantile
FROM places
JOIN scored below ON below.arm = places.arm AND below.i = floor(place)
JOIN scored above ON above.arm = places.arm AND above.i = ceil(place)
