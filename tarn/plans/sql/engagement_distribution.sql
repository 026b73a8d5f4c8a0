WITH rated AS (
    SELECT *, (CAST(likes AS DOUBLE) + comment_count) / nullif(views, 0) * 100 AS rate
    FROM trending_videos
    WHERE rate IS NOT NULL
), sorted AS (
    SELECT country, list_sort(list(rate)) AS rates FROM rated GROUP BY country
), quartiles AS (
    SELECT country, p, least(greatest(len(rates) * p + 0.5, 1), len(rates)) AS place,
           rates[CAST(floor(place) AS BIGINT)] AS below, rates[CAST(ceil(place) AS BIGINT)] AS above,
           below + (place - floor(place)) * (above - below) AS quartile
    FROM (SELECT *, unnest(CAST([0.25, 0.5, 0.75] AS DOUBLE[])) AS p FROM sorted)
), boxes AS (
    SELECT country, max(quartile) FILTER (p = 0.25) AS q1, max(quartile) FILTER (p = 0.5) AS median,
           max(quartile) FILTER (p = 0.75) AS q3, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM quartiles
    GROUP BY country
)
SELECT country, count(*) AS n, q1, median, q3,
       min(rate) FILTER (rate BETWEEN low AND high) AS lower_whisker,
       max(rate) FILTER (rate BETWEEN low AND high) AS upper_whisker,
       count(*) FILTER (rate NOT BETWEEN low AND high) AS outlier_count
FROM rated JOIN boxes USING (country)
GROUP BY country, q1, median, q3
