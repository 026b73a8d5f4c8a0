WITH named AS (
    SELECT country, views, coalesce(c.category_name, CAST(v.category_id AS VARCHAR)) AS category,
           (CAST(likes AS DOUBLE) + comment_count) / nullif(views, 0) * 100 AS rate
    FROM trending_videos v LEFT JOIN video_categories c USING (category_id)
), favourites AS (
    SELECT country, category
    FROM named
    WHERE category IS NOT NULL
    GROUP BY country, category
    QUALIFY row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, category) = 1
)
SELECT country, count(*) AS total_videos, CAST(coalesce(sum(views), 0) AS BIGINT) AS total_views,
       max(favourites.category) AS top_category, avg(rate) AS avg_engagement_pct
FROM named LEFT JOIN favourites USING (country)
GROUP BY country
