WITH world AS (
    SELECT new_cases,
           CASE WHEN regexp_full_match(report_date, '\d{4}-\d\d-\d\d')
                THEN TRY_CAST(report_date AS DATE) END AS day
    FROM day_wise
    QUALIFY row_number() OVER (PARTITION BY report_date ORDER BY loaded_at DESC, row_ord) = 1
), named AS (
    SELECT country, coalesce(c.category_name, CAST(v.category_id AS VARCHAR)) AS category_name,
           CASE WHEN regexp_full_match(trending_date, '\d\d\.\d\d\.\d\d')
                THEN CAST(try_strptime('20' || trending_date, '%Y.%d.%m') AS DATE) END AS day
    FROM trending_videos v LEFT JOIN video_categories c USING (category_id)
), counts AS (
    SELECT country, category_name, day, new_cases, count(*) AS videos
    FROM named JOIN world USING (day)
    WHERE new_cases IS NOT NULL
    GROUP BY ALL
), shares AS (
    SELECT country, wanted.category_name, day, new_cases,
           sum(if(counts.category_name IS NOT DISTINCT FROM wanted.category_name, videos, 0)) / sum(videos) AS share
    FROM (SELECT DISTINCT country, category_name FROM counts) wanted JOIN counts USING (country)
    GROUP BY 1, 2, 3, 4
)
SELECT country, category_name, count(*) AS day_count, avg(share) AS mean_share,
       CASE WHEN count(DISTINCT share) = 1 OR count(DISTINCT new_cases) = 1 THEN NULL
            WHEN abs(corr(share, new_cases)) < 1e-9 THEN 0
            ELSE corr(share, new_cases) END AS correlation
FROM shares
GROUP BY country, category_name
