SELECT country, 'youtube_' || lower(country) || 'videos' AS table_name, count(*) AS row_count,
       count(DISTINCT video_id) AS distinct_videos, count(*) - count(video_id) AS null_ids,
       min(row_ord) AS first_row_ord, max(row_ord) AS last_row_ord, CAST(sum(views) AS BIGINT) AS total_views
FROM trending_videos
GROUP BY country
