WITH peaks AS (
    SELECT * FROM trending_videos
    WHERE views > 0 AND channel_title IS NOT NULL AND video_id <> '#NAME?'
    QUALIFY row_number() OVER (PARTITION BY country, video_id ORDER BY views DESC, row_ord) = 1
), channels AS (
    SELECT country, channel_title, count(*) AS videos, CAST(sum(views) AS BIGINT) AS peak_views
    FROM peaks
    GROUP BY country, channel_title
)
SELECT *, row_number() OVER ranked AS rank,
       peak_views / sum(peak_views) OVER (PARTITION BY country) * 100 AS share_pct,
       sum(peak_views) OVER ranked / sum(peak_views) OVER (PARTITION BY country) * 100 AS running_share_pct
FROM channels
WINDOW ranked AS (PARTITION BY country ORDER BY peak_views DESC, channel_title)
