WITH RECURSIVE titles AS (
    SELECT channel_title, sum(views) AS views FROM trending_videos WHERE channel_title IS NOT NULL GROUP BY 1
), uses AS (
    SELECT DISTINCT video_id, channel_title
    FROM trending_videos
    WHERE video_id <> '#NAME?' AND channel_title IS NOT NULL
), links AS (
    SELECT DISTINCT a.channel_title AS one, b.channel_title AS other FROM uses a JOIN uses b USING (video_id)
), reachable(channel_title, reached) AS (
    SELECT channel_title, channel_title FROM titles
    UNION
    SELECT channel_title, other FROM reachable JOIN links ON one = reached
)
SELECT r.channel_title, min(reached) AS group_title, count(*) AS group_size,
       CAST(coalesce(sum(views), 0) AS BIGINT) AS group_views
FROM reachable r JOIN titles t ON t.channel_title = r.reached
GROUP BY r.channel_title
