WITH sides AS (
    SELECT *, loaded_at >= TIMESTAMPTZ '2021-04-01 00:00:00+00' AS incoming FROM trending_videos
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY country, incoming ORDER BY row_ord) AS place FROM sides
)
SELECT min(row_ord) AS row_ord, country, video_id, trending_date, views
FROM placed own
ANTI JOIN placed rival ON rival.incoming AND rival.country = own.country AND rival.video_id = own.video_id
                      AND rival.place < own.place
GROUP BY country, video_id, trending_date, title, channel_title, category_id, publish_time, tags, views,
         likes, dislikes, comment_count, thumbnail_link, comments_disabled, ratings_disabled, description
