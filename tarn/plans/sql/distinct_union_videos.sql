SELECT min(row_ord) AS row_ord, country, video_id, trending_date, views,
       count(*) FILTER (loaded_at < TIMESTAMPTZ '2021-04-01 00:00:00+00') AS stored_copies,
       count(*) FILTER (loaded_at >= TIMESTAMPTZ '2021-04-01 00:00:00+00') AS incoming_copies
FROM trending_videos
GROUP BY country, video_id, trending_date, title, channel_title, category_id, publish_time, tags, views,
         likes, dislikes, comment_count, thumbnail_link, comments_disabled, ratings_disabled, description
