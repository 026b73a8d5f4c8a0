SELECT video_id, make_timestamp(epoch_us(loaded_at)) AS first_seen, country AS first_country, views AS first_views,
       max(make_timestamp(epoch_us(loaded_at))) OVER same_video AS last_seen, count(*) OVER same_video AS sightings
FROM trending_videos
WHERE video_id <> '#NAME?'
WINDOW same_video AS (PARTITION BY video_id)
QUALIFY row_number() OVER (same_video ORDER BY loaded_at, row_ord) = 1
