WITH versions AS (
    SELECT * FROM trending_videos
    QUALIFY row_number() OVER (PARTITION BY country, video_id, loaded_at ORDER BY row_ord) = 1
)
SELECT row_ord, loaded_at, country, video_id, views,
    lead(loaded_at) OVER (PARTITION BY country, video_id ORDER BY loaded_at) AS superseded_at
FROM versions
QUALIFY superseded_at IS NULL OR epoch_us(superseded_at) > epoch_us(TIMESTAMP '2021-05-01')
