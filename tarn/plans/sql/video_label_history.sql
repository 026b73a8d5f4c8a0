WITH winners AS (
    SELECT *, make_timestamp(epoch_us(loaded_at)) AS valid_from,
           [title, channel_title, CAST(category_id AS VARCHAR)] AS labels
    FROM trending_videos
    WHERE video_id <> '#NAME?'
    QUALIFY row_ord = min(row_ord) OVER (PARTITION BY country, video_id, loaded_at)
), versions AS (
    SELECT * FROM winners
    QUALIFY labels IS DISTINCT FROM lag(labels) OVER (PARTITION BY country, video_id ORDER BY valid_from)
)
SELECT country, video_id, CAST(row_number() OVER by_load AS INT) AS version_no, valid_from,
       lead(valid_from) OVER by_load AS valid_to, title, channel_title, category_id
FROM versions
WINDOW by_load AS (PARTITION BY country, video_id ORDER BY valid_from)
