SELECT row_ord, make_timestamp(epoch_us(v.loaded_at)) AS loaded_at, country, video_id,
       min(row_ord) OVER same_key AS kept_row_ord,
       min(row_ord) OVER same_values = min(row_ord) OVER same_key AS is_exact_copy
FROM trending_videos v
WINDOW same_key AS (PARTITION BY v.loaded_at, country, video_id),
       same_values AS (
           PARTITION BY v.loaded_at,
           country, video_id, trending_date, title, channel_title, category_id, publish_time, tags, views,
           likes, dislikes, comment_count, thumbnail_link, comments_disabled, ratings_disabled, description
       )
QUALIFY row_ord > kept_row_ord
