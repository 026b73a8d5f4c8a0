WITH linked AS (
    SELECT *, coalesce(video_id, '') IN ('', '#NAME?') AS is_broken, string_split(thumbnail_link, '/')[-2] AS piece,
        CASE WHEN NOT is_broken THEN video_id WHEN regexp_full_match(piece, '[A-Za-z0-9_-]{11}') THEN piece END AS id
    FROM trending_videos
)
SELECT row_ord, country, id AS recovered_id,
    CASE
        WHEN id IS NULL THEN 'unrecovered'
        WHEN row_number() OVER (PARTITION BY country, id ORDER BY loaded_at DESC, row_ord) > 1 THEN 'superseded'
        WHEN bool_and(is_broken) OVER (PARTITION BY country, id) THEN 'inserted'
        ELSE 'updated'
    END AS outcome
FROM linked
QUALIFY is_broken
