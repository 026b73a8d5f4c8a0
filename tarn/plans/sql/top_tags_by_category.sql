WITH tagged AS (
    SELECT video_id, coalesce(c.category_name, CAST(v.category_id AS VARCHAR)) AS category_name,
           trim(unnest(string_split(tags, '|')), '" ') AS tag
    FROM trending_videos v LEFT JOIN video_categories c USING (category_id)
    WHERE video_id <> '#NAME?'
), counted AS (
    SELECT category_name, tag, count(DISTINCT video_id) AS videos
    FROM tagged
    WHERE tag NOT IN ('', '[none]')
    GROUP BY category_name, tag
)
SELECT category_name, CAST(row_number() OVER (PARTITION BY category_name ORDER BY videos DESC, tag) AS INT) AS rank,
       tag, videos
FROM counted
QUALIFY rank <= 10
