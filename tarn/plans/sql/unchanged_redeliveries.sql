SELECT file_id, folder, file_name, lag(file_id) OVER by_arrival AS previous_file_id,
       CASE WHEN lag(file_id) OVER by_arrival IS NULL THEN 'new'
            WHEN lag(file_bytes) OVER by_arrival = file_bytes THEN 'unchanged'
            ELSE 'rewritten' END AS status
FROM landing_files
WHERE folder IN ('corona', 'youtube') AND ends_with(file_name, '.csv')
WINDOW by_arrival AS (PARTITION BY folder, file_name ORDER BY arrived_at, file_id)
