WITH arrivals AS (
    SELECT folder, file_name, epoch_us(arrived_at) AS micros, octet_length(file_bytes) AS size FROM landing_files
), gaps AS (
    SELECT *, (micros - lag(micros) OVER (PARTITION BY folder, file_name ORDER BY micros)) / 3600e6 AS silent_hours
    FROM arrivals
), numbered AS (
    SELECT *, count(*) FILTER (silent_hours > 24) OVER (PARTITION BY folder, file_name ORDER BY micros) AS session_no
    FROM gaps
)
SELECT folder, file_name, make_timestamp(min(micros)) AS first_arrival, make_timestamp(max(micros)) AS last_arrival,
       count(*) AS deliveries, CAST(sum(size) AS BIGINT) AS total_bytes, count(*) FILTER (size = 0) AS empty_files
FROM numbered
GROUP BY folder, file_name, session_no
