WITH winners AS (
    SELECT *, count(*) OVER same_load AS copies
    FROM usa_county_wise
    WINDOW same_load AS (PARTITION BY county, state_name, report_date, loaded_at)
    QUALIFY row_ord = min(row_ord) OVER same_load
), effects AS (
    SELECT loaded_at AS load_time, copies,
           CASE WHEN row_number() OVER by_load = 1 THEN 'inserted'
                WHEN confirmed IS DISTINCT FROM lag(confirmed) OVER by_load
                  OR deaths IS DISTINCT FROM lag(deaths) OVER by_load THEN 'changed'
                ELSE 'unchanged' END AS effect
    FROM winners
    WINDOW by_load AS (PARTITION BY county, state_name, report_date ORDER BY loaded_at)
), loads AS (
    SELECT make_timestamp(epoch_us(load_time)) AS loaded_at, CAST(sum(copies) AS BIGINT) AS delivered,
           CAST(sum(copies - 1) AS BIGINT) AS discarded, count(*) FILTER (effect = 'inserted') AS inserted,
           count(*) FILTER (effect = 'changed') AS changed, count(*) FILTER (effect = 'unchanged') AS unchanged
    FROM effects
    GROUP BY load_time
)
SELECT *, CAST(sum(inserted) OVER (ORDER BY loaded_at) AS BIGINT) AS table_rows
FROM loads
