WITH merged AS (
    SELECT * FROM usa_county_wise
    QUALIFY row_number() OVER (PARTITION BY county, state_name, report_date ORDER BY loaded_at DESC, row_ord) = 1
)
SELECT county, state_name, report_date, row_ord, make_timestamp(epoch_us(loaded_at)) AS loaded_at, confirmed, deaths
FROM merged
