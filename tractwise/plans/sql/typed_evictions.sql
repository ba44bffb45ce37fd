SELECT
    court_index_number,
    docket_number,
    borough,
    executed_on,
    year,
    year - 2022 AS relative_data_year,
    latitude,
    longitude,
    coalesce(
        (date_text <> '' AND executed_on IS NULL)
        OR (latitude_text <> '' AND latitude IS NULL)
        OR (longitude_text <> '' AND longitude IS NULL),
        false
    ) AS has_unreadable
FROM readable_evictions
