SELECT * EXCLUDE (record_pos, points) REPLACE (points AS hp)
FROM (
    SELECT *, try_cast(regexp_extract(hp, '^[\s\p{Z}]*([+-]?[0-9]+)[\s\p{Z}]*$', 1) AS INTEGER) AS points
    FROM card_records
)
WHERE full_url IS NOT NULL AND (hp IS NULL OR hp = '' OR points IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY full_url ORDER BY record_pos) = 1
