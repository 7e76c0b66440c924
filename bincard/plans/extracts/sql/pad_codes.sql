WITH numbered AS (
    SELECT *, trim(coalesce(pallet_no, '0'),
                   ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS typed,
           CASE WHEN regexp_full_match(typed, '[+-]?[0-9]+') THEN try_cast(typed AS INT) END AS number
    FROM assortments
)
SELECT moved_at, model, pallet_no,
       CASE WHEN number < 0 THEN printf('%09d', number) WHEN number >= 0 THEN printf('%08d', number)
            ELSE pallet_no END AS pallet_code
FROM numbered
