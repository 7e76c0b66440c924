WITH typed AS (
    SELECT *, trim(count_text, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS typed,
           '[+-]?([0-9][0-9,]*(\.[0-9]*)?|\.[0-9]+)' AS decimal_form, replace(typed, ',', '') AS plain
    FROM part_openings
)
SELECT part_no, count_text, opening_qty,
       coalesce(CASE WHEN regexp_full_match(typed, '[+-]?[0-9]+') THEN try_cast(typed AS INT) END,
                0) AS count_int,
       coalesce(CASE WHEN regexp_full_match(typed, decimal_form) THEN try_cast(plain AS DECIMAL(28, 4)) END,
                0) AS count_decimal,
       CASE WHEN regexp_full_match(typed, decimal_form || '([eE][+-]?[0-9]+)?')
           AND isfinite(try_cast(plain AS DOUBLE))
            THEN try_cast(plain AS DOUBLE) ELSE 0 END AS count_double,
       coalesce(try_cast(trunc(opening_qty) AS INT), 0) AS opening_int,
       coalesce(opening_qty, 0)::DOUBLE AS opening_double
FROM typed
