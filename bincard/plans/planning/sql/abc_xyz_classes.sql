WITH parts AS (
    SELECT part_no, cm, sum(picks)::BIGINT AS picks, sum(units) AS total,
           13 * sum(units * units) - total * total AS spread
    FROM (SELECT part_no, cm, count(*) AS picks, (sum(qty) * 10000)::HUGEINT AS units
          FROM usage GROUP BY part_no, cm, date_trunc('week', move_date))
    GROUP BY part_no, cm
)
SELECT part_no, cm, picks,
       coalesce(sum(picks) OVER (ORDER BY picks DESC RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
           / sum(picks) OVER () AS share_above,
       CASE WHEN share_above < 0.8 THEN 'A' WHEN share_above < 0.95 THEN 'B' ELSE 'C' END AS abc,
       sqrt(spread) / total AS variation,
       CASE WHEN 4 * spread <= total * total THEN 'X' WHEN spread <= total * total THEN 'Y'
           ELSE 'Z' END AS xyz
FROM parts
