WITH RECURSIVE issued AS (
    SELECT DISTINCT slip_no, part_no FROM movements
    WHERE ledger = 'ISSUE' AND qty > 0 AND slip_no IS NOT NULL AND part_no <> ''
),
counted AS (SELECT *, count(*) OVER (PARTITION BY part_no) AS slips FROM issued),
links AS MATERIALIZED (
    SELECT a.part_no AS one, b.part_no AS other FROM counted a JOIN counted b USING (slip_no)
    GROUP BY one, other, a.slips, b.slips HAVING count(*) >= 3 AND 4 * count(*) >= greatest(a.slips, b.slips)
),
related AS (
    SELECT DISTINCT part_no, part_no AS kin FROM issued
    UNION
    SELECT part_no, other FROM related JOIN links ON one = kin
)
SELECT part_no, min(kin) AS family, count(*) AS family_size, slips
FROM related JOIN (SELECT DISTINCT part_no, slips FROM counted) USING (part_no) GROUP BY part_no, slips
