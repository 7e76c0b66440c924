WITH RECURSIVE lanes AS (SELECT DISTINCT from_site, to_site FROM completed_transfers
                         WHERE from_site <> to_site),
reached(site, tier, supplied_by) USING KEY (site) AS (
    SELECT 'HQ', 0, NULL::VARCHAR
    UNION ALL
    SELECT to_site, tier + 1, min(from_site)
    FROM reached JOIN lanes ON from_site = site
    WHERE to_site NOT IN (SELECT site FROM recurring.reached)
    GROUP BY to_site, tier
)
SELECT site, tier, supplied_by
FROM (SELECT from_site AS site FROM lanes UNION SELECT to_site FROM lanes) LEFT JOIN reached USING (site)
