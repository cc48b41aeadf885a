-- needs: sites_with_both
SELECT min(site) AS site FROM sites_with_both HAVING min(site) IS NOT NULL
