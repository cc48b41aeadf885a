-- needs: site_summary
SELECT count(DISTINCT site) AS total_sites, count(DISTINCT parameter) AS total_parameters,
    CAST(coalesce(sum(obs), 0) AS BIGINT) AS total_observations
FROM site_summary
