SELECT health_domain, status, count(*) AS checks FROM monitoring_results GROUP BY 1,2
