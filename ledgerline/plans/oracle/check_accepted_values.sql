SELECT processing_type, count(*) AS rows FROM processing_reports
WHERE processing_type IS NOT NULL AND processing_type NOT IN ('Applications','Redeterminations') GROUP BY 1
