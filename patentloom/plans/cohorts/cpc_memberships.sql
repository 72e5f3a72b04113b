-- The distinct CPC classes of each patent.
SELECT DISTINCT patent_id, class_id FROM patent_classes WHERE scheme = 'cpc' AND class_id IS NOT NULL
