-- uses: class_yearly_contrast
SELECT class_id, title,
    if(count(DISTINCT round(difference, 9)) > 1, corr(difference, grant_year), NULL) AS difference_trend,
    if(count(DISTINCT round(any_female_pct, 9)) > 1, corr(any_female_pct, grant_year), NULL) AS female_trend
FROM class_yearly_contrast LEFT JOIN (SELECT * FROM class_catalog WHERE scheme = 'uspc') USING (class_id)
GROUP BY class_id, title
HAVING bool_or(round(difference, 9) != 0 OR round(any_female_pct, 9) != 0)
