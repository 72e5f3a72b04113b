-- The candidates from which unscored_name_sample draws.
-- uses: inventors_from_records
SELECT DISTINCT trim(regexp_replace(concat_ws(' ', first_name, middle_name, last_name, country), '\s+', ' ', 'g'), ' ')
    AS name_query
FROM inventors_from_records i
WHERE first_name != ''
    AND NOT EXISTS (SELECT 1 FROM given_names n WHERE n.given_name = lower(i.first_name) AND n.country = i.country)
