WITH entries AS (
    SELECT *, generate_subscripts(string_split(inventors_name, '; '), 1) AS place,
        regexp_split_to_array(unnest(string_split(inventors_name, '; ')), ',?\s+') AS parts
    FROM (SELECT DISTINCT * FROM publications) WHERE inventors_name != ''
)
SELECT guid, place::INTEGER AS inventor_no, application_number, parts[2] AS first_name,
    list_aggregate(parts[3:], 'string_agg', ' ') AS middle_name, parts[1] AS last_name,
    string_split(inventor_country, '; ')[place] AS country, string_split(inventor_state, '; ')[place] AS state_code,
    string_split(inventor_city, '; ')[place] AS city
FROM entries
