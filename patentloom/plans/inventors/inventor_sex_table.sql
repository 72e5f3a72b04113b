WITH names AS (
    SELECT inventor_id, male_flag,
        regexp_replace(lower(coalesce(name_first, '')), '^([a-z-]{0,6}[.-])+ | +.*', '', 'g') AS first_key,
        regexp_replace(lower(coalesce(name_last, '')), '^([a-z-]{0,6}[.-])+ | +.*', '', 'g') AS last_key
    FROM inventors
), scored AS (
    SELECT inventor_id, male_flag, upper(first_key[1]) || first_key[2:] AS given,
        upper(last_key[1]) || last_key[2:] AS family,
        coalesce(max(prob_fem) FILTER (name_source = 'world'), 0.5) AS prob_world,
        coalesce(max(prob_fem) FILTER (name_source = 'births'), 0.5) AS prob_births,
        coalesce(max(prob_fem) FILTER (name_source = 'census'), 0.5) AS prob_census,
        coalesce(max(prob_fem) FILTER (name_source = 'social'), 0.5) AS prob_social,
        coalesce(sum(prob_fem * name_count) / sum(name_count), 0.5) AS prob_fem
    FROM names
    LEFT JOIN given_names ON given_name = first_key AND country = 'ALL' AND name_count > 0 AND prob_fem IS NOT NULL
    GROUP BY inventor_id, male_flag, first_key, last_key
)
SELECT * EXCLUDE (male_flag),
    CASE WHEN round(prob_fem, 9) > 0.5 THEN 'F' WHEN round(prob_fem, 9) < 0.5 THEN 'M' ELSE 'U' END AS name_sex,
    CASE male_flag WHEN 0 THEN 'F' WHEN 1 THEN 'M' ELSE 'U' END AS flag_sex,
    if(flag_sex = 'U', name_sex, flag_sex) AS sex
FROM scored
