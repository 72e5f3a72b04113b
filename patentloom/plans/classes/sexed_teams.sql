-- Whether a patent has a female inventor, for patents with at least one sexed inventor.
-- uses: inventor_sex_table
SELECT patent_id, bool_or(name_sex = 'F') AS has_female
FROM patent_inventors JOIN inventor_sex_table USING (inventor_id) WHERE name_sex != 'U' GROUP BY patent_id
