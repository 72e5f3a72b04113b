WITH teams AS (
    SELECT patent_id, list(
        struct_pack(inventor_id, name_first, name_last, city, state_code, country)
        ORDER BY inventor_id, name_first, name_last, city, state_code, country
    ) AS entries
    FROM (
        SELECT DISTINCT patent_id, inventor_id, name_first, name_last, city, state_code, country
        FROM patent_inventors LEFT JOIN inventors USING (inventor_id) LEFT JOIN locations USING (location_id)
    )
    GROUP BY patent_id
), owners AS (
    SELECT patent_id, list(
        struct_pack(sequence_no, assignee_id, organization, assignee_type)
        ORDER BY sequence_no, assignee_id, organization, assignee_type
    ) AS entries
    FROM (SELECT DISTINCT * FROM patent_assignees)
    GROUP BY patent_id
), classes AS (
    SELECT patent_id, list(
        struct_pack(sequence_no, subsection_id := left(class_id, 3), group_id := class_id, subgroup_id := subclass_id)
        ORDER BY sequence_no, class_id, subclass_id
    ) AS entries
    FROM (SELECT DISTINCT * FROM patent_classes WHERE scheme = 'cpc' AND class_id IS NOT NULL)
    GROUP BY patent_id
)
SELECT patent_id, patent_type, patent_date, year(patent_date)::INTEGER AS patent_year, kind_code, patent_title,
    patent_abstract, ifnull(teams.entries, []) AS inventors_at_grant, ifnull(owners.entries, []) AS assignees_at_grant,
    ifnull(classes.entries, []) AS cpc_current
FROM patents LEFT JOIN teams USING (patent_id) LEFT JOIN owners USING (patent_id) LEFT JOIN classes USING (patent_id)
