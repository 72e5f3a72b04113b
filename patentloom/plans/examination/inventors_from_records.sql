-- uses: latest_records
WITH listed AS (
    SELECT *, flatten(list_transform(
        flatten(list_transform(case_metadata.partyBag.applicantBagOrInventorBagOrOwnerBag,
            lambda p: p.inventorOrDeceasedInventor)),
        lambda i: i.contactOrPublicationContact
    )) AS contacts
    FROM latest_records
), contacts AS (
    SELECT *, contact.name.personNameOrOrganizationNameOrEntityName[1].personStructuredName AS person
    FROM (SELECT appl_id, case_metadata, generate_subscripts(contacts, 1) AS place, unnest(contacts) AS contact
        FROM listed)
)
SELECT appl_id, place::INTEGER AS inventor_no,
    coalesce(regexp_replace(case_metadata.patentPublicationIdentification.publicationNumber, '-?(\d+)-?', '-\1-'), '')
        AS guid,
    regexp_replace(case_metadata.applicationNumberText.value, '(\d{2})/?', '\1/') AS application_number,
    person.firstName AS first_name, person.middleName AS middle_name, person.lastName AS last_name,
    contact.countryCode AS country, contact.geographicRegionName.value AS state_code, contact.cityName AS city
FROM contacts
