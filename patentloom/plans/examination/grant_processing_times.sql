-- uses: latest_records
WITH grants AS (
    SELECT DISTINCT guid, filing_date, date_published, (date_published - filing_date)::INTEGER AS processing_days,
        nullif(left(trim(string_split(cpc_inventive, ';')[1], ' '), 4), '') AS cpc_group,
        case_metadata.patentClassificationBag.cpcClassificationBagOrIPCClassificationOrECLAClassificationBag[1]
            .nationalClass AS uspc_mainclass
    FROM publications LEFT JOIN latest_records ON appl_id = replace(application_number, '/', '')
    WHERE source_db = 'USPAT'
)
SELECT guid, filing_date, date_published, processing_days, cpc_group,
    if(cpc_group IS NULL, NULL, avg(processing_days) OVER (PARTITION BY cpc_group)) AS cpc_group_mean_days,
    uspc_mainclass,
    if(uspc_mainclass IS NULL, NULL, avg(processing_days) OVER (PARTITION BY uspc_mainclass))
        AS uspc_mainclass_mean_days
FROM grants
