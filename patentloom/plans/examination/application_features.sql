-- uses: application_timing_summary, latest_records
SELECT appl_id,
    try_cast(regexp_extract(case_metadata.patentPublicationIdentification.publicationDate, '^\d{4}-\d\d-\d\d$') AS DATE)
        AS publication_date,
    case_metadata.groupArtUnitNumber.value AS art_unit, case_metadata.applicationStatusCategory AS status,
    case_metadata.applicationTypeCategory AS category, case_metadata.businessEntityStatusCategory AS business,
    coalesce(case_metadata.firstInventorToFileIndicator, 'false') AS first_inventor,
    coalesce(list_aggregate(flatten(list_transform(
        case_metadata.patentClassificationBag.cpcClassificationBagOrIPCClassificationOrECLAClassificationBag,
        lambda c: [c.ipOfficeCode, c.nationalClass, c.nationalSubclass]
    )), 'string_agg', ' '), '') AS classification,
    classification_days, first_action_days, n_actions, any_accept
FROM latest_records JOIN application_timing_summary USING (appl_id)
