"""Explicit schemas. Skipping schema inference preserves leading zeros in IDs and avoids an extra pass over the data."""

_CONTACT_SCHEMA = """struct<
    name: struct<personNameOrOrganizationNameOrEntityName: array<struct<
        personStructuredName: struct<firstName: string, middleName: string, lastName: string>>>>,
    cityName: string,
    geographicRegionName: struct<value: string>,
    countryCode: string>"""

CASE_METADATA_SCHEMA = f"""struct<
    applicationNumberText: struct<value: string>,
    filingDate: string,
    inventionTitle: string,
    patentPublicationIdentification: struct<publicationNumber: string, publicationDate: string>,
    groupArtUnitNumber: struct<value: string>,
    applicationStatusCategory: string,
    applicationTypeCategory: string,
    businessEntityStatusCategory: string,
    firstInventorToFileIndicator: string,
    patentClassificationBag: struct<cpcClassificationBagOrIPCClassificationOrECLAClassificationBag: array<struct<
        ipOfficeCode: string, nationalClass: string, nationalSubclass: string>>>,
    partyBag: struct<applicantBagOrInventorBagOrOwnerBag: array<struct<
        applicantName: string,
        inventorOrDeceasedInventor: array<struct<contactOrPublicationContact: array<{_CONTACT_SCHEMA}>>>>>>>"""

HISTORY_BAG_SCHEMA = "struct<prosecutionHistoryData: array<struct<eventDate: string, eventCode: string>>>"

TABLE_SCHEMAS = {
    "patents": """
        patent_id string, patent_type string, patent_date date, kind_code string, num_claims int, withdrawn int,
        patent_title string, patent_abstract string""",
    "inventors": "inventor_id string, name_first string, name_last string, male_flag int",
    "patent_inventors": "patent_id string, inventor_id string, location_id string",
    "patent_assignees": "patent_id string, assignee_id string, assignee_type int, organization string, sequence_no int",
    "patent_classes": "patent_id string, scheme string, class_id string, subclass_id string, sequence_no int",
    "locations": """
        location_id string, city string, state_code string, country string, county string, state_fips string,
        county_fips string""",
    "class_catalog": "class_id string, scheme string, title string, schedule_html string",
    "given_names": "given_name string, name_source string, country string, name_count bigint, prob_fem double",
    "publications": """
        guid string, source_db string, application_number string, date_published date, filing_date date,
        family_id bigint, language_code string, category string, invention_title string, abstract_html string,
        claims_html string, description_html string, cpc_inventive string, cpc_additional string,
        applicant_name string, assignee_names array<string>, inventors_name string, inventor_country string,
        inventor_state string, inventor_city string""",
    "exam_records": f"""
        appl_id string, fetched_at timestamp_ntz, case_metadata {CASE_METADATA_SCHEMA}, history_bag {HISTORY_BAG_SCHEMA}""",
    "office_actions": """
        action_id bigint, submitted_at timestamp_ntz, application_numbers array<string>,
        examiner_numbers array<string>, body_text array<string>,
        sections struct<art_unit: string, document_code: string>,
        rejections array<struct<
            ground: string, claim_numbers: array<int>, cited: struct<guid: string, paragraph: int>>>""",
    "landed_files": """
        file_name string, file_kind string, request_key string, page_no int, landed_at timestamp_ntz,
        file_text string""",
    "pages": "page_id bigint, url string, html string",
    "labelled_names": "name_id bigint, first_name string, last_name string, ethnicity string",
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string",
}

# Columns of the tab-separated bulk releases, in their usual order. The first column is required in every record.
BULK_LAYOUTS = {
    "patent": {
        "patent_id": "string",
        "patent_type": "string",
        "patent_date": "date",
        "kind_code": "string",
        "num_claims": "int",
        "withdrawn": "int",
        "patent_title": "string",
    },
    "inventor": {
        "inventor_id": "string",
        "name_first": "string",
        "name_last": "string",
        "male_flag": "int",
    },
    "patent_inventor": {
        "patent_id": "string",
        "inventor_id": "string",
        "location_id": "string",
    },
    "rawassignee": {
        "patent_id": "string",
        "assignee_id": "string",
        "assignee_type": "int",
        "organization": "string",
        "sequence_no": "int",
    },
    "location": dict.fromkeys(
        [
            "location_id",
            "city",
            "state_code",
            "country",
            "county",
            "state_fips",
            "county_fips",
        ],
        "string",
    ),
    "wipo": {"patent_id": "string", "field_id": "string", "sequence": "int"},
    "cpc_current": {"patent_id": "string", "group_id": "string", "sequence": "int"},
    "uspc_current": {
        "patent_id": "string",
        "mainclass_id": "string",
        "sequence": "int",
    },
    "wipo_field": {"class_id": "string", "title": "string"},
    "cpc_group": {"class_id": "string", "title": "string"},
    "mainclass_current": {"class_id": "string", "title": "string"},
    "ipcr": {"patent_id": "string", "section": "string", "sequence": "int"},
    "nber": {
        "patent_id": "string",
        "category_id": "string",
        "subcategory_id": "string",
    },
    "nber_category": {"class_id": "string", "title": "string"},
    "nber_subcategory": {"class_id": "string", "title": "string"},
}

# Maps column names to their header names in the bulk releases, where the two differ.
BULK_HEADER_ALIASES = {
    "patent": {
        "patent_id": "number",
        "patent_type": "type",
        "patent_date": "date",
        "kind_code": "kind",
        "patent_title": "title",
    },
    "inventor": {"inventor_id": "id"},
    "rawassignee": {"assignee_type": "type", "sequence_no": "sequence"},
    "location": {"location_id": "id", "state_code": "state"},
    **{
        table: {"class_id": "id"}
        for table, layout in BULK_LAYOUTS.items()
        if "class_id" in layout
    },
}

# Field names and types in the entity service's responses.
_ACTIVITY_FIELDS = {
    "first_seen_date": "date",
    "last_seen_date": "date",
    "years_active": "int",
    "num_patents": "bigint",
}
_NAME_AND_LOCATION_FIELDS = dict.fromkeys(
    [
        "name_first",
        "name_last",
        "lastknown_city",
        "lastknown_state",
        "lastknown_country",
    ],
    "string",
)
_CLASS_LABEL_FIELDS = {"id": "string", "title": "string"}
_CLASS_STATS_FIELDS = {
    **_CLASS_LABEL_FIELDS,
    **_ACTIVITY_FIELDS,
    "num_inventors": "bigint",
    "num_assignees": "bigint",
}
_PATENT_FIELDS = {
    "patent_number": "string",
    "patent_title": "string",
    "patent_date": "date",
    "patent_type": "string",
    "patent_country": "string",
    "patent_year": "int",
    "patent_abstract": "string",
    "patent_kind": "string",
    "patent_num_foreign_documents_cited": "int",
    "patent_num_us_applications_cited": "int",
    "patent_us_patents_cited": "int",
    "patent_num_total_documents_cited": "int",
    "patent_num_times_cited_by_us_patents": "int",
    "patent_earliest_application_date": "date",
    "patent_patent_processing_days": "int",
    "patent_uspc_current_mainclass_average_patent_processing_days": "double",
    "patent_cpc_current_group_average_patent_processing_days": "double",
    "patent_term_extension": "int",
    "patent_detail_desc_length": "int",
    "assignees_at_grant": "string",
    "inventors_at_grant": "string",
    "cpc_current": "string",
}
_CITATION_FIELDS = {
    "patent_number": "string",
    "citation_sequence": "int",
    "cited_patent_number": "string",
    "cited_application_number": "string",
    "citation_kind": "string",
    "citation_category": "string",
    "citation_date": "date",
}


def _prefix_fields(entity: str, fields: dict[str, str]) -> dict[str, str]:
    return {f"{entity}_{name}": data_type for name, data_type in fields.items()}


# Fields of each entity response type, keyed by the name of the array that holds its rows. Nested list fields are
# stored as JSON strings.
ENTITY_FIELDS = {
    "patents": _PATENT_FIELDS,
    "inventors": {
        "inventor_id": "string",
        **_NAME_AND_LOCATION_FIELDS,
        **_ACTIVITY_FIELDS,
        "num_assignees": "bigint",
        "inventor_years": "string",
    },
    "assignees": {
        "assignee_id": "string",
        "organization": "string",
        "type": "int",
        **_NAME_AND_LOCATION_FIELDS,
        "lastknown_latitude": "double",
        "lastknown_longitude": "double",
        **_ACTIVITY_FIELDS,
        "num_inventors": "bigint",
        "assignee_years": "string",
    },
    "cpc_subsections": {
        "cpc_section_id": "string",
        **_prefix_fields("cpc_subsection", _CLASS_STATS_FIELDS),
    },
    "cpc_groups": _prefix_fields("cpc_group", _CLASS_STATS_FIELDS),
    "cpc_subgroups": _prefix_fields("cpc_subgroup", _CLASS_LABEL_FIELDS),
    "uspc_mainclasses": _prefix_fields("uspc_mainclass", _CLASS_STATS_FIELDS),
    "uspc_subclasses": _prefix_fields("uspc_subclass", _CLASS_LABEL_FIELDS),
    "nber_categories": _prefix_fields("nber_category", _CLASS_LABEL_FIELDS),
    "nber_subcategories": _prefix_fields("nber_subcategory", _CLASS_STATS_FIELDS),
    "patent_citations": _CITATION_FIELDS,
    "application_citations": _CITATION_FIELDS,
}
