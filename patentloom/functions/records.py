"""Aliases and accessors for the nested fields of an examination record.

All paths start at the ``case_metadata`` or ``history_bag`` column. Selecting them before a shuffle enables nested
schema pruning, so Spark reads only those leaf fields from Parquet.
"""

from pyspark.sql import Column
from pyspark.sql.functions import array, col, concat_ws, expr, flatten, transform

from patentloom.functions.columns import (
    ColumnLike,
    as_column,
    flatten_arrays,
    first_element,
)

RECORD_PATHS = {
    "application_number": "case_metadata.applicationNumberText.value",
    "filing_date": "case_metadata.filingDate",
    "invention_title": "case_metadata.inventionTitle",
    "publication_number": "case_metadata.patentPublicationIdentification.publicationNumber",
    "publication_date": "case_metadata.patentPublicationIdentification.publicationDate",
    "art_unit": "case_metadata.groupArtUnitNumber.value",
    "status": "case_metadata.applicationStatusCategory",
    "category": "case_metadata.applicationTypeCategory",
    "business": "case_metadata.businessEntityStatusCategory",
    "first_inventor": "case_metadata.firstInventorToFileIndicator",
    "classifications": (
        "case_metadata.patentClassificationBag.cpcClassificationBagOrIPCClassificationOrECLAClassificationBag"
    ),
    "parties": "case_metadata.partyBag.applicantBagOrInventorBagOrOwnerBag",
    "history": "history_bag.prosecutionHistoryData",
}


def record_field(name: str) -> Column:
    """Return the nested record field for the given alias."""
    return col(RECORD_PATHS[name])


def record_fields(*names: str) -> list[Column]:
    """Return the given nested record fields as aliased columns."""
    return [expr(f"{RECORD_PATHS[name]} AS {name}") for name in names]


def inventor_contacts(parties: ColumnLike) -> Column:
    """Flatten the inventor contacts of all parties into one array, preserving order."""
    inventors = flatten_arrays(as_column(parties)["inventorOrDeceasedInventor"])
    return flatten_arrays(inventors["contactOrPublicationContact"])


def contact_person(contact: ColumnLike) -> Column:
    """Return a contact's first listed name as a struct of ``firstName``, ``middleName`` and ``lastName``."""
    return first_element(
        as_column(contact)["name"]["personNameOrOrganizationNameOrEntityName"]
    )["personStructuredName"]


def format_classifications(classifications: ColumnLike) -> Column:
    """Format each classification's office, class and subclass as one space-delimited string; empty if none exist."""
    codes = transform(
        classifications,
        lambda entry: array(
            entry["ipOfficeCode"], entry["nationalClass"], entry["nationalSubclass"]
        ),
    )
    return concat_ws(" ", flatten(codes))
