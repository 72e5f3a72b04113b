"""Full-text search over patent documents.

Each search filters during the scan and drops the text columns immediately, so only a few narrow columns of the matching
rows are shuffled. Queries are dictionaries as described in ``patentloom.functions.criteria``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    count_distinct,
    create_map,
    explode,
    expr,
    inline,
    lit,
    when,
)

from patentloom.functions.columns import Names, any_of, as_list, holds
from patentloom.functions.criteria import (
    Fields,
    Query,
    Sort,
    build_predicate,
    build_sort_order,
)
from patentloom.functions.predicates import (
    Terms,
    count_hits,
    followed_by,
    highlight,
    text_any,
)
from patentloom.functions.text import strip_tags
from patentloom.functions.word_forms import ALL_FORMS, EXACT, WordForms
from patentloom.operators.documents import (
    APPLICATIONS,
    GRANTS,
    SCANS,
    deduplicate_families,
    find_documents_by_ids,
)
from patentloom.operators.ordering import number_rows, page
from patentloom.operators.ranking import ranked_matches
from patentloom.operators.shares import with_totals
from patentloom.operators.spelling import spell_checked
from patentloom.operators.word_index import WordIndex
from patentloom.sources.store import OutputFolder
from patentloom.sources.tables import Tables, read_table

TEXT_COLUMNS = ("invention_title", "abstract_html", "claims_html", "description_html")
DATABASES = (APPLICATIONS, GRANTS, SCANS)
NEWEST_FIRST = {"date_published": "desc"}
BEST_FIRST = {"score": "desc"}

# Column aliases accepted in queries: readable names and the standard patent search field codes.
FIELD_ALIASES = {
    "text": TEXT_COLUMNS,
    "title ti ttl": "invention_title",
    "abstract ab abst": "abstract_html",
    "claims clm aclm": "claims_html",
    "description detd spec": "description_html",
    "cpc cpcl": ("cpc_inventive", "cpc_additional"),
    "published pd isd": "date_published",
    "filed ad apd": "filing_date",
    "inventor in": "inventors_name",
    "applicant aanm": "applicant_name",
}

CORPUS_QUERY = {"_text_all": {"text": "photographic noodle"}}
LEGACY_QUERY = {
    "_text_any": {"ttl": "syringe"},
    "_not": {"_text_any": {"text": "sew thread$"}},
}
SEED_QUERY = {
    "source_db": APPLICATIONS,
    "_in_class": {"cpc": "G01W"},
    "_or": [
        {"_text_phrase": {"abstract": "global warming"}},
        {"_text_phrase": {"abstract": "climate change"}},
    ],
}
SECTION_SEARCHES = {
    "publication": {
        "category": "UTILITY",
        "filed_to": "2019-01-20",
        "abstract": "turbine vane",
    },
    "grant": {
        "grant": True,
        "published_from": "2005-01-01",
        "claims": "silicon",
        "title": "wet",
    },
}


def document_fields(documents: DataFrame) -> Fields:
    """Return the queryable document fields: the columns, ``FIELD_ALIASES``, and ``assignee``."""
    aliases = {
        alias: columns
        for names, columns in FIELD_ALIASES.items()
        for alias in names.split()
    }
    assignee_fields = dict.fromkeys(
        ["assignee_names", "assignee", "as", "an"], array_join("assignee_names", "; ")
    )
    return {**{name: name for name in documents.columns}, **aliases, **assignee_fields}


def resolve_databases(names: Names, allowed: Sequence[str] = DATABASES) -> list[str]:
    """Resolve ``names`` to databases by their last letter, which is unique to each, as in "pub", "pat", "ocr"."""
    suffixes = {name[-1:].upper() for name in as_list(names)}
    resolved = [database for database in allowed if database[-1] in suffixes]
    if not resolved:
        raise ValueError(f"no known database among {names!r}; choose from {allowed}")
    return resolved


def find_documents(
    documents: DataFrame,
    query: Query,
    databases: Names,
    english_only: bool = True,
    forms: WordForms = ALL_FORMS,
) -> DataFrame:
    """Return the rows from the given databases that match the query, including duplicates."""
    return documents.filter(
        build_predicate(
            _scope_query(query, databases, english_only),
            document_fields(documents),
            forms,
        )
    )


def _scope_query(query: Query, databases: Names, english_only: bool) -> Query:
    scope = {
        "source_db": resolve_databases(databases),
        **({"language_code": "EN"} if english_only else {}),
    }
    return {"_and": [scope, query]}


def open_index(output: OutputFolder) -> WordIndex:
    """Open the document word index in an output folder. The index may still be empty."""
    return WordIndex(
        output.spark,
        f"{output.path}/corpus_index",
        TEXT_COLUMNS,
        shown=["invention_title"],
    )


def index_version(index: WordIndex) -> list[str]:
    """Return a cache key for the current index state. It changes even if documents were only deleted."""
    return sorted(
        name
        for segment in index.segments
        for name in (segment.name, segment.gone)
        if name
    )


def indexed_fields(index: WordIndex) -> Fields:
    """Return the queryable fields of the document index."""
    return {
        **{name: name for name in TEXT_COLUMNS},
        **document_fields(index.documents()),
    }


def find_indexed(
    index: WordIndex, queries: Mapping[str, Query], forms: WordForms = EXACT
) -> DataFrame:
    """Run named queries against the index and return the matches with their ``score``, without scanning any text."""
    return ranked_matches(index, queries, indexed_fields(index), forms)


def corpus_search(
    spark: SparkSession,
    data_dir: str,
    *,
    query: Query = CORPUS_QUERY,
    databases: Names = DATABASES,
    sort: Sort = NEWEST_FIRST,
    start: int = 0,
    limit: int | None = None,
    english_only: bool = True,
    plurals: bool = True,
    british: bool = True,
    spell_check: bool = False,
    count_only: bool = False,
    use_index: bool = False,
    out_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Run a Boolean search, keep the best match per patent family, and save the sorted results as CSV.

    ``family_count`` is the number of matches in the row's family and ``total_matches`` is the overall count. With
    ``count_only``, only that total is returned, and nothing is sorted or saved.

    The text columns are scanned by default. With ``use_index``, ``spell_check``, or a sort by BM25 ``score``, the word
    index in ``out_dir`` is updated with any missing documents and queried instead. Sorting by ``score`` also adds it
    to the output. ``spell_check`` replaces each out-of-vocabulary word with the closest indexed word.
    """
    documents = read_table(spark, data_dir, "publications")
    output = OutputFolder(spark, out_dir, overwrite)
    forms = WordForms(plurals, british)
    request = dict(
        query=query,
        databases=resolve_databases(databases),
        english_only=english_only,
        forms=vars(forms),
    )
    if use_index or spell_check or "score" in sort:
        index = open_index(output)
        index.add(documents)
        if spell_check:
            forms = spell_checked(index, query, indexed_fields(index), forms)
            request["forms"] = vars(forms)
        matches = find_indexed(
            index, {"query": _scope_query(query, databases, english_only)}, forms
        )
        matches, request["index"] = matches.withColumn(
            "score", F.round("score", 9)
        ), index_version(index)
    else:
        matches = find_documents(documents, query, databases, english_only, forms)
    sort_order = build_sort_order(sort, matches.columns, "guid")
    if count_only:
        return matches.agg(count_distinct("guid").alias("total_matches"))

    def search() -> DataFrame:
        output_columns = [
            "source_db",
            "date_published",
            "invention_title",
            *{"score"} & set(sort),
        ]
        projected = matches.select(
            *dict.fromkeys(
                ["guid", "family_id", "language_code", *output_columns, *sort]
            )
        ).distinct()
        families = with_totals(
            deduplicate_families(projected), {"total_matches": "family_count"}
        )
        return page(families, sort_order, start, limit).select(
            "guid", "result_no", *output_columns, "family_count", "total_matches"
        )

    request_output = output.for_request(
        "corpus_search", **request, sort=list(sort.items()), start=start, limit=limit
    )
    return request_output.keep("results", search, "csv")


def corpus_match_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    query: Query = CORPUS_QUERY,
    databases: Names = DATABASES,
) -> DataFrame:
    """Count matching documents and families per database, to check the result size before fetching it."""
    matches = find_documents(
        read_table(spark, data_dir, "publications"), query, databases
    )
    return (
        matches.select("source_db", "guid", "family_id")
        .distinct()
        .groupBy("source_db")
        .agg(
            expr("count(*) AS n_documents"),
            expr(
                "count(DISTINCT family_id) + count_if(family_id IS NULL) AS n_families"
            ),
        )
    )


def legacy_fulltext_search(
    spark: SparkSession,
    data_dir: str,
    *,
    query: Query = LEGACY_QUERY,
    databases: Names = (APPLICATIONS, GRANTS),
    limit: int | None = None,
    out_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Search applications and grants by exact word match, and save each database's hits separately as CSV.

    Both databases share one scan. All hits are saved; ``limit`` applies only to the returned rows.
    """

    def search() -> DataFrame:
        documents = read_table(spark, data_dir, "publications")
        matches = find_documents(
            documents, query, databases, english_only=False, forms=EXACT
        )
        matches = matches.select("guid", "source_db", "invention_title").distinct()
        numbered = number_rows(matches, ["guid"], "hit_index", within="source_db")
        return numbered.select("guid", "source_db", "hit_index", "invention_title")

    output = OutputFolder(spark, out_dir, overwrite).for_request(
        "fulltext_search", query=query
    )
    hits = output.keep_apart(
        {name: col("source_db") == name for name in resolve_databases(databases)},
        search,
        "csv",
    )
    return hits if limit is None else hits.filter(col("hit_index") <= limit)


def build_section_query(
    *,
    grant: bool = False,
    text: str | None = None,
    title: str | None = None,
    abstract: str | None = None,
    claims: str | None = None,
    description: str | None = None,
    inventor: str | None = None,
    assignee: str | None = None,
    category: str | None = None,
    published_from: str | None = None,
    published_to: str | None = None,
    filed_from: str | None = None,
    filed_to: str | None = None,
) -> Query:
    """Build a query for applications or grants containing each phrase in its section; ``text`` matches any section."""
    phrases = dict(
        title=title,
        inventor=inventor,
        assignee=assignee,
        abstract=abstract,
        claims=claims,
        description=description,
        text=text,
    )
    return {
        "source_db": GRANTS if grant else APPLICATIONS,
        **({} if category is None else {"category": category}),
        "_between": {
            "published": [published_from, published_to],
            "filed": [filed_from, filed_to],
        },
        "_text_phrase": {
            section: phrase for section, phrase in phrases.items() if phrase is not None
        },
    }


def section_text_search(
    spark: SparkSession,
    data_dir: str,
    *,
    searches: Mapping[str, Mapping] = SECTION_SEARCHES,
    sort: Sort = NEWEST_FIRST,
    limit: int | None = None,
    out_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Filter documents by phrases in their sections, category and date ranges, and save the results as CSV.

    ``searches`` maps a name to the arguments of :func:`build_section_query`. All searches share one scan.
    """
    documents = read_table(spark, data_dir, "publications")
    fields = document_fields(documents)
    sort_order = build_sort_order(sort, documents.columns, "guid")
    conditions = {
        name: build_predicate(build_section_query(**filters), fields)
        for name, filters in searches.items()
    }

    def search() -> DataFrame:
        output_columns = ["date_published", "filing_date", "invention_title"]
        search_names = array_compact(
            array(*[when(condition, name) for name, condition in conditions.items()])
        )
        matches = documents.filter(any_of(conditions.values()))
        matches = matches.select(
            explode(search_names).alias("search_name"),
            *dict.fromkeys(["guid", *output_columns, *sort]),
        ).distinct()
        results = number_rows(matches, sort_order, "result_no", "search_name")
        results = (
            results if limit is None else results.filter(col("result_no") <= limit)
        )
        return results.select("search_name", "guid", "result_no", *output_columns)

    output = OutputFolder(spark, out_dir, overwrite)
    request_output = output.for_request(
        "section_search", searches=searches, sort=list(sort.items()), limit=limit
    )
    return request_output.keep("results", search, "csv")


def patent_text_by_ids(
    spark: SparkSession,
    data_dir: str,
    *,
    ids: Mapping[str, Sequence] | None = None,
    grants: bool = False,
    series: str = "US",
    out_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Look up full-text documents by ID and export them as CSV.

    ``ids`` maps each ID type to a list of IDs. It defaults to all applications with an office action and all grants
    cited in those actions. For other large ID lists, pass DataFrames to ``operators.documents.find_documents_by_ids``.
    """
    tables = Tables(spark, data_dir)
    if ids is None:
        id_dfs = {
            "application": tables["office_actions"].select(
                explode("application_numbers")
            ),
            "grant": tables["office_actions"].select(explode("rejections.cited.guid")),
        }
    else:
        id_dfs = {
            kind: spark.createDataFrame(
                [(str(value),) for value in as_list(values)], "id string"
            )
            for kind, values in ids.items()
        }

    def build_export() -> DataFrame:
        documents = find_documents_by_ids(
            tables["publications"], id_dfs, grants, series
        )
        return documents.withColumn(
            "assignees", array_join("assignee_names", " ")
        ).drop("assignee_names")

    output = OutputFolder(spark, out_dir, overwrite).for_request(
        "full_texts", ids=ids, grants=grants, series=series
    )
    return output.keep("documents", build_export, "csv").select(
        "id_kind",
        "request_id",
        "guid",
        "date_published",
        "invention_title",
        "assignees",
        "claims_html",
    )


def proximity_search(
    spark: SparkSession,
    data_dir: str,
    *,
    first: str = "wet",
    second: str = "silicon",
    within: int = 4,
    columns: Names = TEXT_COLUMNS,
) -> DataFrame:
    """Find document fields where ``second`` follows ``first`` within the given word distance, and count the pairs."""
    text_by_field = create_map(
        *[part for name in as_list(columns) for part in (lit(name), name)]
    )
    fields = read_table(spark, data_dir, "publications").select(
        "guid", explode(text_by_field).alias("field_name", "text")
    )
    occurrences = fields.select(
        "guid", "field_name", inline(followed_by("text", first, second, within))
    ).distinct()
    return occurrences.groupBy("guid", "field_name").agg(
        F.sum("n_followers").alias("n_pairs"), F.min("position").alias("first_position")
    )


def variant_search_highlight(
    spark: SparkSession, data_dir: str, *, terms: Terms = "color fiber vapor"
) -> DataFrame:
    """Search titles and abstracts for terms, including plural and British variants, and highlight hits in titles."""
    in_abstract = holds(text_any("abstract_html", terms, ALL_FORMS))
    title_hits = count_hits("invention_title", terms, ALL_FORMS)
    return (
        read_table(spark, data_dir, "publications")
        .filter((title_hits > 0) | in_abstract)
        .select(
            "guid",
            title_hits.alias("title_hits"),
            count_hits(strip_tags("abstract_html"), terms, ALL_FORMS).alias(
                "abstract_hits"
            ),
            highlight("invention_title", terms, ALL_FORMS).alias("highlighted_title"),
        )
        .distinct()
    )


def family_representatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the corpus by patent family, keeping the preferred document of each."""
    columns = ["guid", "family_id", "source_db", "language_code", "date_published"]
    return deduplicate_families(
        read_table(spark, data_dir, "publications").select(*columns).distinct()
    )


def find_seed_documents(documents: DataFrame, query: Query = SEED_QUERY) -> DataFrame:
    """Return the distinct seed documents for a study, using exact word matching."""
    matches = documents.filter(build_predicate(query, document_fields(documents)))
    return matches.select(
        "guid", "application_number", "date_published", "invention_title"
    ).distinct()


def materialize_seed_documents(
    documents: DataFrame, query: Query, output: OutputFolder
) -> DataFrame:
    """Materialize the result of :func:`find_seed_documents` as CSV, keyed by the query."""
    request_output = output.for_request("seed_set", query=query)
    return request_output.keep(
        "documents", lambda: find_seed_documents(documents, query), "csv"
    )


def seed_set_search(
    spark: SparkSession,
    data_dir: str,
    *,
    query: Query = SEED_QUERY,
    out_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Save a seed set and return it with its date range. Defaults to meteorology applications on climate change."""
    output = OutputFolder(spark, out_dir, overwrite)
    seeds = materialize_seed_documents(
        read_table(spark, data_dir, "publications"), query, output
    )
    date_range = seeds.selectExpr(
        "struct(min(date_published) AS set_first_date, max(date_published) AS set_last_date)"
    )
    return seeds.withColumn("period", date_range.scalar()).select(
        *seeds.columns, "period.*"
    )
