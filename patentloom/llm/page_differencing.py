"""Extract the main text of web pages by removing boilerplate shared with neighbouring pages on the same site.

Each host's pages are sorted by URL, and each page is paired with its nearest neighbours (its *partners*). Text lines
are aligned by longest common subsequence (LCS), and lines found in most partners are treated as the site template.

Diffing misses content that varies between pages, such as ads and user comments, and cannot handle single-page hosts.
Markup heuristics therefore narrow the remaining lines down to the article.
"""

import pickle
from collections import Counter
from collections.abc import Sequence
from itertools import accumulate, chain, groupby

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    equal_null,
    expr,
    length,
    lit,
    md5,
    regexp_extract,
    sort_array,
    struct,
    transform,
    unhex,
    zip_with,
)

from patentloom.functions.columns import ColumnLike
from patentloom.functions.identifiers import url_host
from patentloom.llm.frames import unique_column_name, with_struct_fields
from patentloom.llm.html_lines import Container, Outline, outline
from patentloom.operators.joins import lookup_join
from patentloom.operators.ordering import first_per_key, number_rows
from patentloom.session import releasing_shuffles, checkpoint_to_parquet

# URLs per block in the neighbour search. Blocking spreads large hosts across tasks to avoid skew.
_BLOCK_URLS = 128
# Minimum number of partners and witnesses needed to restore shared lines in an article that not all of them contain.
_QUORUM = 4
# Weight of a container's text by its semantic role in the markup.
_ROLE_WEIGHTS = {"article": 3.0, "main": 1.0, "": 0.0}
# Score multiplier for containing the first prose after the headline; squared if the container starts at the headline.
_HEADLINE_WEIGHT = 3.0
# A menu is a run of at least _MENU_LINES lines, each with a non-link text ratio below _MENU_PROSE.
_MENU_LINES, _MENU_PROSE = 3, 0.2

_EXTRACTED = pa.struct(
    {
        "text": pa.string(),
        "n_lines": pa.int32(),
        "n_partners": pa.int32(),
        "n_shared": pa.int32(),
    }
)


def extract_main_text(
    pages: DataFrame, n_partners: int = 4, use_markup: bool = True, n_witnesses: int = 4
) -> DataFrame:
    """Extract each page's main text, replacing ``html`` with these columns and overwriting any with the same name:

    ``text``        the article's blocks in page order, one per line; empty if there are none or the page is null
    ``n_lines``     number of visible lines on the page
    ``n_partners``  number of pages it was aligned with
    ``n_shared``    number of lines also found in a majority of those pages

    A page's partners are the ``n_partners`` nearest URLs on its host, ranked by common leading path segments, then by
    distance in sort order. Rows with the same URL, ignoring scheme and fragment, get the same partners and count as one
    partner for other pages. A partner containing all of the page's content is ignored as a duplicate. Pages whose URL
    is null or has no host have no partners. If ``use_markup`` is false, only the shared lines are removed.

    A commonly quoted passage can appear in every partner by chance. A shared line inside a container marked up as the
    article is therefore only removed if it also appears in the ``n_witnesses`` next nearest pages (the *witnesses*).

    Empty input gives empty output. Pages are parsed in full, one at a time. Only line hashes are sorted; the text itself
    is compressed and shuffled once. Aligning two pages with thousands of common lines in different orders takes
    O(n * m) time in their line counts.
    """
    if n_partners < 1 or n_witnesses < 0:
        raise ValueError(
            "a page needs at least one partner, and n_witnesses must not be negative"
        )
    n_neighbours = n_partners + (n_witnesses if use_markup else 0)
    url_parts = {
        "host": url_host("url"),
        "address": regexp_extract("url", "://[^/?#]*/?([^#]*)", 1),
    }
    html = coalesce(col("html"), lit("")).cast("binary")
    keyed_pages = pages.select(
        *[column.alias(name) for name, column in url_parts.items()], html.alias("html")
    )
    with releasing_shuffles(pages.sparkSession):
        partners = checkpoint_to_parquet(
            _partners(keyed_pages.filter("host IS NOT NULL"), n_neighbours)
        )

    @arrow_udf("binary")
    def parse_and_compress(htmls: pa.Array) -> pa.Array:
        compress = zstandard.ZstdCompressor(level=3).compress
        return pa.array(
            (compress(_serialize_outline(_parse_outline(page))) for page in htmls),
            pa.binary(),
        )

    @arrow_udf("text string, n_lines int, n_partners int, n_shared int")
    def remove_boilerplate(outlines: pa.Array, neighbour_hashes: pa.Array) -> pa.Array:
        decompress = zstandard.ZstdDecompressor().decompress
        parsed_pages = (
            _deserialize_outline(decompress(page.as_py())) for page in outlines
        )
        pairs = zip(
            parsed_pages, (neighbours.as_py() or [] for neighbours in neighbour_hashes)
        )
        results = (
            extract_page_text(
                page, neighbours[:n_partners], use_markup, neighbours[n_partners:]
            )
            for page, neighbours in pairs
        )
        return pa.array(results, _EXTRACTED)

    passthrough = struct(
        *[
            pages[index]
            for index, name in enumerate(pages.columns)
            if name.lower() != "html"
        ]
    )
    df = pages.select(
        passthrough.alias("page"),
        _hash_url(*url_parts.values()),
        parse_and_compress(html).alias("outline"),
    )
    result_col = unique_column_name(pages, "_found")
    df = lookup_join(df, partners, "url_key").select(
        "page.*", remove_boilerplate("outline", "partners").alias(result_col)
    )
    return with_struct_fields(df, df[result_col]).drop(result_col)


def _hash_url(host: ColumnLike, address: ColumnLike) -> Column:
    return unhex(md5(concat(host, lit("/"), address))).alias("url_key")


def _parse_outline(html: pa.Scalar) -> Outline:
    return outline(html.as_py().decode(errors="replace"))


def _serialize_outline(page: Outline) -> bytes:
    return pickle.dumps((*page[:-1], list(map(tuple, page.containers))))


def _deserialize_outline(serialized: bytes) -> Outline:
    *fields, containers = pickle.loads(serialized)
    return Outline(*fields, list(map(Container._make, containers)))


def line_hashes(page: Outline) -> bytes:
    """Return the concatenated hashes of a page's lines. 32-bit hashes suffice, since pages are compared pairwise."""
    return b"".join(map(xxhash.xxh32_digest, page.lines))


def _partners(pages: DataFrame, n_partners: int) -> DataFrame:
    """Find the nearest neighbours of each ``url_key`` and return their line hashes in ``partners``."""

    @arrow_udf("binary")
    def hash_lines(htmls: pa.Array) -> pa.Array:
        return pa.array(
            (line_hashes(_parse_outline(page)) for page in htmls), pa.binary()
        )

    versions = pages.select("host", "address", hash_lines("html").alias("hashes"))
    urls = first_per_key(
        versions, ["host", "address"], [length("hashes").desc(), "hashes"]
    )
    urls = number_rows(urls, ["host", "address"], "rank")

    # Replicate URLs near a block boundary into the adjacent block, where they only serve as candidate partners.
    block_size = max(_BLOCK_URLS, n_partners)
    blocks = expr(
        f"explode(sequence((rank - {int(n_partners)}) div {block_size}, (rank + {int(n_partners)}) div {block_size}))"
    )
    neighbour_window = (
        Window.partitionBy("block", "host")
        .orderBy("rank")
        .rowsBetween(-n_partners, n_partners)
    )
    urls = urls.withColumn("block", blocks)
    urls = urls.withColumn(
        "around",
        collect_list(struct("rank", "address", "hashes")).over(neighbour_window),
    )

    def build_sort_key(neighbour: Column) -> Column:
        segment_matches = zip_with(
            F.split("address", "[/?]"),
            F.split(neighbour["address"], "[/?]"),
            equal_null,
        )
        return struct(
            (-array_position(array_append(segment_matches, False), False)).alias(
                "apart"
            ),
            F.abs(neighbour["rank"] - col("rank")).alias("distance"),
            neighbour["rank"].alias("rank"),
            neighbour["hashes"].alias("hashes"),
        )

    candidates = F.filter("around", lambda neighbour: neighbour["rank"] != col("rank"))
    nearest_hashes = F.slice(
        sort_array(transform(candidates, build_sort_key)), 1, n_partners
    )["hashes"]
    return urls.filter(f"block = rank div {block_size}").select(
        _hash_url("host", "address"), nearest_hashes.alias("partners")
    )


def longest_common_subsequence(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the indices in ``left`` of a longest common subsequence, using Hirschberg's linear-space algorithm."""
    shared = set(left).intersection(right)
    indices = [index for index, line in enumerate(left) if line in shared]
    left, right = [left[index] for index in indices], [
        line for line in right if line in shared
    ]
    remaining = iter(right)
    if all(line in remaining for line in left):
        return indices
    mid = len(left) // 2
    lengths = (
        _lcs_prefix_lengths(left[:mid], right)
        + _lcs_prefix_lengths(left[mid:][::-1], right[::-1])[::-1]
    )
    split = int(lengths.argmax())
    head = longest_common_subsequence(left[:mid], right[:split])
    tail = longest_common_subsequence(left[mid:], right[split:])
    return [indices[index] for index in head] + [indices[mid + index] for index in tail]


def _lcs_prefix_lengths(left: Sequence[int], right: Sequence[int]) -> np.ndarray:
    """Return the LCS length between ``left`` and each prefix of ``right``."""
    right, lengths = np.array(right), np.zeros(len(right) + 1, np.int32)
    for line in left:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (right == line))
        )
    return lengths


def extract_page_text(
    page: Outline,
    partners: Sequence[bytes],
    use_markup: bool = True,
    witnesses: Sequence[bytes] = (),
) -> tuple[str, int, int, int]:
    """Return ``(text, n_lines, n_partners, n_shared)`` for a page, given its neighbours' :func:`line_hashes`."""
    page_hashes = np.frombuffer(line_hashes(page), np.int32).tolist()
    candidate_lines = {
        line
        for line in range(len(page_hashes))
        if not (use_markup and line in page.furniture)
    }

    def align_with(neighbours: Sequence[bytes]) -> list[set[int]]:
        matches = (
            set(
                longest_common_subsequence(
                    page_hashes, np.frombuffer(hashes, np.int32).tolist()
                )
            )
            for hashes in neighbours
        )
        return [common for common in matches if not common >= candidate_lines]

    alignments = align_with(partners)
    shared_lines = {
        line
        for line, n_votes in Counter(chain(*alignments)).items()
        if 2 * n_votes > len(alignments)
    }
    content_lines = sorted(candidate_lines - shared_lines)
    if use_markup and content_lines:
        quoted_lines = candidate_lines & shared_lines
        if (
            quoted_lines
            and len(all_alignments := alignments + align_with(witnesses)) >= _QUORUM
        ):
            quoted_lines -= set.intersection(*all_alignments)
        content_lines = _select_article_lines(page, content_lines, quoted_lines)
    return (
        "\n".join(page.lines[line] for line in content_lines),
        len(page_hashes),
        len(alignments),
        len(shared_lines),
    )


def _select_article_lines(
    page: Outline, content_lines: list[int], quoted_lines: set[int]
) -> list[int]:
    """Select the ``content_lines`` from the headline to the end of the body container, excluding menus.

    Articles can quote one another, so lines shared with only some neighbours (``quoted_lines``) are restored if the
    body container is marked up as an article.
    """
    content_lines = _drop_menu_lines(page, content_lines)
    headline = next(iter(sorted(set(page.headlines).intersection(content_lines))), None)
    body = _find_body_container(page, content_lines, headline)
    start = (
        body.first
        if headline is None or body.name.partition(".")[0] == "article"
        else min(body.first, headline)
    )
    if body.role == "article":
        content_lines = _drop_menu_lines(
            page,
            sorted(
                [*content_lines, *(line for line in quoted_lines if line >= body.first)]
            ),
        )
    return [line for line in content_lines if start <= line < body.end]


def _drop_menu_lines(page: Outline, lines: list[int]) -> list[int]:
    def is_link(line: int) -> bool:
        return (
            page.prose[line] < _MENU_PROSE * len(page.lines[line])
            and line not in headlines
        )

    headlines = set(page.headlines)
    runs = ((is_link_run, list(run)) for is_link_run, run in groupby(lines, is_link))
    return [
        line
        for is_link_run, run in runs
        if not is_link_run or len(run) < _MENU_LINES
        for line in run
    ]


def _find_body_container(
    page: Outline, content_lines: list[int], headline: int | None
) -> Container:
    """Return the highest-scoring container, extended to cover siblings of the same type, such as further sections.

    Prose has full weight in its immediate container, and the weight halves at each ancestor. Single-line elements
    are treated as paragraphs regardless of tag.
    """
    weights = [0] * len(page.lines)
    for line in content_lines:
        weights[line] = page.prose[line]
    prefix_sums = [0, *accumulate(weights)]
    lead_line = next(
        (
            line
            for line in content_lines
            if headline is not None and line > headline and weights[line]
        ),
        headline,
    )
    stack, best, best_score, siblings = [], page.containers[-1], 0.0, []
    for container in page.containers:
        total = discounted = prefix_sums[container.end] - prefix_sums[container.first]
        children = []
        while stack and stack[-1][0].first >= container.first:
            child, child_total, child_discounted = stack.pop()
            is_paragraph = child.end - child.first == 1
            discounted -= (
                0
                if is_paragraph
                else child_total - child_discounted / (1 if child_total == total else 2)
            )
            children.append(child)
        stack.append((container, total, discounted))
        siblings = children if best in children else siblings
        score = max(
            discounted if container.end - container.first > 1 else 0,
            total * _ROLE_WEIGHTS[container.role],
        )
        if lead_line is not None and container.first <= lead_line < container.end:
            score *= _HEADLINE_WEIGHT ** (2 if container.first == headline else 1)
        if score > best_score:
            best, best_score, siblings = container, score, []
    is_repeatable = best.name == "section" or (
        "." in best.name and best.role != "article"
    )
    sections = [
        best,
        *(
            sibling
            for sibling in siblings
            if is_repeatable and sibling.name == best.name
        ),
    ]
    return best._replace(
        first=min(section.first for section in sections),
        end=max(section.end for section in sections),
    )
