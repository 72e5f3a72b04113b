"""Tests for reading JSON files of any size and records with undeclared fields. All files written are synthetic."""

import gzip
import json
import random
import tracemalloc
from collections import defaultdict
from datetime import date, datetime

import pyarrow as pa
import pytest
from pyarrow.fs import LocalFileSystem

from patentloom.plans import ingest
from patentloom.sources import json_records, json_scan
from patentloom.sources.json_scan import (
    FileSplit,
    extract_records,
    find_split_points,
    scan_range_nesting,
)
from tests.support import (
    list_files_recursive,
    collect_sorted,
    sample_dir,
    read_sample_table,
    find_saved_table,
    stopping_before_commit,
    table,
    write_tables,
    write_texts,
)

RECORD_ARRAY_PATHS = {
    "search_page": ["patents"],
    "action_page": ["response", "docs"],
    "exam_bundle": ["PatentData"],
}


def landed(kind: str, texts: dict[str, str | None]) -> list[dict]:
    metadata = {"file_kind": kind, "page_no": 1, "landed_at": datetime(2022, 7, 1)}
    rows = [
        (f"{kind}/{name}", name.split("/")[0], text) for name, text in texts.items()
    ]
    return [row | metadata for row in table("file_name request_key file_text", *rows)]


def random_value(rng: random.Random, depth: int):
    if depth == 0 or rng.random() < 0.3:
        return rng.choice(
            [
                None,
                True,
                1.5,
                -7,
                "".join(rng.choices('\\\\"",[]{}é ', k=rng.randint(0, 9))),
            ]
        )
    values = [random_value(rng, depth - 1) for _ in range(rng.randint(0, 4))]
    return (
        values
        if rng.random() < 0.5
        else {f'k"[{index}': value for index, value in enumerate(values)}
    )


def try_parse_json(text: str | bytes):
    try:
        return [json.loads(text)]
    except ValueError:
        return None


def test_arbitrary_splits_match_whole_file_records_and_validity(tmp_path, monkeypatch):
    rng = random.Random(0)
    path = str(tmp_path / "a.json")
    n_split_points = 0
    for _ in range(600):
        monkeypatch.setattr(json_scan, "CHUNK_BYTES", rng.choice([3, 17, 1000]))
        records = [random_value(rng, 2) for _ in range(rng.randint(0, 6))]
        text = json.dumps(
            {"a": random_value(rng, 2), "rows": records, "z": random_value(rng, 1)}
        )
        offset = rng.randrange(len(text))
        text = rng.choice(
            [
                text,
                text,
                text[:offset],
                text[:offset] + rng.choice(',]}["\\') + text[offset:],
            ]
        ).encode()
        (tmp_path / "a.json").write_bytes(text)

        range_bytes, fs = rng.randint(5, 60), LocalFileSystem()
        split_points = find_split_points(
            (
                scan_range_nesting(fs, path, offset, offset + range_bytes)
                for offset in range(0, len(text), range_bytes)
            ),
            2,
        )
        envelope, arrays, n_split_points = (
            b"",
            defaultdict(list),
            n_split_points + len(split_points),
        )
        for (start, array_no), (end, _) in zip(
            [(0, None), *split_points], [*split_points, (None, None)]
        ):
            chunks = json_scan._read_chunks(fs, path, start, end)
            *elements, envelope_row = extract_records(
                chunks, FileSplit(path, None, start, end, array_no), 2, 10_000
            )
            envelope += envelope_row[2]
            for array_id, _, element in elements:
                arrays[array_id].append(try_parse_json(element))
        for suffix in (b"", b"]}"):
            parsed_file, parsed_envelope = try_parse_json(
                text + suffix
            ), try_parse_json(envelope + suffix)
            assert bool(parsed_file) == (
                bool(parsed_envelope) and all(all(array) for array in arrays.values())
            ), text
            if parsed_file and "rows" in parsed_file[0]:
                assert [
                    value for (value,) in arrays[parsed_envelope[0]["rows"][0]]
                ] == parsed_file[0]["rows"]
    assert n_split_points > 500


def test_scanner_memory_is_bounded_regardless_of_file_size():
    record = json.dumps({"text": "x" * 1000}).encode() + b","
    chunks = (record * 256 if index else b'{"rows": [' for index in range(400))
    tracemalloc.start()
    n_rows = sum(1 for _ in extract_records(chunks, FileSplit("", None), 2, 10_000))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n_rows == 399 * 256 + 2 and peak_bytes < 5 << 20


def make_bundle(*numbers: int) -> str:
    records = [
        {"patentCaseMetadata": {"applicationNumberText": {"value": f'{n}\\"],'}}}
        for n in numbers
    ]
    return json.dumps({"notes": [1, 2], "PatentData": records})


@pytest.mark.parametrize("only_spark_can_open", [False, True])
def test_bundles_on_disk_are_repaired_and_quarantined_like_landed_files(
    spark, tmp_path, out_dir, monkeypatch, only_spark_can_open
):
    texts = {
        "r/large.json": make_bundle(*range(60)),
        "r/cut after a record.json": make_bundle(*range(30))[:-2],
        "r/cut inside one.json": make_bundle(*range(30))[:-9],
        "s/bad record.json": make_bundle(*range(30)).replace('"20', "20"),
        "s/none.json": '{"PatentData": []}',
        "s/no array.json": '{"PatentData": {"a": [1]}}',
    }
    folder = write_texts(tmp_path / "raw", texts)
    (tmp_path / "raw/s/packed.json.gz").write_bytes(
        gzip.compress(make_bundle(7).encode())
    )
    if only_spark_can_open:
        monkeypatch.setattr(
            json_scan, "open_folder", lambda _: pa.fs.FileSystem.from_uri("unknown://")
        )
    result_df = ingest.exam_bundle_ingest(
        spark, "unused", folder=folder, range_bytes=1000, out_dir=out_dir
    )
    numbers_by_file = {
        "r/large.json": range(60),
        "r/cut after a record.json": range(30),
        "s/packed.json.gz": [7],
    }
    assert collect_sorted(
        result_df,
        "file_name",
        "record_no",
        "request_key",
        "repaired",
        "application_number",
    ) == sorted(
        (f"exam_bundle/{name}", record_no, name[0], "cut" in name, f'{number}\\"],')
        for name, numbers in numbers_by_file.items()
        for record_no, number in enumerate(numbers, 1)
    )
    assert collect_sorted(
        find_saved_table(spark, out_dir, "bundled_records_quarantine").read(),
        "file_name",
        "problem",
    ) == [
        ("exam_bundle/r/cut inside one.json", "not valid JSON"),
        ("exam_bundle/s/bad record.json", "not valid JSON"),
        ("exam_bundle/s/no array.json", "no PatentData array"),
    ]


def test_array_file_is_split_across_tasks_and_oversized_record_is_rejected(
    spark, tmp_path
):
    write_texts(
        tmp_path,
        {
            "a.json": json.dumps([{"n": n} for n in range(500)]),
            "b.json": '["' + "x" * 500,
        },
    )
    scan_df = json_records._scan(
        spark.newSession(), str(tmp_path / "a.json"), 1, 1000, 100
    )
    assert (
        scan_df.selectExpr("spark_partition_id()", "name")
        .distinct()
        .filter("name = 'a.json'")
        .count()
        == 6
    )
    files_df, _ = json_records.read_json_files(
        spark, tmp_path, "rows", json_records.Layout(()), max_record_bytes=100
    )
    assert collect_sorted(files_df, "problem") == [
        (None,),
        ("a value of more than 100 bytes",),
    ]


def test_json_table_is_split_across_tasks_and_truncated_file_is_rejected(
    spark, tmp_path
):
    rows = [{"n": n, "day": "2020-02-29", "tags": ["]", str(n)]} for n in range(300)]
    texts = {
        "many.json": "\ufeff" + json.dumps(rows[1:], indent=1),
        "one.json": f"\n {json.dumps(rows[0])}",
    }
    schema = "n int, day date, tags array<string>"
    result_df = json_records.read_json_documents(
        spark, write_texts(tmp_path, texts), schema, range_bytes=5000
    )
    assert collect_sorted(result_df) == [
        (row["n"], date(2020, 2, 29), row["tags"]) for row in rows
    ]
    assert len(result_df.inputFiles()) >= 4
    with pytest.raises(ValueError, match="cut.json .* not valid JSON"):
        json_records.read_json_documents(
            spark, write_texts(tmp_path, {"cut.json": json.dumps(rows)[:-1]}), schema
        )


def test_bundles_with_same_name_are_deduplicated_by_content(spark, tmp_path, out_dir):
    def load_release(release: str, numbers: range, range_bytes: int) -> list[int]:
        folder = write_texts(tmp_path / release, {"2019.json": make_bundle(*numbers)})
        records_df = ingest.exam_bundle_ingest(
            spark, "unused", folder=folder, range_bytes=range_bytes, out_dir=out_dir
        )
        return sorted(
            int(number.partition("\\")[0])
            for (number,) in collect_sorted(records_df, "application_number")
        )

    assert load_release("january", range(20), 500) == list(range(20))
    with stopping_before_commit("bundled_records_files"):
        load_release("february", range(20, 40), 700)
    assert load_release("february", range(20, 40), 10_000) == list(range(40))
    assert load_release("a copy of january", range(20), 10_000) == list(range(40))


def test_landed_page_with_same_name_and_new_hits_is_appended(spark, tmp_path, out_dir):
    for batch_id, guid in enumerate("aba"):
        files = landed(
            "search_page", {"r/1": json.dumps({"patents": [{"guid": guid}]})}
        )
        data_dir = write_tables(tmp_path / str(batch_id), landed_files=files)
        hits_df = ingest.search_result_ingest(spark, data_dir, out_dir=out_dir)
    assert collect_sorted(hits_df, "guid") == [("a",), ("b",)]


def get_file_records(file: dict) -> list:
    kind = file["file_kind"]
    text = file["file_text"] or ""
    (value,) = (
        try_parse_json(text)
        or (kind == "exam_bundle" and try_parse_json(text + "]}"))
        or [None]
    )
    keys = RECORD_ARRAY_PATHS.get(kind, [None])
    if kind == "entity_page" and isinstance(value, dict) and not value.get("error"):
        keys = [
            key
            for key in value
            if key not in ("error", "count") and "total_" not in key
        ] or [None]
    for key in keys:
        value = value.get(key) if isinstance(value, dict) else None
    return value if isinstance(value, list) else []


def iter_leaves(value, value_path: str = "", field_path: str = ""):
    if isinstance(value, dict):
        for key, child in value.items():
            segment = "/" + key.replace("~", "~0").replace("/", "~1")
            yield from iter_leaves(child, value_path + segment, field_path + segment)
    elif isinstance(value, list):
        for index, child in enumerate(value):
            yield from iter_leaves(child, f"{value_path}/{index}", field_path)
    elif value is not None:
        yield value_path, field_path, value


def expected_ingest_rows(files: list[dict]) -> list[tuple]:
    """Compute the expected output of `json_all_fields_ingest` without Spark."""
    rows, values_by_field = [], defaultdict(list)
    for file in files:
        for record_no, record in enumerate(get_file_records(file), 1):
            for value_path, field_path, value in iter_leaves(record):
                rows.append(
                    (
                        file["file_name"],
                        record_no,
                        value_path,
                        file["file_kind"],
                        field_path,
                        value,
                    )
                )
                values_by_field[file["file_kind"], field_path].append(value)
    type_checks = {
        "boolean": lambda value: type(value) is bool,
        "bigint": lambda value: type(value) in (int, float)
        and value % 1 == 0
        and -(2**63) <= value < 2**63,
        "double": lambda value: type(value) in (int, float),
        "string": lambda value: type(value) is str,
        "mixed": lambda value: True,
    }
    field_types = {
        field: next(name for name in type_checks if all(map(type_checks[name], values)))
        for field, values in values_by_field.items()
    }

    def to_typed_columns(field_type: str, value) -> tuple:
        if not type_checks["double"](value):
            return (
                field_type,
                value if type(value) is str else json.dumps(value),
                None,
                None,
            )
        return (
            field_type,
            None,
            *((int(value), None) if field_type == "bigint" else (None, float(value))),
        )

    return sorted(
        (*row[:5], *to_typed_columns(field_types[row[3:5]], row[5])) for row in rows
    )


def test_all_fields_ingest_returns_every_sample_value(spark):
    expected = expected_ingest_rows(read_sample_table("landed_files").to_pylist())
    assert (
        collect_sorted(ingest.json_all_fields_ingest(spark, sample_dir("sf0.001")))
        == expected
    )


def test_edge_case_fields_are_preserved_and_selectable(cluster, tmp_path, out_dir):
    first = '{"id": 1, "ID": "x", "id": 9223372036854775807, "a/b~.": [[1e3, 2.0], [], [3]], "mix": true, "big": 1}'
    second = '{"id": null, "mix": [0.5, "1", {"in": {}}], "big": 9223372036854775808, "": "\\"\\u00e9\\n", "b": false}'
    nested = '{"d":' * 16 + '"null"' + "}" * 16
    pages = {
        "r/1": f'{{"patents": [{first}, null, {second}, 7]}}',
        "s/1": f'{{"patents": [{nested}]}}',
        "s/2": None,
    }
    entities = {
        "e/1": '{"count": 1, "total_hits": 1, "anything": [{"n": 1}]}',
        "e/2": '{"error": true, "x": [1]}',
    }
    files = landed("search_page", pages | {"s/3": '{"patents": [1]} junk'}) + landed(
        "entity_page", entities
    )
    ingest.json_all_fields_ingest(
        cluster,
        write_tables(tmp_path / "early", landed_files=files[:1]),
        out_dir=out_dir,
    )
    data_dir = write_tables(tmp_path / "data", landed_files=files)
    assert collect_sorted(
        ingest.json_all_fields_ingest(cluster, data_dir, out_dir=out_dir)
    ) == expected_ingest_rows(files)
    problems = collect_sorted(
        find_saved_table(cluster, out_dir, "json_records_quarantine").read(), "problem"
    )
    assert problems == [("error response",), ("no content",), ("not valid JSON",)]

    files_before = list_files_recursive(out_dir)
    fields = {"id": "/id", "grid": "/a~1b~0.", "mix": "/mix"}
    selected_df = ingest.json_field_table(
        cluster, "unused", fields=fields, request_key="r", out_dir=out_dir
    )
    assert collect_sorted(selected_df, "record_no", *fields) == [
        (1, 2**63 - 1, [1000, 2, 3], ["true"]),
        (2, None, [], []),
        (3, None, [], ["0.5", "1"]),
        (4, None, [], []),
    ]
    assert (
        len(ingest.json_field_table(cluster, "unused", out_dir=out_dir).first())
        == 3 + 9
    )
    assert list_files_recursive(out_dir) == files_before
    with pytest.raises(ValueError, match="no search_page record"):
        ingest.json_field_table(cluster, "unused", fields="/absent", out_dir=out_dir)


def test_folder_with_custom_layout_is_ingested_as_table(spark, tmp_path, out_dir):
    folder = write_texts(
        tmp_path / "raw",
        {"a.json": '{"data": {"hits": [{"n": 1, "n": 2}, {"tags": ["x"]}]}}'},
    )
    options = dict(file_kind="hits", out_dir=out_dir)
    ingest.json_all_fields_ingest(
        spark, "unused", folder=folder, records_at=["data", "hits"], **options
    )
    assert collect_sorted(
        ingest.json_field_table(spark, "unused", **options), "n", "tags"
    ) == [(None, ["x"]), (2, [])]


def test_landed_file_can_contain_single_record_or_array(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        landed_files=landed(
            "document", {"a": ' {"n": 1}', "b": '[{"n": 2}]', "c": "3"}
        ),
    )
    values_df = ingest.json_all_fields_ingest(
        spark, data_dir, file_kind="document", records_at=[]
    )
    assert collect_sorted(values_df, "file_name", "bigint_value") == [
        ("document/a", 1),
        ("document/b", 2),
    ]
