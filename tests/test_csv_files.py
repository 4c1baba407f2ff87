"""Tests for reading and cleaning CSV files with varying headers, checked against a reference parser."""

import random

import pytest

from pawledger.feeds import FEEDS, INTAKES, OUTCOMES, RECORD_COLUMNS
from pawledger.functions.text import MISSING_MARKERS
from pawledger.jobs.cleaning import FILE_REPORT, STAYS, clean_files
from pawledger.queries import ingestion
from pawledger.queries.definitions import with_dependency_ctes
from pawledger.sources.csv_files import get_accepted_records, validate_files
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    read_records,
    rows,
    table,
    write_tables,
)


def parse_slowly(text):
    """Parse CSV text character by character and return (rejection reason or None, records with the header first)."""
    text = text.removeprefix("\ufeff")
    records = []
    fields = [""]
    state = "line start"
    pos = 0
    while pos < len(text):
        token = (
            text[pos : pos + 2]
            if text[pos : pos + 2] == ('""' if state == "quoted" else "\r\n")
            else text[pos]
        )
        pos += len(token)
        if state == "quoted":
            state, fields[-1] = (
                ("plain", fields[-1])
                if token == '"'
                else (state, fields[-1] + token[0])
            )
        elif token in ("\n", "\r\n"):
            records += [fields] * (state != "line start")
            fields, state = [""], "line start"
        elif token == ",":
            fields, state = [*fields, ""], "field start"
        elif token == '"' and state != "plain":
            state = "quoted"
        else:
            state, fields[-1] = "plain", fields[-1] + token
    records += [fields] * (state != "line start")
    if state == "quoted":
        return "unclosed_quote", []
    if not records:
        return "no_header", []
    return (
        ("too_many_fields", [])
        if max(map(len, records)) > len(records[0])
        else (None, records)
    )


def read_accepted_records(folder):
    """Yield a (file header, record dict) pair for each accepted record."""
    for file in sorted(
        read_records(folder, "raw_files"), key=lambda file: file["file_id"]
    ):
        header, *records = parse_slowly(file["csv_text"])[1] or [[]]
        for record_no, fields in enumerate(records, start=1):
            reversed_pairs = reversed(list(zip(header, fields)))
            record = {
                name: None if field in MISSING_MARKERS else field
                for name, field in reversed_pairs
            }
            yield header, record | {
                "file_id": file["file_id"],
                "feed": file["feed"],
                "record_no": record_no,
            }


def test_parsing_matches_reference_parser_on_random_input(spark):
    # Synthetic files, most of them malformed.
    rng = random.Random(8)
    tokens = [
        "a",
        "a",
        "b",
        ",",
        ",",
        '"',
        '""',
        "\n",
        "\r\n",
        "\r",
        "\\",
        " ",
        "\ufeff",
        "$1",
        "%s",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(14))) for _ in range(5000)]
    texts.append("a,b\n" + '"' + 'x""\n' * 50_000 + '",y\n' + "1,2\n" * 20_000)
    files_df = validate_files(
        table(
            spark,
            "raw_files",
            [{"file_id": n, "csv_text": text} for n, text in enumerate(texts)],
        )
    )

    parsed = dict(enumerate(map(parse_slowly, texts)))
    assert dict(rows(files_df, "file_id", "reason")) == {
        n: reason for n, (reason, _) in parsed.items()
    }
    expected = [
        (n, k, lines[0], lines[k])
        for n, (_, lines) in parsed.items()
        for k in range(1, len(lines))
    ]
    assert_same_rows(
        rows(get_accepted_records(files_df), "file_id", "record_no", "names", "values"),
        expected,
    )


@pytest.fixture(params=["data_dir", "odd_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_maps_fields_to_columns_by_header_name(spark, folder):
    columns = ["file_id", "feed", "record_no", *RECORD_COLUMNS]
    result_df = ingestion.read_raw_csv(spark, folder)
    assert result_df.columns == columns
    assert_same_rows(
        result_df.collect(),
        [map(record.get, columns) for _, record in read_accepted_records(folder)],
    )


def test_clean_raw_files_builds_stays_from_union_of_records(spark, folder, tmp_path):
    records_by_table = {
        feed.raw_table: [
            record | {"source_seq": source_seq}
            for source_seq, (header, record) in enumerate(read_accepted_records(folder))
            if record["feed"] == feed.name and set(feed.required) <= set(header)
        ]
        for feed in FEEDS
    }
    stays_sql = with_dependency_ctes(
        f"-- uses: merge_stays\nSELECT {', '.join(ingestion.STAY_OVERVIEW_COLUMNS)} FROM merge_stays"
    )
    assert_matches_sql(
        ingestion.clean_raw_files(spark, folder),
        write_tables(tmp_path, **records_by_table),
        stays_sql,
    )


def test_clean_files_reports_rejects_keeps_unknown_columns_and_overwrites(spark, store):
    intake_header = ",".join(["kennel", *INTAKES.required])
    files = [
        ("intakes", f'{intake_header}\n" K,""1""\r\n",a,pip,2020-01-01\nK2,b,,junk\n'),
        ("outcomes", f"{','.join(OUTCOMES.required)}\r\na,2020-01-03,Adoption\r\n"),
        ("outcomes", "animal_id,datetime,outcome_type\na,2020-02-01,Died\n"),
        ("licences", "a\n1\n"),
    ]
    files_df = table(
        spark,
        "raw_files",
        [{"file_id": n, "feed": f, "csv_text": t} for n, (f, t) in enumerate(files)],
    )
    expected_counts = {
        "intakes_raw": 2,
        "intakes_clean": 1,
        "outcomes_raw": 1,
        "outcomes_clean": 1,
        STAYS: 1,
    }
    assert clean_files(store, files_df) == expected_counts
    assert rows(store.read(STAYS), "kennel", "name", "length_of_stay_days") == [
        (' K,"1"\r\n', "Pip", 2)
    ]
    expected_reasons = [
        None,
        None,
        "missing_columns: sex_upon_outcome, breed",
        "unknown_feed",
    ]
    assert rows(store.read(FILE_REPORT), "file_id", "reason") == list(
        enumerate(expected_reasons)
    )

    assert clean_files(store, files_df.filter("file_id > 1")) == dict.fromkeys(
        expected_counts, 0
    )
    assert all(
        store.read(name).isEmpty()
        for name in (INTAKES.clean_table, OUTCOMES.clean_table, STAYS)
    )


def test_repartitions_lines_of_oversized_file(spark, tmp_path):
    sizes = [300_000, 2]
    files = [
        {"file_id": n, "feed": "intakes", "csv_text": "name\n" + "Pip\n" * size}
        for n, size in enumerate(sizes)
    ]
    records_df = ingestion.read_raw_csv(spark, write_tables(tmp_path, raw_files=files))
    assert "Exchange hashpartitioning(file_id" in get_physical_plan(records_df)
    assert rows(records_df.groupBy("file_id", "name").count()) == [
        (n, "Pip", size) for n, size in enumerate(sizes)
    ]
