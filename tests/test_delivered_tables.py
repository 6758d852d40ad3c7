"""Compare the raw file loaders with single-process reference implementations."""

import io
import re
import zipfile
from collections import Counter
from xml.dom import minidom

import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests import plain_study
from tests.helpers import assert_same_rows, parse_csv_records, rows
from tests.workbook_builder import build_sheet_row, build_workbook
from tractwise.domain import (
    COUNT_COLUMNS,
    FLAG_COLUMNS,
    MEASURE_COLUMNS,
    PROFILE_HEADER,
    RATE_TYPES,
    WORKBOOK_TYPES,
)
from tractwise.functions.cells import MISSING_TOKENS
from tractwise.plans import audit, comparison
from tractwise.queries import files as queries
from tractwise.sources.locations import TableLocations
from tractwise.sources.tables import read_table
from tractwise.sources.workbooks import decode_workbooks


def read_raw_files(data_dir: str, table: str) -> list[tuple]:
    files = pq.read_table(f"{data_dir}/{table}.parquet").to_pydict()
    return list(zip(files["file_name"], files["content"]))


def texts(node: minidom.Element, tag: str) -> str:
    elements = node.getElementsByTagName(tag)
    return "".join(text.data for element in elements for text in element.childNodes)


def read_first_sheet(content: bytes) -> dict[int, dict[str, str | bool | None]]:
    """Return the first sheet's cell values, keyed by row number and column letters."""
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part: str, tag: str) -> list[minidom.Element]:
        xml = archive.read(part) if part in archive.namelist() else "<absent/>"
        return minidom.parseString(xml).getElementsByTagName(tag)

    sheet_rel_id = find_elements("xl/workbook.xml", "sheet")[0].getAttribute("r:id")
    rels = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    (target,) = (
        rel.getAttribute("Target")
        for rel in rels
        if rel.getAttribute("Id") == sheet_rel_id
    )
    shared_strings = [
        texts(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    parsers = {
        "s": lambda cell: shared_strings[int(texts(cell, "v"))],
        "inlineStr": lambda cell: texts(cell, "t"),
        "b": lambda cell: texts(cell, "v") == "1",
        "e": lambda cell: None,
    }
    sheet = {}
    for cell in find_elements("xl/" + target.removeprefix("/xl/"), "c"):
        if cell.hasChildNodes():
            column, row_number = re.fullmatch(
                r"(\D+)(\d+)", cell.getAttribute("r")
            ).groups()
            parse = parsers.get(cell.getAttribute("t"), lambda cell: texts(cell, "v"))
            sheet.setdefault(int(row_number), {})[column] = parse(cell)
    return sheet


def parse_sheet_value(cell: str | bool | None, data_type: str):
    if data_type == "boolean" or not isinstance(cell, str) or cell in MISSING_TOKENS:
        return cell if data_type == "boolean" and isinstance(cell, bool) else None
    try:
        value = cell if data_type == "string" else float(cell)
    except ValueError:
        return None
    if data_type.endswith("int"):
        return int(value) if value.is_integer() else None
    return value


@pytest.fixture(scope="module")
def tracts(medium_dir) -> list[tuple]:
    records = []
    for file_name, content in read_raw_files(medium_dir, "access_workbooks"):
        if zipfile.is_zipfile(io.BytesIO(content)):
            sheet = read_first_sheet(content)
            column_by_name = {
                header.lower(): column for column, header in sheet.pop(1).items()
            }
            for row_number, cells in sheet.items():
                values = (
                    parse_sheet_value(cells.get(column_by_name.get(name)), data_type)
                    for name, data_type in WORKBOOK_TYPES.items()
                )
                records.append((file_name, row_number, *values))
    return records


def read_csv_cells(data_dir: str, table: str, expected_header: tuple[str, ...]):
    """Yield ((file name, record number), cells) for CSV files with the expected header.

    Missing values become None. Records with more fields than the header are skipped.
    """
    for file_name, content in read_raw_files(data_dir, table):
        header, *body = parse_csv_records(content) or [[]]
        for record_no, record in enumerate(body, start=1):
            if tuple(map(str.lower, header)) == expected_header and len(record) <= len(
                header
            ):
                padded = record + [""] * (len(header) - len(record))
                yield (file_name, record_no), [
                    None if c in MISSING_TOKENS else c for c in padded
                ]


@pytest.fixture(scope="module")
def rates(medium_dir) -> list[tuple]:
    def parse_bool(text: str) -> bool:
        return bool(["false", "true"].index(text.strip().lower()))

    parsers = {"string": str, "double": float, "bigint": int, "boolean": parse_bool}
    records = []
    for record_id, cells in read_csv_cells(medium_dir, "rate_files", tuple(RATE_TYPES)):
        try:
            typed_cells = zip(cells, RATE_TYPES.values())
            records.append(
                (
                    *record_id,
                    *(cell and parsers[dtype](cell) for cell, dtype in typed_cells),
                )
            )
        except ValueError:
            continue
    return records


def test_workbook_scan_matches_reference(spark, medium_dir, tracts):
    assert_same_rows(queries.workbook_scan(spark, medium_dir), tracts)


def test_chunked_workbook_decoding_matches_reference(spark, medium_dir, tracts):
    files_df = read_table(spark, medium_dir, "access_workbooks")
    assert_same_rows(
        decode_workbooks(files_df, WORKBOOK_TYPES, piece_bytes=1)[0], tracts
    )


def test_rate_csv_load_matches_reference(spark, medium_dir, rates):
    assert_same_rows(queries.rate_csv_load(spark, medium_dir), rates)


def test_prepare_from_files_matches_pandas_merge(spark, medium_dir, tracts, rates):
    tracts_pdf = pd.DataFrame([row[2:] for row in tracts], columns=list(WORKBOOK_TYPES))
    aggregates = dict.fromkeys(COUNT_COLUMNS, "sum") | dict.fromkeys(
        FLAG_COLUMNS, "mean"
    )
    rollup_pdf = (
        tracts_pdf.groupby(tracts_pdf.state.rename("name"))
        .agg(aggregates)
        .reset_index()
    )

    records = [
        cells
        for _, cells in read_csv_cells(medium_dir, "profile_files", PROFILE_HEADER)
    ]
    profile_pdf = pd.DataFrame(records, columns=PROFILE_HEADER).query(
        "geo_id != 'Geography'"
    )
    rates_pdf = pd.DataFrame([row[2:] for row in rates], columns=list(RATE_TYPES))
    complete_columns = [
        name
        for pdf in (profile_pdf, rates_pdf)
        for name in pdf.columns[2:]
        if pdf[name].notna().all() and not pdf[name].eq("(X)").any()
    ]

    merged_pdf = rollup_pdf.merge(profile_pdf, on="name").merge(rates_pdf, on="name")
    overview_pdf = merged_pdf[["name", *MEASURE_COLUMNS, "geo_id", "obesity"]].assign(
        obese=(merged_pdf.obesity >= 30).astype(int),
        other_columns=",".join(complete_columns),
    )
    expected = (
        overview_pdf.astype(object)
        .where(overview_pdf.notna(), None)
        .itertuples(index=False, name=None)
    )
    assert_same_rows(queries.prepare_from_files(spark, medium_dir), list(expected))


def test_delivery_audit_matches_reference(spark, medium_dir, tracts, rates):
    profiles = list(read_csv_cells(medium_dir, "profile_files", PROFILE_HEADER))
    label_row_counts = Counter(
        name for (name, _), cells in profiles if cells[0] == "Geography"
    )
    loaded_counts_by_source = {
        "access_workbooks": Counter(row[0] for row in tracts),
        "profile_files": Counter(name for (name, _), _ in profiles) - label_row_counts,
        "rate_files": Counter(row[0] for row in rates),
    }
    expected = []
    for source, loaded_counts in loaded_counts_by_source.items():
        first_file_by_content = {}
        for name, content in sorted(read_raw_files(medium_dir, source)):
            if isinstance(content, bytes):
                status = (
                    "loaded"
                    if zipfile.is_zipfile(io.BytesIO(content))
                    else "unreadable"
                )
                n_records = loaded_counts[name]
            else:
                header, *body = parse_csv_records(content) or [[]]
                is_valid_header = tuple(map(str.lower, header)) in (
                    PROFILE_HEADER,
                    tuple(RATE_TYPES),
                )
                status, n_records = (
                    ("loaded", len(body)) if is_valid_header else ("wrong_header", 0)
                )
                content = content.encode()
            first_file = (
                first_file_by_content.setdefault(content, name) if content else name
            )
            n_label = label_row_counts[name] * (source == "profile_files")
            counts = (
                n_records,
                loaded_counts[name],
                n_label,
                n_records - loaded_counts[name] - n_label,
            )
            metadata = source, name, len(content), status if content else "empty"
            expected.append(
                (*metadata, *counts, None if first_file == name else first_file)
            )
    assert_same_rows(queries.audit_deliveries(spark, medium_dir), expected)


def test_audit_includes_empty_hidden_and_nested_files(spark, tmp_path):
    # Synthetic input files, some deliberately malformed.
    workbook = build_workbook(
        build_sheet_row("State", "Extra") + build_sheet_row("Aland")
    )
    header = ",".join(RATE_TYPES)
    files = {
        "books/_a.xlsx": workbook,
        "books/may/b.xlsx": workbook,
        "books/c.xlsx": b"",
        "books/d": b"?",
    }
    files |= {
        "survey/empty.csv": b"",
        "_rates.csv": f"{header}\nAland,30\nB,31%\n".encode(),
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)
    table_paths = {
        "access_workbooks": "books",
        "profile_files": "survey",
        "rate_files": "_rates.csv",
    }
    source = TableLocations(
        {table: str(tmp_path / name) for table, name in table_paths.items()}
    )
    audit_df = audit.audit_deliveries(spark, source, str(tmp_path / "out"))
    assert rows(audit_df.drop("source", "n_bytes")) == [
        ("_a.xlsx", "loaded", 1, 1, 0, 0, None),
        ("_rates.csv", "loaded", 2, 1, 0, 1, None),
        ("c.xlsx", "empty", 0, 0, 0, 0, None),
        ("d", "unreadable", 0, 0, 0, 0, None),
        ("empty.csv", "empty", 0, 0, 0, 0, None),
        ("may/b.xlsx", "loaded", 1, 1, 0, 0, "_a.xlsx"),
    ]
    column_counts = rows(
        spark.read.parquet(str(tmp_path / "out" / "column_names")).drop("source")
    )
    assert dict(column_counts) == {"state": 2, "extra": 2} | dict.fromkeys(
        RATE_TYPES, 1
    )


def test_study_from_files_orders_duplicate_names_by_source_record(
    spark, medium_dir, tmp_path
):
    report_df = comparison.study_from_files(spark, medium_dir, str(tmp_path))
    merged_pdf, rollup_pdf, profile_pdf, rates_pdf = (
        pd.read_parquet(tmp_path / name)
        for name in ("merged", "rollup", "profile", "rates")
    )
    features_pdf = (
        merged_pdf.select_dtypes("number")
        .drop(columns=["obesity", "obese"])
        .dropna(axis=1)
    )
    joined_pdf = (
        rollup_pdf.rename(columns={"state": "name"})
        .merge(profile_pdf)
        .merge(rates_pdf, on="name")
    )
    joined_pdf = joined_pdf.sort_values(
        ["name", "file_name_x", "record_no_x", "file_name_y", "record_no_y"]
    )
    assert joined_pdf.name.duplicated().any() and len(joined_pdf) == len(merged_pdf)
    study = plain_study.Study(
        joined_pdf.name, joined_pdf[features_pdf.columns], joined_pdf.obesity >= 30
    )

    models = {row.model: row for row in report_df.collect()}
    for model, knn_params in (
        ("knn_baseline", (5, "uniform")),
        ("knn_tuned", study.winner("f1")),
    ):
        expected = study.holdout_metrics(*knn_params)
        assert [
            models[model][name] for name in plain_study.REPORTED_METRICS
        ] == pytest.approx(expected)
    assert {row.n_features for row in models.values()} == {
        features_pdf.shape[1]
    } and len(models) == 5
