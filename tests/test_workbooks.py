import csv
import random
import shutil
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from tests.helpers import assert_matches_sql, assert_same_rows, rows
from tests.workbook_builder import build_sheet_row, build_workbook
from tractwise import cli
from tractwise.domain import PROFILE_HEADER, RATE_TYPES, TRACT_VALUE_COLUMNS
from tractwise.plans import deliveries
from tractwise.plans.preparation import merged_overview
from tractwise.queries import files as queries
from tractwise.queries import merging
from tractwise.queries.merging_sql import (
    FEATURE_TABLE,
    GROUP_SUMMARY,
    PREPARE_MERGED_TABLE,
)
from tractwise.sources import workbooks, xlsx

COLUMN_TYPES = {
    "state": "string",
    "people": "bigint",
    "flag": "int",
    "rate": "double",
    "seen": "boolean",
}


def decode(spark, contents: dict[str, bytes], **options):
    files = spark.createDataFrame(contents.items(), "file_name string, content binary")
    return workbooks.decode_workbooks(files, COLUMN_TYPES, **options)


def test_decodes_all_string_types_and_sparse_rows(spark):
    shared_strings = """<si><t>PEOPLE</t></si>
        <si><r><t xml:space="preserve"> Rich </t></r><r><t>text</t></r>
            <rPh><t>hint</t></rPh></si>"""
    sheet = """
        <row r="1"><c r="A1" t="inlineStr"><is><t>Unknown</t></is></c><c r="C1" t="s"><v>0</v></c>
            <c r="AB1" t="str"><f>A1</f><v>State</v></c></row>
        <row r="2"><c r="AB2" t="s"><v>1</v></c></row>
        <row r="3"><c r="C3" s="4"/></row>
        <row r="7"><c r="C7"><v>12</v></c><c r="AB7" t="e"><v>#DIV/0!</v></c></row>
        <row><c><v>1</v></c></row>"""
    df, _ = decode(spark, {"f": build_workbook(sheet, shared_strings)})
    assert rows(df, "row_no", "state", "people", "rate") == [
        (2, " Rich text", None, None),
        (7, None, 12, None),
        (8, None, None, None),
    ]


def test_cells_incompatible_with_column_type_become_null(spark):
    cases = [
        (
            ("NULL", str(2**53 + 1), " 1 ", "1e2", True),
            (None, 2**53 + 1, 1, 100.0, True),
        ),
        (("(X)", "1.2E1", 3.0, 7, False), ("(X)", 12, 3, 7.0, False)),
        ((7, "250,000+", 2**31, "1,5", "true"), ("7", None, None, None, None)),
        (("", 1.5, True, True, 1), (None, None, None, None, None)),
        (("a", 2**63, "1e-30", "1d", None), ("a", None, None, None, None)),
        (("b", "1e999999999", "-0.0", None, None), ("b", None, 0, None, None)),
    ]
    sheet = build_sheet_row(*COLUMN_TYPES) + "".join(
        build_sheet_row(*cells) for cells, _ in cases
    )
    df, _ = decode(spark, {"f": build_workbook(sheet)})
    assert [row[2:] for row in rows(df)] == [expected for _, expected in cases]


def test_corrupt_workbooks_are_skipped_without_failing_job(spark):
    # Synthetic files, deliberately corrupted.
    sheet = build_sheet_row("state") + build_sheet_row("Aland")
    content = build_workbook(sheet)
    corrupt = {
        "empty": b"",
        "cut off": content[:-30],
        "broken after a row": build_workbook(sheet + "<row><c>"),
        "unknown string": build_workbook(sheet + '<row><c t="s"><v>5</v></c></row>'),
    }
    df, unreadable = decode(
        spark, corrupt | {"whole": content, "no rows": build_workbook("")}
    )
    assert rows(df, "file_name", "state") == [("whole", "Aland")]
    assert {name for name, _ in rows(unreadable)} == set(corrupt)


def build_long_sheet(num_rows: int) -> str:
    """Build a header and (shared string, row number) rows. Every third row omits ``r``."""
    row_tags = [
        f'<row r="{row_no}">' if row_no % 3 else "<row>"
        for row_no in range(2, num_rows + 2)
    ]
    cells = '<c t="s"><v>0</v></c><c><v>{}</v></c></row>'
    body = (tag + cells.format(row_no) for row_no, tag in enumerate(row_tags, start=2))
    return build_sheet_row("state", "people") + "".join(body)


def test_large_workbooks_are_read_in_chunks_and_fail_atomically(spark):
    # Synthetic files, two of them deliberately corrupted.
    sheet = build_long_sheet(900)
    shared_strings = "<si><t>Aland</t></si>"
    readable = {
        "plain": build_workbook(sheet, shared_strings),
        "reordered": build_workbook(
            sheet.replace("<row r=", '<row spans="1:2" r='), shared_strings
        ),
        "commented": build_workbook(
            sheet.replace("</row>", '</row><!-- <row r="5"> -->'), shared_strings
        ),
    }
    corrupt = {
        "unknown strings": build_workbook(
            sheet.replace("<c><v>8", '<c t="s"><v>8'), shared_strings
        ),
        "broken at the end": build_workbook(sheet + "<row>", shared_strings),
    }
    assert all(
        len(list(xlsx.split_workbook(content, 1))) > 10 for content in readable.values()
    )
    df, unreadable = decode(spark, readable | corrupt, piece_bytes=1)
    expected = [
        (name, row_no, "Aland", row_no) for name in readable for row_no in range(2, 902)
    ]
    assert rows(df, "file_name", "row_no", "state", "people") == sorted(expected)
    assert [name for name, _ in rows(unreadable)] == sorted(corrupt)


@pytest.mark.parametrize(
    "second_row", ["", '<row r="2"/>', build_sheet_row("no number")]
)
def test_chunks_contain_each_row_once_regardless_of_second_row(monkeypatch, second_row):
    monkeypatch.setattr(xlsx, "_LONGEST_HEAD", 1000)
    body = "".join(
        f'<row r="{row_no}"><c><v>{row_no}</v></c></row>' for row_no in range(5, 3000)
    )
    content = build_workbook(build_sheet_row("people") + second_row + body)
    header, *expected = xlsx.iter_first_sheet_rows(content)
    chunks = [
        list(xlsx.iter_first_sheet_rows(chunk))
        for chunk in xlsx.split_workbook(content, 1)
    ]
    assert [row for chunk in chunks for row in chunk[1:]] == expected
    assert all(chunk[0] == header for chunk in chunks)
    assert len(chunks) > 10 or "no number" in second_row


def test_merges_schemas_across_workbooks(spark, tmp_path):
    (tmp_path / "a.xlsx").write_bytes(
        build_workbook(build_sheet_row("State") + build_sheet_row("Aland"))
    )
    (tmp_path / "b.xlsx").write_bytes(
        build_workbook(build_sheet_row("Pop2010", "state") + build_sheet_row(4, "B"))
    )
    df = workbooks.read_workbooks(spark, str(tmp_path))
    assert df.columns == ["state", "pop2010"] and rows(df) == [
        ("Aland", None),
        ("B", 4),
    ]


@pytest.mark.parametrize("piece_bytes", [1, workbooks.CHUNK_BYTES])
def test_single_byte_corruption_does_not_fail_job_or_change_values(spark, piece_bytes):
    # Synthetic files, deliberately corrupted.
    content = build_workbook(build_sheet_row("state") + build_sheet_row("Aland"))
    rng = random.Random(0)
    corrupt = {
        str(i): content[:i]
        + bytes([content[i] ^ rng.randint(1, 255)])
        + content[i + 1 :]
        for i in range(len(content))
    }
    df, unreadable = decode(spark, corrupt, piece_bytes=piece_bytes)
    assert set(rows(df, "state")) == {("Aland",)}
    assert df.count() + unreadable.count() == len(corrupt)


def test_tracts_round_trip_through_workbook_directory(spark, small_dir, tmp_path):
    tracts = pq.read_table(f"{small_dir}/food_access.parquet").to_pylist()
    (tmp_path / "access_workbooks").mkdir()
    for part in range(3):
        header = random.Random(part).sample(
            TRACT_VALUE_COLUMNS, len(TRACT_VALUE_COLUMNS)
        )
        body = (
            build_sheet_row(*(tract[name] for name in header))
            for tract in tracts[part::3]
        )
        content = build_workbook(
            build_sheet_row(*map(str.upper, header)) + "".join(body)
        )
        (tmp_path / "access_workbooks" / f"part {part}.xlsx").write_bytes(content)
    rollup = queries.workbook_rollup_export(spark, str(tmp_path))
    assert_matches_sql(rollup, GROUP_SUMMARY, small_dir)
    names = queries.workbook_scan(spark, str(tmp_path)).select("file_name").distinct()
    assert rows(names) == [(f"part {part}.xlsx",) for part in range(3)]


def test_prepares_merged_table_from_raw_files(spark, tmp_path):
    # Synthetic input files. State names look numeric, and each CSV has one duplicate key.
    tracts = [("State", "Pop2010", "Urban"), ("007", 5, 1), ("007", None, 0)]
    tracts += [("8", 1, None), (None, 9, 1)]
    profile = "\nGeography,Area,People\n1,007,10,(X),1\n1,007,10,2,1\n2,8,20,2,1\n3,NA,30,2,\n"
    rates = "\n007,30,1.5,7\n007,30,1.5,7\n8,NA,2.5,\n,40,1,1\n8,31%\n"
    contents = {
        "access_workbooks": build_workbook(
            "".join(build_sheet_row(*row) for row in tracts)
        ),
        "profile_files": (",".join(PROFILE_HEADER) + profile).encode(),
        "rate_files": (",".join(RATE_TYPES) + rates).encode(),
    }
    for name, content in contents.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "first").write_bytes(content)
        (tmp_path / name / "failed").write_bytes(b"Export timed out")
    for _ in range(2):
        merged = deliveries.prepare_from_files(
            spark, str(tmp_path), str(tmp_path / "out")
        )
    assert merged.columns[19:] == [
        "geo_id",
        "c01_001e",
        "obesity",
        "land_area",
        "obese",
    ]
    assert_same_rows(
        merged.select("name", "pop2010", "ohu2010", "urban", *merged.columns[19:]),
        [("007", 5, 0, 0.5, "1", 10, 30.0, 1.5, 1)] * 4
        + [("8", 1, 0, None, "2", 20, None, 2.5, 0)],
    )
    for name in ("tracts", "profile", "rates"):
        quarantine = spark.read.parquet(f"{tmp_path}/out/quarantine/{name}")
        assert ("failed",) in rows(quarantine, "file_name")


def test_pipeline_reads_xlsx_and_csv_sources(spark, small_dir, tmp_path):
    def read_records(name: str) -> list[tuple]:
        table = pq.read_table(f"{small_dir}/{name}.parquet").to_pydict()
        return [tuple(map(str.upper, table)), *zip(*table.values())]

    sheet = "".join(build_sheet_row(*record) for record in read_records("food_access"))
    (tmp_path / "food_access.xlsx").write_bytes(build_workbook(sheet))
    for name in ("education_profile", "obesity_rates"):
        with open(
            tmp_path / f"{name}.csv", "w", newline="", encoding="utf-8-sig"
        ) as file:
            csv.writer(file).writerows(read_records(name))
    assert_matches_sql(
        merging.feature_table(spark, str(tmp_path)), FEATURE_TABLE, small_dir
    )

    command = ["prepare", "--output", str(tmp_path / "out")]
    file_names = {
        "education_profile": "5Y.txt",
        "food_access": "Atlas [2]",
        "obesity_rates": "r",
    }
    for table, name in file_names.items():
        (file,) = tmp_path.glob(f"{table}.*")
        command += ["--table", table, str(shutil.copy(file, tmp_path / name))]
    cli.main(command)
    overview = merged_overview(spark.read.parquet(str(tmp_path / "out" / "merged")))
    assert_matches_sql(overview, PREPARE_MERGED_TABLE, small_dir)


def test_read_workbooks_raises_on_corrupt_workbook(spark, tmp_path):
    (tmp_path / "a.xlsx").write_bytes(build_workbook(build_sheet_row("state")))
    (tmp_path / "b.xlsx").write_bytes(b"Export timed out")
    with pytest.raises(ValueError, match="b.xlsx"):
        workbooks.read_workbooks(spark, str(tmp_path))


@pytest.mark.parametrize("chunk_bytes", [61, 1 << 15])
def test_numeric_cells_are_parsed_in_bulk_except_in_cdata_and_comments(
    monkeypatch, chunk_bytes
):
    cells = '<c r="B1"><v>1</v></c><c r="D1" s="2"><v>-2.5</v></c><c r="AA1" t="n"><v>3E2</v></c>'
    text_cell = f'<c t="inlineStr"><is><t><![CDATA[{cells}]]></t></is></c>'
    numeric_row = f"<row>{cells}<c><v>4</v></c></row>"
    numbers = {2: "1", 4: "-2.5", 27: "3E2", 28: "4"}
    with patch.object(xlsx, "_cells", wraps=xlsx._cells) as cells_spy:
        assert list(xlsx.iter_first_sheet_rows(build_workbook(numeric_row))) == [
            (1, numbers)
        ]
    assert len(cells_spy.call_args.args[0]) == 2
    monkeypatch.setattr(xlsx, "_CHUNK_BYTES", chunk_bytes)
    for offset in range(61):
        content = build_workbook(
            f"{' ' * offset}{numeric_row}<row>{text_cell}<!--{cells}--></row>{numeric_row}"
        )
        assert list(xlsx.iter_first_sheet_rows(content)) == [
            (1, numbers),
            (2, {1: cells}),
            (3, numbers),
        ]
