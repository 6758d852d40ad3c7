import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, parse_csv_records, rows
from tractwise.domain import PROFILE_HEADER, RATE_TYPES
from tractwise.functions.cells import MISSING_TOKENS
from tractwise.plans import deliveries
from tractwise.queries import files as queries
from tractwise.sources import csv_files
from tractwise.sources.tables import save_csv


def make_files_df(spark, contents: dict[str, str]):
    return spark.createDataFrame(contents.items(), "file_name string, content string")


@pytest.mark.parametrize("piece_bytes", [1, 1 << 20])
def test_split_records_matches_python_csv_parser(spark, piece_bytes):
    # Synthetic files, many of them deliberately malformed.
    rng = random.Random(0)
    fragments = [
        '"',
        '"',
        '""',
        ",",
        ",",
        "\n",
        "\r\n",
        "\\",
        " ",
        "x",
        "é",
        "\U0001f30d",
        "#",
    ]
    contents = {
        f"{number}.csv": rng.choice(["A,b\n", '\ufeff\n"a","B"\r\n'])
        + "".join(rng.choices(fragments, k=rng.randrange(30)))
        for number in range(3000)
    }
    expected = [
        (name, number, record, "too many fields" if len(record) > 2 else None)
        for name, content in contents.items()
        for number, record in enumerate(parse_csv_records(content)[1:], start=1)
    ]
    actual = csv_files.split_records(
        make_files_df(spark, contents), ["a", "b"], piece_bytes
    )
    assert_same_rows(actual, expected)


def test_records_are_numbered_across_chunks_and_invalid_files_reported_once(spark):
    body = "".join(f'"{number}\n,""",é\r\n\n' for number in range(1, 5001))
    files = make_files_df(
        spark, {"good": "a,b\n" + body, "other": "x\n" + body, "blank": "\n" * 99}
    )
    assert rows(csv_files.split_records(files, ["a", "b"], piece_bytes=9)) == [
        ("blank", None, None, "empty file"),
        *(("good", number, [f'{number}\n,"', "é"], None) for number in range(1, 5001)),
        ("other", None, None, "unexpected header"),
    ]


def test_read_csv_handles_multiline_fields(spark, tmp_path):
    (tmp_path / "a.csv").write_text('size,note\n5" wide,"two\nlines"\n')
    assert rows(csv_files.read_csv(spark, str(tmp_path))) == [('5" wide', "two\nlines")]


def test_very_long_fields_and_records_are_not_truncated(spark):
    text = 'a "quote",\r\n' * 200_000
    content = 'a\n"' + text.replace('"', '""') + '"\n' + '"",' * 50_000 + "\n" * 50_000
    records = rows(csv_files.split_records(make_files_df(spark, {"f": content}), ["a"]))
    assert [fields for _, _, fields, _ in records] == [[text], [""] * 50_001]


def test_every_rate_record_is_accepted_or_quarantined(spark, tmp_path):
    # Synthetic input files with deliberate errors.
    lines = [
        ",".join(RATE_TYPES).upper(),
        ' Aland , 3e1 ,1,+7,"NA", TRUE ,"two\r\nlines \\ and ""quotes"" "',
        "Percent,31.2%",
        "Fraction,1,1,7.0",
        "Overflow,1,1,9223372036854775808",
        "Agrees,1,1,1,1,yes",
        "Long,1,1,1,1,true,note,",
        ",12",
    ]
    files = make_files_df(
        spark, {"good": "\n".join(lines), "empty": "\n", "failed": "Status\n503\n"}
    )
    assert rows(deliveries.load_rate_files(files, str(tmp_path))) == [
        (
            "good",
            1,
            " Aland ",
            30.0,
            1.0,
            7,
            None,
            True,
            'two\r\nlines \\ and "quotes" ',
        ),
        ("good", 7, None, 12.0, None, None, None, None, None),
    ]
    quarantine = spark.read.parquet(f"{tmp_path}/quarantine/rates")
    assert rows(quarantine, "file_name", "record_no", "problem") == [
        ("empty", None, "empty file"),
        ("failed", None, "unexpected header"),
        ("good", 2, "obesity is not a double"),
        ("good", 3, "respondents is not a bigint"),
        ("good", 4, "respondents is not a bigint"),
        ("good", 5, "provisional is not a boolean"),
        ("good", 6, "too many fields"),
    ]


def infer_reference_type(cells: list[str]) -> str:
    non_missing = [cell for cell in cells if cell not in MISSING_TOKENS] or ["0.0"]
    for data_type, convert in (("bigint", int), ("double", float)):
        try:
            list(map(convert, non_missing))
        except ValueError:
            continue
        return data_type
    return "string"


@pytest.fixture(scope="module")
def profile_records(medium_dir) -> dict[tuple[str, int], list[str]]:
    records = {}
    for file in pq.read_table(f"{medium_dir}/profile_files.parquet").to_pylist():
        header, *body = parse_csv_records(file["content"]) or [[]]
        if tuple(map(str.lower, header)) == PROFILE_HEADER:
            for number, record in enumerate(body, start=1):
                if len(record) <= len(header) and record[0] != "Geography":
                    records[file["file_name"], number] = record + [""] * (
                        len(header) - len(record)
                    )
    return records


def test_profile_csv_scan_matches_reference(spark, medium_dir, profile_records):
    expected = []
    for column, cells in zip(PROFILE_HEADER, zip(*profile_records.values())):
        is_text = infer_reference_type(cells) == "string"
        for record_key, cell in zip(profile_records, cells):
            value = None if cell in MISSING_TOKENS else cell if is_text else float(cell)
            expected.append(
                (*record_key, column, *((None, value) if is_text else (value, None)))
            )
    assert_same_rows(queries.csv_scan(spark, medium_dir), expected)


def test_type_report_counts_every_cell(spark, medium_dir, profile_records):
    expected = []
    for column, cells in zip(PROFILE_HEADER, zip(*profile_records.values())):
        num_missing = sum(cell in MISSING_TOKENS for cell in cells)
        num_text = sum(infer_reference_type([cell]) == "string" for cell in cells)
        expected.append(
            (
                column,
                infer_reference_type(cells),
                num_missing,
                len(cells) - num_missing - num_text,
                num_text,
            )
        )
    report = queries.csv_type_inference(spark, medium_dir)
    assert_same_rows(report.drop("type_with_labels"), expected)


def test_including_label_records_widens_inferred_types(spark):
    content = ",".join(PROFILE_HEADER) + "\nGeography,Area,People,1.5\n1,Aland,7,8\n"
    report = deliveries.profile_type_report(make_files_df(spark, {"f": content}))
    actual = rows(report, "column_name", "data_type", "type_with_labels")
    types = {name: data_types for name, *data_types in actual}
    assert types["c01_001e"] == ["bigint", "string"]
    assert types["c01_001m"] == ["bigint", "double"]
    assert types["annotation"] == ["double", "double"]
    labels_only = make_files_df(spark, {"f": content.removesuffix("1,Aland,7,8\n")})
    assert set(rows(deliveries.profile_type_report(labels_only), "data_type")) == {
        ("string",)
    }


def test_read_csv_infers_directory_schema_after_skipping_label_rows(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'id,pay.median,note\nId,Pay,Note\n1,NA,"a, ""b"""\n'
    )
    (tmp_path / "b.csv").write_text("id,pay.median,note\n,2.5,(X)\n")
    assert set(dict(csv_files.read_csv(spark, str(tmp_path)).dtypes).values()) == {
        "string"
    }
    df = csv_files.read_csv(spark, str(tmp_path), skip=F.col("id") == "Id")
    assert df.dtypes == [("id", "bigint"), ("pay.median", "double"), ("note", "string")]
    assert rows(df) == [(None, 2.5, "(X)"), (1, None, 'a, "b"')]


def test_save_csv_round_trips_and_overwrites_existing_output(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        '"',
        ",",
        "\n",
        "\r",
        "\r\n",
        "\\",
        " ",
        "\t",
        "#",
        "é",
        "\ufeff",
        "x",
        "\x00",
    ]
    names = [None, "name", *MISSING_TOKENS, *fragments]
    names += ["".join(rng.choices(fragments, k=rng.randint(2, 6))) for _ in range(3000)]
    data = [
        (name, 2**62 + i, rng.choice([None, rng.random()]))
        for i, name in enumerate(names)
    ]
    df = spark.createDataFrame(data, "name string, total long, share double")
    save_csv(df.limit(5), str(tmp_path / "out"))
    assert rows(save_csv(df, str(tmp_path / "out"))) == rows(df)
    headers = {
        parse_csv_records(file.read_text())[0][0]
        for file in (tmp_path / "out").glob("*.csv")
    }
    assert headers == {"name"}
