import csv
import io
import random

import pytest

from gaugeworks.sources.conform import PARSERS, get_extra_columns, find_malformed_fields
from gaugeworks.sources.landing import LandingFolder
from gaugeworks.storage.warehouse import bronze_table
from tests.builders import HEADER, SourceFixture, day, line
from tests.compare import assert_rows, get_physical_plan


def test_manifest_requires_lowercase_csv_extension_and_valid_date_folder(site):
    valid_keys = ["telemetry/2025-03-01/a.csv", "telemetry/2025-03-01/x/y/a.csv"]
    ignored_paths = ["2025-03-01/a.CSV", "2025-03-01/a.csv.tmp"]
    ignored_paths += [
        "2025-03-01-old/a.csv",
        "2025-02-30/a.csv",
        "hold/2025-03-01/a.csv",
    ]
    for key in [
        *valid_keys,
        *(f"telemetry/{path}" for path in ignored_paths),
        "old/telemetry/2025-03-01/a.csv",
    ]:
        site.put(key, "é")
    assert_rows(site.landing.manifest(), [(key, day(1), 3, 2) for key in valid_keys])


def test_files_with_hidden_or_special_names_load_through_to_gold(
    site, pipeline, warehouse
):
    filenames = [
        "a.csv",
        "_retry.csv",
        "_late/b.csv",
        ".gw/c.csv",
        "dump_04:00.csv",
        "_x=1/[é] *.csv",
        ".csv",
    ]
    for i, filename in enumerate(filenames):
        site.deliver(1, line(at=i), name=filename)
    site.deliver(2, line(at=99), name="_only.csv")
    keys = [(f"telemetry/{day(1)}/{filename}",) for filename in filenames] + [
        (f"telemetry/{day(2)}/_only.csv",)
    ]
    assert_rows(site.landing.manifest().select("object_key"), keys)
    assert not pipeline.backfill(day(1), day(2), *site.sources).refused
    assert_rows(warehouse.bronze.read().select("source_file"), keys)
    assert_rows(
        warehouse.gold.read().select("report_date", "reading_count"),
        [(day(1), len(filenames)), (day(2), 1)],
    )


def test_variable_substitution_is_not_applied_to_headers(site, pipeline, warehouse):
    column_name = "x${system:java.version}"
    site.deliver(1, f"{line()},kept", header=f"{HEADER},{column_name}")
    pipeline.load_bronze([day(1)], site.landing)
    assert warehouse.bronze.read().first()[column_name] == "kept"


def test_load_bronze_supports_custom_table_and_date_column(site, pipeline, warehouse):
    target = bronze_table("meters", "load_day")
    for value in (1, 2):
        site.deliver(
            1,
            f"{line(value=value)},forged",
            f"{line(at=1, value=value)},",
            header=f"{HEADER},load_day",
        )
        pipeline.load_bronze([day(1)], site.landing, target)
    assert_rows(
        warehouse.table(target).read().select("load_day", "metric_value"),
        [(day(1), 2)] * 2,
    )
    assert warehouse.bronze.read().isEmpty()


def test_manifest_error_for_missing_date_includes_folder(site):
    site.deliver(1, line(), name="a.CSV")
    for missing_date in (day(1), day(2)):
        with pytest.raises(FileNotFoundError, match=f"telemetry/{missing_date}/"):
            site.landing.manifest(missing_date)


def test_missing_dates_with_default_and_explicit_ranges(site):
    site.deliver(2)
    site.deliver(3, name="a.CSV")
    site.deliver(4, line())
    assert_rows(site.landing.missing_dates(), [(day(3), 1)])
    assert_rows(
        site.landing.missing_dates(day(1), day(5)),
        [(day(1), 0), (day(3), 1), (day(5), 0)],
    )
    with pytest.raises(ValueError, match="before it starts"):
        site.landing.missing_dates(day(5), day(1))


def test_object_keys_preserve_uri_special_characters(spark, tmp_path):
    site = SourceFixture(spark, tmp_path / "a root+%20")
    site.deliver(1, line(), name="x=1/b c+d%41.csv")
    key = "telemetry/2025-03-01/x=1/b c+d%41.csv"
    assert site.landing.manifest().first().object_key == key
    assert_rows(site.landing.records().as_text(["device_id"]), [(key, "A")])


def test_each_file_is_parsed_with_its_own_header(site):
    site.deliver(1, "1,2", "3", "4,5,6", "", " ", '"",', "a,b", header="a,b")
    site.deliver(1, '"x,""y""",c:\\,7', name="b.csv", header='"c",b,a')
    expected = [
        ("1", "2"),
        ("3", None),
        ("4", "5"),
        (" ", None),
        (None, None),
        ("a", "b"),
    ]
    records_df = site.landing.records().as_text()
    assert records_df.columns == ["object_key", "a", "b", "c"]
    assert_rows(
        records_df.drop("object_key"),
        [*((*row, None) for row in expected), ("7", "c:\\", 'x,"y"')],
    )


def test_reads_files_with_bom_and_crlf(site):
    byte_order_mark = chr(0xFEFF)
    site.put(
        "telemetry/2025-03-01/a.csv",
        f"{byte_order_mark}a,b",
        "",
        '1,"2"',
        ending="\r\n",
    )
    assert_rows(
        site.landing.records().as_text(["a", "b"]).drop("object_key"), [("1", "2")]
    )


def test_multiline_mode_preserves_newlines_in_quoted_fields(spark, site):
    site.deliver(1, '1,"two\n\n""lines"""', '5" pipe,x', "", "3,4", header="a,b")
    records_df = (
        LandingFolder(spark, str(site.root), multiline=True).records().bind(["a", "b"])
    )
    assert_rows(
        records_df.select("record_no", "text.*"),
        [(1, "1", 'two\n\n"lines"'), (2, '5" pipe', "x"), (3, "3", "4")],
    )


def test_multiline_records_are_reassembled_across_splits(spark, site, setting):
    setting("spark.sql.files.maxPartitionBytes", 200)
    rng, buffer = random.Random(1), io.StringIO()
    rows = [
        (str(i), "".join(rng.choices(["x", ",", '"', "\n", "\r\n"], k=6)))
        for i in range(150)
    ]
    rows[70] = ("70", "longer than several splits\n" * 30)
    csv.writer(buffer).writerows([("a", "b"), *rows])
    site.put(f"telemetry/{day(1)}/a.csv", buffer.getvalue(), ending="")
    records = LandingFolder(spark, str(site.root), multiline=True).records()
    assert records.splits.count() > 10
    assert_rows(
        records.bind(["a", "b"]).orderBy("row_id").select("text.*"), rows, ordered=True
    )


@pytest.mark.parametrize("split_bytes", [64, 1000])
def test_record_positions_are_preserved_across_splits(site, setting, split_bytes):
    setting("spark.sql.files.maxPartitionBytes", split_bytes)
    setting("spark.sql.files.openCostInBytes", 1)
    expected, row_id = [], 0
    for filename in ("B.csv", "a.csv"):
        lines = [
            "" if 100 < line_no < 250 or line_no % 7 == 0 else str(line_no)
            for line_no in range(2, 600)
        ]
        site.deliver(1, *lines, name=filename, header="n")
        for record_no, text in enumerate(filter(None, lines), start=1):
            row_id += 1
            expected.append((int(text), record_no, row_id, text))
    records = site.landing.records()
    assert records.splits.count() > 2
    assert_rows(
        records.bind(["n"]).select("line_no", "record_no", "row_id", "text.n"), expected
    )


def test_bind_does_not_shuffle_lines(site):
    site.deliver(1, line())
    assert "hashpartitioning" not in get_physical_plan(
        site.landing.records().bind(HEADER.split(","))
    )


def test_malformed_fields_report_source_line_number(site):
    # The corrupt record is synthetic test data.
    site.deliver(1, line(value=" "), "", 'A,2025,temp," 1,5"')
    malformed_df = find_malformed_fields(site.landing.records().bind(PARSERS)).select(
        "line_no", "column_name", "raw_text"
    )
    assert_rows(
        malformed_df, [(4, "event_timestamp", "2025"), (4, "metric_value", " 1,5")]
    )


def test_extra_columns_exclude_private_and_lineage_names():
    assert get_extra_columns(
        ["_id", "_x", "batch_id", "Device_ID", "unit", "field note"]
    ) == ["unit", "field note"]
