import csv
import io
import sys
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from gaugeworks.functions.parsing import parse_flag, parse_time, parse_value
from gaugeworks.functions.payloads import json_number, json_text, parse_payload
from gaugeworks.functions.stats import rounded_mean
from gaugeworks.functions.text import WHITE_SPACE, ascii_lower, is_blank, trimmed
from gaugeworks.functions.times import (
    date_range,
    epoch_micros,
    hour_ceiling,
    hour_floor,
)
from gaugeworks.operators.frames import create_local_dataframe
from gaugeworks.sources.csv_records import split_fields
from tests.builders import day
from tests.compare import collect_rows


@pytest.fixture(scope="module")
def evaluate(spark):
    """Return a helper that applies a column function and maps each input to its result."""

    def apply_function(column_fn, inputs, data_type="string"):
        df = create_local_dataframe(
            spark, [(value,) for value in inputs], f"x {data_type}"
        ).repartition(1)
        return dict(collect_rows(df.select("x", column_fn(col("x")).alias("y"))))

    return apply_function


def test_whitespace_characters_match_python_isspace():
    assert set(WHITE_SPACE) == {
        chr(code) for code in range(sys.maxunicode + 1) if chr(code).isspace()
    }


def test_trimmed_and_is_blank_match_python_strip(evaluate):
    zero_width = chr(0x200B)
    texts = [
        "",
        "~",
        "~~",
        "é",
        "\0",
        zero_width,
        *WHITE_SPACE,
        *(f"{space}a{space}b{space}" for space in WHITE_SPACE),
    ]
    assert evaluate(trimmed, texts) == {text: text.strip() for text in texts}
    assert evaluate(is_blank, [None, *texts]) == {
        None: True,
        **{text: not text.strip() for text in texts},
    }


def test_ascii_lower_preserves_non_ascii_letters(evaluate):
    assert evaluate(ascii_lower, ["QX-É1"]) == {"QX-É1": "qx-É1"}


def test_parse_time_returns_timestamp_or_null(evaluate):
    valid = {
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
        "\t2024-02-29T23:59:59.5 ": datetime(2024, 2, 29, 23, 59, 59, 500000),
        "0001-01-01 00:00:00.000001": datetime(1, 1, 1, microsecond=1),
    }
    invalid = [
        "",
        "2024",
        "2025-03-01",
        "2025-02-29 00:00:00",
        "2025-03-01 24:00:00",
        "2025-03-01 00:00:60",
    ]
    invalid += ["01/03/2025 10:00", "2025-3-1 0:00:00"]
    invalid += [
        "2025-03-01 00:00:00Z",
        "2025-03-01 00:00:00.",
        "2025-03-01 00:00:00.1234567",
        "0000-01-01 00:00:00",
        None,
    ]
    assert evaluate(parse_time, [*valid, *invalid]) == {
        **valid,
        **dict.fromkeys(invalid),
    }


def test_parse_value_returns_decimal_or_null(evaluate):
    valid = {
        " -1.5\t": "-1.5",
        "+.5": "0.5",
        "7.": "7",
        "1.5E+3": "1500",
        "-0.00000000005": "-0.0000000001",
        "4.9e-11": "0",
        "0e99": "0",
        "1e-99999999": "0",
        "999999999999999999.99999999994": "999999999999999999.9999999999",
        "0" * 50 + "1." + "1" * 50: "1.1111111111",
    }
    invalid = [
        "",
        ".",
        "NaN",
        "Infinity",
        "1,5",
        "1 5",
        "0x10",
        "1d",
        "1e",
        "1e18",
        "1e99999999999",
        "٣",
        None,
    ]
    invalid.append("999999999999999999.99999999995")
    expected = {
        **{text: Decimal(value) for text, value in valid.items()},
        **dict.fromkeys(invalid),
    }
    assert evaluate(parse_value, expected) == expected


def test_parse_flag_accepts_only_case_insensitive_true(evaluate):
    expected = {
        "true": True,
        "TrUe": True,
        " true": False,
        "true\n": False,
        "1": False,
        "": False,
        None: False,
    }
    assert evaluate(parse_flag, expected) == expected


def test_payload_fields_require_matching_json_type(evaluate):
    number_cases = {
        '{"a": {"b": 2}}': 2.0,
        ' {"a": {"b": -2.5e1}} ': -25.0,
        '{"a": {"b": "2"}}': None,
    }
    number_cases |= dict.fromkeys(['{"A": {"b": 2}}', '[{"a": {"b": 2}}]', "", None])
    # Synthetic examples of malformed JSON.
    number_cases |= dict.fromkeys(
        ['{"a": {"b": 2}} x', '{"a": {"b": 2}}]', "{'a': {'b': 2}}"]
    )
    assert (
        evaluate(
            lambda payload: json_number(parse_payload(payload), "a.b"), number_cases
        )
        == number_cases
    )
    text_cases = {
        '{"fw": "1.0"}': "1.0",
        '{"fw": 1.0}': None,
        '{"fw": null}': None,
        '{"fw": ["1"]}': None,
    }
    assert (
        evaluate(lambda payload: json_text(parse_payload(payload), "fw"), text_cases)
        == text_cases
    )


def test_timestamp_arithmetic_ignores_daylight_saving(evaluate):
    in_dst_gap = datetime(2025, 3, 9, 2, 30)
    on_hour = datetime(2025, 3, 9, 2)
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59, 999999)
    timestamps = [in_dst_gap, on_hour, pre_epoch]
    assert evaluate(hour_floor, timestamps, "timestamp_ntz") == {
        in_dst_gap: on_hour,
        on_hour: on_hour,
        pre_epoch: datetime(1969, 12, 31, 23),
    }
    ceilings = {
        in_dst_gap: datetime(2025, 3, 9, 3),
        on_hour: on_hour,
        pre_epoch: datetime(1970, 1, 1),
    }
    assert evaluate(hour_ceiling, timestamps, "timestamp_ntz") == ceilings
    assert evaluate(epoch_micros, [pre_epoch, on_hour], "timestamp_ntz") == {
        pre_epoch: -1,
        on_hour: 1_741_485_600_000_000,
    }


def test_date_range_is_inclusive_and_rejects_reversed_bounds():
    assert date_range(day(1), day(3)) == [day(1), day(2), day(3)]
    with pytest.raises(ValueError, match="before it starts"):
        date_range(day(2), day(1))


@pytest.mark.parametrize(
    "values",
    [
        ["0.005"],
        ["-0.005"],
        ["0.0149999999", "0", "0"],
        ["-0.0149999999", "0", "0"],
        ["9" * 18 + ".9999999999"] * 3,
    ],
)
def test_rounded_mean_is_exact_to_two_decimal_places(spark, values):
    values = [Decimal(value) for value in values]
    with localcontext(prec=60):
        expected = (sum(values) / len(values)).quantize(Decimal("0.01"), ROUND_HALF_UP)
    df = create_local_dataframe(
        spark, [(value,) for value in [*values, None]], "x decimal(28,10)"
    )
    assert df.agg(rounded_mean("x", 2)).first()[0] == expected


@settings(max_examples=8, deadline=None, database=None)
@given(
    records=st.lists(
        st.lists(st.text(',"\\ aé\t', max_size=5), min_size=1, max_size=5),
        min_size=30,
        max_size=60,
    ),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_split_fields_round_trips_csv_writer_output(evaluate, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="\n").writerows(records)
    expected = dict(zip(buffer.getvalue().splitlines(), records, strict=True))
    assert evaluate(split_fields, expected) == expected


def test_split_fields_preserves_very_long_quoted_field(evaluate):
    text = '"' + 'a"",' * 200_000 + '",b'
    assert evaluate(split_fields, [text])[text] == ['a",' * 200_000, "b"]
