"""Edge-case tests for the column functions. All inputs are synthetic."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col, explode, lit

from tests.builders import NOW, at, make_uuid
from tests.compare import collect_tuples
from touchline.functions import headers, jsontext, labels, times
from touchline.functions.jsontext import INTEGER, OBJECT, TEXT
from touchline.functions.sketches import estimate_distinct_count, build_hll_sketch
from touchline.functions.uuids import canonical_uuid, stable_uuid


def assert_function_outputs(spark, column_fn, cases):
    """Assert that ``column_fn`` maps each key of ``cases`` to its value."""
    input_df = spark.range(1).select(explode(lit(list(cases))).alias("given"))
    assert (
        dict(
            collect_tuples(
                input_df.select("given", column_fn(col("given")).alias("found"))
            )
        )
        == cases
    )


def test_canonical_uuid_normalizes_only_supported_formats(spark):
    canonical = make_uuid(255)
    hex_digits = canonical.replace("-", "")
    valid = [
        canonical,
        canonical.upper(),
        hex_digits,
        hex_digits.upper(),
        f"{{{canonical}}}",
        f"urn:uuid:{canonical}",
    ]
    invalid = [
        "",
        canonical[:-1],
        f"{canonical}0",
        f" {canonical}",
        f"{canonical}\n",
        f"{{{hex_digits}}}",
        f"urn:uuid:{hex_digits}",
        canonical.replace("a", "g"),
        canonical.replace("0", "０"),
        f"{{{canonical}",
        None,
    ]
    assert_function_outputs(
        spark, canonical_uuid, dict.fromkeys(valid, canonical) | dict.fromkeys(invalid)
    )


def test_stable_uuids_are_canonical_and_unique_per_row(spark):
    ids_df = spark.range(1).select(
        explode(lit([0, 1, -1, 2**63 - 1, -(2**63)])).alias("row")
    )
    uuid_col = stable_uuid(col("row"), lit("the same content"))
    pairs = collect_tuples(
        ids_df.select(
            uuid_col.alias("made"), canonical_uuid(uuid_col).alias("canonical")
        )
    )
    assert len(set(pairs)) == 5
    assert all(generated == canonical for generated, canonical in pairs)


def test_only_rfc3339_timestamps_are_parsed(spark):
    valid = {
        "2025-05-31T20:00:00Z": NOW,
        "2025-06-01T01:30:00+05:30": NOW,
        "2025-05-31T12:00:00.5-08:00": at(0.5),
        "2025-06-01T19:59:00+23:59": NOW,
        "2025-05-31T20:00:00.123456999999Z": at(0.123456),
        "2024-02-29T00:00:00Z": datetime(2024, 2, 29, tzinfo=UTC),
        "0001-01-01T00:00:00Z": datetime(1, 1, 1, tzinfo=UTC),
    }
    invalid = [
        "",
        "2025-05-31",
        "20:00:00",
        "1748721600",
        "2025-05-31 20:00:00Z",
        "2025-05-31T20:00:00",
        "2025-13-01T00:00:00Z",
        "2025-02-29T00:00:00Z",
        "2025-05-31T24:00:00Z",
        "2016-12-31T23:59:60Z",
        "2025-05-31T20:00:00.Z",
        "2025-05-31t20:00:00z",
        "2025-05-31T20:00:00+0530",
        "2025-05-31T20:00:00+24:00",
        "2025-05-31T20:00:00Z\n",
    ]
    assert_function_outputs(spark, times.parse_rfc3339, valid | dict.fromkeys(invalid))


def test_timestamps_are_formatted_without_trailing_zeros(spark):
    assert_function_outputs(
        spark,
        times.format_rfc3339,
        {
            NOW: "2025-05-31T20:00:00Z",
            at(10.12): "2025-05-31T20:00:10.12Z",
            at(0.000001): "2025-05-31T20:00:00.000001Z",
            # This wall-clock time does not exist in the session time zone (DST gap).
            datetime(2025, 3, 9, 2, 30, tzinfo=UTC): "2025-03-09T02:30:00Z",
        },
    )


def test_timestamps_are_bucketed_in_utc_including_before_epoch(spark):
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC)
    hour_cases = {at(3599.9): NOW, pre_epoch: datetime(1969, 12, 31, 23, tzinfo=UTC)}
    assert_function_outputs(
        spark, lambda ts: times.floor_time(ts, times.HOUR), hour_cases
    )
    assert_function_outputs(
        spark,
        times.utc_date,
        {at(4 * 3600): date(2025, 6, 1), pre_epoch: date(1969, 12, 31)},
    )
    assert_function_outputs(
        spark, times.day_key, {at(4 * 3600 - 0.001): 20250531, at(4 * 3600): 20250601}
    )
    assert_function_outputs(
        spark,
        lambda ts: times.ceil_tick(ts, times.SECOND),
        {pre_epoch: 0, NOW: 1748721600},
    )


def test_timestamp_literal_rejects_naive_datetime():
    with pytest.raises(ValueError, match="no time zone"):
        times.timestamp_literal(datetime(2025, 5, 31))


def test_parse_messages_enforces_schema_types(spark):
    schema = {"s": TEXT, "n": INTEGER, "o": OBJECT, "list": [{"s": TEXT}]}
    valid = [
        "{}",
        " null\n",
        '{"s":null,"n":null,"o":null,"list":null}',
        '{"S":5,"other":[1]}',
        '{"s":"12"}',
        '{"s":"true"}',
        '{"s":"{}"}',
        '{"s":"[1]","o":{"s":5}}',
        '{"_broken":"no"}',
        '{"n":-9223372036854775808}',
        '{"list":[null,{},{"s":"1e5"}]}',
        '{"o":{"a":"{"}}',
    ]
    invalid = [
        None,
        "",
        " ",
        "[]",
        "[{}]",
        "5",
        '"{}"',
        "{",
        "{'s':'a'}",
        '{"s":"a",}',
        '{"x":NaN}',
        '{"s":12}',
        '{"s":-1.5e300}',
        '{"s":1e999}',
        '{"s":true}',
        '{"s":{}}',
        '{"s":[]}',
        '{"\\u0073":5}',
        '{"s":"a\tb"}',
        '{"n":"1"}',
        '{"n":""}',
        '{"n":1.0}',
        '{"n":1e2}',
        '{"n":01}',
        '{"n":true}',
        '{"n":9223372036854775808}',
        '{"o":[]}',
        '{"o":""}',
        '{"o":"{}"}',
        '{"o":"\\u007b}"}',
        '{"list":{}}',
        '{"list":""}',
        '{"list":[5]}',
        '{"list":[""]}',
        '{"list":[[]]}',
        '{"list":[{"s":"a"},{"s":5}]}',
    ]
    bodies_df = spark.range(1).select(explode(lit(valid + invalid)).alias("body"))
    results = collect_tuples(
        jsontext.parse_messages(bodies_df, "body", schema), "body", "readable"
    )
    assert dict(results) == dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)


def test_extract_member_does_not_coerce_types(spark):
    assert_function_outputs(
        spark,
        lambda json_col: jsontext.extract_member(json_col, "minute", INTEGER),
        {
            '{"minute":45}': 45,
            **dict.fromkeys(
                [
                    '{"minute":"45"}',
                    '{"minute":45.0}',
                    '[{"minute":45}]',
                    '{"minute":45,',
                ]
            ),
        },
    )


def test_has_members_is_true_only_for_non_empty_json_objects(spark):
    negative_cases = [
        "{}",
        "{ }",
        "",
        "null",
        "[1]",
        '[{"a":1}]',
        "{'a':1}",
        '{"a":1',
        None,
    ]
    assert_function_outputs(
        spark,
        jsontext.has_members,
        {' {"a":null}': True, **dict.fromkeys(negative_cases, False)},
    )


def test_count_header_uses_first_raw_byte(spark):
    def parse_count_header(headers_json):
        return headers.get_header_byte(headers.headers_from_json(headers_json), "n")

    assert_function_outputs(
        spark,
        parse_count_header,
        {
            '[{"key":"n","value":"Aw=="}]': 3,
            '[{"key":"n","value":"MQ=="}]': 49,
            '[{"key":"n","value":""},{"key":"n","value":null},{"key":"n","value":"/wA="}]': 255,
            **dict.fromkeys(['[{"key":"N","value":"Aw=="}]', "[]", None]),
        },
    )
    assert_function_outputs(
        spark, headers.one_byte, {0: b"\x00", 3: b"\x03", 255: b"\xff"}
    )


def test_bucket_bound_parses_only_numeric_labels(spark):
    valid = {
        "0.005": 0.005,
        "10": 10.0,
        "1e3": 1000.0,
        "-1": -1.0,
        "+Inf": float("inf"),
    }
    assert_function_outputs(
        spark,
        labels.bucket_bound,
        valid | dict.fromkeys(["", "NaN", "1d", " 1", "many"]),
    )


def test_hll_estimate_is_within_tolerance_and_ignores_order_and_duplicates(spark):
    def estimate_distinct_ids(df):
        return df.select(
            estimate_distinct_count(build_hll_sketch(col("id").cast("string")))
        ).first()[0]

    baseline = estimate_distinct_ids(spark.range(200_000, numPartitions=1))
    assert baseline == pytest.approx(200_000, rel=0.03)
    assert (
        estimate_distinct_ids(
            spark.range(600_000, numPartitions=7).selectExpr("id % 200000 AS id")
        )
        == baseline
    )
    assert estimate_distinct_ids(spark.sql("SELECT '' AS id")) == 1
