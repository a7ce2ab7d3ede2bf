"""Fuzz tests comparing JSON and CSV parsing with Python's parsers on corrupted synthetic input."""

import csv
import io
import json
import random
import re

import pyarrow as pa

from tests.builders import make_engagement_payload
from tests.compare import collect_tuples
from touchline.functions.jsontext import INTEGER, OBJECT, TEXT, parse_messages
from touchline.operators.messages import ENGAGEMENT_FIELDS
from touchline.operators.rosters import parse_roster_files

NUM_CASES = 5000


def generate_corrupted_texts(text, replacements):
    rng = random.Random(3)
    for _ in range(NUM_CASES):
        corrupted = text
        for _ in range(rng.randint(1, 2)):
            start = rng.randrange(len(corrupted))
            end = start + rng.choice([0, 0, 1, 1, 2, 3, 4, 7])
            corrupted = corrupted[:start] + rng.choice(replacements) + corrupted[end:]
        yield corrupted


def matches_schema(value, schema):
    if value is None:
        return True
    if isinstance(schema, list):
        return type(value) is list and all(
            matches_schema(item, schema[0]) for item in value
        )
    if isinstance(schema, dict):
        return type(value) is dict and all(
            matches_schema(value.get(key), schema[key]) for key in schema
        )
    return type(value) is {TEXT: str, INTEGER: int, OBJECT: dict}[schema]


def test_corrupted_json_batch_parsing_matches_python_parser(spark):
    schema = {"events": [ENGAGEMENT_FIELDS]}
    payload = make_engagement_payload(
        event_id="x", timestamp="", metadata={"a": [1]}, other=[{"b": 2}]
    )
    replacements = [
        "",
        "",
        *"{}[]\",:\\' \t1-.e",
        "null",
        "true",
        '""',
        "{}",
        "[]",
        '"{}"',
    ]
    bodies = list(
        generate_corrupted_texts(
            json.dumps({"events": [payload, None, {"content": "7"}]}), replacements
        )
    )
    parsed_df = parse_messages(
        spark.createDataFrame(pa.table({"body": bodies})), "body", schema
    )
    for body, readable in collect_tuples(parsed_df, "body", "readable"):
        try:
            decoded, end = json.JSONDecoder().raw_decode(body.strip())
        except ValueError:
            assert not readable, body
        else:
            # Input with trailing text after the first JSON value may be accepted or rejected.
            assert end < len(body.strip()) or readable == matches_schema(
                decoded, schema
            ), body


def test_corrupted_roster_csv_parsing_matches_python_parser(spark):
    roster_csv = 'Name,Number\r\n"Doe, ""J""",1\r\n\r\nRoe,22\n"two\nlines",3\n'
    texts = list(
        generate_corrupted_texts(
            roster_csv, ["", '"', '""', ",", "\n", "\r\n", " ", "7", "x"]
        )
    )
    files_df = spark.createDataFrame(pa.table({"csv_text": texts})).selectExpr(
        "csv_text",
        "csv_text AS team_name",
        "0 AS file_id",
        "'m' AS match_id",
        "1 AS team_id",
    )
    valid_count = 0
    for text, error, players in collect_tuples(
        parse_roster_files(files_df), "team_name", "problem", "players"
    ):
        try:
            header, *records = filter(
                None, csv.reader(io.StringIO(text, newline=""), strict=True)
            )
        except csv.Error:
            assert error == "malformed_csv", text
            continue
        if error == "malformed_csv":
            # Python's reader also accepts a bare carriage return or a quote in an unquoted field.
            assert re.search(r'\r(?!\n)|[^",\n]"', text), text
            continue
        rows = [dict(zip(header, record, strict=False)) for record in records]
        field_counts_match = all(len(record) == len(header) for record in records)
        has_valid_numbers = all(row.get("Number", "1").isdigit() for row in rows)
        assert (error is None) == (field_counts_match and has_valid_numbers), text
        if error is None:
            valid_count += 1
            expected_names = [
                row.get("Name", f"Player {row_number}")
                for row_number, row in enumerate(rows, 1)
            ]
            assert [player["player_name"] for player in players] == expected_names, text
    assert valid_count > NUM_CASES / 20
