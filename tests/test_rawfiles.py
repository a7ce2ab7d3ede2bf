"""Tests for reading raw log files and roster CSVs from disk, using synthetic data."""

import gzip
import json
import os

from tests.builders import NOW, write_input_file
from tests.compare import rows
from touchline.plans import ingest, matches, service
from touchline.sources.inputs import read_table


def test_log_files_are_ingested_and_queryable_from_store(spark, tmp_path, store):
    def make_log_line(status):
        entry = {
            "time": "2025-05-31T19:59:00Z",
            "msg": "request completed",
            "path": "/health",
        }
        return json.dumps(entry | {"status": status, "duration": 3_500_000}) + "\n"

    log_dir = tmp_path / "service_logs"
    (log_dir / "older").mkdir(parents=True)
    (log_dir / "api-0.log").write_text(make_log_line(200) + "a line of plain text\n")
    (log_dir / "older" / "api-1.log.1.gz").write_bytes(
        gzip.compress(make_log_line(500).encode())
    )
    lines = read_table(spark, str(tmp_path), "service_logs")
    assert rows(lines, "instance") == [("api-0",), ("api-0",), ("api-1",)]
    ingest.load_request_log(spark, str(tmp_path), out_dir=store.root)
    assert rows(service.error_rate(spark, store.root, now=NOW)) == [
        ("/health", 2, 1, 50.0)
    ]


def test_player_names_come_from_latest_team_roster(spark, tmp_path):
    team_dir = tmp_path / "roster_files" / "match_id=007" / "team_id=1"
    team_dir.mkdir(parents=True)
    for mtime, team in ((2_000_000_000, "Sea + Sky"), (1_000_000_000, "Old Boys")):
        roster_file = team_dir / f"{team}.csv"
        roster_file.write_text(f"Name,Number\nKeeper of {team},1\n", encoding="utf-8")
        os.utime(roster_file, (mtime, mtime))
    write_input_file(tmp_path, "engagement_events", [])
    goal = {"match_id": "007", "event_type": "goal", "player_id": "player_1_1"}
    write_input_file(tmp_path, "match_events", [goal])
    players = matches.read_rosters(spark, str(tmp_path))
    assert rows(players, "match_id", "team_name") == [
        ("007", "Old Boys"),
        ("007", "Sea + Sky"),
    ]
    feed = matches.key_event_feed(spark, str(tmp_path))
    assert rows(feed, "player_name") == [("Keeper of Sea + Sky",)]
