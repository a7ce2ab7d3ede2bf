"""Tests for the command-line interface."""

import inspect
import signal
import threading
import time
from pathlib import Path

import pytest

from tests.builders import write_input_file
from tests.compare import rows
from touchline import cli
from touchline.catalog import JOBS
from touchline.streaming.jobs import SHUTDOWN
from touchline.streaming.scoreboard import SCOREBOARD


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    original_handler = signal.getsignal(signal.SIGTERM)
    yield
    signal.signal(signal.SIGTERM, original_handler)
    SHUTDOWN.clear()


def test_every_job_is_documented_and_requires_only_session_and_data_dir(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    for name, job in JOBS.items():
        assert name in help_text and f"### `{name}`" in job_docs
        inspect.signature(job).bind("session", "folder")


def test_saves_result_for_given_time_and_match(spark, inbox, tmp_path):
    write_input_file(
        inbox, "engagement_events", [{"match_id": "m"}, {"match_id": "other"}]
    )
    for now, expected in (
        ("2025-05-31T21:59:59", [("m", 1)]),
        ("2025-06-01T00:00+02:00", []),
    ):
        output_path = str(tmp_path / now[:10])
        cli.main(
            [
                "engagement_rate",
                inbox,
                "--now",
                now,
                "--match-id",
                "m",
                "--save",
                output_path,
            ]
        )
        assert (
            rows(spark.read.parquet(output_path), "match_id", "total_engagements")
            == expected
        )


@pytest.mark.parametrize(
    ("job", "match_id"), [("match_summary", ""), ("api_health", "m")]
)
def test_rejects_empty_or_unsupported_match_id(sample_dir, job, match_id):
    with pytest.raises(SystemExit, match="2"):
        cli.main([job, sample_dir, "--match-id", match_id])


def test_batch_size_is_configured_per_consumer(inbox, store):
    for offset in range(3):
        write_input_file(inbox, "topic_records", [{"record_offset": offset}])
    cli.main(
        ["run_consumers", inbox, "--out-dir", store.root, "--match-batch-size", "1"]
    )
    batch_counts = [
        len(
            list(Path(store.progress_path(f"consume_{topic}"), "offsets").glob("[0-9]"))
        )
        for topic in ("events", "engagements")
    ]
    # The size limit also applies to the batch before the restart.
    assert batch_counts == [3, 1]


def test_follow_mode_processes_new_files_and_stops_cleanly_on_sigterm(
    inbox, store, capsys
):
    def write_input_and_terminate():
        deadline = time.monotonic() + 120
        for match_count, next_action in (
            (
                1,
                lambda: write_input_file(inbox, "match_events", [{"match_id": "late"}]),
            ),
            (2, lambda: signal.raise_signal(signal.SIGTERM)),
        ):
            while (
                store.table(SCOREBOARD).read().count() < match_count
                and time.monotonic() < deadline
            ):
                time.sleep(0.2)
            next_action()

    write_input_file(inbox, "match_events", [{"match_id": "early"}])
    producer_thread = threading.Thread(target=write_input_and_terminate)
    producer_thread.start()
    cli.main(["stream_scoreboard", inbox, "--out-dir", store.root, "--follow", "0.2"])
    producer_thread.join()
    output = capsys.readouterr().out
    assert "early|" in output and "late|" in output
