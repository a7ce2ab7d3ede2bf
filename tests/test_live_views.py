"""Tests that views registered once reflect store updates, the current time and their arguments."""

import re
from datetime import UTC, datetime, timedelta

import pytest

from tests.builders import NOW, at, write_input_file, make_dataframe
from tests.compare import assert_tables_equal, run_duckdb_query, rows, collect_tuples
from touchline.catalog import JOBS
from touchline.plans.sql import load_statement
from touchline.sources import upkeep
from touchline.sources.layouts import API_EVENTS, ENGAGEMENT_EVENTS
from touchline.sources.store import DuplicateFeedError, Store
from touchline.sources.tables import Batch
from touchline.streaming.loading import make_insert_handler
from touchline.views import VIEWS, register_tables_and_views, to_timestamp_literal

NOW_ARGUMENT = f"now => {to_timestamp_literal(NOW)}"
MATCH_VIEW_NAMES = [name for name, view in VIEWS.items() if view.subject == "match_id"]


class TestInitiallyEmptyStore:
    @pytest.fixture(scope="class")
    @classmethod
    def store(cls, spark, tmp_path_factory):
        root = str(tmp_path_factory.mktemp("served"))
        register_tables_and_views(spark, root)
        return Store(spark, root)

    def test_rejects_empty_match_id_even_without_rows(self, spark, store):
        for name in MATCH_VIEW_NAMES:
            with pytest.raises(Exception, match="match id must not be empty"):
                spark.sql(f"SELECT * FROM {name}(match_id => '')").collect()

    def test_results_reflect_inserts_compaction_and_expiry(self, spark, store):
        def query_views():
            row_count = spark.sql("SELECT count(*) FROM engagement_events").first()[0]
            peaks = spark.table("v_peak_engagement")
            return row_count, rows(peaks, "total_engagements", "unique_users")

        insert = make_insert_handler(ENGAGEMENT_EVENTS, store)
        table = store.table(ENGAGEMENT_EVENTS)
        assert query_views() == (0, [])
        for batch_id, users in enumerate(("ab", "bc")):
            insert(
                make_dataframe(spark, "engagement_events", "user_id", *users),
                Batch("stream", batch_id),
            )
        assert query_views() == (4, [(4, 3)])
        table.compact()
        assert table.leftovers() and query_views() == (4, [(4, 3)])
        upkeep.expire(table, NOW + timedelta(days=40))
        table.vacuum(grace=timedelta(0))
        assert not table.leftovers() and query_views() == (0, [(4, 3)])

    def test_view_uses_now_argument_or_defaults_to_current_time(self, spark, store):
        def get_total_requests(source):
            return spark.sql(f"SELECT total_requests FROM {source}").first()[0]

        # This timestamp was within the last hour when the views were registered, but no longer is.
        outside_window_ts = datetime.now(UTC) - timedelta(hours=1)
        api_events = make_dataframe(
            spark,
            "api_events",
            "ts",
            datetime.now(UTC),
            outside_window_ts,
            at(-1),
            at(-3600),
        )
        store.table(API_EVENTS).append(api_events)
        assert (
            get_total_requests("v_api_health")
            == get_total_requests("v_api_health()")
            == 1
        )
        assert get_total_requests(f"v_api_health({NOW_ARGUMENT})") == 3
        assert get_total_requests(f"v_api_health({to_timestamp_literal(at(-1))})") == 4


class TestStoreAfterTwoLoads:
    @pytest.fixture(scope="class")
    @classmethod
    def root(cls, spark, awkward_dir, tmp_path_factory):
        out_dir = str(tmp_path_factory.mktemp("loaded"))
        JOBS["serve_live_views"](spark, awkward_dir, out_dir=out_dir)
        return out_dir

    @pytest.mark.parametrize("name", VIEWS)
    def test_view_matches_job_query(self, spark, awkward_dir, root, name):
        expected = run_duckdb_query(
            awkward_dir, load_statement(name.removeprefix("v_"))
        )
        assert_tables_equal(
            spark.sql(f"SELECT * FROM {name}({NOW_ARGUMENT})"), expected
        )

    def test_session_table_has_one_row_per_session(self, spark, awkward_dir, root):
        assert_tables_equal(
            spark.table("active_sessions"),
            run_duckdb_query(awkward_dir, load_statement("latest_sessions")),
        )

    @pytest.mark.parametrize("name", MATCH_VIEW_NAMES)
    def test_match_id_filter_is_pushed_down_per_query_in_same_session(
        self, spark, root, capsys, name
    ):
        all_rows = rows(spark.sql(f"SELECT * FROM {name}({NOW_ARGUMENT})"))
        for match_id in ("m1", "m2"):
            result = spark.sql(
                f"SELECT * FROM {name}({NOW_ARGUMENT}, match_id => '{match_id}')"
            )
            result.explain("formatted")
            plan_nodes = capsys.readouterr().out.split("\n\n")
            scans = [
                node
                for node in plan_nodes
                if "Scan parquet" in node and "ReadSchema" in node
            ]
            assert scans and all(
                f"EqualTo(match_id,{match_id})" in scan for scan in scans
            )
            assert rows(result) == [row for row in all_rows if row[0] == match_id]

    @pytest.mark.parametrize(
        ("name", "partition"),
        [("v_engagement_rate", 20250531), ("v_error_rate", 202505)],
    )
    def test_time_filter_prunes_partitions_and_is_pushed_down(
        self, spark, root, capsys, name, partition
    ):
        spark.sql(f"SELECT * FROM {name}({NOW_ARGUMENT})").explain("formatted")
        plan = capsys.readouterr().out
        assert re.search(rf"PartitionFilters: .* >= {partition}\)", plan)
        assert re.search(r"PushedFilters: .*GreaterThan\(ts,", plan)

    def test_rerun_is_idempotent_and_duplicate_feed_is_rejected(
        self, spark, awkward_dir, root
    ):
        rerun_result = JOBS["serve_live_views"](spark, awkward_dir, out_dir=root)
        assert_tables_equal(
            rerun_result,
            run_duckdb_query(awkward_dir, load_statement("serve_live_views")),
        )
        with pytest.raises(DuplicateFeedError):
            JOBS["maintain_engagement_rollups"](spark, awkward_dir, out_dir=root)


def test_views_over_export_or_raw_copy_pick_up_new_files(spark, inbox, store):
    def write_and_copy_inputs():
        for name in (
            "match_events",
            "engagement_events",
            "active_sessions",
            "api_events",
        ):
            write_input_file(inbox, name, [{}])
        JOBS["apply_retention"](spark, inbox, out_dir=store.root)

    write_and_copy_inputs()
    for expected, folder in enumerate((inbox, store.root), 2):
        register_tables_and_views(spark, folder, NOW)
        write_and_copy_inputs()
        assert collect_tuples(spark.table("v_reaction_breakdown")) == [
            ("m", "", expected)
        ]
        assert spark.table("active_sessions").count() == 1


def test_missing_folder_or_table_raises(spark, inbox):
    with pytest.raises(FileNotFoundError, match="no folder"):
        register_tables_and_views(spark, inbox)
    write_input_file(inbox, "match_events", [{}])
    with pytest.raises(FileNotFoundError, match="no table"):
        register_tables_and_views(spark, inbox)
