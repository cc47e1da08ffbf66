"""Tests that every query with a reference SQL statement returns exactly the same result as DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from pickwise.operators import joins
from pickwise.plans.index import get_named_queries, sql_files, load_sql
from tests.support.compare import assert_same_table, run_sql

QUERIES = get_named_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in sql_files()]
# Queries that return rows even for empty input, or that are iterative or streaming.
EMPTY_INPUT_SENSITIVE_QUERIES = (
    "match_quality_report",
    "weight_sensitivity",
    "recommendation_backtest",
    "refresh_all",
    "report_from_stores",
    "erase_closed_accounts",
    "meta_incremental",
    "premade_groups",
    "crawl_distance",
    "rolling_player_form",
    "stream_lookup_followups",
)
# Queries that together cover every lookup join, salted join and range partitioning step.
SIZE_DEPENDENT_QUERIES = (
    "player_report",
    "report_from_stores",
    "erase_closed_accounts",
    "recommend_normalized_names",
    "replay_lookups",
    "history_rejects",
    "match_quality_report",
    "player_percentiles",
    "pool_rules",
    "recommend_by_coplay",
    "premade_groups",
    "crawl_distance",
    "team_style_win_rates",
    "stream_serve_lookups",
    "player_name_history",
    "rolling_player_form",
    "weight_sensitivity",
    "stream_lookup_followups",
)


def run_query(spark, data_dir, name):
    return QUERIES[name](spark, data_dir).toArrow()


class ConcurrentQueryTestBase:
    """Runs a test class's selected queries in a thread pool, since small jobs leave most cores idle."""

    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, spark, data_dir):
        query_names = [
            item.callspec.params["name"]
            for item in request.session.items
            if item.cls is cls
        ]
        executor = ThreadPoolExecutor(4)
        yield {
            name: executor.submit(run_query, spark, data_dir, name)
            for name in query_names
        }
        executor.shutdown(cancel_futures=True)

    def test_matches_sql(self, results, data_dir, name):
        assert_same_table(results[name].result(), run_sql(load_sql(name), data_dir))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
class TestOnSharedTables(ConcurrentQueryTestBase):
    @pytest.fixture(scope="class")
    @classmethod
    def data_dir(cls, shared_tables):
        return shared_tables


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
class TestOnDirtyTables(ConcurrentQueryTestBase):
    @pytest.fixture(scope="class")
    @classmethod
    def data_dir(cls, season):
        return season

    def test_matches_sql(self, results, data_dir, name):
        super().test_matches_sql(results, data_dir, name)
        assert results[name].result().num_rows > 0


@pytest.mark.parametrize("name", EMPTY_INPUT_SENSITIVE_QUERIES)
class TestOnEmptyTables(ConcurrentQueryTestBase):
    @pytest.fixture(scope="class")
    @classmethod
    def data_dir(cls, empty_tables):
        return empty_tables


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
class TestWhenNoTableIsSmall(ConcurrentQueryTestBase):
    @pytest.fixture(scope="class")
    @classmethod
    def data_dir(cls, season, plain_shuffles):
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(joins, "BROADCAST_ROWS", 0)
            patch.setattr(joins, "PIECE_ROWS", 8)
            yield season
