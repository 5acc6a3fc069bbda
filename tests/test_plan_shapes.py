"""Test the physical plan properties that queries need in order to scale."""

import re

import pytest

from tallybridge.queries.catalog import all_queries
from tests.support import setting

QUERIES = all_queries()


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    """Yield a function that returns a query's physical plan.

    Automatic broadcast joins are disabled to simulate tables above the broadcast threshold.
    """

    def explain(name):
        QUERIES[name](spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield explain


def extract_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    ("name", "n_shuffles"),
    {
        "audit_payout_commissions": 0,
        "detect_statement_dialects": 0,
        "normalize_statement_layouts": 0,
        "approx_heavy_clients": 1,
        "daily_control_totals": 1,
        "duplicate_postings": 1,
        "fifo_payout_funding": 1,
        "min_deposit_breaches": 1,
        "monetary_unit_sample": 1,
        "overdraft_spells": 1,
        "parse_statement_files": 1,
        "reconcile_nearest_time": 1,
        "reconcile_one_to_one": 1,
        "reprice_at_other_banks": 1,
        "running_account_balances": 1,
        "transfer_sweep_fees": 1,
        "unusual_deposits": 1,
        "unbacked_register_income": 2,
        "audit_commissions_tolerant": 3,
        "register_coverage": 3,
        "monthly_type_report_complete": 7,
    }.items(),
)
def test_queries_run_in_jvm_with_expected_shuffle_count(plan_of, name, n_shuffles):
    operators = extract_operators(plan_of(name))
    assert operators.count("Exchange") == n_shuffles
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", " ".join(operators))


@pytest.mark.parametrize(
    "name", ["audit_commissions_tolerant", "turnover_trend", "top_clients"]
)
def test_unused_text_columns_are_pruned(plan_of, name):
    read_schemas = " ".join(re.findall("ReadSchema: .*", plan_of(name)))
    assert "currency" in read_schemas
    assert not re.search("description|commentary", read_schemas)


def test_filters_are_pushed_down(plan_of):
    pushed_filters = " ".join(
        re.findall("PushedFilters: .*", plan_of("unbacked_register_income"))
    )
    assert "GreaterThan(credit,0" in pushed_filters
    assert "EqualTo(operation_type,income)" in pushed_filters


def test_top_clients_applies_window_group_limit_before_shuffle(plan_of):
    assert extract_operators(plan_of("top_clients")).count("WindowGroupLimit") == 2


def test_cube_shuffles_accounts_without_measures_or_expand(plan_of):
    plan = plan_of("dashboard_cube")
    plan_nodes = re.findall(
        r"^\(\d+\) (Exchange|Expand)\nInput (.*account_name.*)", plan, re.MULTILINE
    )
    assert [operator for operator, _ in plan_nodes] == ["Exchange", "Exchange"]
    shuffled_columns = {
        name for _, columns in plan_nodes for name in re.findall(r"(\w+)#", columns)
    }
    assert shuffled_columns == {
        "currency",
        "year_month",
        "provider_name",
        "account_name",
    }
    assert not re.search("Broadcast|SinglePartition", plan)
