"""Tests that compare approximate aggregates and samples with exact results."""

import math

import pytest

from stockwarden.plans.ledger.jobs import approx_distinct_activity
from stockwarden.plans.ledger.reports import approx_age_at_sale, approx_busiest_products
from stockwarden.plans.stock.reports import audit_sample
from tests.compare import connect
from tests.tables import values


@pytest.fixture(params=["large", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


def run_exact_query(folder: str, query: str) -> list[tuple]:
    with connect(folder) as connection:
        return connection.execute(query).fetchall()


def test_distinct_counts_are_within_five_percent(spark, folder):
    expected = run_exact_query(
        folder,
        """
        SELECT label, count(*), count(DISTINCT reference_number), count(DISTINCT inventory_id),
               count(DISTINCT product_id)
        FROM (SELECT *, unnest([strftime(created_at, '%Y-%m'), strftime(created_at, '%Y'), 'ALL'])
                            AS label
              FROM stock_ledger WHERE transaction_type = 'SOLD' AND created_at IS NOT NULL)
        GROUP BY label ORDER BY label
        """,
    )
    estimates = sorted(approx_distinct_activity(spark, folder).collect())
    assert [row[:2] for row in estimates] == [row[:2] for row in expected]
    for estimate, exact in zip(estimates, expected):
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.05)


def test_age_quantile_rank_error_is_within_one_percent(spark, folder):
    expected = run_exact_query(
        folder,
        """
        SELECT category, date_trunc('month', l.created_at::DATE)::DATE,
               list_sort(list(l.created_at::DATE - manufacturing_date))
        FROM stock_ledger l JOIN products USING (product_id) JOIN inventory USING (inventory_id)
        WHERE transaction_type = 'SOLD' AND l.quantity > 0 AND l.created_at IS NOT NULL
        GROUP BY 1, 2 ORDER BY 1, 2
        """,
    )
    estimates = sorted(approx_age_at_sale(spark, folder).collect())
    for estimate, (category, month, ages) in zip(estimates, expected, strict=True):
        assert estimate[:3] == (category, month, len(ages))
        for quantile, age in zip((0.5, 0.9, 0.99), estimate[3:]):
            min_rank = max(math.floor((quantile - 0.01) * len(ages)), 1)
            max_rank = min(math.ceil((quantile + 0.01) * len(ages)), len(ages))
            assert ages[min_rank - 1] <= age <= ages[max_rank - 1]


def test_finds_all_heavy_hitters_and_excludes_infrequent_products(spark, folder):
    counts = dict(
        run_exact_query(
            folder, "SELECT product_id, count(*) FROM stock_ledger GROUP BY 1"
        )
    )
    total = sum(counts.values())
    estimates = approx_busiest_products(spark, folder).collect()
    heavy_hitters = {
        product_id for product_id, count in counts.items() if count >= 0.002 * total
    }
    assert heavy_hitters <= {row.product_id for row in estimates}
    for product_id, estimate, total_rows in estimates:
        assert total_rows == total
        assert counts[product_id] >= 0.001 * total
        assert abs(estimate - counts[product_id]) <= 0.001 * total


def test_samples_five_percent_per_zone_regardless_of_partitioning(
    spark, strained, folder
):
    zones = run_exact_query(
        folder,
        """
        SELECT split_part(warehouse_location, '-', 1), list_sort(list(inventory_id))
        FROM inventory WHERE quantity > 0 GROUP BY 1
        """,
    )
    sample = audit_sample(spark, folder).collect()
    lower_half_count = 0
    for zone, batches in zones:
        zone_sample = [row for row in sample if row.zone_code == zone]
        sampled_ids = {row.inventory_id for row in zone_sample}
        assert (
            len(sampled_ids & set(batches))
            == len(zone_sample)
            == math.ceil(len(batches) / 20)
        )
        assert {row[2:] for row in zone_sample} == {
            (len(batches), len(batches) / len(zone_sample))
        }
        lower_half_count += len(sampled_ids & set(batches[: len(batches) // 2]))
    assert abs(lower_half_count - len(sample) / 2) <= 2 * math.sqrt(len(sample))

    baseline_ids = sorted(row.inventory_id for row in sample)
    assert values(audit_sample(strained, folder), "inventory_id") == baseline_ids
    assert values(audit_sample(spark, folder, seed=1), "inventory_id") != baseline_ids
