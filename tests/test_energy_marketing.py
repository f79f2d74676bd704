import pytest

from rivulet.plans import energy, marketing
from support import assert_same_rows, sf_dir, odd_dir

CASES = [
    (name, getattr(energy, f"{name}_job"), getattr(energy, f"{name.upper()}_SQL"))
    for name in ["energy_per_house", "energy_per_month", "tiered_meters", "tou_meters", "current_bill_tiered",
                 "current_bill_tou", "estimated_tier_cost", "estimated_tou_cost"]
] + [
    (name, getattr(marketing, f"{name}_job"), getattr(marketing, f"{name.upper()}_SQL"))
    for name in ["campaign_performance", "channel_attribution", "ab_test_results", "events_by_type_per_minute",
                 "campaign_revenue_per_minute", "channel_revenue_per_hour", "variant_conversion_per_hour"]
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("base", ["sf", "odd"])
def test_matches_duckdb_sql(spark, name, job, sql, base):
    folder = sf_dir("0.01") if base == "sf" else odd_dir()
    n = assert_same_rows(job(spark, folder), sql, folder)
    assert n > 0
