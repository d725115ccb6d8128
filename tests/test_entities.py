"""All companies, addresses and phone numbers in this module are synthetic test data."""

from collections import Counter

import pytest

from tests.helpers import utc
from tillhouse.analytics.entities import account_entity_resolution, resolve_companies
from tillhouse.plans.live import LiveTables

# Account ids with the same first letter belong to the same company. Rows are ordered by modification time.
ACCOUNTS = [
    (
        "a1",
        "CAFÉ NORVAL & SONS LTD",
        "12 Mill Road",
        "Tarn",
        "100",
        "+999 555 0101",
        None,
    ),
    (
        "a2",
        "The Cafe Norval and Sons, Inc.",
        "12 mill rd.",
        "TARN",
        None,
        None,
        "www.norval.example",
    ),
    ("a3", "CAFE NORVEL SONS", None, None, None, "n/a", " HTTPS://Norval.example/ "),
    ("b1", "CAFE NORVAL SONS", "3 Hill Street", "Oster", "200", None, None),
    ("b2", "CAFE NORVAL SONS", "3 Hil St", "Oster", None, None, None),
    ("c1", "BRILLA WORKS", "12 Mill Road", "Tarn", "100", "+999-555-0101", None),
    ("c2", "BRILLA WORKS GROUP", None, "Tarn", "100", None, None),
    ("d1", "BRILLO WORKS", "9 Dock Lane", "Tarn", "100", None, None),
    ("e1", "DEPOT NORTH 12", None, None, None, "999 555 0202", None),
    ("f1", "DEPOT NORTH 13", None, None, None, "999 555 0202", None),
    ("p1", "DEPOT NORTH 21", None, None, None, "999 555 0202", None),
    ("g1", None, "12 Mill Road", "Tarn", "100", None, None),
    ("h1", None, "12 Mill Road", "Tarn", "100", None, None),
    ("j1", "CAFE NORVAL SONS", "8 Hill Street", "Oster", None, None, None),
    (
        "k1",
        "VELMORA WORKS",
        "Unit 4, 31 Weir Road",
        "Tarn",
        None,
        "+999 55500 40404",
        None,
    ),
    ("k2", "Velmora Wks", "Weir Rd. 31", None, None, None, None),
    ("k3", "Works Velmora Ltd", None, None, None, "0 55500 40404", None),
    ("k4", "Vlemora Works", "31 Wier", "Tarn", None, None, None),
    ("l1", "VELMORA HOTELS", "31 Weir Road", "Tarn", None, "000 000 0000", None),
    ("m1", "VELMORA HOTELS", "5 Moor Lane", "Oster", None, "000 000 0000", None),
    ("n1", "OSKEL MART", "2 Quay Lane", "Tarn", "100", None, None),
    ("o1", "OSKEL MART GROUP", "40 Dock Lane", "Tarn", "100", None, None),
    *(
        (f"i{n:03}", "Дом Мира", None, None, None, "999 555 0303", None)
        for n in range(1, 300)
    ),
]


@pytest.fixture(scope="module")
def companies(spark):
    schema = (
        "id string, customer_name string, billing_street string, billing_city string, billing_postal_code string,"
        " phone string, website string, start_at timestamp"
    )
    accounts = spark.createDataFrame(
        [(*row, utc(2000 + n, 1, 1)) for n, row in enumerate(ACCOUNTS)], schema
    )
    accounts = accounts.selectExpr(
        "*", "false AS is_deleted", "'' AS billing_state", "'' AS billing_country"
    )
    return {row.customer_id: row for row in resolve_companies(accounts).collect()}


def test_account_match_requires_both_name_and_supporting_attribute(companies):
    ids = [row[0] for row in ACCOUNTS]
    expected = {
        account: min(other for other in ids if other[0] == account[0])
        for account in ids
    }
    assert {account: row.company_id for account, row in companies.items()} == expected


def test_merged_record_uses_latest_populated_values_and_most_complete_address(
    companies,
):
    merged = companies["a2"]
    assert (merged.account_count, merged.company_name, merged.phone) == (
        3,
        "CAFE NORVEL SONS",
        "+999 555 0101",
    )
    assert (merged.billing_street, merged.billing_city, merged.billing_postal_code) == (
        "12 Mill Road",
        "Tarn",
        "100",
    )


def test_entity_resolution_precision_and_recall_against_manual_reviews(
    spark, data_root
):
    tables = LiveTables.open(spark, str(data_root / "sf0.01"))
    address_fields = ("street", "city", "state", "postal_code", "country")
    branch_accounts = tables.feeds.read("crm_branch_accounts").selectExpr(
        "id",
        "false AS is_deleted",
        "name AS customer_name",
        "phone",
        "website",
        "lastmodifieddate AS start_at",
        *(
            f"billing{field.replace('_', '')} AS billing_{field}"
            for field in address_fields
        ),
    )
    resolved = resolve_companies(
        tables.current_accounts.select(branch_accounts.columns).union(branch_accounts)
    )
    company_ids = dict(resolved.select("customer_id", "company_id").collect())
    outcomes = Counter(
        (
            review.same_company,
            company_ids[review.account_id] == company_ids[review.other_account_id],
        )
        for review in tables.feeds.read("crm_match_reviews").collect()
        if review.account_id in company_ids and review.other_account_id in company_ids
    )
    true_pos = outcomes[True, True]
    false_pos = outcomes[False, True]
    false_neg = outcomes[True, False]
    assert (
        true_pos / (true_pos + false_pos) >= 0.9
        and true_pos / (true_pos + false_neg) >= 0.8
    )


def test_every_customer_belongs_to_exactly_one_company(spark, odd_feeds):
    resolved = account_entity_resolution(spark, odd_feeds).collect()
    customers = LiveTables.open(spark, odd_feeds).dim_customer.collect()
    assert sorted(row.customer_id for row in resolved) == sorted(
        row.customer_id for row in customers
    )
    assert all(row.company_id <= row.customer_id for row in resolved)
