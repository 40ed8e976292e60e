"""Tests for customer identity resolution. All names and contact details are synthetic."""

from tests.building import make_customer, make_dataframe, make_sale, values
from tests.comparing import assert_matches, parametrize_queries
from tillhouse.identity import queries, sql
from tillhouse.identity.accounts import link_accounts
from tillhouse.identity.matching import match_customers
from tillhouse.identity.tills import match_accounts
from tillhouse.sources.parquet_store import read_table
from tillhouse.tables import BRONZE, CUSTOMERS, TILL_ACCOUNTS


@parametrize_queries(
    {
        queries.recover_unknown_customers: sql.RECOVERED_CUSTOMERS,
        queries.link_customer_accounts: sql.LINKED_ACCOUNTS,
    }
)
def test_identity_query_matches_reference_sql(spark, data_dir, duck, query, statement):
    assert_matches(query(spark, data_dir), duck.sql(statement))


def test_accounts_link_transitively_by_email_and_phone(spark):
    chained_sales = [
        make_sale(
            customer_id=n,
            email=f"m{n // 2}@shop.example",
            phone=f"555{(n + 1) // 2:07d}",
        )
        for n in range(40)
    ]
    unlinked_sales = [
        make_sale(customer_id=n, email="none", phone="0000000000") for n in (50, 51)
    ]
    linked_df = link_accounts(
        make_dataframe(spark, BRONZE, chained_sales + unlinked_sales)
    )

    expected = [(n, 0, 40) for n in range(40)] + [(50, 50, 1), (51, 51, 1)]
    assert values(linked_df, "customer_id", "person_id", "accounts") == expected


def test_customers_match_on_fuzzy_name_and_shared_contact_details(spark):
    customers = [
        make_customer(1, name="Zoë O'Hara", email="zoe.ohara@shop.example"),
        make_customer(2, name="OHARA ZOE", email="ZoeOHara+deals@shop.example"),
        make_customer(3, name="Jonathan Pike", address="5 Elm Street"),
        make_customer(4, name="Jonahtan Pike", address="5 elm st."),
        make_customer(5, name="Jonathan Pyke", phone=make_customer(3)["phone"]),
        make_customer(6, name="Mary Ash", email="m@shop.example", phone="5551234567"),
        make_customer(7, name="Mary Birch", email="m@shop.example", phone="5551234567"),
    ]
    matched_df = match_customers(make_dataframe(spark, CUSTOMERS, customers))

    assert values(
        matched_df, "customer_key", "person_key", "members", "matched_on"
    ) == [
        (1, 1, 2, ["name and e-mail"]),
        (2, 1, 2, ["name and e-mail"]),
        (3, 3, 3, ["name and address", "name and phone"]),
        (4, 3, 3, ["name and address"]),
        (5, 3, 3, ["name and phone"]),
        (6, 6, 2, ["e-mail and phone"]),
        (7, 6, 2, ["e-mail and phone"]),
    ]


def test_shared_name_household_or_placeholders_alone_do_not_match(spark):
    household = {"address": "9 Oak Lane", "phone": "5559999999"}
    placeholders = {
        "name": "unknown",
        "email": "unknown",
        "address": "unknown",
        "phone": "0000000000",
    }
    customers = [
        make_customer(1, name="John Smithson"),
        make_customer(2, name="John Smithson"),
        make_customer(3, name="Tim Lee", **household),
        make_customer(4, name="Tom Lee", **household),
        make_customer(5, **placeholders),
        make_customer(6, **placeholders),
        make_customer(7, name="Tim Lee", customer_id="Unknown_Customer", **household),
    ]
    assert match_customers(make_dataframe(spark, CUSTOMERS, customers)).isEmpty()


def test_many_duplicate_customers_resolve_to_one_person(spark, as_if_large):
    customers = [make_customer(key, phone="5551234567") for key in range(300)]
    matched_df = match_customers(make_dataframe(spark, CUSTOMERS, customers))

    assert values(matched_df, "person_key", "members") == [(0, 300)] * 300


def test_matched_customers_have_consistent_group_key_and_size(spark, data_dir):
    matched_rows = queries.match_similar_customers(spark, data_dir).collect()
    for customer in matched_rows:
        group_keys = [
            other.customer_key
            for other in matched_rows
            if other.person_key == customer.person_key
        ]
        assert (customer.person_key, customer.members) == (
            min(group_keys),
            len(group_keys),
        )
        assert customer.members > 1


def test_till_accounts_match_customers_but_not_on_household_or_name_alone(
    spark, as_if_large
):
    household = {
        "email": "pike@shop.example",
        "phone": "5551234567",
        "address": "5 Elm Street",
    }
    shop_phone = {"phone": "5550009999"}
    new_email = {"email": "new@shop.example"}
    placeholders = {
        "email": "UNKNOWN",
        "address": " ",
        "phone": "0000000000",
        "zipcode": "000000",
    }
    existing_customers = [
        make_customer(1, name="Jonathan Pike", zipcode="012345", **household),
        make_customer(2, name="Mary Ashdown", **shop_phone),
        make_customer(3, name="Ruth Alder", **placeholders),
        make_customer(4, name="Tim Lee", customer_id="Unknown_Customer"),
    ]
    accounts = [
        make_customer(
            101,
            name="PIKE JONAHTAN ",
            address="5 elm st.",
            zipcode="12345",
            **new_email,
        ),
        make_customer(102, name="Jonathan Pike", **new_email),
        make_customer(103, name="Harriet Pike", zipcode="012345", **household),
        make_customer(104, name="Hariet Pike", phone=household["phone"]),
        make_customer(105, name="Mary Ashdown", **shop_phone),
        make_customer(106, name="Ruth Alder", **placeholders),
        make_customer(107, name=None, **household),
        make_customer(108, name="Tim Lee", phone=make_customer(4)["phone"]),
        make_customer(109, name="Jonathan Pike", customer_key=1),
        *[
            make_customer(key, name=f"Visitor {chr(key - 13) * 3}", **shop_phone)
            for key in range(110, 122)
        ],
    ]
    matched_df = match_accounts(
        make_dataframe(spark, TILL_ACCOUNTS, accounts),
        make_dataframe(spark, CUSTOMERS, existing_customers),
    )

    columns = (
        "person_key",
        "accounts",
        "stored_customer_key",
        "stored_customers",
        "matched_on",
    )
    assert values(matched_df, "customer_key", *columns) == [
        (1, 1, 1, None, 0, []),
        (101, 101, 2, 1, 1, ["address", "e-mail"]),
        (102, 101, 2, 1, 1, ["e-mail"]),
        (103, 103, 2, None, 0, ["phone"]),
        (104, 103, 2, None, 0, ["phone"]),
        *[(key, key, 1, None, 0, []) for key in range(105, 122) if key != 109],
    ]


def test_match_accounts_returns_no_rows_for_empty_input(spark):
    assert match_accounts(
        make_dataframe(spark, TILL_ACCOUNTS, []), make_dataframe(spark, CUSTOMERS, [])
    ).isEmpty()


def test_till_accounts_appear_once_with_consistent_group_key_and_size(
    spark, sample_dir
):
    matched_rows = queries.match_till_accounts(spark, sample_dir).collect()
    account_keys = values(read_table(spark, sample_dir, TILL_ACCOUNTS), "customer_key")

    assert sorted(account.customer_key for account in matched_rows) == account_keys
    assert any(account.stored_customer_key for account in matched_rows)
    for account in matched_rows:
        group_keys = [
            other.customer_key
            for other in matched_rows
            if other.person_key == account.person_key
        ]
        assert (account.person_key, account.accounts) == (
            min(group_keys),
            len(group_keys),
        )
