"""Person queries and client account registration."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.functions.dates import calendar_age, resolve_date
from matinee.operators.groups import first_per_key
from matinee.operators.joins import flag_matches
from matinee.plans.requests import get_calls_by_type
from matinee.sources.extracts import BUSINESS_DATE
from matinee.sources.warehouse import Warehouse

# Gender code for "woman" in the person table.
WOMAN = "no"


def people_older_than(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    gender: str = WOMAN,
    age: int = 25,
    today: dt.date | None = BUSINESS_DATE,
) -> DataFrame:
    """Return people of the given ``gender`` who are older than ``age`` in calendar years."""
    today = resolve_date(today)
    return (
        Warehouse(spark, data_dir, warehouse_dir)
        .table("person")
        .filter(F.col("gender") == gender)
        .select(
            "person_id", "person_name", calendar_age("birth_date", today).alias("age")
        )
        .filter(F.col("age") > age)
    )


def get_new_accounts(calls: DataFrame, clients: DataFrame) -> DataFrame:
    """Return the first checkout call of each person without an account, including the password."""
    first_calls = first_per_key(
        calls.dropna(subset="person_id"), "person_id", "call_id"
    )
    return first_calls.join(clients.select("person_id"), "person_id", "left_anti")


def register_clients(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Create an account from the first checkout call of each person who does not have one.

    The password is written only to the client table. Returns all accounts created so far.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    table = warehouse.table
    accounts = get_new_accounts(
        get_calls_by_type(table("routine_call"), "checkout"), table("client")
    )
    report = accounts.select("person_id", "call_id", "username", "phone")
    with warehouse.release() as release:
        release.append("client", accounts)
        release.append(
            "opened_account",
            flag_matches(report, table("person"), "person_id", "known_person"),
        )
    return table("opened_account")
