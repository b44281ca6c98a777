"""Client account statements built from the invoice ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.functions.arithmetic import coalesce_zero, to_decimal38
from matinee.operators.running import with_running_aggregates
from matinee.plans.checkout.returning import check_out_to_ledger
from matinee.sources.warehouse import Warehouse

STATEMENT_TABLE = "client_statement"


def client_statements(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Post pending checkouts to the invoice ledger, then return every client's invoices.

    Calls are processed once each, as in ``checkout_returning_customers``. Statements cover both
    existing and new invoices. They are rebuilt from the published ledger only if it has changed
    since they were last written.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    check_out_to_ledger(warehouse)
    if (
        warehouse.changed_in.get(STATEMENT_TABLE, 0)
        < warehouse.changed_in["booked_invoice"]
    ):
        with warehouse.release() as release:
            release.replace(
                STATEMENT_TABLE,
                build_statement_lines(warehouse.table("booked_invoice")),
            )
    return warehouse.table(STATEMENT_TABLE)


def build_statement_lines(invoices: DataFrame) -> DataFrame:
    """Return each person's invoices with the days since their previous one and cumulative spend.

    Invoices without a person are dropped. The rest are ordered by date (nulls last), then by id.
    A person with many invoices is split across tasks to avoid skew.
    """
    columns = ["invoice_id", "person_id", "invoice_date", "total"]
    client_invoices = invoices.dropna(subset="person_id").select(
        *columns, F.isnull("invoice_date").alias("undated")
    )
    return with_running_aggregates(
        client_invoices,
        "person_id",
        ["undated", "invoice_date", "invoice_id"],
        sums={"spent_before": to_decimal38("total")},
        lasts={"previous_date": F.col("invoice_date")},
    ).select(
        *columns,
        F.datediff("invoice_date", "previous_date").alias("days_since"),
        (F.col("spent_before") + coalesce_zero("total"))
        .cast("long")
        .alias("spent_so_far"),
    )
