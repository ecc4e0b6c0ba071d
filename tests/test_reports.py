import datetime as dt
import decimal

from pyspark.sql import functions as F

from fleetsnap.plans.documents import invoice_arrays
from fleetsnap.plans.reports import exposure, parents

D = dt.date(2025, 4, 30)


def test_exposure_rolls_up_to_tops_and_routes_unknown_to_null(spark):
    clients = spark.createDataFrame(
        [(D, "0000001", None), (D, "0000002", "0000001"), (D, "0000003", "0000002"),
         (D, "0000004", "0000005"), (D, "0000005", "0000004"), (D, "0000006", None)],
        "CALC_DT date, CLIENTID string, PARENTCLIENTID string")
    invoices = spark.createDataFrame(
        [(D, 3, decimal.Decimal("10.00")), (D, 3, decimal.Decimal("10.00")), (D, 1, decimal.Decimal("1.50")),
         (D, 4, decimal.Decimal("7.00")), (D, 99, decimal.Decimal("2.00")), (D, None, decimal.Decimal("1.00"))],
        "CALC_DT date, CLIENTNUMBER bigint, ASSETINVOICEOPENAR decimal(8,2)")
    got = {r.TOP_CLIENTID: (r.CLIENTS, str(r.OPEN_AR)) for r in exposure(parents(clients), invoices).collect()}
    assert got == {"0000001": (3, "21.50"), "0000006": (1, "0.00"), None: (0, "10.00")}


def test_invoice_arrays_sorted_with_nulls_first(spark):
    rows = [(D, 5, 7, 3, None), (D, 5, 7, 1, dt.date(2025, 1, 2)), (D, 5, 7, 1, None), (D, 5, 7, None, None)]
    inv = spark.createDataFrame(rows, "CALC_DT date, ASSETNUMBER bigint, CLIENTNUMBER bigint, "
                                      "INVOICENUMBER bigint, INVOICEDATE date")
    arr = invoice_arrays(inv, ["INVOICENUMBER", "INVOICEDATE"]).select(F.col("INVOICES")).first()[0]
    assert [tuple(x) for x in arr] == [(None, None), (1, None), (1, dt.date(2025, 1, 2)), (3, None)]
