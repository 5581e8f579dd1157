"""Reading headed CSV with declared schemas; hot keys do not change results."""

import os
import uuid
from decimal import Decimal

from ledgerlake.plans.reports import category_lookup
from ledgerlake.session import shared_root
from ledgerlake.sources import schemas
from ledgerlake.sources.raw import read_raw


def test_csv_with_bom_crlf_and_leading_zeros(spark):
    folder = f"{shared_root(spark)}/tests/csv-{uuid.uuid4().hex[:8]}".replace("file:", "")
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, "category_translation.csv")
    # made-up category rows; the first key carries a byte-order mark
    with open(path, "wb") as f:
        f.write("\ufeffproduct_category_name,product_category_name_english\r\n".encode("utf-8"))
        f.write("\ufeffbeleza_saude,health_beauty\r\n cama ,Bed \r\nCAMA,bedding\r\n".encode("utf-8"))
    df = read_raw(spark, path, schemas.CATEGORY_TRANSLATION)
    assert df.count() == 3
    lookup = {r[0]: r[1] for r in category_lookup(df).collect()}
    assert lookup == {"BELEZA_SAUDE": "health_beauty", "CAMA": "Bed"}
    cust = os.path.join(folder, "raw_customers.csv")
    with open(cust, "w") as f:
        f.write("customer_id,customer_unique_id,customer_city,customer_state,customer_zip_code_prefix\n")
        f.write("c1,u1,santos,sp,01234\n")
    row = read_raw(spark, cust, schemas.RAW_CUSTOMERS).first()
    assert row["customer_zip_code_prefix"] == "01234"
    pay = os.path.join(folder, "raw_payments.csv")
    with open(pay, "w") as f:
        f.write("order_id,payment_sequential,payment_type,payment_installments,payment_value\n")
        f.write("o1,1,boleto,,12345678.90\n")
    row = read_raw(spark, pay, schemas.RAW_PAYMENTS).first()
    assert row["payment_value"] == Decimal("12345678.90") and row["payment_installments"] is None
