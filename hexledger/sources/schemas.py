"""Declared schemas of the raw lending tables, as the source systems deliver them."""

from pyspark.sql.types import (BooleanType, DateType, DoubleType, LongType, StringType,
                               StructField, StructType, TimestampNTZType)


def _schema(*cols):
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


S, L, D, DT, TS, B = StringType(), LongType(), DoubleType(), DateType(), TimestampNTZType(), BooleanType()

PROVINCES = _schema(("province", S), ("capital", S), ("center_lat", D), ("center_lon", D))

LOAN_PRODUCTS = _schema(("product_id", S), ("product_name", S), ("tenor_months", L),
                        ("interest_rate_pa", D), ("min_amount", L), ("max_amount", L))

BORROWERS = _schema(("customer_id", S), ("full_name", S), ("province", S), ("city", S),
                    ("home_lat", D), ("home_lon", D), ("age", L), ("gender", S),
                    ("income_band", S), ("employment_type", S), ("credit_score_band", S),
                    ("acquisition_channel", S), ("kyc_status", S), ("join_date", DT))

APPLICATIONS = _schema(("application_id", S), ("customer_id", S), ("product_id", S),
                       ("application_date", DT), ("event_ts", TS), ("requested_amount", L),
                       ("decision", S), ("decision_date", DT), ("rejection_reason", S),
                       ("channel", S), ("app_lat", D), ("app_lon", D), ("device_id", S),
                       ("ip_country", S), ("is_fraud", B), ("fraud_reason", S),
                       ("ingested_at", TS))

LOANS = _schema(("loan_id", S), ("application_id", S), ("customer_id", S), ("product_id", S),
                ("disbursement_date", DT), ("principal_amount", L), ("tenor_months", L),
                ("interest_rate_pa", D), ("status", S), ("outstanding_principal", L), ("dpd", L))

REPAYMENTS = _schema(("repayment_id", S), ("loan_id", S), ("due_date", DT), ("paid_date", DT),
                     ("installment_amount", L), ("principal_component", L),
                     ("interest_component", L), ("amount_paid", L), ("status", S))

RAW = {
    "provinces": PROVINCES,
    "loan_products": LOAN_PRODUCTS,
    "borrowers": BORROWERS,
    "applications": APPLICATIONS,
    "loans": LOANS,
    "repayments": REPAYMENTS,
}

# Key column of each table whose key must be unique and non-NULL.
KEYS = {
    "provinces": "province",
    "loan_products": "product_id",
    "borrowers": "customer_id",
    "loans": "loan_id",
}
