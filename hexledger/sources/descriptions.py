"""What the stored tables and their columns hold, kept as comments in the catalog."""

TABLE_DESCRIPTIONS = {
    "provinces": "Provinces of the lending market with their capital and centre point.",
    "loan_products": "Cash-loan products, one per tenor, with flat annual rate and amount limits.",
    "borrowers": "One row per customer with home province, home point and credit profile.",
    "applications": "Current version of each loan application with its point, device, label and grid cells.",
    "loans": "Snapshot of funded loans with status, outstanding principal and days past due.",
    "repayments": "Installments that fell due, with amounts paid; exact resends removed.",
    "dim_date": "Calendar of the years in which applications arrived, one row per day.",
}

COLUMN_DESCRIPTIONS = {
    "province": "Province name.", "capital": "Capital city of the province.",
    "center_lat": "Latitude of the province centre in degrees.",
    "center_lon": "Longitude of the province centre in degrees.",
    "product_id": "Product key: PROD plus the two-digit tenor.", "product_name": "Product name.",
    "tenor_months": "Loan tenor in months.", "interest_rate_pa": "Flat annual interest rate.",
    "min_amount": "Smallest advertised amount in rupiah.", "max_amount": "Largest advertised amount in rupiah.",
    "customer_id": "Customer key.", "full_name": "Customer name as delivered.", "city": "Home city.",
    "home_lat": "Latitude of the customer's home in degrees.",
    "home_lon": "Longitude of the customer's home in degrees.", "age": "Age in years.",
    "gender": "Gender.", "income_band": "Monthly income band.", "employment_type": "Employment type.",
    "credit_score_band": "Credit score band.", "acquisition_channel": "Channel that acquired the customer.",
    "kyc_status": "Know-your-customer status.", "join_date": "Date the customer joined.",
    "application_id": "Application key.", "application_date": "Date the application was submitted.",
    "event_ts": "Time the applicant submitted, whole seconds without zone.",
    "requested_amount": "Requested amount in rupiah.", "decision": "Decision: approved or rejected.",
    "decision_date": "Date of the decision.", "rejection_reason": "Reason for a rejection.",
    "channel": "Channel of the application.", "app_lat": "Latitude where the applicant was.",
    "app_lon": "Longitude where the applicant was.", "device_id": "Device identifier.",
    "ip_country": "ISO country of the IP address.", "is_fraud": "Investigated fraud label.",
    "fraud_reason": "Fraud pattern named by the investigation.",
    "ingested_at": "Time the row reached the platform.",
    "h3_res7": "H3 cell at resolution 7 holding the application point.",
    "h3_res9": "H3 cell at resolution 9 holding the application point.",
    "loan_id": "Loan key.", "disbursement_date": "Date the loan was paid out.",
    "principal_amount": "Principal in rupiah.", "status": "Status of the loan or installment.",
    "outstanding_principal": "Principal still owed at the snapshot in rupiah.",
    "dpd": "Days past due at the snapshot.", "repayment_id": "Repayment key.",
    "due_date": "Date the installment fell due.", "paid_date": "Date the installment was paid.",
    "installment_amount": "Installment amount in rupiah.",
    "principal_component": "Principal part of the installment.",
    "interest_component": "Interest part of the installment.", "amount_paid": "Amount paid in rupiah.",
}


def column_description(name: str) -> str:
    """The column's description; one without an entry gets a generic sentence rather than none."""
    return COLUMN_DESCRIPTIONS.get(name, f"The {name.replace('_', ' ')} column.")
