-- ln(1 + max(x, 0)) of txn_value and tenure_days; NaN becomes null.
SELECT txn_ref, ingest_ts,
       CASE WHEN txn_value IS NULL OR isnan(txn_value) THEN NULL ELSE ln(1 + greatest(txn_value, 0)) END AS txn_value,
       CASE WHEN tenure_days IS NULL THEN NULL ELSE ln(1 + greatest(tenure_days, 0)) END AS tenure_days
FROM card_payments
