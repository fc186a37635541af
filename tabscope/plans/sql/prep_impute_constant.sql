-- Integer gaps of card_payments filled with 0.
SELECT txn_ref, ingest_ts, coalesce(installments, 0) AS installments, coalesce(customer_age, 0) AS customer_age,
       coalesce(tenure_days, 0) AS tenure_days
FROM card_payments
