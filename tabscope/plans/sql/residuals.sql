-- Actual price, assessed value as estimate, and their difference.
SELECT listing_id, listed_at, price AS actual, assessed_value AS predicted, assessed_value - price AS residual
FROM home_listings
WHERE price IS NOT NULL AND NOT isnan(price) AND assessed_value IS NOT NULL AND NOT isnan(assessed_value)
