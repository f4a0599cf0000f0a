-- The canceled orders of sellers known not to be test accounts.
-- uses: canceled_orders
SELECT *
FROM canceled_orders
WHERE customer_id IN (SELECT id FROM sellers WHERE is_test_account = 0)
