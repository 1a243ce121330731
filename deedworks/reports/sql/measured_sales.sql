-- Completed sales with a price and a size.
SELECT *, paid / square_footage AS unit_price FROM ${sales_of_homes}
WHERE status = 'completed' AND paid > 0 AND square_footage > 0
