-- Each sale deal, of any status, with its stored listing.
SELECT transaction_id, status, offer_date, closing_date, transaction_amount AS paid, listings.*
FROM deals JOIN listings USING (property_id) WHERE transaction_type = 'sale'
