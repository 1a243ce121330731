-- Each active lease with its stored listing.
SELECT lease_id, monthly_rent, listings.* FROM leases JOIN listings USING (property_id) WHERE lease_status = 'active'
