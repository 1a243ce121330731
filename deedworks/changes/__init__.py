"""Change processing: close listings, book commissions for completed deals and create clients from converted leads."""
