SELECT row_seq, rate AS listing_agent_commission_rate, asking AS list_price, final_amount AS final_price,
    offered AS offer_amount, total AS commission_total, appraised AS appraisal_amount, rent AS monthly_rent,
    deposit AS security_deposit, spend AS marketing_spend, area AS square_feet, listed_on AS listing_date,
    offered_on AS offer_date, accepted_on AS accepted_date, closing_on AS closing_date, inspected_on AS inspection_date,
    CAST(
        len(list_filter([
            f.listing_agent_commission_rate, f.list_price, f.final_price, f.offer_amount, f.commission_total,
            f.appraisal_amount, f.monthly_rent, f.security_deposit, f.marketing_spend, f.square_feet, f.listing_date,
            f.offer_date, f.accepted_date, f.closing_date, f.inspection_date], lambda field: field <> ''))
        - list_count([rate, asking, final_amount, offered, total, appraised, rent, deposit, spend, area])
        - list_count([listed_on, offered_on, accepted_on, closing_on, inspected_on])
    AS INTEGER) AS unreadable_fields
FROM ${typed_feed} AS f
