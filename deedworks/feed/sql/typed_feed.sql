-- The feed with its numbers, dates, names and statuses read.
SELECT *,
    IF(final_amount <> 0, final_amount, offered) AS price,
    coalesce(transaction_id <> '' AND transaction_type IN ('sale', 'rental') AND price > 0, false) AS is_deal
FROM (
    SELECT *,
        {{amount listing_agent_commission_rate}} AS rate,
        {{amount list_price}} AS asking,
        {{amount final_price}} AS final_amount,
        {{amount offer_amount}} AS offered,
        {{amount commission_total}} AS total,
        {{amount appraisal_amount}} AS appraised,
        {{amount monthly_rent}} AS rent,
        {{amount security_deposit}} AS deposit,
        {{amount marketing_spend}} AS spend,
        TRY_CAST(trunc(TRY_CAST({{numeral square_feet}} AS DOUBLE)) AS INTEGER) AS area,
        {{day listing_date}} AS listed_on,
        {{day offer_date}} AS offered_on,
        {{day accepted_date}} AS accepted_on,
        {{day closing_date}} AS closing_on,
        {{day inspection_date}} AS inspected_on,
        nullif({{trimmed string_split(client_buyer_info, ' | ')[1]}}, '') AS buyer,
        nullif({{trimmed string_split(client_seller_info, ' | ')[1]}}, '') AS seller,
        IF(status_current IN ('SOLD', 'RENTED', 'PENDING'), lower(status_current), 'active') AS listing_status,
        IF(status_current IN ('SOLD', 'RENTED'), 'completed', IF(status_current = 'PENDING', 'in_escrow', 'pending'))
            AS deal_status
    FROM ${feed_rows}
)
