-- Each named buyer and seller with the trimmed pieces of their text.
SELECT *
FROM (
    SELECT row_seq, side, transaction_type, client_contact_details,
        list_transform(string_split(IF(side = 'buyer', client_buyer_info, client_seller_info), ' | '),
                       lambda part: {{trimmed part}}) AS parts
    FROM (SELECT *, unnest(['buyer', 'seller']) AS side FROM ${feed_rows})
)
WHERE parts[1] <> ''
