SELECT row_seq, parts.* FROM (SELECT row_seq, {{address_parts property_address_full}} AS parts FROM ${feed_rows})
