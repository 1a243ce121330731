-- Every named buyer and seller as the client that they would be. `given` is the email that a buyer gave.
SELECT row_seq, side, parts[1] AS full_name,
    IF(len(contact) >= 2, nullif(replace(contact[1], parts[1] || ': ', ''), ''), NULL) AS given,
    coalesce(given, replace(lower(parts[1]), ' ', '.') || '@email.example') AS email,
    coalesce(nullif(contact[2], ''), '(000) 000-0000') AS phone,
    IF(transaction_type = 'sale', side, IF(side = 'buyer', 'renter', 'landlord')) AS role_type,
    IF(parts[2] <> '', 'Profession: ' || parts[2] || '. ' || coalesce(parts[4], 'None'), parts[4]) AS notes
FROM (SELECT *, IF(side = 'buyer', string_split(client_contact_details, ' | '), NULL) AS contact FROM ${named_parties})
