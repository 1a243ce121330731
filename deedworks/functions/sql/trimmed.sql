-- Text without Unicode white space at its ends.
regexp_replace($1, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
