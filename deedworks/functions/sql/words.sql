-- The words of a text.
regexp_extract_all($1, '[^\s\v\x85\pZ]+')
