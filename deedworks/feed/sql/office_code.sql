-- The code for an office name.
left(replace(replace(replace($1, ' ', ''), 'Zelvora', 'ZE'), 'Estates', ''), 10)
