-- Aggregates over a column and its default.
struct_pack(filled_rows := count(*) - count($1), default_rows := count(*) FILTER ($1 IS NULL OR $1 = $2))
