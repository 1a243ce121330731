-- Aggregates over a reference, the referring row's id and the parent's ids.
struct_pack(
    rows_checked := count($1),
    orphan_rows := count($1) FILTER ($1 NOT IN $3),
    orphan_values := count(DISTINCT $1) FILTER ($1 NOT IN $3),
    first_orphan_row_id := min($2) FILTER ($1 IS NOT NULL AND $1 NOT IN $3)
)
