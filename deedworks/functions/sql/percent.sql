-- A percentage to two places.
{{rounded 100 * $1; $2; 2}}
