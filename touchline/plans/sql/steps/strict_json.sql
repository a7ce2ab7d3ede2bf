-- `text` as JSON, or null. DuckDB's cast alone would let trailing commas, NaN and Infinity pass.
CASE WHEN NOT regexp_matches(
    regexp_replace(text, '"([^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf'
) THEN try_cast(text AS JSON) END
