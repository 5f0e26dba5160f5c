-- Per document, how many secrets each base rule finds.
WITH matches AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(
               body, '(?i)(password|passwd|secret|token|api_?key)["'']?\x20*[:=]\x20*["'']?([A-Za-z0-9+/_.=-]+)', 2
           ) AS assigned
    FROM documents
)
SELECT doc_id, len([found FOR found IN assigned IF length(found) >= 8]) AS n_assign,
       len([found FOR found IN regexp_extract_all(body, 'AKIA[A-Z0-9]+') IF length(found) >= 16]) AS n_access,
       len([found FOR found IN regexp_extract_all(body, '[0-9a-f]+') IF length(found) >= 32]) AS n_hex
FROM matches
