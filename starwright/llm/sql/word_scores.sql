-- Per document, its log10 probability under the smoothed word counts of the training documents.
-- The held-out fifth is chosen by the CRC-32 of the id's digits, which is computed here bit by bit.
WITH digits AS (
    SELECT doc_id, flatten([[(ascii(digit)::BIGINT >> place) & 1 FOR place IN range(8)]
                            FOR digit IN string_split(doc_id::VARCHAR, '')]) AS bits
    FROM documents
), folds AS MATERIALIZED (
    SELECT doc_id,
           xor(list_reduce(bits, lambda crc, bit: xor(crc >> 1, 3988292384 * (xor(crc, bit) & 1)), 4294967295),
               4294967295) % 5 = 1 AS held_out,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS body
    FROM documents JOIN digits USING (doc_id)
), tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(body, '[^\x20\x09-\x0D]+'), ' ')) AS token
    FROM folds
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS distinct_tokens FROM counts
), sums AS (
    SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, sum(log10(coalesce(seen, 0) + 0.5)) AS logs
    FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id, held_out
)
SELECT doc_id, held_out, n_tokens, n_known, train_tokens,
       logs - n_tokens * log10(train_tokens + 0.5 * (distinct_tokens + 1)) AS base_score
FROM sums, totals
