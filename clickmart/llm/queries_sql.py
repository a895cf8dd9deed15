"""DuckDB equivalents for the parts of the corpus queries that can be expressed in SQL."""

UNIGRAM_SCORES = r"""
WITH tokens AS (
    SELECT
        doc_id,
        -- CRC-32 of the id's digits, bit by bit.
        xor(list_reduce(
            list_transform(split(doc_id::VARCHAR, ''), lambda digit: ascii(digit)::BIGINT),
            lambda crc, byte: list_reduce(
                range(8), lambda rest, _: xor(rest >> 1, (rest & 1) * 3988292384), xor(crc, byte)
            ),
            4294967295
        ), 4294967295) % 5 = 1 AS held_out,
        -- No word holds a space, so a space can stand for the end token.
        unnest(list_append(regexp_extract_all(
            translate(
                coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
            ),
            '[^\x20\x09-\x0D]+'
        ), ' ')) AS token
    FROM documents
),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT
    doc_id,
    held_out,
    count(*) AS n_tokens,
    count(c) AS n_known,
    n AS train_tokens,
    sum(log10((coalesce(c, 0) + 0.5) / (n + 0.5 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, n
"""
