WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS number, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT number, unnest(range(1, len(words) - 33)) AS start,
           unnest([array_to_string(words[i : i + 34], ' ') FOR i IN range(1, len(words) - 33)]) AS phrase
    FROM texts
), removed AS (
    SELECT DISTINCT number, unnest(range(start, start + 35)) AS place
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY phrase) > 1)
), kept AS (
    SELECT number, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS content
    FROM (SELECT number, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS place FROM texts)
    ANTI JOIN removed USING (number, place)
    GROUP BY number
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(content, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (number)
