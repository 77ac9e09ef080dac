WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 11)) AS start,
        unnest([array_to_string(words[n:n + 12], ' ') FOR n IN range(1, len(words) - 11)])
            AS passage
    FROM split
), repeated AS (
    SELECT doc_id, start FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)
), removed AS (
    SELECT doc_id, list_distinct(flatten(list(range(start, start + 13)))) AS places
    FROM repeated GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(len(places), 0) AS n_removed,
    sha256(coalesce(array_to_string(
        [words[n] FOR n IN range(1, len(words) + 1) IF NOT list_contains(coalesce(places, []), n)],
        ' '), '')) AS kept_sha256
FROM split LEFT JOIN removed USING (doc_id)
