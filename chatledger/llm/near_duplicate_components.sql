WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest([
            array_to_string(words[n:n + 3], ' ') FOR n IN range(1, greatest(len(words) - 2, 2))
        ]) AS shingle
    FROM split WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT one.doc_id, other.doc_id AS other_id
    FROM sized one JOIN sized other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other_id FROM documents
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON reached.other_id = links.doc_id
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = reached.doc_id) AS n_shingles,
    min(other_id) AS component_id
FROM reached GROUP BY doc_id
