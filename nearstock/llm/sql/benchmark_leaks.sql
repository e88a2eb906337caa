WITH items AS (
    SELECT DISTINCT item_id, text, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words FROM benchmark
), wanted AS (
    SELECT DISTINCT item_id, text, least(len(words), 5) AS width, array_to_string(words[i : i + 4], ' ') AS shingle
    FROM items, unnest(range(1, greatest(len(words) - 3, 2))) AS starts (i)
    WHERE len(words) > 0
), texts AS (
    SELECT doc_id, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words FROM documents
), present AS (
    SELECT DISTINCT doc_id,
        unnest(list_transform(range(1, len(words) - width + 2), lambda i: array_to_string(words[i : i + width - 1], ' '))) AS shingle
    FROM texts, (SELECT DISTINCT width FROM wanted)
), sized AS (
    SELECT *, (count(*) OVER (PARTITION BY item_id, text))::INTEGER AS item_shingles FROM wanted
)
SELECT doc_id, item_id, count(*) AS shared, item_shingles, count(*) / item_shingles AS containment
FROM present JOIN sized USING (shingle)
GROUP BY doc_id, item_id, text, item_shingles
HAVING 100 * count(*) >= 80 * item_shingles
