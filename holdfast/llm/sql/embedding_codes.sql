-- Two rounds of k-means per part, comparing every part with every entry.
-- Vectors are taken to have one length, a multiple of 16.
WITH kept AS MATERIALIZED (
    SELECT vec_id, label, embedding, len(embedding) // 16 AS width
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), components AS MATERIALIZED (
    SELECT vec_id, place // width AS part, place, floor(256 * x::DOUBLE)::BIGINT AS level
    FROM (
        SELECT vec_id, width, unnest(range(len(embedding))) AS place, unnest(embedding) AS x
        FROM kept
    )
), seeds AS (
    SELECT vec_id, row_number() OVER (ORDER BY vec_id) - 1 AS entry FROM kept QUALIFY entry < 64
), opening_books AS (
    SELECT part, entry, place, level AS centre FROM components JOIN seeds USING (vec_id)
), first_choices AS (
    SELECT vec_id, part, entry, sum((level - centre) * (level - centre)) AS distance
    FROM components JOIN opening_books USING (part, place)
    GROUP BY vec_id, part, entry
    QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY distance, entry) = 1
), moved_books AS (
    SELECT part, entry, place, coalesce(floor(sum(level) / count(level))::BIGINT, centre) AS centre
    FROM opening_books
    LEFT JOIN (FROM components JOIN first_choices USING (vec_id, part)) USING (part, entry, place)
    GROUP BY part, entry, place, opening_books.centre
), second_choices AS (
    SELECT vec_id, part, entry, sum((level - centre) * (level - centre)) AS distance
    FROM components JOIN moved_books USING (part, place)
    GROUP BY vec_id, part, entry
    QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY distance, entry) = 1
), books AS (
    SELECT part, entry, place, coalesce(floor(sum(level) / count(level))::BIGINT, centre) AS centre
    FROM moved_books
    LEFT JOIN (FROM components JOIN second_choices USING (vec_id, part)) USING (part, entry, place)
    GROUP BY part, entry, place, moved_books.centre
), choices AS (
    SELECT vec_id, part, entry, sum((level - centre) * (level - centre)) AS distance
    FROM components JOIN books USING (part, place)
    GROUP BY vec_id, part, entry
    QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY distance, entry) = 1
), coded AS (
    SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code,
        sum(distance)::BIGINT AS error
    FROM choices GROUP BY vec_id
)
SELECT vec_id, code, error, (sum(error) OVER (PARTITION BY label))::BIGINT AS label_error,
    (SELECT sha256(string_agg(centre::TEXT, ',' ORDER BY part, entry, place)) FROM books)
        AS codebooks_sha256
FROM coded JOIN kept USING (vec_id)
