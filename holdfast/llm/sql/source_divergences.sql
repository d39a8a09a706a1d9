WITH texts AS (
    SELECT row_number() OVER () AS document, coalesce(lang, '') AS lang,
           coalesce(source, '') AS source, coalesce(text, '') AS text
    FROM documents
), uses AS (
    SELECT document, lang, source, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x40\x5B-\x60\x7B-\x7F]+'
    )) AS term
    FROM texts
), kept AS (
    SELECT lang, term FROM uses GROUP BY ALL HAVING count(DISTINCT document) >= 3
), counts AS (
    SELECT lang, source, term, count(document)::HUGEINT AS n
    FROM (SELECT DISTINCT lang, source FROM texts)
    JOIN kept USING (lang) LEFT JOIN uses USING (lang, source, term)
    GROUP BY ALL
), shares AS (
    SELECT *, 1 + 1000000000 * (n + 1) // sum(n + 1) OVER (PARTITION BY lang, source) AS p FROM counts
), usual AS (
    SELECT lang, term, 1 + 1000000000 * (n + 1) // sum(n + 1) OVER (PARTITION BY lang) AS q
    FROM (SELECT lang, term, sum(n) AS n FROM counts GROUP BY ALL)
), findings AS (
    SELECT lang, a.source, 'pair' AS part, b.source AS item, (
        SELECT coalesce(sum((x.p - y.p) * (x.p - y.p) // y.p), 0)
        FROM shares AS x JOIN shares AS y USING (lang, term)
        WHERE x.lang = a.lang AND x.source = a.source AND y.source = b.source
    ) AS value
    FROM (SELECT DISTINCT lang, source FROM texts) AS a
    JOIN (SELECT DISTINCT lang, source FROM texts) AS b USING (lang)
    WHERE a.source != b.source
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q
    FROM shares JOIN usual USING (lang, term) WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM findings
QUALIFY part = 'pair' OR rank <= 200
