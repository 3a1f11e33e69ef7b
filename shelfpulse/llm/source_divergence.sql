WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM documents
), words AS (
    SELECT doc, lang, source, unnest(regexp_extract_all(folded, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
), kept AS (
    SELECT lang, term, count(*)::HUGEINT AS uses FROM words GROUP BY lang, term HAVING count(DISTINCT doc) >= 3
), lang_shares AS (
    SELECT lang, term, 1 + 1000000000 * (uses + 1) // sum(uses + 1) OVER (PARTITION BY lang) AS q FROM kept
), sources AS (
    SELECT DISTINCT lang, source FROM docs
), counts AS (
    SELECT lang, source, term, q, count(doc)::HUGEINT AS uses
    FROM sources JOIN lang_shares USING (lang) LEFT JOIN words USING (lang, source, term)
    GROUP BY lang, source, term, q
), shares AS (
    SELECT *, 1 + 1000000000 * (uses + 1) // sum(uses + 1) OVER (PARTITION BY lang, source) AS p FROM counts
), sums AS (
    SELECT lang, ours.source, theirs.source AS item, sum((ours.p - theirs.p) * (ours.p - theirs.p) // theirs.p) AS total
    FROM shares ours JOIN shares theirs USING (lang, term)
    GROUP BY lang, ours.source, theirs.source
), parts AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(total, 0)::BIGINT AS value
    FROM sources JOIN (SELECT lang, source AS item FROM sources) USING (lang) LEFT JOIN sums USING (lang, source, item)
    WHERE source <> item
    UNION ALL
    SELECT lang, source, 'term', term, ((p - q) * (p - q) // q)::BIGINT FROM shares WHERE uses > 0 AND p > q
)
SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM parts
QUALIFY part = 'pair' OR rank <= 200
