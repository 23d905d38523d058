WITH lines AS (
    SELECT doc_id, source, line, trim(line, ' ' || chr(9) || chr(13)) AS compared, place
    FROM (
        SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
        FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents)
    )
), sites AS (
    SELECT source, count(*) AS site_pages FROM documents GROUP BY source
), boilerplate AS (
    SELECT lines.source, compared
    FROM lines JOIN sites ON lines.source IS NOT DISTINCT FROM sites.source
    WHERE compared <> ''
    GROUP BY lines.source, compared, site_pages
    HAVING count(DISTINCT doc_id) >= 3 AND count(DISTINCT doc_id) / site_pages > 0.05
), cleaned AS (
    SELECT doc_id, string_agg(line, chr(10) ORDER BY place) AS text
    FROM lines ANTI JOIN boilerplate
        ON lines.source IS NOT DISTINCT FROM boilerplate.source AND lines.compared = boilerplate.compared
    GROUP BY doc_id
)
SELECT *, length(text) AS n_chars
FROM (
    SELECT doc_id, CASE WHEN documents.text IS NOT NULL THEN coalesce(cleaned.text, '') END AS text, lang, source
    FROM documents LEFT JOIN cleaned USING (doc_id)
)
