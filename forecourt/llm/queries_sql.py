"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

TEXTS_WITHOUT_REPEATED_LINES = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, (generate_subscripts(parts, 1) - 1)::INT AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), filled AS (
    SELECT doc_id, number, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare
    FROM lines WHERE bare <> ''
), windows AS (
    SELECT doc_id, number AS first, lead(number, 2) OVER w AS last,
           [bare, lead(bare) OVER w, lead(bare, 2) OVER w] AS three
    FROM filled WINDOW w AS (PARTITION BY doc_id ORDER BY number) QUALIFY last IS NOT NULL
), covered AS (
    SELECT DISTINCT doc_id, unnest(range(first, last + 1))::INT AS number
    FROM (SELECT * FROM windows QUALIFY row_number() OVER (PARTITION BY three ORDER BY doc_id, first) > 1)
), runs AS (
    SELECT doc_id, {'start': min(number), 'end': max(number) + 1} AS span
    FROM (SELECT *, number - row_number() OVER (PARTITION BY doc_id ORDER BY number) AS run FROM covered)
    GROUP BY doc_id, run
), cleaned AS (
    SELECT doc_id, count(*) AS n_lines, count(covered.number) AS n_removed,
           coalesce(string_agg(line, chr(10) ORDER BY lines.number) FILTER (covered.number IS NULL), '') AS text
    FROM lines LEFT JOIN covered USING (doc_id, number) GROUP BY doc_id
)
SELECT doc_id, cleaned.text, coalesce(n_lines, 0)::INT AS n_lines, coalesce(n_removed, 0)::INT AS n_removed,
       coalesce(spans, []) AS removed_spans
FROM documents LEFT JOIN cleaned USING (doc_id)
LEFT JOIN (SELECT doc_id, list(span ORDER BY span) AS spans FROM runs GROUP BY doc_id) USING (doc_id)
"""

# The leading columns of the WARC round-trip query, ``warc_captures``.
PAGE_PAYLOADS = """
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN original < page_id THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN original < page_id THEN original END AS refers_to
FROM (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
           CASE WHEN strlen(html) >= 100 THEN min(page_id) OVER (PARTITION BY html) END AS original
    FROM pages
)
"""
