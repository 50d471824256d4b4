"""DuckDB equivalents of the queries in ``simrec.llm.queries`` that can be expressed in SQL."""

_LOWER_CASED = """
translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""

_NORMAL_WORDS = (
    rf"regexp_extract_all({_LOWER_CASED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

WARC_ROUND_TRIP = """
SELECT page_id, payload_bytes, payload_digest,
       if(payload_bytes >= 100 AND page_id > original, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', original, NULL) AS refers_to
FROM (SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
             sha256(coalesce(html, '')) AS payload_digest,
             min(page_id) OVER (PARTITION BY payload_digest) AS original
      FROM pages)"""

BENCHMARK_CONTAMINATION = f"""
WITH texts AS (SELECT doc_id, {_NORMAL_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_NORMAL_WORDS} AS words, least(len(words), 10) AS size FROM benchmark),
wanted AS (
    SELECT item_id, size,
           unnest([words[n : n + size - 1] FOR n IN range(1, len(words) - size + 2)]) AS run
    FROM items WHERE size > 0),
runs AS (
    SELECT doc_id, unnest(range(len(words))) AS start,
           unnest([words[n + 1 : n + 10] FOR n IN range(len(words))]) AS ahead
    FROM texts),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS place
    FROM (SELECT doc_id, start, ahead[:size] AS run FROM runs, (SELECT DISTINCT size FROM wanted))
    JOIN wanted USING (run))
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words"""

REPEATED_PASSAGES = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents),
places AS (
    SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word,
           unnest([words[n + 1 : n + 13] FOR n IN range(len(words))]) AS run
    FROM texts),
removed AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 13)) AS place, true AS gone
    FROM (FROM places WHERE len(run) = 13 QUALIFY doc_id > min(doc_id) OVER (PARTITION BY run)))
SELECT doc_id, count(word) AS n_words, count(gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (gone IS NULL), ''))
           AS kept_sha256
FROM documents LEFT JOIN places USING (doc_id) LEFT JOIN removed USING (doc_id, place)
GROUP BY doc_id"""
