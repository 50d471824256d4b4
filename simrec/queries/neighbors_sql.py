"""DuckDB reference SQL for the exact searches in ``simrec.queries.neighbors``."""

from simrec.queries.keywords_sql import KEYWORD_ITEM_VECTORS
from simrec.queries.standard_sql import (
    CATEGORY_MEMBERS,
    COSINE,
    INSTALL_COUNTS,
    IS_USABLE,
    PACKAGE_NEIGHBORS,
    USABLE_PACKAGES,
    VECTOR_MEAN,
    WELL_FORMED_WORDS,
    top_k_neighbors,
    segment_neighbors,
)

COSINE_NEIGHBORS = (
    f"SELECT item AS pak_id, rank, neighbor, cosine FROM {PACKAGE_NEIGHBORS}"
)

COSINE_NEIGHBORS_BY_SEGMENT = f"""
SELECT segment, item AS pak_id, rank, neighbor, cosine FROM {segment_neighbors(20170601)}"""

NEIGHBORS_OF_POPULAR_ITEMS = f"""
WITH popular AS (
    SELECT item, vector, cnt FROM {USABLE_PACKAGES} JOIN {INSTALL_COUNTS} ON pak_id = item
    ORDER BY cnt DESC, item LIMIT 100)
SELECT item AS pak_id, rank, neighbor, cosine, cnt AS installs
FROM {top_k_neighbors("popular", USABLE_PACKAGES)}"""

NEAREST_TO_CATEGORY_MEAN = f"""
WITH members AS {CATEGORY_MEMBERS},
means AS (
    FROM (SELECT app_category_id AS item, {VECTOR_MEAN} AS vector FROM members GROUP BY ALL)
    WHERE {IS_USABLE})
SELECT found.item AS app_category_id, rank, neighbor AS pak_id, cosine,
       members.item IS NOT NULL AS is_member
FROM {top_k_neighbors("means", USABLE_PACKAGES, "true")} found
LEFT JOIN members ON members.app_category_id = found.item AND members.item = neighbor"""

WORD_SYNONYMS = f"""
WITH words AS (SELECT * FROM {WELL_FORMED_WORDS} WHERE {IS_USABLE}),
in_names AS (
    SELECT * FROM words WHERE item <> '' AND item IN (
        SELECT unnest(string_split(app_name, ' ')) FROM app_catalog WHERE stat_date = 20170601))
SELECT item AS word, rank, neighbor AS synonym, cosine FROM {top_k_neighbors("in_names", "words")}"""

SIMILAR_PAIRS_ABOVE_THRESHOLD = f"""
SELECT a.item AS pak_a, b.item AS pak_b, {COSINE} AS cosine
FROM {USABLE_PACKAGES} a JOIN {USABLE_PACKAGES} b ON a.item < b.item
WHERE round(cosine, 6) >= 0.8"""

COLD_START_FALLBACK_LISTS = f"""
WITH packages AS (
    SELECT DISTINCT pak_id AS item FROM app_catalog
    WHERE stat_date = 20170601 AND pak_id IS NOT NULL),
behavior AS (SELECT * FROM {USABLE_PACKAGES} JOIN packages USING (item)),
content AS MATERIALIZED (
    SELECT item, vector
    FROM (SELECT pak_id AS item, max(doc_id) AS doc_id FROM app_descriptions GROUP BY ALL)
    JOIN packages USING (item) JOIN ({KEYWORD_ITEM_VECTORS}) USING (doc_id) WHERE {IS_USABLE}),
sourced AS (
    SELECT item, CASE WHEN item IN (SELECT item FROM behavior) THEN 'behavior'
                      WHEN item IN (SELECT item FROM content) THEN 'content'
                      ELSE 'none' END AS source
    FROM packages),
entries AS (
    SELECT 'behavior' AS source, * FROM {top_k_neighbors("behavior", "behavior")}
    UNION ALL SELECT 'content', * FROM {top_k_neighbors("content", "content")})
SELECT item AS pak_id, source, coalesce(string_agg(neighbor, ',' ORDER BY rank), '') AS simitems
FROM sourced LEFT JOIN entries USING (item, source) GROUP BY ALL"""
