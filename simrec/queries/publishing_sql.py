"""DuckDB reference SQL for ``simrec.queries.publishing``."""

from simrec.queries.standard_sql import (
    IS_WELL_FORMED,
    PACKAGE_NEIGHBORS,
    USABLE_PACKAGES,
    top_k_neighbors,
    segment_members,
    segment_neighbors,
)


def _plain_lists(day: int, count: int = 10) -> str:
    return f"""(
    SELECT {day}::BIGINT AS stat_date, segment, item AS items,
           coalesce(string_agg(neighbor, ',' ORDER BY rank), '') AS simitems
    FROM {segment_members(day)} LEFT JOIN {segment_neighbors(day, count)} USING (segment, item)
    GROUP BY segment, item)"""


def _escaped(expr: str) -> str:
    escaped_expr = rf"replace(replace({expr}, '\', '\\'), chr(1), '\' || chr(1))"
    return rf"replace(replace({escaped_expr}, chr(10), '\n'), chr(13), '\r')"


LOAD_LOG_BY_DAY = """
SELECT stat_date, event_name, count(*) AS events, count(DISTINCT umid) AS users,
       count(misc_map['appid']) AS with_appid
FROM store_log WHERE stat_date BETWEEN 20170525 AND 20170601 GROUP BY ALL"""

PUBLISH_SCORED_TABLE = f"""
SELECT row_number() OVER (ORDER BY pak_id) - 1 AS id, pak_id AS app_package,
       coalesce(string_agg(printf('%s:%.6f, ', neighbor, if(score = 0, 0, score)), ''
                           ORDER BY rank), '') AS sim_apps,
       20170601::BIGINT AS stat_date
FROM package_vectors
LEFT JOIN (SELECT *, round(cosine, 6) AS score FROM {PACKAGE_NEIGHBORS}) ON item = pak_id
GROUP BY pak_id"""

PUBLISH_PLAIN_TABLE = f"SELECT items, simitems, stat_date FROM {_plain_lists(20170601)}"

REPUBLISH_ONE_DAY = f"""
SELECT * FROM {_plain_lists(20170531)}
UNION ALL SELECT * FROM {_plain_lists(20170601, 5)} WHERE segment = 'game'"""

NEIGHBOR_TABLE_UPSERT = f"""
SELECT segment, items,
       CASE WHEN earlier.stat_date IS NULL THEN 'insert' WHEN later.stat_date IS NULL THEN 'delete'
            WHEN earlier.simitems = later.simitems THEN 'keep' ELSE 'update' END AS action,
       earlier.simitems AS old_simitems, later.simitems AS new_simitems
FROM {_plain_lists(20170531)} earlier FULL JOIN {_plain_lists(20170601)} later
USING (segment, items)"""

VECTOR_MODEL_SAVE_LOAD = f"""
SELECT pak_id AS word, vector, 32 AS vector_size, count(*) OVER () AS num_words
FROM package_vectors WHERE {IS_WELL_FORMED}"""

TEXT_TABLE_EXPORT = f"""
WITH names AS (
    SELECT pak_id AS item, min(app_name) AS name
    FROM app_catalog JOIN package_vectors USING (pak_id)
    WHERE stat_date = 20170601 AND app_name IS NOT NULL GROUP BY pak_id),
named AS (SELECT * FROM {USABLE_PACKAGES} JOIN names USING (item)),
entries AS (
    SELECT found.item, rank, round(cosine, 6) AS score,
           printf('%s:%.6f, ', names.name, if(score = 0, 0, score)) AS entry
    FROM {top_k_neighbors("named", "named", "a.name <> b.name")} found JOIN names ON names.item = neighbor)
SELECT *, concat_ws(chr(1), id, {_escaped("app_package")}, {_escaped("sim_apps")}) AS line
FROM (SELECT row_number() OVER (ORDER BY item) - 1 AS id, name AS app_package,
             coalesce(string_agg(entry, '' ORDER BY rank), '') AS sim_apps
      FROM names LEFT JOIN entries USING (item) GROUP BY item, name)"""
