"""DuckDB reference SQL for the final results of ``simrec.queries.streams``."""

from simrec.queries.keywords_sql import TEXTRANK_KEYWORDS
from simrec.queries.neighbors_sql import COSINE_NEIGHBORS
from simrec.queries.standard_sql import INSTALLS, IS_NEW_INSTALL, store_events

STREAM_INSTALL_EVENTS = f"SELECT * FROM {store_events(IS_NEW_INSTALL)}"

STREAM_ITEM_VOCABULARY = f"""
SELECT pak_id, count(*) AS cnt, min(stat_date) AS first_day, max(stat_date) AS last_day
FROM {INSTALLS} GROUP BY pak_id HAVING cnt >= 5"""

STREAM_ROLLING_ITEM_COUNTS = f"""
SELECT strftime(last_day, '%Y%m%d')::BIGINT AS end_day, pak_id, count(*) AS cnt
FROM (SELECT pak_id,
             try_strptime(stat_date::VARCHAR, '%Y%m%d')::DATE + unnest(range(8))::INT AS last_day
      FROM {INSTALLS} WHERE length(stat_date::VARCHAR) = 8)
WHERE last_day IS NOT NULL GROUP BY ALL HAVING cnt >= 5"""

STREAM_RECENT_HISTORIES = f"""
SELECT imei, count(*) AS installs,
       list(pak_id ORDER BY oper_time, pak_id) FILTER (age <= 1000) AS recent
FROM (SELECT *, row_number() OVER (PARTITION BY imei ORDER BY oper_time DESC, pak_id DESC) AS age
      FROM {INSTALLS})
GROUP BY imei"""

STREAM_DESCRIPTION_KEYWORDS = f"""
SELECT pak_id, doc_id, coalesce(list(word ORDER BY rank) FILTER (word IS NOT NULL), []) AS keywords
FROM (SELECT pak_id, max(doc_id) AS doc_id FROM app_descriptions GROUP BY pak_id)
LEFT JOIN ({TEXTRANK_KEYWORDS}) USING (doc_id) WHERE pak_id IS NOT NULL GROUP BY ALL"""

STREAM_NEIGHBOR_REFRESH = COSINE_NEIGHBORS
