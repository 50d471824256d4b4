"""DuckDB reference SQL for ``simrec.queries.histories``."""

from simrec.queries.events_sql import EXTERNAL_DAILY_EVENTS, STORE_INSTALL_EVENTS
from simrec.queries.standard_sql import INSTALL_COUNTS, INSTALLS

_POSITION = "row_number() OVER (PARTITION BY imei ORDER BY oper_time, pak_id) - 1"

DEVICE_HISTORIES = f"SELECT imei, {_POSITION} AS pos, pak_id FROM {INSTALLS}"

STORE_USER_HISTORIES = f"""
SELECT segment, user_id AS umid, list(item ORDER BY event_time, item) AS items
FROM ({STORE_INSTALL_EVENTS}) GROUP BY ALL"""

ITEM_VOCABULARY = f"""
SELECT pak_id, cnt, row_number() OVER (ORDER BY cnt DESC, pak_id) - 1 AS idx
FROM {INSTALL_COUNTS} WHERE cnt >= 5"""

DROP_RARE_ITEMS = f"""
SELECT imei, pak_id, oper_time FROM {INSTALLS} QUALIFY count(*) OVER (PARTITION BY pak_id) > 20"""

_ENCODED = f"""(
    SELECT imei, pak_id, idx, {_POSITION} AS pos
    FROM {INSTALLS} JOIN ({ITEM_VOCABULARY}) USING (pak_id))"""

ENCODED_SENTENCES = f"""
SELECT imei, pos // 1000 AS chunk, list(idx::INT ORDER BY pos) AS idxs
FROM {_ENCODED} GROUP BY ALL"""

CONTEXT_PAIR_COUNTS = f"""
WITH tokens AS {_ENCODED}
SELECT a.pak_id AS center, b.pak_id AS context, count(*) AS cnt
FROM (SELECT *, pos + unnest(range(-5, 6)) AS other FROM tokens) a
JOIN tokens b ON b.imei = a.imei AND b.pos = a.other
WHERE a.pos <> b.pos AND a.pos // 1000 = b.pos // 1000 GROUP BY ALL"""

COOCCURRENCE_NEIGHBORS = f"""
WITH scored AS (
    SELECT center AS pak_id, context AS neighbor, cnt,
           cnt / sqrt(sum(cnt) OVER (PARTITION BY center) * sum(cnt) OVER (PARTITION BY context))
               AS score
    FROM ({CONTEXT_PAIR_COUNTS}) WHERE center <> context)
SELECT pak_id,
       row_number() OVER (PARTITION BY pak_id ORDER BY round(score, 9) DESC, neighbor)::INT AS rank,
       neighbor, cnt, score
FROM scored QUALIFY rank <= 10"""

CORPUS_STATISTICS = f"""
SELECT segment, count(*) AS events, count(DISTINCT user_id) AS devices,
       count(DISTINCT item) AS distinct_items,
       count(DISTINCT item) FILTER (of_item >= 5) AS vocabulary_size,
       count(*) FILTER (of_item >= 5) AS training_events,
       max(of_user) AS longest_history, count(*) FILTER (of_user = 1) AS single_event_devices
FROM (SELECT *, count(*) OVER (PARTITION BY segment, item) AS of_item,
             count(*) OVER (PARTITION BY segment, user_id) AS of_user
      FROM ({EXTERNAL_DAILY_EVENTS}))
GROUP BY segment"""

MIN_COUNT_SWEEP = f"""
SELECT min_count, count(cnt) AS vocabulary_size, coalesce(sum(cnt), 0)::BIGINT AS training_events,
       training_events / (SELECT nullif(count(*), 0) FROM {INSTALLS}) AS coverage,
       vocabulary_size > 0 AND vocabulary_size * 100 * 8 < 2147483647 AS trainable
FROM unnest([1, 2, 5, 10, 20, 50, 100]) settings(min_count)
LEFT JOIN {INSTALL_COUNTS} ON cnt >= min_count GROUP BY min_count"""
