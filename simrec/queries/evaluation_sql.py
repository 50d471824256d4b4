"""DuckDB reference SQL for ``simrec.queries.evaluation``."""

from simrec.queries.standard_sql import (
    CATEGORY_MEMBERS,
    INSTALLS,
    PACKAGE_NEIGHBORS,
    INSTALL_TRANSITIONS,
    USABLE_PACKAGES,
    segment_neighbors,
)

NEIGHBOR_HIT_RATE = f"""
SELECT stat_date, count(*) AS steps, count(known.item) AS covered, count(rank) AS hits,
       hits / steps AS hit_rate
FROM {INSTALL_TRANSITIONS} LEFT JOIN {USABLE_PACKAGES} known ON known.item = previous
LEFT JOIN {PACKAGE_NEIGHBORS} lists ON lists.item = previous AND neighbor = pak_id
GROUP BY stat_date"""

NEIGHBOR_CATEGORY_AGREEMENT = f"""
WITH filed AS {CATEGORY_MEMBERS}
SELECT own.app_category_id, count(DISTINCT own.item) AS members, count(neighbor) AS listed,
       count(other.item) AS same_category, same_category / nullif(listed, 0) AS agreement,
       avg(cosine) AS mean_cosine
FROM filed own LEFT JOIN {PACKAGE_NEIGHBORS} lists ON lists.item = own.item
LEFT JOIN filed other ON other.item = neighbor AND other.app_category_id = own.app_category_id
GROUP BY own.app_category_id"""

NEIGHBOR_EXPOSURE = f"""
WITH lists AS MATERIALIZED {PACKAGE_NEIGHBORS}
SELECT item AS pak_id,
       (SELECT count(*) FROM lists WHERE neighbor = own.item) AS listed_by,
       (SELECT count(*) FROM lists WHERE neighbor = own.item AND rank = 1) AS listed_first,
       (SELECT count(*) FROM lists a JOIN lists b ON a.neighbor = b.item AND b.neighbor = a.item
        WHERE a.item = own.item) AS mutual,
       (SELECT count(*) FROM {INSTALLS} log WHERE log.pak_id = own.item) AS installs
FROM {USABLE_PACKAGES} own"""

NEIGHBOR_LIST_TURNOVER = f"""
WITH earlier AS (
    SELECT segment, item, list(neighbor ORDER BY rank) AS was
    FROM {segment_neighbors(20170531)} GROUP BY ALL),
later AS (
    SELECT segment, item, list(neighbor ORDER BY rank) AS became
    FROM {segment_neighbors(20170601)} GROUP BY ALL)
SELECT segment, count(*) AS lists, count(*) FILTER (was <> became) AS changed_lists,
       count(*) FILTER (was[1] <> became[1]) AS new_leaders, sum(len(became))::BIGINT AS entries,
       sum(len(became) - len(list_intersect(was, became)))::BIGINT AS new_entries
FROM earlier JOIN later USING (segment, item) GROUP BY segment"""
