"""Subqueries shared by the DuckDB reference queries.

The reference queries validate the distributed implementation on small tables. They favor
readability over performance, using all-pairs joins and window functions over entire partitions.
"""

INSTALLS = """(
    SELECT imei, pak_id, oper_time, stat_date FROM device_log
    WHERE oper_event = 1 AND imei IS NOT NULL AND pak_id IS NOT NULL AND oper_time IS NOT NULL)"""

INSTALL_COUNTS = f"(SELECT pak_id, count(*) AS cnt FROM {INSTALLS} GROUP BY pak_id)"

INSTALL_TRANSITIONS = f"""(
    SELECT lag(pak_id) OVER history AS previous, pak_id, stat_date FROM {INSTALLS}
    WINDOW history AS (PARTITION BY imei ORDER BY oper_time, pak_id, stat_date)
    QUALIFY previous <> pak_id)"""

DAILY_SEGMENT = """
    CASE WHEN app_category_id BETWEEN 1 AND 33 THEN 'app'
         WHEN app_category_id BETWEEN 34 AND 50 THEN 'game' END"""

STORE_SEGMENT = """
    CASE WHEN fcategoryid = 1 AND app_name = 'com.example.store' THEN 'app'
         WHEN fcategoryid = 2 AND app_name IN ('com.example.store', 'com.example.games')
         THEN 'game' END"""

IS_VALID_DEVICE = "regexp_full_match(imei, '[0-9]{15}') AND imei <> '000000000000000'"

IS_NEW_INSTALL = """event_name = 'install_status'
    AND try_cast(misc_map['status'] AS DOUBLE) = 1 AND try_cast(misc_map['type'] AS DOUBLE) = 1"""

IS_WELL_FORMED = "len(vector) = 32 AND len([x FOR x IN vector IF isfinite(x)]) = 32"

IS_USABLE = f"{IS_WELL_FORMED} AND len([x FOR x IN vector IF x <> 0]) > 0"

USABLE_PACKAGES = f"""(
    SELECT pak_id AS item, vector::DOUBLE[] AS vector FROM package_vectors WHERE {IS_USABLE})"""

WELL_FORMED_WORDS = f"""(
    SELECT word AS item, vector::DOUBLE[] AS vector FROM word_vectors WHERE {IS_WELL_FORMED})"""

CATEGORY_MEMBERS = f"""(
    SELECT DISTINCT app_category_id, item, vector
    FROM app_catalog JOIN {USABLE_PACKAGES} ON item = pak_id
    WHERE stat_date = 20170601 AND app_category_id IS NOT NULL)"""

VECTOR_SUM = (
    "[" + ", ".join(f"coalesce(sum(vector[{i}]), 0)" for i in range(1, 33)) + "]"
)

VECTOR_MEAN = "[" + ", ".join(f"avg(vector[{i}])" for i in range(1, 33)) + "]"

COSINE = """list_dot_product(a.vector, b.vector)
    / sqrt(list_dot_product(a.vector, a.vector) * list_dot_product(b.vector, b.vector))"""


def top_k_neighbors(
    queries: str, candidates: str, on: str = "a.item <> b.item", count: int = 10
) -> str:
    """Build SQL ranking the top ``count`` candidates ``b`` per query ``a`` by cosine similarity."""
    return f"""(
    SELECT a.*, b.item AS neighbor, {COSINE} AS cosine,
           row_number() OVER (PARTITION BY a ORDER BY round(cosine, 6) DESC, b.item)::INT AS rank
    FROM {queries} a JOIN {candidates} b ON {on} QUALIFY rank <= {count})"""


def segment_members(day: int) -> str:
    """Build SQL for (segment, item, vector) of the imported vectors in the catalog on ``day``."""
    return f"""(
    SELECT DISTINCT {DAILY_SEGMENT} AS segment, pak_id AS item, vector::DOUBLE[] AS vector
    FROM app_catalog JOIN package_vectors USING (pak_id)
    WHERE stat_date = {day} AND segment IS NOT NULL)"""


def segment_neighbors(day: int, count: int = 10) -> str:
    """Build SQL for each item's nearest neighbors within its segment, excluding itself."""
    usable_sql = f"(SELECT * FROM {segment_members(day)} WHERE {IS_USABLE})"
    return top_k_neighbors(
        usable_sql, usable_sql, "a.segment = b.segment AND a.item <> b.item", count
    )


def store_events(condition: str, item_expr: str = "packageid::VARCHAR") -> str:
    """Build SQL for the store log events that match ``condition``.

    The subquery returns (segment, user_id, item, event_time, stat_date).
    """
    return f"""(
    SELECT {STORE_SEGMENT} AS segment, umid AS user_id, {item_expr} AS item, event_tm AS event_time,
           log.stat_date
    FROM (SELECT * FROM store_log WHERE {condition}) log
    JOIN store_apps apps ON fid = misc_map['appid'] AND apps.stat_date = 20170601
    JOIN package_map packages ON appid = fid AND packages.stat_date = 20170601
    WHERE fstatus = 1 AND packageid IS NOT NULL AND {IS_VALID_DEVICE}
      AND umid IS NOT NULL AND event_tm IS NOT NULL AND segment IS NOT NULL AND item IS NOT NULL)"""


PACKAGE_NEIGHBORS = top_k_neighbors(USABLE_PACKAGES, USABLE_PACKAGES)
