"""DuckDB reference SQL for ``simrec.queries.events``."""

from simrec.queries.standard_sql import DAILY_SEGMENT, IS_NEW_INSTALL, store_events

_CATALOGUED_ACTIONS = """
FROM device_log log JOIN app_catalog catalog USING (pak_id)
WHERE log.stat_date <= 20170601 AND catalog.stat_date = 20170601
  AND imei IS NOT NULL AND oper_time IS NOT NULL"""

_IN_ROLLING_RANGE = "stat_date BETWEEN 20170525 AND 20170601"

_IS_DETAIL_PAGE = "event_name = 'update_page_params' AND misc_map['_page_'] = 'detail'"

EXTERNAL_OFFLINE_EVENTS = f"""
SELECT if(app_category_id BETWEEN 14 AND 31, 'game', 'app') AS segment,
       imei AS user_id, app_name AS item, oper_time AS event_time
{_CATALOGUED_ACTIONS} AND oper_event = 3 AND app_name IS NOT NULL AND app_category_id IS NOT NULL"""

EXTERNAL_DAILY_EVENTS = f"""
SELECT {DAILY_SEGMENT} AS segment, imei AS user_id, pak_id AS item, oper_time AS event_time
{_CATALOGUED_ACTIONS} AND oper_event = 1 AND segment IS NOT NULL"""

STORE_NAMED_INSTALL_EVENTS = f"""
SELECT * EXCLUDE (stat_date)
FROM {store_events(f"stat_date BETWEEN 20170518 AND 20170601 AND {IS_NEW_INSTALL}", "fname")}"""

STORE_INSTALL_EVENTS = f"""
SELECT * EXCLUDE (stat_date) FROM {store_events(f"{_IN_ROLLING_RANGE} AND {IS_NEW_INSTALL}")}"""

STORE_PAGE_UPDATE_EVENTS = f"""
SELECT * EXCLUDE (stat_date) FROM {store_events(f"{_IN_ROLLING_RANGE} AND {_IS_DETAIL_PAGE}")}"""
