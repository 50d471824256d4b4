"""DuckDB reference SQL for ``simrec.queries.quality``."""

from simrec.queries.standard_sql import IS_NEW_INSTALL, IS_VALID_DEVICE, STORE_SEGMENT
from simrec.queries.text_sql import TOKENS

DEVICE_ID_CHECK = """
SELECT imei,
       CASE WHEN imei IS NULL THEN 'missing'
            WHEN length(imei) <> 15 THEN 'bad_length'
            WHEN NOT regexp_full_match(imei, '[0-9]+') THEN 'not_digits'
            WHEN replace(imei, '0', '') = '' THEN 'all_zero'
            ELSE 'valid' END AS verdict,
       count(*) AS events, count(DISTINCT umid) AS users
FROM store_log GROUP BY imei"""

INSTALL_REJECT_REASONS = f"""
WITH apps AS (SELECT * FROM store_apps WHERE stat_date = 20170601),
packages AS (
    SELECT * FROM package_map WHERE stat_date = 20170601 AND fstatus = 1 AND packageid IS NOT NULL),
installs AS (
    SELECT *, misc_map['appid'] AS app FROM store_log
    WHERE stat_date BETWEEN 20170525 AND 20170601 AND event_name = 'install_status'),
classified AS (
    SELECT stat_date, CASE
        WHEN umid IS NULL OR event_tm IS NULL THEN 'missing_field'
        WHEN ({IS_VALID_DEVICE}) IS NOT TRUE THEN 'bad_device'
        WHEN ({IS_NEW_INSTALL}) IS NOT TRUE THEN 'not_new_install'
        WHEN NOT EXISTS (FROM apps WHERE fid = app) THEN 'unknown_app'
        WHEN NOT EXISTS (FROM packages WHERE appid = app) THEN 'no_package'
        WHEN EXISTS (FROM apps WHERE fid = app AND {STORE_SEGMENT} IS NOT NULL) THEN 'accepted'
        ELSE 'no_segment' END AS outcome
    FROM installs)
SELECT stat_date, outcome, count(*) AS events FROM classified GROUP BY ALL"""

UNCATALOGUED_PACKAGES = """
SELECT pak_id, count(*) AS events, count(DISTINCT imei) AS devices,
       min(stat_date) AS first_day, max(stat_date) AS last_day,
       (SELECT max(stat_date) FROM app_catalog WHERE pak_id = log.pak_id AND stat_date < 20170601)
           AS last_listed
FROM device_log log
WHERE stat_date <= 20170601 AND pak_id IS NOT NULL
  AND NOT EXISTS (FROM app_catalog WHERE pak_id = log.pak_id AND stat_date = 20170601)
GROUP BY pak_id"""

SNAPSHOT_KEY_CHECK = """
WITH snapshots(table_name, stat_date, key_value, content) AS (
    SELECT 'app_catalog', stat_date, pak_id, [app_name, app_category_id::VARCHAR] FROM app_catalog
    UNION ALL
    SELECT 'store_apps', stat_date, fid, [fname, fcategoryid::VARCHAR] FROM store_apps
    UNION ALL
    SELECT 'package_map', stat_date, appid, [packageid::VARCHAR] FROM package_map
    WHERE fstatus = 1 AND packageid IS NOT NULL)
SELECT table_name, stat_date, key_value,
       count(*) AS row_count, count(DISTINCT content) AS distinct_rows
FROM snapshots WHERE key_value IS NOT NULL GROUP BY ALL HAVING row_count > 1"""

TAGGED_TOKEN_CHECK = f"""
SELECT doc_id, count(piece) AS tokens, count(piece) - count(word) AS malformed,
       count(*) FILTER (tag IN ('NN', 'NNS')) AS nouns,
       CASE WHEN tokens = 0 THEN 'no_text' WHEN malformed = tokens THEN 'untagged'
            WHEN nouns = 0 THEN 'no_nouns' ELSE 'ok' END AS status
FROM app_descriptions LEFT JOIN {TOKENS} USING (doc_id) GROUP BY doc_id"""
