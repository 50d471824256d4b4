"""DuckDB SQL equivalents of the queries in ``simrec.queries.vectors``."""

from simrec.queries.standard_sql import (
    CATEGORY_MEMBERS,
    COSINE,
    INSTALLS,
    IS_USABLE,
    IS_WELL_FORMED,
    INSTALL_TRANSITIONS,
    USABLE_PACKAGES,
    VECTOR_MEAN,
    VECTOR_SUM,
)

VECTOR_SUMMARIES = f"""
SELECT pak_id,
       CASE WHEN vector IS NULL THEN 'missing' WHEN len(vector) <> 32 THEN 'bad_size'
            WHEN sound IS NULL THEN 'not_finite' WHEN {IS_USABLE} THEN 'usable'
            ELSE 'zero' END AS status,
       list_sum(sound) AS component_sum, list_sum([x * x FOR x IN sound]) AS square_sum,
       sqrt(square_sum) AS norm
FROM (SELECT *, CASE WHEN {IS_WELL_FORMED} THEN vector::DOUBLE[] END AS sound
      FROM package_vectors)"""

UNIT_VECTORS = f"""
SELECT pak_id, [x / sqrt(list_dot_product(v.vector, v.vector)) FOR x IN v.vector] AS unit
FROM package_vectors LEFT JOIN {USABLE_PACKAGES} v ON item = pak_id"""

CATALOG_VECTOR_LOOKUP = """
SELECT DISTINCT listed.pak_id, model.pak_id IS NOT NULL AS known, vector
FROM app_catalog listed LEFT JOIN package_vectors model ON model.pak_id = listed.pak_id
WHERE stat_date = 20170601 AND listed.pak_id IS NOT NULL"""

SUCCESSIVE_INSTALL_SIMILARITY = f"""
SELECT previous AS pak_id, pairs.pak_id AS next_pak_id, steps,
       list_dot_product(a.vector, b.vector) AS dot, {COSINE} AS cosine
FROM (SELECT previous, pak_id, count(*) AS steps FROM {INSTALL_TRANSITIONS} GROUP BY ALL) pairs
LEFT JOIN {USABLE_PACKAGES} a ON a.item = previous
LEFT JOIN {USABLE_PACKAGES} b ON b.item = pairs.pak_id"""

DEVICE_MEAN_VECTORS = f"""
SELECT imei, count(*) AS n, {VECTOR_SUM} AS vector_sum, {VECTOR_MEAN} AS vector_mean
FROM {INSTALLS} JOIN {USABLE_PACKAGES} ON item = pak_id GROUP BY imei"""

CATEGORY_CENTERED_VECTORS = f"""
WITH members AS {CATEGORY_MEMBERS},
means AS (SELECT app_category_id, {VECTOR_MEAN} AS mean FROM members GROUP BY ALL)
SELECT app_category_id, item AS pak_id, [vector[i] - mean[i] FOR i IN range(1, 33)] AS centered,
       list_distance(vector, mean) AS distance
FROM members JOIN means USING (app_category_id)"""
