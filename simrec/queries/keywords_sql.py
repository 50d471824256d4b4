"""DuckDB reference SQL for ``simrec.queries.keywords``."""

from simrec.queries.standard_sql import (
    IS_USABLE,
    VECTOR_SUM,
    WELL_FORMED_WORDS,
    top_k_neighbors,
)
from simrec.queries.text_sql import (
    DESCRIPTION_NAMES,
    WEIGHTED_EDGES,
    WORD_COUNTS,
    word_graph_ctes,
)


def _textrank_ctes(damping: float = 0.85, max_iterations: int = 20) -> str:
    """Build the TextRank CTEs that compute ``scores``.

    Requires the CTEs ``vertices`` (graph, word) and ``arcs`` (graph, src, dst, weight).
    Contributions are summed in sorted order so that symmetric vertices get identical scores.
    """
    return f"""
    trail AS (
        SELECT graph, word, (1 - {damping})::DOUBLE / count(*) OVER (PARTITION BY graph) AS base,
               1::DOUBLE AS score, 0 AS iterations, true AS moving
        FROM vertices
        UNION ALL
        SELECT graph, word, base, updated, iterations + 1,
               max(abs(updated - score)) OVER (PARTITION BY graph) > 0.0001
               AND iterations < {max_iterations - 1}
        FROM (SELECT trail.*, base + {damping} * coalesce(inflow, 0) AS updated
              FROM trail LEFT JOIN (
                  SELECT arcs.graph, dst AS word,
                         list_sum(list_sort(list(score * weight))) AS inflow
                  FROM trail JOIN arcs ON arcs.graph = trail.graph AND src = trail.word
                  GROUP BY ALL) USING (graph, word)
              WHERE moving)),
    scores AS (SELECT graph, word, score, iterations FROM trail WHERE NOT moving)"""


def _document_scores(
    weight_expr: str = "w_uniform", textrank_args: tuple = (), **graph_options
) -> str:
    return f"""
    WITH RECURSIVE {word_graph_ctes(**graph_options)}, {WEIGHTED_EDGES},
    vertices AS (SELECT doc_id AS graph, word FROM nodes),
    arcs AS MATERIALIZED (SELECT doc_id AS graph, src, dst, {weight_expr} AS weight FROM weighed),
    {_textrank_ctes(*textrank_args)}"""


def _top_words(key_column: str = "doc_id", count: int = 4) -> str:
    return f"""
    SELECT graph AS {key_column},
           row_number() OVER (PARTITION BY graph ORDER BY round(score, 8) DESC, word)::INT AS rank,
           word, score
    FROM scores QUALIFY rank <= {count}"""


def _content_vectors(keywords_sql: str) -> str:
    return f"""
    SELECT doc_id, count(vector)::INT AS used, {VECTOR_SUM} AS vector
    FROM app_descriptions LEFT JOIN ({keywords_sql}) USING (doc_id)
    LEFT JOIN {WELL_FORMED_WORDS} ON item = word GROUP BY doc_id"""


def _content_neighbors(keywords_sql: str) -> str:
    return f"""
    WITH named AS MATERIALIZED (
        SELECT doc_id AS item, name, vector
        FROM ({_content_vectors(keywords_sql)}) JOIN {DESCRIPTION_NAMES} USING (doc_id)
        WHERE {IS_USABLE})
    SELECT found.item AS doc_id, rank, neighbor AS neighbor_doc_id, named.name AS neighbor_name,
           cosine
    FROM {top_k_neighbors("named", "named", "a.name <> b.name")} found
    JOIN named ON named.item = neighbor"""


def _ranker_result(
    setting_id: int, window: int, damping: float, max_iterations: int, idf_share: float
) -> str:
    weight_expr = f"(1 - {idf_share}) * w_uniform + {idf_share} * w_idf"
    keywords_sql = (
        _document_scores(weight_expr, (damping, max_iterations), window=window)
        + _top_words()
    )
    return f"""(
    WITH chosen AS MATERIALIZED ({keywords_sql})
    SELECT {setting_id} AS setting, {window} AS window_size, {damping}::DOUBLE AS damping,
           {max_iterations} AS max_rounds, {idf_share}::DOUBLE AS idf_share,
           (SELECT count(*) FROM standard JOIN (
                SELECT doc_id, list(word ORDER BY word) AS own FROM chosen GROUP BY doc_id)
            USING (doc_id) WHERE own <> words) AS changed,
           count(*) AS listed,
           count(*) FILTER (list_has_any(a.categories, b.categories)) AS same_category
    FROM ({_content_neighbors("FROM chosen")}) pairs
    JOIN filed a USING (doc_id) JOIN filed b ON b.doc_id = neighbor_doc_id)"""


TEXTRANK_SCORES = f"""{_document_scores()}
SELECT graph AS doc_id, word, score, iterations AS rounds FROM scores"""

TEXTRANK_KEYWORDS = _document_scores() + _top_words()

KEYWORDS_TITLE_WEIGHTED = _document_scores("w_position", titled=True) + _top_words()

KEYWORDS_IDF_WEIGHTED = _document_scores("w_idf") + _top_words()

KEYWORDS_SIMILARITY_WEIGHTED = _document_scores("w_similarity") + _top_words()

KEYWORDS_MIXED_WEIGHTS = _document_scores("weight", titled=True) + _top_words()

KEYWORDS_BY_SENTENCE = _document_scores(by_sentence=True) + _top_words()

CATEGORY_KEYWORDS = f"""
WITH RECURSIVE {word_graph_ctes()},
filed AS (
    SELECT doc_id, app_category_id AS graph FROM app_descriptions JOIN app_catalog USING (pak_id)
    WHERE stat_date = 20170525 AND app_category_id IS NOT NULL),
vertices AS (SELECT DISTINCT graph, word FROM nodes JOIN filed USING (doc_id)),
arcs AS MATERIALIZED (
    SELECT *, 1 / count(*) OVER (PARTITION BY graph, src) AS weight
    FROM (SELECT DISTINCT graph, src, dst FROM links JOIN filed USING (doc_id))),
{_textrank_ctes()}
{_top_words("app_category_id", 20)}"""

KEYWORD_ITEM_VECTORS = _content_vectors(TEXTRANK_KEYWORDS)

CONTENT_NEIGHBORS_IMPORTED_WORDS = _content_neighbors(TEXTRANK_KEYWORDS)

KEYWORD_VECTOR_COVERAGE = f"""
SELECT word, count(*) AS descriptions, cnt AS occurrences, cnt >= 5 AS trainable,
       item IS NOT NULL AS imported
FROM ({TEXTRANK_KEYWORDS}) JOIN {WORD_COUNTS} USING (word)
LEFT JOIN {WELL_FORMED_WORDS} ON item = word GROUP BY ALL"""

RANKER_SETTINGS_SEARCH = f"""
WITH filed AS MATERIALIZED (
    SELECT doc_id, list(app_category_id) AS categories
    FROM app_descriptions JOIN app_catalog USING (pak_id)
    WHERE stat_date = 20170525 GROUP BY doc_id HAVING count(app_name) > 0),
standard AS MATERIALIZED (
    SELECT doc_id, list(word ORDER BY word) AS words
    FROM ({TEXTRANK_KEYWORDS}) JOIN filed USING (doc_id) GROUP BY doc_id)
SELECT *, same_category / nullif(listed, 0) AS agreement,
       row_number() OVER (ORDER BY same_category DESC, setting) = 1 AS best
FROM ({_ranker_result(1, 5, 0.85, 20, 0)} UNION ALL {_ranker_result(2, 3, 0.85, 20, 0)} UNION ALL
      {_ranker_result(3, 5, 0.7, 20, 0)} UNION ALL {_ranker_result(4, 5, 0.85, 100, 0)} UNION ALL
      {_ranker_result(5, 5, 0.85, 20, 0.5)})"""
