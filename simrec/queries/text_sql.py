"""DuckDB SQL equivalents of the queries in ``simrec.queries.text``."""

from simrec.queries.standard_sql import WELL_FORMED_WORDS

TOKENS = """(
    SELECT doc_id, pos, piece, if(ok, parts[1], NULL) AS word, if(ok, parts[2], NULL) AS tag
    FROM (SELECT *, string_split(rtrim(piece, '_'), '_') AS parts,
                 len(parts) = 2 AND parts[1] <> '' AS ok
          FROM (SELECT doc_id, unnest(string_split(pos_text, ' ')) AS piece,
                       generate_subscripts(string_split(pos_text, ' '), 1) AS pos
                FROM app_descriptions))
    WHERE piece <> '')"""

WORD_COUNTS = (
    f"(SELECT word, count(*) AS cnt FROM {TOKENS} WHERE word IS NOT NULL GROUP BY word)"
)

DESCRIPTION_NAMES = """(
    SELECT doc_id, min(app_name) AS name FROM app_descriptions JOIN app_catalog USING (pak_id)
    WHERE stat_date = 20170525 AND app_name IS NOT NULL GROUP BY doc_id)"""


def word_graph_ctes(
    *, titled: bool = False, by_sentence: bool = False, window: int = 5
) -> str:
    """Build the ``nodes`` (doc_id, word) and ``links`` (doc_id, src, dst) CTEs."""
    return f"""
    nouns AS (
        SELECT doc_id, word, sentence, row_number() OVER (PARTITION BY doc_id ORDER BY pos) AS nth
        FROM (SELECT *, count(*) FILTER (tag = 'SENT' AND {by_sentence})
                        OVER (PARTITION BY doc_id ORDER BY pos) AS sentence FROM {TOKENS})
        WHERE tag IN ('NN', 'NNS')),
    titles AS (
        SELECT DISTINCT doc_id, word
        FROM (SELECT doc_id, unnest(string_split(name, ' ')) AS word FROM {DESCRIPTION_NAMES})
        WHERE word <> '' AND {titled}),
    nodes AS (SELECT doc_id, word FROM nouns UNION SELECT doc_id, word FROM titles),
    links AS (
        SELECT doc_id, a.word AS src, b.word AS dst
        FROM (SELECT doc_id, word, sentence, nth + unnest(range({1 - window}, {window})) AS nth
              FROM nouns) a
        JOIN nouns b USING (doc_id, sentence, nth) WHERE src <> dst
        UNION
        SELECT doc_id, a.word, b.word FROM titles a JOIN titles b USING (doc_id)
        WHERE a.word <> b.word)"""


PARSE_NAMED_DESCRIPTIONS = f"""
WITH parsed AS (
    SELECT doc_id, list(word ORDER BY pos) AS words,
           list(word ORDER BY pos) FILTER (tag IN ('NN', 'NNS')) AS nouns
    FROM {TOKENS} WHERE word IS NOT NULL GROUP BY doc_id)
SELECT doc_id, app_name, coalesce(words, []) AS words, coalesce(nouns, []) AS nouns
FROM app_descriptions JOIN app_catalog USING (pak_id) LEFT JOIN parsed USING (doc_id)
WHERE stat_date = 20170525 AND app_name IS NOT NULL"""

WORD_VOCABULARY = f"""
SELECT word, cnt, row_number() OVER (ORDER BY cnt DESC, word) - 1 AS idx
FROM {WORD_COUNTS} WHERE cnt >= 5"""

NOUN_IDF = f"""
SELECT word, df, ln((SELECT count(*) FROM app_descriptions) / (1 + df)) AS idf
FROM (SELECT word, count(DISTINCT doc_id) AS df FROM {TOKENS}
      WHERE tag IN ('NN', 'NNS') GROUP BY word)"""

# CTEs that compute all weights for each edge. Must follow ``word_graph_ctes`` in the WITH clause.
WEIGHTED_EDGES = f"""
    measured AS (
        SELECT links.*, if(titles.word IS NULL, 1, 10) AS position,
               coalesce(idf, (SELECT ln(greatest(count(*), 1)) FROM app_descriptions)) AS idf,
               coalesce(list_dot_product(a.vector, b.vector), 0) AS dot
        FROM links
        LEFT JOIN titles ON titles.doc_id = links.doc_id AND titles.word = dst
        LEFT JOIN ({NOUN_IDF}) frequencies ON frequencies.word = dst
        LEFT JOIN {WELL_FORMED_WORDS} a ON a.item = src
        LEFT JOIN {WELL_FORMED_WORDS} b ON b.item = dst),
    schemes AS (
        SELECT doc_id, src, dst, 1 / count(*) OVER node AS w_uniform,
               position / sum(position) OVER node AS w_position,
               coalesce(idf / nullif(sum(idf) OVER node, 0), 0) AS w_idf,
               dot / count(*) OVER node AS w_similarity
        FROM measured WINDOW node AS (PARTITION BY doc_id, src)),
    weighed AS (
        SELECT *, (4 * w_uniform + 3 * w_position + 2 * w_idf + w_similarity) / 10 AS weight
        FROM schemes)"""

NOUN_GRAPH_EDGES = f"WITH {word_graph_ctes()} SELECT * FROM links"

TITLE_GRAPH_NODES = f"""
WITH {word_graph_ctes(titled=True)},
weights AS (
    SELECT doc_id, word, if(titles.word IS NULL, 1, 10)::DOUBLE AS weight
    FROM nodes LEFT JOIN titles USING (doc_id, word))
SELECT own.doc_id, own.word, own.weight AS position_weight, count(dst) AS degree,
       coalesce(sum(other.weight), 0) AS neighbor_weight
FROM weights own
LEFT JOIN links ON links.doc_id = own.doc_id AND src = own.word
LEFT JOIN weights other ON other.doc_id = own.doc_id AND other.word = dst
GROUP BY ALL"""

GRAPH_EDGE_WEIGHTS = (
    f"WITH {word_graph_ctes(titled=True)}, {WEIGHTED_EDGES} SELECT * FROM weighed"
)
