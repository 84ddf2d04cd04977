"""DuckDB queries for the corpus jobs fully expressible in SQL. All-pairs comparison limits them to small tables."""

_WORDS_CTE = r"""
words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS w
    FROM documents
)"""

_REACHABILITY_CTE = """
reached(id, other) AS (
    SELECT id, id FROM nodes
    UNION
    SELECT id, b FROM reached JOIN links ON other = a
),
components AS (SELECT id, min(other) AS component_id FROM reached GROUP BY id)"""

DOCUMENT_DUPLICATES = f"""
WITH RECURSIVE {_WORDS_CTE},
shingles AS (
    SELECT DISTINCT doc_id AS id, unnest([array_to_string(w[i:i + 2], ' ') FOR i IN range(1, greatest(len(w) - 1, 2))])
        AS shingle
    FROM words WHERE len(w) > 0
),
nodes AS (SELECT doc_id AS id, count(shingle) AS size FROM documents LEFT JOIN shingles ON id = doc_id GROUP BY 1),
shared AS (SELECT x.id AS a, y.id AS b, count(*) AS n FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT a, b FROM shared JOIN nodes x ON x.id = a JOIN nodes y ON y.id = b
    WHERE 100 * n >= 85 * (x.size + y.size - n)
),
{_REACHABILITY_CTE}
SELECT id AS doc_id, size AS n_shingles, component_id, id = component_id AS kept FROM nodes JOIN components USING (id)
"""

DOCUMENT_PERPLEXITIES = f"""
WITH {_WORDS_CTE},
tokens AS (SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS place FROM words),
grams AS (
    SELECT doc_id, place, word, lag(word) OVER own AS one_back, lag(word, 2) OVER own AS two_back
    FROM tokens WINDOW own AS (PARTITION BY doc_id ORDER BY place)
),
elsewhere AS (
    SELECT doc_id, place,
        greatest(count(*) OVER () - count(*) OVER (PARTITION BY doc_id), 1) AS total,
        count(*) OVER (PARTITION BY word) - count(*) OVER (PARTITION BY word, doc_id) AS unigrams,
        if(place > 1, count(*) OVER (PARTITION BY word, one_back)
            - count(*) OVER (PARTITION BY word, one_back, doc_id), 0) AS bigrams,
        if(place > 2, count(*) OVER (PARTITION BY word, one_back, two_back)
            - count(*) OVER (PARTITION BY word, one_back, two_back, doc_id), 0) AS trigrams
    FROM grams
),
scores AS (
    SELECT doc_id, unigrams = 0 AS unknown, CASE
        WHEN trigrams > 0 THEN trigrams / lag(bigrams) OVER own
        WHEN bigrams > 0 THEN pow(0.4, least(place, 3) - 2) * bigrams / lag(unigrams) OVER own
        ELSE pow(0.4, least(place, 3) - 1) * if(unigrams > 0, unigrams, 0.4) / total
    END AS score
    FROM elsewhere WINDOW own AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(score) AS n_words, count(*) FILTER (unknown) AS n_unknown,
    coalesce(sum(log10(score)), 0) AS log10_score, pow(10, -avg(log10(score))) AS perplexity
FROM documents LEFT JOIN scores USING (doc_id) GROUP BY doc_id
"""
