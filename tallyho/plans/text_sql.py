"""Reference SQL (DuckDB dialect) for the page-corpus, category and search
jobs, over the raw tables registered as views under their own names. Search
statements score every query against every index row by brute force."""


def _parsed(table: str) -> str:
    return f"""
    SELECT line_id,
        substring(value, strpos(value, 'id="') + 4,
                  greatest(strpos(value, '" url=') - strpos(value, 'id="') - 4, 0)) AS doc_id,
        substring(value, strpos(value, '">') + 2,
                  greatest(length(value) - 6 - (strpos(value, '">') + 2) + 1, 0)) AS text
    FROM {table}
    WHERE strpos(value, 'id="') > 0 AND strpos(value, '" url=') > 0 AND strpos(value, '">') > 0
    """


def page_tokens(text: str) -> str:
    return f"regexp_extract_all(lower(regexp_replace({text}, '[^A-Za-z]+', ' ', 'g')), '[a-z]+')"


PARSED_PAGES = _parsed("page_lines")

LINKS_CTE_BODY = """
    SELECT line_id, replace(f[1], '"', '') AS doc_id, replace(f[2], '"', '') AS category
    FROM (SELECT line_id, string_split(value, ',') AS f FROM category_lines)
    WHERE len(f) >= 2
"""

# Corpus pipeline: parsed lines, occurrences, vocabulary, tf, idf, tf-idf,
# query vectors and category links.
CORPUS_CTE = f"""
WITH parsed AS ({_parsed('page_lines')}),
occ AS (SELECT doc_id, unnest({page_tokens('text')}) AS word FROM parsed),
wc AS (SELECT word, count(*) AS count FROM occ GROUP BY word),
vocab AS (
    SELECT word, pos, count FROM (
        SELECT word, CAST(row_number() OVER (ORDER BY count DESC, word) - 1 AS INTEGER) AS pos, count FROM wc
    ) WHERE pos < 20000
),
tc AS (SELECT o.doc_id, v.pos, count(*) AS c FROM occ o JOIN vocab v USING (word) GROUP BY o.doc_id, v.pos),
tf AS (SELECT doc_id, pos, CAST(c AS DOUBLE) / sum(c) OVER (PARTITION BY doc_id) AS tf FROM tc),
n_lines AS (SELECT count(*) AS n FROM page_lines),
idf AS (
    SELECT pos, count(*) AS df, ln((SELECT n FROM n_lines) / CAST(count(*) AS DOUBLE)) AS idf FROM tf GROUP BY pos
),
tfidf AS (SELECT doc_id, pos, tf * idf AS weight FROM tf JOIN idf USING (pos)),
qocc AS (SELECT query_id, unnest({page_tokens('text')}) AS word FROM search_queries WHERE text IS NOT NULL),
qtc AS (SELECT q.query_id, v.pos, count(*) AS c FROM qocc q JOIN vocab v USING (word) GROUP BY q.query_id, v.pos),
qv AS (
    SELECT query_id, pos, CAST(c AS DOUBLE) / sum(c) OVER (PARTITION BY query_id) * idf AS weight
    FROM qtc JOIN idf USING (pos)
),
links AS ({LINKS_CTE_BODY}),
dots AS (
    SELECT q.query_id, d.doc_id, sum(d.weight * q.weight) AS score
    FROM tfidf d JOIN qv q USING (pos) GROUP BY q.query_id, d.doc_id
),
qids AS (SELECT DISTINCT query_id FROM qv),
index_rows AS (SELECT doc_id, category FROM links WHERE doc_id IN (SELECT doc_id FROM tfidf)),
neighbors AS (
    SELECT * FROM (
        SELECT q.query_id, i.doc_id, i.category, coalesce(s.score, 0.0) AS score,
            CAST(row_number() OVER (PARTITION BY q.query_id
                 ORDER BY round(coalesce(s.score, 0.0), 12) DESC, i.doc_id, i.category) AS INTEGER) AS rank
        FROM qids q CROSS JOIN index_rows i
        LEFT JOIN dots s ON s.query_id = q.query_id AND s.doc_id = i.doc_id
    ) WHERE rank <= 10
)
"""

PARSE_TAGGED_DOCUMENTS = f"SELECT line_id, doc_id, text FROM ({_parsed('page_lines')})"

TOKENIZE_DOCUMENTS = f"SELECT line_id, doc_id, {page_tokens('text')} AS tokens FROM ({_parsed('page_lines')})"

PAGE_LINE_REPORT = f"""
WITH parsed AS ({_parsed('page_lines')})
SELECT (SELECT count(*) FROM page_lines) AS lines,
    (SELECT count(*) FROM parsed) AS parsed,
    (SELECT count(*) FROM page_lines) - (SELECT count(*) FROM parsed) AS dropped,
    (SELECT count(DISTINCT doc_id) FROM parsed) AS documents,
    (SELECT count(*) FROM (SELECT doc_id FROM parsed GROUP BY doc_id HAVING count(*) >= 2)) AS shared_ids,
    (SELECT count(*) FROM parsed WHERE text = '') AS empty_texts
"""

WORD_COUNTS = CORPUS_CTE + "SELECT word, count FROM wc"

TOP_WORDS = CORPUS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM wc ORDER BY rank LIMIT 10
"""

BUILD_VOCABULARY = CORPUS_CTE + "SELECT word, pos, count FROM vocab"

VOCABULARY_TAIL = CORPUS_CTE + "SELECT pos, word, count FROM vocab ORDER BY pos DESC LIMIT 20"

TERM_FREQUENCY = CORPUS_CTE + "SELECT doc_id, pos, tf FROM tf"

TERM_PRESENCE = CORPUS_CTE + "SELECT doc_id, pos, 1 AS present FROM tf"

DOCUMENT_POSITIONS = CORPUS_CTE + """
SELECT o.doc_id, list_sort(list(v.pos)) AS positions FROM occ o JOIN vocab v USING (word) GROUP BY o.doc_id
"""

INVERSE_DOCUMENT_FREQUENCY = CORPUS_CTE + "SELECT pos, df, idf FROM idf"

TF_IDF = CORPUS_CTE + "SELECT doc_id, pos, weight FROM tfidf"

BUILD_TFIDF_INDEX = TF_IDF

QUERY_VECTORS = CORPUS_CTE + "SELECT query_id, pos, weight FROM qv"

QUERY_DOCUMENT_SCORES = CORPUS_CTE + """
SELECT q.query_id, d.doc_id, coalesce(s.score, 0.0) AS score
FROM qids q CROSS JOIN (SELECT DISTINCT doc_id FROM tfidf) d
LEFT JOIN dots s ON s.query_id = q.query_id AND s.doc_id = d.doc_id
"""

KNN_NEIGHBORS = CORPUS_CTE + "SELECT query_id, rank, doc_id, category, score FROM neighbors"

KNN_PREDICT_CATEGORIES = CORPUS_CTE + """
SELECT query_id, category, count(*) AS votes FROM neighbors GROUP BY query_id, category
"""

STREAM_KNN_QUERIES = KNN_PREDICT_CATEGORIES

COSINE_DOCUMENT_SEARCH = CORPUS_CTE + """
, dn AS (SELECT doc_id, sqrt(sum(weight * weight)) AS nd FROM tfidf GROUP BY doc_id),
qn AS (SELECT query_id, sqrt(sum(weight * weight)) AS nq FROM qv GROUP BY query_id),
cos AS (
    SELECT q.query_id, d.doc_id,
        CASE WHEN d.nd * q.nq = 0 THEN NULL ELSE coalesce(s.score, 0.0) / (d.nd * q.nq) END AS cosine
    FROM qn q CROSS JOIN dn d LEFT JOIN dots s ON s.query_id = q.query_id AND s.doc_id = d.doc_id
)
SELECT query_id, rank, doc_id, cosine FROM (
    SELECT query_id, doc_id, cosine,
        CAST(row_number() OVER (PARTITION BY query_id ORDER BY round(cosine, 12) DESC NULLS LAST, doc_id)
             AS INTEGER) AS rank
    FROM cos
) WHERE rank <= 10
"""

PARSE_CATEGORY_LINKS = f"SELECT line_id, doc_id, category FROM ({LINKS_CTE_BODY})"

CATEGORY_COUNTS = f"SELECT category, count(*) AS n FROM ({LINKS_CTE_BODY}) GROUP BY category"

STREAM_CATEGORY_COUNTS = CATEGORY_COUNTS

TOP_CATEGORIES = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, category) AS INTEGER) AS rank, category, count(*) AS n
FROM ({LINKS_CTE_BODY}) GROUP BY category ORDER BY rank LIMIT 10
"""

CATEGORY_NAME_VARIANTS = f"""
WITH counts AS (SELECT category, count(*) AS n FROM ({LINKS_CTE_BODY}) GROUP BY category),
keyed AS (
    SELECT lower(trim(category, ' ')) AS category_key, category, n,
        count(*) OVER (PARTITION BY lower(trim(category, ' '))) AS spellings,
        sum(n) OVER (PARTITION BY lower(trim(category, ' '))) AS key_links
    FROM counts
)
SELECT category_key, category, n, spellings, key_links FROM keyed WHERE spellings >= 2
"""

CATEGORY_COUNT_SUMMARY = f"""
WITH counts AS (SELECT category, count(*) AS n FROM ({LINKS_CTE_BODY}) GROUP BY category),
ranked AS (SELECT n, row_number() OVER (ORDER BY n) AS r, count(*) OVER () AS c FROM counts),
q AS (
    SELECT min(n) FILTER (WHERE r >= 0.25 * c) AS q1, min(n) FILTER (WHERE r >= 0.5 * c) AS q2,
        min(n) FILTER (WHERE r >= 0.75 * c) AS q3
    FROM ranked
),
s AS (SELECT count(*) AS cnt, avg(n) AS mean, stddev_samp(n) AS sd, min(n) AS mn, max(n) AS mx FROM counts)
SELECT 'count' AS statistic, CAST(cnt AS DOUBLE) AS value FROM s
UNION ALL SELECT 'mean', mean FROM s
UNION ALL SELECT 'stddev', sd FROM s
UNION ALL SELECT 'min', CAST(mn AS DOUBLE) FROM s
UNION ALL SELECT '25%', CAST(q1 AS DOUBLE) FROM q
UNION ALL SELECT '50%', CAST(q2 AS DOUBLE) FROM q
UNION ALL SELECT '75%', CAST(q3 AS DOUBLE) FROM q
UNION ALL SELECT 'max', CAST(mx AS DOUBLE) FROM s
"""

CATEGORIES_PER_PAGE_SUMMARY = f"""
WITH per_page AS (SELECT doc_id, count(*) AS k FROM ({LINKS_CTE_BODY}) GROUP BY doc_id)
SELECT count(*) AS pages, max(k) AS max, avg(k) AS mean, CAST(median(k) AS DOUBLE) AS median,
    stddev_samp(k) AS stddev
FROM per_page
"""

CATEGORY_INDEX = CORPUS_CTE + """
, pairs AS (SELECT doc_id, category, count(*) AS n_links FROM links GROUP BY doc_id, category)
SELECT t.doc_id, p.category, t.pos, t.weight, p.n_links FROM tfidf t JOIN pairs p USING (doc_id)
"""

# Training corpus: vocabulary from train_lines, labelled tf of train and test.
TRAINING_CTE = f"""
WITH parsed AS ({_parsed('train_lines')}),
occ AS (SELECT doc_id, unnest({page_tokens('text')}) AS word FROM parsed),
wc AS (SELECT word, count(*) AS count FROM occ GROUP BY word),
vocab AS (
    SELECT word, pos, count FROM (
        SELECT word, CAST(row_number() OVER (ORDER BY count DESC, word) - 1 AS INTEGER) AS pos, count FROM wc
    ) WHERE pos < 20000
),
tc AS (SELECT o.doc_id, v.pos, count(*) AS c FROM occ o JOIN vocab v USING (word) GROUP BY o.doc_id, v.pos),
points AS (
    SELECT doc_id, CAST(starts_with(doc_id, 'AU') AS INTEGER) AS label, pos,
        CAST(c AS DOUBLE) / sum(c) OVER (PARTITION BY doc_id) AS tf
    FROM tc
),
test_parsed AS ({_parsed('test_lines')}),
test_occ AS (SELECT doc_id, unnest({page_tokens('text')}) AS word FROM test_parsed),
test_tc AS (
    SELECT o.doc_id, v.pos, count(*) AS c FROM test_occ o JOIN vocab v USING (word) GROUP BY o.doc_id, v.pos
),
test_points AS (
    SELECT doc_id, CAST(starts_with(doc_id, 'AU') AS INTEGER) AS label, pos,
        CAST(c AS DOUBLE) / sum(c) OVER (PARTITION BY doc_id) AS tf
    FROM test_tc
)
"""

TRAINING_POINTS = TRAINING_CTE + "SELECT doc_id, label, pos, tf FROM points"

HELD_OUT_TERM_FREQUENCY = TRAINING_CTE + "SELECT doc_id, label, pos, tf FROM test_points"

PROBE_WORD_POSITIONS = TRAINING_CTE + """
SELECT p.word, v.pos
FROM (VALUES ('applicant'), ('and'), ('attack'), ('protein'), ('car')) AS p(word)
LEFT JOIN vocab v USING (word)
"""

SIMILAR_PAGE_PAIRS = CORPUS_CTE + """
, page_norms AS (
    SELECT doc_id, sqrt(sum(weight * weight)) AS nd FROM tfidf GROUP BY doc_id HAVING sqrt(sum(weight * weight)) > 0
),
page_dots AS (
    SELECT a.doc_id, b.doc_id AS other_doc_id, sum(a.weight * b.weight) AS dot
    FROM tfidf a JOIN tfidf b ON a.pos = b.pos AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id
),
page_cosines AS (
    SELECT d.doc_id, d.other_doc_id, d.dot / (na.nd * nb.nd) AS cosine
    FROM page_dots d JOIN page_norms na ON na.doc_id = d.doc_id JOIN page_norms nb ON nb.doc_id = d.other_doc_id
)
SELECT doc_id, rank, other_doc_id, cosine FROM (
    SELECT doc_id, other_doc_id, cosine,
        CAST(row_number() OVER (PARTITION BY doc_id ORDER BY round(cosine, 12) DESC, other_doc_id) AS INTEGER) AS rank
    FROM page_cosines WHERE cosine > 0
) WHERE rank <= 5
"""

KNN_LEAVE_ONE_OUT_ACCURACY = CORPUS_CTE + """
, linked AS (SELECT * FROM tfidf WHERE doc_id IN (SELECT doc_id FROM links)),
linked_pages AS (SELECT DISTINCT doc_id FROM linked),
linked_dots AS (
    SELECT a.doc_id, b.doc_id AS other_doc_id, sum(a.weight * b.weight) AS score
    FROM linked a JOIN linked b ON a.pos = b.pos AND a.doc_id <> b.doc_id GROUP BY a.doc_id, b.doc_id
),
page_pairs AS (
    SELECT p.doc_id, q.doc_id AS other_doc_id, coalesce(d.score, 0.0) AS score
    FROM linked_pages p JOIN linked_pages q ON p.doc_id <> q.doc_id
    LEFT JOIN linked_dots d ON d.doc_id = p.doc_id AND d.other_doc_id = q.doc_id
),
neighbour_rows AS (
    SELECT * FROM (
        SELECT pp.doc_id, pp.other_doc_id, pp.score, l.category,
            row_number() OVER (PARTITION BY pp.doc_id
                               ORDER BY round(pp.score, 12) DESC, pp.other_doc_id, l.category) AS r
        FROM page_pairs pp JOIN links l ON l.doc_id = pp.other_doc_id
    ) WHERE r <= 10
),
page_votes AS (SELECT doc_id, category, count(*) AS votes FROM neighbour_rows GROUP BY doc_id, category),
predicted AS (
    SELECT * FROM (
        SELECT doc_id, category, row_number() OVER (PARTITION BY doc_id ORDER BY votes DESC, category) AS r
        FROM page_votes
    ) WHERE r = 1
),
judged AS (
    SELECT p.doc_id, EXISTS (SELECT 1 FROM links l WHERE l.doc_id = p.doc_id AND l.category = p.category) AS correct
    FROM predicted p
)
SELECT count(*) AS pages, count(*) FILTER (WHERE correct) AS correct,
    CAST(count(*) FILTER (WHERE correct) AS DOUBLE) / count(*) AS accuracy
FROM judged
"""

RELATED_CATEGORIES = f"""
WITH links AS (SELECT DISTINCT doc_id, category FROM ({LINKS_CTE_BODY}) WHERE category <> ''),
sizes AS (SELECT category, count(*) AS n FROM links GROUP BY category),
pairs AS (
    SELECT a.category, b.category AS other_category, count(*) AS shared
    FROM links a JOIN links b ON a.doc_id = b.doc_id AND a.category <> b.category GROUP BY ALL
),
scored AS (
    SELECT p.*, shared / CAST(a.n + b.n - shared AS DOUBLE) AS jaccard
    FROM pairs p JOIN sizes a ON a.category = p.category JOIN sizes b ON b.category = other_category
)
SELECT category, rank, other_category, shared, jaccard FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY jaccard DESC, other_category) AS INTEGER) AS rank FROM scored
) WHERE rank <= 5
"""

TAG_UNCATEGORISED_PAGES = f"""
{CORPUS_CTE},
named AS (SELECT DISTINCT doc_id, category FROM links WHERE category <> '' AND doc_id IN (SELECT doc_id FROM tc)),
sizes AS (SELECT category, count(*) AS pages FROM named GROUP BY category),
words AS (SELECT category, pos, sum(c) AS n FROM tc JOIN named USING (doc_id) GROUP BY category, pos),
tokens AS (SELECT category, sum(n) AS n FROM words GROUP BY category),
untagged AS (SELECT * FROM tc WHERE doc_id NOT IN (SELECT doc_id FROM links WHERE category <> '')),
lengths AS (SELECT doc_id, sum(c) AS m FROM untagged GROUP BY doc_id),
gains AS (
    SELECT u.doc_id, w.category, sum(u.c * ln(w.n + 1)) AS gain FROM untagged u JOIN words w USING (pos) GROUP BY ALL
),
scored AS (
    SELECT l.doc_id, s.category, ln(s.pages / (SELECT sum(pages) FROM sizes))
        - l.m * ln(t.n + (SELECT count(*) FROM vocab)) + coalesce(g.gain, 0) AS score
    FROM lengths l CROSS JOIN sizes s JOIN tokens t ON t.category = s.category
    LEFT JOIN gains g ON g.doc_id = l.doc_id AND g.category = s.category
)
SELECT doc_id, rank, category, score FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY doc_id ORDER BY round(score, 6) DESC, category) AS INTEGER) AS rank FROM scored
) WHERE rank <= 3
"""

CHARACTERISTIC_PHRASES = f"""
WITH words AS (SELECT {page_tokens('text')} AS t FROM ({_parsed('page_lines')})),
pairs AS (SELECT unnest(t[:-2]) AS a, unnest(t[2:]) AS b FROM words WHERE len(t) > 1),
k AS (SELECT a, b, count(*) AS k FROM pairs GROUP BY a, b),
counted AS (
    SELECT a, b, k, CAST(sum(k) OVER (PARTITION BY a) AS DOUBLE) AS r, CAST(sum(k) OVER (PARTITION BY b) AS DOUBLE) AS s,
        CAST(sum(k) OVER () AS DOUBLE) AS n
    FROM k
),
scored AS (
    SELECT a, b, k, r, s, n, 2 * (
        k * ln(k * n / (r * s))
        + CASE WHEN r > k THEN (r - k) * ln((r - k) * n / (r * (n - s))) ELSE 0 END
        + CASE WHEN s > k THEN (s - k) * ln((s - k) * n / ((n - r) * s)) ELSE 0 END
        + CASE WHEN n - r - s + k > 0 THEN (n - r - s + k) * ln((n - r - s + k) * n / ((n - r) * (n - s))) ELSE 0 END
    ) AS score
    FROM counted
)
SELECT a AS first_word, b AS second_word, k AS count, score FROM scored
WHERE k >= 5 AND k > r * s / n AND score >= 10.83
    AND a NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL)
    AND b NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL)
"""
