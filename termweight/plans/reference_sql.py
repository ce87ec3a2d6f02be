"""Reference SQL for DuckDB: what each deterministic job returns.

Each constant is a complete DuckDB query over the tables registered as views
under their own names (``corpus_files``, ``corpus_lines``, ``weight_lines``,
...). The test suite runs them next to the Spark jobs and compares results;
they restate the rules in a second engine rather than sharing code with the
jobs. Defaults (the most-asked query, the newest build) are restated too.

The token pattern uses RE2's Unicode classes, which match the Java pattern
used by the jobs.
"""

from __future__ import annotations

TOKEN_RE = r"[\pL\p{Nd}_][\pL\p{Nd}\p{Mn}_]*"
TRIM_RE = r"^[\x00-\x20]+|[\x00-\x20]+$"
DECIMAL_RE = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?"


def _sql(text: str) -> str:
    return (text.replace("@TOKEN@", TOKEN_RE).replace("@TRIM@", TRIM_RE)
            .replace("@DECIMAL@", DECIMAL_RE).strip() + "\n")


# ------------------------------------------------------------------ corpus

_CORPUS = """
vis_files AS (
    SELECT path, regexp_extract(path, '[^/]*$') AS doc_id
    FROM corpus_files
    WHERE NOT (starts_with(regexp_extract(path, '[^/]*$'), '_')
               OR starts_with(regexp_extract(path, '[^/]*$'), '.'))
),
corpus AS (
    SELECT DISTINCT path, line_no, line, regexp_extract(path, '[^/]*$') AS doc_id
    FROM corpus_lines
    WHERE path IN (SELECT path FROM vis_files)
),
tokens AS (
    SELECT doc_id, term FROM (
        SELECT doc_id, unnest(regexp_extract_all(lower(line), '@TOKEN@')) AS term FROM corpus)
    WHERE regexp_matches(term, '[a-z]')
),
counts AS (
    SELECT term, doc_id, count(*)::BIGINT AS n FROM tokens GROUP BY term, doc_id
),
n_docs AS (SELECT count(DISTINCT doc_id)::BIGINT AS n FROM vis_files),
dfs AS (SELECT term, count(*)::BIGINT AS df FROM counts GROUP BY term),
postings AS (
    SELECT c.term, c.doc_id, c.n, 1 + log10(c.n) AS tf, d.df,
           (1 + log10(c.n)) * log10(1 + ((SELECT n FROM n_docs) // d.df)) AS tfidf
    FROM counts c JOIN dfs d USING (term)
)
"""

_LIVE_QUERY = """
asked AS (
    SELECT query, count(DISTINCT request_id) AS k
    FROM search_requests
    WHERE build_id IS NULL
      AND len(list_filter(regexp_extract_all(lower(query), '@TOKEN@'),
                          lambda x: regexp_matches(x, '[a-z]'))) > 0
    GROUP BY query
),
default_q AS (SELECT query FROM asked ORDER BY k DESC, query LIMIT 1),
q_terms AS (
    SELECT DISTINCT unnest(list_filter(regexp_extract_all(lower(query), '@TOKEN@'),
                                       lambda x: regexp_matches(x, '[a-z]'))) AS term
    FROM default_q
)
"""

READ_CORPUS = _sql(f"""
WITH {_CORPUS}
SELECT doc_id, path, line_no, line AS text FROM corpus
""")

CORPUS_SIZE = _sql("""
WITH files AS (
    SELECT path, regexp_extract(path, '[^/]*$') AS doc_id,
           NOT (starts_with(regexp_extract(path, '[^/]*$'), '_')
                OR starts_with(regexp_extract(path, '[^/]*$'), '.')) AS visible,
           path IN (SELECT path FROM corpus_lines) AS has_lines
    FROM corpus_files
)
SELECT count(DISTINCT doc_id) FILTER (WHERE visible)::BIGINT AS n_docs,
       count(*) FILTER (WHERE visible)::BIGINT AS n_files,
       count(*) FILTER (WHERE visible AND NOT has_lines)::BIGINT AS n_empty,
       count(*) FILTER (WHERE NOT visible)::BIGINT AS n_hidden
FROM files
""")

TOKEN_TABLE = _sql(f"""
WITH {_CORPUS},
kept AS (
    SELECT path, line_no, doc_id,
           list_filter(regexp_extract_all(lower(line), '@TOKEN@'),
                       lambda x: regexp_matches(x, '[a-z]')) AS toks
    FROM corpus
)
SELECT path, line_no, generate_subscripts(toks, 1)::BIGINT AS pos, doc_id, unnest(toks) AS term
FROM kept
""")

TERM_COUNTS = _sql(f"WITH {_CORPUS} SELECT term, doc_id, n FROM counts")

TERM_FREQUENCY_LN = _sql(f"WITH {_CORPUS} SELECT term, doc_id, 1 + ln(n) AS tf FROM counts")

TERM_FREQUENCY_LOG10 = _sql(f"WITH {_CORPUS} SELECT term, doc_id, n, 1 + log10(n) AS tf FROM counts")

DOCUMENT_FREQUENCY = _sql(f"WITH {_CORPUS} SELECT term, df FROM dfs")

INVERSE_DOCUMENT_FREQUENCY = _sql(f"""
WITH {_CORPUS}
SELECT term, df, log10(1 + ((SELECT n FROM n_docs) // df)) AS idf FROM dfs
""")

TFIDF_INDEX = _sql(f"WITH {_CORPUS} SELECT term, doc_id, tf, df, tfidf FROM postings")

TFIDF_WEIGHTS = _sql(f"WITH {_CORPUS} SELECT term, doc_id, tfidf FROM postings")

TFIDF_REAL_DIVISION = _sql(f"""
WITH {_CORPUS}
SELECT term, doc_id, tf * log10(1 + (SELECT n FROM n_docs) / df) AS tfidf, tfidf AS tfidf_int
FROM postings
""")

VOCABULARY_STATISTICS = _sql(f"""
WITH {_CORPUS}
SELECT term, sum(n)::BIGINT AS cf, count(*)::BIGINT AS df,
       log10(1 + ((SELECT n FROM n_docs) // count(*))) AS idf
FROM counts GROUP BY term
""")

TFIDF_PER_COLLECTION = _sql(f"""
WITH {_CORPUS},
coll_tokens AS (
    SELECT c, doc_id, term FROM (
        SELECT CASE WHEN length(path) - length(replace(path, '/', '')) >= 4
                    THEN array_to_string(string_split(path, '/')[1:4], '/') ELSE path END AS c,
               doc_id, unnest(regexp_extract_all(lower(line), '@TOKEN@')) AS term
        FROM corpus)
    WHERE regexp_matches(term, '[a-z]')
),
cc AS (SELECT c, term, doc_id, count(*) AS n FROM coll_tokens GROUP BY ALL),
cdf AS (SELECT c, term, count(*) AS df FROM cc GROUP BY ALL),
cn AS (
    SELECT CASE WHEN length(path) - length(replace(path, '/', '')) >= 4
                THEN array_to_string(string_split(path, '/')[1:4], '/') ELSE path END AS c,
           count(DISTINCT doc_id) AS n_c
    FROM vis_files GROUP BY 1
)
SELECT cc.c AS collection, cc.term, cc.doc_id,
       (1 + log10(cc.n)) * log10(1 + (cn.n_c // cdf.df)) AS tfidf
FROM cc JOIN cdf USING (c, term) JOIN cn USING (c)
""")

STORED_COUNTS_ROUND_TRIP = _sql(f"""
WITH {_CORPUS}
SELECT term, lower(regexp_replace(doc_id, '@TRIM@', '', 'g')) AS doc_id, sum(n)::BIGINT AS n
FROM counts GROUP BY 1, 2
""")

CORPUS_SEARCH = _sql(f"""
WITH {_CORPUS}, {_LIVE_QUERY}
SELECT doc_id, sum(tfidf) AS score FROM postings
WHERE term IN (SELECT term FROM q_terms) GROUP BY doc_id
""")

BUILT_INDEX_SEARCH = _sql(f"""
WITH {_CORPUS}
SELECT lower(regexp_replace(doc_id, '@TRIM@', '', 'g')) AS id, sum(tfidf) AS score FROM postings
WHERE term IN ('table', 'of', 'contents') GROUP BY id
""")

INDEX_PREFIX_SEARCH = _sql(f"""
WITH {_CORPUS}
SELECT doc_id, count(*)::BIGINT AS n_terms, sum(tfidf) AS score FROM postings
WHERE starts_with(term, 'con') OR starts_with(term, 'lic') GROUP BY doc_id
""")

SEARCH_EXPLAIN = _sql(f"""
WITH {_CORPUS}, {_LIVE_QUERY}
SELECT doc_id, term, df, tfidf FROM postings WHERE term IN (SELECT term FROM q_terms)
""")

PSEUDO_RELEVANCE_FEEDBACK = _sql(f"""
WITH {_CORPUS}, {_LIVE_QUERY},
first_round AS (
    SELECT doc_id, sum(tfidf) AS score FROM postings
    WHERE term IN (SELECT term FROM q_terms) GROUP BY doc_id
),
top_docs AS (SELECT doc_id FROM first_round ORDER BY round(score, 9) DESC, doc_id LIMIT 10),
feedback AS (
    SELECT term, sum(tfidf) AS w FROM postings
    WHERE doc_id IN (SELECT doc_id FROM top_docs) AND term NOT IN (SELECT term FROM q_terms)
    GROUP BY term ORDER BY round(w, 9) DESC, term LIMIT 5
),
expanded AS (SELECT term FROM q_terms UNION SELECT term FROM feedback)
SELECT doc_id, sum(tfidf) AS score FROM postings
WHERE term IN (SELECT term FROM expanded) GROUP BY doc_id
""")

DOCUMENT_LENGTHS = _sql(f"""
WITH {_CORPUS},
docs AS (SELECT doc_id, count(DISTINCT path)::BIGINT AS n_files FROM vis_files GROUP BY doc_id),
nl AS (SELECT doc_id, count(*)::BIGINT AS n_lines FROM corpus GROUP BY doc_id),
nt AS (SELECT doc_id, sum(n)::BIGINT AS n_tokens, count(*)::BIGINT AS n_terms
       FROM counts GROUP BY doc_id)
SELECT d.doc_id, d.n_files, coalesce(nl.n_lines, 0)::BIGINT AS n_lines,
       coalesce(nt.n_tokens, 0)::BIGINT AS n_tokens, coalesce(nt.n_terms, 0)::BIGINT AS n_terms
FROM docs d LEFT JOIN nl USING (doc_id) LEFT JOIN nt USING (doc_id)
""")

EMPTY_DOCUMENTS = _sql(f"""
WITH lengths AS ({DOCUMENT_LENGTHS.rstrip()})
SELECT doc_id, n_files, n_lines FROM lengths WHERE n_tokens = 0
""")

BASENAME_COLLISIONS = _sql(f"""
WITH {_CORPUS},
names AS (
    SELECT doc_id, count(DISTINCT path)::BIGINT AS n_files, list_sort(list(DISTINCT path)) AS paths
    FROM vis_files GROUP BY doc_id
),
folds AS (SELECT lower(doc_id) AS f, count(*)::BIGINT AS folds FROM names GROUP BY 1)
SELECT doc_id, n_files, paths, folds
FROM names JOIN folds ON lower(names.doc_id) = folds.f
WHERE n_files >= 2 OR folds >= 2
""")

DOCUMENT_VECTOR_NORMS = _sql(f"""
WITH {_CORPUS}
SELECT doc_id, sqrt(sum(tfidf * tfidf)) AS norm, count(*)::BIGINT AS n_terms
FROM postings GROUP BY doc_id
""")

TOP_TERMS_PER_DOCUMENT = _sql(f"""
WITH {_CORPUS},
ranked AS (
    SELECT doc_id, term, tfidf,
           row_number() OVER (PARTITION BY doc_id ORDER BY tfidf DESC, term) AS rank
    FROM postings
)
SELECT doc_id, rank::BIGINT AS rank, term, tfidf FROM ranked WHERE rank <= 10
""")

MORE_LIKE_THIS = _sql(f"""
WITH {_CORPUS},
target AS (SELECT min(doc_id) AS d FROM postings),
norms AS (SELECT doc_id, sqrt(sum(tfidf * tfidf)) AS norm FROM postings GROUP BY doc_id),
q AS (SELECT term, tfidf AS wq FROM postings WHERE doc_id = (SELECT d FROM target)),
dots AS (
    SELECT p.doc_id, sum(p.tfidf * q.wq) AS dot
    FROM postings p JOIN q USING (term)
    WHERE p.doc_id <> (SELECT d FROM target)
    GROUP BY p.doc_id
),
scored AS (
    SELECT dots.doc_id,
           dot / (norms.norm * (SELECT norm FROM norms WHERE doc_id = (SELECT d FROM target)))
               AS cosine
    FROM dots JOIN norms USING (doc_id)
),
ranked AS (
    SELECT doc_id, cosine, row_number() OVER (ORDER BY round(cosine, 9) DESC, doc_id) AS rank
    FROM scored WHERE cosine > 0
)
SELECT rank::BIGINT AS rank, doc_id, cosine FROM ranked WHERE rank <= 20
""")

_COSINE_PAIRS = """
norms AS (SELECT doc_id, sqrt(sum(tfidf * tfidf)) AS norm FROM postings GROUP BY doc_id),
unit AS (
    SELECT p.term, p.doc_id, p.tfidf / n.norm AS u
    FROM postings p JOIN norms n USING (doc_id) WHERE n.norm > 0 AND p.tfidf <> 0
),
pairs AS (
    SELECT a.doc_id AS doc_a, b.doc_id AS doc_b, sum(a.u * b.u) AS cosine
    FROM unit a JOIN unit b ON a.term = b.term AND a.doc_id < b.doc_id
    GROUP BY 1, 2
)
"""

COSINE_SIMILARITY_PAIRS = _sql(f"""
WITH {_CORPUS}, {_COSINE_PAIRS}
SELECT doc_a, doc_b, cosine FROM pairs WHERE cosine >= 0.8 - 1e-12
""")

NEAR_DUPLICATE_DOCUMENTS = _sql(f"""
WITH {_CORPUS},
sets AS (SELECT DISTINCT doc_id, term FROM counts),
sizes AS (SELECT doc_id, count(*) AS size FROM sets GROUP BY doc_id HAVING count(*) >= 5),
kept AS (SELECT s.doc_id, s.term, z.size FROM sets s JOIN sizes z USING (doc_id)),
overlap AS (
    SELECT a.doc_id AS doc_a, b.doc_id AS doc_b, a.size AS sa, b.size AS sb, count(*) AS o
    FROM kept a JOIN kept b ON a.term = b.term AND a.doc_id < b.doc_id
    GROUP BY 1, 2, 3, 4
)
SELECT doc_a, doc_b, o / (sa + sb - o) AS j_est FROM overlap WHERE o / (sa + sb - o) >= 0.8
""")

CORPUS_INGEST_VALIDATION = _sql("""
WITH groups AS (
    SELECT path, line_no, count(*)::BIGINT AS k, bool_or(line IS NULL) AS is_null
    FROM corpus_lines GROUP BY path, line_no
),
tagged AS (
    SELECT g.*, g.path IN (SELECT path FROM corpus_files) AS listed,
           starts_with(regexp_extract(g.path, '[^/]*$'), '_')
           OR starts_with(regexp_extract(g.path, '[^/]*$'), '.') AS hidden
    FROM groups g
)
SELECT path, line_no, 'unlisted' AS issue, k AS n FROM tagged WHERE NOT listed
UNION ALL SELECT path, line_no, 'hidden', k FROM tagged WHERE listed AND hidden
UNION ALL SELECT path, line_no, 'repeat', k - 1 FROM tagged WHERE listed AND NOT hidden AND k > 1
UNION ALL SELECT path, line_no, 'null_line', 1 FROM tagged WHERE listed AND NOT hidden AND is_null
""")

# ------------------------------------------------------------------ tables as corpora


def _table_index(source: str, n_docs: str) -> str:
    return f"""
n_docs AS ({n_docs}),
corpus AS ({source}),
tokens AS (
    SELECT doc_id, term FROM (
        SELECT doc_id, unnest(regexp_extract_all(lower(line), '@TOKEN@')) AS term FROM corpus)
    WHERE regexp_matches(term, '[a-z]')
),
counts AS (SELECT term, doc_id, count(*)::BIGINT AS n FROM tokens GROUP BY term, doc_id),
dfs AS (SELECT term, count(*)::BIGINT AS df FROM counts GROUP BY term),
postings AS (
    SELECT c.term, c.doc_id, c.n, (1 + log10(c.n)) * log10(1 + ((SELECT n FROM n_docs) // d.df))
           AS tfidf
    FROM counts c JOIN dfs d USING (term)
)
"""


_DOCUMENTS = _table_index("SELECT doc_id, text AS line FROM documents",
                          "SELECT count(DISTINCT doc_id)::BIGINT AS n FROM documents")
_PAGES = _table_index("SELECT page_id AS doc_id, html AS line FROM pages",
                      "SELECT count(DISTINCT page_id)::BIGINT AS n FROM pages")
_CONVERSATIONS = _table_index(
    "SELECT conv_id AS doc_id, text AS line FROM "
    "(SELECT DISTINCT conv_id, turn, role, text FROM conversations)",
    "SELECT count(DISTINCT conv_id)::BIGINT AS n FROM conversations")
_DOC_QUERY = """
q_terms AS (
    SELECT DISTINCT unnest(list_filter(regexp_extract_all(lower('thing que the'), '@TOKEN@'),
                                       lambda x: regexp_matches(x, '[a-z]'))) AS term
)
"""

DOCUMENTS_TERM_COUNTS = _sql(f"WITH {_DOCUMENTS} SELECT term, doc_id, n FROM counts")
DOCUMENTS_TFIDF_INDEX = _sql(f"WITH {_DOCUMENTS} SELECT term, doc_id, tfidf FROM postings")
PAGES_TFIDF_INDEX = _sql(f"WITH {_PAGES} SELECT term, doc_id, tfidf FROM postings")
CONVERSATIONS_TFIDF_INDEX = _sql(f"WITH {_CONVERSATIONS} SELECT term, doc_id, tfidf FROM postings")

DOCUMENTS_SEARCH = _sql(f"""
WITH {_DOCUMENTS}, {_DOC_QUERY}
SELECT doc_id, sum(tfidf) AS score FROM postings
WHERE term IN (SELECT term FROM q_terms) GROUP BY doc_id
""")
PAGES_SEARCH = _sql(f"""
WITH {_PAGES}, {_DOC_QUERY}
SELECT doc_id, sum(tfidf) AS score FROM postings
WHERE term IN (SELECT term FROM q_terms) GROUP BY doc_id
""")
CONVERSATIONS_SEARCH = _sql(f"""
WITH {_CONVERSATIONS}, {_DOC_QUERY}
SELECT doc_id, sum(tfidf) AS score FROM postings
WHERE term IN (SELECT term FROM q_terms) GROUP BY doc_id
""")
DOCUMENTS_TOP_K_SEARCH = _sql(f"""
WITH {_DOCUMENTS}, {_DOC_QUERY},
scores AS (
    SELECT doc_id, sum(tfidf) AS score FROM postings
    WHERE term IN (SELECT term FROM q_terms) GROUP BY doc_id
),
ranked AS (SELECT doc_id, score, row_number() OVER (ORDER BY round(score, 9) DESC, doc_id) AS rank
           FROM scores)
SELECT rank::BIGINT AS rank, doc_id, score FROM ranked WHERE rank <= 10
""")

# ------------------------------------------------------------------ stored builds

_STORED = """
builds AS (
    SELECT build_id, regexp_replace(dir, '/+$', '') AS dir, kind, n_docs, built_at
    FROM weight_builds
),
assigned AS (
    SELECT l.path, l.line_no, b.build_id, b.kind, b.dir,
           row_number() OVER (PARTITION BY l.path, l.line_no
                              ORDER BY length(b.dir) DESC, b.build_id DESC) AS rk
    FROM weight_lines l JOIN builds b ON starts_with(l.path, b.dir || '/')
),
wl AS (
    SELECT l.path, l.line_no, l.line, a.build_id, a.kind,
           len(list_filter(string_split(substr(l.path, length(a.dir) + 2), '/'),
                           lambda c: starts_with(c, '_') OR starts_with(c, '.'))) > 0 AS hidden
    FROM weight_lines l LEFT JOIN (SELECT * FROM assigned WHERE rk = 1) a USING (path, line_no)
),
p1 AS (
    SELECT *, lower(regexp_replace(line, '@TRIM@', '', 'g')) AS clean FROM wl
),
p2 AS (SELECT *, strpos(clean, '#####') AS at_pos FROM p1),
p3 AS (
    SELECT *, CASE WHEN at_pos > 0 THEN substr(clean, 1, at_pos - 1) END AS term,
              CASE WHEN at_pos > 0 THEN substr(clean, at_pos + 5) END AS rest
    FROM p2
),
p4 AS (
    SELECT *, coalesce(strpos(rest, chr(9)) > 0, false) AS has_tab,
              regexp_extract(rest, '[^\t]*$') AS value_raw
    FROM p3
),
p5 AS (
    SELECT *, CASE WHEN has_tab THEN regexp_replace(
                  substr(rest, 1, length(rest) - length(value_raw) - 1), '@TRIM@', '', 'g') END
                  AS doc_id,
              lower(regexp_replace(value_raw, '@TRIM@', '', 'g')) AS value_text
    FROM p4
),
p6 AS (
    SELECT *, CASE WHEN has_tab AND regexp_full_match(value_text, '@DECIMAL@')
                        AND isfinite(TRY_CAST(value_text AS DOUBLE))
                   THEN TRY_CAST(value_text AS DOUBLE) END AS value
    FROM p5
),
classified AS (
    SELECT *, CASE WHEN build_id IS NULL THEN 'orphan'
                   WHEN hidden THEN 'hidden'
                   WHEN clean = '' THEN 'blank'
                   WHEN at_pos = 0 THEN 'no_delimiter'
                   WHEN NOT has_tab THEN 'no_value'
                   WHEN term = '' THEN 'empty_term'
                   WHEN value IS NULL THEN 'bad_number' END AS reason
    FROM p6
),
parsed AS (
    SELECT build_id, kind, path, line_no, term, doc_id, value FROM classified WHERE reason IS NULL
)
"""

_LATEST_TFIDF = """
tfidf_build AS (
    SELECT build_id FROM weight_builds WHERE kind = 'tfidf'
    ORDER BY built_at DESC, build_id DESC LIMIT 1
),
asked AS (
    SELECT query, count(DISTINCT request_id) AS k
    FROM search_requests
    WHERE build_id = (SELECT build_id FROM tfidf_build)
      AND len(list_filter(regexp_extract_all(lower(query), '@TOKEN@'),
                          lambda x: regexp_matches(x, '[a-z]'))) > 0
    GROUP BY query
),
default_q AS (SELECT query FROM asked ORDER BY k DESC, query LIMIT 1),
q_terms AS (
    SELECT DISTINCT unnest(list_filter(regexp_extract_all(lower(query), '@TOKEN@'),
                                       lambda x: regexp_matches(x, '[a-z]'))) AS term
    FROM default_q
)
"""

READ_WEIGHTS = _sql(f"WITH {_STORED} SELECT * FROM parsed")

WEIGHT_LINES_QUARANTINE = _sql(f"""
WITH {_STORED}
SELECT path, line_no, line, reason FROM classified WHERE reason IS NOT NULL
""")

TFIDF_FROM_STORED_TF = _sql(f"""
WITH {_STORED},
b AS (
    SELECT build_id, n_docs FROM weight_builds WHERE kind = 'tf_log10'
    ORDER BY built_at DESC, build_id DESC LIMIT 1
),
rows AS (
    SELECT term, doc_id, value FROM classified
    WHERE build_id = (SELECT build_id FROM b)
      AND (reason IS NULL OR reason = 'empty_term') AND value IS NOT NULL
),
dfs AS (SELECT term, count(*) AS df FROM rows GROUP BY term)
SELECT term, doc_id, value * log10(1 + ((SELECT n_docs FROM b) // df)) AS tfidf
FROM rows JOIN dfs USING (term)
""")

STORED_SEARCH = _sql(f"""
WITH {_STORED}, {_LATEST_TFIDF}
SELECT doc_id, sum(value) AS score FROM parsed
WHERE build_id = (SELECT build_id FROM tfidf_build) AND term IN (SELECT term FROM q_terms)
GROUP BY doc_id
""")

STORED_MATCH_TERMS = _sql(f"""
WITH {_STORED}, {_LATEST_TFIDF}
SELECT path, line_no, term, doc_id, value AS tfidf FROM parsed
WHERE build_id = (SELECT build_id FROM tfidf_build) AND term IN (SELECT term FROM q_terms)
""")

MERGE_TFIDF_BUILDS = _sql(f"""
WITH {_STORED},
ranked AS (
    SELECT p.term, p.doc_id, p.value, p.build_id,
           row_number() OVER (PARTITION BY p.term, p.doc_id
                              ORDER BY b.built_at DESC, p.build_id DESC, p.path DESC,
                                       p.line_no DESC) AS rk
    FROM parsed p JOIN weight_builds b USING (build_id)
    WHERE p.kind = 'tfidf'
)
SELECT term, doc_id, value, build_id FROM ranked WHERE rk = 1
""")

TERM_FREQUENCY_FROM_STORED_COUNTS = _sql(f"""
WITH {_STORED},
b AS (
    SELECT build_id FROM weight_builds WHERE kind = 'count'
    ORDER BY built_at DESC, build_id DESC LIMIT 1
),
c AS (
    SELECT term, doc_id, sum(value::BIGINT)::BIGINT AS n FROM parsed
    WHERE build_id = (SELECT build_id FROM b) AND value >= 1 AND value = floor(value)
    GROUP BY term, doc_id
)
SELECT term, doc_id, n, 1 + ln(n) AS tf_ln, 1 + log10(n) AS tf_log10 FROM c
""")

SEARCH_ALL_BUILDS = _sql(f"""
WITH {_STORED},
asked AS (
    SELECT query, count(DISTINCT request_id) AS k
    FROM search_requests
    WHERE build_id IS NOT NULL
      AND len(list_filter(regexp_extract_all(lower(query), '@TOKEN@'),
                          lambda x: regexp_matches(x, '[a-z]'))) > 0
    GROUP BY query
),
default_q AS (SELECT query FROM asked ORDER BY k DESC, query LIMIT 1),
q_terms AS (
    SELECT DISTINCT unnest(list_filter(regexp_extract_all(lower(query), '@TOKEN@'),
                                       lambda x: regexp_matches(x, '[a-z]'))) AS term
    FROM default_q
)
SELECT build_id, doc_id, sum(value) AS score FROM parsed
WHERE kind = 'tfidf' AND term IN (SELECT term FROM q_terms)
GROUP BY build_id, doc_id
""")

STORED_BUILD_INVENTORY = _sql(f"""
WITH {_STORED},
s AS (
    SELECT build_id,
           count(DISTINCT path) FILTER (WHERE NOT hidden)::BIGINT AS n_parts,
           count(*) FILTER (WHERE NOT hidden)::BIGINT AS n_lines,
           count(*) FILTER (WHERE reason IS NULL)::BIGINT AS n_parsed,
           count(*) FILTER (WHERE hidden)::BIGINT AS n_hidden,
           count(DISTINCT doc_id) FILTER (WHERE reason IS NULL)::BIGINT AS n_docs_seen,
           count(DISTINCT term) FILTER (WHERE reason IS NULL)::BIGINT AS n_terms
    FROM classified WHERE build_id IS NOT NULL GROUP BY build_id
)
SELECT b.build_id, b.kind, coalesce(n_parts, 0)::BIGINT AS n_parts,
       coalesce(n_lines, 0)::BIGINT AS n_lines, coalesce(n_parsed, 0)::BIGINT AS n_parsed,
       (coalesce(n_lines, 0) - coalesce(n_parsed, 0))::BIGINT AS n_rejected,
       coalesce(n_hidden, 0)::BIGINT AS n_hidden, coalesce(n_docs_seen, 0)::BIGINT AS n_docs_seen,
       coalesce(n_terms, 0)::BIGINT AS n_terms
FROM weight_builds b LEFT JOIN s USING (build_id)
""")

VALIDATE_BUILD_N_DOCS = _sql(f"""
WITH {_STORED},
seen AS (SELECT build_id, count(DISTINCT doc_id)::BIGINT AS n_docs_seen FROM parsed
         GROUP BY build_id)
SELECT b.build_id, b.n_docs, coalesce(seen.n_docs_seen, 0)::BIGINT AS n_docs_seen,
       CASE WHEN b.n_docs IS NULL THEN 'missing'
            WHEN b.n_docs < coalesce(seen.n_docs_seen, 0) THEN 'low'
            WHEN b.n_docs > coalesce(seen.n_docs_seen, 0) THEN 'high'
            ELSE 'ok' END AS status
FROM weight_builds b LEFT JOIN seen USING (build_id)
WHERE b.kind IN ('tf_log10', 'tfidf')
""")

# ------------------------------------------------------------------ search log

_REQUESTS = """
reqs AS (
    SELECT DISTINCT ON (request_id) request_id, asked_at, query, build_id,
           coalesce(list_distinct(list_filter(regexp_extract_all(lower(query), '@TOKEN@'),
                                              lambda x: regexp_matches(x, '[a-z]'))), []) AS toks
    FROM search_requests
),
req_terms AS (SELECT request_id, build_id, unnest(toks) AS term FROM reqs),
all_index AS (
    SELECT NULL::BIGINT AS build_id, term, doc_id, tfidf AS value FROM postings
    UNION ALL
    SELECT build_id, term, doc_id, value FROM parsed WHERE kind = 'tfidf'
),
matches AS (
    SELECT r.request_id, r.term, i.doc_id, i.value
    FROM req_terms r JOIN all_index i
      ON r.term = i.term AND r.build_id IS NOT DISTINCT FROM i.build_id
),
scores AS (SELECT request_id, doc_id, sum(value) AS score FROM matches GROUP BY 1, 2)
"""

BATCH_SEARCH_REQUESTS = _sql(f"""
WITH {_CORPUS}, {_STORED}, {_REQUESTS}
SELECT request_id, doc_id, score FROM scores
""")

TOP_K_SEARCH_REQUESTS = _sql(f"""
WITH {_CORPUS}, {_STORED}, {_REQUESTS},
ranked AS (
    SELECT request_id, doc_id, score,
           row_number() OVER (PARTITION BY request_id ORDER BY round(score, 9) DESC, doc_id) AS rank
    FROM scores
)
SELECT request_id, rank::BIGINT AS rank, doc_id, score FROM ranked WHERE rank <= 10
""")

REQUEST_MATCH_COUNTS = _sql(f"""
WITH {_CORPUS}, {_STORED}, {_REQUESTS},
m AS (
    SELECT request_id, count(DISTINCT term)::BIGINT AS n_matched,
           count(DISTINCT doc_id)::BIGINT AS n_docs
    FROM matches GROUP BY request_id
)
SELECT r.request_id, len(r.toks)::BIGINT AS n_tokens, coalesce(m.n_matched, 0)::BIGINT AS n_matched,
       coalesce(m.n_docs, 0)::BIGINT AS n_docs
FROM reqs r LEFT JOIN m USING (request_id)
""")

UNMATCHED_QUERY_TERMS = _sql(f"""
WITH {_CORPUS},
reqs AS (
    SELECT DISTINCT ON (request_id) request_id, asked_at,
           list_distinct(list_filter(regexp_extract_all(lower(query), '@TOKEN@'),
                                     lambda x: regexp_matches(x, '[a-z]'))) AS toks
    FROM search_requests WHERE build_id IS NULL
),
asked AS (SELECT request_id, asked_at, unnest(toks) AS term FROM reqs)
SELECT term, count(*)::BIGINT AS n_requests, min(asked_at) AS first_asked
FROM asked WHERE term NOT IN (SELECT term FROM counts)
GROUP BY term
""")

PHRASE_SEARCH_REQUESTS = _sql(f"""
WITH {_CORPUS},
phrases AS (
    SELECT DISTINCT request_id, list_filter(regexp_extract_all(lower(query), '@TOKEN@'),
                                            lambda x: regexp_matches(x, '[a-z]')) AS words
    FROM search_requests WHERE build_id IS NULL
),
numbered AS (
    SELECT words, row_number() OVER () AS phrase, len(words) AS length
    FROM (SELECT DISTINCT words FROM phrases WHERE len(words) > 1)
),
slots AS (SELECT phrase, length, unnest(words) AS term, generate_subscripts(words, 1) AS slot FROM numbered),
places AS (
    SELECT doc_id, path, line_no, unnest(words) AS term, generate_subscripts(words, 1) AS pos
    FROM (SELECT doc_id, path, line_no, list_filter(regexp_extract_all(lower(line), '@TOKEN@'),
                                                    lambda x: regexp_matches(x, '[a-z]')) AS words
          FROM corpus)
),
hits AS (
    SELECT phrase, doc_id FROM slots JOIN places USING (term)
    GROUP BY phrase, length, doc_id, path, line_no, pos - slot HAVING count(*) = length
)
SELECT request_id, doc_id, count(*)::BIGINT AS n_hits
FROM phrases JOIN numbered USING (words) JOIN hits USING (phrase)
GROUP BY request_id, doc_id
""")

QUERY_LOG_TERM_COUNTS = _sql("""
WITH reqs AS (
    SELECT DISTINCT ON (request_id) request_id, asked_at,
           list_distinct(list_filter(regexp_extract_all(lower(query), '@TOKEN@'),
                                     lambda x: regexp_matches(x, '[a-z]'))) AS toks
    FROM search_requests
)
SELECT CAST(timezone('UTC', asked_at) AS DATE) AS day, term, count(*)::BIGINT AS n_requests
FROM (SELECT asked_at, unnest(toks) AS term FROM reqs)
GROUP BY 1, 2
""")

HOURLY_REQUEST_VOLUME = _sql("""
WITH reqs AS (
    SELECT DISTINCT ON (request_id) request_id, asked_at, query,
           coalesce(len(list_filter(regexp_extract_all(lower(query), '@TOKEN@'),
                                    lambda x: regexp_matches(x, '[a-z]'))), 0) = 0 AS is_empty
    FROM search_requests
)
SELECT date_trunc('hour', timezone('UTC', asked_at)) AS window_start,
       count(*)::BIGINT AS n_requests,
       count(*) FILTER (WHERE is_empty)::BIGINT AS n_empty,
       count(DISTINCT lower(regexp_replace(query, '@TRIM@', '', 'g')))
           FILTER (WHERE NOT is_empty)::BIGINT AS n_distinct_queries
FROM reqs GROUP BY 1
""")

DAILY_INGEST_TERM_COUNTS = _sql(f"""
WITH {_CORPUS},
dated AS (
    SELECT DISTINCT l.path, l.line_no, l.line, CAST(timezone('UTC', l.ingested_at) AS DATE) AS day,
           regexp_extract(l.path, '[^/]*$') AS doc_id
    FROM corpus_lines l WHERE l.path IN (SELECT path FROM vis_files)
),
dt AS (
    SELECT day, doc_id, term FROM (
        SELECT day, doc_id, unnest(regexp_extract_all(lower(line), '@TOKEN@')) AS term FROM dated)
    WHERE regexp_matches(term, '[a-z]')
)
SELECT day, term, count(*)::BIGINT AS n, count(DISTINCT doc_id)::BIGINT AS n_docs
FROM dt GROUP BY day, term
""")

# ------------------------------------------------------------------ change feed

_FEED = """
latest AS (
    SELECT path, update_id, op, lines FROM (
        SELECT *, row_number() OVER (PARTITION BY path ORDER BY updated_at DESC, update_id DESC)
               AS rk
        FROM file_updates)
    WHERE rk = 1
),
base AS (
    SELECT DISTINCT path, line_no, line FROM corpus_lines
    WHERE path IN (SELECT path FROM corpus_files)
),
snapshot AS (
    SELECT path, line_no, line FROM base WHERE path NOT IN (SELECT path FROM latest)
    UNION ALL
    SELECT path, generate_subscripts(lines, 1)::BIGINT AS line_no, unnest(lines) AS line
    FROM latest WHERE op = 'put'
),
listing AS (
    SELECT f.path, NULL::BIGINT AS last_update_id,
           (SELECT count(DISTINCT line_no) FROM corpus_lines l WHERE l.path = f.path)::BIGINT
               AS n_lines
    FROM (SELECT DISTINCT path FROM corpus_files) f
    WHERE f.path NOT IN (SELECT path FROM latest)
    UNION ALL
    SELECT path, update_id, coalesce(len(lines), 0)::BIGINT FROM latest WHERE op = 'put'
),
vis_files AS (
    SELECT path, regexp_extract(path, '[^/]*$') AS doc_id FROM listing
    WHERE NOT (starts_with(regexp_extract(path, '[^/]*$'), '_')
               OR starts_with(regexp_extract(path, '[^/]*$'), '.'))
),
corpus AS (
    SELECT path, line_no, line, regexp_extract(path, '[^/]*$') AS doc_id FROM snapshot
    WHERE path IN (SELECT path FROM vis_files)
),
tokens AS (
    SELECT doc_id, term FROM (
        SELECT doc_id, unnest(regexp_extract_all(lower(line), '@TOKEN@')) AS term FROM corpus)
    WHERE regexp_matches(term, '[a-z]')
),
counts AS (SELECT term, doc_id, count(*)::BIGINT AS n FROM tokens GROUP BY term, doc_id),
n_docs AS (SELECT count(DISTINCT doc_id)::BIGINT AS n FROM vis_files),
dfs AS (SELECT term, count(*)::BIGINT AS df FROM counts GROUP BY term)
"""

APPLY_FILE_UPDATES = _sql(f"WITH {_FEED} SELECT path, line_no, line FROM snapshot")
UPDATED_FILE_LISTING = _sql(f"WITH {_FEED} SELECT path, last_update_id, n_lines FROM listing")
UPDATED_TERM_COUNTS = _sql(f"WITH {_FEED} SELECT term, doc_id, n FROM counts")
UPDATED_TFIDF_INDEX = _sql(f"""
WITH {_FEED}
SELECT c.term, c.doc_id, (1 + log10(c.n)) * log10(1 + ((SELECT n FROM n_docs) // d.df)) AS tfidf
FROM counts c JOIN dfs d USING (term)
""")

INDEX_CHANGE_SET = _sql(f"""
WITH old_index AS (WITH {_CORPUS} SELECT term, doc_id, tfidf FROM postings),
new_index AS ({UPDATED_TFIDF_INDEX}),
entries AS (
    SELECT term, doc_id, o.tfidf AS old_tfidf, n.tfidf AS new_tfidf,
           CASE WHEN o.tfidf IS NULL THEN 'added' WHEN n.tfidf IS NULL THEN 'removed'
                WHEN abs(n.tfidf - o.tfidf) > 1e-9 THEN 'changed' END AS change
    FROM old_index o FULL JOIN new_index n USING (term, doc_id)
)
SELECT term, doc_id, change, old_tfidf, new_tfidf FROM entries WHERE change IS NOT NULL
""")

INDEX_REFRESH_IMPACT = _sql(f"""
WITH old_index AS (WITH {_CORPUS} SELECT term, doc_id, tfidf FROM postings),
new_index AS ({UPDATED_TFIDF_INDEX}),
asked AS (
    SELECT DISTINCT request_id, unnest(list_filter(regexp_extract_all(lower(query), '@TOKEN@'),
                                                   lambda x: regexp_matches(x, '[a-z]'))) AS term
    FROM search_requests WHERE build_id IS NULL
),
scores AS (
    SELECT side, request_id, doc_id, sum(tfidf) AS score
    FROM asked JOIN (SELECT 'old' AS side, * FROM old_index UNION ALL SELECT 'new', * FROM new_index) USING (term)
    GROUP BY side, request_id, doc_id
),
best AS (
    SELECT side, request_id, doc_id FROM scores
    QUALIFY row_number() OVER (PARTITION BY side, request_id ORDER BY round(score, 9) DESC, doc_id) <= 10
),
moves AS (SELECT request_id, doc_id, bool_or(side = 'old') AS was, bool_or(side = 'new') AS now FROM best GROUP BY ALL)
SELECT request_id, count_if(was AND now)::BIGINT AS n_kept, count_if(was AND NOT now)::BIGINT AS n_dropped,
       count_if(now AND NOT was)::BIGINT AS n_new
FROM moves GROUP BY request_id
""")
