"""Reference SQL (DuckDB dialect) stating what the catalog and search jobs return.

Each constant is a complete query over the input tables registered as views
under their own names (``film_rows``, ``film_updates``, ``search_requests``,
``rec_requests``, ``search_keystrokes``, ``embeddings``). They are written
independently of the Spark jobs, directly from the rules each job follows,
and the tests compare the jobs' results with them. Distances use a dense
(row x dimension) grid, so implicit zeros are checked separately from the
sparse Spark path.
"""


def _row_ctes(source: str, p: str = "") -> str:
    """Typing, eligibility and de-duplication of the raw rows of ``source``.

    Defines ``{p}typed``, ``{p}reasons``, ``{p}elig``, ``{p}conflicted`` and
    ``{p}crow`` (the distinct eligible rows whose id is on no other one).
    """
    return (
        r"""
{p}typed AS (
  SELECT r.*,
    CASE WHEN regexp_full_match(trim(vote_average, ' \t\n\r' || chr(11) || chr(12)),
           '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|(?i:[+-]?inf(inity)?|nan)')
         THEN TRY_CAST(trim(vote_average, ' \t\n\r' || chr(11) || chr(12)) AS FLOAT) END AS t_vote_average,
    CASE WHEN regexp_full_match(trim(popularity, ' \t\n\r' || chr(11) || chr(12)),
           '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|(?i:[+-]?inf(inity)?|nan)')
         THEN TRY_CAST(trim(popularity, ' \t\n\r' || chr(11) || chr(12)) AS FLOAT) END AS t_popularity,
    TRY_CAST(NULLIF(regexp_extract(trim(revenue, ' \t\n\r' || chr(11) || chr(12)), '^([+-]?[0-9]+)([.][0-9]+)?$', 1), '') AS BIGINT) AS t_revenue,
    TRY_CAST(NULLIF(regexp_extract(trim(runtime, ' \t\n\r' || chr(11) || chr(12)), '^([+-]?[0-9]+)([.][0-9]+)?$', 1), '') AS INTEGER) AS t_runtime,
    year(TRY_CAST(
      NULLIF(regexp_extract(trim(release_date, ' \t\n\r' || chr(11) || chr(12)), '(?s)^([0-9]{4})(-([0-9]{1,2})(-([0-9]{1,2}))?)?([ T].*)?$', 1), '')
      || '-' || lpad(coalesce(NULLIF(regexp_extract(trim(release_date, ' \t\n\r' || chr(11) || chr(12)), '(?s)^([0-9]{4})(-([0-9]{1,2})(-([0-9]{1,2}))?)?([ T].*)?$', 3), ''), '1'), 2, '0')
      || '-' || lpad(coalesce(NULLIF(regexp_extract(trim(release_date, ' \t\n\r' || chr(11) || chr(12)), '(?s)^([0-9]{4})(-([0-9]{1,2})(-([0-9]{1,2}))?)?([ T].*)?$', 5), ''), '1'), 2, '0')
      AS DATE))::INTEGER AS t_release_year
  FROM {source} r),
{p}reasons AS (
  SELECT *, CASE
    WHEN NOT coalesce(isfinite(t_vote_average) AND t_vote_average <> 0, false) THEN 'bad_vote_average'
    WHEN NOT coalesce(status = 'Released', false) THEN 'bad_status'
    WHEN t_release_year IS NULL THEN 'bad_release_year'
    WHEN t_revenue IS NULL THEN 'bad_revenue'
    WHEN t_runtime IS NULL THEN 'bad_runtime'
    WHEN NOT coalesce(isfinite(t_popularity) AND t_popularity <> 0, false) THEN 'bad_popularity'
    WHEN poster_path IS NULL THEN 'no_poster' END AS reason
  FROM {p}typed),
{p}elig AS (SELECT DISTINCT * EXCLUDE (reason) FROM {p}reasons WHERE reason IS NULL),
{p}conflicted AS (SELECT id FROM {p}elig GROUP BY id HAVING count(*) >= 2),
{p}crow AS (SELECT * FROM {p}elig WHERE id NOT IN (SELECT id FROM {p}conflicted)),
"""
    ).replace("{p}", p).replace("{source}", source)


# Typing, eligibility and the catalog rows of film_rows.
CATALOG_CTES = _row_ctes("film_rows") + r"""
catalog AS (
  SELECT id, title, t_vote_average AS vote_average, release_date, t_runtime AS runtime,
    coalesce(overview, 'NA') AS overview, poster_path, coalesce(genres, 'NA') AS genres
  FROM crow),
ord AS (
  SELECT id, CASE WHEN regexp_full_match(id, '[0-9]+') THEN 0 ELSE 1 END AS o1,
    CASE WHEN regexp_full_match(id, '[0-9]+') THEN TRY_CAST(id AS DECIMAL(38,0)) END AS o2
  FROM crow)
"""

# Tag tokens, vocabulary, raw and scaled cells of the catalog rows.
_FEATURE_CTES = r"""
blocks AS (
  SELECT id, 0 AS b, 'language' AS block, lower(coalesce(original_language, 'NA')) AS txt FROM crow
  UNION ALL SELECT id, 1, 'genre', lower(coalesce(genres, 'NA')) FROM crow
  UNION ALL SELECT id, 2, 'country', lower(coalesce(production_countries, 'NA')) FROM crow),
tok AS (SELECT id, b, block, list_filter({pieces}, lambda x: x <> '') AS tokens FROM blocks),
cnt AS (SELECT id, b, block, token, count(*) AS n
        FROM (SELECT id, b, block, unnest(tokens) AS token FROM tok) GROUP BY ALL),
tags AS (SELECT b, block, token, sum(n) AS total FROM cnt GROUP BY ALL),
vocab AS (
  SELECT block, token, total::BIGINT AS total, (row_number() OVER (ORDER BY b, total DESC, token) - 1)::INTEGER AS idx FROM tags
  UNION ALL
  SELECT 'numeric', name, (SELECT count(*) FROM crow)::BIGINT, ((SELECT count(*) FROM tags) + pos)::INTEGER
  FROM (VALUES ('vote_average', 0), ('release_year', 1), ('revenue', 2), ('runtime', 3), ('popularity', 4)) v(name, pos)),
rawc AS (
  SELECT c.id, v.idx, c.n::DOUBLE AS value FROM cnt c JOIN vocab v ON v.block = c.block AND v.token = c.token
  UNION ALL
  SELECT id, (SELECT count(*) FROM tags)::INTEGER + pos, value FROM (
    SELECT id, unnest([0, 1, 2, 3, 4]) AS pos,
      unnest([t_vote_average::DOUBLE, t_release_year::DOUBLE, t_revenue::DOUBLE, t_runtime::DOUBLE, t_popularity::DOUBLE]) AS value
    FROM crow)),
rng AS (
  SELECT idx,
    CASE WHEN count(*) < (SELECT count(*) FROM crow) THEN least(min(value), 0) ELSE min(value) END AS lo,
    CASE WHEN count(*) < (SELECT count(*) FROM crow) THEN greatest(max(value), 0) ELSE max(value) END AS hi
  FROM rawc GROUP BY idx),
grid AS (
  SELECT k.id, r.idx, CASE WHEN r.hi = r.lo THEN 0.5 ELSE (coalesce(c.value, 0) - r.lo) / (r.hi - r.lo) END AS x
  FROM (SELECT id FROM crow) k CROSS JOIN rng r LEFT JOIN rawc c ON c.id = k.id AND c.idx = r.idx)
"""

UNTRIMMED_PIECES = "string_split(txt, ',')"
TRIMMED_PIECES = "list_transform(string_split(txt, ','), lambda x: trim(x, ' \t\n\r' || chr(11) || chr(12)))"
FEATURE_CTES = _FEATURE_CTES.replace("{pieces}", UNTRIMMED_PIECES)
TRIMMED_FEATURE_CTES = _FEATURE_CTES.replace("{pieces}", TRIMMED_PIECES)



def _with(*ctes: str) -> str:
    return "WITH " + ",".join(c.strip() for c in ctes) + "\n"


CAST_CATALOG_NUMBERS_SQL = _with(CATALOG_CTES) + """
SELECT id, t_vote_average AS vote_average, t_release_year AS release_year, t_revenue AS revenue,
  t_runtime AS runtime, t_popularity AS popularity FROM typed
"""

ELIGIBLE_FILMS_SQL = _with(CATALOG_CTES) + """
SELECT id, title, status, t_vote_average AS vote_average, t_release_year AS release_year,
  t_revenue AS revenue, t_runtime AS runtime, t_popularity AS popularity
FROM reasons WHERE reason IS NULL
"""

FILL_MISSING_FIELDS_SQL = """
SELECT id, coalesce(original_language, 'NA') AS original_language, coalesce(overview, 'NA') AS overview,
  coalesce(genres, 'NA') AS genres, coalesce(production_countries, 'NA') AS production_countries
FROM film_rows
"""

REJECTION_COUNTS_SQL = _with(CATALOG_CTES) + """
SELECT reason, count(*)::BIGINT AS rows FROM (
  SELECT reason FROM reasons WHERE reason IS NOT NULL
  UNION ALL SELECT 'duplicate_id' FROM reasons WHERE reason IS NULL AND id IN (SELECT id FROM conflicted))
GROUP BY reason
UNION ALL SELECT 'accepted', count(*)::BIGINT FROM crow
"""

CATALOG_ID_CONFLICTS_SQL = _with(CATALOG_CTES) + """
SELECT id, sum(lines)::BIGINT AS lines, count(*)::BIGINT AS versions,
  count(*) FILTER (WHERE ok)::BIGINT AS eligible_versions
FROM (SELECT * EXCLUDE (reason, t_vote_average, t_popularity, t_revenue, t_runtime, t_release_year),
        reason IS NULL AS ok, count(*) AS lines
      FROM reasons GROUP BY ALL)
GROUP BY id HAVING count(*) >= 2
"""

MERGE_CATALOG_SNAPSHOT_SQL = """
WITH s AS (
  SELECT *, DATE '0001-01-01' AS snap FROM film_rows
  UNION ALL BY NAME SELECT * EXCLUDE (snapshot_date), snapshot_date AS snap FROM film_updates),
newest AS (SELECT id, max(snap) AS snap FROM s GROUP BY id)
SELECT DISTINCT s.* EXCLUDE (snap) FROM s JOIN newest USING (id, snap)
"""

SNAPSHOT_CHANGES_SQL = """
WITH s AS (
  SELECT *, DATE '0001-01-01' AS snap FROM film_rows
  UNION ALL BY NAME SELECT * EXCLUDE (snapshot_date), snapshot_date AS snap FROM film_updates),
newest AS (SELECT id, max(snap) AS snap FROM s GROUP BY id),
kept AS (SELECT DISTINCT s.* EXCLUDE (snap) FROM s JOIN newest USING (id, snap)),
touched AS (SELECT id, max(snapshot_date) AS snapshot_date FROM film_updates GROUP BY id),
before AS (SELECT DISTINCT * FROM film_rows WHERE id IN (SELECT id FROM touched)),
after AS (SELECT * FROM kept WHERE id IN (SELECT id FROM touched)),
nb AS (SELECT id, count(*) AS n FROM before GROUP BY id),
na AS (SELECT id, count(*) AS n FROM after GROUP BY id),
nc AS (SELECT id, count(*) AS n FROM (SELECT * FROM after INTERSECT SELECT * FROM before) GROUP BY id)
SELECT t.id, t.snapshot_date,
  CASE WHEN nb.n IS NULL THEN 'new' WHEN na.n = nb.n AND coalesce(nc.n, 0) = na.n THEN 'same' ELSE 'changed' END AS change
FROM touched t LEFT JOIN nb USING (id) LEFT JOIN na USING (id) LEFT JOIN nc USING (id)
"""

TAG_VOCABULARY_SQL = _with(CATALOG_CTES, FEATURE_CTES) + "SELECT block, token, total, idx FROM vocab\n"

TAG_COUNT_VECTORS_SQL = _with(CATALOG_CTES, FEATURE_CTES) + """
SELECT c.id, c.block, c.token, v.idx, c.n::INTEGER AS count
FROM cnt c JOIN vocab v ON v.block = c.block AND v.token = c.token
"""

RAW_FEATURE_VECTORS_SQL = _with(CATALOG_CTES, FEATURE_CTES) + "SELECT id, idx, value FROM rawc WHERE value <> 0\n"

FEATURE_RANGES_SQL = _with(CATALOG_CTES, FEATURE_CTES) + "SELECT idx, lo, hi FROM rng\n"

SCALED_FEATURE_VECTORS_SQL = _with(CATALOG_CTES, FEATURE_CTES) + "SELECT id, idx, x AS value FROM grid WHERE x <> 0\n"

# Seeds: per non-empty title, the catalog row with the smallest id (integers first).
SEED_CTES = r"""
seeds AS (
  SELECT title, id AS seed_id, films FROM (
    SELECT c.title, c.id, count(*) OVER (PARTITION BY c.title) AS films,
      row_number() OVER (PARTITION BY c.title ORDER BY o.o1, o.o2, c.id) AS rn
    FROM catalog c JOIN ord o USING (id) WHERE c.title IS NOT NULL AND c.title <> '')
  WHERE rn = 1),
rq AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id) AS rn FROM rec_requests) WHERE rn = 1)
"""

SEED_LOOKUP_SQL = _with(CATALOG_CTES, SEED_CTES) + """
SELECT rq.request_id, seeds.seed_id FROM rq LEFT JOIN seeds USING (title)
"""

CLASSIFY_REC_REQUESTS_SQL = _with(CATALOG_CTES, SEED_CTES) + """
SELECT rq.request_id, CASE WHEN rq.title IS NULL OR rq.title = '' THEN 'empty'
  WHEN seeds.seed_id IS NULL THEN 'not_found' ELSE 'ok' END AS status
FROM rq LEFT JOIN seeds USING (title)
"""

AMBIGUOUS_TITLES_SQL = _with(CATALOG_CTES, SEED_CTES) + """
SELECT c.title, count(*)::BIGINT AS films, first(c.id ORDER BY o.o1, o.o2, c.id) AS seed_id
FROM catalog c JOIN ord o USING (id) WHERE c.title IS NOT NULL GROUP BY c.title HAVING count(*) >= 2
"""

DISTINCT_TITLE_RATINGS_SQL = _with(CATALOG_CTES) + """
SELECT title, vote_average, count(*)::BIGINT AS films FROM catalog GROUP BY title, vote_average
"""

TOP_RATED_TITLES_SQL = _with(CATALOG_CTES) + """
SELECT rank::INTEGER AS rank, title, vote_average FROM (
  SELECT title, vote_average, row_number() OVER (ORDER BY vote_average DESC, title) AS rank
  FROM (SELECT DISTINCT title, vote_average FROM catalog WHERE title IS NOT NULL))
WHERE rank <= 10
"""

# Search requests with their patterns, valid ones only.
SEARCH_CTES = r"""
sr AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id) AS rn FROM search_requests) WHERE rn = 1),
pat AS (
  SELECT request_id, query, '%' || lower(query) || '%' AS p FROM sr
  WHERE query IS NOT NULL AND query <> '' AND regexp_full_match('%' || lower(query) || '%', '(?s)([^\\]|\\[%_\\])*')),
pairs AS (SELECT DISTINCT title, vote_average FROM catalog WHERE title IS NOT NULL),
sugg AS (
  SELECT request_id, rank::INTEGER AS rank, title FROM (
    SELECT p.request_id, t.title, row_number() OVER (PARTITION BY p.request_id ORDER BY t.vote_average DESC, t.title) AS rank
    FROM pat p JOIN pairs t ON lower(t.title) LIKE p.p ESCAPE '\')
  WHERE rank <= 10)
"""

AUTOCOMPLETE_BATCH_SQL = _with(CATALOG_CTES, SEARCH_CTES) + "SELECT request_id, rank, title FROM sugg\n"

TITLE_MATCHES_SQL = _with(CATALOG_CTES, SEARCH_CTES) + r"""
SELECT p.request_id, c.id, c.title FROM pat p JOIN catalog c
  ON c.title IS NOT NULL AND lower(c.title) LIKE p.p ESCAPE '\'
"""

CLASSIFY_SEARCH_REQUESTS_SQL = _with(CATALOG_CTES, SEARCH_CTES) + r"""
SELECT sr.request_id,
  CASE WHEN sr.query IS NULL OR sr.query = '' THEN 'empty'
       WHEN NOT regexp_full_match('%' || lower(sr.query) || '%', '(?s)([^\\]|\\[%_\\])*') THEN 'invalid'
       WHEN coalesce(n.k, 0) = 0 THEN 'no_match' ELSE 'ok' END AS status,
  coalesce(n.k, 0)::INTEGER AS suggestions
FROM sr LEFT JOIN (SELECT request_id, count(*) AS k FROM sugg GROUP BY request_id) n USING (request_id)
"""

DEBOUNCE_SEARCH_TERMS_SQL = """
WITH e AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id) AS rn FROM search_keystrokes) WHERE rn = 1),
o AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR epoch_us(ts) - epoch_us(lag(ts) OVER w) > 300000 THEN 1 ELSE 0 END AS s
  FROM e WINDOW w AS (PARTITION BY client_id ORDER BY ts, event_id)),
b AS (SELECT *, sum(s) OVER (PARTITION BY client_id ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING) AS burst FROM o),
l AS (SELECT *, row_number() OVER (PARTITION BY client_id, burst ORDER BY ts DESC, event_id DESC) AS back,
        count(*) OVER (PARTITION BY client_id, burst) AS events FROM b)
SELECT client_id, ts, query, events::BIGINT AS events FROM l WHERE back = 1
"""

# Exact nearest neighbours over the dense grid.
RECOMMEND_BATCH_SQL = _with(CATALOG_CTES, FEATURE_CTES, SEED_CTES) + """
, asked AS (SELECT rq.request_id, seeds.seed_id FROM rq JOIN seeds USING (title)),
sd AS (SELECT DISTINCT seed_id FROM asked),
dist AS (
  SELECT q.id AS seed_id, a.id, sqrt(sum((a.x - q.x) * (a.x - q.x))) AS d
  FROM grid a JOIN grid q USING (idx) WHERE q.id IN (SELECT seed_id FROM sd) GROUP BY q.id, a.id),
ranked AS (
  SELECT seed_id, d.id, d.d, row_number() OVER (PARTITION BY seed_id
    ORDER BY (d.id = seed_id) DESC, CAST(d.d AS FLOAT), o.o1, o.o2, d.id) AS rank
  FROM dist d JOIN ord o ON o.id = d.id)
SELECT a.request_id, r.rank::INTEGER AS rank, r.id, CAST(r.d AS FLOAT) AS euclidean_distance
FROM asked a JOIN ranked r USING (seed_id) WHERE r.rank <= 9
"""

ITEM_SIMILARITY_TABLE_SQL = _with(CATALOG_CTES, FEATURE_CTES) + """
, dist AS (
  SELECT q.id AS seed_id, a.id, sqrt(sum((a.x - q.x) * (a.x - q.x))) AS d
  FROM grid a JOIN grid q USING (idx) GROUP BY q.id, a.id),
ranked AS (
  SELECT seed_id, d.id, d.d, row_number() OVER (PARTITION BY seed_id
    ORDER BY (d.id = seed_id) DESC, CAST(d.d AS FLOAT), o.o1, o.o2, d.id) AS rank
  FROM dist d JOIN ord o ON o.id = d.id)
SELECT seed_id, rank::INTEGER AS rank, id, CAST(d AS FLOAT) AS euclidean_distance FROM ranked WHERE rank <= 9
"""

EMBEDDING_NEIGHBORS_SQL = """
WITH ok AS (
  SELECT vec_id, embedding FROM embeddings
  WHERE embedding IS NOT NULL AND len(embedding) = 64
    AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
cells AS (SELECT vec_id, generate_subscripts(embedding, 1) AS i, unnest(embedding)::DOUBLE AS x FROM ok),
dist AS (
  SELECT q.vec_id AS seed, a.vec_id, sqrt(sum((a.x - q.x) * (a.x - q.x))) AS d
  FROM cells a JOIN cells q USING (i) GROUP BY q.vec_id, a.vec_id),
ranked AS (
  SELECT seed, vec_id, d, row_number() OVER (PARTITION BY seed ORDER BY (vec_id = seed) DESC, CAST(d AS FLOAT), vec_id) AS rank
  FROM dist)
SELECT seed AS seed_vec_id, rank::INTEGER AS rank, vec_id, CASE WHEN rank = 1 THEN 0.0 ELSE d END AS distance
FROM ranked WHERE rank <= 9
"""

QUARANTINE_REJECTED_FILMS_SQL = _with(CATALOG_CTES) + """
SELECT * EXCLUDE (t_vote_average, t_popularity, t_revenue, t_runtime, t_release_year, reason), reason
FROM reasons WHERE reason IS NOT NULL
UNION ALL
SELECT * EXCLUDE (t_vote_average, t_popularity, t_revenue, t_runtime, t_release_year, reason), 'duplicate_id'
FROM reasons WHERE reason IS NULL AND id IN (SELECT id FROM conflicted)
"""

# The single request: the most requested title that has a seed.
POPULAR_TITLE_CTES = r"""
popular AS (
  SELECT rq.title FROM rq JOIN seeds USING (title)
  GROUP BY rq.title ORDER BY count(*) DESC, rq.title LIMIT 1),
one_seed AS (SELECT seed_id FROM seeds WHERE title = (SELECT title FROM popular)),
seed_dist AS (
  SELECT a.id, sqrt(sum((a.x - q.x) * (a.x - q.x))) AS d
  FROM grid a JOIN grid q USING (idx) WHERE q.id = (SELECT seed_id FROM one_seed) GROUP BY a.id)
"""

DISTANCE_TO_SEED_SQL = _with(CATALOG_CTES, FEATURE_CTES, SEED_CTES, POPULAR_TITLE_CTES) + """
SELECT id, d AS euclidean_distance FROM seed_dist
"""

RECOMMEND_SQL = _with(CATALOG_CTES, FEATURE_CTES, SEED_CTES, POPULAR_TITLE_CTES) + """
SELECT rank::INTEGER AS rank, rank = 1 AS is_seed, id, title, vote_average, release_date, runtime,
  overview, poster_path, genres, CAST(d AS FLOAT) AS euclidean_distance
FROM (
  SELECT c.*, s.d, row_number() OVER (
    ORDER BY (c.id = (SELECT seed_id FROM one_seed)) DESC, CAST(s.d AS FLOAT), o.o1, o.o2, c.id) AS rank
  FROM catalog c JOIN seed_dist s USING (id) JOIN ord o USING (id))
WHERE rank <= 9
"""

ZERO_RESULT_TERMS_SQL = _with(CATALOG_CTES) + r"""
, e AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id) AS rn FROM search_keystrokes) WHERE rn = 1),
o AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR epoch_us(ts) - epoch_us(lag(ts) OVER w) > 300000 THEN 1 ELSE 0 END AS s
  FROM e WINDOW w AS (PARTITION BY client_id ORDER BY ts, event_id)),
b AS (SELECT *, sum(s) OVER (PARTITION BY client_id ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING) AS burst FROM o),
l AS (SELECT *, row_number() OVER (PARTITION BY client_id, burst ORDER BY ts DESC, event_id DESC) AS back FROM b),
bursts AS (SELECT client_id, query FROM l WHERE back = 1 AND query IS NOT NULL AND query <> ''),
terms AS (SELECT DISTINCT query, '%' || lower(query) || '%' AS p FROM bursts),
pairs AS (SELECT DISTINCT title FROM catalog WHERE title IS NOT NULL),
hit AS (
  SELECT DISTINCT t.query FROM terms t JOIN pairs c ON lower(c.title) LIKE t.p ESCAPE '\'
  WHERE regexp_full_match(t.p, '(?s)([^\\]|\\[%_\\])*'))
SELECT query, count(*)::BIGINT AS bursts, count(DISTINCT client_id)::BIGINT AS clients
FROM bursts WHERE query NOT IN (SELECT query FROM hit) GROUP BY query
"""

RESULT_CARDS_SQL = RECOMMEND_BATCH_SQL.replace(
    "SELECT a.request_id, r.rank::INTEGER AS rank, r.id, CAST(r.d AS FLOAT) AS euclidean_distance\n"
    "FROM asked a JOIN ranked r USING (seed_id) WHERE r.rank <= 9",
    """SELECT a.request_id, r.rank::INTEGER AS rank, r.id, c.title, c.release_date, c.genres,
  '/images/' || c.poster_path AS poster_url, c.runtime::VARCHAR || ' min' AS runtime_label,
  CAST(round(CAST(c.vote_average AS DOUBLE)::DECIMAL(30, 20), 1) AS DECIMAL(30, 1))::VARCHAR || '/10.0' AS rating_label,
  floor(least(greatest(c.vote_average::DOUBLE, 0), 10))::INTEGER AS full_stars,
  CASE WHEN least(greatest(c.vote_average::DOUBLE, 0), 10) <> floor(least(greatest(c.vote_average::DOUBLE, 0), 10)) THEN 1 ELSE 0 END AS half_stars,
  (10 - floor(least(greatest(c.vote_average::DOUBLE, 0), 10))
     - CASE WHEN least(greatest(c.vote_average::DOUBLE, 0), 10) <> floor(least(greatest(c.vote_average::DOUBLE, 0), 10)) THEN 1 ELSE 0 END)::INTEGER AS empty_stars
FROM asked a JOIN ranked r USING (seed_id) JOIN catalog c ON c.id = r.id WHERE r.rank <= 9""",
)

SEARCH_TO_RECOMMEND_SQL = _with(CATALOG_CTES, FEATURE_CTES, SEED_CTES, SEARCH_CTES) + """
, asked AS (SELECT s.request_id, s.title, seeds.seed_id FROM sugg s JOIN seeds USING (title) WHERE s.rank = 1),
sd AS (SELECT DISTINCT seed_id FROM asked),
dist AS (
  SELECT q.id AS seed_id, a.id, sqrt(sum((a.x - q.x) * (a.x - q.x))) AS d
  FROM grid a JOIN grid q USING (idx) WHERE q.id IN (SELECT seed_id FROM sd) GROUP BY q.id, a.id),
ranked AS (
  SELECT seed_id, d.id, d.d, row_number() OVER (PARTITION BY seed_id
    ORDER BY (d.id = seed_id) DESC, CAST(d.d AS FLOAT), o.o1, o.o2, d.id) AS rank
  FROM dist d JOIN ord o ON o.id = d.id)
SELECT a.request_id, a.title, r.rank::INTEGER AS rank, r.id, CAST(r.d AS FLOAT) AS euclidean_distance
FROM asked a JOIN ranked r USING (seed_id) WHERE r.rank <= 9
"""

# Films only in later snapshots, typed and tokenized like catalog rows, then
# scaled with the vocabulary and ranges fitted on the catalog.
NEW_FILM_CTES = _row_ctes(
    "(SELECT * EXCLUDE (snapshot_date) FROM film_updates WHERE id NOT IN (SELECT id FROM film_rows))", "new_"
) + r"""
new_blocks AS (
  SELECT id, 'language' AS block, lower(coalesce(original_language, 'NA')) AS txt FROM new_crow
  UNION ALL SELECT id, 'genre', lower(coalesce(genres, 'NA')) FROM new_crow
  UNION ALL SELECT id, 'country', lower(coalesce(production_countries, 'NA')) FROM new_crow),
new_cnt AS (
  SELECT id, block, token, count(*) AS n FROM (
    SELECT id, block, unnest(list_filter(string_split(txt, ','), lambda x: x <> '')) AS token FROM new_blocks)
  GROUP BY ALL),
new_raw AS (
  SELECT c.id, v.idx, c.n::DOUBLE AS value FROM new_cnt c JOIN vocab v ON v.block = c.block AND v.token = c.token
  UNION ALL
  SELECT id, (SELECT count(*) FROM tags)::INTEGER + pos, value FROM (
    SELECT id, unnest([0, 1, 2, 3, 4]) AS pos,
      unnest([t_vote_average::DOUBLE, t_release_year::DOUBLE, t_revenue::DOUBLE, t_runtime::DOUBLE, t_popularity::DOUBLE]) AS value
    FROM new_crow)),
new_grid AS (
  SELECT k.id, r.idx, CASE WHEN r.hi = r.lo THEN 0.5 ELSE (coalesce(c.value, 0) - r.lo) / (r.hi - r.lo) END AS x
  FROM (SELECT id FROM new_crow) k CROSS JOIN rng r LEFT JOIN new_raw c ON c.id = k.id AND c.idx = r.idx)
"""

TRANSFORM_NEW_FILMS_SQL = _with(CATALOG_CTES, FEATURE_CTES, NEW_FILM_CTES) + """
SELECT id, idx, x AS value FROM new_grid WHERE x <> 0
"""

NEW_FILM_NEIGHBORS_SQL = _with(CATALOG_CTES, FEATURE_CTES, NEW_FILM_CTES) + """
, dist AS (
  SELECT q.id AS new_id, a.id, sqrt(sum((a.x - q.x) * (a.x - q.x))) AS d
  FROM grid a JOIN new_grid q USING (idx) GROUP BY q.id, a.id),
ranked AS (
  SELECT new_id, d.id, d.d, row_number() OVER (PARTITION BY new_id ORDER BY CAST(d.d AS FLOAT), o.o1, o.o2, d.id) AS rank
  FROM dist d JOIN ord o ON o.id = d.id)
SELECT new_id, rank::INTEGER AS rank, id, CAST(d AS FLOAT) AS euclidean_distance FROM ranked WHERE rank <= 8
"""

EXPORT_SUGGESTIONS_JSON_SQL = _with(CATALOG_CTES, SEARCH_CTES) + """
SELECT sr.request_id, coalesce(l.suggestions, []::VARCHAR[]) AS suggestions
FROM sr LEFT JOIN (
  SELECT request_id, list(title ORDER BY rank) AS suggestions FROM sugg GROUP BY request_id) l USING (request_id)
"""

BURST_SUGGESTIONS_SQL = _with(CATALOG_CTES) + r"""
, e AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id) AS rn FROM search_keystrokes) WHERE rn = 1),
o AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR epoch_us(ts) - epoch_us(lag(ts) OVER w) > 300000 THEN 1 ELSE 0 END AS s
  FROM e WINDOW w AS (PARTITION BY client_id ORDER BY ts, event_id)),
b AS (SELECT *, sum(s) OVER (PARTITION BY client_id ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING) AS burst FROM o),
l AS (SELECT *, row_number() OVER (PARTITION BY client_id, burst ORDER BY ts DESC, event_id DESC) AS back FROM b),
bursts AS (SELECT client_id, ts, query FROM l WHERE back = 1),
terms AS (
  SELECT DISTINCT query, '%' || lower(query) || '%' AS p FROM bursts
  WHERE query IS NOT NULL AND query <> '' AND regexp_full_match('%' || lower(query) || '%', '(?s)([^\\]|\\[%_\\])*')),
pairs AS (SELECT DISTINCT title, vote_average FROM catalog WHERE title IS NOT NULL),
ranked AS (
  SELECT query, title, rank FROM (
    SELECT t.query, c.title, row_number() OVER (PARTITION BY t.query ORDER BY c.vote_average DESC, c.title) AS rank
    FROM terms t JOIN pairs c ON lower(c.title) LIKE t.p ESCAPE '\')
  WHERE rank <= 10),
lists AS (SELECT query, list(title ORDER BY rank) AS suggestions FROM ranked GROUP BY query)
SELECT b.client_id, b.ts, b.query, coalesce(l.suggestions, []::VARCHAR[]) AS suggestions
FROM bursts b LEFT JOIN lists l ON l.query = b.query
"""

# Each client's latest burst closed by the final watermark (largest ts minus
# two minutes), with that burst's suggestions.
LATEST_SUGGESTIONS_SQL = BURST_SUGGESTIONS_SQL.replace(
    "SELECT b.client_id, b.ts, b.query, coalesce(l.suggestions, []::VARCHAR[]) AS suggestions\n"
    "FROM bursts b LEFT JOIN lists l ON l.query = b.query",
    """, closed AS (
  SELECT * FROM bursts
  WHERE epoch_us(ts) + 300000 < (SELECT epoch_us(max(ts)) FROM search_keystrokes) - 120000000),
latest AS (SELECT client_id, arg_max(query, ts) AS query, max(ts) AS ts FROM closed GROUP BY client_id),
latest_q AS (SELECT c.client_id, c.query FROM closed c JOIN latest l ON l.client_id = c.client_id AND l.ts = c.ts)
SELECT q.client_id, r.rank::INTEGER AS rank, r.title FROM latest_q q JOIN ranked r ON r.query = q.query""",
)

TAG_TOKENS_SQL = _with(CATALOG_CTES, FEATURE_CTES) + "SELECT id, block, tokens FROM tok\n"

# The processed catalog in long form: display columns, and its features as
# (id, idx, value) cells; compare with the catalog's map exploded.
CATALOG_DISPLAY_SQL = _with(CATALOG_CTES) + "SELECT * FROM catalog\n"
CATALOG_FEATURES_SQL = _with(CATALOG_CTES, FEATURE_CTES) + "SELECT id, idx, x AS value FROM grid WHERE x <> 0\n"
TRIMMED_CATALOG_FEATURES_SQL = (
    _with(CATALOG_CTES, TRIMMED_FEATURE_CTES) + "SELECT id, idx, x AS value FROM grid WHERE x <> 0\n"
)

# The single request: the most frequent non-empty query.
AUTOCOMPLETE_SQL = _with(CATALOG_CTES, SEARCH_CTES) + r"""
, popular AS (
  SELECT query FROM sr WHERE query IS NOT NULL AND query <> ''
  GROUP BY query ORDER BY count(*) DESC, query LIMIT 1)
SELECT rank::INTEGER AS rank, title FROM (
  SELECT t.title, row_number() OVER (ORDER BY t.vote_average DESC, t.title) AS rank
  FROM popular q JOIN pairs t ON lower(t.title) LIKE '%' || lower(q.query) || '%' ESCAPE '\'
  WHERE regexp_full_match('%' || lower(q.query) || '%', '(?s)([^\\]|\\[%_\\])*'))
WHERE rank <= 10
"""

# Bursts closed by the final watermark: the largest ts minus two minutes.
DEBOUNCE_SEARCH_STREAM_SQL = (
    "SELECT * FROM ("
    + DEBOUNCE_SEARCH_TERMS_SQL
    + ") WHERE epoch_us(ts) + 300000 < (SELECT epoch_us(max(ts)) FROM search_keystrokes) - 120000000\n"
)

# The export read back from CSV: every column as text, empty strings as null.
PARSE_CATALOG_CSV_SQL = (
    "SELECT "
    + ", ".join(
        f"NULLIF({c}, '') AS {c}"
        for c in (
            "id", "title", "vote_average", "vote_count", "status", "release_date", "revenue", "runtime",
            "budget", "original_language", "original_title", "overview", "popularity", "poster_path",
            "tagline", "genres", "production_countries", "spoken_languages", "keywords",
        )
    )
    + " FROM film_rows\n"
)
