"""Independent SQL statements of what the jobs return, for DuckDB.

Each constant is a complete query over views named ``movies``, ``ratings``,
``links`` and ``tags`` (the delivered tables, camelCase columns), using the
jobs' default parameters.  The tests run them with DuckDB and compare the
rows with the Spark jobs.  Approximate summaries and k-means segments have no
exact answer and no statement here; their tests check the stated tolerances
and laws instead.
"""

# Typed catalogue: genre list and release year (four digits in the closing parentheses, else 0).
_CATALOG = r"""
cat AS (
  SELECT movieId AS movie_id, title, string_split(genres, '|') AS genres,
         coalesce(TRY_CAST(regexp_extract(title, '\(([0-9]{4})\) *$', 1) AS INTEGER), 0) AS year
  FROM movies
)"""

# Per movie id: rating rows, sum and count of non-null ratings.
_TOTALS = """
tot AS (
  SELECT movieId AS movie_id, count(*) AS watches, sum(rating) AS rating_sum, count(rating) AS rating_n
  FROM ratings WHERE movieId IS NOT NULL GROUP BY movieId
)"""

# Per catalogue movie statistics; the mean is rounded half up to one decimal.
_STATS = """
stats AS (
  SELECT c.movie_id, c.title, c.genres, c.year,
         CASE WHEN t.rating_n > 0 THEN round((t.rating_sum / t.rating_n)::DECIMAL(24, 9), 1)::DOUBLE
              ELSE 0.0 END AS avg_rating,
         coalesce(t.watches, 0)::BIGINT AS watches
  FROM cat c LEFT JOIN tot t USING (movie_id)
)"""

# Distinct genre labels per movie.
_LABELS = """
lab AS (SELECT DISTINCT movie_id, unnest(genres) AS genre FROM cat)"""

# Per user and label: the user's rating rows on catalogue movies carrying the label.
_COUNTS = """
cnt AS (
  SELECT r.userId AS user_id, l.genre, count(*)::BIGINT AS watches
  FROM ratings r JOIN lab l ON r.movieId = l.movie_id GROUP BY 1, 2
)"""

# Competition rank of each user's labels.
_RANKED = """
rnk AS (
  SELECT user_id, genre, watches, rank() OVER (PARTITION BY user_id ORDER BY watches DESC) AS rank FROM cnt
)"""

# Normalised tag text: NFC, trimmed, inner white-space runs collapsed, lower case.
_TAGS = r"""
tg AS (
  SELECT userId AS user_id, movieId AS movie_id, tag, timestamp AS tagged_at,
         nullif(lower(regexp_replace(trim(nfc_normalize(tag), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                                     '[ \t\n\r\x0b\x0c]+', ' ', 'g')), '') AS tag_norm
  FROM tags
)"""

_SCORE = "CASE WHEN watches > 0 THEN log10(watches) * avg_rating END"

# Every pair a < b among users 1..20.
_PAIRS = """
ids AS (SELECT range::BIGINT AS u FROM range(1, 21)),
pairs AS (SELECT a.u AS user_a, b.u AS user_b FROM ids a JOIN ids b ON a.u < b.u)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts) + "\n"


LOAD_CATALOG_SQL = _with(_CATALOG) + "SELECT * FROM cat"

MOVIE_STATS_SQL = _with(_CATALOG, _TOTALS, _STATS) + "SELECT * FROM stats"

MOVIES_BY_GENRE_SQL = (
    _with(_CATALOG, _TOTALS, _STATS) + "SELECT * FROM stats WHERE list_has_any(genres, ['Sci-Fi', 'Film-Noir'])"
)

MOVIES_BY_YEAR_SQL = _with(_CATALOG, _TOTALS, _STATS) + "SELECT * FROM stats WHERE year IN (1995, 0)"

FIND_MOVIES_SQL = _with(_CATALOG, _TOTALS, _STATS) + """
SELECT * FROM stats
WHERE movie_id IN (1, 2) OR title = (SELECT title FROM movies ORDER BY movieId LIMIT 1 OFFSET 2)"""

MOVIES_WITH_ALL_GENRES_SQL = (
    _with(_CATALOG, _TOTALS, _STATS)
    + "SELECT * FROM stats WHERE list_has_all(genres, ['Action', 'Adventure', 'Sci-Fi'])"
)

MOVIE_GENRES_SQL = "SELECT movieId AS movie_id, unnest(string_split(genres, '|')) AS genre FROM movies"

POPULARITY_SCORES_SQL = _with(_CATALOG, _TOTALS, _STATS) + f"""
SELECT movie_id, avg_rating, watches, {_SCORE} AS score FROM stats"""

TOP_MOVIES_PER_GENRE_SQL = _with(_CATALOG, _TOTALS, _STATS) + f"""
, scored AS (
  SELECT s.movie_id, l.genre, {_SCORE} AS score FROM stats s JOIN (SELECT DISTINCT movie_id, unnest(genres) AS genre FROM cat) l USING (movie_id)
)
SELECT genre, position::INTEGER AS position, movie_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY genre ORDER BY round(score, 6) DESC NULLS LAST, movie_id) AS position
  FROM scored
) WHERE position <= 10"""

YEAR_STATS_SQL = _with(_CATALOG, _TOTALS) + """
SELECT c.year, count(*)::BIGINT AS n_movies, count(t.movie_id)::BIGINT AS n_rated,
       coalesce(sum(t.watches), 0)::BIGINT AS n_ratings,
       CASE WHEN sum(t.rating_n) > 0 THEN sum(t.rating_sum) / sum(t.rating_n) END AS avg_rating
FROM cat c LEFT JOIN tot t USING (movie_id) GROUP BY c.year"""

GENRE_STATS_SQL = _with(_CATALOG, _TOTALS, _LABELS) + """
SELECT l.genre, count(*)::BIGINT AS n_movies, coalesce(sum(t.watches), 0)::BIGINT AS n_ratings,
       CASE WHEN sum(t.rating_n) > 0 THEN sum(t.rating_sum) / sum(t.rating_n) END AS avg_rating
FROM lab l LEFT JOIN tot t USING (movie_id) GROUP BY l.genre"""

MOVIES_PER_GENRE_SQL = _with(_CATALOG, _LABELS) + "SELECT genre, count(*)::BIGINT AS n_movies FROM lab GROUP BY genre"

MOVIES_PER_YEAR_SQL = _with(_CATALOG) + "SELECT year, count(*)::BIGINT AS n_movies FROM cat GROUP BY year"

MOVIE_LINKS_SQL = """
SELECT m.movieId AS movie_id, m.title, l.imdbId AS imdb_id, l.tmdbId AS tmdb_id
FROM movies m LEFT JOIN links l ON m.movieId = l.movieId"""

CATALOG_ISSUES_SQL = r"""
SELECT movieId AS movie_id, 'no_year' AS issue FROM movies WHERE NOT regexp_matches(title, '\([0-9]{4}\) *$')
UNION ALL
SELECT movieId, 'no_genres' FROM movies WHERE genres = '(no genres listed)'
UNION ALL
SELECT movieId, 'duplicate_title' FROM movies
WHERE title IN (SELECT title FROM movies GROUP BY title HAVING count(*) > 1)"""

DUPLICATE_TITLES_SQL = """
SELECT title, count(*)::BIGINT AS n_movies, list(movieId ORDER BY movieId) AS movie_ids
FROM movies GROUP BY title HAVING count(*) > 1"""

RATING_FACTS_SQL = _with(_CATALOG) + """
SELECT c.movie_id, c.title, c.genres, c.year, r.userId AS user_id, r.rating, r.timestamp AS rated_at
FROM cat c JOIN ratings r ON r.movieId = c.movie_id
UNION ALL
SELECT c.movie_id, c.title, c.genres, c.year, NULL::BIGINT, NULL::DOUBLE, NULL::BIGINT
FROM cat c WHERE c.movie_id NOT IN (SELECT movieId FROM ratings WHERE movieId IS NOT NULL)"""

SORTED_MOVIE_STATS_SQL = _with(_CATALOG, _TOTALS, _STATS) + """
SELECT row_number() OVER (ORDER BY watches DESC, movie_id)::BIGINT AS position, * FROM stats"""

MOVIE_STATS_PAGE_SQL = _with(_CATALOG, _TOTALS, _STATS) + """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY avg_rating DESC, movie_id)::BIGINT AS row_no, * FROM stats
) WHERE row_no BETWEEN 101 AND 150"""

_VALID = "rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)"

INGEST_RATINGS_SQL = f"""
SELECT userId AS user_id, movieId AS movie_id, rating, timestamp AS rated_at FROM ratings
WHERE movieId IS NOT NULL AND rating IS NOT NULL AND timestamp IS NOT NULL AND {_VALID}"""

RATING_QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT userId AS user_id, movieId AS movie_id, rating, timestamp AS rated_at,
         CASE WHEN movieId IS NULL THEN 'no_movie' WHEN rating IS NULL THEN 'no_rating'
              WHEN NOT ({_VALID}) THEN 'bad_rating' WHEN timestamp IS NULL THEN 'no_time' END AS reason
  FROM ratings
) WHERE reason IS NOT NULL"""

INGEST_LINKS_SQL = "SELECT movieId AS movie_id, imdbId AS imdb_id, tmdbId AS tmdb_id FROM links"

INGEST_TAGS_SQL = _with(_TAGS) + "SELECT user_id, movie_id, tag, tag_norm, tagged_at FROM tg"

ORPHAN_RATINGS_SQL = """
SELECT movieId AS movie_id, count(*)::BIGINT AS n_ratings, count(DISTINCT userId)::BIGINT AS n_users
FROM ratings WHERE movieId IS NOT NULL AND movieId NOT IN (SELECT movieId FROM movies) GROUP BY movieId"""

LATEST_RATINGS_SQL = """
SELECT user_id, movie_id, rating, rated_at FROM (
  SELECT userId AS user_id, movieId AS movie_id, rating, timestamp AS rated_at,
         row_number() OVER (PARTITION BY userId, movieId
                            ORDER BY timestamp DESC NULLS LAST, rating DESC NULLS LAST) AS k
  FROM ratings WHERE movieId IS NOT NULL
) WHERE k = 1"""

MONTHLY_RATING_VOLUME_SQL = """
SELECT date_trunc('month', DATE '1970-01-01' + floor(timestamp / 86400)::INTEGER)::DATE AS month,
       count(*)::BIGINT AS n_ratings, count(DISTINCT userId)::BIGINT AS n_users, avg(rating) AS avg_rating
FROM ratings WHERE timestamp IS NOT NULL GROUP BY 1"""

MOVIE_RATING_HISTOGRAM_SQL = """
SELECT movieId AS movie_id, rating, count(*)::BIGINT AS n_ratings FROM ratings
WHERE movieId IS NOT NULL AND rating IS NOT NULL GROUP BY 1, 2"""

USER_ACTIVITY_SQL = """
SELECT userId AS user_id, count(*)::BIGINT AS n_ratings, count(DISTINCT movieId)::BIGINT AS n_movies,
       avg(rating) AS avg_rating,
       make_timestamp(min(timestamp) * 1000000) AS first_at, make_timestamp(max(timestamp) * 1000000) AS last_at
FROM ratings GROUP BY userId"""

TAG_COUNTS_SQL = _with(_TAGS) + """
SELECT movie_id, tag_norm AS tag, count(*)::BIGINT AS n_tags, count(DISTINCT user_id)::BIGINT AS n_users
FROM tg WHERE tag_norm IS NOT NULL GROUP BY 1, 2"""

MOVIES_BY_TAG_SQL = _with(_TAGS) + """
SELECT m.movieId AS movie_id, m.title, count(DISTINCT t.user_id)::BIGINT AS n_users
FROM tg t JOIN movies m ON m.movieId = t.movie_id WHERE t.tag_norm = 'twist ending' GROUP BY 1, 2"""

TOP_TAGS_PER_MOVIE_SQL = _with(_TAGS) + """
SELECT movie_id, position::INTEGER AS position, tag, n_users FROM (
  SELECT movie_id, tag, n_users, row_number() OVER (PARTITION BY movie_id ORDER BY n_users DESC, tag) AS position
  FROM (SELECT movie_id, tag_norm AS tag, count(DISTINCT user_id)::BIGINT AS n_users
        FROM tg WHERE tag_norm IS NOT NULL GROUP BY 1, 2)
) WHERE position <= 3"""

USER_GENRE_COUNTS_SQL = _with(_CATALOG, _LABELS, _COUNTS) + "SELECT * FROM cnt"

FAVORITE_GENRES_SQL = _with(_CATALOG, _LABELS, _COUNTS, _RANKED) + """
SELECT user_id, genre, watches, rank::INTEGER AS rank FROM rnk WHERE rank <= 5"""

TOP_GENRES_SQL = _with(_CATALOG, _LABELS, _COUNTS) + """
SELECT user_id, position::INTEGER AS position, genre, watches FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY watches DESC, genre) AS position FROM cnt
) WHERE position <= 3"""

GROUP_FAVORITE_GENRES_SQL = _with(_CATALOG, _LABELS, _COUNTS) + """
SELECT genre, watches, rank::INTEGER AS rank FROM (
  SELECT genre, sum(watches)::BIGINT AS watches, rank() OVER (ORDER BY sum(watches) DESC) AS rank
  FROM cnt WHERE user_id IN (1, 2, 3, 4, 5) GROUP BY genre
) WHERE rank <= 5 AND watches > 0"""

WATCH_HISTORY_SQL = _with(_CATALOG) + """
SELECT w.watchers, c.movie_id, c.title, c.genres FROM (
  SELECT movieId, rating, list(userId ORDER BY userId) AS watchers FROM ratings
  WHERE userId IN (1, 2) AND movieId IS NOT NULL GROUP BY movieId, rating
) w JOIN cat c ON c.movie_id = w.movieId"""

WATCH_HISTORY_ANY_RATING_SQL = _with(_CATALOG) + """
SELECT w.watchers, c.movie_id, c.title, c.genres FROM (
  SELECT movieId, list(DISTINCT userId ORDER BY userId) AS watchers FROM ratings
  WHERE userId IN (1, 2) AND movieId IS NOT NULL GROUP BY movieId
) w JOIN cat c ON c.movie_id = w.movieId"""

WATCH_SUMMARY_SQL = _with(_CATALOG, _LABELS) + """
SELECT count(DISTINCT l.movie_id)::BIGINT AS n_movies, count(DISTINCT l.genre)::BIGINT AS n_genres
FROM lab l WHERE l.movie_id IN (SELECT movieId FROM ratings WHERE userId IN (1, 2))"""

_RATED = """
rt AS (SELECT DISTINCT userId AS user_id, movieId AS movie_id, rating FROM ratings
       WHERE movieId IS NOT NULL AND userId BETWEEN 1 AND 20)"""

COMMON_MOVIES_SQL = _with(_CATALOG, _PAIRS, _RATED) + """
SELECT p.user_a, p.user_b, c.movie_id, c.title, c.genres, a.rating AS rating_a, b.rating AS rating_b
FROM pairs p JOIN rt a ON a.user_id = p.user_a
JOIN rt b ON b.user_id = p.user_b AND b.movie_id = a.movie_id AND b.rating = a.rating
JOIN cat c ON c.movie_id = a.movie_id"""

COMMON_MOVIES_ANY_RATING_SQL = _with(_CATALOG, _PAIRS, _RATED) + """
SELECT p.user_a, p.user_b, c.movie_id, c.title, c.genres, a.rating AS rating_a, b.rating AS rating_b
FROM pairs p JOIN rt a ON a.user_id = p.user_a
JOIN rt b ON b.user_id = p.user_b AND b.movie_id = a.movie_id
JOIN cat c ON c.movie_id = a.movie_id"""

COMMON_FAVORITE_GENRES_SQL = _with(_CATALOG, _LABELS, _COUNTS, _RANKED, _PAIRS) + """
SELECT p.user_a, p.user_b, a.genre FROM pairs p
JOIN rnk a ON a.user_id = p.user_a AND a.rank <= 3
JOIN rnk b ON b.user_id = p.user_b AND b.rank <= 3 AND b.genre = a.genre"""


def _compare_sql(same_rating: bool) -> str:
    match = "AND b.rating = a.rating" if same_rating else ""
    return _with(_CATALOG, _LABELS, _COUNTS, _RANKED, _PAIRS, _RATED) + f"""
, common AS (
  SELECT p.user_a, p.user_b, count(DISTINCT a.movie_id)::BIGINT AS n_common
  FROM pairs p JOIN rt a ON a.user_id = p.user_a
  JOIN rt b ON b.user_id = p.user_b AND b.movie_id = a.movie_id {match}
  WHERE a.movie_id IN (SELECT movie_id FROM cat)
  GROUP BY 1, 2
), shared AS (
  SELECT p.user_a, p.user_b, list(a.genre ORDER BY a.genre) AS common_genres FROM pairs p
  JOIN rnk a ON a.user_id = p.user_a AND a.rank <= 3
  JOIN rnk b ON b.user_id = p.user_b AND b.rank <= 3 AND b.genre = a.genre
  GROUP BY 1, 2
)
SELECT p.user_a, p.user_b, coalesce(c.n_common, 0)::BIGINT AS n_common,
       coalesce(s.common_genres, []::VARCHAR[]) AS common_genres
FROM pairs p LEFT JOIN common c USING (user_a, user_b) LEFT JOIN shared s USING (user_a, user_b)"""


COMPARE_USERS_SQL = _compare_sql(True)

COMPARE_USERS_ANY_RATING_SQL = _compare_sql(False)

UNSEEN_MOVIES_SQL = """
SELECT u.userId AS user_id, m.movieId AS movie_id
FROM (SELECT DISTINCT userId FROM ratings WHERE userId IN (1, 2, 3)) u CROSS JOIN movies m
WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.userId = u.userId AND r.movieId = m.movieId)"""

# Users' top-three labels and the candidate movies carrying all three, unseen by the user.
_RECS = """
top3 AS (
  SELECT user_id, list(genre ORDER BY genre) AS labels FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY watches DESC, genre) AS position FROM cnt
  ) WHERE position <= 3 GROUP BY user_id HAVING count(*) = 3
),
cand AS (
  SELECT t.user_id, s.*, CASE WHEN s.watches > 0 THEN log10(s.watches) * s.avg_rating END AS score
  FROM top3 t JOIN stats s ON list_has_all(s.genres, t.labels)
  WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.userId = t.user_id AND r.movieId = s.movie_id)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 6) DESC NULLS LAST, movie_id)::BIGINT
         AS position FROM cand
)"""

RECOMMEND_SQL = (
    _with(_CATALOG, _TOTALS, _STATS, _LABELS, _COUNTS.replace("GROUP BY 1, 2", "WHERE r.userId IN (1, 2, 3, 4, 5) GROUP BY 1, 2"), _RECS)
    + "SELECT user_id, position, movie_id, title, genres, year, avg_rating, watches, score FROM ranked"
)

RECOMMEND_ALL_USERS_SQL = (
    _with(_CATALOG, _TOTALS, _STATS, _LABELS, _COUNTS, _RECS)
    + "SELECT user_id, position, movie_id, score FROM ranked WHERE position <= 10"
)

# Taste features: per user with a favourite label, the rank (<= 5) of every vocabulary label, else 6.
_TASTE = """
fav AS (SELECT * FROM rnk WHERE rank <= 5),
vocab AS (SELECT DISTINCT genre FROM fav),
taste AS (
  SELECT u.user_id, v.genre, coalesce(f.rank, 6)::INTEGER AS value
  FROM (SELECT DISTINCT user_id FROM fav) u CROSS JOIN vocab v
  LEFT JOIN fav f ON f.user_id = u.user_id AND f.genre = v.genre
)"""

TASTE_FEATURES_SQL = _with(_CATALOG, _LABELS, _COUNTS, _RANKED, _TASTE) + "SELECT * FROM taste"

STANDARDIZED_FEATURES_SQL = _with(_CATALOG, _LABELS, _COUNTS, _RANKED, _TASTE) + """
, sd AS (SELECT genre, stddev_samp(value) AS sd FROM taste GROUP BY genre)
SELECT t.user_id, t.genre, CASE WHEN s.sd IS NOT NULL AND s.sd <> 0 THEN t.value / s.sd ELSE 0.0 END AS value
FROM taste t JOIN sd s USING (genre)"""

DAILY_RATING_COUNTS_SQL = """
SELECT DATE '1970-01-01' + floor(timestamp / 86400)::INTEGER AS day, movieId AS movie_id,
       count(*)::BIGINT AS n_ratings, avg(rating) AS avg_rating
FROM ratings WHERE timestamp IS NOT NULL AND movieId IS NOT NULL GROUP BY 1, 2"""

DISTINCT_RATINGS_SQL = """
SELECT DISTINCT userId AS user_id, movieId AS movie_id, rating, timestamp AS rated_at FROM ratings"""

MOVIES_BY_TAG_AND_GENRE_SQL = _with(_CATALOG, _TOTALS, _STATS, _TAGS) + """
SELECT s.*, count(DISTINCT t.user_id)::BIGINT AS n_users FROM tg t JOIN stats s USING (movie_id)
WHERE t.tag_norm = 'twist ending' AND list_contains(s.genres, 'Comedy') GROUP BY ALL"""

USER_RATING_BIAS_SQL = """
WITH counted AS (SELECT * FROM ratings WHERE movieId IS NOT NULL AND rating IS NOT NULL),
means AS (SELECT movieId, avg(rating) AS movie_avg FROM counted GROUP BY 1)
SELECT userId AS user_id, count(*)::BIGINT AS n_ratings, avg(rating) AS avg_rating, avg(movie_avg) AS movies_avg,
       avg(rating) - avg(movie_avg) AS bias
FROM counted JOIN means USING (movieId) GROUP BY 1"""

SORT_RESULT_SQL = _with(_CATALOG, _LABELS, _COUNTS, _RANKED) + """
SELECT row_number() OVER (ORDER BY watches DESC NULLS LAST, user_id, genre, rank)::BIGINT AS row_no,
       user_id, genre, watches, rank::INTEGER AS rank FROM rnk WHERE rank <= 5"""

# Everything the recommendations rest on comes from the ratings before 2018.
_BEFORE = "ratings AS (SELECT * FROM main.ratings WHERE timestamp < 1514764800)"

BACKTEST_RECOMMENDATIONS_SQL = _with(_BEFORE, _CATALOG, _TOTALS, _STATS, _LABELS, _COUNTS, _RECS) + """,
new_movies AS (
  SELECT DISTINCT l.userId AS user_id, l.movieId AS movie_id
  FROM main.ratings l JOIN movies m USING (movieId)
  WHERE l.timestamp >= 1514764800 AND l.userId IN (SELECT userId FROM ratings)
    AND NOT EXISTS (SELECT 1 FROM ratings r WHERE r.userId = l.userId AND r.movieId = l.movieId)
),
best AS (SELECT user_id, movie_id FROM ranked WHERE position <= 10)
SELECT n.user_id, coalesce(any_value(b.n), 0)::BIGINT AS n_recommended, count(*)::BIGINT AS n_new,
       count(h.movie_id)::BIGINT AS n_hits
FROM new_movies n LEFT JOIN (SELECT user_id, count(*) AS n FROM best GROUP BY 1) b USING (user_id)
LEFT JOIN best h ON h.user_id = n.user_id AND h.movie_id = n.movie_id GROUP BY 1"""

SIMILAR_MOVIES_SQL = """
WITH seen AS (SELECT DISTINCT userId AS u, movieId AS m FROM ratings WHERE movieId IN (SELECT movieId FROM movies)),
raters AS (SELECT m, count(*) AS n FROM seen GROUP BY 1),
pairs AS (SELECT a.m AS a, b.m AS b, count(*) AS n FROM seen a JOIN seen b ON a.u = b.u AND a.m <> b.m GROUP BY 1, 2),
scored AS (
  SELECT a, b, p.n, p.n / (x.n + y.n - p.n) AS similarity FROM pairs p JOIN raters x ON x.m = a JOIN raters y ON y.m = b
)
SELECT a AS movie_id, position::INTEGER AS position, b AS similar_id, n::BIGINT AS n_common, similarity
FROM (SELECT *, row_number() OVER (PARTITION BY a ORDER BY similarity DESC, b) AS position FROM scored)
WHERE position <= 10"""

WEEKLY_CHARTS_SQL = """
WITH raters AS (
  SELECT date_trunc('week', make_timestamp(r.timestamp * 1000000))::DATE AS week, r.movieId AS movie_id, m.title,
         count(DISTINCT r.userId)::BIGINT AS n_users
  FROM ratings r JOIN movies m USING (movieId) WHERE r.timestamp IS NOT NULL GROUP BY 1, 2, 3
), chart AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY week ORDER BY n_users DESC, movie_id)::INTEGER AS position FROM raters) WHERE position <= 10
)
SELECT c.week, c.position, c.movie_id, c.title, c.n_users,
       (SELECT p.position FROM chart p WHERE p.movie_id = c.movie_id AND p.week = c.week - 7) AS last_position,
       min(c.position) OVER so_far AS best_position, count(*) OVER so_far AS weeks_on_chart
FROM chart c WINDOW so_far AS (PARTITION BY c.movie_id ORDER BY c.week)"""

RATING_REPORT_SQL = """
WITH counted AS (
  SELECT r.*, year(make_timestamp(r.timestamp * 1000000))::INTEGER AS year, month(make_timestamp(r.timestamp * 1000000))::INTEGER AS month,
         list_distinct(string_split(m.genres, '|')) AS labels
  FROM ratings r JOIN movies m USING (movieId) WHERE r.timestamp IS NOT NULL
), labelled AS (
  SELECT NULL::VARCHAR AS genre, * EXCLUDE labels FROM counted
  UNION ALL SELECT unnest(labels) AS genre, * EXCLUDE labels FROM counted
)
SELECT genre, year, month, count(*) AS n_ratings, count(DISTINCT userId) AS n_users, count(DISTINCT movieId) AS n_movies,
       sum(rating::DECIMAL(18, 6))::DOUBLE / count(rating) AS avg_rating
FROM labelled GROUP BY GROUPING SETS ((genre, year, month), (genre, year), (genre))"""

TAG_SENTIMENT_SQL = _with(_TAGS) + """,
events AS (
  SELECT t.tag_norm AS tag,
         (SELECT r.rating FROM ratings r WHERE r.userId = t.user_id AND r.movieId = t.movie_id AND r.timestamp <= t.tagged_at
          ORDER BY r.timestamp DESC, r.rating DESC NULLS LAST LIMIT 1) AS rating
  FROM tg t WHERE t.tag_norm IS NOT NULL
)
SELECT tag, count(*) AS n_tags, count(rating) AS n_rated,
       CASE WHEN count(rating) > 0 THEN sum(rating::DECIMAL(18, 6))::DOUBLE / count(rating) END AS avg_rating
FROM events GROUP BY 1"""

# Rules of one movie on each side; sets of more movies are not stated here.
LIKED_PAIRS_SQL = """
WITH liked AS (
  SELECT DISTINCT r.userId, r.movieId FROM ratings r JOIN movies USING (movieId) WHERE r.rating BETWEEN 4 AND 5
), users AS (SELECT count(DISTINCT userId) AS n FROM liked), single AS (SELECT movieId, count(*) AS n FROM liked GROUP BY 1),
pairs AS (SELECT a.movieId AS a, b.movieId AS b, count(*) AS n FROM liked a JOIN liked b ON a.userId = b.userId AND a.movieId != b.movieId GROUP BY 1, 2)
SELECT [a] AS if_liked, b AS then_liked, p.n AS n_users, p.n / x.n AS confidence, (p.n / x.n) * users.n / y.n AS lift
FROM pairs p JOIN single x ON x.movieId = a JOIN single y ON y.movieId = b, users
WHERE p.n * 500 >= users.n AND p.n * 10 >= x.n"""

RATING_SESSIONS_SQL = """
WITH marked AS (
  SELECT *, coalesce(timestamp - lag(timestamp) OVER (PARTITION BY userId ORDER BY timestamp) > 1800, true)::INTEGER AS opens
  FROM ratings WHERE timestamp IS NOT NULL
), numbered AS (SELECT *, sum(opens) OVER (PARTITION BY userId ORDER BY timestamp) AS session FROM marked)
SELECT userId AS user_id, make_timestamp(min(timestamp) * 1000000) AS started_at, make_timestamp(max(timestamp) * 1000000) AS ended_at,
       count(*) AS n_ratings, count(DISTINCT movieId) AS n_movies
FROM numbered GROUP BY userId, session"""

# Users per span and genre, counted exactly; the job estimates them.
GENRE_REACH_SQL = """
WITH span AS (
  SELECT make_date(y, 12, 1) AS from_day, make_date(y + 1, 1, 31) AS to_day FROM range(1996, 2024) t(y)
  UNION ALL SELECT DATE '1996-01-01', DATE '2024-12-31'
), lab AS (SELECT DISTINCT movieId, unnest(string_split(genres, '|')) AS genre FROM movies),
rated AS (SELECT DISTINCT userId, movieId, DATE '1970-01-01' + floor(timestamp / 86400)::INTEGER AS day FROM ratings WHERE timestamp IS NOT NULL)
SELECT from_day, to_day, genre, count(DISTINCT userId) FROM rated JOIN lab USING (movieId) JOIN span ON day BETWEEN from_day AND to_day GROUP BY ALL"""

# Statistics of the movies that users 1 to 3 rated, with and without these users.
FORGET_USERS_SQL = _with(_CATALOG, _TOTALS, _STATS) + """,
kept AS (
  SELECT movieId AS movie_id, count(*) AS watches, sum(rating) AS rating_sum, count(rating) AS rating_n
  FROM ratings WHERE userId NOT IN (1, 2, 3) GROUP BY movieId
)
SELECT s.movie_id, s.watches, coalesce(k.watches, 0), s.avg_rating,
       CASE WHEN k.rating_n > 0 THEN round((k.rating_sum / k.rating_n)::DECIMAL(24, 9), 1)::DOUBLE ELSE 0.0 END
FROM stats s LEFT JOIN kept k USING (movie_id)
WHERE s.movie_id IN (SELECT movieId FROM ratings WHERE userId IN (1, 2, 3))"""

STATEMENTS = {
    "forget_users": FORGET_USERS_SQL,
    "stream_rating_sessions": RATING_SESSIONS_SQL,
    "weekly_charts": WEEKLY_CHARTS_SQL,
    "rating_report": RATING_REPORT_SQL,
    "tag_sentiment": TAG_SENTIMENT_SQL,
    "similar_movies": SIMILAR_MOVIES_SQL,
    "movies_by_tag_and_genre": MOVIES_BY_TAG_AND_GENRE_SQL,
    "user_rating_bias": USER_RATING_BIAS_SQL,
    "sort_result": SORT_RESULT_SQL,
    "backtest_recommendations": BACKTEST_RECOMMENDATIONS_SQL,
    "load_catalog": LOAD_CATALOG_SQL,
    "movie_stats": MOVIE_STATS_SQL,
    "movies_by_genre": MOVIES_BY_GENRE_SQL,
    "movies_by_year": MOVIES_BY_YEAR_SQL,
    "find_movies": FIND_MOVIES_SQL,
    "movies_with_all_genres": MOVIES_WITH_ALL_GENRES_SQL,
    "movie_genres": MOVIE_GENRES_SQL,
    "popularity_scores": POPULARITY_SCORES_SQL,
    "top_movies_per_genre": TOP_MOVIES_PER_GENRE_SQL,
    "year_stats": YEAR_STATS_SQL,
    "genre_stats": GENRE_STATS_SQL,
    "movies_per_genre": MOVIES_PER_GENRE_SQL,
    "movies_per_year": MOVIES_PER_YEAR_SQL,
    "movie_links": MOVIE_LINKS_SQL,
    "catalog_issues": CATALOG_ISSUES_SQL,
    "duplicate_titles": DUPLICATE_TITLES_SQL,
    "rating_facts": RATING_FACTS_SQL,
    "sorted_movie_stats": SORTED_MOVIE_STATS_SQL,
    "movie_stats_page": MOVIE_STATS_PAGE_SQL,
    "ingest_ratings": INGEST_RATINGS_SQL,
    "rating_quarantine": RATING_QUARANTINE_SQL,
    "ingest_links": INGEST_LINKS_SQL,
    "ingest_tags": INGEST_TAGS_SQL,
    "orphan_ratings": ORPHAN_RATINGS_SQL,
    "latest_ratings": LATEST_RATINGS_SQL,
    "monthly_rating_volume": MONTHLY_RATING_VOLUME_SQL,
    "movie_rating_histogram": MOVIE_RATING_HISTOGRAM_SQL,
    "user_activity": USER_ACTIVITY_SQL,
    "tag_counts": TAG_COUNTS_SQL,
    "movies_by_tag": MOVIES_BY_TAG_SQL,
    "top_tags_per_movie": TOP_TAGS_PER_MOVIE_SQL,
    "user_genre_counts": USER_GENRE_COUNTS_SQL,
    "favorite_genres": FAVORITE_GENRES_SQL,
    "top_genres": TOP_GENRES_SQL,
    "group_favorite_genres": GROUP_FAVORITE_GENRES_SQL,
    "watch_history": WATCH_HISTORY_SQL,
    "watch_history_any_rating": WATCH_HISTORY_ANY_RATING_SQL,
    "watch_summary": WATCH_SUMMARY_SQL,
    "common_movies": COMMON_MOVIES_SQL,
    "common_movies_any_rating": COMMON_MOVIES_ANY_RATING_SQL,
    "common_favorite_genres": COMMON_FAVORITE_GENRES_SQL,
    "compare_users": COMPARE_USERS_SQL,
    "compare_users_any_rating": COMPARE_USERS_ANY_RATING_SQL,
    "unseen_movies": UNSEEN_MOVIES_SQL,
    "recommend": RECOMMEND_SQL,
    "recommend_all_users": RECOMMEND_ALL_USERS_SQL,
    "taste_features": TASTE_FEATURES_SQL,
    "standardized_features": STANDARDIZED_FEATURES_SQL,
    "merge_rating_batches": LATEST_RATINGS_SQL,
    "incremental_movie_stats": MOVIE_STATS_SQL,
    "stream_movie_stats": MOVIE_STATS_SQL,
    "stream_user_genre_counts": USER_GENRE_COUNTS_SQL,
    "stream_favorite_genres": FAVORITE_GENRES_SQL,
    "stream_daily_rating_counts": DAILY_RATING_COUNTS_SQL,
    "stream_dedupe_ratings": DISTINCT_RATINGS_SQL,
    "stream_latest_ratings": LATEST_RATINGS_SQL,
}
