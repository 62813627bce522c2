r"""Reference SQL (DuckDB dialect) over the raw tables, stating what each job returns.

Tests run these with DuckDB on the same Parquet tables, registered as views
under their table names, and compare the rows with the Spark jobs.  Only jobs
whose result plain SQL can state exactly appear here; the streaming jobs are
stated by the batch result they must converge to.
"""

# --- shared relations ------------------------------------------------------

# Parsed observation lines: fixed-width fields, unparseable lines dropped.
READINGS = r"""
readings AS (
  SELECT substring(line, 5, 6) AS usaf, substring(line, 11, 5) AS wban,
         substring(line, 5, 11) AS station_id, substring(line, 16, 4) AS year,
         substring(line, 20, 2) AS month, substring(line, 22, 2) AS day,
         TRY_CAST(substring(line, 88, 5) AS INTEGER) AS temp_tenths,
         CAST(TRY_CAST(substring(line, 88, 5) AS INTEGER) // 10 AS DOUBLE) AS temperature,
         substring(line, 93, 1) = '1' AS valid_temperature, source_file
  FROM weather_lines
  WHERE length(line) >= 93 AND regexp_full_match(substring(line, 88, 5), '[+-][0-9]{4}')
),
present AS (SELECT * FROM readings WHERE temp_tenths <> 9999)"""

# Typed station list: empty numbers become 0.0, absent text ''.
STATIONS = r"""
st AS (
  SELECT usaf || wban AS station_id, usaf, wban, coalesce(name, '') AS name,
         coalesce(country, '') AS country, coalesce(state, '') AS state,
         coalesce(call_sign, '') AS call_sign, coalesce(latitude, 0.0) AS latitude,
         coalesce(longitude, 0.0) AS longitude, coalesce(elevation, 0.0) AS elevation,
         coalesce(date_begin, '') AS date_begin, coalesce(date_end, '') AS date_end
  FROM stations
)"""

PAIRS = READINGS + "," + STATIONS + r""",
pairs AS (
  SELECT p.station_id, p.year, p.month, p.day, p.temp_tenths, p.temperature,
         s.name, s.country, s.elevation
  FROM present p JOIN st s ON p.station_id = s.station_id
)"""

# Validated movies, ratings and tags; years from epoch seconds in UTC.
MOVIES = r"""
mv AS (
  SELECT movie_id,
         regexp_replace(regexp_replace(regexp_replace(title, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                                       '^"', ''), '"$', '') AS title,
         regexp_replace(genres, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS genres
  FROM movies
  WHERE regexp_replace(genres, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> ''
),
genre_entries AS (
  SELECT movie_id, unnest(CASE WHEN g = '' THEN []::VARCHAR[] ELSE string_split(g, '|') END) AS genre
  FROM (SELECT movie_id, regexp_replace(genres, '\|+$', '') AS g FROM mv)
)"""

RATINGS = r"""
rt AS (
  SELECT user_id, movie_id, rating,
         CAST(year(make_timestamp(epoch_seconds * 1000000)) AS INTEGER) AS year
  FROM ratings
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
    AND epoch_seconds BETWEEN -62135596800 AND 253402300799
)"""

TAGS = r"""
tg AS (
  SELECT user_id, movie_id, tag,
         CAST(year(make_timestamp(epoch_seconds * 1000000)) AS INTEGER) AS year
  FROM tags
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND tag IS NOT NULL
    AND epoch_seconds BETWEEN -62135596800 AND 253402300799
)"""

# Lines of the text files: LF, CR or CRLF end a line; BOM and final end mark dropped.
LINES = r"""
docs AS (SELECT path AS doc_id, regexp_replace(body, '^' || chr(65279), '') AS text,
                starts_with(body, chr(65279)) AS has_bom
         FROM text_files),
split_docs AS (
  SELECT doc_id, has_bom, regexp_split_to_array(regexp_replace(text, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') AS ls,
         regexp_extract_all(text, '\r\n|\r|\n') AS marks
  FROM docs WHERE text <> ''
),
lines AS (
  SELECT doc_id, has_bom, marks, CAST(generate_subscripts(ls, 1) - 1 AS BIGINT) AS line_no, unnest(ls) AS line
  FROM split_docs
)"""

# Space tokens: split at single spaces, trailing empties dropped, '' gives [''].
SPACE_TOKENS = LINES + r""",
line_tokens AS (
  SELECT doc_id, line_no, line,
         CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS words
  FROM lines
),
tokens AS (
  SELECT doc_id, line_no, CAST(generate_subscripts(words, 1) - 1 AS BIGINT) AS token_no, unnest(words) AS word
  FROM line_tokens
)"""

# Whitespace tokens: runs of characters other than space, tab, LF, CR, FF.
WS_TOKENS = LINES + r""",
ws_tokens AS (
  SELECT doc_id, line_no, CAST(generate_subscripts(ws, 1) - 1 AS INTEGER) AS token_no, unnest(ws) AS word
  FROM (SELECT doc_id, line_no, regexp_extract_all(line, '[^ \t\n\r\f]+') AS ws FROM lines)
)"""

OFFSETS = LINES + r""",
sized AS (
  SELECT doc_id, line_no, line,
         strlen(line) + coalesce(strlen(marks[line_no + 1]), 0) + CASE WHEN line_no = 0 AND has_bom THEN 3 ELSE 0 END AS size
  FROM lines
),
offsets AS (
  SELECT doc_id, line, line_no,
         CAST(coalesce(sum(size) OVER (PARTITION BY doc_id ORDER BY line_no
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS "offset"
  FROM sized
)"""

# The message feed parsed into fields.
TWEETS = r"""
tw AS (
  SELECT arrived_at AS ts, f[3] AS hashtags,
         CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS sentiment,
         f[5] AS city, f[8] AS country
  FROM (SELECT arrived_at, string_split(line, '|') AS f FROM tweet_lines WHERE line <> '')
)"""

FEED_TOKENS = r"""
feed_tokens AS (
  SELECT arrived_at AS ts,
         unnest(CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(line, ' '), ' ') END) AS word
  FROM tweet_lines
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts)


# --- weather -----------------------------------------------------------------

INGEST_READINGS_SQL = _with(READINGS) + " SELECT * FROM readings"
INGEST_STATIONS_SQL = _with(STATIONS) + " SELECT * FROM st"
PRESENT_READINGS_SQL = _with(READINGS) + (
    " SELECT station_id, year, month, day, temp_tenths, temperature, valid_temperature FROM present")
STATION_LOOKUP_SQL = _with(STATIONS) + " SELECT station_id, country, elevation FROM st"
STATIONS_IN_UK_SQL = _with(STATIONS) + (
    " SELECT station_id, name, country, latitude, longitude, elevation FROM st WHERE country = 'UK'")
READINGS_WITH_STATIONS_SQL = _with(PAIRS) + " SELECT * FROM pairs"
MAX_TEMP_BY_STATION_NAME_SQL = _with(PAIRS) + " SELECT name, max(temperature) AS max_temp FROM pairs GROUP BY name"
MAX_TEMP_BY_UK_STATION_SQL = _with(PAIRS) + (
    " SELECT name, max(temperature) AS max_temp FROM pairs WHERE country = 'UK' GROUP BY name")
HOTTEST_UK_STATIONS_SQL = _with(PAIRS) + (
    " SELECT max(temperature) AS max_temp, name FROM pairs WHERE country = 'UK' GROUP BY name"
    " ORDER BY max_temp DESC, name")
HOTTEST_STATION_PER_COUNTRY_SQL = _with(PAIRS) + r"""
, per_name AS (SELECT country, name, max(temperature) AS m FROM pairs GROUP BY country, name)
SELECT country, min(name) FILTER (WHERE m = top) AS name, max(m) AS max_temp, count(*) AS n_stations
FROM (SELECT *, max(m) OVER (PARTITION BY country) AS top FROM per_name)
GROUP BY country"""
MONTHLY_TEMP_BY_COUNTRY_SQL = _with(PAIRS) + (
    " SELECT country, month, avg(temperature) AS avg_temp, max(temperature) AS max_temp,"
    " count(*) AS n_readings FROM pairs GROUP BY country, month")
AVG_TEMP_BY_MONTH_SQL = _with(READINGS) + " SELECT month, avg(temperature) AS avg_temp FROM present GROUP BY month"
MAX_TEMP_BY_MONTH_SQL = _with(READINGS) + " SELECT month, max(temperature) AS max_temp FROM present GROUP BY month"
MAX_TEMP_BY_YEAR_MONTH_SQL = _with(READINGS) + (
    " SELECT year || month AS year_month, max(temp_tenths) / 10 AS max_temp FROM present GROUP BY 1")
AVG_TEMP_BY_YEAR_MONTH_SQL = _with(READINGS) + (
    " SELECT year || month AS year_month, sum(temp_tenths) / count(*) / 10 AS avg_temp FROM present GROUP BY 1")
MAX_TEMP_BY_YEAR_SQL = _with(READINGS) + " SELECT year, max(temp_tenths) / 10 AS max_temp FROM present GROUP BY year"
AVG_TEMP_BY_MONTH_WITH_MISSING_SQL = _with(READINGS) + (
    " SELECT month, avg(temperature) AS avg_temp FROM readings GROUP BY month ORDER BY month")
AVG_TEMP_BY_COUNTRY_SQL = _with(PAIRS) + (
    " SELECT country, avg(temperature) AS avg_temp, count(*) AS n_readings FROM pairs GROUP BY country")

# --- ratings -----------------------------------------------------------------

INGEST_MOVIES_SQL = _with(MOVIES) + " SELECT movie_id, title, genres FROM mv"
INGEST_RATINGS_SQL = _with(RATINGS) + " SELECT * FROM rt"
INGEST_TAGS_SQL = _with(TAGS) + " SELECT * FROM tg"
MOVIE_GENRES_SQL = _with(MOVIES) + " SELECT movie_id, genre FROM genre_entries"
DATASET_COUNTS_SQL = _with(MOVIES, RATINGS, TAGS) + r"""
SELECT (SELECT count(*) FROM mv) AS n_movies, (SELECT count(*) FROM rt) AS n_ratings,
       (SELECT count(DISTINCT tag) FROM tg) AS n_tags, (SELECT count(DISTINCT user_id) FROM rt) AS n_users"""
GENRE_COUNT_SQL = _with(MOVIES) + " SELECT count(DISTINCT genre) AS n_genres FROM genre_entries"


def _ratings_per(key: str) -> str:
    return _with(RATINGS) + (
        f" SELECT CASE WHEN count(DISTINCT {key}) > 0 THEN count(*) // count(DISTINCT {key}) END AS mean_int,"
        f" CASE WHEN count(DISTINCT {key}) > 0 THEN count(*) / count(DISTINCT {key}) END AS mean FROM rt")


RATINGS_PER_USER_SQL = _ratings_per("user_id")
RATINGS_PER_MOVIE_SQL = _ratings_per("movie_id")
RATINGS_PER_YEAR_SQL = _ratings_per("year")
GENRES_PER_MOVIE_SQL = _with(MOVIES) + (
    " SELECT (SELECT count(*) FROM genre_entries) / (SELECT count(DISTINCT movie_id) FROM mv) AS mean")
RATING_RANGE_SQL = _with(RATINGS) + " SELECT min(rating) AS min_rating, max(rating) AS max_rating FROM rt"
RATING_YEARS_SQL = _with(RATINGS) + " SELECT DISTINCT year FROM rt ORDER BY year"
TAG_PROFILE_SQL = _with(TAGS) + (
    " SELECT tag, count(*) AS n_uses, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,"
    " min(year) AS first_year, max(year) AS last_year FROM tg GROUP BY tag")
AVG_RATING_BY_TITLE_SQL = _with(MOVIES, RATINGS) + (
    " SELECT m.title, avg(r.rating) AS avg_rating, count(*) AS n_ratings"
    " FROM rt r JOIN mv m ON r.movie_id = m.movie_id GROUP BY m.title")
AVG_RATING_BY_KNOWN_MOVIE_SQL = _with(MOVIES, RATINGS) + (
    " SELECT r.movie_id, m.title, avg(r.rating) AS avg_rating, count(*) AS n_ratings"
    " FROM rt r JOIN mv m ON r.movie_id = m.movie_id GROUP BY r.movie_id, m.title")
AVG_RATING_BY_RATED_MOVIE_SQL = _with(MOVIES, RATINGS) + (
    " SELECT r.movie_id, m.title, avg(r.rating) AS avg_rating, count(*) AS n_ratings"
    " FROM rt r LEFT JOIN mv m ON r.movie_id = m.movie_id GROUP BY r.movie_id, m.title")
MOST_RATED_MOVIES_SQL = AVG_RATING_BY_RATED_MOVIE_SQL + " ORDER BY n_ratings DESC, movie_id LIMIT 10"
AVG_RATING_BY_GENRE_SQL = _with(MOVIES, RATINGS) + (
    " SELECT g.genre, sum(r.rating) / count(*) AS avg_rating, count(*) AS n_ratings"
    " FROM rt r JOIN genre_entries g ON r.movie_id = g.movie_id GROUP BY g.genre")
GENRE_RATING_BY_YEAR_SQL = _with(MOVIES, RATINGS) + (
    " SELECT g.genre, r.year, sum(r.rating) / count(*) AS avg_rating, count(*) AS n_ratings"
    " FROM rt r JOIN genre_entries g ON r.movie_id = g.movie_id GROUP BY g.genre, r.year")
CONVERTED_TABLE_ROWS_SQL = _with(MOVIES, RATINGS, TAGS) + r"""
SELECT 'movies' AS table_name, count(*) AS n_rows FROM mv
UNION ALL SELECT 'ratings', count(*) FROM rt
UNION ALL SELECT 'tags', count(*) FROM tg"""

# --- text --------------------------------------------------------------------

READ_LINES_SQL = _with(LINES) + " SELECT doc_id, line_no, line FROM lines"
LINE_OFFSETS_SQL = _with(OFFSETS) + ' SELECT doc_id, "offset", line FROM offsets'
LINE_COUNT_SQL = _with(LINES) + " SELECT count(*) AS n_lines FROM lines"
SPLIT_LINES_SQL = _with(SPACE_TOKENS) + " SELECT doc_id, line_no, words FROM line_tokens"
TOKENIZE_WHITESPACE_SQL = _with(WS_TOKENS) + " SELECT doc_id, line_no, token_no, word FROM ws_tokens"
SPACE_WORD_COUNT_SQL = _with(SPACE_TOKENS) + " SELECT word, count(*) AS n FROM tokens GROUP BY word"
SPACE_WORD_COUNT_LOWER_SQL = _with(SPACE_TOKENS) + " SELECT lower(word) AS word, count(*) AS n FROM tokens GROUP BY 1"
SPACE_WORD_COUNT_SORTED_SQL = SPACE_WORD_COUNT_SQL + " ORDER BY word"
TOP_SPACE_WORDS_SQL = SPACE_WORD_COUNT_SQL + " ORDER BY n DESC, word LIMIT 10"
SPACE_WORD_LENGTH_COUNT_SQL = _with(SPACE_TOKENS) + (
    " SELECT CAST(length(word) AS INTEGER) AS length, count(*) AS n FROM tokens GROUP BY 1")
AVG_SPACE_WORD_LENGTH_BY_INITIAL_SQL = _with(SPACE_TOKENS) + (
    " SELECT lower(substring(word, 1, 1)) AS initial, avg(length(word)) AS avg_length, count(*) AS n"
    " FROM tokens WHERE word <> '' GROUP BY 1")
NUMBERED_LINES_SQL = _with(LINES) + (
    " SELECT CAST(row_number() OVER (ORDER BY doc_id, line_no) - 1 AS BIGINT) AS line_id, doc_id, line FROM lines")
NUMBERED_TOKENS_SQL = _with(SPACE_TOKENS) + (
    " SELECT CAST(row_number() OVER (ORDER BY doc_id, line_no, token_no) - 1 AS BIGINT) AS position, word"
    " FROM tokens")
WORD_LINE_POSTINGS_SQL = _with(SPACE_TOKENS) + r"""
, numbered AS (SELECT doc_id, line_no, CAST(row_number() OVER (ORDER BY doc_id, line_no) - 1 AS BIGINT) AS line_id
               FROM lines)
SELECT DISTINCT t.word, n.line_id FROM tokens t JOIN numbered n USING (doc_id, line_no)"""
INVERTED_INDEX_POSITIONS_SQL = _with(SPACE_TOKENS) + r"""
, numbered AS (SELECT word, row_number() OVER (ORDER BY doc_id, line_no, token_no) - 1 AS position FROM tokens)
SELECT word, list(CAST(position AS BIGINT) ORDER BY position) AS positions FROM numbered GROUP BY word"""
INVERTED_INDEX_LINES_SQL = "SELECT word, list(line_id ORDER BY line_id) AS line_ids FROM (" + \
    WORD_LINE_POSTINGS_SQL + ") GROUP BY word"
WS_OFFSET_PAIRS = OFFSETS + r""",
ws_offsets AS (
  SELECT DISTINCT doc_id, "offset", unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM offsets
)"""
INVERTED_INDEX_OFFSETS_BY_FILE_SQL = _with(WS_OFFSET_PAIRS) + (
    ' SELECT word, doc_id, list(DISTINCT "offset" ORDER BY "offset") AS offsets FROM ws_offsets GROUP BY word, doc_id')
INVERTED_INDEX_OFFSETS_SQL = _with(WS_OFFSET_PAIRS) + (
    ' SELECT word, list(DISTINCT "offset" ORDER BY "offset") AS offsets FROM ws_offsets GROUP BY word')
WS_WORD_COUNT_SQL = _with(WS_TOKENS) + " SELECT word, count(*) AS n FROM ws_tokens GROUP BY word"
WS_WORD_BYTE_LENGTH_COUNT_SQL = _with(WS_TOKENS) + (
    " SELECT CAST(strlen(word) AS INTEGER) AS length, count(*) AS n FROM ws_tokens GROUP BY 1")
AVG_WS_WORD_BYTES_BY_INITIAL_SQL = _with(WS_TOKENS) + (
    " SELECT substring(word, 1, 1) AS initial, avg(strlen(word)) AS avg_length, count(*) AS n"
    " FROM ws_tokens GROUP BY 1")
AVG_WS_WORD_BYTES_BY_INITIAL_TRUNCATED_SQL = _with(WS_TOKENS) + (
    " SELECT substring(word, 1, 1) AS initial, CAST(sum(strlen(word)) // count(*) AS DOUBLE) AS avg_length"
    " FROM ws_tokens GROUP BY 1")
WS_WORD_PAIRS_SQL = _with(WS_TOKENS) + " SELECT word, 1 AS one FROM ws_tokens"

# --- message feed ------------------------------------------------------------

INGEST_TWEETS_SQL = _with(TWEETS) + " SELECT * FROM tw"


def _bucket(seconds: int, back: str = "0") -> str:
    return (f"make_timestamp((epoch_us(ts) // {seconds * 1000000}) * {seconds * 1000000}"
            f" - ({back}) * {seconds * 1000000})")


FEED_TOKENS_PER_3S_SQL = _with(FEED_TOKENS) + (
    f" SELECT {_bucket(3)} AS window_start, count(*) AS n FROM feed_tokens GROUP BY 1")
FEED_WORDS_PER_3S_SQL = _with(FEED_TOKENS) + (
    f" SELECT {_bucket(3)} AS window_start, word, count(*) AS n FROM feed_tokens GROUP BY 1, 2")
FEED_WORDS_LAST_30S_SQL = _with(FEED_TOKENS) + (
    f" SELECT {_bucket(3, 'k')} AS window_start, word, count(*) AS n"
    " FROM feed_tokens, range(10) AS r(k) GROUP BY 1, 2")
FEED_RUNNING_WORD_COUNT_SQL = _with(FEED_TOKENS) + " SELECT word, count(*) AS n FROM feed_tokens GROUP BY word"
TRENDING_HASHTAGS_SQL = _with(TWEETS) + r"""
, tags_ AS (SELECT ts, unnest(list_filter(string_split(hashtags, ' '), lambda h: h <> '')) AS hashtag
            FROM tw WHERE hashtags IS NOT NULL)
SELECT """ + _bucket(5, "k") + """ AS window_start, hashtag, count(*) AS n
FROM tags_, range(12) AS r(k) GROUP BY 1, 2"""
TWEETS_BY_CITY_SQL = _with(TWEETS) + (
    " SELECT city, count(*) AS n FROM tw WHERE city IS NOT NULL AND city NOT IN ('', '0') GROUP BY city")
SENTIMENT_BY_COUNTRY_SQL = _with(TWEETS) + r"""
SELECT country, count(*) AS n_tweets, CAST(sum(sentiment) AS BIGINT) AS sum_sentiment,
       count(sentiment) AS n_sentiment, floor(sum(sentiment) / count(sentiment) * 100 + 0.5) / 100 AS avg_sentiment
FROM tw WHERE country IS NOT NULL AND country NOT IN ('', '0') AND sentiment IS NOT NULL
GROUP BY country"""

FEED_TOP10_WORDS_PER_3S_SQL = "SELECT window_start, word, n FROM (SELECT *, row_number() OVER (" + \
    "PARTITION BY window_start ORDER BY n DESC, word) AS r FROM (" + FEED_WORDS_PER_3S_SQL + \
    ")) WHERE r <= 10 ORDER BY window_start, n DESC, word"
TEMPERATURE_PAIRS_SQL = _with(READINGS) + " SELECT year, temp_tenths FROM present"

DAILY_STATION_TEMPERATURES_SQL = _with(READINGS) + r"""
SELECT station_id, year || month || day AS day, CAST(min(temp_tenths) AS DOUBLE) / 10 AS min_temp,
       CAST(max(temp_tenths) AS DOUBLE) / 10 AS max_temp, CAST(avg(temp_tenths) AS DOUBLE) / 10 AS avg_temp,
       count(*) AS n_readings
FROM present GROUP BY 1, 2"""
MESSAGE_ARCHIVE_SQL = r"""
WITH whole AS (
  SELECT f[1] AS message_id, arrived_at, f, len(f) AS k,
         row_number() OVER (PARTITION BY f[1] ORDER BY arrived_at, line) AS delivery
  FROM (SELECT arrived_at, line, string_split(line, '|') AS f FROM tweet_lines)
  WHERE len(f) >= 10 AND f[1] <> ''
)
SELECT message_id, arrived_at,
       CASE WHEN regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(f[2], '%Y-%m-%d %H:%M:%S') END AS created_at,
       f[3] AS hashtags, CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS sentiment,
       f[5] AS city, array_to_string(f[7:k - 3], '|') AS text, f[k - 2] AS country
FROM whole WHERE delivery = 1"""
DISTINCTIVE_WORDS_SQL = _with(WS_TOKENS) + r""",
counts AS (SELECT doc_id, lower(word) AS word, count(*) AS n FROM ws_tokens GROUP BY 1, 2),
scored AS (
  SELECT doc_id, word, n, count(*) OVER (PARTITION BY word) AS n_files,
         round(n * ln((SELECT count(*) FROM text_files) / count(*) OVER (PARTITION BY word)), 6) AS score
  FROM counts
),
ranked AS (
  SELECT doc_id, CAST(row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, word) AS INTEGER) AS rank,
         word, n, n_files, score
  FROM scored WHERE score > 0
)
SELECT * FROM ranked WHERE rank <= 10"""
AVG_RATING_BY_TAG_SQL = _with(RATINGS, TAGS) + r""",
given AS (SELECT DISTINCT user_id, movie_id, trim(lower(tag), ' ') AS tag FROM tg)
SELECT g.tag, avg(r.rating) AS avg_rating, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies
FROM given g JOIN rt r USING (user_id, movie_id) GROUP BY g.tag"""


ORACLE_SQL: dict[str, str] = {
    "daily_station_temperatures": DAILY_STATION_TEMPERATURES_SQL,
    "distinctive_words_by_file": DISTINCTIVE_WORDS_SQL,
    "avg_rating_by_tag": AVG_RATING_BY_TAG_SQL,
    "max_temp_by_station_broadcast": MAX_TEMP_BY_STATION_NAME_SQL,
    "avg_temp_by_month_unfiltered": AVG_TEMP_BY_MONTH_WITH_MISSING_SQL,
    "temperature_pairs_map_only": TEMPERATURE_PAIRS_SQL,
    "ingest_readings": INGEST_READINGS_SQL,
    "ingest_stations": INGEST_STATIONS_SQL,
    "present_readings": PRESENT_READINGS_SQL,
    "station_lookup": STATION_LOOKUP_SQL,
    "stations_in_country": STATIONS_IN_UK_SQL,
    "readings_with_stations": READINGS_WITH_STATIONS_SQL,
    "readings_with_stored_stations": READINGS_WITH_STATIONS_SQL,
    "max_temp_by_station": MAX_TEMP_BY_STATION_NAME_SQL,
    "max_temp_in_country": MAX_TEMP_BY_UK_STATION_SQL,
    "hottest_stations": HOTTEST_UK_STATIONS_SQL,
    "hottest_station_per_country": HOTTEST_STATION_PER_COUNTRY_SQL,
    "monthly_temp_by_country": MONTHLY_TEMP_BY_COUNTRY_SQL,
    "avg_temp_by_month": AVG_TEMP_BY_MONTH_SQL,
    "max_temp_by_month": MAX_TEMP_BY_MONTH_SQL,
    "max_temp_by_year_month": MAX_TEMP_BY_YEAR_MONTH_SQL,
    "avg_temperature_job": AVG_TEMP_BY_YEAR_MONTH_SQL,
    "max_temperature_job": MAX_TEMP_BY_YEAR_SQL,
    "weather_monthly_app": AVG_TEMP_BY_MONTH_WITH_MISSING_SQL,
    "readings_to_parquet": INGEST_READINGS_SQL,
    "avg_temp_by_country_sql": AVG_TEMP_BY_COUNTRY_SQL,
    "ingest_movies": INGEST_MOVIES_SQL,
    "ingest_ratings": INGEST_RATINGS_SQL,
    "ingest_tags": INGEST_TAGS_SQL,
    "movie_genres": MOVIE_GENRES_SQL,
    "dataset_counts": DATASET_COUNTS_SQL,
    "genre_count": GENRE_COUNT_SQL,
    "ratings_per_user": RATINGS_PER_USER_SQL,
    "ratings_per_movie": RATINGS_PER_MOVIE_SQL,
    "ratings_per_year": RATINGS_PER_YEAR_SQL,
    "genres_per_movie": GENRES_PER_MOVIE_SQL,
    "rating_range": RATING_RANGE_SQL,
    "rating_years": RATING_YEARS_SQL,
    "tag_profile": TAG_PROFILE_SQL,
    "most_rated_movies": MOST_RATED_MOVIES_SQL,
    "genre_rating_by_year": GENRE_RATING_BY_YEAR_SQL,
    "avg_rating_by_title_export": AVG_RATING_BY_TITLE_SQL,
    "avg_rating_by_movie": AVG_RATING_BY_KNOWN_MOVIE_SQL,
    "avg_rating_by_movie_lookup": AVG_RATING_BY_RATED_MOVIE_SQL,
    "avg_rating_by_genre_export": AVG_RATING_BY_GENRE_SQL,
    "avg_rating_by_title_sql": AVG_RATING_BY_TITLE_SQL,
    "read_lines": READ_LINES_SQL,
    "line_offsets": LINE_OFFSETS_SQL,
    "line_count": LINE_COUNT_SQL,
    "split_lines": SPLIT_LINES_SQL,
    "tokenize_whitespace": TOKENIZE_WHITESPACE_SQL,
    "word_count": SPACE_WORD_COUNT_SQL,
    "word_count_lower": SPACE_WORD_COUNT_LOWER_SQL,
    "word_count_sorted": SPACE_WORD_COUNT_SORTED_SQL,
    "top_words": TOP_SPACE_WORDS_SQL,
    "word_length_count": SPACE_WORD_LENGTH_COUNT_SQL,
    "avg_word_length_by_initial": AVG_SPACE_WORD_LENGTH_BY_INITIAL_SQL,
    "number_lines": NUMBERED_LINES_SQL,
    "number_tokens": NUMBERED_TOKENS_SQL,
    "word_line_postings": WORD_LINE_POSTINGS_SQL,
    "inverted_index_positions": INVERTED_INDEX_POSITIONS_SQL,
    "inverted_index_lines": INVERTED_INDEX_LINES_SQL,
    "inverted_index_offsets_by_file": INVERTED_INDEX_OFFSETS_BY_FILE_SQL,
    "word_count_job": WS_WORD_COUNT_SQL,
    "word_length_count_job": WS_WORD_BYTE_LENGTH_COUNT_SQL,
    "avg_word_length_job": AVG_WS_WORD_BYTES_BY_INITIAL_SQL,
    "avg_word_length_truncated_job": AVG_WS_WORD_BYTES_BY_INITIAL_TRUNCATED_SQL,
    "inverted_index_offsets_job": INVERTED_INDEX_OFFSETS_SQL,
    "word_pairs_map_only": WS_WORD_PAIRS_SQL,
}
