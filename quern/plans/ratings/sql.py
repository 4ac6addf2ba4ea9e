"""Reference DuckDB queries for the ratings reports, used in tests to validate the Spark results."""

YEAR_OF_RATING = "year(make_timestamp(rated_epoch * 1000000))::INT"

MOVIE_RATING_STATS = """
SELECT movie_id, title, avg_rating, n_ratings
FROM (SELECT movie_id, avg(rating) AS avg_rating, count(*) AS n_ratings FROM ratings GROUP BY 1)
LEFT JOIN movies USING (movie_id)
"""

MOVIE_GENRE_PAIRS = """
SELECT * FROM (SELECT movie_id, title, unnest(string_split(genres, '|')) AS genre FROM movies)
WHERE genre <> '(no genres listed)'
"""

MOVIE_TOP_LISTS = f"""
WITH stats AS ({MOVIE_RATING_STATS})
SELECT * FROM (
    SELECT 'average' AS list_name,
           row_number() OVER (ORDER BY avg_rating DESC, n_ratings DESC, movie_id, title)::INT AS list_rank, *
    FROM stats
    UNION ALL
    SELECT 'strict', row_number() OVER (ORDER BY avg_rating DESC, n_ratings DESC, movie_id, title)::INT, *
    FROM stats WHERE n_ratings >= 1000
    UNION ALL
    SELECT 'most_rated', row_number() OVER (ORDER BY n_ratings DESC, avg_rating DESC, movie_id, title)::INT, *
    FROM stats
) WHERE list_rank <= 10
"""

YEARLY_RATING_STATS = f"""
WITH years AS (
    SELECT {YEAR_OF_RATING} AS rating_year, avg(rating) AS avg_rating, count(*) AS n_ratings,
           (sum((rating * 200)::HUGEINT) + count(rating)) // nullif(2 * count(rating), 0) AS hundredths
    FROM ratings GROUP BY 1
), dated AS (SELECT * FROM years WHERE rating_year IS NOT NULL),
scored AS (SELECT * FROM dated WHERE avg_rating IS NOT NULL)
SELECT rating_year, avg_rating, n_ratings,
       CASE WHEN rating_year IS NOT NULL THEN n_ratings / (SELECT max(n_ratings) FROM dated) END AS volume_ratio,
       coalesce(rating_year = (SELECT rating_year FROM dated ORDER BY n_ratings DESC, 1 LIMIT 1), false) AS is_peak,
       coalesce(rating_year = (SELECT rating_year FROM scored ORDER BY avg_rating DESC, 1 LIMIT 1), false) AS is_best,
       coalesce(rating_year = (SELECT rating_year FROM scored ORDER BY avg_rating, 1 LIMIT 1), false) AS is_worst,
       format('{{:,}}', n_ratings) AS n_text,
       (hundredths::DECIMAL(18, 0) * 0.01)::VARCHAR AS avg_text
FROM years
"""

FOCUS_TITLE_DECADE = f"""
WITH focus AS (
    SELECT coalesce(min(title), 'Unknown') AS title FROM movies
    WHERE movie_id = (SELECT movie_id FROM ratings GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
), matches AS (
    SELECT title, rating, {YEAR_OF_RATING} AS rating_year, min({YEAR_OF_RATING}) OVER () AS start_year
    FROM ratings JOIN movies USING (movie_id) JOIN focus USING (title) WHERE rated_epoch IS NOT NULL
), years AS (
    SELECT rating_year, title, start_year, start_year + 9 AS end_year,
           avg(rating) AS avg_rating, count(*) AS n_ratings
    FROM matches WHERE rating_year <= start_year + 9 GROUP BY 1, 2, 3
)
SELECT *, 100 * (rating_year - start_year) / greatest(max(rating_year) OVER () - start_year, 1) AS chart_x,
       5 + 30 * (1 - (avg_rating - min(avg_rating) OVER ())
                     / greatest(max(avg_rating) OVER () - min(avg_rating) OVER (), 0.1)) AS chart_y
FROM years
"""

MOVIE_FIRST_DECADE = f"""
SELECT movie_id, rating_year, start_year, avg(rating) AS avg_rating, count(*) AS n_ratings
FROM (
    SELECT *, {YEAR_OF_RATING} AS rating_year, min({YEAR_OF_RATING}) OVER (PARTITION BY movie_id) AS start_year
    FROM ratings
) WHERE rating_year <= start_year + 9 GROUP BY 1, 2, 3
"""

GENRE_RATING_STATS = f"""
WITH ranked AS (
    SELECT genre, avg(rating) AS avg_rating, count(*) AS n_ratings,
           row_number() OVER (ORDER BY avg(rating) DESC, genre)::INT AS rank_by_avg,
           row_number() OVER (ORDER BY count(*) DESC, genre)::INT AS by_volume
    FROM ratings JOIN ({MOVIE_GENRE_PAIRS}) USING (movie_id) GROUP BY 1
)
SELECT genre, avg_rating, n_ratings, rank_by_avg, rank_by_avg = 1 AS is_top,
       CASE WHEN by_volume <= 10 THEN by_volume END AS volume_rank,
       (avg_rating - min(avg_rating) OVER ())
           / greatest(max(avg_rating) OVER () - min(avg_rating) OVER (), 0.1) AS rating_ratio,
       n_ratings / max(n_ratings) OVER () AS volume_ratio
FROM ranked
"""

GENRE_COVERAGE = f"""
SELECT genre, row_number() OVER (ORDER BY n_movies DESC, genre)::INT AS genre_rank, n_movies, n_pairs
FROM (
    SELECT upper(genre) AS genre, count(DISTINCT movie_id) AS n_movies, count(*) AS n_pairs
    FROM ({MOVIE_GENRE_PAIRS}) GROUP BY 1
) QUALIFY genre_rank <= 15
"""

TOP_HYBRID_MOVIES = f"""
SELECT row_number() OVER (ORDER BY len(genres) DESC, upper(title), movie_id)::INT AS list_rank,
       movie_id, title, len(genres)::INT AS n_genres, genres
FROM (SELECT movie_id, list_sort(list(DISTINCT upper(genre))) AS genres FROM ({MOVIE_GENRE_PAIRS}) GROUP BY 1)
JOIN (SELECT movie_id, min(title) AS title FROM movies GROUP BY 1) USING (movie_id)
QUALIFY list_rank <= 10
"""

GENRE_YEAR_LEADERS = f"""
SELECT *, rank_in_year = 1 AS is_top FROM (
    SELECT *, row_number() OVER (
        PARTITION BY rating_year ORDER BY avg_rating DESC, n_ratings DESC, genre)::INT AS rank_in_year
    FROM (
        SELECT {YEAR_OF_RATING} AS rating_year, genre, avg(rating) AS avg_rating, count(*) AS n_ratings
        FROM ratings JOIN ({MOVIE_GENRE_PAIRS}) USING (movie_id) WHERE rated_epoch IS NOT NULL GROUP BY 1, 2
    )
)
"""

TOP_MOVIES_PER_GENRE = f"""
SELECT genre,
       row_number() OVER (PARTITION BY genre ORDER BY avg_rating DESC, n_ratings DESC, movie_id)::INT AS genre_rank,
       movie_id, avg_rating, n_ratings
FROM (SELECT movie_id, avg(rating) AS avg_rating, count(*) AS n_ratings FROM ratings GROUP BY 1)
JOIN (SELECT DISTINCT movie_id, upper(genre) AS genre FROM ({MOVIE_GENRE_PAIRS})) USING (movie_id)
WHERE avg_rating IS NOT NULL AND n_ratings >= 1000
QUALIFY genre_rank <= 10
"""

EXACT_GENRE_RATERS = f"""
SELECT upper(genre) AS genre, count(DISTINCT movie_id) AS n_rated_movies, count(DISTINCT user_id) AS raters
FROM ratings JOIN ({MOVIE_GENRE_PAIRS}) USING (movie_id) GROUP BY 1
"""
