-- The relation raw, with blank cells as null.
SELECT
    * EXCLUDE (
        title, original_title, year, rating_score, rating_count, collect_count, genres, countries, directors, summary
    ) REPLACE (CASE WHEN trim(movie_id, ' ') <> '' THEN movie_id END AS movie_id),
    CASE WHEN trim(COLUMNS('title|year|rating_|collect_|genres|countries|directors|summary'), ' ') <> ''
        THEN COLUMNS('title|year|rating_|collect_|genres|countries|directors|summary') END
FROM raw
