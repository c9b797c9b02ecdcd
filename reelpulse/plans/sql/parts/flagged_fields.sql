-- The names of the catalogue's fields whose boolean column of the same name is true.
concat_ws(
    ',', if(title, 'title', NULL), if(original_title, 'original_title', NULL), if(year, 'year', NULL),
    if(rating_score, 'rating_score', NULL), if(rating_count, 'rating_count', NULL),
    if(collect_count, 'collect_count', NULL), if(genres, 'genres', NULL), if(countries, 'countries', NULL),
    if(directors, 'directors', NULL), if(summary, 'summary', NULL)
)
