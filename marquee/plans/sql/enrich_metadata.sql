-- Outside id, poster address and overview for every catalogue movie.
SELECT m.movie_id, l.tmdb_id,
       'https://images.example.org/w500' || NULLIF(md.poster_path, '') AS poster_url, md.overview
FROM movies m LEFT JOIN links l USING (movie_id) LEFT JOIN movie_metadata md ON md.tmdb_id = l.tmdb_id
