"""Readers and writers: typed tables, raw text deliveries and residual triple files."""

from cinerank.sources.tables import (
    LINES_SCHEMA,
    MOVIES_SCHEMA,
    RATINGS_SCHEMA,
    read_movie_lines,
    read_movies,
    read_rating_lines,
    read_ratings,
    table_path,
)
from cinerank.sources.text import (
    TRIPLES_SCHEMA,
    dedupe_catalog,
    parse_movie_lines,
    parse_rating_lines,
    read_triples,
    write_triples,
)

__all__ = [
    "LINES_SCHEMA",
    "MOVIES_SCHEMA",
    "RATINGS_SCHEMA",
    "TRIPLES_SCHEMA",
    "dedupe_catalog",
    "parse_movie_lines",
    "parse_rating_lines",
    "read_movie_lines",
    "read_movies",
    "read_rating_lines",
    "read_ratings",
    "table_path",
    "write_triples",
]
