"""Structured Streaming jobs over rating line deliveries."""

from cinerank.streaming.effects import current_effects, effects_stream, run_effects_stream
from cinerank.streaming.ratings import (
    current_movie_stats,
    ingest_ratings_stream,
    movie_stats_stream,
    read_stream_results,
    run_movie_stats_stream,
    run_rating_ingest_stream,
)

__all__ = [
    "current_effects",
    "current_movie_stats",
    "effects_stream",
    "ingest_ratings_stream",
    "movie_stats_stream",
    "read_stream_results",
    "run_effects_stream",
    "run_movie_stats_stream",
    "run_rating_ingest_stream",
]
