"""Dashboard pages as DataFrames.

Each page returns the tables and chart data it shows; a front end collects
them (they are small: one row, ten rows, an hourly series or one listener's
list).  Overview reads the listens view, so it is live; the other pages read
the marts and lag until the next refresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from listenlake.operators import reports


def overview_page(listens: DataFrame) -> dict[str, DataFrame]:
    """Total listens and distinct songs, artists, listeners and sessions."""
    return {"overview": reports.overview(listens)}


def top_artists_page(mart_top_artists: DataFrame, n: int = 10) -> dict[str, DataFrame]:
    """The top artists' table and their three metrics in long form for a grouped bar chart."""
    top = reports.top_artists(mart_top_artists, n)
    return {"table": top, "chart": reports.artist_metrics(top)}


def listening_trends_page(mart_hourly_trends: DataFrame) -> dict[str, DataFrame]:
    """The hourly series and its two metrics in long form for a line chart."""
    series = reports.hourly_series(mart_hourly_trends)
    return {"table": series, "chart": reports.hourly_metrics(series)}


def locations_page(mart_location_stats: DataFrame, n: int = 10) -> dict[str, DataFrame]:
    """The top locations' table and their two metrics in long form."""
    top = reports.top_locations(mart_location_stats, n)
    return {"table": top, "chart": reports.location_metrics(top)}


def for_you_page(recommendations: DataFrame, user_id: str | None = None) -> dict[str, DataFrame]:
    """The listener picker and one listener's list (the first listener when none is chosen)."""
    return {
        "users": reports.recommended_users(recommendations),
        "list": reports.user_recommendations(recommendations, user_id),
    }
