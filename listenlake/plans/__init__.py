"""Whole jobs over a data folder: readers, marts, reports, recommender, gates and the daily batch."""
