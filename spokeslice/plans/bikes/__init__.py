"""Bike-share analyses: hourly data preparation, demand and weather, trips, and the station network."""
