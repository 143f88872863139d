"""Alpine race analytics on Spark: from saved result pages to standings and podium forecasts."""

__version__ = "0.1.0"
