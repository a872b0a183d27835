"""emporia: online-store analytics and table maintenance on Spark DataFrames."""

__version__ = "0.1.0"
