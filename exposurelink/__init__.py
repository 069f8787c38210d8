"""Spark jobs that link market news to clearing members' exposures and resolve company names."""
