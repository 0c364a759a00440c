"""flightmart: a Spark-native bronze → silver → gold pipeline for airline booking data.

Raw carrier, airport, passenger, flight and booking records are landed as bronze tables,
conformed into typed and keyed silver tables, published as gold dimensions and facts, and
summarised in booking, passenger and flight reports. Every transform is a DataFrame function
so Catalyst plans it; input and output stay at the edges (``flightmart.sources``).
"""

DEFAULT_BATCH = "20250821"

__all__ = ["DEFAULT_BATCH"]
