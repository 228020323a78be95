"""fundcast: Spark jobs that build a fund-by-month panel of listed real-estate funds, train
per-segment random forests of next-month dividend yield, and serve batch forecasts.

Everything is a DataFrame-to-DataFrame operator (``fundcast.operators``) composed into jobs
(``fundcast.plans``) that read landed tables (``fundcast.sources``).
"""

__version__ = "0.1.0"
