"""shoplens: analytics of an online shop's feeds on Spark.

Cleans web logs, transactions, reviews and social posts; builds one profile per
customer and sales, product, payment and device marts; ingests live topic
messages into insert-only keyed tables; and answers ranking, share and revenue
reports over the results.
"""

__version__ = "0.1.0"
