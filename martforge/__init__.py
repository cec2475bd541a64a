"""martforge: build and query a dimensional sales mart with Spark.

Operational order, customer, product and reference tables are snapshotted into a
staging layer, shaped into a star schema (calendar, product, channel, territory,
customer, salesperson, offer and ship-method dimensions, a line-grain fact and an
order-grain summary) and served through reports, audits and incremental and
streaming refresh jobs. Everything is expressed with the DataFrame API, so the
same code runs on a laptop or a cluster.
"""

__version__ = "0.1.0"
