"""roadledger: a Spark warehouse and analytics library for a city's road-accident register.

Raw report, street-mention, vehicle and people records become a 17-table
snowflake warehouse (13 dimensions, 4 facts), with quarantine for rows that do
not convert, key and reference audits, incremental and streaming loads, and
the analyses built on top: street and neighbourhood rankings, driver
profiles, lethality by hour, place, weather and more.
"""

__version__ = "0.1.0"
