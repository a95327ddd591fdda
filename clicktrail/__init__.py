"""clicktrail: last-paid-click marketing attribution and dashboard reports on Spark.

The package turns four tables of an online school's marketing data (site visits
tagged with UTM labels, CRM leads, and the daily spend of two ad platforms) into
attributed visitor tables, a day-by-campaign mart and the dashboard reports read
from it. Every operator is a function from DataFrames to a DataFrame built on
Spark's own relational operators, so Catalyst plans, prunes and pushes down the
whole pipeline.

Sub-packages:

* ``sources``   typed readers, loaders and the CSV sink
* ``functions`` column expressions and the business rules (paid mediums, won status)
* ``operators`` attribution, spend, marts, traffic, lead and economics reports
* ``plans``     end-to-end jobs that read tables from a location and write results
* ``streaming`` Structured Streaming versions of the incremental reports
"""

__version__ = "0.1.0"
