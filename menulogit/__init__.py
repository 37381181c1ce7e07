"""Choice-model demand and price analytics on Spark.

Given a menu, a survey panel and fitted per-respondent logit coefficients, the
package scores many price lists in one Spark job (choice shares, visits, units,
revenue, margin), checks price lists against business rules, and searches for
better prices by scoring whole batches of candidate lists at once.

Every operator is a function from DataFrames to DataFrames built from Spark's
own column functions; nothing respondent-sized is collected to the driver.
"""

from menulogit.settings import MarketSettings

__all__ = ["MarketSettings"]
