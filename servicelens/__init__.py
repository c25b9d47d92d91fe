"""Service-desk ticket analytics on Spark.

Maps ticket exports of many desks onto one canonical schema, scores their data
quality, classifies tickets into themes with transparent keyword rules, and
derives volume, Pareto, resolution-time, automation-opportunity, rollout and
pilot-comparison results, all as DataFrame jobs.
"""

__version__ = "0.1.0"
