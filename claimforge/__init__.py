"""Insurance-claims analytics on Apache Spark.

Landed claim CSV lines and policy JSON records are refined into bronze,
silver and gold tables: claims are typed, validated and deduplicated,
matched to their policies, scored by fraud rules over per-customer trailing
windows and rolled up into daily KPIs.  Every step is a DataFrame or
Structured Streaming plan.
"""

__version__ = "0.1.0"
