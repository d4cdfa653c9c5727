"""leakwise: revenue-funnel analytics on Apache Spark.

The package turns CRM exports, marketing lead events, warehouse query
history and pipeline telemetry into funnel facts, executive KPIs, anomaly
findings, data-quality results and cost and reliability reports.  Every
operator is a function from DataFrames to a DataFrame; nothing is collected
to the driver except small, bounded parameter lists.

Layout:
    sources/    readers with declared schemas, bronze loads and exports
    functions/  reusable Column expressions (name normalisation, hashing,
                grading, statistics)
    operators/  the relational operators (staging, matching, stitching,
                marts, history, reports, anomalies, quality, cost,
                reliability)
    plans/      named jobs wired from the operators, each taking
                (spark, data_dir)
    streaming/  the continuous lead ingest
"""

__all__ = ["AS_OF"]

import datetime as _dt

#: Reporting date of the funnel: every "current" age is measured against it.
AS_OF = _dt.date(2025, 1, 1)
