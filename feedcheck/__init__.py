"""feedcheck: cleanse, audit and report on daily travel booking feeds with PySpark.

The package is organised the way a Spark job is built:

* ``functions``  -- column expressions (checked conversions, timestamp grammar, codes, hashes)
* ``operators``  -- reusable DataFrame operators (ordered validation with quarantine,
                    row keys, latest-version selection, top-k, graph iterations)
* ``sources``    -- reading feeds and delivered CSV lines; writing tables with save modes
* ``plans``      -- the jobs themselves: cleansing, the flat table, reports and audits
* ``streaming``  -- Structured Streaming versions of the ingest and the running reports

Library code never creates, configures or stops a SparkSession; callers own it.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
