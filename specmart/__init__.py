"""specmart: Spark jobs over electric-vehicle specification catalogues.

The library turns a raw, scraped feed of specification sheets into a clean
vehicles table and answers the catalogue's analytical questions on it:
indicators, grouped statistics, rankings, histograms, box statistics,
correlations, k-means segmentation, a linear range model, explorer filters,
and a batch assistant that tags and answers a whole log of free-text
questions.  Every operator takes and returns Spark DataFrames, so the work is
planned by Catalyst and spread over the cluster.

Layout:

* ``sources``   - reading the feed and the request logs; CSV exports.
* ``functions`` - column expressions (number parsing, rounding, text).
* ``operators`` - generic DataFrame operators (cleaning, filters,
  aggregation, ranking, distributions, models, questions, catalogue merge).
* ``plans``     - the catalogue's named jobs, each a function of
  ``(spark, data_dir)`` returning a DataFrame.
* ``streaming`` - Structured Streaming versions of the feed jobs.
"""

__version__ = "0.1.0"
