"""Spark-native analytics for head-to-head games.

From tables of schedules, betting lines, quote feeds and teams the package builds
point-in-time features per game (previous-season strength, recent form, rest,
rivalry flags, travel), fits a standardised logistic regression on past seasons,
scores upcoming games into picks, and runs the market and schedule reports a data
team needs around that model.  Everything is expressed as DataFrame plans so that
Catalyst and the cluster do the heavy lifting.

Layout:

* ``functions`` - column expressions (lenient casts, dates, distances, odds).
* ``sources``   - table reads with column-alias resolution, and sinks.
* ``operators`` - DataFrame -> DataFrame building blocks (history, features,
  lines, quotes, status feed, reports, model).
* ``plans``     - end-to-end jobs that read a data folder and return a result.
* ``streaming`` - Structured Streaming versions of the feed jobs.
"""

__version__ = "0.1.0"
