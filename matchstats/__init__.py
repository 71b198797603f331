"""Surface, age and upset analytics for head-to-head match results, built on Spark.

The library turns a table of delivered match results into per-player,
per-surface and per-age measures, history features and MLlib models.
Every public function takes and returns DataFrames; the ``run_*`` functions
in :mod:`matchstats.plans` read a data folder and run one whole analysis.
"""

MAIN_SURFACES = ("Hard", "Clay", "Grass")
"""Main court surfaces, in the order that breaks best-surface ties."""
