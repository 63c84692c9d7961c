"""Seasonal panel analytics on Spark.

Cleans yearly outcome exports, reduces monthly weather to growing-season
features, joins both into a region-year panel, profiles it, evaluates
forecasts and trains a random-forest yield model with Spark MLlib. Every
operator is a function from DataFrames to a DataFrame, so the whole chain
is one lazy plan that Catalyst optimizes end to end.
"""

from harvest_panel.config import PanelConfig

__all__ = ["PanelConfig"]
