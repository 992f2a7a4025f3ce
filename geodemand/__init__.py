"""Analyse and predict emergency call demand on fire stations with Apache Spark."""

__version__ = "0.1.0"
