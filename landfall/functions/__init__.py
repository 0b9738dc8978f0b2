"""Scalar expressions using only built-in Spark functions. None fails on bad data in ANSI mode."""
